"""Readers and writers for the inputs and outputs of the jobs.

Inputs are read with declared schemas. Parquet is the default format; CSV and
semicolon-separated exports are read through the same calls, naming columns by
position from the schema.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.runtime import output_dir
from caseflow.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``{base_dir}/{name}.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet", sep: str = ",", header: bool = True) -> DataFrame:
    """Read one table with a declared schema.

    For CSV the schema names the columns by position, so repeated or unusual
    header names in the file do not matter.
    """
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(sep=sep, header=header, mode="PERMISSIVE")
    return reader.load(path)


#: Text comes back from a file as it was: blanks, quotes, backslashes and line breaks stay, and an
#: empty field without quotes is a null, one with quotes an empty text.
LOSSLESS = {"header": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Stands for a quoted empty field while a file is read, since the reader takes "" for a null.
EMPTY_MARK = "\x00empty\x00"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = ";") -> DataFrame:
    """Read delimited text with a header line, semicolon-separated by default, as ``write_delimited`` writes it."""
    rows = spark.read.schema(schema).options(
        **{**LOSSLESS, "emptyValue": EMPTY_MARK}, sep=sep, multiLine=True, lineSep="\n").csv(path)
    return rows.select(*[F.when(F.col(f"`{f.name}`") == EMPTY_MARK, "").otherwise(F.col(f"`{f.name}`")).alias(f.name)
                         if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in schema])


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as delimited text with a header, replacing what was there."""
    df.write.mode("overwrite").options(sep=sep, **LOSSLESS).csv(path)


def write_and_reload_delimited(df: DataFrame, path: str, sep: str = ",") -> DataFrame:
    """Write ``df`` as delimited text and return the table read back from it.

    Reading back with ``df``'s own schema makes the result the written file,
    so the caller sees exactly what a consumer of the file will see.
    """
    schema = df.schema
    write_delimited(df, path, sep)
    return read_delimited(df.sparkSession, path, schema, sep=sep)


def write_and_reload_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing what was there, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_output_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Location of the table a job named ``name`` writes for the inputs in ``base_dir``.

    Each input folder has outputs of its own: running a job again replaces its
    table, and running it on other inputs leaves that table alone.
    """
    inputs = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{output_dir(spark)}/{inputs}/{name}"


def read_case_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw line list, one row per case report as exported."""
    return read_table(spark, table_path(base_dir, "case_reports"), schemas.CASE_REPORTS)


def read_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """National daily indicator figures for several countries, as published."""
    return read_table(spark, table_path(base_dir, "indicators"), schemas.INDICATORS)


def read_mobility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Community-mobility measures per region and day."""
    return read_table(spark, table_path(base_dir, "mobility"), schemas.MOBILITY)


def read_series_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text export of daily series used for forecasting."""
    return read_table(spark, table_path(base_dir, "series_export"), schemas.SERIES_EXPORT)


def read_series_actuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily figures per series that became known after the export."""
    return read_table(spark, table_path(base_dir, "series_actuals"), schemas.SERIES_ACTUALS)
