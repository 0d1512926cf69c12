"""Readers of the text tables and the scratch tables of multi-step jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from caseflow.runtime import checkpoint_dir
from caseflow.sources.tables import table_path

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def read_text_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One text table: ``documents``, ``pages``, ``benchmark``, ``labels`` or ``conversations``."""
    return spark.read.parquet(table_path(base_dir, name))


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose session now hands texts to Python about 4 MB at a time.

    The usual 10,000 rows to a batch can be hundreds of megabytes of long texts,
    held by the executor and its Python worker at once. A limit that the session
    already sets is kept.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_BYTES_CONF, None) is None:
        conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))
    return docs


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new path below the shared checkpoint folder, never used before."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    Later steps then start from files that survive lost executors instead of
    computing ``df`` again.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
