"""Structured Streaming versions of the daily panel and the department
status counts.

The stream reads the line list's own files. Exact repeated rows are dropped
however far apart they arrive: there is no watermark, since one would discard
late reports too. The state store keeps a digest of 16 bytes for each row seen so far. Counts
per (day, event kind) or per (department, status) are kept as streaming
aggregate state, whose size is set by the calendar and the departments, not
by the number of rows; a late report simply updates its day's counts.

After each micro-batch the complete aggregate is written to a table, so a
reader always sees the revised counts of every day.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import linelist as ll
from caseflow.operators.linelist import CASES, DEATHS, RECOVERIES
from caseflow.plans.linelist_jobs import DISTRICT_RECODES, REPORT_END
from caseflow.runtime import checkpoint_dir
from caseflow.sources import schemas, tables


def _stream(spark: SparkSession, path: str, files_per_batch: int = 100) -> DataFrame:
    """Rows of the line list's files as they arrive, each distinct row once.

    ``path`` is a folder of files or a single file. File streams take the latter
    only as a pattern, here one that matches nothing but the path itself.
    """
    path = f"{path[:-1]}[{path[-1]}]"
    rows = spark.readStream.schema(schemas.CASE_REPORTS) \
        .option("maxFilesPerTrigger", files_per_batch).parquet(path)
    # JSON names every filled column, so different rows never give the same text. Its default
    # format would cut times to milliseconds.
    whole = F.to_json(F.struct("*"), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    digest = F.unhex(F.md5(whole))
    return rows.withColumn("row_digest", digest).dropDuplicates(["row_digest"]).drop("row_digest")


def _run_complete(agg: DataFrame, sink: str, chk: str) -> None:
    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    query = agg.writeStream.outputMode("complete").option("checkpointLocation", chk) \
        .foreachBatch(publish).trigger(availableNow=True).start()
    query.awaitTermination()


def _scratch(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/stream-{name}-{uuid.uuid4().hex}"


def stream_daily_flows(spark: SparkSession, path: str, end: str, work: str,
                       recodes=None) -> DataFrame:
    """Run the line-list stream at ``path`` to its end and return the flow counts."""
    cases = ll.clean_line_list(_stream(spark, path), recodes, dedupe=False)
    flows = ll.lifecycle_events(cases, end=end).groupBy("date", "kind") \
        .agg(F.sum("v").cast("long").alias("n"))
    _run_complete(flows, f"{work}/flows", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/flows")


def panel_from_flows(flows: DataFrame) -> DataFrame:
    """The daily panel from per-(date, kind) counts: diagnosis days, flows, active."""
    def kind(k):
        return F.max(F.when(F.col("kind") == k, F.col("n")))

    wide = flows.groupBy("date").agg(kind(CASES).alias("cases"), kind(RECOVERIES).alias("recoveries"),
                                     kind(DEATHS).alias("deaths")).where(F.col("cases").isNotNull())
    net = ll.net_inflow(F.col("cases"), F.col("recoveries"), F.col("deaths"))
    return ll.running_balance(wide, net).select("date", "cases", "recoveries", "deaths", "active")


def streaming_daily_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the line list's files through the streaming panel; return the final panel."""
    flows = stream_daily_flows(spark, tables.table_path(base_dir, "case_reports"), REPORT_END,
                               _scratch(spark, "daily-panel"), DISTRICT_RECODES)
    return panel_from_flows(flows)


def streaming_department_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the line list's files through streaming counts per department and status."""
    work = _scratch(spark, "department-status")
    stream = _stream(spark, tables.table_path(base_dir, "case_reports"))
    cases = ll.clean_line_list(stream, DISTRICT_RECODES, dedupe=False)
    counts = cases.groupBy("department", "status").agg(F.count(F.lit(1)).alias("n"))
    _run_complete(counts, f"{work}/counts", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/counts").select("department", "status", "n")
