"""Session set-up and the shared folders the jobs write to.

Every job in the library is a function of DataFrames or of a ``SparkSession``
plus input paths. Two things are resolved from the session rather than passed
around: the checkpoint folder used to cut lineage in iterative jobs, and the
folder that writing jobs put their tables in.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.caseflow.output.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "caseflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the library relies on.

    Dates are computed in UTC, AQE re-plans joins and coalesces small shuffle
    partitions at run time, and Arrow carries data to the few Python steps. Streams keep their state in
    RocksDB, outside the heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the context or from ``spark.checkpoint.dir``. On a cluster the
    setting is required, since a machine-local folder is not visible to other
    executors. Only a ``local`` master, where every task runs on one machine,
    falls back to a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="caseflow-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession) -> str:
    """Folder for the tables that jobs write.

    ``spark.caseflow.output.dir`` when set, else a sub-folder of the checkpoint
    folder, which is shared by construction.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/caseflow-output"
