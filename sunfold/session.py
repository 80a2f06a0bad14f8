"""Session helpers: a local session for development and the shared work folder.

Jobs write tables under a root folder they are given. Catalog functions that
only receive ``(spark, tables_dir)`` put their tables under the shared folder
the cluster names in ``spark.checkpoint.dir``; a local session without that
setting gets a fresh folder of its own, a cluster session without it is an
error, because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Settings the jobs are designed for on a large cluster (pass them to the session builder).
CLUSTER_SETTINGS = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed join partitions,
    # and turn sort-merge joins into broadcast joins when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Start wide and let adaptive execution coalesce; sized for ~100 TB inputs on ~1000 executors.
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Broadcast only what the planner measured to be small.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Replace only the partitions a job writes.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Keep large streaming state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "sunfold") -> SparkSession:
    """A local session configured the way the library expects: AQE on, UTC, no UI."""
    parts = shuffle_partitions or cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets a new folder of its own: its checkpoint folder from then on.
    """
    value = _configured_checkpoint_dir(spark)
    if value:
        return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job tables and checkpoints")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sunfold-"))
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")
    return spark.sparkContext.getCheckpointDir()


def new_run_root(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
