"""Session construction and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# partition coalescing, skew-join splitting, broadcast conversion by measured
# size), and no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "accrual", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and job outputs.

    Uses the context's checkpoint folder, which ``spark.checkpoint.dir`` sets on
    a cluster. Only a local-mode session without one gets a fresh temporary
    folder, registered as its checkpoint folder so later calls share it.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="accrual-"))
    return context.getCheckpointDir()


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the working root for one run's outputs."""
    return os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Compute a DataFrame once into the shared checkpoint folder and read it back.

    Used for an intermediate result that several outputs read (the checked
    intake elements, a posting run's outcomes, a report's aggregate): they
    then read the stored rows instead of recomputing them, and a lost
    executor recomputes nothing upstream of the stored table. A Parquet write
    computes its input once, where an eager ``checkpoint()`` computes it once
    to count and again to store it.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
