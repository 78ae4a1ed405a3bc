"""Replay-safe table writes.

Every job run has an increasing ``run_id`` and writes its rows to its own
``run_id=<n>`` partition, which it replaces as a whole. Running the same
run again, after a crash or by mistake, rewrites that partition with the same
rows instead of adding a second copy; earlier runs are never touched. Parquet
has no in-place update, so a table that changes (transactions, mappings,
schedules) is the union of its runs, and its current state is the latest row
of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_run(df: DataFrame, location: str, run_id: int, job: str | None = None) -> None:
    """Write (or rewrite) the rows of one run, also when there are none.

    Jobs that write to one table each name themselves, so that equal run ids
    of two jobs don't replace each other's rows.
    """
    folder = f"{location}/job={job}" if job else location
    df.write.mode("overwrite").parquet(f"{folder}/run_id={run_id}")


def read_runs(spark: SparkSession, location: str, before: int | None = None,
              schema: T.StructType | None = None) -> DataFrame:
    """All rows written so far, or those of runs before ``before``.

    The run filter is on the partition column, so earlier runs are selected
    by partition pruning without opening later files. With ``schema`` (the
    written columns), a table whose runs wrote no rows reads as empty.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields)).add("run_id", T.LongType()))
    df = reader.parquet(location)
    if before is not None:
        df = df.where(F.col("run_id") < before)
    return df


def latest_by_key(df: DataFrame, key: str) -> DataFrame:
    """Current state of a table kept as runs: the row of the latest run per key.

    ``max_by`` over a struct is a map-side combinable aggregate, so a key
    updated by many runs is reduced before the shuffle.
    """
    cols = [c for c in df.columns if c not in (key, "run_id", "job")]
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.col("run_id")).alias("_row"))
    return latest.select(key, "_row.*")
