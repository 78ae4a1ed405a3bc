"""The runs that write to an output folder, in one order and each visible as a whole.

A run writes its rows to its own partition of every table and is then entered in
the folder's log of finished runs. Readers take rows of finished runs only, so
all tables of a run appear together; what a stopped run left behind is never
read. A run has a name, and a finished one is not run again: a replay returns
the rows it stored. Numbers follow the order in which runs finish, whichever
jobs or streams share the folder. One run at a time may write to a folder.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from accrual.sources.sinks import write_run

LOG = "finished_runs"
# Raised for a table without a folder, or whose first write was stopped.
NO_FILES = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def rows_if_any(spark: SparkSession, location: str) -> DataFrame | None:
    """A stored table, or None before its first file; other errors are raised."""
    try:
        return spark.read.parquet(location)
    except AnalysisException as error:
        if error.getCondition() not in NO_FILES:
            raise
        return None


def finished_rows(spark: SparkSession, out: str, table: str, schema: StructType | None = None) -> DataFrame | None:
    """Rows that finished runs wrote to a table; before the first, none with this schema or just None."""
    log, rows = rows_if_any(spark, os.path.join(out, LOG)), rows_if_any(spark, os.path.join(out, table))
    if log is None or rows is None:
        return None if schema is None else spark.createDataFrame([], schema)
    return rows.join(log.select("job", "run_id"), ["job", "run_id"], "left_semi")


@dataclass(frozen=True)
class Run:
    """One run of a job: its number, and the first audit id that is free for it."""

    spark: SparkSession
    out: str
    job: str
    name: str
    number: int
    is_finished: bool
    next_audit_id: int | None

    def write(self, rows: DataFrame, table: str) -> None:
        write_run(rows, os.path.join(self.out, table), self.number, self.job)

    def rows(self, table: str) -> DataFrame:
        """What this run wrote to a table."""
        return self.spark.read.parquet(os.path.join(self.out, table, f"job={self.job}", f"run_id={self.number}"))

    def finish(self, last_audit_id: int | None = None) -> None:
        """Make all rows of the run visible at once."""
        if last_audit_id is None and self.next_audit_id is not None:
            last_audit_id = self.next_audit_id - 1
        entry = self.spark.range(1).select(F.lit(self.name).alias("name"),
                                           F.lit(last_audit_id).cast("long").alias("last_audit_id"))
        write_run(entry.coalesce(1), os.path.join(self.out, LOG), self.number, self.job)


def begin(spark: SparkSession, out: str, job: str, name: int | str) -> Run:
    """The run of a job with this name: the finished one, or a new one after all others."""
    log = rows_if_any(spark, os.path.join(out, LOG))
    if log is None:
        return Run(spark, out, job, str(name), 1, False, None)
    same = (F.col("job") == job) & (F.col("name") == str(name))
    last, audit, known = log.agg(F.max("run_id"), F.max("last_audit_id"), F.max(F.when(same, F.col("run_id")))).head()
    return Run(spark, out, job, str(name), known or last + 1, known is not None, None if audit is None else audit + 1)


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """A name for the stream that this checkpoint folder belongs to, as lasting as the folder.

    Micro-batches count from 0 in every new checkpoint; with this name before
    their number, they never pass for those of another stream.
    """
    location = os.path.join(checkpoint, "stream_name")
    spark.range(1).select(F.lit(uuid.uuid4().hex).alias("name")).coalesce(1).write.mode("ignore").parquet(location)
    return spark.read.parquet(location).head()[0]
