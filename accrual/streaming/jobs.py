"""Streaming jobs and their read-back results."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accrual.operators import feeds, limits, posting
from accrual.plans import jobs
from accrual.schemas import MAX_ATTEMPTS, TABLES
from accrual.session import fresh_folder
from accrual.sources.runs import finished_rows, stream_name
from accrual.sources.sinks import latest_by_key, read_runs, write_run
from accrual.sources.tables import read_table, stream_table

DEFAULT_AS_OF = dt.datetime(2026, 6, 15)

STATE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("sync_status", T.StringType()),
    T.StructField("retry_count", T.IntegerType()), T.StructField("ledger_ref", T.StringType()),
    T.StructField("posted_at", T.TimestampNTZType()), T.StructField("last_error", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType())])
WINDOW_COUNT_SCHEMA = T.StructType([
    T.StructField("client", T.StringType()), T.StructField("route_group", T.StringType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("request_count", T.LongType()), T.StructField("limit", T.IntegerType())])


def _run(query, timeout_seconds: int | None = None) -> None:
    """Wait for an ``availableNow`` query to consume what has landed."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()


def start_intake_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                        strict: bool = False, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Continuous intake of landed requests into ``out``.

    The stored references never expire: each micro-batch deduplicates against
    the stored transactions plus every row appended by earlier micro-batches.
    No watermark is used, so a copy arriving months later is still caught and
    no request is dropped for being late.
    """
    requests = stream_table(spark, folder, "topup_requests", max_files_per_trigger)
    stored = read_table(spark, folder, "billing_txns")
    trail = read_table(spark, folder, "audit_logs")
    stream = stream_name(spark, checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        jobs.ingest_job(batch, stored, out, f"{stream}-{batch_id}", strict, trail)

    writer = requests.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_ingest_topups(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the intake stream over everything landed and read back the appended rows."""
    root = fresh_folder(spark, "stream-intake")
    out = out or os.path.join(root, "out")
    _run(start_intake_stream(spark, folder, out, os.path.join(root, "checkpoint")))
    return finished_rows(spark, out, "billing_txns", TABLES["billing_txns"]).select(
        "id", "source_ref", "registrar_id", "amount", "vat_amount", "amount_excl_vat",
        "top_up_date", "registration_years", "sync_status", "created_at")


def start_posting_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                         as_of: dt.datetime = DEFAULT_AS_OF,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Post pending transactions as their files land.

    Mappings and ledger rejections are read afresh in every micro-batch, so a
    mapping added meanwhile is used by the next batch.
    """
    txns = stream_table(spark, folder, "billing_txns", max_files_per_trigger)
    stream = stream_name(spark, checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        jobs.post_job(batch, read_table(spark, folder, "registrar_mappings"),
                      read_table(spark, folder, "ledger_errors"), out, f"{stream}-{batch_id}", as_of,
                      MAX_ATTEMPTS, read_table(spark, folder, "audit_logs"))

    writer = txns.where(F.col("sync_status") == "pending").writeStream.foreachBatch(each_batch) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_post_transactions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    root = fresh_folder(spark, "stream-posting")
    out = out or os.path.join(root, "out")
    _run(start_posting_stream(spark, folder, out, os.path.join(root, "checkpoint")))
    return finished_rows(spark, out, "transaction_states", STATE_SCHEMA).select(*posting.STATE_COLUMNS)


def start_ledger_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                        as_of: dt.datetime = DEFAULT_AS_OF, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Store landed top-ups and give each new one its first posting attempt at once.

    A micro-batch runs two jobs, intake and then posting of the rows that intake
    stored. Each is entered as finished on its own, so a stop between them
    leaves the posting to do, and a replay repeats neither.
    """
    requests = stream_table(spark, folder, "topup_requests", max_files_per_trigger)
    stored = read_table(spark, folder, "billing_txns")
    trail = read_table(spark, folder, "audit_logs")
    no_errors = spark.createDataFrame([], TABLES["ledger_errors"])
    stream = stream_name(spark, checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        run = f"{stream}-{batch_id}"
        new = jobs.ingest_job(batch, stored, out, run, trail=trail)
        jobs.post_job(new, read_table(spark, folder, "registrar_mappings"), no_errors, out, run, as_of, trail=trail)

    writer = requests.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ledger_stream_result(spark: SparkSession, out: str) -> DataFrame:
    """Every transaction that the stream stored, as its first attempt left it."""
    new = finished_rows(spark, out, "billing_txns", TABLES["billing_txns"])
    states = finished_rows(spark, out, "transaction_states", STATE_SCHEMA)
    months = finished_rows(spark, out, "revenue_schedules", TABLES["revenue_schedules"]).groupBy(
        F.col("transaction_id").alias("id")).agg(F.count(F.lit(1)).cast("int").alias("months"))
    return new.select("id", "source_ref", "registrar_id", "amount").join(
        states.select("id", "sync_status", "retry_count", "ledger_ref", "last_error"), "id").join(
        months, "id", "left").select("*", F.coalesce("months", F.lit(0)).alias("schedule_months")).drop("months")


def stream_topups_to_ledger(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the path from request to ledger over everything landed."""
    root = fresh_folder(spark, "stream-ledger")
    out = out or os.path.join(root, "out")
    _run(start_ledger_stream(spark, folder, out, os.path.join(root, "checkpoint")))
    return ledger_stream_result(spark, out)


def start_recognition_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True):
    """Recognize revenue whenever the scheduler fires, which it reports as rows of a table.

    A micro-batch may hold many firings: each schedule row takes the time of the
    first one on or after its month, so months missed while the scheduler was
    down are caught up by the first firing afterwards.
    """
    firings = stream_table(spark, folder, "recognition_runs", max_files_per_trigger)
    stored = read_table(spark, folder, "revenue_schedules")
    trail = read_table(spark, folder, "audit_logs")
    stream = stream_name(spark, checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        jobs.recognition_runs_job(jobs.current_schedules(stored, out), batch, out, f"{stream}-{batch_id}", trail)

    writer = firings.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_recognize_revenue(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the recognition stream over all firings; returns the schedule rows recognized."""
    root = fresh_folder(spark, "stream-recognition")
    out = out or os.path.join(root, "out")
    _run(start_recognition_stream(spark, folder, out, os.path.join(root, "checkpoint")))
    schema = TABLES["revenue_schedules"]
    return finished_rows(spark, out, "recognized_schedules", schema).select(*schema.names)


def _stream_window_counts(spark: SparkSession, folder: str, max_files_per_trigger=None) -> DataFrame:
    log = stream_table(spark, folder, "access_log", max_files_per_trigger)
    return limits.window_counts(log)


def start_rate_limit_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True):
    """Window counts kept in checkpointed state; breaches are written as they happen.

    Exact repeats are dropped by streaming deduplication and no watermark is
    set, so a line arriving late still counts in its window.
    """
    counts = _stream_window_counts(spark, folder, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # Counts only grow, so a window that exceeds its limit keeps
        # exceeding it; each micro-batch emits the windows over the limit
        # whose count changed, and the latest row of a window is its final one.
        write_run(limits.breaches(batch), out, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(each_batch) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_rate_limit_breaches(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    root = fresh_folder(spark, "stream-limits")
    out = out or os.path.join(root, "window_counts")
    _run(start_rate_limit_stream(spark, folder, out, os.path.join(root, "checkpoint")))
    latest = read_runs(spark, out, schema=WINDOW_COUNT_SCHEMA).withColumn(
        "_key", F.struct("client", "route_group", "window_start"))
    return limits.breaches(latest_by_key(latest.drop("client", "route_group", "window_start"),
                                         "_key").select("_key.*", "window_end", "request_count",
                                                        "limit"))


def start_stats_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                       as_of: dt.date = dt.date(2026, 3, 31),
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Dashboard measures as a running aggregate over appended transactions."""
    txns = stream_table(spark, folder, "billing_txns", max_files_per_trigger)
    stats = feeds.transaction_stats(txns, as_of)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_run(batch, out, batch_id)

    writer = stats.writeStream.outputMode("complete").foreachBatch(each_batch) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


STREAM_STATS_COLUMNS = ["total", "posted", "pending", "processing", "failed", "dead",
                        "total_posted_amount", "total_amount", "today_count", "today_amount",
                        "awaiting"]


def stream_transaction_stats(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    root = fresh_folder(spark, "stream-stats")
    out = out or os.path.join(root, "stats")
    _run(start_stats_stream(spark, folder, out, os.path.join(root, "checkpoint")))
    schema = feeds.transaction_stats(read_table(spark, folder, "billing_txns"),
                                     dt.date(2026, 3, 31)).schema
    runs = read_runs(spark, out, schema=schema)
    last = runs.agg(F.max("run_id").alias("run_id"))
    return runs.join(last, "run_id").select(*STREAM_STATS_COLUMNS)
