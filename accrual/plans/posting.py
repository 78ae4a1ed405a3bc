"""Named posting queries and the posting, retry and ledger jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accrual.operators import posting
from accrual.plans import jobs
from accrual.schemas import MAX_ATTEMPTS, MONEY, MONEY_SUM
from accrual.session import fresh_folder
from accrual.sources.sinks import read_runs, write_run
from accrual.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 6, 15)


def _inputs(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "billing_txns"),
            read_table(spark, folder, "registrar_mappings"),
            read_table(spark, folder, "ledger_errors"))


def assessed_pending(spark: SparkSession, folder: str) -> DataFrame:
    txns, mappings, errors = _inputs(spark, folder)
    return posting.attempt(posting.pending(txns), mappings, errors)


def resolve_accounts(spark: SparkSession, folder: str) -> DataFrame:
    txns, mappings, _ = _inputs(spark, folder)
    return posting.resolve_accounts(posting.pending(txns), mappings).select(
        "id", "registrar_id", "mapping_id", "account_id", "account_name",
        F.col("mapping_error").alias("error"))


def ledger_headers(spark: SparkSession, folder: str) -> DataFrame:
    return posting.ledger_headers(assessed_pending(spark, folder))


def ledger_lines(spark: SparkSession, folder: str) -> DataFrame:
    return posting.ledger_lines(assessed_pending(spark, folder))


def mark_posted(spark: SparkSession, folder: str,
                as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return posting.mark_posted(assessed_pending(spark, folder), as_of)


def mark_failed(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    return posting.mark_failed(assessed_pending(spark, folder), as_of, max_attempts).select(
        "id", "sync_status", "retry_count", "last_error", "updated_at")


def post_transactions(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      out: str | None = None, run_id: int = 1) -> DataFrame:
    """Give every pending transaction one posting attempt; returns the new states.

    Documents, schedules, states and audit events are written below ``out``,
    a new folder unless given.
    """
    return jobs.post_job(*_inputs(spark, folder), out or fresh_folder(spark, "posting"), run_id, as_of,
                         trail=read_table(spark, folder, "audit_logs"))


def retry_queue(spark: SparkSession, folder: str, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    return posting.retry_queue_report(read_table(spark, folder, "billing_txns"), max_attempts)


def retry_failed_transactions(spark: SparkSession, folder: str,
                              as_of: dt.datetime = DEFAULT_AS_OF,
                              max_attempts: int = MAX_ATTEMPTS,
                              out: str | None = None, run_id: int = 1) -> DataFrame:
    """The sweep: one more attempt for every queued failed transaction, written like a posting run."""
    return jobs.retry_job(*_inputs(spark, folder), out or fresh_folder(spark, "retries"), run_id, as_of,
                          max_attempts, read_table(spark, folder, "audit_logs"))


def requeue_transactions(spark: SparkSession, folder: str,
                         as_of: dt.datetime = DEFAULT_AS_OF,
                         out: str | None = None, run_id: int = 1) -> DataFrame:
    """Apply manual retry requests and write the new states; returns each request's outcome."""
    return jobs.requeue_job(read_table(spark, folder, "billing_txns"),
                            read_table(spark, folder, "retry_requests"),
                            out or fresh_folder(spark, "requeue"), run_id, as_of)


def retry_until_settled(spark: SparkSession, folder: str,
                        max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    txns, mappings, errors = _inputs(spark, folder)
    return posting.settle(txns, mappings, errors, max_attempts)


def write_ledger_documents(assessed: DataFrame, location: str, run_id: int) -> None:
    """Store each document's header and line in one row of one write."""
    write_run(posting.ledger_documents(assessed), location, run_id)


def read_ledger_documents(spark: SparkSession, location: str, schema=None) -> DataFrame:
    docs = read_runs(spark, location, schema=schema)
    return docs.select(
        F.col("header.ledger_id").alias("ledger_id"),
        F.col("header.ledger_id").cast("string").alias("ledger_ref"),
        F.col("header.source_ref").alias("source_ref"),
        F.col("header.total_incl").alias("total_incl"),
        F.coalesce(F.col("line.ledger_id") == F.col("header.ledger_id"), F.lit(False))
        .alias("has_line"))


def write_ledger(spark: SparkSession, folder: str, location: str | None = None,
                 run_id: int = 1) -> DataFrame:
    """Write the documents of the pending transactions that post, then read them back."""
    location = location or os.path.join(fresh_folder(spark, "ledger"), "ledger_documents")
    assessed = assessed_pending(spark, folder)
    write_ledger_documents(assessed, location, run_id)
    return read_ledger_documents(spark, location, posting.ledger_documents(assessed).schema)


def catch_up_job(requests: DataFrame, txns: DataFrame, mappings: DataFrame, ledger_errors: DataFrame,
                 schedules: DataFrame, out: str, run_id: int | str, as_of: dt.datetime,
                 trail: DataFrame | None = None) -> DataFrame:
    """Everything that waited while the service was down, in order; returns a report by registrar.

    Stores landed top-ups, gives failed transactions their retry and then every
    pending one, new ones included, its attempt, adds the schedule months that
    successes lack, and recognizes what is due. Each step is a run of its own job
    under this ``run_id``: after a stop, running again goes on with the first
    step that didn't finish.
    """
    new = jobs.ingest_job(requests, txns, out, run_id, trail=trail)
    attempts = None
    for attempt in (jobs.retry_job, jobs.post_job):  # retries first, so that no failure is tried again
        states = attempt(jobs.current_transactions(txns, out), mappings, ledger_errors, out, run_id, as_of,
                         trail=trail, schedules=jobs.current_schedules(schedules, out))
        attempts = states if attempts is None else attempts.unionByName(states)
    recognized = jobs.recognition_job(jobs.current_schedules(schedules, out), out, run_id, as_of, trail)
    return catch_up_report(txns, new, attempts, recognized)


def catch_up_report(txns: DataFrame, new: DataFrame, attempts: DataFrame, recognized: DataFrame) -> DataFrame:
    """Per registrar: transactions stored, attempts by outcome, and revenue recognized."""
    known = ["id", "registrar_id", "amount"]
    tried = attempts.select("id", "sync_status").join(
        txns.select(*known).unionByName(new.select(*known)), "id")
    posted, one, none = F.col("sync_status") == "posted", F.lit(1), F.lit(None)
    measures = {"received": none, "posted": none, "failed": none, "posted_amount": none,
                "recognized_rows": none, "recognized_amount": none}

    def part(rows: DataFrame, **values: F.Column) -> DataFrame:
        return rows.select("registrar_id", *[
            value.cast(MONEY if name.endswith("amount") else "long").alias(name)
            for name, value in (measures | values).items()])

    return part(new, received=one).unionByName(part(
        tried, posted=F.when(posted, 1), failed=F.when(~posted, 1), posted_amount=F.when(posted, F.col("amount")))
    ).unionByName(part(recognized, recognized_rows=one, recognized_amount=F.col("monthly_amount"))).groupBy(
        "registrar_id").agg(*[F.coalesce(F.sum(name), F.lit(0)).cast(
            MONEY_SUM if name.endswith("amount") else "long").alias(name) for name in measures])


def catch_up_after_outage(spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2026, 7, 1),
                          out: str | None = None, run_id: int = 1) -> DataFrame:
    """Work off everything that landed or fell due during downtime; reports it by registrar."""
    return catch_up_job(read_table(spark, folder, "topup_requests"), *_inputs(spark, folder),
                        read_table(spark, folder, "revenue_schedules"), out or fresh_folder(spark, "catch-up"),
                        run_id, as_of, read_table(spark, folder, "audit_logs"))
