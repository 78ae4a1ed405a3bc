"""Posting transactions to the ledger, with retries and a dead-letter state.

One attempt is assessed the same way everywhere (first posting, retry sweeps,
streams): it needs an active mapping for the registrar, no pending rejection
from the ledger, and a usable tax rate (no VAT on a zero net). Successes give
one ledger document (a header and its single line) and, when deferrable, one
revenue schedule; failures count the attempt and end dead at the limit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.functions.dates import wall_clock
from accrual.functions.ordering import with_global_position
from accrual.operators.mappings import one_per_registrar
from accrual.operators.revenue import deferrable, revenue_schedule
from accrual.schemas import MAX_ATTEMPTS, TXN_COLUMNS

NO_MAPPING = "No active registrar mapping found for registrar ID: "
ZERO_NET = "Tax rate undefined: VAT on a zero net amount"
HEADER_TEXT = "Registrar Top-Up: "
STATE_COLUMNS = ["id", "sync_status", "retry_count", "ledger_ref", "posted_at", "last_error",
                 "updated_at"]


def _ts(value: dt.datetime) -> F.Column:
    return wall_clock(value)


def resolve_accounts(txns: DataFrame, mappings: DataFrame) -> DataFrame:
    """Attach the active mapping by exact registrar id, or name the failure."""
    active = one_per_registrar(mappings, active_only=True).select(
        "registrar_id", F.col("id").alias("mapping_id"), "account_id", "account_name")
    return txns.join(active, "registrar_id", "left").withColumn(
        "mapping_error",
        F.when(F.col("mapping_id").isNull(), F.concat(F.lit(NO_MAPPING), F.col("registrar_id"))))


def ledger_rejections(ledger_errors: DataFrame) -> DataFrame:
    """One rejection per transaction id: the smallest distinct error text."""
    return ledger_errors.groupBy("id").agg(F.min("error").alias("ledger_error"))


def attempt(candidates: DataFrame, mappings: DataFrame, ledger_errors: DataFrame) -> DataFrame:
    """Assess one posting attempt for every candidate row.

    Adds ``mapping_id``, ``account_id``, ``account_name``, ``posts`` and
    ``error`` (the first reason that applies, null on success).
    """
    zero_net = (F.col("vat_amount") > 0) & (F.col("amount_excl_vat") == 0)
    assessed = resolve_accounts(candidates, mappings).join(
        ledger_rejections(ledger_errors), "id", "left")
    error = F.coalesce(F.col("mapping_error"), F.col("ledger_error"),
                       F.when(zero_net, F.lit(ZERO_NET)))
    return assessed.withColumn("error", error).withColumn("posts", F.col("error").isNull()) \
        .drop("mapping_error", "ledger_error")


def ledger_headers(assessed: DataFrame, doc_type: int = 2) -> DataFrame:
    """One receipt header per successful attempt; refunds post as receipts too."""
    return assessed.where(F.col("posts")).select(
        F.col("id").alias("ledger_id"), F.lit(doc_type).alias("doc_type"), "account_id",
        F.concat(F.lit(HEADER_TEXT), F.col("source_ref")).alias("description"),
        F.col("top_up_date").alias("doc_date"),
        F.col("amount").alias("total_incl"),
        F.coalesce(F.col("vat_amount"), F.lit(0).cast("decimal(18,2)")).alias("total_tax"),
        F.col("amount_excl_vat").alias("total_excl"), "account_name",
        F.lit(1).alias("doc_version"), F.lit(4).alias("doc_state"), F.lit(0).alias("doc_flag"),
        F.lit(0).alias("orig_doc_id"), "source_ref")


def ledger_lines(assessed: DataFrame, stock_id: int = 1, warehouse_id: int = 1,
                 tax_type_id: int = 1) -> DataFrame:
    """The single line of each header: one unit at the net with the VAT rate.

    The rate is computed in exact decimal and rounded half up before the
    conversion to double; a null payment method prints as ``null``.
    """
    vat, net = F.col("vat_amount"), F.col("amount_excl_vat")
    rate = F.when(vat > 0, F.round(F.try_divide(vat * 100, net), 2)).otherwise(F.lit(0))
    return assessed.where(F.col("posts")).select(
        F.col("id").alias("ledger_id"),
        F.concat(F.lit("Top-Up | "), F.col("registrar_name"), F.lit(" | "),
                 F.coalesce(F.col("payment_method"), F.lit("null"))).alias("description"),
        F.lit(1.0).alias("quantity"), net.cast("double").alias("unit_price_excl"),
        rate.cast("double").alias("tax_rate"), F.lit(0.0).alias("discount"),
        F.lit(stock_id).alias("stock_id"), F.lit(warehouse_id).alias("warehouse_id"),
        F.lit(tax_type_id).alias("tax_type_id"))


def ledger_documents(assessed: DataFrame, **line_params) -> DataFrame:
    """Header and line of each document as one row, so a write stores both or neither."""
    headers = ledger_headers(assessed)
    lines = ledger_lines(assessed, **line_params)
    return headers.select("ledger_id", F.struct(*headers.columns).alias("header")).join(
        lines.select("ledger_id", F.struct(*lines.columns).alias("line")), "ledger_id")


def mark_posted(assessed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """New state of the successes; count and last error keep their values."""
    return assessed.where(F.col("posts")).select(
        "id", F.lit("posted").alias("sync_status"),
        F.col("id").cast("string").alias("ledger_ref"),
        _ts(as_of).alias("posted_at"), _ts(as_of).alias("updated_at"),
        "retry_count", "last_error")


def mark_failed(assessed: DataFrame, as_of: dt.datetime,
                max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """New state of the failures: one more attempt counted, dead at the limit."""
    count = F.col("retry_count") + 1
    return assessed.where(~F.col("posts")).select(
        "id",
        F.when(count >= max_attempts, F.lit("dead")).otherwise(F.lit("failed"))
        .alias("sync_status"),
        count.cast("int").alias("retry_count"),
        F.col("error").alias("last_error"), _ts(as_of).alias("updated_at"),
        "ledger_ref", "posted_at")


def attempt_states(assessed: DataFrame, as_of: dt.datetime,
                   max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """State after the attempt for every assessed row, in the state columns.

    One projection over the assessed rows (the values of ``mark_posted`` for
    successes and of ``mark_failed`` for failures), so each attempt is assessed
    once.
    """
    ok = F.col("posts")
    count = F.col("retry_count") + 1
    return assessed.select(
        "id",
        F.when(ok, F.lit("posted")).when(count >= max_attempts, F.lit("dead"))
        .otherwise(F.lit("failed")).alias("sync_status"),
        F.when(ok, F.col("retry_count")).otherwise(count).cast("int").alias("retry_count"),
        F.when(ok, F.col("id").cast("string")).otherwise(F.col("ledger_ref")).alias("ledger_ref"),
        F.when(ok, _ts(as_of)).otherwise(F.col("posted_at")).alias("posted_at"),
        F.when(ok, F.col("last_error")).otherwise(F.col("error")).alias("last_error"),
        _ts(as_of).alias("updated_at"))


def apply_states(txns: DataFrame, states: DataFrame) -> DataFrame:
    """The transactions table with the given rows' state columns replaced."""
    changed = states.select("id", *[F.col(c).alias(f"_new_{c}") for c in STATE_COLUMNS[1:]],
                            F.lit(True).alias("_changed"))
    joined = txns.join(changed, "id", "left")
    return joined.select(*[
        F.when(F.col("_changed"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in STATE_COLUMNS[1:] else F.col(c)
        for c in TXN_COLUMNS])


def pending(txns: DataFrame) -> DataFrame:
    return txns.where(F.col("sync_status") == "pending")


def post_schedules(assessed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Revenue schedules of the successes that defer revenue."""
    posted = assessed.where(F.col("posts")).withColumn("sync_status", F.lit("posted"))
    return revenue_schedule(deferrable(posted), created_at=_ts(as_of))


def retry_queue(txns: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Failed rows still allowed an attempt, oldest first. No back-off."""
    queued = txns.where((F.col("sync_status") == "failed")
                        & (F.col("retry_count") < max_attempts))
    return queued


def retry_queue_report(txns: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    ordered = with_global_position(
        retry_queue(txns, max_attempts).select(
            "id", "source_ref", "registrar_id", "retry_count", "last_error", "created_at"),
        [F.col("created_at").asc(), F.col("id").asc()], "queue_position")
    return ordered.select("queue_position", "id", "source_ref", "registrar_id", "retry_count",
                          "last_error", "created_at")


def requeue(txns: DataFrame, requests: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Outcome of manual retry requests, one row per distinct requested id.

    Known rows that are not posted, dead ones included, go back to pending
    with a fresh count; posted rows are refused and shown unchanged.
    """
    ids = requests.select("id").distinct()
    stored = txns.select("id", "sync_status", "retry_count", "last_error", "updated_at",
                         F.lit(True).alias("_known"))
    joined = ids.join(stored, "id", "left")
    outcome = (F.when(F.col("_known").isNull(), F.lit("unknown"))
               .when(F.col("sync_status") == "posted", F.lit("refused"))
               .otherwise(F.lit("requeued")))
    requeued = outcome == "requeued"
    return joined.select(
        "id", outcome.alias("outcome"),
        F.when(requeued, F.lit("pending")).otherwise(F.col("sync_status")).alias("sync_status"),
        F.when(requeued, F.lit(0)).otherwise(F.col("retry_count")).alias("retry_count"),
        F.when(requeued, F.lit(None).cast("string")).otherwise(F.col("last_error"))
        .alias("last_error"),
        F.when(requeued, _ts(as_of)).otherwise(F.col("updated_at")).alias("updated_at"))


def settle(txns: DataFrame, mappings: DataFrame, ledger_errors: DataFrame,
           max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Final state after posting and retry sweeps repeated until nothing changes.

    With mappings and ledger rejections fixed, every attempt on a row has the
    same outcome, so the sweeps need not be run one by one: a row that posts
    does so on its first attempt, and a row that fails is counted up to the
    limit and ends dead. Failed rows already at the limit are never queued.
    """
    start = txns.where(F.col("sync_status").isin("pending", "failed"))
    assessed = attempt(start, mappings, ledger_errors)
    c0 = F.col("retry_count")
    queued = (F.col("sync_status") == "pending") | (c0 < max_attempts)
    final_count = F.greatest(c0 + 1, F.lit(max_attempts))
    return assessed.select(
        "id",
        F.when(~queued, F.col("sync_status"))
        .when(F.col("posts"), F.lit("posted")).otherwise(F.lit("dead")).alias("sync_status"),
        F.when(~queued | F.col("posts"), c0).otherwise(final_count).cast("int")
        .alias("retry_count"),
        F.when(~queued, F.lit(0)).when(F.col("posts"), F.lit(1))
        .otherwise(final_count - c0).cast("int").alias("attempts"))
