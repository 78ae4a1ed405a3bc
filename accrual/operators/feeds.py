"""The transaction feed, dashboard statistics and table health checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrual.functions.dates import wall_clock
from accrual.functions.text import unicode_trim
from accrual.schemas import (FEED_COLUMNS, MONEY_SUM, SYNC_STATUSES, TEXT_LIMITS, TRANSACTION_TYPES,
                             TXN_COLUMNS)

SEARCHED_COLUMNS = ["registrar_name", "source_ref", "domain_name", "transaction_type",
                    "description"]
WAITING_STATUSES = ["pending", "processing", "failed", "dead"]


def _bound(value) -> F.Column | None:
    if value in (None, ""):
        return None
    if isinstance(value, str):
        return F.lit(value).cast("timestamp_ntz")
    return wall_clock(value)


def filter_transactions(txns: DataFrame, status: str | None = None,
                        transaction_type: str | None = None, start=None, end=None) -> DataFrame:
    """AND of the given filters; empty ones are ignored.

    Both bounds on top_up_date are inclusive, and a date-only bound means
    midnight at its start, so later top-ups on the end day are excluded.
    """
    out = txns
    if status:
        out = out.where(F.col("sync_status") == F.lit(status))
    if transaction_type:
        out = out.where(F.col("transaction_type") == F.lit(transaction_type))
    lower, upper = _bound(start), _bound(end)
    if lower is not None:
        out = out.where(F.col("top_up_date") >= lower)
    if upper is not None:
        out = out.where(F.col("top_up_date") <= upper)
    return out


def search_transactions(txns: DataFrame, text: str | None) -> DataFrame:
    """Rows where a searched column contains the text as a LIKE pattern.

    Case is ignored on both sides; ``%`` and ``_`` stay wildcards, every other
    character is literal (the backslash is escaped). Empty text keeps all.
    """
    if not text:
        return txns
    needle = F.replace(F.lower(F.lit(text)), F.lit("\\"), F.lit("\\\\"))
    pattern = F.concat(F.lit("%"), needle, F.lit("%"))
    hit = None
    for name in SEARCHED_COLUMNS:
        one = F.coalesce(F.like(F.lower(F.col(name)), pattern), F.lit(False))
        hit = one if hit is None else hit | one
    return txns.where(hit)


def feed(txns: DataFrame, status=None, transaction_type=None, start=None, end=None,
         text=None) -> DataFrame:
    return search_transactions(
        filter_transactions(txns, status, transaction_type, start, end), text)


def transaction_page(txns: DataFrame, page: int = 1, limit: int = 20, **filters) -> DataFrame:
    """One page of the feed, newest stored first (ties by id, descending).

    Planned as a distributed top-k (each task keeps ``page * limit`` rows),
    so the cost grows with the page offset, not with the table.
    """
    ordered = feed(txns, **filters).select(*FEED_COLUMNS).orderBy(
        F.col("created_at").desc(), F.col("id").desc())
    rows = ordered.offset((page - 1) * limit).limit(limit)
    position = F.row_number().over(
        Window.orderBy(F.col("created_at").desc(), F.col("id").desc())).cast("int")
    return rows.select(position.alias("position"), *FEED_COLUMNS)


def page_counts(matching: DataFrame, limit: int) -> DataFrame:
    """Matching rows and the pages of ``limit`` rows they fill."""
    return matching.agg(F.count(F.lit(1)).alias("total")).select(
        "total", F.ceil(F.col("total") / F.lit(limit)).cast("bigint").alias("pages"),
        F.lit(limit).cast("int").alias("limit"))


def transaction_stats(txns: DataFrame, as_of: dt.date) -> DataFrame:
    """Sixteen dashboard measures and the awaiting count in one scan.

    Sums of ``when(...).otherwise(0)`` are null on an empty table and never
    null otherwise, which is what the dashboard shows.
    """
    status = F.col("sync_status")
    kind = F.col("transaction_type")
    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    today = F.to_date("top_up_date") == F.lit(day)

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    def amount_if(cond):
        return F.sum(F.when(cond, F.col("amount")).otherwise(0)).cast(MONEY_SUM)

    named = ["Registration", "Renewal", "Auto Renewal", "Refund", "Transfer Fee"]
    return txns.agg(
        F.count(F.lit(1)).alias("total"),
        *[count_if(status == s).alias(s) for s in ["posted", "pending", "processing", "failed",
                                                   "dead"]],
        amount_if(status == "posted").alias("total_posted_amount"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        count_if(today).alias("today_count"),
        amount_if(today).alias("today_amount"),
        count_if(kind == "Registration").alias("type_registration"),
        count_if(kind == "Renewal").alias("type_renewal"),
        count_if(kind == "Auto Renewal").alias("type_auto_renewal"),
        count_if(kind == "Refund").alias("type_refund"),
        count_if(kind == "Transfer Fee").alias("type_transfer"),
        count_if(kind.isNotNull() & ~kind.isin(named)).alias("type_other"),
    ).withColumn("awaiting", F.coalesce(F.col("pending") + F.col("processing"), F.lit(0))
                 .cast("bigint"))


def daily_topup_totals(txns: DataFrame) -> DataFrame:
    return txns.groupBy(F.to_date("top_up_date").alias("top_up_day")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count(F.when(F.col("sync_status") == "posted", 1)).alias("posted_count"),
        F.sum("amount").cast(MONEY_SUM).alias("gross"),
        F.sum(F.coalesce("vat_amount", F.lit(0))).cast(MONEY_SUM).alias("vat"),
        F.sum("amount_excl_vat").cast(MONEY_SUM).alias("net"))


def backlog_by_registrar(txns: DataFrame) -> DataFrame:
    status = F.col("sync_status")
    return txns.where(status.isin(WAITING_STATUSES)).groupBy("registrar_id").agg(
        *[F.count(F.when(status == s, 1)).alias(s) for s in WAITING_STATUSES],
        F.sum("amount").cast(MONEY_SUM).alias("waiting_amount"),
        F.min("created_at").alias("oldest_created_at"))


def stuck_transactions(txns: DataFrame, as_of: dt.datetime, threshold_hours: int = 24) -> DataFrame:
    """Pending or processing rows untouched for longer than the threshold."""
    now = wall_clock(as_of)
    cutoff = wall_clock(as_of - dt.timedelta(hours=threshold_hours))
    return txns.where(
        F.col("sync_status").isin("pending", "processing") & (F.col("updated_at") < cutoff)
    ).select("id", "source_ref", "registrar_id", "sync_status", "retry_count", "updated_at",
             F.floor(F.timestamp_diff("SECOND", F.col("updated_at"), now) / 3600)
             .cast("bigint").alias("age_hours"))


def _active_registrars(mappings: DataFrame) -> DataFrame:
    return mappings.where(F.col("is_active")).select("registrar_id").distinct()


def dead_letters(txns: DataFrame, mappings: DataFrame) -> DataFrame:
    active = _active_registrars(mappings).withColumn("has_active_mapping", F.lit(True))
    return txns.where(F.col("sync_status") == "dead").join(active, "registrar_id", "left").select(
        "id", "source_ref", "registrar_id", "registrar_name", "amount", "retry_count",
        "last_error", "created_at", "updated_at",
        F.coalesce("has_active_mapping", F.lit(False)).alias("has_active_mapping"))


def unmapped_registrars(txns: DataFrame, mappings: DataFrame) -> DataFrame:
    """Registrars sending top-ups without an active mapping, with their volume.

    One scan: rows are first aggregated per (registrar, name as sent), a
    table far smaller than the transactions and reduced map-side even for a
    hot registrar, and those partial figures are rolled up per registrar,
    where the usual name is the one with the most rows (ties: smallest).
    """
    unmapped = txns.join(_active_registrars(mappings), "registrar_id", "left_anti")
    by_name = unmapped.groupBy("registrar_id", "registrar_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("sync_status") != "posted", 1)).alias("waiting"),
        F.sum("amount").alias("gross"),
        F.max("top_up_date").alias("last"))
    volume = by_name.groupBy("registrar_id").agg(
        F.sum("n").alias("txn_count"), F.sum("waiting").alias("waiting_count"),
        F.sum("gross").cast(MONEY_SUM).alias("gross_amount"), F.max("last").alias("last_top_up"),
        F.min_by("registrar_name", F.struct(-F.col("n"), F.col("registrar_name")))
        .alias("registrar_name"))
    inactive = mappings.where(~F.col("is_active")).select("registrar_id").distinct() \
        .withColumn("has_inactive", F.lit(True))
    return volume.join(inactive, "registrar_id", "left").select(
        "registrar_id",
        F.when(F.col("has_inactive"), F.lit("inactive")).otherwise(F.lit("none"))
        .alias("mapping_state"),
        "registrar_name", F.col("txn_count").cast("bigint").alias("txn_count"),
        F.col("waiting_count").cast("bigint").alias("waiting_count"), "gross_amount",
        "last_top_up")


def _duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys held by more than one row, found by a map-side pre-aggregated count."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).count()
            .where(F.col("count") > 1).select(key).withColumn(f"dup_{key}", F.lit(True)))


def posting_reconciliation(txns: DataFrame) -> DataFrame:
    status = F.col("sync_status")
    ref, posted_at = F.col("ledger_ref"), F.col("posted_at")
    checked = txns.join(_duplicate_keys(txns, "ledger_ref"), "ledger_ref", "left")
    issues = F.array_compact(F.array(
        F.when((status == "posted") & (ref.isNull() | posted_at.isNull()),
               F.lit("posted_without_ref")),
        F.when((status != "posted") & (ref.isNotNull() | posted_at.isNotNull()),
               F.lit("ref_without_post")),
        F.when(F.col("dup_ledger_ref"), F.lit("duplicate_ref")),
        F.when(posted_at < F.col("created_at"), F.lit("posted_before_created")),
        F.when(((status == "dead") & (F.col("retry_count") < 3))
               | ((status == "failed") & (F.col("retry_count") >= 3)),
               F.lit("retries_over_limit")),
    ))
    return checked.select("id", "sync_status", "ledger_ref", "retry_count",
                          issues.alias("issues")).where(F.size("issues") > 0)


def transaction_conformance(txns: DataFrame) -> DataFrame:
    """Rows breaking each declared rule of the transactions table."""
    checked = txns.join(_duplicate_keys(txns, "source_ref"), "source_ref", "left")
    rules = [F.when(F.col(c).isNull(), F.lit(f"null:{c}"))
             for c in ["transaction_type", "description", "domain_name", "vat_amount",
                       "registration_years"]]
    rules += [F.when(F.length(c) > limit, F.lit(f"length:{c}"))
              for c, limit in TEXT_LIMITS.items()]
    rules += [
        F.when(F.col("transaction_type").isNotNull()
               & ~F.col("transaction_type").isin(TRANSACTION_TYPES), F.lit("type")),
        F.when(~F.col("sync_status").isin(SYNC_STATUSES), F.lit("status")),
        F.when(F.col("amount") - F.coalesce(F.col("vat_amount"), F.lit(0))
               != F.col("amount_excl_vat"), F.lit("net")),
        F.when(F.col("dup_source_ref"), F.lit("duplicate_ref")),
    ]
    return (checked.select("id", F.explode(F.array_compact(F.array(*rules))).alias("rule"))
            .groupBy("rule").agg(F.count(F.lit(1)).alias("violating_rows"),
                                 F.min("id").alias("first_id")))


def upgrade_legacy(txns: DataFrame) -> DataFrame:
    """Fill what rows stored before later schema additions lack. Idempotent."""
    fills = {
        "transaction_type": F.lit("Registration"),
        "description": F.lit(""),
        "domain_name": F.lit("unknown"),
        "vat_amount": F.lit(0).cast("decimal(18,2)"),
    }
    return txns.select(*[F.coalesce(F.col(c), fills[c]).alias(c) if c in fills else F.col(c)
                         for c in TXN_COLUMNS])


def monthly_vat_summary(txns: DataFrame) -> DataFrame:
    """VAT of posted top-ups per UTC month of top-up, for tax returns.

    Refunds are added like other rows, as in every total of the feed; the
    effective rate is 100 * VAT / net rounded half up to two places, null
    when the net is zero.
    """
    posted = txns.where(F.col("sync_status") == "posted")
    sums = posted.groupBy(F.trunc(F.to_date("top_up_date"), "MM").alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast(MONEY_SUM).alias("gross"),
        F.sum(F.coalesce("vat_amount", F.lit(0))).cast(MONEY_SUM).alias("vat"),
        F.sum("amount_excl_vat").cast(MONEY_SUM).alias("net"))
    rate = F.round(F.try_divide(F.col("vat") * 100, F.col("net")), 2)
    return sums.select(F.date_format("month", "yyyy-MM").alias("period"), "txn_count", "gross",
                       "vat", "net",
                       F.when(F.col("net") != 0, rate).cast("decimal(10,2)")
                       .alias("effective_rate_pct"))


def probable_double_topups(txns: DataFrame, hours: int = 24) -> DataFrame:
    """Top-ups that repeat an earlier one under another reference within ``hours``.

    Alike are those of one registrar, type, amount and domain, whose case and
    padding don't count; each row names the nearest alike one before it, by
    top-up date and id. One ordered pass per such group compares neighbours
    only, so a busy registrar's top-ups are never paired up.
    """
    domain = F.lower(unicode_trim("domain_name"))
    rows = txns.select("id", "source_ref", "registrar_id", "domain_name", "amount", "top_up_date", "transaction_type",
                       domain.alias("_domain")).where("_domain != ''")
    alike = Window.partitionBy("registrar_id", "amount", "transaction_type", "_domain").orderBy("top_up_date", "id")
    last = F.lag(F.struct("id", "source_ref", "top_up_date")).over(alike)
    return rows.withColumn("_last", last).where(
        F.col("top_up_date") - F.col("_last.top_up_date") <= F.make_dt_interval(hours=F.lit(hours))).select(
        "id", "source_ref", "registrar_id", "domain_name", "amount", "top_up_date",
        F.col("_last.id").alias("earlier_id"), F.col("_last.source_ref").alias("earlier_ref"))
