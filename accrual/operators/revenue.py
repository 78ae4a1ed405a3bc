"""Deferred revenue: which transactions defer, their monthly schedules,
nightly recognition and the checks and balances built on schedules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrual.functions.dates import month_start, period_label, wall_clock
from accrual.operators.mappings import one_per_registrar
from accrual.schemas import DEFERRED_TYPES, MONEY, MONEY_SUM, SCHEDULE_COLUMNS


def deferrable(txns: DataFrame) -> DataFrame:
    """Posted transactions of the four deferred types with a positive term."""
    return txns.where(
        (F.col("sync_status") == "posted")
        & F.col("transaction_type").isin(DEFERRED_TYPES)
        & (F.col("registration_years") > 0)
    )


def monthly_amount(net: F.Column, months: F.Column) -> F.Column:
    """Net spread over the months, rounded half up to cents in exact decimal.

    Every month gets the same amount; the remainder is not adjusted, so the
    months may total a few cents more or less than the net.
    """
    return F.round(net / months, 2).cast(MONEY)


def revenue_schedule(deferred: DataFrame, created_at: F.Column | None = None) -> DataFrame:
    """One unrecognized row per month of term, from the month after the top-up.

    The fan-out (12 to 1,200 rows per input) is a generator inside the scan
    stage, so it adds no shuffle.
    """
    months = (F.col("registration_years") * 12).cast("int")
    out = (
        deferred
        .select(
            F.col("id").alias("transaction_id"), "registrar_id", "domain_name", "package_name",
            "transaction_type", F.col("amount_excl_vat").alias("total_amount"),
            monthly_amount(F.col("amount_excl_vat"), months).alias("monthly_amount"),
            months.alias("total_months"),
            month_start(F.col("top_up_date")).alias("first_month"),
        )
        .withColumn("i", F.explode(F.sequence(F.lit(1), F.col("total_months"))))
        .withColumn("recognition_month", F.add_months(F.col("first_month"), F.col("i")))
        .withColumn("is_recognized", F.lit(False))
        .withColumn("recognized_at", F.lit(None).cast("timestamp_ntz"))
    )
    cols = ["transaction_id", "recognition_month", "registrar_id", "domain_name", "package_name",
            "transaction_type", "total_amount", "monthly_amount", "total_months",
            "is_recognized", "recognized_at"]
    if created_at is not None:
        return out.select(*cols, created_at.cast("timestamp_ntz").alias("created_at"))
    return out.select(*cols)


def missing_schedules(txns: DataFrame, schedules: DataFrame) -> DataFrame:
    """Deferrable transactions without any schedule row."""
    return deferrable(txns).join(
        schedules.select(F.col("transaction_id").alias("id")), "id", "left_anti")


def _as_date(value) -> F.Column:
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value).cast("date")


def _due(as_of) -> F.Column:
    return (~F.col("is_recognized")) & (F.col("recognition_month") <= _as_date(as_of))


def recognize_due(schedules: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Flag every unrecognized month on or before the run date.

    Returns the whole updated table and the rows changed by this run. Months
    overdue by any age are caught up; rows already recognized keep their
    stamp, so a rerun with the same or an earlier date changes nothing.
    """
    due = _due(as_of)
    stamp = wall_clock(as_of)
    updated = schedules.select(*[
        F.when(due, F.lit(True)).otherwise(F.col(c)).alias(c) if c == "is_recognized"
        else F.when(due, stamp).otherwise(F.col(c)).alias(c) if c == "recognized_at"
        else F.col(c)
        for c in SCHEDULE_COLUMNS
    ])
    changed = schedules.where(due).select(*[
        F.lit(True).alias(c) if c == "is_recognized"
        else stamp.alias(c) if c == "recognized_at"
        else F.col(c)
        for c in SCHEDULE_COLUMNS
    ])
    return updated, changed


def recognize_by_firings(schedules: DataFrame, firings: DataFrame) -> DataFrame:
    """Rows that firings of the nightly recognition change, as each leaves them.

    ``firings`` needs ``run_id`` and ``run_at``. An unrecognized row is taken by
    the first firing on or after its month, so one call equals the firings run
    one by one. Only the distinct months (a calendar's worth of rows) meet the
    firings, in one ordered pass; schedule rows then look up their month.
    """
    waiting = schedules.where(~F.col("is_recognized"))
    days = waiting.select(F.col("recognition_month").alias("day")).distinct().select(
        "day", F.lit(None).cast("timestamp_ntz").alias("run_at")).unionByName(
        firings.select(F.to_date("run_at").alias("day"), "run_at"))
    onwards = Window.orderBy("day").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    stamps = days.select(F.col("day").alias("recognition_month"), F.col("run_at").isNull().alias("_month"),
                         F.min("run_at").over(onwards).alias("_stamp")).where("_month and _stamp is not null")
    return waiting.join(stamps, "recognition_month").select(*[
        F.lit(True).alias(c) if c == "is_recognized" else F.col("_stamp").alias(c) if c == "recognized_at"
        else F.col(c) for c in SCHEDULE_COLUMNS])


def recognition_backfill(schedules: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """What a nightly run on each day from start to end would recognize.

    Replaying the nights in order is equivalent to a closed form: a row still
    unrecognized is picked up on the first night on or after its month, that
    is on ``greatest(start, recognition_month)``, if that night is in range.
    The first night therefore also catches up all overdue rows.
    """
    night = F.greatest(F.col("recognition_month"), _as_date(start))
    return (
        schedules
        .where(~F.col("is_recognized") & (F.col("recognition_month") <= _as_date(end)))
        .groupBy(night.alias("run_date"))
        .agg(F.count(F.lit(1)).alias("recognized_rows"),
             F.sum("monthly_amount").cast(MONEY_SUM).alias("recognized_amount"))
    )


def schedule_integrity(txns: DataFrame, schedules: DataFrame) -> DataFrame:
    """Transactions whose stored schedule disagrees with their term and net.

    Covers every transaction id that is deferrable or has schedule rows; the
    net comes from the stored transaction whether or not it is deferrable.
    Transactions and per-transaction schedule aggregates meet in one union
    grouped by id, a single shuffle instead of a chain of joins.
    """
    deferred = (F.col("sync_status") == "posted") & F.col("transaction_type").isin(DEFERRED_TYPES) \
        & (F.col("registration_years") > 0)
    side = txns.select(
        F.col("id").alias("transaction_id"),
        F.when(deferred, F.col("registration_years") * 12).cast("int").alias("expected_months"),
        F.col("amount_excl_vat").alias("net_amount"),
        F.lit(None).cast("bigint").alias("schedule_rows"),
        F.lit(None).cast("bigint").alias("distinct_months"),
        F.lit(None).cast(MONEY_SUM).alias("scheduled_total"))
    stored = schedules.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("schedule_rows"),
        F.count_distinct("recognition_month").alias("distinct_months"),
        F.sum("monthly_amount").cast(MONEY_SUM).alias("scheduled_total"),
    ).select("transaction_id", F.lit(None).cast("int").alias("expected_months"),
             F.lit(None).cast(MONEY).alias("net_amount"), "schedule_rows", "distinct_months",
             "scheduled_total")
    both = side.unionByName(stored).groupBy("transaction_id").agg(
        *[F.max(c).alias(c) for c in ["expected_months", "net_amount", "schedule_rows",
                                      "distinct_months", "scheduled_total"]])
    has_rows = F.col("schedule_rows").isNotNull()
    issue = [
        F.when(F.col("expected_months").isNotNull() & ~has_rows, F.lit("missing")),
        F.when(F.col("expected_months").isNull() & has_rows, F.lit("orphan")),
        F.when(F.col("schedule_rows") > F.col("distinct_months"), F.lit("duplicate_month")),
        F.when(F.col("expected_months").isNotNull()
               & ~F.col("expected_months").eqNullSafe(F.coalesce("distinct_months", F.lit(0))),
               F.lit("count")),
        F.when(F.col("expected_months").isNotNull() & F.col("scheduled_total").isNotNull()
               & (F.abs(F.col("scheduled_total") - F.col("net_amount"))
                  > F.lit(0.005).cast("decimal(4,3)") * F.col("expected_months")),
               F.lit("total")),
    ]
    out = both.select(
        "transaction_id", "expected_months",
        F.coalesce(F.col("schedule_rows"), F.lit(0)).cast("bigint").alias("schedule_rows"),
        F.coalesce(F.col("distinct_months"), F.lit(0)).cast("bigint").alias("distinct_months"),
        "scheduled_total", "net_amount",
        F.array_compact(F.array(*issue)).alias("issues"))
    return out.where(F.size("issues") > 0)


def deferred_balance(schedules: DataFrame, mappings: DataFrame, as_of: dt.date) -> DataFrame:
    """Per registrar: scheduled revenue due by a date and still deferred after it."""
    later = F.col("recognition_month") > _as_date(as_of)
    per_registrar = schedules.groupBy("registrar_id").agg(
        F.coalesce(F.sum(F.when(~later, F.col("monthly_amount"))),
                   F.lit(0)).cast(MONEY_SUM).alias("due_amount"),
        F.coalesce(F.sum(F.when(later, F.col("monthly_amount"))),
                   F.lit(0)).cast(MONEY_SUM).alias("deferred_amount"),
        F.count(F.when(later, F.lit(1))).alias("deferred_months"),
        F.count_distinct(F.when(later, F.col("transaction_id"))).alias("open_transactions"),
    )
    names = one_per_registrar(mappings).select("registrar_id", "registrar_name")
    return per_registrar.join(names, "registrar_id", "left").select(
        "registrar_id", "registrar_name", "due_amount", "deferred_amount",
        "deferred_months", "open_transactions")


def revenue_rollforward(schedules: DataFrame) -> DataFrame:
    """Monthly opening, added, released and closing deferred balance.

    A row sits in the closing balance of every month from the month it was
    created up to the month before its recognition month. Each row therefore
    emits two events, +amount at its creation month and -amount at its
    recognition month (neither when it was due on creation), and a running sum
    of the monthly changes over the calendar gives the closing balance. One
    scan, one aggregation by month; only the per-month table (one row per
    month) reaches the ordered window.
    """
    created = month_start(F.col("created_at"))
    due = F.col("recognition_month")
    amount = F.col("monthly_amount")
    zero = F.lit(0).cast(MONEY_SUM)
    stays = due > created
    events = F.array(
        F.struct(created.alias("month"), amount.cast(MONEY_SUM).alias("added"),
                 F.when(stays, amount).otherwise(zero).cast(MONEY_SUM).alias("delta")),
        F.struct(F.when(stays, due).alias("month"), zero.alias("added"),
                 (-amount).cast(MONEY_SUM).alias("delta")))
    per_month = schedules.select(F.explode(events).alias("e")).where(
        F.col("e.month").isNotNull()).groupBy("e.month").agg(
        F.sum("e.added").alias("added"), F.sum("e.delta").alias("delta"))
    # Every creation month has an event row, and so has every later
    # recognition month, so the calendar runs from the first to the last
    # event month; months between two event months are filled in with no
    # change. The windows below run over this
    # table of one row per month, not over the schedules.
    by_month = Window.orderBy("month")
    gap_end = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.col("month"))
    spans = per_month.select("month", "added", "delta", gap_end.alias("gap_end"))
    filled = spans.select(
        "added", "delta", F.posexplode(F.sequence(F.col("month"), F.col("gap_end"),
                                                  F.expr("interval 1 month"))).alias("i", "month"))
    months = filled.select(
        "month", F.when(F.col("i") == 0, F.col("added")).otherwise(zero).alias("added"),
        F.when(F.col("i") == 0, F.col("delta")).otherwise(zero).alias("delta"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = months.select("month", "added", F.sum("delta").over(running).cast(MONEY_SUM)
                        .alias("closing"))
    opening = F.coalesce(F.lag("closing").over(Window.orderBy("month")), zero)
    out = out.select("month", opening.cast(MONEY_SUM).alias("opening"),
                     F.col("added").cast(MONEY_SUM).alias("added"), "closing")
    return out.select(
        period_label(F.col("month")).alias("period"), "opening", "added",
        (F.col("opening") + F.col("added") - F.col("closing")).cast(MONEY_SUM).alias("released"),
        "closing",
    )


def backdated(deferred: DataFrame) -> DataFrame:
    """Deferrable transactions stored after some of their months had begun.

    Month i of the schedule starts on the first of the month i months after
    the top-up month; it has begun by the storing date when i is at most the
    whole months between the top-up month and the storing month.
    """
    months = (F.col("registration_years") * 12).cast("int")
    stored_day = F.to_date("created_at")
    elapsed = F.months_between(F.trunc(stored_day, "MM"), month_start(F.col("top_up_date")))
    late = F.least(F.greatest(elapsed.cast("int"), F.lit(0)), months)
    return (
        deferred
        .select("id", "source_ref", "registrar_id", "top_up_date", "created_at",
                F.datediff(stored_day, F.to_date("top_up_date")).alias("days_late"),
                late.alias("late_months"),
                (late * monthly_amount(F.col("amount_excl_vat"), months))
                .cast(MONEY_SUM).alias("late_amount"))
        .where(F.col("late_months") > 0)
    )
