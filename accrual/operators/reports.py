"""Income reports over recognized schedule rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrual.functions.dates import period_label
from accrual.operators.mappings import one_per_registrar
from accrual.schemas import MONEY_SUM

UNSPECIFIED = "Unspecified"


def recognized(schedules: DataFrame, year: int | None = None,
               registrar_id: str | None = None) -> DataFrame:
    """Recognized rows, optionally of one calendar year and one registrar.

    The year is a date range on recognition_month, which Parquet can use for
    row-group skipping, unlike ``year(col) = y``.
    """
    out = schedules.where(F.col("is_recognized"))
    if year is not None:
        out = out.where(
            (F.col("recognition_month") >= F.lit(dt.date(year, 1, 1)))
            & (F.col("recognition_month") < F.lit(dt.date(year + 1, 1, 1))))
    if registrar_id is not None:
        out = out.where(F.col("registrar_id") == F.lit(registrar_id))
    return out


def income_by_period(schedules: DataFrame, year: int | None = None,
                     registrar_id: str | None = None) -> DataFrame:
    """Recognized income and entry count per month, registrar and package."""
    month = F.col("recognition_month")
    return (
        recognized(schedules, year, registrar_id)
        .groupBy(F.year(month).alias("year"), F.month(month).alias("month"),
                 "registrar_id", "package_name")
        .agg(F.count(F.lit(1)).alias("entry_count"),
             F.sum("monthly_amount").cast(MONEY_SUM).alias("recognized_amount"))
        .select(F.format_string("%04d-%02d", "year", "month").alias("period"),
                "year", "month", "registrar_id", "package_name", "entry_count",
                "recognized_amount")
    )


def income_report(schedules: DataFrame, year: int | None = None,
                  registrar_id: str | None = None) -> DataFrame:
    """Income by period with a year-to-date running total.

    Rows of a year are ordered by month, registrar and package (null first);
    ``cumulative_ytd`` sums recognized income up to and including the row.

    The running total is split in two so that no task holds a whole year: a
    window per (year, month) gives the running sum inside the month, and the
    totals of earlier months of the year come from a per-month table (one row
    per month) that is joined back.
    """
    return running_ytd(income_by_period(schedules, year, registrar_id))


def running_ytd(periods: DataFrame) -> DataFrame:
    """Add ``cumulative_ytd`` to rows of ``income_by_period``.

    Reads ``periods`` twice (rows and per-month totals), so callers pass a
    materialized aggregate when the schedules should be scanned only once.
    """
    in_month = (Window.partitionBy("year", "month")
                .orderBy(F.col("registrar_id").asc_nulls_first(),
                         F.col("package_name").asc_nulls_first())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    month_totals = periods.groupBy("year", "month").agg(
        F.sum("recognized_amount").alias("month_total"))
    earlier = (Window.partitionBy("year").orderBy("month")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = month_totals.select(
        "year", "month",
        F.coalesce(F.sum("month_total").over(earlier), F.lit(0)).alias("before_month"))
    return (
        periods
        .withColumn("in_month", F.sum("recognized_amount").over(in_month))
        .join(before, ["year", "month"], "inner")
        .select("period", "year", "month", "registrar_id", "package_name", "entry_count",
                "recognized_amount",
                (F.col("before_month") + F.col("in_month")).cast(MONEY_SUM)
                .alias("cumulative_ytd"))
    )


def income_by_registrar(schedules: DataFrame, mappings: DataFrame,
                        year: int | None = None) -> DataFrame:
    """Recognized income per registrar, largest first, with the mapped name.

    Aggregates before the join, so the dimension meets one row per registrar.
    """
    totals = recognized(schedules, year).groupBy("registrar_id").agg(
        F.sum("monthly_amount").cast(MONEY_SUM).alias("total_recognized"))
    named = totals.join(one_per_registrar(mappings).select("registrar_id", "registrar_name"),
                        "registrar_id", "left")
    order = Window.orderBy(F.col("total_recognized").desc(), F.col("registrar_id").asc())
    return named.select(F.row_number().over(order).cast("bigint").alias("rank"),
                        "registrar_id", "registrar_name", "total_recognized")


def _by_package(schedules: DataFrame, distinct_count: F.Column) -> DataFrame:
    totals = recognized(schedules).groupBy("package_name").agg(
        F.sum("monthly_amount").cast(MONEY_SUM).alias("total_recognized"),
        distinct_count.alias("transaction_count"))
    order = Window.orderBy(F.col("total_recognized").desc(),
                           F.col("package_name").asc_nulls_last())
    return totals.select(
        F.row_number().over(order).cast("bigint").alias("rank"),
        F.coalesce(F.col("package_name"), F.lit(UNSPECIFIED)).alias("package_name"),
        "total_recognized", "transaction_count")


def income_by_package(schedules: DataFrame) -> DataFrame:
    """Recognized income and exact distinct transactions per package, all years.

    The null package is labelled after grouping, so it stays apart from a
    package literally named ``Unspecified``.
    """
    return _by_package(schedules, F.count_distinct("transaction_id"))


def approx_income_by_package(schedules: DataFrame) -> DataFrame:
    """``income_by_package`` with an estimated count of distinct transactions.

    One sketch of fixed size per package is merged map-side, so no row per
    (package, transaction) is shuffled and the schedules are read once.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("transaction_id", 14))
    rows = recognized(schedules).groupBy("package_name").agg(
        F.sum("monthly_amount").cast(MONEY_SUM).alias("total_recognized"),
        sketch.cast("double").alias("transaction_count_est"))
    order = Window.orderBy(F.col("total_recognized").desc(),
                           F.col("package_name").asc_nulls_last())
    return rows.select(
        F.row_number().over(order).cast("bigint").alias("rank"),
        F.coalesce(F.col("package_name"), F.lit(UNSPECIFIED)).alias("package_name"),
        "total_recognized", "transaction_count_est")


def income_total(schedules: DataFrame, year: int, registrar_id: str | None = None) -> DataFrame:
    """Recognized income of one calendar year; 0.00 when there is none."""
    return recognized(schedules, year, registrar_id).agg(
        F.coalesce(F.sum("monthly_amount"), F.lit(0)).cast(MONEY_SUM).alias("total_recognized")
    ).select(F.lit(year).cast("int").alias("year"), "total_recognized")


def package_share(schedules: DataFrame) -> DataFrame:
    """Each package's whole-percent share of all recognized income."""
    packages = income_by_package(schedules)
    grand = F.sum("total_recognized").over(Window.partitionBy())
    share = F.round(F.try_divide(F.col("total_recognized") * 100, grand), 0)
    return packages.select("rank", "package_name", "total_recognized",
                           F.when(grand != 0, share).cast("int").alias("share_pct"))


def income_trend(schedules: DataFrame, months: int = 12) -> DataFrame:
    """Recognized income of the latest months that have any, oldest first."""
    per_month = recognized(schedules).groupBy(
        F.trunc("recognition_month", "MM").alias("month")).agg(
        F.sum("monthly_amount").cast(MONEY_SUM).alias("amount"))
    latest = per_month.orderBy(F.col("month").desc()).limit(months)
    return latest.select(
        F.row_number().over(Window.orderBy("month")).cast("int").alias("position"),
        period_label(F.col("month")).alias("period"),
        F.date_format("month", "MMM yyyy").alias("label"),
        "amount")


def registrar_statement(txns: DataFrame, schedules: DataFrame) -> DataFrame:
    """Per registrar and month: top-ups, refunds, posted amount and recognized income.

    Top-ups count by the month of their top-up date, income by its
    recognition month. Both sides are aggregated first and then meet in one
    union grouped by (registrar, month), so a registrar with a large share of
    the rows is reduced map-side before the shuffle.
    """
    zero = F.lit(0).cast(MONEY_SUM)
    topups = txns.groupBy("registrar_id",
                          F.trunc(F.to_date("top_up_date"), "MM").alias("month")).agg(
        F.count(F.lit(1)).alias("topup_count"),
        F.sum("amount").cast(MONEY_SUM).alias("gross_amount"),
        F.sum(F.when(F.col("transaction_type") == "Refund", F.col("amount")).otherwise(zero))
        .cast(MONEY_SUM).alias("refund_amount"),
        F.sum(F.when(F.col("sync_status") == "posted", F.col("amount")).otherwise(zero))
        .cast(MONEY_SUM).alias("posted_amount"),
    ).withColumn("recognized_amount", zero)
    income = recognized(schedules).groupBy(
        "registrar_id", F.trunc("recognition_month", "MM").alias("month")).agg(
        F.sum("monthly_amount").cast(MONEY_SUM).alias("recognized_amount")).select(
        "registrar_id", "month", F.lit(0).cast("bigint").alias("topup_count"),
        zero.alias("gross_amount"), zero.alias("refund_amount"), zero.alias("posted_amount"),
        "recognized_amount")
    both = topups.unionByName(income).groupBy("registrar_id", "month").agg(
        *[F.sum(c).alias(c) for c in ["topup_count", "gross_amount", "refund_amount",
                                      "posted_amount", "recognized_amount"]])
    return both.select(
        "registrar_id", period_label(F.col("month")).alias("period"),
        F.col("topup_count").cast("bigint").alias("topup_count"),
        *[F.col(c).cast(MONEY_SUM).alias(c) for c in ["gross_amount", "refund_amount",
                                                      "posted_amount", "recognized_amount"]])


def income_restatement(schedules: DataFrame) -> DataFrame:
    """Per month, income as reported when it ended and what was recognized for it later.

    A row counts as late when it was recognized after its month, or at an
    unknown time.
    """
    next_month = F.add_months(F.trunc("recognition_month", "MM"), 1).cast("timestamp_ntz")
    late = F.col("recognized_at").isNull() | (F.col("recognized_at") >= next_month)

    def total(rows: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(rows, F.col("monthly_amount"))), F.lit(0)).cast(MONEY_SUM)

    return schedules.where("is_recognized").groupBy(period_label("recognition_month").alias("period")).agg(
        total(~late).alias("reported_amount"), total(late).alias("late_amount"),
        total(F.lit(True)).alias("current_amount"),
        F.count_distinct(F.when(late, F.col("transaction_id"))).alias("late_transactions"),
        F.max(F.when(late, F.col("recognized_at"))).alias("last_change"))
