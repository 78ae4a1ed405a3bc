"""Named income and revenue queries over a folder of stored tables.

Each function takes a session and the folder holding the tables, reads what it
needs with declared schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accrual.functions.dates import wall_clock
from accrual.operators import reports, revenue
from accrual.plans import jobs
from accrual.session import fresh_folder, materialize
from accrual.sources.tables import read_table

# Date used by the schedule queries when no run date is given.
DEFAULT_AS_OF = dt.datetime(2026, 6, 15)


def _schedules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "revenue_schedules")


def income_by_period(spark: SparkSession, folder: str, year: int | None = None,
                     registrar_id: str | None = None) -> DataFrame:
    return reports.income_by_period(_schedules(spark, folder), year, registrar_id)


def income_report(spark: SparkSession, folder: str, year: int | None = None,
                  registrar_id: str | None = None) -> DataFrame:
    """The monthly income report with a year-to-date running total.

    The per-period aggregate is computed once into the checkpoint folder, so
    the schedules are scanned once; the running total then works on the
    aggregate, whose size is bounded by months x registrars x packages.
    """
    periods = reports.income_by_period(_schedules(spark, folder), year, registrar_id)
    return reports.running_ytd(materialize(periods, "income-periods"))


def income_by_registrar(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    return reports.income_by_registrar(
        _schedules(spark, folder), read_table(spark, folder, "registrar_mappings"), year)


def income_by_package(spark: SparkSession, folder: str) -> DataFrame:
    return reports.income_by_package(_schedules(spark, folder))


def approx_income_by_package(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_income_by_package(_schedules(spark, folder))


def income_total(spark: SparkSession, folder: str, year: int = 2025,
                 registrar_id: str | None = None) -> DataFrame:
    return reports.income_total(_schedules(spark, folder), year, registrar_id)


def package_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.package_share(_schedules(spark, folder))


def income_trend(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    return reports.income_trend(_schedules(spark, folder), months)


def _txns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "billing_txns")


def deferrable_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.deferrable(_txns(spark, folder)).select(
        "id", "registrar_id", "transaction_type", "amount_excl_vat", "registration_years",
        "top_up_date")


def revenue_schedule(spark: SparkSession, folder: str, out: str | None = None, run_id: int = 1,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write the schedule of every deferrable transaction, once each; returns the months written."""
    rows = jobs.schedule_job(_txns(spark, folder), _schedules(spark, folder).limit(0),
                             out or fresh_folder(spark, "schedules"), run_id, as_of)
    return rows.select("transaction_id", "recognition_month", *[
        c for c in rows.columns if c not in ("transaction_id", "recognition_month", "created_at")])


def append_missing_schedules(spark: SparkSession, folder: str,
                             restored_to: dt.datetime | None = dt.datetime(2026, 1, 1),
                             out: str | None = None, run_id: int = 1,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write the schedules lost when the schedule table was restored from a backup.

    The backup holds the rows created before ``restored_to``; None stands for
    a table that lost nothing.
    """
    kept = _schedules(spark, folder)
    if restored_to is not None:
        kept = kept.where(F.col("created_at") < wall_clock(restored_to))
    return jobs.schedule_job(_txns(spark, folder), kept, out or fresh_folder(spark, "schedules"),
                             run_id, as_of).drop("created_at")


def recognize_due_revenue(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                          out: str | None = None, run_id: int = 1) -> DataFrame:
    """Run the nightly recognition at ``as_of``; returns the schedule rows that it flagged."""
    return jobs.recognition_job(_schedules(spark, folder), out or fresh_folder(spark, "recognition"),
                                run_id, as_of, read_table(spark, folder, "audit_logs"))


def income_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return reports.income_restatement(_schedules(spark, folder))


def recognition_backfill(spark: SparkSession, folder: str,
                         start: dt.date = dt.date(2026, 4, 1),
                         end: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    return revenue.recognition_backfill(_schedules(spark, folder), start, end)


def schedule_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.schedule_integrity(_txns(spark, folder), _schedules(spark, folder))


def deferred_revenue_balance(spark: SparkSession, folder: str,
                             as_of: dt.date = dt.date(2026, 6, 15)) -> DataFrame:
    return revenue.deferred_balance(
        _schedules(spark, folder), read_table(spark, folder, "registrar_mappings"), as_of)


def revenue_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_rollforward(_schedules(spark, folder))


def backdated_topups(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.backdated(revenue.deferrable(_txns(spark, folder)))


def registrar_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statement lines per registrar: top-ups, refunds, posted and recognized."""
    return reports.registrar_statement(_txns(spark, folder), _schedules(spark, folder))
