"""Named transaction feed, dashboard and health queries over stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from accrual.operators import feeds, reconciliation
from accrual.plans import jobs
from accrual.schemas import FEED_COLUMNS
from accrual.session import fresh_folder
from accrual.sources.tables import read_table


def _txns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "billing_txns")


def filter_transactions(spark: SparkSession, folder: str, status: str | None = "failed",
                        transaction_type: str | None = None, start=dt.date(2025, 1, 1),
                        end=dt.date(2025, 12, 31)) -> DataFrame:
    return feeds.filter_transactions(_txns(spark, folder), status, transaction_type, start,
                                     end).select(*FEED_COLUMNS)


def search_transactions(spark: SparkSession, folder: str, text: str = "ka_o") -> DataFrame:
    return feeds.search_transactions(_txns(spark, folder), text).select(
        "id", "source_ref", "registrar_name", "domain_name")


def transaction_page(spark: SparkSession, folder: str, page: int = 1, limit: int = 20,
                     **filters) -> DataFrame:
    return feeds.transaction_page(_txns(spark, folder), page, limit, **filters)


def recent_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's eight most recently stored transactions."""
    return feeds.transaction_page(_txns(spark, folder), 1, 8).select(
        "position", "id", "source_ref", "registrar_name", "transaction_type", "amount",
        "sync_status", "created_at")


def transaction_page_counts(spark: SparkSession, folder: str, limit: int = 20,
                            **filters) -> DataFrame:
    return feeds.page_counts(feeds.feed(_txns(spark, folder), **filters), limit)


def transaction_stats(spark: SparkSession, folder: str,
                      as_of: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    return feeds.transaction_stats(_txns(spark, folder), as_of)


def daily_topup_totals(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.daily_topup_totals(_txns(spark, folder))


def backlog_by_registrar(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.backlog_by_registrar(_txns(spark, folder))


def stuck_transactions(spark: SparkSession, folder: str,
                       as_of: dt.datetime = dt.datetime(2026, 4, 1),
                       threshold_hours: int = 24) -> DataFrame:
    return feeds.stuck_transactions(_txns(spark, folder), as_of, threshold_hours)


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.dead_letters(_txns(spark, folder), read_table(spark, folder,
                                                               "registrar_mappings"))


def unmapped_registrars(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.unmapped_registrars(_txns(spark, folder),
                                     read_table(spark, folder, "registrar_mappings"))


def posting_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.posting_reconciliation(_txns(spark, folder))


def transaction_conformance(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.transaction_conformance(_txns(spark, folder))


def upgrade_legacy_transactions(spark: SparkSession, folder: str, out: str | None = None,
                                run_id: int = 1) -> DataFrame:
    """Write the transactions table with the later schema's defaults; returns it as written."""
    return jobs.upgrade_job(_txns(spark, folder), out or fresh_folder(spark, "upgrade"), run_id)


def monthly_vat_summary(spark: SparkSession, folder: str) -> DataFrame:
    """VAT collected on posted top-ups per month, with the effective rate."""
    return feeds.monthly_vat_summary(_txns(spark, folder))


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Where the documents exported by the ledger and the stored transactions disagree."""
    return reconciliation.ledger_reconciliation(_txns(spark, folder),
                                                read_table(spark, folder, "ledger_documents"))


def audit_trail_check(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose audit trail misses events or tells of a double posting."""
    return reconciliation.audit_trail_check(_txns(spark, folder), read_table(spark, folder, "audit_logs"))


def probable_double_topups(spark: SparkSession, folder: str, hours: int = 24) -> DataFrame:
    """Top-ups probably charged twice, which no check of references can catch."""
    return feeds.probable_double_topups(_txns(spark, folder), hours)
