"""Hand-written cases for the business rules, on rows the tests build.

All payloads, names and references below are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from accrual.operators import feeds, mappings, posting, reports, revenue
from accrual.schemas import TABLES, TXN_COLUMNS

AS_OF = dt.datetime(2026, 6, 15)
SAMPLE = {
    "source_ref": "TXN-000000001", "registrar_id": "REG-000001",
    "registrar_name": "First Registrar", "transaction_type": "Registration",
    "domain_name": "d1.example", "description": "Registration for d1.example",
    "amount": 6450.00, "vat_amount": 450.00, "amount_excl_vat": 6000.00,
    "payment_method": "bank_transfer", "top_up_date": "2025-06-01T10:00:00Z",
    "package_name": "Standard", "registration_years": 1,
}


def requests(spark, bodies, batch=False):
    rows = [(i + 1, dt.datetime(2025, 6, 2, 0, 0, i), "192.0.2.1", batch,
             b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TABLES["topup_requests"])


def txn(**values):
    row = {c: None for c in TXN_COLUMNS}
    row.update(id=1, source_ref="TXN-1", registrar_id="REG-000001",
               registrar_name="First Registrar", transaction_type="Registration",
               description="x", amount=Decimal("6450.00"), vat_amount=Decimal("450.00"),
               amount_excl_vat=Decimal("6000.00"), payment_method="bank_transfer",
               top_up_date=dt.datetime(2025, 6, 1, 10), domain_name="d1.example",
               package_name="Standard", registration_years=1, sync_status="pending",
               retry_count=0, created_at=dt.datetime(2025, 6, 1, 10),
               updated_at=dt.datetime(2025, 6, 1, 10))
    row.update(values)
    return row


def txns(spark, *rows):
    return spark.createDataFrame([tuple(r[c] for c in TXN_COLUMNS) for r in rows],
                                 TABLES["billing_txns"])


def mapping_rows(spark, *rows):
    full = [(i + 1, reg, "First Registrar", 1000 + i, "Receivable", active,
             dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1)) for i, (reg, active) in
            enumerate(rows)]
    return spark.createDataFrame(full, TABLES["registrar_mappings"])


def no_errors(spark):
    return spark.createDataFrame([], TABLES["ledger_errors"])


def schedule_of(spark, **values):
    posted = txns(spark, txn(sync_status="posted", **values))
    return revenue.revenue_schedule(revenue.deferrable(posted)).orderBy("recognition_month")


def test_sample_posts_one_receipt_and_twelve_months(spark):
    assessed = posting.attempt(txns(spark, txn()), mapping_rows(spark, ("REG-000001", True)),
                             no_errors(spark))
    header = posting.ledger_headers(assessed).collect()
    assert len(header) == 1 and header[0]["doc_type"] == 2
    assert (header[0]["total_incl"], header[0]["total_tax"], header[0]["total_excl"]) == (
        Decimal("6450.00"), Decimal("450.00"), Decimal("6000.00"))
    line = posting.ledger_lines(assessed).collect()[0]
    assert line["tax_rate"] == 7.5 and line["quantity"] == 1.0
    months = posting.post_schedules(assessed, AS_OF).orderBy("recognition_month").collect()
    assert [r["monthly_amount"] for r in months] == [Decimal("500.00")] * 12
    assert months[0]["recognition_month"] == dt.date(2025, 7, 1)
    assert months[-1]["recognition_month"] == dt.date(2026, 6, 1)


def test_two_years_give_twenty_four_months(spark):
    rows = schedule_of(spark, amount_excl_vat=Decimal("12000.00"), registration_years=2).collect()
    assert len(rows) == 24 and {r["monthly_amount"] for r in rows} == {Decimal("500.00")}


@pytest.mark.parametrize("net,monthly", [("1000.00", "83.33"), ("200.00", "16.67"),
                                         ("0.18", "0.02"), ("-0.18", "-0.02")])
def test_monthly_amount_is_rounded_half_up_without_adjustment(spark, net, monthly):
    rows = schedule_of(spark, amount_excl_vat=Decimal(net)).collect()
    assert {r["monthly_amount"] for r in rows} == {Decimal(monthly)}


@pytest.mark.parametrize("top_up,first", [(dt.datetime(2025, 1, 31, 12), dt.date(2025, 2, 1)),
                                          (dt.datetime(2025, 12, 31, 23), dt.date(2026, 1, 1))])
def test_schedule_starts_the_month_after(spark, top_up, first):
    assert schedule_of(spark, top_up_date=top_up).first()["recognition_month"] == first


def test_year_boundary_running_total(spark):
    schedule = schedule_of(spark).withColumn("created_at", F.lit(AS_OF).cast("timestamp_ntz"))
    updated, changed = revenue.recognize_due(schedule, dt.datetime(2026, 1, 1))
    assert changed.count() == 7
    report = {r["period"]: r["cumulative_ytd"]
              for r in reports.income_report(updated).collect()}
    assert report["2025-12"] == Decimal("3000.00") and report["2026-01"] == Decimal("500.00")
    _, again = revenue.recognize_due(updated, dt.datetime(2026, 1, 1))
    assert again.count() == 0


def test_vat_on_zero_net_fails_posting(spark):
    assessed = posting.attempt(
        txns(spark, txn(amount=Decimal("107.50"), vat_amount=Decimal("7.50"),
                        amount_excl_vat=Decimal("0.00"))),
        mapping_rows(spark, ("REG-000001", True)), no_errors(spark))
    row = assessed.first()
    assert not row["posts"] and row["error"] == posting.ZERO_NET
    assert posting.ledger_headers(assessed).count() == 0


def test_refund_posts_a_receipt_without_schedule(spark):
    assessed = posting.attempt(txns(spark, txn(transaction_type="Refund")),
                             mapping_rows(spark, ("REG-000001", True)), no_errors(spark))
    assert posting.ledger_headers(assessed).first()["doc_type"] == 2
    assert posting.post_schedules(assessed, AS_OF).count() == 0


def test_dead_letter_then_recovery(spark):
    unmapped = mapping_rows(spark, ("REG-OTHER", True))
    table = txns(spark, txn())
    seen = []
    for attempt_no in range(4):
        candidates = posting.pending(table) if attempt_no == 0 else posting.retry_queue(table)
        assessed = posting.attempt(candidates, unmapped, no_errors(spark))
        table = posting.apply_states(table, posting.attempt_states(assessed, AS_OF))
        row = table.first()
        seen.append((row["sync_status"], row["retry_count"]))
    assert seen == [("failed", 1), ("failed", 2), ("dead", 3), ("dead", 3)]
    settled = posting.settle(txns(spark, txn()), unmapped, no_errors(spark)).first()
    assert (settled["sync_status"], settled["retry_count"], settled["attempts"]) == ("dead", 3, 3)
    mapped = mapping_rows(spark, ("REG-000001", True))
    requests_ = spark.createDataFrame([(1, "ops", AS_OF)], TABLES["retry_requests"])
    requeued = posting.requeue(table, requests_, AS_OF)
    assert requeued.first()["outcome"] == "requeued"
    table = posting.apply_states(table, requeued.select(
        "id", "sync_status", "retry_count", F.lit(None).cast("string").alias("ledger_ref"),
        F.lit(None).cast("timestamp_ntz").alias("posted_at"), "last_error", "updated_at"))
    assert (table.first()["sync_status"], table.first()["retry_count"]) == ("pending", 0)
    assessed = posting.attempt(posting.pending(table), mapped, no_errors(spark))
    assert posting.ledger_headers(assessed).count() == 1
    table = posting.apply_states(table, posting.attempt_states(assessed, AS_OF))
    assert posting.requeue(table, requests_, AS_OF).first()["outcome"] == "refused"


def test_update_without_active_flag_deactivates(spark):
    stored = mapping_rows(spark, ("REG-000001", True))
    edits = spark.createDataFrame(
        [(10, 1, None, "Renamed", 1000, "Receivable", None, "ops@example.test", None,
          dt.datetime(2026, 1, 1))], TABLES["mapping_edits"])
    assert mappings.update_mappings(edits, stored).first()["is_active"] is False
    assert mappings.replay_edits(edits, stored).first()["is_active"] is False


def test_null_and_literal_unspecified_packages_stay_apart(spark):
    rows = [(1, "REG-1", None, None, None, Decimal("1.00"), Decimal("1.00"), 12,
             dt.date(2025, 1, 1), True, None, dt.datetime(2025, 1, 1)),
            (2, "REG-1", None, "Unspecified", None, Decimal("2.00"), Decimal("2.00"), 12,
             dt.date(2025, 1, 1), True, None, dt.datetime(2025, 1, 1))]
    schedules = spark.createDataFrame(rows, TABLES["revenue_schedules"])
    labels = [r["package_name"] for r in reports.income_by_package(schedules).collect()]
    assert labels == ["Unspecified", "Unspecified"]


def test_date_only_upper_bound_excludes_later_that_day(spark):
    table = txns(spark, txn())
    assert feeds.filter_transactions(table, end=dt.date(2025, 6, 1)).count() == 0
    assert feeds.filter_transactions(table, end=dt.date(2025, 6, 2)).count() == 1


@pytest.mark.parametrize("text,hits", [("FIRST", 1), ("d_.example", 1), ("[d]", 0), ("\\", 0),
                                       ("", 1)])
def test_search_pattern_semantics(spark, text, hits):
    table = txns(spark, txn())
    assert feeds.search_transactions(table, text).count() == hits


def test_empty_table_statistics(spark):
    empty = spark.createDataFrame([], TABLES["billing_txns"])
    row = feeds.transaction_stats(empty, dt.date(2026, 3, 31)).first().asDict()
    assert row["total"] == 0 and row["awaiting"] == 0
    assert all(v is None for k, v in row.items() if k not in ("total", "awaiting"))
    assert feeds.page_counts(empty, 20).first()["pages"] == 0


def test_null_payment_method_prints_as_null(spark):
    assessed = posting.attempt(txns(spark, txn(payment_method=None)),
                               mapping_rows(spark, ("REG-000001", True)), no_errors(spark))
    line = posting.ledger_lines(assessed).first()
    assert line["description"] == "Top-Up | First Registrar | null"


def test_repeated_registrar_mapping_still_gives_one_document(spark):
    doubled = mapping_rows(spark, ("REG-000001", True), ("REG-000001", True))
    assessed = posting.attempt(txns(spark, txn()), doubled, no_errors(spark))
    headers = posting.ledger_headers(assessed).collect()
    assert len(headers) == 1 and headers[0]["account_id"] == 1000
