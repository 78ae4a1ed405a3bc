"""Comparisons with the ledger and the audit trail, and restored schedules, on rows written by hand."""

import datetime as dt
from decimal import Decimal

from accrual.operators import reconciliation, reports
from accrual.plans import income
from accrual.schemas import TABLES
from accrual.sources.sinks import read_runs
from tests.test_cases import txn, txns

DAY = dt.datetime(2025, 6, 2)


def document(number, reference, gross="6450.00", tax="450.00", net="6000.00"):
    return number, reference, DAY, Decimal(gross), Decimal(tax), Decimal(net), DAY


def test_ledger_reconciliation(spark):
    stored = txns(spark, *[txn(id=i, source_ref=f"T-{i}", sync_status=status) for i, status in enumerate(
        ["posted", "posted", "failed", "posted", "posted"], start=1)])
    documents = spark.createDataFrame([
        document(10, "T-1"), document(11, "T-3"), document(13, "T-4"), document(12, "T-4", "6451.00"),
        document(14, "t-5"), document(15, None)], TABLES["ledger_documents"])
    found = {(r.transaction_id, r.document_id): (r.document_count, r.ledger_amount, r.issues)
             for r in reconciliation.ledger_reconciliation(stored, documents).collect()}
    one = Decimal("6450.00")
    assert found == {
        (2, None): (0, Decimal("0.00"), ["missing"]),
        (3, 11): (1, one, ["unposted"]),
        (4, 12): (2, Decimal("12901.00"), ["doubled", "amount"]),
        (5, None): (0, Decimal("0.00"), ["missing"]),
        (None, 14): (1, one, ["extra"]),
        (None, 15): (1, one, ["extra"]),
    }


def test_audit_trail_check(spark):
    stored = txns(spark, txn(id=1, sync_status="posted"), txn(id=2, sync_status="posted"),
                  txn(id=3, sync_status="failed", retry_count=2), txn(id=4))
    events = {"1": ["TRANSACTION_RECEIVED", "LEDGER_POST_SUCCESS"],
              "2": ["TRANSACTION_RECEIVED", "LEDGER_POST_SUCCESS", "LEDGER_POST_SUCCESS"],
              "3": ["TRANSACTION_RECEIVED", "LEDGER_POST_SUCCESS", "LEDGER_POST_FAILED"],
              "9": ["LEDGER_POST_FAILED"]}
    told = [(kind, key) for key, kinds in events.items() for kind in kinds]
    trail = spark.createDataFrame([(i, kind, "transaction", key, "", None, "system", None, DAY)
                                   for i, (kind, key) in enumerate(told)], TABLES["audit_logs"])
    found = {r.entity_id: r.issues for r in reconciliation.audit_trail_check(stored, trail).collect()}
    assert found == {"2": ["posted_twice"], "3": ["success_unposted", "failures"], "4": ["received"],
                     "9": ["orphan"]}


def test_income_restatement(spark):
    def month(transaction, recognized_at, done=True):
        return (transaction, "REG-000001", None, None, None, Decimal(120), Decimal(10), 12,
                dt.date(2025, 1, 1), done, recognized_at, DAY)

    rows = spark.createDataFrame([
        month(1, dt.datetime(2025, 1, 31, 23, 59)), month(2, dt.datetime(2025, 2, 1)),
        month(2, dt.datetime(2025, 3, 5)), month(3, None), month(4, None, False)],
        TABLES["revenue_schedules"])
    assert [tuple(r) for r in reports.income_restatement(rows).collect()] == [
        ("2025-01", Decimal(10), Decimal(30), Decimal(40), 2, dt.datetime(2025, 3, 5))]


def test_lost_schedules_are_appended_once(spark, medium, tmp_path):
    out, lost_after = str(tmp_path), dt.datetime(2026, 1, 1)
    kept = {r[0] for r in income._schedules(spark, medium).where(
        f"created_at < '{lost_after}'").select("transaction_id").collect()}
    expected = sorted((r.transaction_id, r.recognition_month, r.monthly_amount)
                      for r in income.revenue_schedule(spark, medium).collect() if r.transaction_id not in kept)
    assert expected
    for run in (1, 1, 2):  # a replay and a later run add nothing
        income.append_missing_schedules(spark, medium, lost_after, out, run)
        written = read_runs(spark, f"{out}/revenue_schedules")
        assert expected == sorted(tuple(r) for r in written.select(
            "transaction_id", "recognition_month", "monthly_amount").collect())
