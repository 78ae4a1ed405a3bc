"""The dashboard measures against a tally of the rows in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from accrual.plans.transactions import transaction_stats
from accrual.sources.tables import read_table


def test_transaction_stats_equal_a_tally(spark, small):
    today = dt.date(2026, 3, 31)
    rows = read_table(spark, small, "billing_txns").collect()
    states = Counter(r.sync_status for r in rows)
    found = transaction_stats(spark, small, today).first()
    assert found["total"] == len(rows)
    for state in ("posted", "pending", "processing", "failed", "dead"):
        assert found[state] == states[state]
    assert found["total_amount"] == sum(r.amount for r in rows)
    assert found["total_posted_amount"] == sum(r.amount for r in rows if r.sync_status == "posted")
    assert found["today_count"] == sum(r.top_up_date.date() == today for r in rows)
    assert found["type_refund"] == sum(r.transaction_type == "Refund" for r in rows)
