"""Queries whose rules are sequential, checked against step-by-step Python."""

import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from accrual.plans import admin, income
from tests import intake_model as model


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "sf0.1", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_replay_mapping_edits_applies_edits_one_by_one(spark, folder):
    current = {m["id"]: dict(m) for m in table(folder, "registrar_mappings")}
    for e in sorted(table(folder, "mapping_edits"), key=lambda e: e["seq"]):
        if e["id"] is None:
            if all(m["registrar_id"] != e["registrar_id"] for m in current.values()):
                current[e["seq"]] = dict(
                    id=e["seq"], registrar_id=e["registrar_id"], registrar_name=e["registrar_name"],
                    account_id=e["account_id"], account_name=e["account_name"], is_active=True,
                    created_at=e["submitted_at"], updated_at=e["submitted_at"])
        elif e["id"] in current:
            current[e["id"]].update(
                registrar_name=e["registrar_name"], account_id=e["account_id"],
                account_name=e["account_name"], is_active=bool(e["is_active"]),
                updated_at=e["submitted_at"])
    got = {r["id"]: r.asDict() for r in admin.replay_mapping_edits(spark, folder).collect()}
    assert got == current


def test_approximate_distinct_counts_within_five_percent(spark, folder):
    exact = {r["rank"]: r for r in income.income_by_package(spark, folder).collect()}
    approx = income.approx_income_by_package(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r["rank"]]
        assert (r["package_name"], r["total_recognized"]) == (e["package_name"],
                                                              e["total_recognized"])
        assert abs(r["transaction_count_est"] - e["transaction_count"]) <= \
            0.05 * e["transaction_count"]


def test_append_audit_stored_form(spark, odd):
    appended = admin.append_audit(spark, odd).collect()
    source = table(odd, "audit_logs")
    assert len(appended) == len(source)
    assert len({r["id"] for r in appended}) == len(appended)
    assert min(r["id"] for r in appended) > max(r["id"] for r in source)
    for r in appended:
        assert r["performed_by"] not in (None, "")
        assert r["entity_type"] != "" and r["entity_id"] != "" and r["ip_address"] != ""
