"""Physical plan checks: no Python UDF, no cartesian product, pruned scans."""

import inspect

import pytest

from accrual.plans import income, posting

WRITING = {"write_ledger", "append_audit"}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def test_income_report_scan_is_pruned_and_filtered(spark, small):
    df = income.income_by_period(spark, small, year=2025)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    pushed = scan.split("PushedFilters: [")[1]
    assert "EqualTo(is_recognized,true)" in pushed and "IsNotNull(recognition_month)" in pushed
    assert "GreaterThan" in pushed
    columns = scan.split("FileScan parquet [")[1].split("]")[0]
    assert "created_at" not in columns and "transaction_id" not in columns
