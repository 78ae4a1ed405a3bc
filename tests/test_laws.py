"""Laws the jobs and reports must keep, checked on the stored tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from accrual.operators import posting as posting_ops
from accrual.operators import revenue
from accrual.plans import income, jobs
from accrual.sources.sinks import read_runs
from accrual.sources.tables import read_table
from tests.oracle import assert_same

AS_OF = dt.datetime(2026, 6, 15)


def test_reingesting_own_result_appends_nothing(spark, medium, tmp_path):
    out = str(tmp_path / "intake")
    requests = read_table(spark, medium, "topup_requests")
    stored = read_table(spark, medium, "billing_txns")
    jobs.ingest_job(requests, stored, out, 1)
    with_own = jobs.current_transactions(stored, out)
    second = jobs.ingest_job(requests, with_own, out, 2)
    assert second.count() == 0
    receipts = read_runs(spark, os.path.join(out, "receipts")).where("run_id = 2")
    assert receipts.where("outcome = 'new'").count() == 0


@pytest.mark.parametrize("year", [2024, 2025, 2026])
def test_last_running_total_equals_year_total(spark, medium, year):
    report = income.income_report(spark, medium, year=year)
    last = report.orderBy(F.col("month").desc(), F.col("registrar_id").desc(),
                          F.col("package_name").desc_nulls_last()).first()
    total = income.income_total(spark, medium, year=year).first()["total_recognized"]
    assert (last["cumulative_ytd"] if last else 0) == total


def test_filtered_report_matches_sql(spark, medium):
    registrar = read_table(spark, medium, "revenue_schedules").groupBy("registrar_id").count() \
        .orderBy(F.desc("count"), "registrar_id").first()["registrar_id"]
    sql = f"""
        WITH p AS (
            SELECT CAST(year(recognition_month) AS INTEGER) AS year,
                   CAST(month(recognition_month) AS INTEGER) AS month, registrar_id, package_name,
                   count(*) AS entry_count, CAST(sum(monthly_amount) AS DECIMAL(28, 2)) AS recognized_amount
            FROM revenue_schedules
            WHERE is_recognized AND year(recognition_month) = 2025 AND registrar_id = '{registrar}'
            GROUP BY ALL)
        SELECT strftime(make_date(year, month, 1), '%Y-%m') AS period, year, month, registrar_id,
               package_name, entry_count, recognized_amount,
               CAST(sum(recognized_amount) OVER (PARTITION BY year ORDER BY month, registrar_id,
                    package_name ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                    AS DECIMAL(28, 2)) AS cumulative_ytd
        FROM p"""
    assert assert_same(income.income_report(spark, medium, year=2025, registrar_id=registrar),
                       medium, sql) > 0


def test_posted_deferrable_rows_get_their_whole_schedule(spark, medium):
    txns = read_table(spark, medium, "billing_txns")
    assessed = posting_ops.attempt(posting_ops.pending(txns),
                                   read_table(spark, medium, "registrar_mappings"),
                                   read_table(spark, medium, "ledger_errors"))
    schedules = posting_ops.post_schedules(assessed, AS_OF)
    per = schedules.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("monthly_amount").alias("total"),
        F.first("total_amount").alias("net"), F.first("total_months").alias("months"))
    assert per.where("n <> months").count() == 0
    assert per.where("abs(total - net) > 0.005 * months").count() == 0
    expected = revenue.deferrable(assessed.where("posts").withColumn(
        "sync_status", F.lit("posted"))).count()
    assert per.count() == expected


def test_results_do_not_depend_on_partitioning(spark, medium):
    def snapshot():
        return sorted(map(tuple, income.income_report(spark, medium).collect()), key=str)

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = snapshot()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
