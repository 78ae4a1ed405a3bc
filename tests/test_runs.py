"""Jobs stopped at any table, streams stopped between steps, and folders shared by streams."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from accrual.plans import jobs, posting
from accrual.schemas import TABLES
from accrual.sources import runs
from accrual.sources.tables import read_table
from accrual.streaming import jobs as streams
from tests.test_jobs import rows, split_table

AS_OF = dt.datetime(2026, 7, 1)
INPUTS = ["topup_requests", "billing_txns", "registrar_mappings", "ledger_errors", "revenue_schedules"]


class Stopped(Exception):
    pass


# Jobs and the tables after which they stop once; None is just before they finish.
PLACES = {("ingest", "billing_txns"), ("ingest", None), ("retry", "ledger_documents"), ("post", "revenue_schedules"),
          ("post", None), ("recognition", "recognized_schedules")}


@pytest.fixture
def stops(monkeypatch):
    """Makes jobs stop once at each of these places."""
    left = set(PLACES)
    write, finish = runs.Run.write, runs.Run.finish

    def stop(run, table):
        if (run.job, table) in left:
            left.remove((run.job, table))
            raise Stopped(f"{run.job} at {table}")

    def stopping_write(run, rows, table):
        write(run, rows, table)
        stop(run, table)

    def stopping_finish(run, last_audit_id=None):
        stop(run, None)
        finish(run, last_audit_id)

    monkeypatch.setattr(runs.Run, "write", stopping_write)
    monkeypatch.setattr(runs.Run, "finish", stopping_finish)
    return left


def until_done(step):
    while True:
        try:
            return step()
        except Exception as error:  # a stream wraps what its function raises
            if "Stopped" not in f"{type(error).__name__} {error}":
                raise


def tables_of(spark, out):
    """Finished rows of every table, without ids that tell nothing and without the run."""
    found = {}
    for name in sorted(set(os.listdir(out)) - {runs.LOG}):
        df = runs.finished_rows(spark, out, name)
        columns = [c for c in df.columns if c not in ("run_id", "job") and (name, c) != ("audit_logs", "id")]
        found[name] = sorted(map(str, df.select(*columns).collect()))
    return found


def test_catch_up_with_stops_equals_one_run(spark, small, tmp_path, stops):
    inputs = [read_table(spark, small, name) for name in INPUTS]
    stopped, whole = str(tmp_path / "stopped"), str(tmp_path / "whole")
    report = until_done(lambda: posting.catch_up_job(*inputs, stopped, 1, AS_OF))
    assert not stops
    again = posting.catch_up_job(*inputs, whole, 1, AS_OF)
    assert sorted(map(str, report.collect())) == sorted(map(str, again.collect()))
    assert tables_of(spark, stopped) == tables_of(spark, whole)
    ids = runs.finished_rows(spark, stopped, "audit_logs").select("id")
    assert ids.distinct().count() == ids.count() > 0


def land(folder, target, name, parts):
    """The folder's tables, with one of them split into files that land in turn."""
    for other in TABLES:
        if other != name:
            os.symlink(os.path.join(folder, f"{other}.parquet"), os.path.join(target, f"{other}.parquet"))
    return split_table(folder, name, target, parts)


def test_recognition_stream_does_not_depend_on_batches(spark, small, tmp_path, stops):
    landing, out = tmp_path / "in", str(tmp_path / "out")
    landing.mkdir()
    firings = pq.read_table(os.path.join(small, "recognition_runs.parquet")).sort_by("run_at")
    land(small, str(landing), "recognition_runs", 1)
    table = landing / "recognition_runs.parquet"
    size = -(-firings.num_rows // 3)
    for k in range(3):
        pq.write_table(firings.slice(k * size, size), table / "part-000.parquet" if k == 0 else table / f"part-{k:03d}.parquet")
        os.utime(table / f"part-{k:03d}.parquet", (1_700_000_000 + k, 1_700_000_000 + k))

    def run():
        streams.start_recognition_stream(spark, str(landing), out, str(tmp_path / "checkpoint"),
                                         max_files_per_trigger=1).awaitTermination()

    until_done(run)
    once = streams.stream_recognize_revenue(spark, small)
    found = runs.finished_rows(spark, out, "recognized_schedules")
    assert rows(found, "transaction_id", "recognition_month", "recognized_at") == rows(
        once, "transaction_id", "recognition_month", "recognized_at")
    events = runs.finished_rows(spark, out, "audit_logs")
    assert events.count() == found.select("recognized_at").distinct().count() > 1
