"""Writing jobs and streams: replays write nothing twice, streams equal batch."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from accrual.plans import admin, jobs, posting, transactions
from accrual.sources.sinks import read_runs
from accrual.sources.tables import read_table
from accrual.streaming import jobs as streams

AS_OF = dt.datetime(2026, 6, 15)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def split_table(src_folder, name, dst_folder, parts):
    """Copy a table into ``parts`` files of consecutive rows, as if they landed in turn."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    target = os.path.join(dst_folder, f"{name}.parquet")
    os.makedirs(target)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_refused_batches_are_kept_whole(spark, medium, tmp_path):
    body = '{"transactions": []}'
    requests = spark.createDataFrame([(1, AS_OF, "192.0.2.1", True, body), (2, AS_OF, "192.0.2.1", True, "{")],
                                     read_table(spark, medium, "topup_requests").schema)
    jobs.ingest_job(requests, read_table(spark, medium, "billing_txns"), str(tmp_path), 1)
    assert rows(read_runs(spark, str(tmp_path / "quarantine")), "request_seq", "received_at", "raw_payload") == [
        (1, AS_OF, body), (2, AS_OF, "{")]


def test_posting_replay_writes_one_document_each(spark, medium, tmp_path):
    txns = read_table(spark, medium, "billing_txns")
    maps = read_table(spark, medium, "registrar_mappings")
    errors = read_table(spark, medium, "ledger_errors")
    out = str(tmp_path / "post")
    jobs.post_job(txns, maps, errors, out, 1, AS_OF)
    jobs.post_job(txns, maps, errors, out, 1, AS_OF)
    docs = read_runs(spark, os.path.join(out, "ledger_documents"))
    headers = posting.ledger_headers(spark, medium)
    assert rows(docs, "ledger_id") == rows(headers, "ledger_id")
    states = read_runs(spark, os.path.join(out, "transaction_states"))
    assert rows(states, *posting.posting.STATE_COLUMNS) == rows(
        posting.post_transactions(spark, medium), *posting.posting.STATE_COLUMNS)
    current = jobs.current_transactions(txns, out)
    jobs.post_job(current, maps, errors, out, 2, AS_OF)
    second = read_runs(spark, os.path.join(out, "ledger_documents")).where("run_id = 2")
    assert second.count() == 0
    schedules = read_runs(spark, os.path.join(out, "revenue_schedules"))
    assert schedules.groupBy("transaction_id", "recognition_month").count().where(
        "count > 1").count() == 0


def test_rate_limit_and_stats_streams_equal_batch(spark, medium):
    assert rows(streams.stream_rate_limit_breaches(spark, medium), "client", "window_start",
                "request_count") == rows(admin.rate_limit_breaches(spark, medium), "client",
                                         "window_start", "request_count")
    got = streams.stream_transaction_stats(spark, medium).first().asDict()
    want = transactions.transaction_stats(spark, medium).first().asDict()
    assert got == {k: want[k] for k in got}


def test_posting_stream_equals_batch(spark, medium):
    cols = posting.posting.STATE_COLUMNS
    assert rows(streams.stream_post_transactions(spark, medium), *cols) == rows(
        posting.post_transactions(spark, medium), *cols)


def test_other_jobs_write_once_per_run(spark, medium, tmp_path):
    out = str(tmp_path / "jobs")
    txns = read_table(spark, medium, "billing_txns")
    trail = read_table(spark, medium, "audit_logs")
    for _ in range(2):
        jobs.recognition_job(read_table(spark, medium, "revenue_schedules"), out, 1, AS_OF, trail)
        jobs.mapping_job(read_table(spark, medium, "mapping_edits"),
                         read_table(spark, medium, "registrar_mappings"), out, 2, trail)
        jobs.login_job(read_table(spark, medium, "login_attempts"),
                       read_table(spark, medium, "app_users"), out, 3, trail)
        jobs.requeue_job(txns, read_table(spark, medium, "retry_requests"), out, 4, AS_OF)
        jobs.retry_job(txns, read_table(spark, medium, "registrar_mappings"),
                       read_table(spark, medium, "ledger_errors"), out, 5, AS_OF, trail=trail)
        jobs.upgrade_job(txns, out, 6)
    recognized = read_runs(spark, os.path.join(out, "recognized_schedules"))
    assert recognized.count() == admin_recognized(spark, medium)
    events = read_runs(spark, os.path.join(out, "audit_logs"))
    assert events.select("id").distinct().count() == events.count()
    assert events.where("event_type = 'INCOME_RECOGNIZED'").count() == 1
    assert events.where("event_type = 'RETRY_TRIGGERED'").count() == \
        posting.retry_queue(spark, medium).count()
    mappings = read_runs(spark, os.path.join(out, "registrar_mappings"))
    assert mappings.count() == admin.replay_mapping_edits(spark, medium).count()
    states = read_runs(spark, os.path.join(out, "transaction_states")).where("run_id = 4")
    assert states.count() == posting.requeue_transactions(spark, medium).where(
        "outcome = 'requeued'").count()
    users = read_runs(spark, os.path.join(out, "app_users"))
    assert users.count() == read_table(spark, medium, "app_users").count()
    assert read_runs(spark, os.path.join(out, "billing_txns_upgraded")).count() == txns.count()


def admin_recognized(spark, folder):
    from accrual.plans import income
    return income.recognize_due_revenue(spark, folder, AS_OF).count()


def test_nightly_runs_equal_one_run_at_the_end(spark, medium, tmp_path):
    from accrual.operators import revenue
    out = str(tmp_path / "nights")
    stored = read_table(spark, medium, "revenue_schedules")
    for run_id, night in enumerate([dt.datetime(2026, 4, 1), dt.datetime(2026, 5, 1),
                                    dt.datetime(2026, 6, 15)], start=1):
        jobs.recognition_job(jobs.current_schedules(stored, out), out, run_id, night)
    current = jobs.current_schedules(stored, out)
    once, _ = revenue.recognize_due(stored, dt.datetime(2026, 6, 15))
    cols = ["transaction_id", "recognition_month", "monthly_amount", "is_recognized"]
    assert rows(current, *cols) == rows(once, *cols)
    nights = read_runs(spark, os.path.join(out, "recognized_schedules"))
    assert nights.count() == once.where("is_recognized").count() - stored.where(
        "is_recognized").count()


def test_rate_limit_stream_out_of_order_with_restart(spark, medium, tmp_path):
    import random

    table = pq.read_table(os.path.join(medium, "access_log.parquet"))
    order = list(range(table.num_rows))
    random.Random(7).shuffle(order)
    shuffled = table.take(order)
    # Every tenth line is sent twice, in another file, as a repeat.
    repeats = shuffled.take(list(range(0, shuffled.num_rows, 10)))
    folder = str(tmp_path / "landing")
    landing = os.path.join(folder, "access_log.parquet")
    os.makedirs(landing)
    size = -(-shuffled.num_rows // 2)
    parts = [shuffled.slice(0, size), repeats, shuffled.slice(size, size)]
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(landing, f"part-{i:03d}.parquet"))
        if i == 0:
            continue
        query = streams.start_rate_limit_stream(spark, folder, out, checkpoint,
                                                max_files_per_trigger=1)
        query.awaitTermination()
    from accrual.sources.sinks import latest_by_key
    written = read_runs(spark, out).withColumn("_key", F.struct("client", "route_group",
                                                                "window_start"))
    got = latest_by_key(written.drop("client", "route_group", "window_start"), "_key") \
        .select("_key.client", "_key.window_start", "request_count")
    assert rows(got, "client", "window_start", "request_count") == rows(
        admin.rate_limit_breaches(spark, medium), "client", "window_start", "request_count")


def test_jobs_of_one_folder_keep_each_others_events_and_post_once(spark, medium, tmp_path):
    out, as_of = str(tmp_path), dt.datetime(2026, 6, 15)
    requests, stored, mapped, errors = (read_table(spark, medium, name) for name in (
        "topup_requests", "billing_txns", "registrar_mappings", "ledger_errors"))
    jobs.ingest_job(requests, stored, out, 1)
    received = read_runs(spark, os.path.join(out, "audit_logs")).count()
    jobs.post_job(stored, mapped, errors, out, 1, as_of)
    events = read_runs(spark, os.path.join(out, "audit_logs"))
    assert events.where("job = 'ingest'").count() == received and events.where("job = 'post'").count() > 0
    assert events.select("id").distinct().count() == events.count()
    documents = read_runs(spark, os.path.join(out, "ledger_documents")).count()
    jobs.post_job(stored, mapped, errors, out, 2, as_of)
    assert read_runs(spark, os.path.join(out, "ledger_documents")).count() == documents > 0
