"""Jobs that write: intake, posting, retry sweep, recognition, mapping edits
and sign-ins.

Each job reads its inputs, computes its outcome once (materialized in the
shared checkpoint folder, so several outputs read the same rows), and writes
every output as its run's partition of a table below ``out``. The tables of a
run become visible together when it finishes (``accrual.sources.runs``).
``run_id`` names the run: running a job again under a finished name writes
nothing and returns what was stored; a stopped run is simply run again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.functions.dates import wall_clock
from accrual.operators import audit, intake, logins, mappings, posting, revenue
from accrual.operators.feeds import upgrade_legacy
from accrual.schemas import MAX_ATTEMPTS, SCHEDULE_COLUMNS, TXN_COLUMNS
from accrual.session import materialize
from accrual.sources.runs import Run, begin, finished_rows


def table(out: str, name: str) -> str:
    return os.path.join(out, name)


def _finish_with_events(run: Run, events: DataFrame, trail: DataFrame | None) -> None:
    """Append events above every stored id and finish the run.

    The log keeps the last id, so only the first run in a folder looks through
    the stored trail.
    """
    first = run.next_audit_id
    if first is None:
        first = 1 if trail is None else (trail.agg(F.max("id")).head()[0] or 0) + 1
    run.write(audit.with_new_ids(audit.stored_form(events), first), "audit_logs")
    run.finish(run.rows("audit_logs").agg(F.max("id")).head()[0] or first - 1)


def ingest_job(requests: DataFrame, stored_txns: DataFrame, out: str, run_id: int | str,
               strict: bool = False, trail: DataFrame | None = None) -> DataFrame:
    """Check, dedup and append landed requests; returns the appended rows.

    Writes ``billing_txns`` (new pending rows), ``receipts`` (one per single
    payload and batch element), ``quarantine`` (rejected ones with all their
    codes and raw text) and ``audit_logs`` (TRANSACTION_RECEIVED per new row).
    References stored before are those of ``stored_txns`` and of the rows
    appended by finished runs.
    """
    run = begin(requests.sparkSession, out, "ingest", run_id)
    if run.is_finished:
        return run.rows("billing_txns")
    earlier = finished_rows(run.spark, out, "billing_txns")
    if earlier is not None:
        stored_txns = stored_txns.select("source_ref").unionByName(earlier.select("source_ref"))
    checked = materialize(intake.checked_elements(requests, strict), "checked-elements")
    known = materialize(intake.stored_refs(stored_txns, checked), "known-refs")
    run.write(intake.new_transactions(intake.dedup(checked, stored_txns, known)), "billing_txns")
    new_rows = run.rows("billing_txns")
    sent = ("received_at", "raw_payload")
    outcomes = intake.receipts(checked, stored_txns, known, sent)
    run.write(outcomes.drop(*sent), "receipts")
    run.write(outcomes.where(F.col("outcome") == "rejected"), "quarantine")
    _finish_with_events(run, audit.received_events(new_rows), trail)
    return new_rows


def _post(run: Run, queued: DataFrame, mapping_table: DataFrame, ledger_errors: DataFrame,
          as_of: dt.datetime, max_attempts: int, trail: DataFrame | None,
          schedules: DataFrame | None) -> DataFrame:
    """One attempt for every queued row without a ledger document, and all it leads to."""
    queued = without_document(queued, run.out)
    assessed = materialize(posting.attempt(queued, mapping_table, ledger_errors), "posting-attempts")
    run.write(posting.attempt_states(assessed, as_of, max_attempts), "transaction_states")
    states = run.rows("transaction_states")
    run.write(posting.ledger_documents(assessed), "ledger_documents")
    due = posting.post_schedules(assessed, as_of)
    if schedules is not None:
        due = due.join(schedules.select("transaction_id", "recognition_month"),
                       ["transaction_id", "recognition_month"], "left_anti")
    run.write(due.select(*SCHEDULE_COLUMNS), "revenue_schedules")
    events = audit.posting_events(assessed, states, as_of)
    if run.job == "retry":
        events = audit.union_events(audit.retry_events(assessed, as_of), events)
    _finish_with_events(run, events, trail)
    return states


def without_document(txns: DataFrame, out: str) -> DataFrame:
    """The transactions that no finished run has written a ledger document for.

    Of all documents, only ids that occur in ``txns`` reach the join.
    """
    written = finished_rows(txns.sparkSession, out, "ledger_documents")
    if written is None:
        return txns
    known = written.select(F.col("ledger_id").alias("id")).join(txns.select("id"), "id", "left_semi")
    return txns.join(known, "id", "left_anti")


def post_job(txns: DataFrame, mapping_table: DataFrame, ledger_errors: DataFrame, out: str,
             run_id: int | str, as_of: dt.datetime, max_attempts: int = MAX_ATTEMPTS,
             trail: DataFrame | None = None, schedules: DataFrame | None = None) -> DataFrame:
    """One posting attempt for every pending row; returns their new states.

    Writes ``ledger_documents`` (header and line in one row per document),
    ``revenue_schedules`` for deferrable successes (without the months that
    ``schedules`` already holds), ``audit_logs`` and ``transaction_states``.
    Processing rows are not picked up, nor are those that an earlier run wrote a
    document for.
    """
    run = begin(txns.sparkSession, out, "post", run_id)
    return run.rows("transaction_states") if run.is_finished else _post(
        run, posting.pending(txns), mapping_table, ledger_errors, as_of, max_attempts, trail, schedules)


def retry_job(txns: DataFrame, mapping_table: DataFrame, ledger_errors: DataFrame, out: str,
              run_id: int | str, as_of: dt.datetime, max_attempts: int = MAX_ATTEMPTS,
              trail: DataFrame | None = None, schedules: DataFrame | None = None) -> DataFrame:
    """The periodic sweep: RETRY_TRIGGERED and one more attempt per queued row."""
    run = begin(txns.sparkSession, out, "retry", run_id)
    return run.rows("transaction_states") if run.is_finished else _post(
        run, posting.retry_queue(txns, max_attempts), mapping_table, ledger_errors, as_of, max_attempts,
        trail, schedules)


def recognition_job(schedules: DataFrame, out: str, run_id: int | str, as_of: dt.datetime,
                    trail: DataFrame | None = None) -> DataFrame:
    """Nightly recognition; writes the changed schedule rows and one event."""
    firing = schedules.sparkSession.range(1).select(F.lit(0).cast("long").alias("run_id"),
                                                    wall_clock(as_of).alias("run_at"))
    return recognition_runs_job(schedules, firing, out, run_id, trail)


def recognition_runs_job(schedules: DataFrame, firings: DataFrame, out: str, run_id: int | str,
                         trail: DataFrame | None = None) -> DataFrame:
    """Several firings of the nightly recognition in one run, each with its own time and event.

    Writes ``recognized_schedules``, the schedule rows as changed by the first
    firing on or after their month.
    """
    run = begin(schedules.sparkSession, out, "recognition", run_id)
    if not run.is_finished:
        run.write(revenue.recognize_by_firings(schedules, firings), "recognized_schedules")
        _finish_with_events(run, audit.recognition_events(run.rows("recognized_schedules")), trail)
    return run.rows("recognized_schedules")


def schedule_job(txns: DataFrame, schedules: DataFrame, out: str, run_id: int | str,
                 as_of: dt.datetime) -> DataFrame:
    """Append the whole schedule of each deferrable transaction that has no schedule row.

    Rows of other runs below ``out`` count as well, so a transaction gets its
    schedule once, whichever job writes it. Returns the appended rows.
    """
    run = begin(txns.sparkSession, out, "backfill", run_id)
    if run.is_finished:
        return run.rows("revenue_schedules")
    present = schedules.select("transaction_id")
    written = finished_rows(run.spark, out, "revenue_schedules")
    if written is not None:
        present = present.unionByName(written.select("transaction_id"))
    run.write(revenue.revenue_schedule(revenue.missing_schedules(txns, present), wall_clock(as_of)).select(
        *SCHEDULE_COLUMNS), "revenue_schedules")
    run.finish()
    return run.rows("revenue_schedules")


def mapping_job(edits: DataFrame, mapping_table: DataFrame, out: str, run_id: int | str,
                trail: DataFrame | None = None) -> DataFrame:
    """Apply mapping edits; writes the new table, conflicts and events."""
    run = begin(edits.sparkSession, out, "mapping", run_id)
    if run.is_finished:
        return run.rows("registrar_mappings")
    created = materialize(mappings.create_mappings(edits, mapping_table), "mapping-creates")
    updated = mappings.update_mappings(edits, mapping_table)
    run.write(mappings.replay_edits(edits, mapping_table), "registrar_mappings")
    current = run.rows("registrar_mappings")
    unknown = updated.where(F.col("outcome") == "unknown").join(current.select("id"), "id", "left_anti")
    run.write(created.where(F.col("outcome") == "conflict").unionByName(unknown, allowMissingColumns=True),
              "mapping_rejections")
    _finish_with_events(run, audit.union_events(
        audit.mapping_created_events(created, edits),
        audit.mapping_updated_events(mappings.applied_updates(edits, mapping_table, created))), trail)
    return current


def login_job(attempts: DataFrame, users: DataFrame, out: str, run_id: int | str,
              trail: DataFrame | None = None) -> DataFrame:
    """Classify sign-ins, update last logins and append one event per attempt."""
    run = begin(attempts.sparkSession, out, "login", run_id)
    if not run.is_finished:
        run.write(logins.classify_logins(attempts, users), "sign_ins")
        run.write(logins.users_with_last_login(users, run.rows("sign_ins")), "app_users")
        _finish_with_events(run, logins.login_events(run.rows("sign_ins")).drop("attempt_id"), trail)
    return run.rows("sign_ins")


def current_transactions(stored: DataFrame, out: str) -> DataFrame:
    """Stored transactions with appended rows and the latest state of each."""
    spark = stored.sparkSession
    rows = stored.select(*TXN_COLUMNS)
    appended = finished_rows(spark, out, "billing_txns")
    if appended is not None:
        rows = rows.unionByName(appended.select(*TXN_COLUMNS))
    states = finished_rows(spark, out, "transaction_states")
    if states is not None:
        return posting.apply_states(rows, _latest_states(states))
    return rows


def _latest_states(states: DataFrame) -> DataFrame:
    cols = [c for c in posting.STATE_COLUMNS if c != "id"]
    return states.groupBy("id").agg(F.max_by(F.struct(*cols), "run_id").alias("_s")).select(
        "id", *[F.col(f"_s.{c}").alias(c) for c in cols])


def requeue_job(txns: DataFrame, requests: DataFrame, out: str, run_id: int | str,
                as_of: dt.datetime) -> DataFrame:
    """Apply manual retry requests; writes new states and the outcome of every request.

    No RETRY_TRIGGERED event is written for a manual requeue.
    """
    run = begin(txns.sparkSession, out, "requeue", run_id)
    if not run.is_finished:
        run.write(posting.requeue(txns, requests, as_of), "requeue_outcomes")
        states = run.rows("requeue_outcomes").where(F.col("outcome") == "requeued").join(
            txns.select("id", "ledger_ref", "posted_at"), "id")
        run.write(states.select(*posting.STATE_COLUMNS), "transaction_states")
        run.finish()
    return run.rows("requeue_outcomes")


def upgrade_job(txns: DataFrame, out: str, run_id: int | str) -> DataFrame:
    """Write the transactions table with the later schema's defaults filled in."""
    run = begin(txns.sparkSession, out, "upgrade", run_id)
    if not run.is_finished:
        run.write(upgrade_legacy(txns), "billing_txns_upgraded")
        run.finish()
    return run.rows("billing_txns_upgraded")


SCHEDULE_IDENTITY = ["transaction_id", "recognition_month", "registrar_id", "monthly_amount",
                     "total_months", "created_at"]


def current_schedules(stored: DataFrame, out: str) -> DataFrame:
    """Schedule rows as they stand after the runs written below ``out``.

    Rows appended by posting runs join the stored ones, and a row recognized
    by a nightly run takes that night's flag and stamp. Schedules have no key,
    so rows are matched on their identity columns; identical repeated rows
    are recognized together, so matching them as a group is exact.
    """
    spark = stored.sparkSession
    rows = stored.select(*SCHEDULE_COLUMNS)
    appended = finished_rows(spark, out, "revenue_schedules")
    if appended is not None:
        rows = rows.unionByName(appended.select(*SCHEDULE_COLUMNS))
    changed = finished_rows(spark, out, "recognized_schedules")
    if changed is None:
        return rows
    stamps = changed.groupBy(*SCHEDULE_IDENTITY).agg(F.min("recognized_at").alias("_stamp"))
    joined = rows.join(stamps, [rows[c].eqNullSafe(stamps[c]) for c in SCHEDULE_IDENTITY], "left")
    hit = F.col("_stamp").isNotNull() & ~rows["is_recognized"]
    return joined.select(*[
        F.when(hit, F.lit(True)).otherwise(rows["is_recognized"]).alias(c) if c == "is_recognized"
        else F.when(hit, F.col("_stamp")).otherwise(rows["recognized_at"]).alias(c)
        if c == "recognized_at" else rows[c]
        for c in SCHEDULE_COLUMNS])
