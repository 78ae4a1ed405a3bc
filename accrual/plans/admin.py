"""Named queries for mappings, sign-ins, request limits and the audit trail."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accrual.operators import audit, feeds, limits, logins, mappings, posting, revenue
from accrual.operators import intake as intake_ops
from accrual.plans import jobs
from accrual.plans.intake import checked
from accrual.schemas import TABLES
from accrual.session import fresh_folder
from accrual.sources.sinks import read_runs, write_run
from accrual.sources.tables import read_table


def search_mappings(spark: SparkSession, folder: str, text: str = "ltd") -> DataFrame:
    return mappings.search_mappings(read_table(spark, folder, "registrar_mappings"), text)


def list_mappings(spark: SparkSession, folder: str) -> DataFrame:
    return mappings.list_mappings(read_table(spark, folder, "registrar_mappings"))


def list_accounts(spark: SparkSession, folder: str, limit: int = 500) -> DataFrame:
    return mappings.list_accounts(read_table(spark, folder, "ledger_accounts"), limit)


def attach_account_names(spark: SparkSession, folder: str) -> DataFrame:
    return mappings.attach_account_names(read_table(spark, folder, "mapping_edits"),
                                         read_table(spark, folder, "ledger_accounts"))


def _mapping_job(spark: SparkSession, folder: str, edits: DataFrame, out: str | None, run_id: int) -> DataFrame:
    """Write the mapping table after these edits; returns it as it was before."""
    stored = read_table(spark, folder, "registrar_mappings")
    jobs.mapping_job(edits, stored, out or fresh_folder(spark, "mappings"), run_id,
                     read_table(spark, folder, "audit_logs"))
    return stored


def create_mappings(spark: SparkSession, folder: str, out: str | None = None, run_id: int = 1) -> DataFrame:
    """Write the mappings created by the submitted creates; returns each one's outcome."""
    edits = read_table(spark, folder, "mapping_edits").where("id is null")
    return mappings.create_mappings(edits, _mapping_job(spark, folder, edits, out, run_id))


def update_mappings(spark: SparkSession, folder: str, out: str | None = None, run_id: int = 1) -> DataFrame:
    """Write the mapping table after the submitted updates; returns each edited id's outcome."""
    edits = read_table(spark, folder, "mapping_edits").where("id is not null")
    return mappings.update_mappings(edits, _mapping_job(spark, folder, edits, out, run_id))


def replay_mapping_edits(spark: SparkSession, folder: str) -> DataFrame:
    return mappings.replay_edits(read_table(spark, folder, "mapping_edits"),
                                 read_table(spark, folder, "registrar_mappings"))


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return logins.classify_logins(read_table(spark, folder, "login_attempts"),
                                  read_table(spark, folder, "app_users"))


def classify_logins(spark: SparkSession, folder: str) -> DataFrame:
    return _classified(spark, folder).drop("ip_address")


def _login_job(spark: SparkSession, folder: str, out: str | None, run_id: int) -> DataFrame:
    return jobs.login_job(read_table(spark, folder, "login_attempts"), read_table(spark, folder, "app_users"),
                          out or fresh_folder(spark, "sign-ins"), run_id, read_table(spark, folder, "audit_logs"))


def last_logins(spark: SparkSession, folder: str, out: str | None = None, run_id: int = 1) -> DataFrame:
    """Write the users with their latest sign-in; returns each user's time."""
    return logins.last_logins(read_table(spark, folder, "app_users"), _login_job(spark, folder, out, run_id))


def process_logins(spark: SparkSession, folder: str, out: str | None = None, run_id: int = 1) -> DataFrame:
    """Run the sign-in job; returns the audit event of every logged attempt."""
    return logins.login_events(_login_job(spark, folder, out, run_id))


def failed_login_summary(spark: SparkSession, folder: str) -> DataFrame:
    return logins.failed_login_summary(_classified(spark, folder))


def guessing_bursts(spark: SparkSession, folder: str, gap_minutes: int = 15) -> DataFrame:
    """Series of failed sign-ins from one address, to spot guessed passwords."""
    return logins.guessing_bursts(_classified(spark, folder), gap_minutes)


def posting_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """How long each transaction waited, was retried and failed, from the audit trail."""
    return audit.posting_timeline(read_table(spark, folder, "audit_logs"))


def topup_accounts_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger account of each new top-up on arrival and now, to move misplaced amounts."""
    topups = intake_ops.dedup(checked(spark, folder), read_table(spark, folder, "billing_txns"))
    return mappings.accounts_as_of(topups, read_table(spark, folder, "mapping_edits"),
                                   read_table(spark, folder, "registrar_mappings"))


def rate_limit_breaches(spark: SparkSession, folder: str) -> DataFrame:
    return limits.rate_limit_breaches(read_table(spark, folder, "access_log"))


def audit_page(spark: SparkSession, folder: str, event: str | None = "LEDGER_POST_FAILED",
               page: int = 1, limit: int = 50) -> DataFrame:
    return audit.audit_page(read_table(spark, folder, "audit_logs"), event, page, limit)


def audit_page_counts(spark: SparkSession, folder: str, event: str | None = "LEDGER_POST_FAILED",
                      limit: int = 50) -> DataFrame:
    return feeds.page_counts(audit.matching_events(read_table(spark, folder, "audit_logs"), event),
                       limit)


def next_audit_id(trail: DataFrame) -> int:
    """First free id above the trail's ids (one scalar aggregate)."""
    top = trail.agg(F.max("id")).first()[0]
    return 1 if top is None else top + 1


def append_audit_events(events: DataFrame, trail: DataFrame, location: str,
                        run_id: int) -> None:
    """Append events in stored form with fresh ids; rerunning a run rewrites it."""
    stored = audit.with_new_ids(audit.stored_form(events), next_audit_id(trail))
    write_run(stored, location, run_id)


def append_audit(spark: SparkSession, folder: str, location: str | None = None,
                 run_id: int = 1) -> DataFrame:
    """Append the stored audit rows as incoming events and read the appended rows back."""
    trail = read_table(spark, folder, "audit_logs")
    location = location or os.path.join(fresh_folder(spark, "audit"), "audit_logs")
    append_audit_events(trail, trail, location, run_id)
    return read_runs(spark, location, schema=TABLES["audit_logs"]).where(
        F.col("run_id") == run_id).drop("run_id")


def audit_events(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Events of one run of every job over the stored tables, in stored form.

    Intake (TRANSACTION_RECEIVED), posting of pending rows and the retry sweep
    (RETRY_TRIGGERED, LEDGER_POST_SUCCESS, LEDGER_POST_FAILED), nightly
    recognition (INCOME_RECOGNIZED), mapping edits (MAPPING_CREATED,
    MAPPING_UPDATED) and sign-ins (USER_LOGIN, USER_LOGIN_FAILED). Ids follow
    the stored trail's largest id.
    """
    as_of = as_of or dt.datetime(2026, 6, 15)
    txns = read_table(spark, folder, "billing_txns")
    mapping_table = read_table(spark, folder, "registrar_mappings")
    errors = read_table(spark, folder, "ledger_errors")
    edits = read_table(spark, folder, "mapping_edits")
    new_rows = intake_ops.new_transactions(intake_ops.dedup(checked(spark, folder), txns))
    pending_assessed = posting.attempt(posting.pending(txns), mapping_table, errors)
    queued = posting.retry_queue(txns)
    retry_assessed = posting.attempt(queued, mapping_table, errors)
    _, recognized = revenue.recognize_due(read_table(spark, folder, "revenue_schedules"), as_of)
    created = mappings.create_mappings(edits, mapping_table)
    events = audit.union_events(
        audit.received_events(new_rows),
        audit.posting_events(pending_assessed, posting.attempt_states(pending_assessed, as_of), as_of),
        audit.retry_events(queued, as_of),
        audit.posting_events(retry_assessed, posting.attempt_states(retry_assessed, as_of), as_of),
        audit.recognition_events(recognized),
        audit.mapping_created_events(created, edits),
        audit.mapping_updated_events(mappings.applied_updates(edits, mapping_table, created)),
        logins.login_events(_classified(spark, folder)).drop("attempt_id"),
    )
    trail = read_table(spark, folder, "audit_logs")
    return audit.with_new_ids(audit.stored_form(events), next_audit_id(trail))
