"""The audit trail: pages of it, the stored form of events, and the events
each job derives from its outcomes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrual.functions.dates import wall_clock
from accrual.functions.text import empty_to_null
from accrual.schemas import AUDIT_COLUMNS

WEBHOOK_ACTOR = "registry-webhook"
SYSTEM_ACTOR = "system"
# The state that each event puts a transaction into, and the changes that may happen.
STATES = {"TRANSACTION_RECEIVED": "pending", "RETRY_TRIGGERED": "processing",
          "LEDGER_POST_FAILED": "failed", "LEDGER_POST_SUCCESS": "posted"}
ALLOWED_CHANGES = ["new>pending", "pending>posted", "pending>failed", "processing>posted", "processing>failed",
                   "failed>processing", "failed>posted", "failed>failed"]
EVENT_COLUMNS = [c for c in AUDIT_COLUMNS if c != "id"]


def _ts(value: dt.datetime) -> F.Column:
    return wall_clock(value)


def matching_events(audit: DataFrame, event: str | None) -> DataFrame:
    return audit.where(F.col("event_type") == F.lit(event)) if event else audit


def audit_page(audit: DataFrame, event: str | None = None, page: int = 1,
               limit: int = 50) -> DataFrame:
    """One page of the trail, newest first (ties by id, descending)."""
    order = [F.col("created_at").desc(), F.col("id").desc()]
    rows = matching_events(audit, event).orderBy(*order).offset((page - 1) * limit).limit(limit)
    return rows.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                       *AUDIT_COLUMNS)


def stored_form(events: DataFrame) -> DataFrame:
    """Events as the trail stores them.

    A missing actor becomes ``system``; empty entity and address become null;
    the entity id is text; description and metadata are kept exactly.
    """
    actor = F.col("performed_by")
    return events.select(
        "event_type",
        empty_to_null(F.col("entity_type")).alias("entity_type"),
        empty_to_null(F.col("entity_id").cast("string")).alias("entity_id"),
        "description", F.col("metadata").cast("string").alias("metadata"),
        F.when(actor.isNull() | (actor == ""), F.lit(SYSTEM_ACTOR)).otherwise(actor)
        .alias("performed_by"),
        empty_to_null(F.col("ip_address")).alias("ip_address"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"))


def with_new_ids(events: DataFrame, first_id: int) -> DataFrame:
    """Give events ids from ``first_id`` up, unique without a global sort.

    ``monotonically_increasing_id`` is unique across tasks (the task number
    sits in the high bits), so no row has to pass through a single task.
    """
    return events.select((F.lit(first_id) + F.monotonically_increasing_id()).alias("id"),
                         *EVENT_COLUMNS)


def received_events(new_txns: DataFrame) -> DataFrame:
    """TRANSACTION_RECEIVED for each newly stored transaction."""
    return new_txns.select(
        F.lit("TRANSACTION_RECEIVED").alias("event_type"), F.lit("transaction").alias("entity_type"),
        F.col("id").cast("string").alias("entity_id"),
        F.concat_ws(" | ", F.concat(F.lit("Transaction received: "),
                                    F.coalesce("transaction_type", F.lit(""))),
                    "source_ref", "registrar_name", F.coalesce("domain_name", F.lit("")),
                    F.concat(F.lit("NGN "), F.col("amount").cast("string"))).alias("description"),
        F.to_json(F.struct(
            "registrar_id", "transaction_type", F.col("domain_name").alias("domain"),
            F.col("amount").cast("string").alias("amount"),
            F.col("vat_amount").cast("string").alias("vat"), "payment_method"))
        .alias("metadata"),
        F.lit(WEBHOOK_ACTOR).alias("performed_by"), F.lit(None).cast("string").alias("ip_address"),
        F.col("created_at").alias("created_at"))


def posting_events(assessed: DataFrame, states: DataFrame, as_of: dt.datetime) -> DataFrame:
    """LEDGER_POST_SUCCESS or LEDGER_POST_FAILED for each assessed attempt."""
    rows = assessed.select("id", "transaction_type", "source_ref", "registrar_id", "domain_name",
                         "amount", "posts", "error").join(
        states.select("id", F.col("retry_count").alias("new_count"),
                      F.col("sync_status").alias("new_status")), "id")
    ref = F.col("id").cast("string")
    success_text = F.concat(
        F.lit("Posted to ledger: "), F.coalesce("transaction_type", F.lit("")), F.lit(" "),
        F.col("source_ref"), F.lit(" ("), F.coalesce("domain_name", F.lit("")), F.lit(") ref "),
        ref)
    failure_text = F.concat(F.lit("Ledger post failed (attempt "), F.col("new_count").cast("string"),
                            F.lit("): "), F.col("error"))
    success_meta = F.to_json(F.struct(
        ref.alias("ledger_ref"), F.col("transaction_type").alias("type"), "registrar_id",
        F.col("domain_name").alias("domain"), F.col("amount").cast("string").alias("amount")))
    failure_meta = F.to_json(F.struct(
        (F.col("new_status") == "dead").alias("dead"), F.col("new_count").alias("retryCount")))
    ok = F.col("posts")
    return rows.select(
        F.when(ok, F.lit("LEDGER_POST_SUCCESS")).otherwise(F.lit("LEDGER_POST_FAILED"))
        .alias("event_type"),
        F.lit("transaction").alias("entity_type"), ref.alias("entity_id"),
        F.when(ok, success_text).otherwise(failure_text).alias("description"),
        F.when(ok, success_meta).otherwise(failure_meta).alias("metadata"),
        F.lit(SYSTEM_ACTOR).alias("performed_by"), F.lit(None).cast("string").alias("ip_address"),
        _ts(as_of).alias("created_at"))


def retry_events(queued: DataFrame, as_of: dt.datetime) -> DataFrame:
    """RETRY_TRIGGERED for each row a sweep picks up."""
    return queued.select(
        F.lit("RETRY_TRIGGERED").alias("event_type"), F.lit("transaction").alias("entity_type"),
        F.col("id").cast("string").alias("entity_id"),
        F.concat(F.lit("Retry triggered for transaction "), F.col("id").cast("string"))
        .alias("description"),
        F.lit(None).cast("string").alias("metadata"), F.lit(SYSTEM_ACTOR).alias("performed_by"),
        F.lit(None).cast("string").alias("ip_address"), _ts(as_of).alias("created_at"))


def recognition_events(changed: DataFrame) -> DataFrame:
    """One INCOME_RECOGNIZED event with the count for each run that recognized rows."""
    counted = changed.groupBy("recognized_at").agg(F.count(F.lit(1)).alias("n"))
    return counted.select(
        F.lit("INCOME_RECOGNIZED").alias("event_type"),
        F.lit(None).cast("string").alias("entity_type"),
        F.lit(None).cast("string").alias("entity_id"),
        F.concat(F.lit("Recognized "), F.col("n").cast("string"),
                 F.lit(" deferred revenue entries")).alias("description"),
        F.to_json(F.struct(F.col("n").alias("count"))).alias("metadata"),
        F.lit(SYSTEM_ACTOR).alias("performed_by"), F.lit(None).cast("string").alias("ip_address"),
        F.col("recognized_at").alias("created_at"))


def mapping_created_events(created: DataFrame, edits: DataFrame) -> DataFrame:
    """MAPPING_CREATED per created mapping, by the submitting user with address."""
    rows = created.where(F.col("outcome") == "created").join(
        edits.select("seq", "actor", "ip_address"), "seq")
    return rows.select(
        F.lit("MAPPING_CREATED").alias("event_type"), F.lit("mapping").alias("entity_type"),
        F.col("mapping_id").cast("string").alias("entity_id"),
        F.concat(F.lit("Mapping created: "), F.col("registrar_name"), F.lit(" -> "),
                 F.coalesce("account_name", F.lit("null"))).alias("description"),
        F.lit(None).cast("string").alias("metadata"), F.col("actor").alias("performed_by"),
        "ip_address", F.col("created_at").alias("created_at"))


def mapping_updated_events(rows: DataFrame) -> DataFrame:
    """MAPPING_UPDATED per applied update edit, by the submitting user, no address."""
    return rows.select(
        F.lit("MAPPING_UPDATED").alias("event_type"), F.lit("mapping").alias("entity_type"),
        F.col("id").cast("string").alias("entity_id"),
        F.concat(F.lit("Mapping updated: "), F.col("registrar_name")).alias("description"),
        F.lit(None).cast("string").alias("metadata"), F.col("actor").alias("performed_by"),
        F.lit(None).cast("string").alias("ip_address"), F.col("submitted_at").alias("created_at"))


def union_events(*parts: DataFrame) -> DataFrame:
    out = parts[0].select(*EVENT_COLUMNS)
    for part in parts[1:]:
        out = out.unionByName(part.select(*EVENT_COLUMNS))
    return out


def posting_timeline(trail: DataFrame) -> DataFrame:
    """Each transaction's life: time per state, the last one, and changes that should not happen.

    A state lasts from its event to the next one; the last state has no end and
    counts for nothing. Failed may follow failed, as a manual retry leaves no event.
    """
    events = trail.where((F.col("entity_type") == "transaction") & F.col("entity_id").isNotNull()
                         & F.col("event_type").isin(*STATES))
    state = F.element_at(F.create_map(*[F.lit(v) for pair in STATES.items() for v in pair]), F.col("event_type"))
    life = Window.partitionBy("entity_id").orderBy("created_at", "id")
    at = F.unix_micros(F.col("created_at").cast("timestamp"))
    steps = events.select("entity_id", "created_at", "id", state.alias("state"), at.alias("at")).select(
        "*", (F.lead("at").over(life) - F.col("at")).alias("lasted"), F.row_number().over(life).alias("nth"),
        F.concat_ws(">", F.lag("state", 1, "new").over(life), "state").alias("change"))

    def total(name: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("state") == name, F.col("lasted"))), F.lit(0)).alias(f"{name}_us")

    illegal = F.collect_list(F.when(~F.col("change").isin(ALLOWED_CHANGES), F.struct("nth", "change")))
    return steps.groupBy("entity_id").agg(
        F.max_by("state", "nth").alias("last_state"), total("pending"), total("processing"), total("failed"),
        F.transform(F.array_sort(illegal), lambda step: step["change"]).alias("illegal_changes"))
