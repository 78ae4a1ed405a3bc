"""Comparisons of stored transactions with the ledger's documents and the audit trail.

Both reduce the other side to one row per key before they join, so a reference
or transaction with very many documents or events never meets the join as such.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.schemas import MONEY, MONEY_SUM


def ledger_reconciliation(txns: DataFrame, documents: DataFrame) -> DataFrame:
    """Transactions and ledger documents that don't match one to one.

    A document belongs to the transaction whose reference it carries exactly.
    ``issues`` lists what is wrong: missing, unposted, doubled, amount, or
    extra for a document without a transaction.
    """
    totals = {"amount": "total_incl", "vat_amount": "total_tax", "amount_excl_vat": "total_excl"}
    per_reference = documents.where(F.col("reference").isNotNull()).groupBy("reference").agg(
        F.min("document_id").alias("document_id"), F.count(F.lit(1)).alias("documents"),
        F.sum("total_incl").cast(MONEY_SUM).alias("ledger_amount"),
        *[f(total).alias(f"{f.__name__}_{total}") for total in totals.values() for f in (F.min, F.max)])
    posted, documented = F.col("sync_status") == "posted", F.col("documents").isNotNull()
    differs = F.lit(False)
    for stored, total in totals.items():
        value = F.coalesce(stored, F.lit(0))
        differs |= (F.col(f"min_{total}") != value) | (F.col(f"max_{total}") != value)
    compared = txns.join(per_reference, txns["source_ref"] == per_reference["reference"], "left").select(
        F.col("id").alias("transaction_id"), "document_id", F.col("source_ref").alias("reference"),
        F.coalesce("documents", F.lit(0)).alias("document_count"), "amount",
        F.coalesce("ledger_amount", F.lit(0)).cast(MONEY_SUM).alias("ledger_amount"),
        F.array_compact(F.array(
            F.when(posted & ~documented, F.lit("missing")),
            F.when(~posted & documented, F.lit("unposted")),
            F.when(F.col("documents") > 1, F.lit("doubled")),
            F.when(differs, F.lit("amount")))).alias("issues")).where(F.size("issues") > 0)
    # Documents without a reference stay out of the join, where they would share one partition.
    unknown = documents.where(F.col("reference").isNotNull()).join(
        txns.select(F.col("source_ref").alias("reference")), "reference", "left_anti")
    extra = documents.where(F.col("reference").isNull()).unionByName(unknown).select(
        F.lit(None).cast("bigint").alias("transaction_id"), "document_id", "reference",
        F.lit(1).cast("bigint").alias("document_count"), F.lit(None).cast(MONEY).alias("amount"),
        F.col("total_incl").cast(MONEY_SUM).alias("ledger_amount"), F.array(F.lit("extra")).alias("issues"))
    return compared.unionByName(extra)


def audit_trail_check(txns: DataFrame, trail: DataFrame) -> DataFrame:
    """Transactions whose audit events don't fit their state, and events of unknown ones.

    More failure events than ``retry_count`` are fine, as a manual requeue
    starts the count again.
    """
    def events(kind: str) -> F.Column:
        return F.count_if(F.col("event_type") == kind)

    told = trail.where((F.col("entity_type") == "transaction") & F.col("entity_id").isNotNull()).groupBy(
        "entity_id").agg(events("TRANSACTION_RECEIVED").alias("received_events"),
                         events("LEDGER_POST_SUCCESS").alias("success_events"),
                         events("LEDGER_POST_FAILED").alias("failure_events"))
    counts = ["received_events", "success_events", "failure_events"]
    stored = txns.select(F.col("id").cast("string").alias("entity_id"), "sync_status", "retry_count",
                         F.lit(True).alias("stored"))
    both = stored.join(told, "entity_id", "full").fillna(0, counts).fillna(False, ["stored"])
    posted, successes = F.col("sync_status") == "posted", F.col("success_events")
    issues = F.when(~F.col("stored"), F.array(F.lit("orphan"))).otherwise(F.array_compact(F.array(
        F.when(F.col("received_events") != 1, F.lit("received")),
        F.when(posted & (successes == 0), F.lit("success_missing")),
        F.when(~posted & (successes > 0), F.lit("success_unposted")),
        F.when(successes > 1, F.lit("posted_twice")),
        F.when(F.col("failure_events") < F.col("retry_count"), F.lit("failures")))))
    return both.select("entity_id", "sync_status", "retry_count", *counts, issues.alias("issues")).where(
        F.size("issues") > 0)
