"""Registrar-to-ledger-account mappings: lists, searches and edits.

Edits arrive as a log of creates (no mapping id) and updates (mapping id set),
numbered by ``seq``. They are applied as set operations: the first create of a
registrar id wins, and for each mapping the latest update wins. Both choices
are aggregates (``min``/``max_by``) that combine map-side, so a registrar or
mapping edited very often does not pile its edits into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrual.schemas import MAPPING_COLUMNS


def search_mappings(mappings: DataFrame, text: str | None) -> DataFrame:
    """Case-insensitive literal substring of registrar name or id."""
    if not text:
        return mappings
    needle = F.lower(F.lit(text))
    return mappings.where(F.coalesce(
        F.lower("registrar_name").contains(needle) | F.lower("registrar_id").contains(needle),
        F.lit(False)))


def list_mappings(mappings: DataFrame) -> DataFrame:
    """All mappings by name, ignoring case and trailing spaces, then as stored, then id.

    The mapping table has one row per registrar, a dimension of fixed size, so
    the numbering window runs over a small table.
    """
    folded = F.lower(F.regexp_replace("registrar_name", " +$", ""))
    order = Window.orderBy(folded, F.col("registrar_name"), F.col("id"))
    return mappings.select(F.row_number().over(order).cast("int").alias("position"),
                           *MAPPING_COLUMNS)


def list_accounts(accounts: DataFrame, limit: int = 500) -> DataFrame:
    """The first ``limit`` named ledger accounts by name (a distributed top-k)."""
    order = [F.lower("account_name"), F.col("account_name"), F.col("account_id")]
    top = accounts.where(F.col("account_name").isNotNull()).orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "account_id", "account_name", "account_code")


def attach_account_names(edits: DataFrame, accounts: DataFrame) -> DataFrame:
    """The chosen account's name on each edit; both blank when the account is unknown."""
    known = accounts.select("account_id", F.col("account_name").alias("_name"),
                            F.lit(True).alias("_known"))
    joined = edits.select("seq", "account_id").join(known, "account_id", "left")
    return joined.select(
        "seq", F.when(F.col("_known"), F.col("account_id")).alias("account_id"),
        F.when(F.col("_known"), F.col("_name")).alias("account_name"))


def create_mappings(edits: DataFrame, mappings: DataFrame) -> DataFrame:
    """Outcome of every create: created, or a conflict naming the mapping it hit.

    A registrar id already stored (active or not) conflicts; among the rest the
    first create of each registrar id (smallest seq) is created and later ones
    conflict with it. Registrar ids compare exactly, untrimmed.
    """
    creates = edits.where(F.col("id").isNull())
    stored = mappings.select("registrar_id", F.col("id").alias("_stored_id"))
    checked = creates.join(stored, "registrar_id", "left")
    fresh = checked.where(F.col("_stored_id").isNull())
    first = fresh.groupBy("registrar_id").agg(F.min("seq").alias("_first_seq"))
    assessed = checked.join(first, "registrar_id", "left")
    created = F.col("_stored_id").isNull() & (F.col("seq") == F.col("_first_seq"))

    def value(c):
        return F.when(created, F.col(c))

    return assessed.select(
        "seq", "registrar_id",
        F.when(created, F.lit("created")).otherwise(F.lit("conflict")).alias("outcome"),
        F.coalesce(F.col("_stored_id"), F.col("_first_seq")).alias("mapping_id"),
        value("registrar_name").alias("registrar_name"),
        value("account_id").alias("account_id"),
        value("account_name").alias("account_name"),
        F.when(created, F.lit(True)).alias("is_active"),
        value("submitted_at").alias("created_at"))


def _latest_update(updates: DataFrame) -> DataFrame:
    fields = ["seq", "registrar_name", "account_id", "account_name", "is_active", "submitted_at"]
    return updates.groupBy("id").agg(
        F.max_by(F.struct(*fields), F.col("seq")).alias("_edit")).select("id", "_edit.*")


def update_mappings(edits: DataFrame, mappings: DataFrame) -> DataFrame:
    """The latest update of each edited id replaces name, account and active flag.

    Edits replace rather than patch: a missing active flag deactivates.
    """
    winners = _latest_update(edits.where(F.col("id").isNotNull()))
    stored = mappings.select("id", "registrar_id", F.lit(True).alias("_known"))
    joined = winners.join(stored, "id", "left")
    known = F.col("_known").isNotNull()

    def value(c):
        return F.when(known, c)

    return joined.select(
        "id", F.when(known, F.lit("updated")).otherwise(F.lit("unknown")).alias("outcome"),
        "registrar_id",
        value(F.col("registrar_name")).alias("registrar_name"),
        value(F.col("account_id")).alias("account_id"),
        value(F.col("account_name")).alias("account_name"),
        value(F.coalesce(F.col("is_active"), F.lit(False))).alias("is_active"),
        value(F.col("submitted_at")).alias("updated_at"))


def applied_updates(edits: DataFrame, mappings: DataFrame, created: DataFrame | None = None) -> DataFrame:
    """Updates whose mapping existed when they were submitted.

    Stored mappings take every update; one created by the log exists from its
    create's seq on. ``created`` may pass the outcome of ``create_mappings``.
    """
    created = create_mappings(edits, mappings) if created is None else created
    born = mappings.select("id", F.lit(None).cast("bigint").alias("_born")).unionByName(
        created.where(F.col("outcome") == "created").select(F.col("mapping_id").alias("id"), F.col("seq").alias("_born")))
    return edits.where(F.col("id").isNotNull()).join(born, "id").where(
        F.col("_born").isNull() | (F.col("seq") > F.col("_born"))).drop("_born")


def replay_edits(edits: DataFrame, mappings: DataFrame) -> DataFrame:
    """The mapping table after applying every create and update in seq order."""
    created = create_mappings(edits, mappings)
    current = mappings.select(*MAPPING_COLUMNS).unionByName(
        created.where(F.col("outcome") == "created").select(
            F.col("mapping_id").alias("id"), "registrar_id", "registrar_name", "account_id",
            "account_name", "is_active", "created_at", F.col("created_at").alias("updated_at")))
    winners = _latest_update(applied_updates(edits, mappings, created)).select(
        "id", *[F.col(c).alias(f"_new_{c}") for c in
                ["registrar_name", "account_id", "account_name", "is_active", "submitted_at"]],
        F.lit(True).alias("_updated"))
    out = current.join(winners, "id", "left")
    updated = F.col("_updated").isNotNull()
    return out.select(
        "id", "registrar_id",
        F.when(updated, F.col("_new_registrar_name")).otherwise(F.col("registrar_name"))
        .alias("registrar_name"),
        F.when(updated, F.col("_new_account_id")).otherwise(F.col("account_id"))
        .alias("account_id"),
        F.when(updated, F.col("_new_account_name")).otherwise(F.col("account_name"))
        .alias("account_name"),
        F.when(updated, F.coalesce(F.col("_new_is_active"), F.lit(False)))
        .otherwise(F.col("is_active")).alias("is_active"),
        "created_at",
        F.when(updated, F.col("_new_submitted_at")).otherwise(F.col("updated_at"))
        .alias("updated_at"))


def one_per_registrar(mappings: DataFrame, active_only: bool = False) -> DataFrame:
    """At most one mapping per registrar id (the smallest mapping id).

    Registrar ids are unique in a well-kept table; this keeps joins by
    registrar id from multiplying rows (and documents) if they are not.
    """
    rows = mappings.where(F.col("is_active")) if active_only else mappings
    return rows.groupBy("registrar_id").agg(
        F.min_by(F.struct(*[c for c in MAPPING_COLUMNS if c != "registrar_id"]), F.col("id"))
        .alias("_m")).select("registrar_id", "_m.*")


def account_intervals(edits: DataFrame, mappings: DataFrame) -> DataFrame:
    """Which account each registrar belonged to, from ``since`` up to before ``until``.

    A null ``since`` reaches back to the beginning, a null ``until`` lasts on,
    and an inactive mapping has a null account. At any moment the edits
    submitted by then count, in seq order, as ``replay_edits`` applies them. So
    a late edit with a smaller seq changes nothing that a later one has set,
    but a late create with a smaller seq takes the place of the one before it.
    """
    stored = one_per_registrar(mappings).select(
        "registrar_id", "id", F.lit(-1).cast("bigint").alias("seq"), F.lit(None).cast("timestamp_ntz").alias("since"),
        F.lit(None).cast("timestamp_ntz").alias("ends"), F.when(F.col("is_active"), F.col("account_id")).alias("account_id"))
    arrival = Window.partitionBy("registrar_id").orderBy("submitted_at", "seq")
    earlier = F.min("seq").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    created = edits.where(F.col("id").isNull() & F.col("registrar_id").isNotNull()).join(
        mappings.select("registrar_id"), "registrar_id", "left_anti").withColumn("earlier", earlier).where(
        F.col("earlier").isNull() | (F.col("seq") < F.col("earlier"))).select(
        "registrar_id", F.col("seq").alias("id"), "seq", F.col("submitted_at").alias("since"),
        F.lead("submitted_at").over(arrival).alias("ends"), "account_id")
    born = stored.unionByName(created)
    updates = edits.where(F.col("id").isNotNull()).select(
        "id", F.col("seq").alias("edit"), "submitted_at", F.when(F.col("is_active"), F.col("account_id")).alias("account"))
    updated = born.join(updates, "id").where(F.col("edit") > F.col("seq")).select(
        "registrar_id", "id", F.col("edit").alias("seq"), F.greatest("since", "submitted_at").alias("since"), "ends",
        F.col("account").alias("account_id")).where(F.col("ends").isNull() | (F.col("since") < F.col("ends")))
    states = Window.partitionBy("registrar_id", "id").orderBy(F.col("since").asc_nulls_first(), "seq")
    newest = F.max("seq").over(states.rowsBetween(Window.unboundedPreceding, 0))
    return born.unionByName(updated).withColumn("newest", newest).where("seq = newest").select(
        "registrar_id", "account_id", "since",
        F.coalesce(F.lead("since").over(states), F.col("ends")).alias("until"))


def accounts_as_of(topups: DataFrame, edits: DataFrame, mappings: DataFrame) -> DataFrame:
    """The account of each top-up's registrar when it arrived, and after all edits.

    An interval join: a registrar has few intervals, they don't overlap, and
    Spark broadcasts them or splits a busy registrar's top-ups by measured size.
    """
    intervals = account_intervals(edits, mappings)
    then = intervals.withColumnRenamed("account_id", "account_then").where("account_then is not null").alias("i")
    now = intervals.where("until is null").select("registrar_id", F.col("account_id").alias("account_now"))
    received = F.col("t.received_at")
    return topups.alias("t").join(then, (F.col("t.registrar_id") == F.col("i.registrar_id"))
        & (F.col("since").isNull() | (received >= F.col("since"))) & (F.col("until").isNull() | (received < F.col("until"))),
        "left").select("t.*", "account_then").join(now, "registrar_id", "left").select(
        "source_ref", "registrar_id", "amount", "received_at", "account_then", "account_now")
