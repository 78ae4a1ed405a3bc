"""Shards that all hold the same mixture of sources.

Rows are ranked in a seeded random order within their source; a row's rank as
a fraction of its source's size places it on a common line from 0 to 1. Every
stretch of that line holds each source in proportion, so the line is cut into
shards of equal row counts.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accrual.session import materialize


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) drawn from a hash of ``parts``, the same on every run."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2 ** 53))


def ranked(rows: DataFrame, line: str, order: list[str], within: str | None, bins: int) -> DataFrame:
    """Add ``_rank`` (from 0) by ``line`` and ``order``, and ``_total``, per value of ``within``.

    ``line`` must be spread evenly over [0, 1). It is divided into bins that
    are ranked on their own and offset by the counts of the bins before them,
    so that no task holds a whole source.
    """
    group = [within] if within else []
    binned = rows.withColumn("_bin", F.floor(F.col(line) * bins))
    before = Window.partitionBy(*group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    counts = binned.groupBy(*group, "_bin").count().select(
        *[F.col(c).alias("_within") for c in group], F.col("_bin").alias("_at"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"),
        F.sum("count").over(Window.partitionBy(*group)).alias("_total"))
    same = F.col("_bin") == F.col("_at")
    if within:
        same &= F.col(within).eqNullSafe(F.col("_within"))
    inside = Window.partitionBy(*group, "_bin").orderBy(line, *order)
    return binned.withColumn("_inside", F.row_number().over(inside)).join(counts, same).withColumn(
        "_rank", F.col("_before") + F.col("_inside") - 1).drop(
        "_bin", "_at", "_before", "_inside", "_within")


def assign_shards(rows: DataFrame, shards: int = 16, stratum: str = "source",
                  key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 within the shard).

    Shard sizes differ by one row at most, and each source's rows are spread
    over the shards as evenly as its size allows. Rows without a source form a
    source of their own; repeated rows take separate slots; an empty table
    gives an empty result. Every other column is carried along, except that
    input columns named shard or slot are replaced. Pass narrow rows and join
    or write the texts afterwards.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    drawn = materialize(rows.select(*kept, uniform(F.lit(seed), F.col(key)).alias("_draw")), "draws")
    count = drawn.count()
    # The number of bins and the rows in one of them both grow as the root of the input.
    bins = isqrt(count) + 1
    placed = materialize(ranked(drawn, "_draw", [key], stratum, bins).withColumn(
        "_place", (F.col("_rank") + 0.5) / F.col("_total")).drop("_rank", "_total"), "places")
    position = F.col("_rank")
    shard = F.floor(((position + 1) * shards - 1) / F.lit(count or 1)).cast("int")
    return ranked(placed, "_place", [stratum, "_draw", key], None, bins).withColumn(
        "shard", shard).withColumn(
        "slot", position - F.floor(F.col("shard").cast("long") * count / F.lit(shards))
    ).select(*kept, "shard", "slot")


def write_shards(docs: DataFrame, assignment: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write the documents as one folder per shard, each in slot order."""
    (docs.join(assignment.select(key, "shard", "slot"), key)
     .repartition("shard", F.floor(F.col("slot") / 100_000)).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
