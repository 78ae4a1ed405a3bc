"""Mix sources to target weights by Poisson replication.

A source whose target share is r times its own size is repeated r times on
average: each of its documents appears k times, k drawn from a Poisson
distribution with mean r. The draw comes from a hash of the document's id, so
documents are mixed independently of each other and alike on every run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accrual.llm.sharding import uniform
from accrual.session import materialize


def cumulative_poisson(mean: Column) -> Column:
    """Array of P(X <= k) for k = 0, 1, ..., until what is left is below double precision."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 24).cast("int")
    start = F.struct((-mean).alias("log_p"), F.array(F.exp(-mean)).alias("upto"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(mean) - F.log(k.cast("double"))
        return F.struct(log_p.alias("log_p"), F.array_append(
            state["upto"], F.element_at(state["upto"], -1) + F.exp(log_p)).alias("upto"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add)["upto"]


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None,
                     temperature: float = 0.5, growth: float = 1.0) -> DataFrame:
    """Per source, how often its documents must be repeated to reach its weight.

    ``weights`` gives each source's share of the mixture (any scale; a source
    without one gets none). Without weights, a source of n documents weighs
    n ** temperature, which raises small sources. The mixture holds about
    ``growth`` times as many documents as the input.
    """
    sizes = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weight = F.pow("n", F.lit(temperature))
    else:
        weight = F.coalesce(*[F.when(F.col("source") == name, F.lit(float(share)))
                              for name, share in weights.items()], F.lit(0.0))
    everything = Window.partitionBy()  # one row per source
    return sizes.withColumn("weight", weight).select(
        "source", (growth * F.sum("n").over(everything) * F.col("weight")
                   / F.nullif(F.sum("weight").over(everything), F.lit(0.0)) / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None,
                temperature: float = 0.5, growth: float = 1.0, seed: int = 0) -> DataFrame:
    """The documents repeated to their sources' target weights, in a random order.

    ``docs`` needs ``doc_id`` and ``source``. Returns its columns and ``copy``
    (from 1), which replaces an input column of that name. Documents without a
    source form a source of their own, which can only be weighed by
    temperature. Rows with the same id are repeated equally often. The order
    is random over the whole output: rows are dealt to partitions by a hash
    and sorted by it. An empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c != "copy"]
    # Stored, so that its size is known and the texts are not shuffled to meet a small table.
    rates = materialize(repetition_rates(docs, weights, temperature, growth).where("rate > 0").select(
        F.col("source").alias("_source"), cumulative_poisson(F.col("rate")).alias("_upto")), "rates")
    drawn = docs.select(*kept, uniform(F.lit(seed), F.lit("count"), F.col("doc_id")).alias("_draw"))
    counted = drawn.join(rates, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_copies", F.size(F.filter("_upto", lambda p: p <= F.col("_draw")))).where("_copies > 0")
    place = F.xxhash64(F.lit(seed), F.lit("order"), F.col("doc_id"), F.col("copy"))
    return counted.select(*kept, F.explode(F.sequence(F.lit(1), "_copies")).alias("copy")).withColumn(
        "_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")
