"""Numbering rows in a global order without funnelling them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accrual.session import materialize


def with_global_position(df: DataFrame, order: list[Column], name: str,
                         partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key). Rows are
    range-partitioned on the order, numbered inside each range, and each range
    is offset by the row counts of the ranges before it; only one count per
    range travels to the small offset table. A window without partitioning
    would instead move every row into a single task.

    The range of every row is stored once (in the checkpoint folder), so the
    counts and the numbering read the same assignment of rows to ranges.
    """
    parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = materialize(df.repartitionByRange(int(parts), *order).withColumn(
        "_range", F.spark_partition_id()), "ranges")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_size").over(Window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return local.join(offsets, "_range").withColumn(
        name, (F.col("_offset") + F.col("_local")).cast("bigint")
    ).drop("_range", "_local", "_offset")
