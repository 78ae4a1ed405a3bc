"""Exact deduplication against a persistent index of text digests.

Two texts are equal when they are identical once white space is deleted. The
index is a bucketed table holding one digest per text ever kept, sorted within
its buckets, so a new batch meets it in a sort-merge join that shuffles only
the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accrual.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, as lowercase hex; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def unknown(groups: DataFrame, known: DataFrame) -> DataFrame:
    """The digests, with the documents that stay for them, that ``known`` does not hold."""
    return groups.select("digest", "keep_id").join(known.select("digest").hint("merge"), "digest", "left_anti")


def append_new(spark: SparkSession, groups: DataFrame, index: str, buckets: int = BUCKETS) -> None:
    """Append to the index the digests it does not hold yet.

    Appending the same groups again adds nothing, so an interrupted batch is
    simply run again.
    """
    def write(rows: DataFrame) -> None:
        (rows.write.mode("append").format("parquet")
         .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index))

    if not spark.catalog.tableExists(index):
        write(groups.select("digest", "keep_id").limit(0))
    write(unknown(groups, spark.table(index)).repartition(buckets, "digest"))


def deduplicate(docs: DataFrame, index: str, buckets: int = BUCKETS) -> DataFrame:
    """Decide for every document whether it is kept, and add the new texts to ``index``.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored. Of
    equal texts in the batch, the one with the most code points stays, then
    the one with the smallest id. A text the index already holds stays with
    the document that brought it in. Null and empty texts are equal to each
    other. An empty table gives an empty result.

    Returns doc_id, keep_id, group_size (equal texts in this batch), kept and
    text_sha256, one row per input row.
    """
    spark = docs.sparkSession
    digests = materialize(docs.select(
        "doc_id", text_digest(F.col("text")).alias("digest"),
        F.coalesce(F.length("text"), F.lit(0)).alias("length")), "digests")
    groups = materialize(digests.groupBy("digest").agg(
        F.min(F.struct(-F.col("length"), F.col("doc_id")))["doc_id"].alias("keep_id"),
        F.count(F.lit(1)).alias("group_size")), "digest-groups")
    append_new(spark, groups, index, buckets)
    # Stored, so that the last join has a plain shuffle on both sides and adaptive
    # execution can split the partition of a text with very many copies.
    keepers = materialize(groups.drop("keep_id").join(
        spark.table(index).hint("merge"), "digest"), "digest-keepers")
    return digests.join(keepers, "digest").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))
