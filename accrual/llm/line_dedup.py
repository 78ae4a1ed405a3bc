"""Removal of passages that repeat across documents, as chunks of whole lines.

Rolling hashes over the hashes of two and of three neighbouring lines choose where
chunks begin and end: a boundary lies wherever such a window of lines is new to the
corpus. It depends on the lines beside it alone, so lines put in before a passage
don't move it. Chunks of several lines go after a comparison of their bytes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accrual.session import materialize

# Shorter chunks stay: closing brackets, list marks and table rules repeat without being a passage.
LEAST_WORDS = 10
# Up to so many places in texts, of 16 bytes each, are sent to every executor; more are joined by shuffle.
BROADCAST_PLACES = 4_000_000


def by_size(stored: DataFrame, places: str) -> DataFrame:
    """The stored table, marked for broadcast if its arrays ``places`` hold few entries together."""
    entries = stored.agg(F.sum(F.size(places) + 1)).first()[0] or 0
    return F.broadcast(stored) if entries <= BROADCAST_PLACES else stored


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where lambdas refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def filled_lines(text: Column) -> Column:
    """The lines that aren't blank, each with its number in the text."""
    lines = F.transform(F.split(text, "\n", -1), lambda line, at: F.struct(at.alias("at"), line.alias("line")))
    return F.filter(lines, lambda row: row["line"].rlike(r"\S"))


def line_windows(text: Column) -> Column:
    """Per two neighbouring lines their rolling hash, and the one that takes in the line before them."""
    hashes = F.transform(filled_lines(text), lambda row: F.xxhash64(row["line"]))
    return with_value(hashes, lambda h: F.transform(F.slice(h, 2, F.greatest(F.size(h) - 1, F.lit(0))), lambda last, k:
        F.struct(k.alias("k"), F.xxhash64(F.get(h, k), last).alias("two"),
                 F.xxhash64(F.get(h, k - 1), F.get(h, k), last, F.lit(3)).alias("three"))))


def line_pairs(text: Column, places: Column) -> Column:
    """The two neighbouring lines at each of the places: their numbers, and both joined."""
    return with_value(filled_lines(text), lambda lines: F.transform(places, lambda place: F.struct(
        place["k"].alias("k"), place["joined"].alias("joined"),
        F.get(lines, place["k"])["at"].alias("start"), F.get(lines, place["k"] + 1)["at"].alias("end"),
        F.concat(F.get(lines, place["k"])["line"], F.lit("\n"), F.get(lines, place["k"] + 1)["line"]).alias("lines"))))


def without_lines(text: Column, chunks: Column) -> Column:
    """The text without the lines of these chunks; empty if only blank lines are left."""
    removed = F.flatten(F.transform(chunks, lambda chunk: F.sequence(chunk["start"], chunk["end"])))
    rest = with_value(F.split(text, "\n", -1), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed), lambda at: F.get(lines, at)), "\n"))
    return with_value(rest, lambda left: F.when(left.rlike(r"\S"), left).otherwise(""))


def repeated_pairs(docs: DataFrame) -> DataFrame:
    """Neighbouring lines that stand elsewhere too, by their hashes, with their text.

    ``joined`` tells that they stood earlier with the line before them as well.
    Only hashes are shuffled to find them; texts move once, by document.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    windows = docs.select("doc_id", F.explode(line_windows(F.col("text"))).alias("window")).select("doc_id", "window.*")
    repeated = materialize(windows.select(
        F.struct("doc_id", "k").alias("place"), F.explode(F.array("two", "three")).alias("hash")
    ).groupBy("hash").agg(F.count("*").alias("n"), F.min("place").alias("first")).where("n > 1").drop("n"), "windows")
    places = windows.join(repeated.select(F.col("hash").alias("two")), "two").join(
        repeated.withColumnRenamed("hash", "three"), "three", "left").groupBy("doc_id").agg(F.collect_set(F.struct(
            "k", F.coalesce(F.struct("doc_id", "k") > F.col("first"), F.lit(False)).alias("joined"))).alias("places"))
    return docs.select("doc_id", "text").join(by_size(materialize(places, "places"), "places"), "doc_id").select(
        "doc_id", F.explode(line_pairs(F.col("text"), F.col("places"))).alias("pair")).select("doc_id", "pair.*")


def repeated_chunks(docs: DataFrame, least_words: int) -> DataFrame:
    """Per document the chunks that stood earlier, as first and last line number."""
    pairs = materialize(repeated_pairs(docs), "repeated-pairs")
    first = pairs.groupBy("lines").agg(F.min(F.struct("doc_id", "start", "end")).alias("first"))
    own = F.col("doc_id") == F.col("first.doc_id")
    words = lambda at: F.regexp_count(F.split_part("lines", F.lit("\n"), F.lit(at)), F.lit(r"\S+"))
    # Where a line follows itself, a pair can overlap its first occurrence, which stays whole.
    old = pairs.join(first, "lines").where(F.struct("doc_id", "start") > F.struct("first.doc_id", "first.start")).select(
        "doc_id", "k", "joined", "start", "end", (own & (F.col("start") <= F.col("first.end"))).alias("overlaps"),
        words(1).alias("words_1"), words(2).alias("words_2"))
    by_place = Window.partitionBy("doc_id").orderBy("k")
    follows = F.coalesce(F.lag("k").over(by_place) == F.col("k") - 1, F.lit(False))
    # A line between two chunks counts for the first of them.
    chunks = old.repartition("doc_id").dropDuplicates(["doc_id", "k"]).withColumn("follows", follows).withColumn(
        "chunk", F.sum(F.when(F.col("follows") & F.col("joined"), 0).otherwise(1)).over(by_place)
    ).withColumn("both", (~F.col("follows") & ~F.col("overlaps")).cast("int")).groupBy("doc_id", "chunk").agg(
        F.min(F.col("start") + 1 - F.col("both")).alias("start"), F.max("end").alias("end"),
        F.sum(F.col("both") + 1).alias("lines"), F.sum(F.col("words_2") + F.col("both") * F.col("words_1")).alias("words"))
    return chunks.where((F.col("lines") > 1) & (F.col("words") >= least_words)).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("_chunks"))


def remove_repeated_chunks(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents without the passages of two or more lines that occurred before.

    ``docs`` needs ``doc_id`` and ``text``. Returns its columns with the new
    text and ``removed_chunks``, the number of chunks that went, which replaces
    a column of that name. The first occurrence is the one with the smallest
    doc_id, then the earliest in its text. A chunk is a run of lines of which
    every two stood side by side before, byte by byte, and every three stood
    together; it goes if it has at least two lines and ``least_words`` words.
    So a text made of the ends of two earlier passages isn't taken for one.

    Lines are parted by line feeds; blank ones neither make a passage nor part
    one. A document of which nothing else is left has an empty text, as has
    every later copy of a text of several lines and enough words. Null and empty
    texts stay as they are; rows without an id take no part and stay too. An
    empty table gives an empty one. Rows with the same id must hold the same text.
    """
    kept = [c for c in docs.columns if c != "removed_chunks"]
    found = materialize(repeated_chunks(docs, least_words), "repeated-chunks")
    return docs.select(*kept).join(by_size(found, "_chunks"), "doc_id", "left").withColumn(
        "text", F.when(F.col("_chunks").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("_chunks")))
    ).withColumn("removed_chunks", F.coalesce(F.size("_chunks"), F.lit(0))).select(*kept, "removed_chunks")
