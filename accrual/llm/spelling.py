"""Groups of words that differ by a single letter, to tell misspellings from their roots.

A word is laid out by how often each group of letters occurs in it. Words one
edit apart differ by at most one surplus and one missing letter, so a
depth-first search of a trie over these counts, with a budget of one surplus
and one deficit, reaches all of them; the words at its leaves are then compared
letter by letter. The top levels of the trie deal the words to tasks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accrual.session import materialize

# Letters fall into so many groups, by code point: the levels of the trie.
GROUPS = 13
# The trie is cut at the first level where no subtree holds more words than this.
SUBTREE_WORDS = 50_000
CUTS = range(3, GROUPS + 1)
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(docs: DataFrame, least_letters: int = 6) -> DataFrame:
    """Every occurrence of a word in the texts, as ``doc_id`` and ``word``.

    Words are whole runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) of at
    least this length; only A-Z is lower-cased. Null texts have none.
    """
    run = F.lit(rf"[A-Za-zÀ-ÿ]{{{least_letters},}}")
    text = F.translate("text", CAPITALS, SMALL)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, run, F.lit(0))).alias("word"))


def count_words(occurrences: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """Distinct words that are long and frequent enough, with ``n``, their number."""
    return occurrences.where(F.length("word") >= least_letters).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def letter_counts(word: str) -> tuple[int, ...]:
    counts = [0] * GROUPS
    for letter in word:
        counts[ord(letter) % GROUPS] += 1
    return tuple(counts)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def letter_counts_of(words: pd.Series) -> pd.Series:
    return words.map(letter_counts)


def subtrees(prefix: Column, levels: int) -> Column:
    """Prefixes with the same counts, one letter more, or one more and a later one less.

    Two words one edit apart thus meet once: the one with fewer letters of the
    first group where they differ looks for the other.
    """
    steps = [[0] * levels]
    for more in range(levels):
        steps.append([int(at == more) for at in range(levels)])
        steps += [[int(at == more) - int(at == less) for at in range(levels)] for less in range(more + 1, levels)]
    return F.filter(F.transform(F.lit(steps), lambda step: F.zip_with(prefix, step, lambda a, b: a + b)),
                    lambda counts: F.forall(counts, lambda count: count >= 0))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether inserting, deleting or replacing one letter makes one word the other."""
    if len(a) > len(b):
        a, b = b, a
    at = next((at for at, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1:] if len(a) < len(b) else a != b and a[at + 1:] == b[at + 1:]


def leaves(node: dict, counts: tuple[int, ...], level: int = 0, surplus: int = 1, deficit: int = 0) -> Iterator[dict]:
    """Leaves with these counts but for one letter more, and after it one less."""
    if level == GROUPS:
        yield node
        return
    if (child := node.get(counts[level])) is not None:
        yield from leaves(child, counts, level + 1, surplus, deficit)
    if surplus and (child := node.get(counts[level] + 1)) is not None:
        yield from leaves(child, counts, level + 1, 0, 1)
    if deficit and (child := node.get(counts[level] - 1)) is not None:
        yield from leaves(child, counts, level + 1, 0, 0)


def near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs one edit apart, of the words that stand in a subtree and those that look into it."""
    # An edit leaves one half of a word as it was, so the leaves list words by both ends.
    end = int(rows["word"].str.len().min()) // 2
    trie, looking, sizes = {}, defaultdict(list), dict(zip(rows["word"], rows["n"]))
    for word, stands in zip(rows["word"], rows["stands"]):
        counts = letter_counts(word)
        looking[counts].append(word)
        if stands:
            node = trie
            for count in counts:
                node = node.setdefault(count, {})
            node.setdefault((0, word[:end]), []).append(word)
            node.setdefault((1, word[len(word) - end:]), []).append(word)
    found = []
    for counts, words in looking.items():
        same = trie
        for count in counts:
            same = same.get(count, {})
        for leaf in leaves(trie, counts):
            for word in words:
                start = word[:end]
                others = leaf.get((0, start), []) + [
                    other for other in leaf.get((1, word[len(word) - end:]), []) if other[:end] != start]
                found += [(word, other) for other in others
                          if one_edit_apart(word, other) and (leaf is not same or word < other)]
    pairs = pd.DataFrame(found, columns=["word", "near"], dtype=object)
    return pairs.assign(n=pairs["word"].map(sizes).astype("int64"), near_n=pairs["near"].map(sizes).astype("int64"))


def group_spellings(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The likely right form of every word, and the root where such forms end.

    ``words`` needs distinct ``word`` and their numbers ``n``. Adds ``form``,
    the near word (one letter inserted, deleted or replaced) with the largest n,
    ties to the smallest word, if that n is at least ``ratio`` times the word's
    own; ``root``, the last word when following forms, the word itself if it has
    none; ``n_near``, how many near words there are; and ``form_n``. Null words
    are left out; an empty table gives an empty one.
    """
    words = materialize(words.where("word is not null").select(
        "word", F.col("n").cast("long").alias("n"), letter_counts_of("word").alias("counts")), "word-letters")
    prefixes = words.select(F.explode(F.transform(
        F.lit(list(CUTS)), lambda levels: F.slice("counts", F.lit(1), levels))).alias("prefix"))
    largest = dict(prefixes.groupBy("prefix").count().groupBy(F.size("prefix")).agg(F.max("count")).collect())
    levels = next((cut for cut in CUTS if largest.get(cut, 0) <= SUBTREE_WORDS), GROUPS)
    own = F.slice("counts", 1, levels)
    placed = words.select("word", "n", own.alias("own"), F.explode(subtrees(own, levels)).alias("subtree")).select(
        "word", "n", F.array_join("subtree", ",").alias("subtree"), (F.col("subtree") == F.col("own")).alias("stands"))
    pairs = materialize(placed.groupBy("subtree").applyInPandas(
        near_words, "word string, near string, n long, near_n long"), "near-words")
    both = pairs.select("word", "near", "near_n").unionByName(
        pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    frequent = -F.col("best.minus_n") >= F.col("n") * ratio
    formed = materialize(words.select("word", "n").join(best, "word", "left").select(
        "word", "n", F.when(frequent, F.col("best.near")).alias("form"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.minus_n")).alias("form_n")), "word-forms")
    return formed.join(roots(formed, ratio), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(formed: DataFrame, ratio: int) -> DataFrame:
    """The last form reached from every word that has one.

    Each step multiplies n by ``ratio`` or more, which bounds the steps.
    """
    links = formed.where("form is not null").select("word", "form")
    least, most = formed.agg(F.min("n"), F.max("n")).head()
    steps = math.floor(math.log(most / max(least, 1), ratio) + 1e-9) if most else 0
    found = links.withColumnRenamed("form", "root")
    following = links.select(F.col("word").alias("root"), F.col("form").alias("next"))
    for _ in range(steps - 1):
        found = found.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found
