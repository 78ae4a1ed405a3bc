"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of character 1- to 3-grams, hashed to a fixed
number of columns. Document frequencies come from every labelled document; the
weights are learned from a bounded sample of them by follow-the-regularised-
leader (FTRL) with L1 and L2 penalties, on several shards whose models are
averaged. A temperature fitted on labelled rows that the training left out
turns scores into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accrual.llm.sharding import uniform
from accrual.session import materialize

COLUMNS = 1 << 15
UNDETERMINED = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
# Temperatures tried when calibrating.
TEMPERATURES = np.geomspace(0.05, 20.0, 61)
# Characters hashed at a time; longer texts are counted piece by piece.
PIECE_CHARS = 1_000_000


@dataclass(frozen=True)
class Training:
    """How the model is trained.

    ``rows_per_language`` bounds the sample: about so many labelled rows of
    each language are drawn at random (all, if there are fewer).
    """

    rows_per_language: int = 1000
    shards: int = 4
    passes: int = 3
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1e-4
    l2: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # columns x languages
    temperature: float = 1.0


def ngram_counts(text: str) -> np.ndarray | None:
    """How often each hashed n-gram occurs in the whole text; None if it has no letter."""
    if not any(map(str.isalpha, text)):
        return None
    counts = np.zeros(COLUMNS, dtype=np.int64)
    for at in range(0, len(text), PIECE_CHARS):
        # Two characters more, so that no n-gram is lost between pieces.
        piece = NOT_LETTERS.sub(" ", f" {text[at:at + PIECE_CHARS + 2].lower()} ")
        one = np.frombuffer(piece.encode("utf-32-le", "replace"), dtype=np.uint32)
        two = one[:-1] * np.uint32(0x9E3779B1) ^ one[1:]
        three = two[:-1] * np.uint32(0x85EBCA77) ^ one[2:]
        for grams in (one, two, three):
            mixed = grams * np.uint32(0xC2B2AE3D)
            counts += np.bincount(mixed >> np.uint32(17), minlength=COLUMNS)
    return counts


def features(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Columns and unit-length TF-IDF values of a text."""
    counts = ngram_counts(text)
    if counts is None:
        return None
    at = np.flatnonzero(counts)
    values = np.log1p(counts[at]) * idf[at]
    return at, values / max(np.sqrt(values @ values), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def document_frequencies(labelled: DataFrame) -> tuple[int, np.ndarray]:
    """Number of labelled documents and, per column, of those that hold it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = 0, np.zeros(COLUMNS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                if (counts := ngram_counts(text)) is not None:
                    rows += 1
                    held += counts > 0
        at = np.flatnonzero(held)
        yield pd.DataFrame({"at": np.append(at, -1), "n": np.append(held[at], rows)})

    total = np.zeros(COLUMNS, dtype=np.int64)
    # At most one row for each column.
    sums = labelled.select("text").mapInPandas(count, "at long, n long").groupBy("at").agg(
        F.sum("n").alias("n")).toPandas()
    inside = sums[sums["at"] >= 0]
    total[inside["at"]] = inside["n"]
    return int(sums.loc[sums["at"] < 0, "n"].sum()), total


def train_ftrl(rows: pd.DataFrame, classes: int, how: Training) -> np.ndarray:
    """FTRL-proximal over the rows (columns ``at``, ``x``, ``y``), repeated ``passes`` times."""
    z, n = np.zeros((COLUMNS, classes)), np.zeros((COLUMNS, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - how.l1, 0.0)
        return -shrunk / ((how.beta + np.sqrt(n[at])) / how.alpha + how.l2)

    truth = np.eye(classes)
    for turn in range(how.passes):
        for row in np.random.default_rng([how.seed, turn]).permutation(len(rows)):
            at, x, y = rows["at"].iat[row], rows["x"].iat[row], rows["y"].iat[row]
            now = weights(at)
            gradient = np.outer(x, softmax(x @ now) - truth[y])
            squares = gradient ** 2
            z[at] += gradient - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / how.alpha * now
            n[at] += squares
    return weights(slice(None))


def sample_features(labelled: DataFrame, languages: list[str], idf: np.ndarray,
                    how: Training) -> DataFrame:
    """Features of a random sample of about ``rows_per_language`` rows per language."""
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.coalesce(*[F.when(F.col("lang") == name, F.lit(how.rows_per_language / sizes[name]))
                         for name in languages])
    draw = uniform(F.lit(how.seed), F.col("text"), F.col("doc_id"))
    number = {name: k for k, name in enumerate(languages)}

    def featurize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(f, s, number[lang]) for text, lang, s in zip(
                batch["text"], batch["lang"], batch["shard"]) if (f := features(text, idf))]
            yield pd.DataFrame({"at": [f[0] for f, _, _ in found], "x": [f[1] for f, _, _ in found],
                                "y": [y for _, _, y in found], "shard": [s for _, s, _ in found]})

    # One shard more than is trained on: it fits the temperature.
    shard = F.pmod(F.xxhash64(F.lit("shard"), "doc_id", "text"), F.lit(how.shards + 1)).cast("int")
    return labelled.where(draw < share).select("text", "lang", shard.alias("shard")).mapInPandas(
        featurize, "at array<long>, x array<double>, y int, shard int")


def fit(labelled: DataFrame, how: Training = Training()) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows lacking text or language are left out."""
    labelled = labelled.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).where(
        "text is not null and lang is not null")
    languages = sorted(r["lang"] for r in labelled.select("lang").distinct().collect())
    documents, held = document_frequencies(labelled)
    idf = np.log((1 + documents) / (1 + held)) + 1.0
    if not languages or not documents:
        return LanguageModel([], idf, np.zeros((COLUMNS, 0)))
    classes = len(languages)
    sample = materialize(sample_features(labelled, languages, idf, how), "language-sample")

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        weights = train_ftrl(rows, classes, how)
        at = np.flatnonzero(weights.any(axis=1))
        return pd.DataFrame({"at": at, "w": list(weights[at])})

    # At most one row for each column and shard; each shard holds a bounded share of the sample.
    learned = sample.where(F.col("shard") < how.shards).groupBy("shard").applyInPandas(
        learn, "at long, w array<double>").toPandas()
    weights = np.zeros((COLUMNS, classes))
    for at, w in zip(learned["at"], learned["w"]):
        weights[at] += np.asarray(w) / how.shards
    return LanguageModel(languages, idf, weights, fit_temperature(sample, weights, how))


def fit_temperature(sample: DataFrame, weights: np.ndarray, how: Training) -> float:
    """The temperature with the smallest log loss on the rows left out of the training."""

    def losses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, x, y in zip(batch["at"], batch["x"], batch["y"]):
                scores = np.asarray(x) @ weights[np.asarray(at)]
                right = softmax(scores / TEMPERATURES[:, None])[:, y]
                yield pd.DataFrame({"k": range(len(TEMPERATURES)), "loss": -np.log(right + 1e-12)})

    best = sample.where(F.col("shard") == how.shards).mapInPandas(losses, "k int, loss double").groupBy(
        "k").agg(F.avg("loss").alias("loss")).orderBy("loss", "k").head()
    return float(TEMPERATURES[best["k"]]) if best else 1.0


def predictor(model: LanguageModel) -> Callable[[Column], Column]:
    """A column function: text to struct of ``lang_pred`` and ``score``."""
    weights = model.weights / model.temperature
    languages, idf = model.languages, model.idf

    def best(text: str | None) -> tuple[str, float]:
        found = features(text, idf) if text and languages else None
        if found is None:
            return UNDETERMINED, 0.0
        chances = softmax(found[1] @ weights[found[0]])
        return languages[int(chances.argmax())], float(chances.max())

    @F.pandas_udf("lang_pred string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best(t) for t in text], columns=["lang_pred", "score"])

    return predict


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability), replacing columns of those names.

    Only ``text`` is read, all of it. A text that is null or has no letter, and
    any text under a model that saw no labelled row, gets ``und`` and 0.
    """
    return docs.withColumn("_found", predictor(model)(F.col("text"))).withColumn(
        "lang_pred", F.col("_found.lang_pred")).withColumn(
        "score", F.col("_found.score")).drop("_found")
