"""A training corpus from raw documents, in stages that each store their result.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before kept and the folder of tables, and returns the documents that
stay; the last returns them as tokens.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accrual.llm.language_id import UNDETERMINED, fit, predict_languages
from accrual.llm.line_dedup import remove_repeated_chunks
from accrual.llm.mixing import mix_sources
from accrual.llm.near_dedup import near_duplicates
from accrual.llm.pieces import encode_texts
from accrual.session import materialize

# Documents whose language is less certain than this are rejected.
LEAST_CERTAINTY = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those of no language known from the labels."""
    found = predict_languages(docs, fit(docs))
    certain = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_CERTAINTY)
    return found.where(certain).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop passages that stood in an earlier document, and documents of nothing else."""
    found = remove_repeated_chunks(docs)
    cut = F.col("removed_chunks") > 0
    return found.where(~cut | (F.trim("text") != "")).withColumn(
        "n_chars", F.when(cut, F.length("text")).otherwise(F.col("n_chars")).cast(
            docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    dropped = materialize(near_duplicates(docs).where("not kept").select("doc_id"), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def raise_small_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents so that sources weigh as the root of their size."""
    return mix_sources(docs).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every text as SentencePiece ids, in the order of the mixture."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(docs, model).select("doc_id", "source", "n_tokens", "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known languages", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("source mixture", raise_small_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
