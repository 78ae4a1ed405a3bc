"""The text operators applied to the tables of one folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accrual.llm.exact_dedup import deduplicate
from accrual.llm.language_id import fit, predict_languages
from accrual.llm.line_dedup import remove_repeated_chunks
from accrual.llm.mixing import mix_sources
from accrual.llm.near_dedup import near_duplicates
from accrual.llm.neighbours import nearest
from accrual.llm.pieces import encode_texts
from accrual.llm.secrets import KINDS, find_secrets, in_words
from accrual.llm.sharding import assign_shards
from accrual.llm.token_counts import count_tokens


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay when copies that differ only in white space go."""
    return deduplicate(read(spark, folder, "documents"), f"text_digests_{uuid.uuid4().hex}")


def source_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, 16 shards of the same mixture of sources."""
    rows = read(spark, folder, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(rows, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with small sources raised: weights follow the root of each source's size."""
    return mix_sources(read(spark, folder, "documents"))


def text_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every text as SentencePiece ids, and whether they decode to exactly that text."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read(spark, folder, "documents").select("doc_id", "text"), model, verify=True).select(
        "doc_id", "n_tokens", "token_ids", "exact")


def token_counts(spark: SparkSession, folder: str, model: str | None = None, limit: int = 4096) -> DataFrame:
    """Size and number of tokens of every text, and whether it exceeds a context of ``limit`` tokens."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read(spark, folder, "documents").select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def held_out() -> Column:
    """A quarter of the documents, chosen by id, that language models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model learned from three quarters of the labels."""
    docs = read(spark, folder, "documents")
    model = fit(docs.where(~held_out()))
    return predict_languages(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return near_duplicates(read(spark, folder, "documents"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of several lines that stood elsewhere before."""
    return remove_repeated_chunks(read(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in every document, and the parts that complete them."""

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["rank"] == KINDS.index(kind))).cast("long")

    def parts(credential: Column) -> Column:
        return in_words(F.array_compact(F.array(*[credential[part] for part in ("secret", "identifier", "endpoint")])))

    return find_secrets(read(spark, folder, "documents")).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(in_words(F.col("strong")), 256).alias("base_sha256"),
        in_words(F.concat("strong", "linked")).alias("spans"),
        F.transform("credentials", parts).alias("credentials"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors, 20)
