"""Near-duplicate documents by MinHash.

Documents are sets of five-word shingles. Bands of hash minima bring together
documents that may be similar, which groups them into clusters. Within a
cluster, pairs whose signatures agree are checked on their full sets, and the
links found are joined into components. No step lists all pairs of a group:
a document that is already linked to its group is not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.llm.components import connected_components
from accrual.llm.pieces import chunks
from accrual.session import materialize

WORDS = 5
# Two sets link when PERCENT_OF * |intersection| >= PERCENT * |union|.
PERCENT, PERCENT_OF = 75, 100
# 40 bands of 5 minima: a pair of similarity 0.75 shares no band once in 50,000 cases.
BANDS, ROWS = 40, 5
# Signatures that agree less than this belong to pairs under 0.75 but for one case in a million.
AGREEMENT = 0.60
# Documents of a cluster compared in one task, and those that all tasks of a cluster share.
BLOCK, HUBS = 1000, 50
# Up to so many ids are sent to every executor to pick their documents; more are joined by shuffle.
BROADCAST_IDS = 4_000_000
_random = np.random.default_rng(20_240_229)
MULTIPLY = _random.integers(0, 2 ** 64, (BANDS * ROWS, 1), dtype=np.uint64) | np.uint64(1)
ADD = _random.integers(0, 2 ** 64, (BANDS * ROWS, 1), dtype=np.uint64)
PLACES = _random.integers(0, 2 ** 64, WORDS + 1, dtype=np.uint64) | np.uint64(1)


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the hash of each word; A-Z count as lower case, ASCII white space parts words."""
    plain = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = pc.ascii_split_whitespace(plain)
    coded = words.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()],
                      dtype=np.uint64)[coded.indices.to_numpy()]
    ends = words.offsets.to_numpy()
    for k, length in enumerate(pc.binary_length(plain).to_numpy()):
        yield hashes[ends[k]:ends[k + 1]] if length else hashes[:0]


def shingles(words: np.ndarray) -> np.ndarray:
    """The distinct five-word shingles as sorted hashes; fewer words make one shingle."""
    if not len(words):
        return words
    width = min(WORDS, len(words))
    last = len(words) - width + 1
    mixed = np.full(last, PLACES[WORDS] * np.uint64(width), dtype=np.uint64)
    for k in range(width):
        mixed += words[k:k + last] * PLACES[k]
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * np.uint64(0xBF58476D1CE4E5B9))


def minima(members: np.ndarray) -> np.ndarray:
    """Smallest value of each universal hash function over the set, as 32-bit numbers."""
    low = np.full(BANDS * ROWS, 2 ** 64 - 1, dtype=np.uint64)
    keys = members >> np.uint64(32)
    for at in range(0, len(keys), 2048):
        np.minimum(low, (MULTIPLY * keys[at:at + 2048] + ADD).min(axis=1), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, digest of the set and band keys of each text."""
    for batch in (part for whole in batches for part in chunks(whole)):
        sizes, digests, bands = [], [], []
        for words in word_hashes(batch.column("text")):
            members = shingles(words)
            sizes.append(len(members))
            digests.append(xxhash.xxh3_128_digest(members.tobytes()))
            rows = minima(members).reshape(BANDS, ROWS)
            bands.append([xxhash.xxh3_64_intdigest(row.tobytes(), seed=k) >> 1
                          for k, row in enumerate(rows)] if len(members) else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])


def load_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets and minima of each text, as packed numbers."""
    for batch in (part for whole in batches for part in chunks(whole)):
        sets = [shingles(words) for words in word_hashes(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary()),
             pa.array([minima(s).tobytes() for s in sets], pa.binary())], ["doc_id", "members", "minima"])


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets link."""
    if PERCENT_OF * min(len(a), len(b)) < PERCENT * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return PERCENT_OF * common >= PERCENT * (len(both) - common)


def spanning_links(docs: pd.DataFrame) -> pd.DataFrame:
    """Links that join each component of these documents, and no more than that.

    ``part`` names the component a document is already known to be in; the
    documents of one part are not compared with each other.
    """
    docs = docs.drop_duplicates("doc_id").reset_index(drop=True)
    ids, parts = docs["doc_id"].to_numpy(), docs["part"].to_numpy()
    sets = [np.frombuffer(m, dtype=np.uint64) for m in docs["members"]]
    signs = np.stack([np.frombuffer(m, dtype=np.uint32) for m in docs["minima"]])
    waiting, links = np.ones(len(ids), dtype=bool), []
    for seed in range(len(ids)):
        reached = [seed] if waiting[seed] else []
        waiting[seed] = False
        while reached:
            a = reached.pop()
            same = np.flatnonzero(waiting & (parts == parts[a]))
            waiting[same] = False
            reached.extend(same)
            rest = np.flatnonzero(waiting)
            for b in rest[(signs[rest] == signs[a]).mean(axis=1) >= AGREEMENT]:
                if waiting[b] and similar(sets[a], sets[b]):
                    waiting[b] = False
                    reached.append(b)
                    links.append((ids[a], ids[b]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def link_clusters(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links (a, b) that join all similar documents of each cluster (id, component).

    A large cluster is dealt to blocks that share some documents, its hubs.
    What its blocks leave outside its largest component is then compared with
    every document of the cluster.
    """
    chosen = clusters.withColumnRenamed("id", "doc_id")
    if chosen.count() <= BROADCAST_IDS:
        chosen = F.broadcast(chosen)
    sets = docs.join(chosen.select("doc_id"), "doc_id", "left_semi").select("doc_id", "text").mapInArrow(
        load_sets, "doc_id long, members binary, minima binary")
    sizes = clusters.groupBy("component").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    sets = materialize(sets.join(materialize(clusters.join(sizes, "component").withColumnRenamed(
        "id", "doc_id"), "clusters"), "doc_id"), "shingle-sets")

    draw = F.xxhash64("doc_id")
    own = F.pmod(draw, "blocks").cast("int")
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    is_hub = F.pmod(F.xxhash64("doc_id", F.lit("hub")), F.col("blocks").cast("long") * BLOCK) < HUBS
    first = sets.withColumn("part", F.col("doc_id")).withColumn(
        "block", F.explode(F.when(is_hub, all_blocks).otherwise(F.array(own))))
    links = materialize(first.groupBy("component", "block").applyInPandas(
        spanning_links, "a long, b long"), "links")

    large = sets.where("blocks > 1")
    if large.isEmpty():
        return links
    parts = connected_components(links).toDF("doc_id", "part")
    known = materialize(large.join(parts, "doc_id", "left").withColumn(
        "part", F.coalesce("part", "doc_id")), "parts")
    largest = known.groupBy("component", "part").count().groupBy("component").agg(
        F.max_by("part", F.struct("count", "part")).alias("main"))
    marked = known.join(F.broadcast(largest) if largest.count() <= BROADCAST_IDS else largest, "component")
    # Those outside meet every block; each chunk of them does so in a task of its own.
    outside = materialize(marked.where("part != main"), "outside")
    chunks = outside.groupBy("component").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("chunks"))
    turn = F.pmod(F.xxhash64("doc_id", F.lit("chunk")), F.col("chunks")).cast("int")
    left = outside.join(chunks, "component").withColumn("chunk", turn).withColumn(
        "block", F.explode(all_blocks))
    right = marked.join(chunks, "component").withColumn("block", own).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    return parts.where("doc_id != part").toDF("a", "b").unionByName(
        left.unionByName(right).groupBy("component", "block", "chunk").applyInPandas(
            spanning_links, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents whose shingle sets have a similarity of at least 0.75.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; further columns are
    ignored. Returns doc_id, n_shingles, component_id (the smallest id that
    links lead to) and kept (whether that is the document itself), one row per
    input row. Documents without words, null or empty, link with nothing.
    Rows with the same id must hold the same text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(docs.mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, bands array<long>"), "signatures")
    # Equal sets are one class from here on, however many documents share it.
    classes = materialize(signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("class_id")), "classes")
    keys = signed.join(classes, (signed["digest"] == classes["digest"]) & (
        signed["doc_id"] == classes["class_id"]), "left_semi").select(
        "doc_id", F.explode("bands").alias("band"))
    shared = materialize(keys.groupBy("band").agg(
        F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last"), "shared-bands")
    near = keys.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    clusters = materialize(connected_components(near), "candidate-clusters")
    groups = materialize(connected_components(link_clusters(docs, clusters)), "components")
    lowest = materialize(classes.join(groups, F.col("class_id") == F.col("id"), "left").select(
        "digest", F.coalesce("component", "class_id").alias("component_id")), "class-components")
    # Sets without words share a digest that no class has.
    return signed.join(lowest, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
