"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are grown on a bounded random sample and every vector is sent down
each of them to a leaf. A query walks all trees through one priority queue,
always taking the branch that it missed by the smallest margin, until the
leaves visited hold enough vectors. Those are ranked by their exact inner
product with the query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrual.llm.sharding import uniform
from accrual.session import materialize


@dataclass(frozen=True)
class Search:
    """Sizes of the forest and of a search.

    ``sample_rows`` bounds the vectors that the trees are grown on. A query
    visits leaves until they hold ``visited`` times the sample, all trees
    together. The defaults find nine in ten neighbours even among vectors that
    point in random directions, where a query must see most of them; vectors
    with real clusters need a far smaller ``visited`` and more ``leaves``. A
    tree has about so many leaves whatever the table's size, so the candidates
    that a query gets back, k from every leaf, don't grow with the table.
    ``block`` vectors of a leaf meet as many of its queries in one task.
    """

    trees: int = 4
    leaves: int = 32
    sample_rows: int = 20_000
    visited: float = 1.1
    block: int = 20_000
    seed: int = 0


class Tree(NamedTuple):
    directions: np.ndarray  # one row per inner node
    thresholds: np.ndarray
    children: np.ndarray  # below and above the threshold; leaf k is -1 - k
    leaf_sizes: list[int]


def grow(points: np.ndarray, leaf_rows: int, random: np.random.Generator) -> Tree:
    """A tree of median splits along random directions; equal points stay together."""
    directions, thresholds, children, leaves = [], [], [], []

    def split(rows: np.ndarray) -> int:
        direction = random.standard_normal(points.shape[1])
        direction /= np.linalg.norm(direction)
        along = points[rows] @ direction
        middle = float(np.median(along)) if len(rows) else 0.0
        above = along > middle
        if len(rows) <= leaf_rows or not above.any():
            leaves.append(len(rows))
            return -len(leaves)
        node = len(directions)
        directions.append(direction)
        thresholds.append(middle)
        children.append((0, 0))
        children[node] = (split(rows[~above]), split(rows[above]))
        return node

    split(np.arange(len(points)))
    width = points.shape[1]
    return Tree(np.array(directions).reshape(-1, width), np.array(thresholds),
                np.array(children, dtype=np.int64).reshape(-1, 2), leaves)


def leaves_of(tree: Tree, points: np.ndarray) -> np.ndarray:
    """The leaf of every point."""
    at = np.full(len(points), 0 if len(tree.thresholds) else -1)
    while (inner := np.flatnonzero(at >= 0)).size:
        node = at[inner]
        above = (points[inner] * tree.directions[node]).sum(axis=1) > tree.thresholds[node]
        at[inner] = tree.children[node, above.astype(int)]
    return -1 - at


def visit(forest: list[Tree], point: np.ndarray, enough: float) -> Iterator[tuple[int, int]]:
    """Trees and leaves in the order of the shared queue, until they hold ``enough`` sample rows."""
    margins = [tree.directions @ point - tree.thresholds for tree in forest]
    queue = [(0.0, t, 0 if len(tree.thresholds) else -1) for t, tree in enumerate(forest)]
    while queue and enough > 0:
        missed, t, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[t][node]
            near = int(margin > 0)
            far = int(forest[t].children[node, 1 - near])
            heapq.heappush(queue, (max(missed, abs(margin)), t, far))
            node = int(forest[t].children[node, near])
        enough -= forest[t].leaf_sizes[-1 - node]
        yield t, -1 - node


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has only finite components and is not zero."""
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("v")).where(
        F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, how: Search = Search()) -> DataFrame:
    """The k vectors with the largest inner product for every query.

    Both tables need ``vec_id`` and ``embedding``; a query's own id is no
    candidate. Returns query_id, rank (from 1), vec_id and score, ties by
    smaller vec_id. Null, zero and non-finite vectors take no part, nor do those
    of another length than most of ``vectors``.
    Of vectors that are equal, the k + 1 with the smallest ids are enough to
    fill any result, so only those are indexed.
    """
    same = Window.partitionBy("v").orderBy("vec_id")
    width = usable(vectors).agg(F.mode(F.size("v"))).head()[0]
    fits = F.size("v") == F.lit(width)
    asking = usable(queries).where(fits)
    rows = materialize(usable(vectors).where(fits).withColumn("_copy", F.row_number().over(same)).where(
        F.col("_copy") <= k + 1).drop("_copy"), "vectors")
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    count, longest = rows.agg(F.count(F.lit(1)), F.max(norm)).head()
    sample = rows.where(uniform(F.lit(how.seed), F.col("vec_id")) < how.sample_rows / max(count, 1))
    points = sample.select("v").toPandas()["v"]
    # A further component makes all vectors equally long: the largest product is then the nearest.
    def lifted(v: np.ndarray) -> np.ndarray:
        rest = np.maximum((longest or 0.0) ** 2 - (v * v).sum(axis=1), 0.0)
        return np.column_stack((v, np.sqrt(rest)))

    random = np.random.default_rng(how.seed)
    grown = lifted(np.stack(points)) if len(points) else np.zeros((0, 1))
    forest = [grow(grown, max(2 * len(grown) // how.leaves, 1), random) for _ in range(how.trees)]
    enough = max(how.visited * len(grown), 50.0 * k)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                at = lifted(np.stack(batch["v"]))
                for t, tree in enumerate(forest):
                    yield batch.assign(tree=t, leaf=leaves_of(tree, at) if len(grown) else 0)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query, v in zip(batch["vec_id"], batch["v"]):
                point = np.append(v, 0.0) if len(grown) else np.zeros(1)
                visited = list(visit(forest, point, enough))
                yield pd.DataFrame({"query_id": query, "q": [v] * len(visited),
                                    "tree": [t for t, _ in visited], "leaf": [n for _, n in visited]})

    def rank(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(asked) and len(held):
            ids, inside = held["vec_id"].to_numpy(), np.stack(held["v"])
        for at in range(0, len(asked) if len(held) else 0, 256):
            part = asked.iloc[at:at + 256]
            query, q = part["query_id"].to_numpy(), np.stack(part["q"])
            near = q @ inside.T
            near[query[:, None] == ids] = -np.inf
            # The k best of the block, and all that equal the last of them but for rounding.
            last = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -np.inf)
            row, col = np.nonzero((near >= last[:, None] - 1e-9) & (near > -np.inf))
            # Summed alike in every block, so that ties are ties.
            found.append((query[row], ids[col], (q[row] * inside[col]).sum(axis=1)))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    placed = materialize(rows.mapInPandas(index, "vec_id long, v array<double>, tree int, leaf int"), "leaves")
    blocks = materialize(placed.groupBy("tree", "leaf").agg(
        F.ceil(F.count(F.lit(1)) / how.block).cast("int").alias("blocks")), "leaf-blocks")
    parts = F.lit(-(-asking.count() // how.block) or 1)  # the queries are dealt to groups as well
    held = placed.join(blocks, ["tree", "leaf"]).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")).drop("blocks").withColumn(
        "part", F.explode(F.sequence(F.lit(0), parts - 1)))
    asked = asking.mapInPandas(
        search, "query_id long, q array<double>, tree int, leaf int").join(blocks, ["tree", "leaf"]).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks").withColumn(
        "part", F.pmod(F.xxhash64("query_id"), parts).cast("int"))
    keys = ["tree", "leaf", "block", "part"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(
        rank, "query_id long, vec_id long, score double")
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(first)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
