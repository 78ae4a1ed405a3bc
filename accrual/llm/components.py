"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.session import materialize


def lowest_links(links: DataFrame) -> DataFrame:
    """The smallest b of each a as ``low``, and how many links the a has.

    The minima are stored: a join with them then has a plain shuffle on both
    sides, and the links of a node that has very many can be split.
    """
    return materialize(links.groupBy("a").agg(
        F.min("b").alias("low"), F.count(F.lit(1)).alias("n_links")), "lowest")


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every id that occurs in ``links`` (a, b): columns id and component.

    The component is its smallest id. Each round points every node's larger
    neighbours, then its smaller ones, at the smallest of them, until every
    node points straight at its component's smallest id; the number of rounds
    grows with the logarithm of the links' longest path. Links from an id to
    itself and repeated links change nothing; nulls are ignored.
    """
    nodes = materialize(links.where("a is not null and b is not null").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    alone = nodes.where("a = b").select(F.col("a").alias("id"), F.col("a").alias("component"))
    links = nodes.where("a > b")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = lowest_links(both)
        # Only stars around their smallest id are left once no node has a smaller neighbour and another.
        if lowest.where("low < a and n_links > 1").isEmpty():
            break
        large = both.join(lowest, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b"))
        small = large.join(lowest_links(large), "a")
        links = materialize(small.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .unionByName(small.select("a", F.col("low").alias("b"))).distinct(), "small-star")
    # Such a node's smallest neighbour is its component, unless it is the smallest itself.
    found = lowest.select(F.col("a").alias("id"), F.least("a", "low").alias("component"))
    return found.unionByName(alone.join(found, "id", "left_anti"))
