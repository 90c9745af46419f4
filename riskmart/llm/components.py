"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.operators.common import checkpointed


def _towards_least(links: DataFrame) -> DataFrame:
    """Link all larger neighbours of each node to the least node it knows, itself included."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("a"), F.col("low").alias("b")).distinct())


def _flattened(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    return (links.join(least, "a").select(F.col("b").alias("node"), "low")
            .union(least.select(F.col("a").alias("node"), "low"))
            .where("node > low").toDF("a", "b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (long columns ``a``, ``b``); root: least reachable node.

    Alternates two linking steps until the links form stars.  Each takes the number
    of links no higher, works on one minimum per node, and needs a number of
    rounds that grows with the logarithm of the longest chain.
    """
    links = checkpointed(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                      F.least("a", "b").alias("b")).distinct())
    state = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    before = None
    while (now := links.select(state).first()[0]) != before:
        before = now
        links = checkpointed(_flattened(_towards_least(links)))
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return links.toDF("node", "root").unionByName(roots)
