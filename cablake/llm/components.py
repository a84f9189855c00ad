"""Connected components of a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.session import checkpoint_root


def forest(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For each of `size` nodes the smallest node that links between nodes reach."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        for side in (left, right):
            np.minimum.at(root, before[side], low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node, root being the smallest node of its component.

    `links` has the columns a and b.  In each round, all neighbours of a node
    are linked to the smallest of them instead: first those above the node,
    then those below it, until nothing changes.  The links never outnumber
    those given, a node with many links is reduced by partial aggregates, and
    each round is cut off in the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)

    def to_smallest(both: DataFrame, above: bool) -> DataFrame:
        """both: (u, v) for each neighbour v that u links to its smallest one."""
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        joined = both.join(least, "u")
        if above:
            return joined.where("v > u and v <> m").select(F.col("v").alias("a"), F.col("m").alias("b"))
        return joined.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b")).where("a <> b")

    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, seen = None, now.agg(state).first()[0]
    while seen != before:
        both = now.select(F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("x")).select("x.*")
        large = to_smallest(both, True).distinct()
        now = to_smallest(large.select(F.col("a").alias("u"), F.col("b").alias("v")), False).distinct().checkpoint()
        before, seen = seen, now.agg(state).first()[0]
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
