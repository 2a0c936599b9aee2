"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.llm.common import stored


def star_forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links (left[i], right[i]) reduced to one link from each node to its component's smallest node.

    The result has fewer links than nodes, however many links came in.
    """
    nodes, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = place[: len(left)], place[len(left) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        step = root.copy()
        np.minimum.at(step, root[a], low)
        np.minimum.at(step, root[b], low)
        while not np.array_equal(step, step[step]):
            step = step[step]
        if np.array_equal(step, root):
            break
        root = step
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def components(links: DataFrame) -> DataFrame:
    """(node, root): each linked node with the smallest node of its component.

    ``links`` has two BIGINT columns ``a`` and ``b``; loops and repeated links are allowed.
    Alternates the "large star" and "small star" steps, which turn the graph into stars around
    the smallest nodes in a logarithmic number of steps.  Each step is a minimum by node, which
    is combined before the shuffle, and a join, whose hot keys can be split; the links never
    outgrow their first number by more than a constant factor.
    """
    now = _mark(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while seen != (seen := _sum(now)) and seen[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_lowest(both, both).where("n > a").select(F.col("n").alias("a"), F.col("low").alias("b")).distinct()
        small = _to_lowest(large, large).where("n <> low").select(F.col("n").alias("a"), F.col("low").alias("b"))
        centres = large.groupBy("a").agg(F.min("b").alias("b"))
        now = _mark(small.unionByName(centres).distinct())
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _to_lowest(links: DataFrame, of: DataFrame) -> DataFrame:
    """Each link (a, n) with the smallest of a and its neighbours."""
    low = of.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.select("a", F.col("b").alias("n")).join(low, "a")


def _mark(links: DataFrame) -> DataFrame:
    return stored(links, "links")


def _sum(links: DataFrame) -> tuple:
    """Number and checksum of the links: equal for equal sets of links."""
    row = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(cast(xxhash64(b, a) as decimal(38, 0)))")).first()
    return tuple(row)
