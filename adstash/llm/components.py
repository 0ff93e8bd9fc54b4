"""Connected components of a graph given as pairs of numbers.

Two steps take turns, each one grouping and one join: every node hands its larger
neighbours to the smallest node it knows (large star), then its smaller ones (small
star).  The pairs never grow in number and end as stars around each component's
smallest node, after a number of turns that follows the logarithm of the longest
chain.  A node with very many neighbours is reduced to its minimum on each task
before the shuffle, and that minimum is materialized before the join, so adaptive
execution can split the node's rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstash.sources.workspace import checkpoint_root


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of positions ``a[i]`` and ``b[i]``; ``roots`` holds each position's smallest member."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(shorter := roots[roots], roots):
            roots[:] = shorter


def _hand_over(pairs: DataFrame, others: str) -> DataFrame:
    """Link the neighbours of each ``node`` chosen by ``others`` to the smallest node it knows."""
    least = pairs.groupBy("node").agg(F.min("neighbor").alias("least")).select(
        "node", F.least("node", "least").alias("least")
    ).checkpoint()
    linked = pairs.where(others).join(least, "node").select(F.col("neighbor").alias("a"), F.col("least").alias("b"))
    if others == "neighbor < node":
        linked = linked.union(least.select("node", "least"))
    return linked.where("a != b").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` but the roots themselves.

    ``edges`` has two columns of whole numbers; loops, repeats and either
    direction are fine.  A root is the smallest node of its component.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct().checkpoint()
    state = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")))
    before = pairs.agg(state).first()
    while True:
        both = pairs.select(F.col("a").alias("node"), F.col("b").alias("neighbor")).union(pairs.select("b", "a"))
        pairs = _hand_over(both, "neighbor > node")
        down = pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("neighbor"))
        pairs = _hand_over(down, "neighbor < node").checkpoint()
        after = pairs.agg(state).first()
        if after == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
