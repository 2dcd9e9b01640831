"""Connected components of a graph of any size, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.session import checkpoint_root


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest node they reach: (node, component).

    ``links`` has two columns of ids; their order, repeats, links of a node to
    itself and NULL ends mean nothing.  Nodes without a link are not returned.

    Every round hangs each node's larger neighbours, then its smaller ones,
    under the smallest neighbour.  Links never outnumber those given, no
    neighbour list is gathered, and the rounds grow with the logarithm of the
    graph.  Each round is checkpointed in the shared folder.
    """
    checkpoint_root(links.sparkSession)
    stars = (links.toDF("one", "other").dropna()
             .select(F.greatest("one", "other").alias("a"), F.least("one", "other").alias("b"))
             .filter("a > b").distinct().checkpoint())
    before = None
    while (state := _state(stars)) != before:
        before = state
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = small.filter("a > b").union(lowest).distinct().checkpoint()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
