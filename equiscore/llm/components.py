"""Connected components of a graph given as pairs, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscore.session import cut_lineage

PAIRS_PER_TASK = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the pairs (a, b); the component is its smallest node.

    Alternates two steps. Each node first hands the smallest of its neighbourhood to its larger
    neighbours, then links its smaller neighbours to the smallest one. The number of turns grows
    with the logarithm of the longest chain. Neighbour lists are never gathered, only minima.
    """
    pairs = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _fingerprint(pairs)
    while True:
        # Few pairs don't need many tasks, each of which would leave files for every turn.
        tasks = state[0] // PAIRS_PER_TASK + 1
        both = pairs.coalesce(tasks).union(pairs.coalesce(tasks).select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")).coalesce(tasks)
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).coalesce(tasks).distinct().coalesce(tasks)
        lowest = large.groupBy("a").agg(F.min("b").alias("m")).coalesce(tasks)
        small = large.join(lowest, "a")
        linked = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b")))
        pairs = cut_lineage(linked.where("a <> b").coalesce(tasks).distinct().coalesce(tasks))
        now = _fingerprint(pairs)
        if now == state:
            break
        state = now
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())
