"""Exact top-k search by inner product, in three phases with a uniform threshold.

Vectors are cut into a few lists of dimensions, and a score is the sum of one partial score per
list. Queries and vectors meet in blocks, each pair of blocks in one task:

1. Every block ranks each list by itself and scores the leaders in full. The k-th best of all
   leaders of a query is a safe cutoff: k vectors are known to reach it.
2. The cutoff goes back to every block with its query. A vector whose partial scores all lie
   below cutoff / lists can't reach the cutoff, so only the others are collected.
3. What was collected is scored exactly, and the k best are kept.

Components are quantised to floor(scale * x) and summed as integers, so scores and ties are exact.
A block sends at most k entries for a query in either phase, however many equal vectors there are.

Defined results for odd input: vectors that are null or hold a null or non-finite component
take no part, nor do rows with a null key; an empty vector scores 0; where two vectors differ in length, components that one
lacks count as 0; of repeated keys each row is a candidate of its own, and a repeated query is
answered once, by its first vector; extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LISTS = 4
VECTORS_PER_BLOCK = 2048
QUERIES_PER_BLOCK = 2048
FOUND = "query_id bigint, vec_id bigint, score bigint"


def quantised(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """(id, v) of the vectors that take part, v as whole numbers."""
    v = F.col(vector)
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(key).isNotNull() & v.isNotNull() & fine).select(
        F.col(key).cast("long").alias("id"), F.transform(v, lambda x: F.floor(scale * x.cast("double"))).alias("v")
    )


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def partial_scores(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """One matrix of partial inner products per list of dimensions; by floating point where that is exact."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    if bound < 2**52:
        queries, rows = queries.astype(np.float64), rows.astype(np.float64)
    cuts = np.linspace(0, queries.shape[1], LISTS + 1).astype(int)
    return [(queries[:, a:b] @ rows[:, a:b].T).astype(np.int64) for a, b in zip(cuts, cuts[1:])]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Phase 1 where the queries have no cutoff yet, phases 2 and 3 where they have one."""
    found: list[tuple[int, int, int]] = []
    if len(queries) and len(rows):
        width = max(queries["v"].str.len().max(), rows["v"].str.len().max())
        ids, matrix = rows["id"].to_numpy(), as_matrix(rows["v"], width)
        for start in range(0, len(queries), 128):
            part = queries.iloc[start : start + 128]
            lists = partial_scores(as_matrix(part["v"], width), matrix)
            total = sum(lists)
            for i, (query, cutoff) in enumerate(zip(part["id"], part["cutoff"])):
                if pd.isna(cutoff):
                    heads = [np.argpartition(-x[i], min(k, len(ids) - 1))[: k + 1] for x in lists]
                    near = np.unique(np.concatenate(heads))
                else:
                    near = np.flatnonzero(np.logical_or.reduce([x[i] * LISTS >= cutoff for x in lists]))
                    near = near[total[i, near] >= cutoff]
                near = near[ids[near] != query]
                near = near[best(total[i, near], ids[near], k)]
                found += [(query, v, s) for v, s in zip(ids[near], total[i, near])]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def search_blocks(queries: DataFrame, rows: DataFrame, n_queries: int, n_rows: int, k: int) -> DataFrame:
    """Meet every block of queries with every block of vectors."""
    query_blocks, row_blocks = -(-n_queries // QUERIES_PER_BLOCK), -(-n_rows // VECTORS_PER_BLOCK)

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id", "v"), F.lit(max(1, n))).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(1, n) - 1)))

    left = queries.withColumn("qb", block(query_blocks)).withColumn("rb", every(row_blocks))
    right = rows.withColumn("rb", block(row_blocks)).withColumn("qb", every(query_blocks))
    return left.groupBy("qb", "rb").cogroup(right.groupBy("qb", "rb")).applyInPandas(
        lambda q, r: search_block(q, r, k), FOUND)


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
          scale: int = 256) -> DataFrame:
    """The k best other vectors of every row where ``is_query`` holds: query_id, rank, vec_id, score."""
    rows = quantised(vectors, key, vector, scale)
    queries = quantised(vectors.where(is_query), key, vector, scale).groupBy("id").agg(F.min("v").alias("v"))
    n_rows, n_queries = rows.count(), queries.count()
    leaders = search_blocks(queries.withColumn("cutoff", F.lit(None).cast("long")), rows, n_queries, n_rows, k)
    # With fewer than k leaders there is no safe cutoff, and everything is collected.
    cutoffs = ranked(leaders, k).groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score")).otherwise(F.lit(-(2**62))).alias("cutoff"))
    asked = queries.join(cutoffs.withColumnRenamed("query_id", "id"), "id")
    collected = search_blocks(asked, rows, n_queries, n_rows, k)
    return ranked(collected, k).select("query_id", "rank", "vec_id", "score")
