"""Exact top-k search by inner product over sorted lists, without random access.

Within a block of vectors, every component is a list sorted by value. Reading all lists to the same depth
gives each vector a lower and an upper bound of its score: what was read of it counts exactly, the rest
lies between the end of a list and the place reached in it. Once no unread vector can reach the k-th best
lower bound, only vectors whose upper bound reaches it are scored in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circadia.llm.tables import text_table

TOP = 10
BLOCK = 4096
QUERY_BLOCK = 1024
DEPTHS = (0.125, 0.5, 1.0)
EVERY = 100
SCALE = 1024.0


def bounded_top(vectors: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the positions and scores of at least its k best vectors, ties at the end included."""
    n = len(vectors)
    k = min(k, n)
    lists = np.sort(vectors, axis=0)
    found: list = [None] * len(queries)
    waiting = np.arange(len(queries))
    for depth in DEPTHS:
        read = max(1, min(n, int(np.ceil(depth * n))))
        high, low = lists[n - read], lists[read - 1]
        up, down = np.maximum(queries[waiting], 0).T, np.minimum(queries[waiting], 0).T
        upper = np.maximum(vectors, high) @ up + np.minimum(vectors, low) @ down
        lower = np.where(vectors >= high, vectors, lists[0]) @ up + np.where(vectors <= low, vectors, lists[-1]) @ down
        least = np.partition(lower, n - k, axis=0)[n - k]
        done = (high @ up + low @ down < least) | (read == n)
        for at in np.flatnonzero(done):
            near = np.flatnonzero(upper[:, at] >= least[at])
            found[waiting[at]] = near, vectors[near] @ queries[waiting[at]]
        waiting = waiting[~done]
        if not len(waiting):
            break
    return found


def _block_top(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    rows = []
    if len(queries) and len(vectors):
        ids, asking = vectors["id"].to_numpy(np.int64), queries["id"].to_numpy(np.int64)
        # A query's own rows are left out below, so as many more are asked for.
        own = int(vectors["id"].value_counts().reindex(asking, fill_value=0).max())
        best = bounded_top(np.stack(vectors["v"]).astype(np.float64), np.stack(queries["v"]).astype(np.float64), k + own)
        for query, (near, scores) in zip(asking, best):
            other = ids[near] != query
            near, scores = ids[near][other], scores[other].astype(np.int64)
            for at in np.lexsort((near, -scores))[:k]:
                rows.append((query, near[at], scores[at]))
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of each query, ties to smaller ids.

    Both tables have columns id and v, an array of whole numbers whose products sum to less than 2**53.
    Vectors only meet queries of their own length; a query never finds its own id. Every block of queries
    meets every block of vectors once, and each meeting passes on k rows a query.
    """
    queries = queries.dropDuplicates(["id"])
    blocks, asked = (max(1, -(-t.count() // size)) for t, size in ((vectors, BLOCK), (queries, QUERY_BLOCK)))
    number = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = queries.select("id", "v", F.size("v").alias("length"), number(asked).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = vectors.select("id", "v", F.size("v").alias("length"), F.explode(F.sequence(F.lit(0), F.lit(asked - 1))).alias("part"), number(blocks).alias("block"))
    keys = ["length", "part", "block"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(lambda q, v: _block_top(q, v, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """(id, v) with components floor(1024 x); without vectors that are missing, empty or not finite."""
    x = F.col("embedding")
    odd = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return embeddings.where(x.isNotNull() & (F.size(x) > 0) & ~odd & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").alias("id"), F.transform(x, lambda c: F.floor(c.cast("double") * SCALE)).alias("v")
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 best matches among all embeddings for each one whose id is a multiple of 100."""
    vectors = whole_vectors(text_table(spark, tables, "embeddings"))
    return top_products(vectors, vectors.where(F.col("id") % EVERY == 0))
