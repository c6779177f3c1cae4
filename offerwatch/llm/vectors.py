"""Approximate nearest neighbours by how vectors order a set of pivots.

Near vectors see the same pivots near, in about the same order. So each vector is represented by
the ranks it gives the pivots. An index block files its vectors under every pivot, with their
ranks; a query adds up how far these ranks are from its own (Spearman's footrule), pivot by pivot
from its nearest on, and only the best of a block are compared with it in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerwatch.functions import ship_with_tasks
from offerwatch.llm.common import read

ship_with_tasks(__name__)

#: The pivots are the vectors whose keys hash lowest; the sample has a fixed size.
PIVOTS = 128
NEIGHBOURS = 20
#: Largest number of vectors and of queries that meet in one task.
BLOCK = 8192
QUERIES = 4096
#: Of each block, the share and the least number of different vectors that are compared in full.
RERANKED = 0.2
LEAST_RERANKED = 512


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Rank of each pivot for each vector: one row per pivot."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    ranks = np.empty(order.shape, np.int16)
    np.put_along_axis(ranks, order, np.arange(order.shape[1], dtype=np.int16)[None, :], axis=1)
    return np.ascontiguousarray(ranks.T)


def nearest_in_block(
    ids: np.ndarray, vectors: np.ndarray, asking: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int = NEIGHBOURS
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its id, the ids of its `k` nearest vectors of a block, and their inner products.

    Equal vectors are ranked once, so many copies can't crowd others out.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    different, which = np.unique(vectors, axis=0, return_inverse=True)
    members = np.argsort(which, kind="stable")  # ids of each different vector together, ascending
    first = np.concatenate([[0], np.cumsum(np.bincount(which))])
    postings = _ranks(different, pivots)
    best = min(len(different), max(LEAST_RERANKED, int(RERANKED * len(different)), k + 1))
    for asked, query, seen in zip(asking, queries, _ranks(queries, pivots).T):
        footrule = np.zeros(len(different), np.int32)
        for pivot in np.argsort(seen):
            footrule += np.abs(postings[pivot] - seen[pivot])
        chosen = np.argpartition(footrule, best - 1)[:best]
        scores = (different[chosen] * query).sum(axis=1)
        enough = min(k + 1, len(chosen))  # the query itself may be among them
        top = scores >= np.partition(scores, -enough)[-enough]
        spread = [(members[first[v] : min(first[v + 1], first[v] + k + 1)], s) for v, s in zip(chosen[top], scores[top])]
        rows = np.concatenate([m for m, _ in spread])
        score = np.repeat([s for _, s in spread], [len(m) for m, _ in spread])
        own = ids[rows] != asked
        rows, score = rows[own], score[own]
        kept = np.lexsort((ids[rows], -score))[:k]
        yield asked, ids[rows][kept], score[kept]


def nearest(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row of `vectors` that `queries` selects, the `k` other rows with the largest inner product.

    Returns query_id, rank from 1, the neighbour's key and score; ties go to the smaller key. Rows
    with a null key, or with a vector that is null, zero, of another length than most, or not
    finite throughout, take no part. Every query meets every block of the index.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), queries.alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & usable(F.col("v")))
    sizes = rows.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.count(F.when(F.col("asks"), 1)).alias("asked"))
    size = sizes.orderBy(F.desc("rows"), "n").first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    rows = rows.filter(F.size("v") == size["n"])
    pivots = np.array([r["v"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("v").collect()])
    blocks, groups = -(-size["rows"] // BLOCK), max(1, -(-size["asked"] // QUERIES))
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    group = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups)).cast("int")
    filed = rows.select("id", "v", own.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    asking = rows.filter("asks").select(
        "id", "v", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), group.alias("group")
    )

    def searched(_, block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if block.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        found = nearest_in_block(
            block["id"].to_numpy(), np.stack(block["v"]), asked["id"].to_numpy(), np.stack(asked["v"]), pivots, k
        )
        ids, near, scores = zip(*found)
        return pd.DataFrame(
            {"query_id": np.repeat(ids, [len(n) for n in near]), "id": np.concatenate(near), "score": np.concatenate(scores)}
        )

    cell = ["block", "group"]
    found = filed.groupBy(*cell).cogroup(asking.groupBy(*cell)).applyInPandas(searched, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return found.select("query_id", "rank", F.col("id").alias(key), "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest others of every row of ``embeddings`` whose vec_id is divisible by 20."""
    return nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
