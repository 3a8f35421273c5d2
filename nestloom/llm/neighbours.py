"""Nearest vectors by inner product, found through low-dimensional stable projections in a kd-tree.

Vectors get one more component that makes all norms of a block equal, so the
largest inner product is the smallest distance. They are projected on a few
random normal directions and indexed there by a kd-tree. A query visits the
tree's leaves from the nearest on and computes true inner products. If a vector
beyond the next leaf were among the nearest, its projected distance would follow
a chi-square law; the search ends once that would be improbable.

Queries and vectors are cut into blocks, and every pair of blocks is a task's work.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Projected dimensions; even, for the closed form of the chi-square law.
DIMENSIONS = 8
#: The chance that the search leaves out one of the nearest.
MISS = 0.01
VECTORS, QUERIES, LEAF = 8192, 4096, 64


def chi_square_below(x: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The chance that a chi-square variable with an even number of dimensions is below x."""
    half = np.minimum(x, 1e3) / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(dimensions // 2))


def leaves(points: np.ndarray, size: int = LEAF) -> list[np.ndarray]:
    """The leaves of a kd-tree: points are halved at the median of their widest dimension until they are few."""
    open_, done = [np.arange(len(points))], []
    while open_:
        part = open_.pop()
        if len(part) <= size:
            done.append(part)
            continue
        own = points[part]
        order = np.argsort(own[:, np.argmax(own.max(axis=0) - own.min(axis=0))], kind="stable")
        open_ += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    return done


def _exact(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products row by row, summed alike wherever a row stands."""
    return (queries * vectors).sum(axis=1)


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``k`` of the nearest in the block for each query: positions of queries, ids and inner products."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # Of equal vectors only the k + 1 with the smallest ids can be among the nearest.
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    by = np.argsort(same.reshape(-1), kind="stable")
    group = same.reshape(-1)[by]
    nth = np.arange(len(by)) - np.searchsorted(group, group)
    keep = np.sort(by[nth <= k])
    ids, vectors = ids[keep], vectors[keep]

    norms = (vectors**2).sum(axis=1)
    most = norms.max()
    directions = np.random.default_rng(20).standard_normal((vectors.shape[1] + 1, DIMENSIONS))
    points = vectors @ directions[:-1] + np.sqrt(most - norms)[:, None] * directions[-1]
    places, own = leaves(points), (queries**2).sum(axis=1)
    asked = queries @ directions[:-1]
    low, high = (np.stack([f(points[p], axis=0) for p in places]) for f in (np.min, np.max))
    gaps = np.stack([(np.maximum(np.maximum(a - asked, asked - b), 0) ** 2).sum(axis=1) for a, b in zip(low, high)], axis=1)
    way = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, way, axis=1)

    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), -1)
    open_ = np.arange(len(queries))
    for step in range(len(places)):
        far = np.maximum(most + own[open_] - 2 * best[open_, -1], 1e-300)
        open_ = open_[~(chi_square_below(gaps[open_, step] / far) >= 1 - MISS)]
        if not len(open_):
            break
        leaf = way[open_, step]
        for at in np.unique(leaf):
            q, p = open_[leaf == at], places[at]
            score = queries[q] @ vectors[p].T
            # rounding makes equal vectors equal again, so that ties go to the smaller id
            score = np.round(score / np.sqrt(np.maximum(own[q] * most, 1e-300))[:, None], 13) * np.sqrt(own[q] * most)[:, None]
            score[query_ids[q][:, None] == ids[p][None, :]] = -np.inf
            both, who = np.hstack([best[q], score]), np.hstack([found[q], np.broadcast_to(p, score.shape)])
            rank = np.lexsort((who, -both), axis=1)[:, :k]
            best[q], found[q] = np.take_along_axis(both, rank, 1), np.take_along_axis(who, rank, 1)
    at, nth = np.nonzero(best > -np.inf)
    hit = found[at, nth]
    return at, ids[hit], _exact(queries[at], vectors[hit])


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest found of each query: ``query_id``, ``rank`` (from 1), the id and ``score``, the inner product.

    Every row is a candidate for all queries but itself; ties go to the smaller
    id. Ids are whole numbers and unique. Vectors that are null, zero, or hold
    null or non-finite components take no part; vectors of different lengths
    aren't compared. Fewer than ``k`` candidates are all returned.
    """
    items = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    items = items.where(F.col("id").isNotNull() & F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False)))
    n, asking = items.agg(F.count("*"), F.count_if("asks")).first()
    blocks, turns = max(1, -(-n // VECTORS)), max(1, -(-asking // QUERIES))
    spread = lambda parts, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts))
    all_of = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    base = items.select("id", "v", F.size("v").alias("d"), spread(blocks, 1).alias("block"), all_of(turns).alias("turn"))
    asks = items.where("asks").select("id", "v", F.size("v").alias("d"), all_of(blocks).alias("block"), spread(turns, 2).alias("turn"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        at, ids, scores = search(left["id"].to_numpy(), np.stack(left["v"]), right["id"].to_numpy(), np.stack(right["v"]), k)
        return pd.DataFrame({"query_id": right["id"].to_numpy()[at], "id": ids, "score": scores})

    keys = ["d", "block", "turn"]
    found = base.groupBy(keys).cogroup(asks.groupBy(keys)).applyInPandas(compare, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(vec_id), "score")
