"""Approximate nearest neighbours from stable random projections and a kd-tree.

Vectors are projected onto a few random Gaussian directions. For a pair at distance ``d``, the squared projected
distance divided by ``d ** 2`` then follows a chi-square distribution with as many degrees of
freedom as directions. Each block of vectors gets a kd-tree over the projections. A query visits its
leaves by increasing projected distance and verifies their vectors in full. It stops when a vector as near
as the current last neighbour would, with the given confidence, have been projected closer than anything
still unseen.

Queries and vectors are both dealt out in blocks, and every block of queries meets every block of vectors, so
a task holds one of each whatever their number.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprice.llm.corpus import read_corpus

DIRECTIONS = 8  # even, so that the chi-square distribution has a closed form
CONFIDENCE = 0.99  # of the stopping test
LEAF = 128  # vectors in a leaf of the kd-tree
BLOCK_ROWS = 20_000  # vectors searched in one task
QUERY_ROWS = 4_000  # queries answered in one task


def chi_square(x: float, degrees: int) -> float:
    """Distribution function for an even number of degrees of freedom."""
    half, term, total = x / 2, 1.0, 1.0
    if half > 700:
        return 1.0
    for k in range(1, degrees // 2):
        term *= half / k
        total += term
    return 1 - math.exp(-half) * total


def stopping_ratio(confidence: float, degrees: int) -> float:
    """The squared ratio of projected to true distance that is reached with this confidence at most."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, degrees) < confidence else (low, middle)
    return high


def kd_leaves(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree, each split at the median of its widest direction."""
    leaves, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= size:
            leaves.append(rows)
            continue
        widest = np.argmax(np.ptp(points[rows], axis=0))
        order, half = np.argpartition(points[rows, widest], len(rows) // 2), len(rows) // 2
        open_nodes += [rows[order[:half]], rows[order[half:]]]
    return leaves


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, confidence: float
) -> list[tuple[int, int, float]]:
    """The nearest ``k`` found for each query among one block of vectors, as query, vector and distance."""
    directions = np.random.default_rng(7).standard_normal((vectors.shape[1], DIRECTIONS))
    points, targets = vectors @ directions, queries @ directions
    leaves, ratio = kd_leaves(points, LEAF), stopping_ratio(confidence, DIRECTIONS)
    low, high = (np.array([f(points[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
    found = []
    for query, vector, target in zip(query_ids, queries, targets):
        gaps = np.maximum(np.maximum(low - target, target - high), 0)
        gaps = np.where(gaps > 1e-9 * (1 + np.abs(target)), gaps, 0)  # equal vectors may differ by rounding
        away = np.einsum("ij,ij->i", gaps, gaps)
        near_ids, near = np.zeros(0, np.int64), np.zeros(0)
        for leaf in np.argsort(away, kind="stable"):
            if len(near) == k and away[leaf] > ratio * near[-1] ** 2:
                break
            rows = leaves[leaf]
            rows = rows[ids[rows] != query]
            near_ids = np.concatenate((near_ids, ids[rows]))
            near = np.concatenate((near, np.sqrt(np.sum((vectors[rows] - vector) ** 2, axis=1))))
            first = np.lexsort((near_ids, near))[:k]
            near_ids, near = near_ids[first], near[first]
        found += [(int(query), int(i), float(d)) for i, d in zip(near_ids, near)]
    return found


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors without NULL or non-finite components that are not all zero, as doubles."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))
    return vectors.where(kept).select("vec_id", value.alias("embedding"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, confidence: float = CONFIDENCE) -> DataFrame:
    """The ``k`` nearest vectors found for every query, by Euclidean distance.

    Both inputs have ``vec_id, embedding``. Returns ``query_id, rank, vec_id, score``, nearest first and ties
    by ``vec_id``; a query is never its own neighbour, and has fewer rows if there are fewer vectors. Unusable
    vectors (see ``_usable``) and those of another length than the query take no part. Repeated ids of equal
    vectors count once.
    """
    vectors, queries = (_usable(x).dropDuplicates(["vec_id", "embedding"]) for x in (vectors, queries))
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    width = F.size("embedding").alias("width")
    to_all = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = vectors.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), to_all(groups).alias("group"), width, "*"
    )
    asked = queries.select(
        to_all(blocks).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"), width, "*"
    )

    def search(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(own) and len(wanted):
            order = own["vec_id"].to_numpy().argsort(kind="stable")
            rows = search_block(
                own["vec_id"].to_numpy()[order],
                np.stack(own["embedding"].to_list())[order],
                wanted["vec_id"].to_numpy(),
                np.stack(wanted["embedding"].to_list()),
                k,
                confidence,
            )
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    keys = ["block", "group", "width"]
    found = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` for each one whose id is divisible by 100."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
