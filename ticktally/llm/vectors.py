"""Helpers for tables of embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` of the rows that can be compared.

    Drops null ids, null vectors, vectors with a null or non-finite component, and vectors whose
    length isn't the table's most frequent one.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual.n if usual else 0))


def matrix(column) -> np.ndarray:
    """A list column as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def sample(vectors: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of at most ``rows`` rows, chosen by a hash of the id."""
    found = vectors.select("vec_id", "embedding", F.xxhash64("vec_id").alias("order")).orderBy("order", "vec_id").limit(rows).toArrow()
    return found["vec_id"].to_numpy(), matrix(found["embedding"])


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0)


def centroids(points: np.ndarray, k: int, rounds: int = 12, seed: int = 11) -> np.ndarray:
    """At most ``k`` means of the points (Lloyd's algorithm)."""
    points = np.unique(points, axis=0)
    centers = points[np.random.default_rng(seed).permutation(len(points))[:k]]
    for _ in range(rounds):
        near = squared_distances(points, centers).argmin(1)
        size = np.bincount(near, minlength=len(centers))
        sums = np.zeros_like(centers)
        np.add.at(sums, near, points)
        centers = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centers)
    return np.unique(centers, axis=0)
