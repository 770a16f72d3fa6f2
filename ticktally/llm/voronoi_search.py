"""Exact top-k search by inner product as a Voronoi nearest-neighbour join.

One more coordinate gives all stored vectors the same length, so the largest inner product is the
smallest distance.  Pivots split the stored vectors into cells, each summed up by its smallest and
largest distance to its pivot.  A bounded sample of stored vectors shows each query a distance
within which it surely finds its k results.  By the triangle inequality, the query is then copied
only to cells that reach into that distance; cells are searched in full, and their best are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticktally.llm.runs import map_groups
from ticktally.llm.vectors import centroids, matrix, sample, squared_distances, usable
from ticktally.session import fresh_dir

SCALE = 1024
PIVOTS = 16
SAMPLE_ROWS = 4096
PART_ROWS = 4000
#: Queries that a task scores at once; their number in a cell has no bound.
QUERY_BLOCK = 512


def whole(column) -> np.ndarray:
    """Components as ``floor(1024 x)``; exact in doubles while ``|x| < 2**42``."""
    return np.floor(SCALE * matrix(column))


def products(queries: np.ndarray, stored: np.ndarray) -> np.ndarray:
    """Exact integer inner products."""
    largest = np.abs(queries).max(initial=0) * np.abs(stored).max(initial=0) * queries.shape[1]
    if largest < 2 ** 53:
        return (queries @ stored.T).astype(np.int64)
    return queries.astype(np.int64) @ stored.astype(np.int64).T


def _lifted(stored: np.ndarray, longest: float) -> np.ndarray:
    return np.column_stack((stored, np.sqrt(np.maximum(longest - (stored ** 2).sum(1), 0))))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, part_rows: int = PART_ROWS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: each query row's ``k`` best other rows.

    ``vectors`` has ``vec_id`` and ``embedding``.  Ties go to the smaller id; a query with fewer
    than ``k`` other rows gets them all.  Vectors that are null, of an unusual length, or hold a
    null or non-finite component take no part.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    known, points = sample(rows, SAMPLE_ROWS)
    points = np.floor(SCALE * points)
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if not len(points):
        return empty
    dot = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.floor(F.lit(float(SCALE)) * x.cast("double")), F.lit(2.0)))
    longest = rows.agg(F.max(dot)).first()[0] * (1 + 1e-9)
    pivots = centroids(_lifted(points, longest), PIVOTS)

    def assign(batches):
        for batch in batches:
            apart = np.sqrt(squared_distances(_lifted(whole(batch.column("embedding")), longest), pivots))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(apart.argmin(1)), pa.array(apart.min(1))],
                                             names=[*batch.schema.names, "cell", "apart"])

    saved = fresh_dir(spark, "voronoi-cells")
    kind = dict(rows.dtypes)["embedding"]
    rows.mapInArrow(assign, f"vec_id long, embedding {kind}, cell long, apart double").write.parquet(saved)
    stored = spark.read.parquet(saved)
    cells = stored.groupBy("cell").agg(F.min("apart").alias("low"), F.max("apart").alias("high"), F.count("*").alias("n")).orderBy("cell").collect()
    numbers, low, high = (np.array([r[c] for r in cells]) for c in ("cell", "low", "high"))
    parts = {r.cell: -(-r.n // part_rows) for r in cells}
    slack = 1e-6 * np.sqrt(longest)

    def send(batches):
        for batch in batches:
            queries, ids = whole(batch.column("embedding")), batch.column("vec_id").to_numpy()
            if not len(ids):
                continue
            lengths = (queries ** 2).sum(1)
            seen = np.where(ids[:, None] == known, -np.inf, queries @ points.T)
            kth = np.sort(seen, axis=1)[:, -k] if len(known) >= k else np.full(len(ids), -np.inf)
            bound = np.sqrt(np.maximum(lengths + longest - 2 * kth, 0))
            apart = np.sqrt(squared_distances(np.column_stack((queries, np.zeros(len(queries)))), pivots))[:, numbers]
            query, at = np.nonzero(np.maximum(apart - high, low - apart) <= bound[:, None] + slack)
            query, cell, part = (np.array(x, np.int64) for x in zip(*((q, numbers[c], p) for q, c in zip(query, at) for p in range(parts[numbers[c]]))))
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(query)) for c in batch.select(["vec_id", "embedding"]).columns), pa.array(cell), pa.array(part)],
                                             names=["vec_id", "embedding", "cell", "part"])

    sent = rows.where(is_query).mapInArrow(send, f"vec_id long, embedding {kind}, cell long, part long").withColumn("query", F.lit(True))
    split = F.element_at(F.create_map(*(F.lit(x) for item in parts.items() for x in item)), F.col("cell"))
    held = stored.select("vec_id", "embedding", "cell", F.pmod(F.xxhash64("vec_id"), split).cast("long").alias("part"), F.lit(False).alias("query"))

    def search(table: pa.Table):
        key, query, vec_id = (table[c].to_numpy() for c in ("part_key", "query", "vec_id"))
        numbers = whole(table["embedding"])
        edges = np.concatenate(([0], np.flatnonzero(np.diff(key)) + 1, [len(key)]))
        for start, stop in zip(edges[:-1], edges[1:]):
            asks = start + np.flatnonzero(query[start:stop])
            kept = start + np.flatnonzero(~query[start:stop])
            kept = kept[np.argsort(vec_id[kept], kind="stable")]
            for block in (asks[i:i + QUERY_BLOCK] for i in range(0, len(asks), QUERY_BLOCK)):
                score = products(numbers[block], numbers[kept])
                other = vec_id[block][:, None] != vec_id[kept]
                best = np.lexsort((-score, ~other), axis=1)[:, :k]
                row = np.repeat(np.arange(len(block)), best.shape[1])
                best = best.ravel()
                valid = other[row, best]
                row, best = row[valid], best[valid]
                yield pa.RecordBatch.from_arrays([pa.array(vec_id[block][row]), pa.array(vec_id[kept][best]), pa.array(score[row, best])],
                                                 names=["query_id", "vec_id", "score"])

    found = map_groups(held.unionByName(sent).withColumn("part_key", F.xxhash64("cell", "part")).drop("cell", "part"), "part_key", search,
                       "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
