"""Near-duplicate vectors by an inverted multi-index.

Two codebooks, one for each half of the vectors, form a grid of cells.  Every vector is stored in
its nearest cell.  As a query it visits cells outwards from there until the target recall is met,
and meets the vectors stored in them; exact cosines in double precision decide the links.

A close vector lies in another cell only if the step to it crosses the planes between the two
cells' centroids, one in each half.  A step in a random direction spends a Beta-distributed part
of its length in that plane pair, which gives the distance at which the target recall is reached.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktally.llm.components import connected_components, local_components
from ticktally.llm.runs import map_groups
from ticktally.llm.vectors import centroids, matrix, sample, squared_distances, usable
from ticktally.session import fresh_dir

COSINE = 0.9
TARGET_RECALL = 0.99
CODEBOOK = 8
#: Rows that the codebooks are fitted on; every row is indexed.
SAMPLE_ROWS = 10_000
#: Rows of one side that a task compares at once.
PART_ROWS = 4000


def _units(column) -> np.ndarray:
    vectors = matrix(column)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def plane_distances(half: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid, and its squared distance to the plane between that and every other one."""
    apart = squared_distances(half, codebook)
    home = apart.argmin(1)
    between = np.sqrt(squared_distances(codebook, codebook))[home]
    crossing = (apart - apart.min(1)[:, None]) / (2 * np.where(between > 0, between, np.inf))
    return home, crossing ** 2


def reach(dimensions: int, cosine: float, recall: float) -> float:
    """Squared distance to the planes up to which cells are visited."""
    part = 1.0 if dimensions <= 4 else 1 - (1 - recall) ** (2 / (dimensions - 2))
    return 2 * (1 - cosine) * part + 1e-12


def near_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = TARGET_RECALL, part_rows: int = PART_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept`` for every row of ``vectors(vec_id, embedding, ...)``.

    Links join vectors with a cosine of at least ``cosine``.  ``component_id`` is the smallest id
    reachable over links; ``kept`` marks it.  Equal vectors are compared once and counted each.
    Vectors that are null, zero, of an unusual length, or hold a null or non-finite component
    link with nothing.
    """
    spark = vectors.sparkSession
    rows = usable(vectors).where(F.exists("embedding", lambda x: x != 0))
    saved = fresh_dir(spark, "distinct-vectors")
    rows.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).write.parquet(saved)
    distinct = spark.read.parquet(saved)
    ids = vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
    _, points = sample(distinct, SAMPLE_ROWS)
    if not len(points):
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    points = points / np.linalg.norm(points, axis=1, keepdims=True)
    middle = points.shape[1] // 2
    books = centroids(points[:, :middle], CODEBOOK), centroids(points[:, middle:], CODEBOOK)
    limit = reach(points.shape[1], cosine, recall)

    def cells_near(units: np.ndarray):
        return (plane_distances(h, c) for h, c in zip((units[:, :middle], units[:, middle:]), books))

    def place(batches):
        for batch in batches:
            units = _units(batch.column("embedding"))
            (a, first), (b, second) = cells_near(units)
            query, i, j = np.nonzero(first[:, :, None] + second[:, None, :] <= limit)
            taken = pa.array(np.concatenate((np.arange(len(units)), query)))
            cells = np.concatenate((a * len(books[1]) + b, i * len(books[1]) + j))
            yield pa.RecordBatch.from_arrays([
                pa.array(cells), pa.array(np.arange(len(cells)) >= len(units)),
                *(batch.column(c).take(taken) for c in ("vec_id", "copies", "embedding"))], names=["cell", "query", "vec_id", "copies", "embedding"])

    saved = fresh_dir(spark, "multi-index")
    kind = dict(distinct.dtypes)["embedding"]
    distinct.mapInArrow(place, f"cell long, query boolean, vec_id long, copies long, embedding {kind}").write.parquet(saved)
    placed = spark.read.parquet(saved)

    # Full cells are dealt out in parts, and every part of queries meets every part of vectors.
    parts = placed.groupBy("cell").agg(*(F.greatest(F.ceil(F.count_if(F.col("query") == side) / part_rows), F.lit(1)).cast("int").alias(name)
                                         for side, name in ((False, "stored_parts"), (True, "query_parts"))))
    own = F.pmod(F.xxhash64("vec_id"), F.when(F.col("query"), F.col("query_parts")).otherwise(F.col("stored_parts"))).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("query"), F.col("stored_parts")).otherwise(F.col("query_parts")) - 1)
    dealt = (placed.join(parts, "cell").withColumn("own", own).withColumn("other", F.explode(others))
             .withColumn("part_key", F.when(F.col("query"), F.xxhash64("cell", "other", "own")).otherwise(F.xxhash64("cell", "own", "other")))
             .select("part_key", "query", "vec_id", "copies", "embedding"))

    def compare(table: pa.Table):
        key, query, vec_id, copies = (table[c].to_numpy() for c in ("part_key", "query", "vec_id", "copies"))
        units = _units(table["embedding"])
        edges = np.concatenate(([0], np.flatnonzero(np.diff(key)) + 1, [len(key)]))
        for start, stop in zip(edges[:-1], edges[1:]):
            asks = start + np.flatnonzero(query[start:stop])
            held = start + np.flatnonzero(~query[start:stop])
            if not len(asks) or not len(held):
                continue
            near = (units[asks] @ units[held].T >= cosine) & (vec_id[asks][:, None] != vec_id[held])
            one, two = np.nonzero(near)
            if not len(one):
                continue
            members, place = np.unique(np.concatenate((vec_id[asks], vec_id[held])), return_inverse=True)
            root = local_components(len(members), place[one], place[len(asks) + two])
            links = np.zeros(len(members), np.int64)
            np.add.at(links, place[:len(asks)], near @ copies[held])
            # A stored vector that doesn't visit the query's own cell counts the link here.
            (a, _), (b, _) = cells_near(units[asks[one]])
            (_, first), (_, second) = cells_near(units[held[two]])
            pair = np.arange(len(one))
            missed = first[pair, a] + second[pair, b] > limit
            np.add.at(links, place[len(asks) + two[missed]], copies[asks[one[missed]]])
            found = np.flatnonzero((links > 0) | (root != np.arange(len(members))))
            yield pa.RecordBatch.from_arrays([pa.array(members[found]), pa.array(links[found]), pa.array(members[root[found]])], names=["rep", "links", "root"])

    saved = fresh_dir(spark, "vector-links")
    map_groups(dealt, "part_key", compare, "rep long, links long, root long").write.parquet(saved)
    links = spark.read.parquet(saved)
    classes = connected_components(links, "rep", "root").toDF("rep", "component")
    counted = distinct.select("embedding", F.col("vec_id").alias("rep"), "copies").join(links.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left").join(classes, "rep", "left")
    found = rows.join(counted, "embedding").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    return (ids.join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
