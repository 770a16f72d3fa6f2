"""Exact near-duplicate join of whole texts by Jaccard distance over 5-word shingles.

Jaccard distance is a metric, so a pivot document and the triangle inequality bound which
documents can lie close to each other.  Unrelated texts all lie at distance 1, where pivots
drawn from the corpus would tell nothing.  Pivots are therefore found through shared shingles:

1. Each set is put in one global order (common shingles last).  Two sets with a similarity of at
   least 0.8 share ``k`` of their first ``n - ceil(0.8 n) + k`` shingles, their openings.
2. A document that shares fewer of them with the whole corpus has no partner and is done.
3. The smallest document that holds such a shingle is its pivot.  A document joins the region of
   every pivot that it meets, so boundary documents are copied to several regions and each close
   pair meets in at least one.
4. A region is joined on whole sets: the distance to the region's pivot bounds all others, and
   every document that isn't linked to that pivot becomes a pivot itself.  Regions over
   ``region_rows`` are dealt out in parts; the documents that their pivot leaves over then meet
   the other parts.

Documents with equal sets are one item throughout, so thousands of copies cost one comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticktally.llm.components import connected_components
from ticktally.llm.runs import map_groups
from ticktally.llm.shingles import mix, shingle_sets, text_slices
from ticktally.session import fresh_dir

#: Similarity of at least PERCENT / 100 links two documents.
PERCENT = 80
#: Shingles in fewer documents than this are never treated as common.
COMMON_DOCS = 100
#: At most so many shingles are treated as common: 8 MB in every task.
COMMON_SHINGLES = 1 << 20
REGION_ROWS = 4000

_TOP = np.uint64(1 << 63)


def _shared(n):
    """``k``: how many opening shingles the smaller of two close sets has in common with the other."""
    return 1 + n // 16


def _opening(n, percent: int):
    return n - (n * percent + 99) // 100 + _shared(n)


def _small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a few megabytes of text, whose sets fit in little memory."""
    for batch in batches:
        for first, last in text_slices(batch.column("text")):
            yield batch.slice(first, last - first)


def common_shingles(docs: DataFrame, percent: int = PERCENT, common_docs: int = COMMON_DOCS) -> np.ndarray:
    """Shingles that open many documents' sets, ascending; they only set an order, so a miss costs time, not links.

    The threshold rises with the corpus so that at most ``COMMON_SHINGLES`` can pass it.
    """
    def count(batches):
        for batch in batches:
            # Copies, as a slice would keep its whole set in memory.
            heads = [s[:_opening(len(s), percent)].copy() for part in _small_batches([batch])
                     for s in shingle_sets(part.column("text").to_pylist()) if len(s)]
            if heads:
                keys, n = np.unique(np.concatenate(heads), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys[n > 1].view(np.int64)), pa.array(n[n > 1].astype(np.int64))], names=["shingle", "n"])

    counts = (docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= common_docs))
    saved = fresh_dir(docs.sparkSession, "common-shingles")
    counts.write.parquet(saved)
    counts = docs.sparkSession.read.parquet(saved)
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.where(F.col("n") * COMMON_SHINGLES >= total).select("shingle").toPandas()["shingle"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def _ordered(sets: list[np.ndarray], common: np.ndarray) -> list[np.ndarray]:
    """Each set in the global order: 63-bit hashes, with the top bit set for common shingles."""
    if not sets:
        return []
    flat = np.concatenate(sets)
    keys = flat >> np.uint64(1)
    if len(common):
        at = np.minimum(np.searchsorted(common, flat), len(common) - 1)
        keys[common[at] == flat] |= _TOP
    return [np.unique(s) for s in np.split(keys, np.cumsum([len(s) for s in sets])[:-1])]


def _profiles(docs: DataFrame) -> DataFrame:
    """Per document: the set's size and a 128-bit fingerprint of it."""
    def profile(batches):
        for batch in _small_batches(batches):
            sets = list(shingle_sets(batch.column("text").to_pylist()))
            marks = [(s.sum(dtype=np.uint64), mix(s ^ _TOP).sum(dtype=np.uint64)) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                *(pa.array(np.array([m[k] for m in marks], np.uint64).view(np.int64)) for k in (0, 1))], names=["doc_id", "n_shingles", "mark", "mark2"])

    return docs.select("doc_id", "text").mapInArrow(profile, "doc_id long, n_shingles long, mark long, mark2 long")


def _openings(docs: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """``shingle``, ``doc_id``, ``need``: each document's opening, and how much of it a partner shares at least."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def opening(batches):
        for batch in _small_batches(batches):
            ordered = _ordered(list(shingle_sets(batch.column("text").to_pylist())), shared.value)
            sizes = np.array([len(s) for s in ordered], np.int64)
            length = np.where(sizes > 0, _opening(sizes, percent), 0)
            if length.sum():
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([s[:n] for s, n in zip(ordered, length)]).view(np.int64)),
                    pa.array(np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), length)),
                    pa.array(np.repeat(_shared((sizes * percent + 99) // 100), length).astype(np.int32))], names=["shingle", "doc_id", "need"])

    return docs.select("doc_id", "text").mapInArrow(opening, "shingle long, doc_id long, need int")


def join_sets(sets: list[np.ndarray], first: int, probes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Component labels of one region's documents, and which of them the pivot ``first`` links directly.

    Every pair with a probe in it is decided, except pairs that are connected already.  Each probe
    becomes a pivot in turn.  Where all documents are probes, those that the first pivot links
    needn't: their partners elsewhere are pivots themselves.
    """
    sizes = np.array([len(s) for s in sets])
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    begin = np.concatenate(([0], np.cumsum(sizes)))
    marked = np.zeros(len(code) + 1, bool)

    def overlap(a: int) -> np.ndarray:
        own = code[begin[a]:begin[a + 1]]
        marked[own] = True
        hits = np.add.reduceat(marked[code].astype(np.int64), begin[:-1])
        marked[own] = False
        return hits

    label = np.arange(len(sets))
    shared = overlap(first)
    distance = 1 - shared / (sizes + sizes[first] - shared)
    near = 100 * shared >= percent * (sizes + sizes[first] - shared)
    label[near] = label[first] = first
    reach = 1 - percent / 100 + 1e-9
    for a in np.flatnonzero(probes & ~(near & probes.all())):
        open_ = ((label != label[a]) & (np.abs(distance - distance[a]) <= reach)
                 & (100 * sizes >= percent * sizes[a]) & (100 * sizes[a] >= percent * sizes))
        if open_.any():
            shared = overlap(a)
            hits = open_ & (100 * shared >= percent * (sizes + sizes[a] - shared))
            if hits.any():
                label[np.isin(label, label[hits])] = label[a]
    return label, near


def _join_regions(rows: DataFrame, percent: int) -> DataFrame:
    """Links ``a``-``b`` inside each group; ``region`` is set on documents that its pivot left over."""
    def join(table: pa.Table):
        groups, ids, regions, pivots = (table[c].to_numpy() for c in ("part_key", "doc_id", "region", "pivot"))
        probes = table["probe"].to_numpy()
        edges = np.concatenate(([0], np.flatnonzero(np.diff(groups)) + 1, [len(groups)]))
        out: list[tuple] = []
        for begin, end in text_slices(table["text"], edges[:-1]):
            sets = list(shingle_sets(table["text"][begin:end].to_pylist()))
            own_edges = edges[(edges >= begin) & (edges <= end)]
            for i, j in zip(own_edges[:-1], own_edges[1:]):
                rows = [r for r in range(i, j) if len(sets[r - begin])]
                if len(rows) < 2:
                    continue
                own = ids[rows]
                first = int(np.argmax(own == pivots[i]))
                label, near = join_sets([sets[r - begin] for r in rows], first, probes[rows], percent)
                rest = ~near & probes[rows]
                out += [(a, own[b], None) for a, b in zip(own, label) if a != own[b]] + [(a, a, regions[i]) for a in own[rest]]
        yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], pa.int64()) for k in range(3)], names=["a", "b", "region"])

    return map_groups(rows, "part_key", join, "a long, b long, region long")


def near_duplicates(docs: DataFrame, percent: int = PERCENT, common_docs: int = COMMON_DOCS,
                    region_rows: int = REGION_ROWS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` for every row of ``docs(doc_id, text, ...)``.

    ``component_id`` is the smallest id reachable over links of Jaccard similarity ``percent`` / 100
    or more between sets of distinct 5-word shingles.  A text of one to four words is one shingle;
    a null text or one without words has no shingles and links with nothing.  Rows that repeat an
    id count as one document with several texts.  A row with a null id keeps a null component.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = docs.where("doc_id is not null")
    saved = fresh_dir(spark, "shingle-profiles")
    _profiles(docs).write.parquet(saved)
    profiles = spark.read.parquet(saved)
    filled = profiles.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("n_shingles", "mark", "mark2").agg(F.min("doc_id").alias("rep"))
    copies = filled.join(classes, ["n_shingles", "mark", "mark2"]).select("doc_id", "rep").where("doc_id != rep")

    holders = Window.partitionBy("shingle").orderBy("doc_id")
    opened = _openings(texts, common_shingles(texts, percent, common_docs), percent)
    met = (opened.select("doc_id", "need", F.first("doc_id").over(holders).alias("region"), F.lead("doc_id").over(holders).alias("next"))
           .where("doc_id != region or next is not null")
           .groupBy("doc_id", "need", "region").agg(F.count("*").alias("shared")))
    saved = fresh_dir(spark, "shingle-regions")
    (met.groupBy("doc_id", "need").agg(F.sum("shared").alias("shared"), F.collect_list("region").alias("regions")).where("shared >= need")
     .join(copies.select("doc_id").distinct(), "doc_id", "left_anti")
     .select("doc_id", F.explode("regions").alias("region")).distinct().write.parquet(saved))
    met = spark.read.parquet(saved)
    parts = (met.groupBy("region").agg(F.count("*").alias("n"), F.min("doc_id").alias("pivot")).where("n > 1")
             .select("region", "pivot", F.ceil(F.col("n") / region_rows).cast("int").alias("parts")))
    members = met.join(parts, "region")
    spread = members.where("parts = 1 or doc_id != pivot").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    pivots = members.where("parts > 1 and doc_id = pivot").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = spread.unionByName(pivots).withColumns({"part_key": F.xxhash64("region", "part"), "probe": F.lit(True)})
    saved = fresh_dir(spark, "jaccard-links")
    _join_regions(placed.join(texts, "doc_id"), percent).write.parquet(saved)
    links = spark.read.parquet(saved)

    rest = (links.where("region is not null").select(F.col("a").alias("doc_id"), "region").distinct()
            .join(parts.where("parts > 1"), "region"))
    spread = spread.where("parts > 1")
    if rest.head(1):
        own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
        probes = (rest.withColumn("own", own).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                  .where("part != own").withColumns({"part_key": F.xxhash64("region", "part", "own"), "probe": F.lit(True)}))
        others = spread.join(probes.select("region", "part", "own", "part_key").distinct(), ["region", "part"]).withColumn("probe", F.lit(False))
        others = others.select(*probes.columns).unionByName(probes)
        links = links.unionByName(_join_regions(others.join(texts, "doc_id"), percent))

    found = connected_components(links.select("a", "b").unionByName(copies.toDF("a", "b")))
    return (profiles.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
