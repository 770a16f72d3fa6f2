"""Importance resampling of a corpus towards a target text collection.

Every feature, a run of one or more consecutive words, falls into one of a fixed number of buckets by
the CRC-32 of its bytes.  A bucket's gain is the log ratio of its share in the target to its share in
the corpus, and a document's weight is the sum over its features.  With Gumbel noise added, the
highest scores are a sample without replacement in proportion to the documents' importance.

CRCs are taken of many features at once: distinct features of equal length form a matrix of bytes,
all CRCs advance by one column at a time, and the buckets go back to the features' places.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticktally.llm.shingles import text_blocks
from ticktally.session import fresh_dir

BUCKETS = 10_000
MIN_WORDS = 20
SHARE_PERCENT = 10
SEED = 2024
_CACHE_FEATURES = 500_000
#: Scores ranked together when positions are counted; gains are in thousandths, so noise spreads over many scores.
_BAND = 1024

# Letters in lower case, digits and all bytes beyond ASCII make words; any other byte separates them.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def _crc_table() -> np.ndarray:
    """The change of a CRC-32 for each value of its lowest byte, from the reversed polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()


def crc32_all(features: list[bytes]) -> np.ndarray:
    """The unsigned CRC-32 of every one of ``features``."""
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    out = np.zeros(len(features), np.uint32)
    order = np.argsort(lengths, kind="stable")
    for places in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
        length = int(lengths[places[0]])
        matrix = np.frombuffer(b"".join([features[i] for i in places.tolist()]), np.uint8).reshape(len(places), length)
        crc = np.full(len(places), 0xFFFFFFFF, np.uint32)
        for column in np.ascontiguousarray(matrix.T):
            crc = _CRC[(crc ^ column) & 0xFF] ^ (crc >> 8)
        out[places] = ~crc
    return out


class FeatureBuckets(dict):
    """The bucket of every feature seen so far; new ones are hashed together."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def of(self, texts: Iterable[list[bytes]]) -> list[np.ndarray]:
        if len(self) > _CACHE_FEATURES:
            self.clear()
        texts = list(texts)
        new = [feature for feature in set().union(*texts) if feature not in self]
        self.update(zip(new, (crc32_all(new) % self.buckets).tolist()))
        return [np.fromiter(map(self.__getitem__, features), np.int32, len(features)) for features in texts]


def text_features(text: str | None, longest: int) -> tuple[int, list[bytes]]:
    """The number of words of a text, and all runs of 1 to ``longest`` of its words."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    features = list(words)
    for n in range(2, longest + 1):
        features += map(b" ".join, zip(*(words[i:] for i in range(n))))
    return len(words), features


def feature_buckets(texts: DataFrame, id_column: str | None = None, buckets: int = BUCKETS, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words`` and ``features``: the bucket of every feature of each text, as 32-bit integers."""
    def hashed(batches):
        known = FeatureBuckets(buckets)
        for batch in batches:
            at = 0
            for block in text_blocks(batch.column("text").to_pylist()):
                counts, features = zip(*(text_features(text, longest) for text in block))
                places = [p.tobytes() for p in known.of(features)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(block)), pa.array(counts, pa.int64()), pa.array(places, pa.binary())],
                                                 names=["doc_id", "n_words", "features"])
                at += len(block)

    doc_id = F.col(id_column) if id_column else F.lit(None)
    return texts.select(doc_id.cast("long").alias("doc_id"), "text").mapInArrow(hashed, "doc_id long, n_words long, features binary")


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features each bucket holds: summed in each task, then over all tasks."""
    def count(batches: Iterator[pa.RecordBatch]):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for places in batch.column("features"):
                total += np.bincount(np.frombuffer(places.as_buffer(), np.int32), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], names=["bucket", "n"])

    found = features.select("features").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(buckets, np.int64)
    for row in found:
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the corpus, one added to every count."""
    t_all, s_all, m = float(target.sum()), float(corpus.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + m) / ((s + 1) * (t_all + m)))) for t, s in zip(target.astype(float).tolist(), corpus.astype(float).tolist())], np.int64)


def weights(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``: the summed gains of each text's features (none: 0)."""
    def weigh(batches):
        for batch in batches:
            places = [np.frombuffer(p.as_buffer(), np.int32) for p in batch.column("features")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), pa.array([len(p) for p in places], pa.int64()),
                                              pa.array([int(gains[p].sum()) for p in places], pa.int64())], names=["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def with_noise(weighed: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``score``: the weight and Gumbel noise in thousandths, from a hash of the seed and ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def ranked(scored: DataFrame) -> DataFrame:
    """``scored`` with ``rank``: 1 for the highest score, ties to the smaller ``doc_id``.

    Higher scores are counted by band and by score, so only rows of one score are ever sorted together.
    """
    band = F.floor(F.col("score") / _BAND)
    counts = scored.groupBy("score").agg(F.count(F.lit(1)).alias("_n")).withColumn("_band", band)
    above = F.coalesce(F.sum("_n").over(Window.partitionBy("_band").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bands = counts.groupBy("_band").agg(F.sum("_n").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = (counts.withColumn("_above", above).join(bands.select("_band", before.alias("_before")), "_band")
              .select(F.col("score").alias("_score"), (F.col("_above") + F.col("_before")).alias("_higher")))
    order = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    return (scored.withColumn("_order", order).join(places, F.col("score") == F.col("_score"))
            .withColumn("rank", (F.col("_higher") + F.col("_order")).cast("long")).drop("_order", "_score", "_higher"))


def resample(docs: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS, buckets: int = BUCKETS,
             longest: int = 1, seed: int = SEED) -> DataFrame:
    """Every row of ``docs(doc_id, text, ...)`` with ``n_features``, ``weight``, ``score`` and ``rank`` (null: not drawn).

    ``share_percent`` of the documents with ``min_words`` or more are drawn towards the texts of
    ``target(text, ...)``.  A null text has no words, a null id hashes like an empty one, repeated rows
    each take part, and with an empty target or corpus all its counts are zero.
    """
    spark = docs.sparkSession
    saved, scores = fresh_dir(spark, "text-features"), fresh_dir(spark, "importance")
    feature_buckets(docs, "doc_id", buckets, longest).write.parquet(saved)
    features = spark.read.parquet(saved)
    gains = bucket_gains(bucket_counts(feature_buckets(target, None, buckets, longest), buckets), bucket_counts(features, buckets))
    with_noise(weights(features, gains), seed).write.parquet(scores)
    scored = spark.read.parquet(scores)
    eligible = scored.where(F.col("n_words") >= min_words)
    drawn = share_percent * eligible.count() // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return (ranked(eligible).select(*columns, rank.alias("rank"))
            .unionByName(scored.where(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long").alias("rank"))))
