"""Compact keys: run shuffle-heavy plans on a fixed-size fingerprint of long payload keys.

Payloads are whole JSON strings, up to tens of kilobytes, and the delta plan
shuffles its key several times.  ``encode_keys`` swaps the key for a 128-bit
fingerprint (two independently seeded 64-bit xxHash values), and
``decode_keys`` joins the results back to the payload strings through a
dictionary of distinct payloads.  The dictionary is built by one
aggregation that also checks that no two payloads share a fingerprint; if
they did, the job fails instead of merging their counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_SALT = "ticktally-key"


def fingerprint(col: Column) -> Column:
    """A 128-bit fingerprint of a string as a struct of two longs."""
    return F.struct(F.xxhash64(col).alias("a"), F.xxhash64(F.lit(FINGERPRINT_SALT), col).alias("b"))


def encode_keys(records: DataFrame, key: str = "key") -> tuple[DataFrame, DataFrame]:
    """Replace ``key`` by its fingerprint; return the coded records and the key dictionary."""
    coded = records.select(*[fingerprint(F.col(c)).alias(c) if c == key else F.col(c) for c in records.columns])
    return coded, key_dictionary(records.select(F.col(key).alias("key")))


def key_dictionary(keys: DataFrame) -> DataFrame:
    """``_fp``, ``_key``: the fingerprint of every distinct ``key``.

    Repeats of a key fall away in each task before the shuffle, so a hot payload costs one row per
    task, and the aggregation that looks for shared fingerprints sees distinct payloads only.
    """
    return (keys.select(fingerprint(F.col("key")).alias("_fp"), "key").distinct()
            .groupBy("_fp").agg(F.collect_set("key").alias("_keys"))
            .select("_fp", F.when(F.size("_keys") == 1, F.element_at("_keys", 1))
                    .otherwise(F.raise_error(F.lit("two payloads share a key fingerprint"))).alias("_key")))


def decode_keys(rows: DataFrame, dictionary: DataFrame, key: str = "key") -> DataFrame:
    """Put the payload strings back in place of their fingerprints, keeping the column order."""
    cols = rows.columns
    joined = rows.join(dictionary, rows[key] == dictionary["_fp"], "inner")
    return joined.select(*[F.col("_key").alias(key) if c == key else rows[c] for c in cols])
