"""Record-level projections and filters ahead of counting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktally.functions.payloads import present


def payload_values(records: DataFrame) -> DataFrame:
    """Only the payload, the record key dropped; NULL and empty payloads stay."""
    return records.select("payload")


def key_by_payload(records: DataFrame, key: Column | str = "payload", ts: str = "ts") -> DataFrame:
    """The whole payload (or any given column) as the grouping key, with weight 1."""
    k = F.col(key) if isinstance(key, str) else key
    return records.select(k.alias("key"), F.col(ts).alias("ts"), F.lit(1).cast("bigint").alias("weight"))


def drop_empty(records: DataFrame, col: str = "payload") -> DataFrame:
    """Drop NULL and zero-length payloads; whitespace-only payloads are kept as keys."""
    return records.where(present(col))


def counted_records(records: DataFrame, key: str = "payload", ts: str = "ts") -> DataFrame:
    """The rows the counting job sees: ``key, ts`` for every non-empty payload."""
    return drop_empty(records, key).select(F.col(key).alias("key"), F.col(ts).alias("ts"))
