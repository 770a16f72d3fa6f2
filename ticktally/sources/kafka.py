"""Kafka records: the subscribed stream, and the landed dump in the same schema.

Both paths give the same decoded shape,
``topic, partition, offset, record_key, payload, ts``, so every operator
downstream works on either.  A record is identified by
``(topic, partition, offset)``; a redelivered copy is the same record.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticktally.functions.payloads import utf8
from ticktally.streaming.keyed_state import records_once

# The schema Spark's Kafka source produces.
KAFKA_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

RECORD_ID = ["topic", "partition", "offset"]

# The production subscription.
PRODUCTION_TOPICS = "track-web,track-app"


def topic_list(setting: str | Iterable[str]) -> list[str]:
    """Split a comma-separated topic setting: trimmed, non-empty, first occurrence kept."""
    names = setting.split(",") if isinstance(setting, str) else list(setting)
    out: list[str] = []
    for name in (n.strip() for n in names):
        if name and name not in out:
            out.append(name)
    return out


def subscribe(spark: SparkSession, bootstrap_servers: str, topics: str,
              consumer_group: str, starting_offsets: str = "latest",
              max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a comma-separated topic list under one consumer group.

    Needs Spark's Kafka connector on the classpath; returns the raw
    ``KAFKA_SCHEMA`` stream to be passed to :func:`decode_records`.
    ``max_offsets_per_trigger`` caps a micro-batch, which also caps how many
    rows of one hot payload reach a single task of the keyed state.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topic_list(topics)))
              .option("kafka.group.id", consumer_group)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(int(max_offsets_per_trigger)))
    return reader.load()


def decode_records(raw: DataFrame) -> DataFrame:
    """Decode key and value to UTF-8 text and keep the record time as ``ts``."""
    return raw.select(
        "topic", "partition", "offset",
        utf8("key").alias("record_key"),
        utf8("value").alias("payload"),
        F.col("timestamp").alias("ts"),
    )


def distinct_records(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record: redelivered copies (equal in topic, partition, offset) collapse.

    A redelivered copy is identical in every column, so ``distinct`` over the
    needed columns is the same as deduplicating by record id.  Rows are
    hash-partitioned by the record id only (not by the payload, which may
    be kilobytes long) and deduplicated by a hash aggregate inside each
    partition; ``dropDuplicates`` would keep the other columns in a
    sort-based ``first`` buffer.  Copies are rare, so skipping map-side
    combining costs little.  Streams keep state instead (``records_once``).
    """
    cols = columns or raw.columns
    return raw.select(*cols).repartition(*RECORD_ID).distinct()


def kafka_source(raw: DataFrame, topics: str | Iterable[str] | None = PRODUCTION_TOPICS) -> DataFrame:
    """The decoded records of the subscribed topics, each record once.

    A stream keeps one bit of state per record, so no copy is let through and no record is too late.

    ``raw`` is in ``KAFKA_SCHEMA``: a subscribed stream or a landed dump.
    ``topics=None`` reads every topic.
    """
    df = raw
    if topics is not None:
        df = df.where(F.col("topic").isin(topic_list(topics)))
    return decode_records(records_once(df) if df.isStreaming else distinct_records(df))
