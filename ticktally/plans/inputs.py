"""Shared inputs of the queries, read from a data folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktally.functions.payloads import present, utf8
from ticktally.operators.records import counted_records
from ticktally.operators.upsert import clean_updates
from ticktally.sources.kafka import decode_records, distinct_records
from ticktally.sources.tables import read_table


def raw_kafka(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed Kafka records in Spark's Kafka source schema."""
    return read_table(spark, data_dir, "kafka_records")


def kafka_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed record once, decoded: ``topic, partition, offset, record_key, payload, ts``."""
    return decode_records(distinct_records(raw_kafka(spark, data_dir)))


def counted_kafka(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The records the counting job sees: ``key`` (whole payload) and ``ts``, non-empty payloads only.

    Only the columns counting needs are deduplicated, so the scan skips the
    record key.  ``keep`` adds record columns such as ``topic``.
    """
    cols = ["topic", "partition", "offset", "value", "timestamp"]
    recs = distinct_records(raw_kafka(spark, data_dir), cols)
    decoded = recs.select(utf8("value").alias("key"), F.col("timestamp").alias("ts"), *keep)
    return decoded.where(present("key"))


def counted_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines as counted records: the exact line as ``key``, its arrival time as ``ts``."""
    return counted_records(read_table(spark, data_dir, "feed_lines"), key="value", ts="arrival_ts")


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update stream with exact repeats removed and the empty id skipped."""
    return clean_updates(read_table(spark, data_dir, "doc_updates"))
