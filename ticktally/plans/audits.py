"""Delivery audits of the landed Kafka records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticktally.operators import audits
from ticktally.plans.inputs import raw_kafka

ALLOWED_LATENESS_S = 600
ON_TIME_WINDOW_S = 300


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-least-once redelivery per topic partition."""
    return audits.redelivery_report(raw_kafka(spark, data_dir))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets missing inside each topic partition's landed range."""
    return audits.offset_gaps(raw_kafka(spark, data_dir))


def partition_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset and time ranges per topic partition, with the offset a restart resumes from."""
    return audits.partition_offsets(raw_kafka(spark, data_dir))


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records behind their partition's running watermark by more than ten minutes."""
    return audits.late_record_report(raw_kafka(spark, data_dir), ALLOWED_LATENESS_S)


def on_time_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time records per topic in five-minute windows, with the late ones dropped."""
    return audits.on_time_topic_counts(raw_kafka(spark, data_dir), ALLOWED_LATENESS_S, ON_TIME_WINDOW_S)
