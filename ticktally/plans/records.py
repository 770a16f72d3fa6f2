"""Record-level queries: decoded sources, projections, filters and payload checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktally.operators.records import drop_empty as drop_empty_records
from ticktally.operators.records import key_by_payload as keyed
from ticktally.operators.records import payload_values as values_only
from ticktally.operators.validation import parse_click_events, payload_schema_validation as validate
from ticktally.plans.inputs import kafka_records, raw_kafka
from ticktally.session import fresh_dir
from ticktally.sources.kafka import PRODUCTION_TOPICS
from ticktally.sources.kafka import kafka_source as decoded_source
from ticktally.sources.lines import line_records
from ticktally.sources.tables import read_table


def kafka_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production topics' records, each once, decoded."""
    return decoded_source(raw_kafka(spark, data_dir), PRODUCTION_TOPICS).select(
        "topic", "partition", "offset", "record_key", "payload", "ts")


def payload_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's payload only, as the echo job prints it."""
    return values_only(kafka_records(spark, data_dir))


def key_by_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record keyed by its whole payload, with weight one and its time."""
    return keyed(kafka_records(spark, data_dir))


def drop_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a non-empty payload; whitespace-only payloads are kept."""
    return drop_empty_records(kafka_records(spark, data_dir)).select("topic", "partition", "offset", "payload", "ts")


def line_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines as Kafka-shaped records with a fresh random record key."""
    return line_records(read_table(spark, data_dir, "feed_lines"))


def assign_record_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random 32-hex record key for each feed line."""
    return line_source(spark, data_dir).select("line_id", "record_key")


def payload_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's click-event check; failing records are written to a quarantine table."""
    checked = validate(kafka_records(spark, data_dir)).select(
        "topic", "partition", "offset", "payload", "ts", "reason", "valid")
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(fresh_dir(spark, "quarantine"))
    return checked.select("topic", "partition", "offset", "reason", "valid")


def click_event_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitting payloads as typed click-event columns; the rest are quarantined with their reason."""
    recs = kafka_records(spark, data_dir).select("topic", "partition", "offset", "payload", "ts")
    validate(recs).where(~F.col("valid")).write.mode("overwrite").parquet(fresh_dir(spark, "click-quarantine"))
    parsed_path = fresh_dir(spark, "click-events")
    parse_click_events(recs).write.mode("overwrite").parquet(parsed_path)
    return spark.read.parquet(parsed_path)
