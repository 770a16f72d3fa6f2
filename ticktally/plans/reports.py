"""Reports over the counted records: batch load, key inventory, skew and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticktally.functions.ticks import bucket_end, micros, seconds, to_timestamp
from ticktally.operators.rankings import top_k_per_group
from ticktally.operators.sketches import approx_distinct, count_quantiles, heavy_hitters
from ticktally.operators.validation import openid_key
from ticktally.operators.windows import batch_ticks as tag_batch, tumbling_count
from ticktally.plans.inputs import counted_kafka, kafka_records, raw_kafka
from ticktally.sources.kafka import RECORD_ID, distinct_records

HOUR_S = 3600
BATCH_S = 1


def _hourly(df: DataFrame) -> DataFrame:
    return df.withColumn("tick", to_timestamp(bucket_end(micros("ts"), seconds(HOUR_S))))


def batch_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-second micro-batch bucket of every landed record."""
    records = distinct_records(raw_kafka(spark, data_dir), [*RECORD_ID, "timestamp"]).withColumnRenamed("timestamp", "ts")
    return tag_batch(records, BATCH_S).select(*RECORD_ID, "batch_tick")


def batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and distinct payloads per one-second micro-batch."""
    recs = tag_batch(counted_kafka(spark, data_dir), BATCH_S)
    return recs.groupBy("batch_tick").agg(F.count(F.lit(1)).alias("records"), F.countDistinct("key").alias("keys"))


def console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten payloads of each one-second batch, by time then record id."""
    recs = tag_batch(kafka_records(spark, data_dir), BATCH_S)
    order = [F.col("ts").asc(), F.col("topic").asc(), F.col("partition").asc(), F.col("offset").asc()]
    return top_k_per_group(recs, ["batch_tick"], order, 10, "rn").select("batch_tick", "rn", "payload")


def distinct_payloads_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct payloads and records per hour."""
    return _hourly(counted_kafka(spark, data_dir)).groupBy("tick").agg(
        F.countDistinct("key").alias("distinct_keys"), F.count(F.lit(1)).alias("records"))


def approx_distinct_payloads_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct payloads per hour, with exact record counts."""
    return approx_distinct(_hourly(counted_kafka(spark, data_dir)), ["tick"], "key", rsd=0.01)


def payload_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payload: records, first and last time, topics, and its size in UTF-8 bytes."""
    recs = counted_kafka(spark, data_dir, keep=("topic",))
    return recs.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.countDistinct("topic").alias("topics")).withColumn("bytes", F.octet_length("key").cast("long"))


def hot_key_share(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Payloads carrying at least ``share`` of all counted records, ranked with ties."""
    counts = counted_kafka(spark, data_dir).groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    # A scalar subquery over the per-key counts; it reuses their exchange.
    total = counts.select(F.sum("records")).scalar()
    hot = counts.where(F.col("records") >= total * F.lit(share))
    # At most 1 / share rows reach the ranking window.
    ranked = hot.withColumn("share", (F.col("records") / total).cast("double")).withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("records").desc())))
    return ranked.select("key", "records", "share", "rank")


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads with at least 1% of records, found from bounded per-task summaries."""
    hh = heavy_hitters(counted_kafka(spark, data_dir), 0.01)
    return hh.select("key", F.col("records").alias("est_records"), "share")


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of records per payload, and the exact number of payloads."""
    counts = counted_kafka(spark, data_dir).groupBy("key").agg(F.count(F.lit(1)).alias("c"))
    return count_quantiles(counts, "c", [0.5, 0.9, 0.99, 0.999])


def custom_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extension point: records keyed by their JSON ``openid``, counted per hour."""
    recs = counted_kafka(spark, data_dir).withColumnRenamed("key", "payload")
    keyed = recs.transform(openid_key)
    return tumbling_count(keyed, HOUR_S).select(F.col("key").alias("openid"), "tick", "cnt")
