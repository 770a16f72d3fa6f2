"""Profile queries: resolved settings, topic lists, and one backfill per profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktally.functions.ticks import MICROS_PER_SECOND as MICROS
from ticktally.operators.changes import emit_on_change
from ticktally.operators.windows import slice_width
from ticktally.plans.counting import COMPACT_KEYS
from ticktally.plans.inputs import counted_feed, counted_kafka
from ticktally.sources.profiles import profile_topics as split_topics
from ticktally.sources.profiles import resolve_profiles
from ticktally.sources.tables import read_table


def profile_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective parameters of each profile."""
    return resolve_profiles(read_table(spark, data_dir, "job_profiles")).drop("topics")


def profile_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topics each profile subscribes to, in order of first appearance."""
    return split_topics(read_table(spark, data_dir, "job_profiles"))


def profile_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counting job once per profile, with its own window, slide, source and topics, as one log.

    All profiles are counted in one plan.  Every record joins the settings of the profiles that
    subscribe to its channel (a Kafka topic, or the feed) and carries each one's window, slide and
    TTL as columns, so the landed records are scanned and deduplicated once.
    """
    profiles = read_table(spark, data_dir, "job_profiles")
    resolved = resolve_profiles(profiles).select(
        "profile", "source", (F.col("window_s").cast("long") * F.lit(MICROS)).alias("_w"), (F.col("slide_s").cast("long") * F.lit(MICROS)).alias("_s"),
        (F.col("ttl_s").cast("long") * F.lit(MICROS)).alias("_ttl"))
    topics = split_topics(profiles).select("profile", F.concat(F.lit("kafka:"), "topic").alias("channel"))
    settings = (resolved.where("source = 'kafka'").join(topics, "profile")
                .unionByName(resolved.where("source = 'feed'").withColumn("channel", F.lit("feed"))).drop("source"))
    kafka = counted_kafka(spark, data_dir, keep=("topic",)).select("key", "ts", F.concat(F.lit("kafka:"), "topic").alias("channel"))
    feed = counted_feed(spark, data_dir).select("key", "ts", F.lit("feed").alias("channel"))
    records = kafka.unionByName(feed).join(settings, "channel").select("profile", "_w", "_s", "_ttl", "key", "ts")
    longest, slide = resolved.agg(F.max(F.greatest("_w", "_ttl")), F.max("_s")).first()
    log = emit_on_change(records, "_w", "_s", "_ttl", group=("profile", "_w", "_s", "_ttl"),
                         slice_us=slice_width(slide or MICROS, longest or MICROS), compact_keys=COMPACT_KEYS)
    return log.select("profile", "key", "tick", "cnt")
