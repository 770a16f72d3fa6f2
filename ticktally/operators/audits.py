"""Audits of landed Kafka records: redelivery, offset gaps and ranges, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktally.functions.payloads import present
from ticktally.functions.ticks import bucket_end, micros, seconds, to_timestamp
from ticktally.operators.scan import keyed_scan
from ticktally.sources.kafka import RECORD_ID, distinct_records

PARTITION = ["topic", "partition"]
# Offsets per slice in ordered scans over a topic partition.
OFFSET_SLICE = 1 << 20


def redelivery_report(raw: DataFrame) -> DataFrame:
    """Per topic partition: landed rows, distinct records, repeated copies, most copies of one offset."""
    per_offset = raw.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("copies"))
    return per_offset.groupBy(*PARTITION).agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeats"),
        F.max("copies").cast("long").alias("max_copies"))


def offset_gaps(raw: DataFrame) -> DataFrame:
    """Each maximal run of offsets missing between a partition's first and last landed offset."""
    offsets = raw.select(*RECORD_ID).distinct()
    scanned = keyed_scan(offsets, PARTITION, "offset", OFFSET_SLICE, carry=["offset"])
    nxt = F.col("next.offset")
    return (scanned.where(nxt > F.col("offset") + 1)
            .select(*PARTITION, (F.col("offset") + 1).alias("gap_start"), (nxt - 1).alias("gap_end"),
                    (nxt - F.col("offset") - 1).alias("missing")))


def partition_offsets(raw: DataFrame) -> DataFrame:
    """Per topic partition: offset and time range, distinct records, next offset to read, empty values."""
    records = distinct_records(raw.withColumn("filled", present(F.col("value").cast("string"))), [*RECORD_ID, "filled", "timestamp"])
    return records.groupBy(*PARTITION).agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"), (F.max("offset") + 1).alias("next_offset"),
        F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"),
        F.count_if(~F.col("filled")).alias("empty_values"))


def flag_late(records: DataFrame, lateness_s: float, ts: str = "timestamp") -> DataFrame:
    """Add ``watermark`` (greatest earlier time in the partition minus the lateness) and ``late``.

    Rows must be unique per record id; the first record of a partition has no watermark.
    """
    l_us = seconds(lateness_s)
    scanned = keyed_scan(records.withColumn("_t", micros(ts)), PARTITION, "offset", OFFSET_SLICE, prior_max="_t")
    wm = F.col("prior_max") - F.lit(l_us)
    return (scanned.withColumn("watermark", to_timestamp(wm))
            .withColumn("late", F.coalesce(F.col("_t") < wm, F.lit(False)))
            .drop("_t", "prior_max"))


def late_record_report(raw: DataFrame, lateness_s: float) -> DataFrame:
    """One row per late record: its time, the watermark and how far behind it was."""
    flagged = flag_late(distinct_records(raw, [*RECORD_ID, "timestamp"]), lateness_s)
    lag = (micros("watermark") + F.lit(seconds(lateness_s)) - micros("timestamp")) / F.lit(1e6)
    return flagged.where("late").select(*RECORD_ID, F.col("timestamp").alias("ts"), "watermark",
                                        lag.cast("double").alias("lag_s"))


def on_time_topic_counts(raw: DataFrame, lateness_s: float, window_s: float) -> DataFrame:
    """Per topic and tumbling window: on-time non-empty records, and the late ones dropped.

    Lateness is judged against every record of the partition, empty ones
    included, as in :func:`late_record_report`; only then are empty
    payloads left out of the counts.
    """
    records = distinct_records(raw.withColumn("filled", present(F.col("value").cast("string"))), [*RECORD_ID, "filled", "timestamp"])
    flagged = flag_late(records, lateness_s).where("filled")
    return (flagged.withColumn("window_end", to_timestamp(bucket_end(micros("timestamp"), seconds(window_s))))
            .groupBy("topic", "window_end")
            .agg(F.count_if(~F.col("late")).alias("records"), F.count_if("late").alias("late_dropped"))
            .where(F.col("records") > 0))
