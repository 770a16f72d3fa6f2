"""Reports on click events: visits, traffic by place, and events counted under several keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktally.functions.payloads import CLICK_EVENT_FIELDS, present, utf8
from ticktally.functions.ticks import bucket_end, micros, seconds, to_timestamp
from ticktally.operators.keys import decode_keys, fingerprint, key_dictionary
from ticktally.operators.validation import parse_click_events, payload_schema_validation
from ticktally.plans.inputs import raw_kafka
from ticktally.session import fresh_dir
from ticktally.sources.kafka import RECORD_ID, decode_records, distinct_records

VISIT_GAP_S = 1800
REPORT_WINDOW_S = 7200


def click_events(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Each click event once: its record id, ``ts`` and the given fields.

    Fields are read before copies are removed, so that shuffle carries no payload.
    """
    parsed = parse_click_events(decode_records(raw_kafka(spark, data_dir)).drop("record_key"))
    return distinct_records(parsed, [*RECORD_ID, "ts", *fields])


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's clicks as visits: half an hour without a click ends one.

    Clicks without a visitor's ``openid`` are left out.  Clicks of one instant are ordered by record id.
    """
    clicks = click_events(spark, data_dir, "openid", "fromPage").where("openid != ''")
    order = F.struct("ts", *RECORD_ID)
    # Visits that just touch would be joined, so the gap is a microsecond short of the half hour.
    visit = F.session_window("ts", f"{seconds(VISIT_GAP_S) - 1} microseconds")
    return clicks.groupBy("openid", visit).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("clicks"),
        F.size(F.collect_set("fromPage")).cast("long").alias("pages"),
        F.min_by("fromPage", order).alias("entry_page"), F.max_by("fromPage", order).alias("exit_page")).drop("session_window")


def two_hour_traffic_report(spark: SparkSession, data_dir: str, report_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Clicks, visitors and anonymous clicks per two hours, by platform and province, by platform, and in total.

    A field that is totalled over is null.  The report is written to ``report_path``, and records that
    are not click events, with their reason, to ``quarantine_path``; by default both are new tables in
    the work area.
    """
    report_path, quarantine_path = report_path or fresh_dir(spark, "traffic-report"), quarantine_path or fresh_dir(spark, "traffic-quarantine")
    records = decode_records(raw_kafka(spark, data_dir))
    distinct_records(payload_schema_validation(records).where("not valid").drop("valid")).write.parquet(quarantine_path)

    window_end = to_timestamp(bucket_end(micros("ts"), seconds(REPORT_WINDOW_S)))
    clicks = click_events(spark, data_dir, "platCode", "ipProvinceId", "openid").withColumn("window_end", window_end)
    # One row per visitor and place first: the levels then share out visitors, not clicks.
    visits = clicks.groupBy("window_end", "platCode", "ipProvinceId", "openid").agg(F.count(F.lit(1)).alias("n"))
    end, platform, province = F.col("window_end"), F.col("platCode"), F.col("ipProvinceId")
    report = visits.groupingSets([[end, platform, province], [end, platform], [end]], end, platform, province).agg(
        F.sum("n").alias("clicks"), F.countDistinct(F.when(F.col("openid") != "", F.col("openid"))).alias("visitors"),
        F.coalesce(F.sum(F.when(F.col("openid") == "", F.col("n"))), F.lit(0)).alias("anonymous"))
    report.write.parquet(report_path)
    return spark.read.parquet(report_path)


def split_payload_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click events that are counted under several payload strings, with the string that has the most records.

    Strings are one event if all their fields have equal values.  White space between fields, the
    order of fields and escapes don't matter; every payload string is parsed once, however often it occurs.
    """
    landed = raw_kafka(spark, data_dir).where(present(utf8("value")))
    coded = distinct_records(landed.withColumn("payload", fingerprint(utf8("value"))), [*RECORD_ID, "payload"])
    counts = coded.groupBy("payload").agg(F.count(F.lit(1)).alias("n"))
    strings = decode_keys(counts, key_dictionary(landed.select(utf8("value").alias("key"))), "payload").withColumn("string", F.col("payload"))
    # One JSON form for all strings of an event, as a hash of fixed size.
    event = F.sha2(F.to_json(F.struct(*CLICK_EVENT_FIELDS)), 256)
    events = parse_click_events(strings).groupBy(event.alias("event")).agg(
        F.min(F.struct((-F.col("n")).alias("n"), "string")).alias("main"), F.count(F.lit(1)).alias("variants"), F.sum("n").alias("records"))
    return events.where("variants > 1").select(F.col("main.string").alias("main_key"), "variants", "records", (-F.col("main.n")).alias("main_records"))
