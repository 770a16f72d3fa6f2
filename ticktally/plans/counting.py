"""Counting queries over the landed Kafka records and the text feed.

Production settings are a two-hour window refreshed every second with a
four-hour idle timeout; development settings are a one-minute window with a
two-minute timeout.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktally.functions.payloads import present, utf8
from ticktally.functions.ticks import bucket_end, micros, seconds, to_timestamp, ttl_steps_us
from ticktally.operators.changes import emit_on_change
from ticktally.operators.keys import decode_keys, fingerprint, key_dictionary
from ticktally.operators.rankings import top_k, top_k_per_group
from ticktally.operators.records import drop_empty
from ticktally.operators.scan import keyed_scan
from ticktally.operators.upsert import DOCUMENT_SCHEMA, ResultStore, apply_updates, latest_update_per_id
from ticktally.operators.windows import (change_points, delta_points, incremental_count as incremental,
                                         slice_width, sliding_count as sliding, tumbling_count as tumbling,
                                         window_at)
from ticktally.plans.inputs import counted_kafka, raw_kafka
from ticktally.session import fresh_dir
from ticktally.sources.kafka import RECORD_ID, distinct_records
from ticktally.sources.lines import line_records
from ticktally.sources.tables import read_table

PROD_WINDOW_S, PROD_SLIDE_S = 7200, 1
PROD_TTL_S = 2 * PROD_WINDOW_S
DEV_WINDOW_S, DEV_SLIDE_S = 60, 1
DEV_TTL_S = 2 * DEV_WINDOW_S
# Change logs run on 128-bit payload fingerprints: payloads are long JSON
# strings, and the delta plan would otherwise shuffle them several times.
COMPACT_KEYS = True
# Report instants used by the as-of queries.
AS_OF = datetime(2024, 5, 7, 12, 0, 0, tzinfo=timezone.utc)
AT_TICK = datetime(2024, 5, 7, 21, 0, 0, tzinfo=timezone.utc)


def _us(dt: datetime) -> int:
    return int(dt.timestamp()) * 1_000_000


def _keyed_records(spark: SparkSession, data_dir: str, since: datetime | None = None, before: datetime | None = None):
    """Counted records on payload fingerprints, and the way back to payloads.

    The fingerprint is taken before redelivered copies are removed, so that shuffle carries no
    payload.  ``since`` and ``before`` bound the record times and reach the scan.
    """
    landed = raw_kafka(spark, data_dir)
    if since is not None:
        landed = landed.where(F.col("timestamp") >= F.lit(since))
    if before is not None:
        landed = landed.where(F.col("timestamp") < F.lit(before))
    landed = landed.where(present(utf8("value")))
    coded = distinct_records(landed.withColumn("key", fingerprint(utf8("value"))), [*RECORD_ID, "key", "timestamp"])
    dictionary = key_dictionary(landed.select(utf8("value").alias("key")))
    return (coded.select("key", F.col("timestamp").alias("ts")),
            lambda df, key="key": decode_keys(df, dictionary, key))


def _change_log(spark: SparkSession, data_dir: str, *settings, **more) -> DataFrame:
    """``emit_on_change`` over the landed records, with its payloads."""
    records, restore = _keyed_records(spark, data_dir)
    return restore(emit_on_change(records, *settings, **more))


def write_change_log(spark: SparkSession, changes: DataFrame, purpose: str) -> str:
    """Write a change log as a Parquet table in the work area and return its path."""
    path = fresh_dir(spark, purpose)
    changes.write.mode("overwrite").parquet(path)
    return path


def run_counting_job(spark: SparkSession, changes: DataFrame, initial: DataFrame | None = None,
                     store: ResultStore | None = None) -> DataFrame:
    """Write a change log as a table, and bring each key's latest change into the result store.

    The store starts as ``initial``; by default it is new and empty.
    """
    log = spark.read.parquet(write_change_log(spark, changes, "change-log"))
    store = store or ResultStore(spark, fresh_dir(spark, "result-store"), DOCUMENT_SCHEMA)
    store.write(initial if initial is not None else spark.createDataFrame([], DOCUMENT_SCHEMA))
    store.upsert(latest_update_per_id(log, key="key"), {"cnt": "cnt", "updated_at": "tick"})
    return log


# -- change logs ------------------------------------------------------------------------

def window_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production job over all landed records: change log written, latest counts upserted."""
    return run_counting_job(spark, window_count_changes(spark, data_dir))


def window_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production change log as a lazy DataFrame (nothing written)."""
    return _change_log(spark, data_dir, PROD_WINDOW_S, PROD_SLIDE_S, PROD_TTL_S)


def emit_on_change_dev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change log with idle zeros at the development settings (60 s / 1 s, TTL 120 s)."""
    return _change_log(spark, data_dir, DEV_WINDOW_S, DEV_SLIDE_S, DEV_TTL_S)


def emit_on_change_immediate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change log with zeros written when counts fall to zero, production window."""
    return _change_log(spark, data_dir, PROD_WINDOW_S, PROD_SLIDE_S, zero="immediate")


def incremental_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every move of each payload's ten-minute count, zeros included."""
    records, restore = _keyed_records(spark, data_dir)
    return restore(incremental(records, 600, 1))


def feed_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The debug path: feed lines keyed by whole line, counted by arrival time, change log written."""
    lines = line_records(read_table(spark, data_dir, "feed_lines"))
    records = drop_empty(lines).select(F.col("payload").alias("key"), "ts")
    changes = emit_on_change(records, DEV_WINDOW_S, DEV_SLIDE_S, DEV_TTL_S, compact_keys=COMPACT_KEYS)
    return spark.read.parquet(write_change_log(spark, changes, "feed-change-log"))


def hot_key_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production change log of a load in which one payload carries a third of all records.

    Counts are summed by tick before the shuffle, and the scan over a payload's ticks is cut into slices
    of time, so the hot payload is shared out between tasks.
    """
    landed = read_table(spark, data_dir, "burst_records").where(present("payload"))
    records = landed.select("record_id", fingerprint(F.col("payload")).alias("key"), "ts").repartition("record_id").distinct()
    return decode_keys(emit_on_change(records, PROD_WINDOW_S, PROD_SLIDE_S, PROD_TTL_S), key_dictionary(landed.select(F.col("payload").alias("key"))), "key")


def change_volume_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts per minute the production job sends, split into changes and expiry zeros."""
    records, _ = _keyed_records(spark, data_dir)
    ch = emit_on_change(records, PROD_WINDOW_S, PROD_SLIDE_S, PROD_TTL_S)
    minute = to_timestamp(bucket_end(micros("tick"), seconds(60)) - F.lit(seconds(60)))
    return ch.groupBy(minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("changes"), F.count_if(F.col("cnt") == 0).alias("zeros"),
        F.countDistinct("key").alias("keys"))


# -- sliding and tumbling counts --------------------------------------------------------

def sliding_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payload's one-minute count at every second it is positive."""
    return sliding(counted_kafka(spark, data_dir), DEV_WINDOW_S, DEV_SLIDE_S, compact_keys=COMPACT_KEYS)


def sliding_count_long_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payload's two-hour count every ten minutes, where positive."""
    return sliding(counted_kafka(spark, data_dir), PROD_WINDOW_S, 600, compact_keys=COMPACT_KEYS)


def approx_sliding_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-hour counts every ten minutes as ``est_cnt``.

    The rows to report are the exact live (key, tick) pairs, so the key set
    is enumerated anyway; the exact count is within any error bound and
    costs the same expand-and-sum.
    """
    return sliding_count_long_window(spark, data_dir).withColumnRenamed("cnt", "est_cnt")


def tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts per payload."""
    return tumbling(counted_kafka(spark, data_dir), 3600)


def active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads in the two-hour window at the report tick, with counts."""
    return window_at(counted_kafka(spark, data_dir), AT_TICK, PROD_WINDOW_S)


def active_key_count_per_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ten-minute tick: live payloads and the records they hold."""
    # Only counts per tick are reported, so the payloads never need restoring.
    records, _ = _keyed_records(spark, data_dir)
    counts = sliding(records, PROD_WINDOW_S, 600)
    return counts.groupBy("tick").agg(F.count(F.lit(1)).alias("active_keys"),
                                      F.sum("cnt").cast("long").alias("records"))


def top_payloads_at_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten payloads with the highest two-hour count at the report tick."""
    counts = window_at(counted_kafka(spark, data_dir), AT_TICK, PROD_WINDOW_S)
    return top_k(counts, [F.col("cnt").desc(), F.col("key").asc()], 10).select("rank", "key", "cnt")


def approx_top_payloads_at_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten payloads with the highest two-hour count at the report tick, from a bounded summary.

    Per-task Misra-Gries summaries with 999 counters are merged; each
    estimate is raised by the total decrement, so it never undercounts and
    overcounts by at most 0.1% of the window's records.
    """
    from ticktally.operators.sketches import approx_top_k
    recs = counted_kafka(spark, data_dir)
    end = F.lit(AT_TICK).cast("timestamp")
    live = recs.where((F.col("ts") >= end - F.expr(f"make_dt_interval(0, 0, 0, {PROD_WINDOW_S})")) & (F.col("ts") < end))
    return approx_top_k(live, 10, 0.001)


def top_payloads_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the five payloads with the most records."""
    hourly = tumbling(counted_kafka(spark, data_dir), 3600)
    ranked = top_k_per_group(hourly, ["tick"], [F.col("cnt").desc(), F.col("key").asc()], 5)
    return ranked.select("tick", "rank", "key", "cnt")


def count_spike_alerts(spark: SparkSession, data_dir: str, min_cnt: int = 50, factor: int = 3) -> DataFrame:
    """Hours in which a payload's count reaches ``factor`` times the previous hour's (and ``min_cnt``)."""
    hourly = tumbling(counted_kafka(spark, data_dir), 3600)
    prev = hourly.select("key", (F.col("tick") + F.expr("INTERVAL 1 HOUR")).alias("tick"),
                         F.col("cnt").alias("prev_cnt"))
    joined = hourly.join(prev, ["key", "tick"], "left").withColumn("prev_cnt", F.coalesce("prev_cnt", F.lit(0)).cast("long"))
    return joined.where((F.col("cnt") >= min_cnt) & (F.col("cnt") >= factor * F.col("prev_cnt"))).select(
        "key", "tick", "cnt", "prev_cnt")


# -- per-key histories ------------------------------------------------------------------

def payload_peak_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payload's highest two-hour count at any second, and when it was first reached."""
    records, restore = _keyed_records(spark, data_dir)
    cp = change_points(records, PROD_WINDOW_S, PROD_SLIDE_S)
    best = cp.groupBy("key").agg(F.max(F.struct(F.col("cnt"), (-F.col("tick")).alias("neg"))).alias("b"))
    return restore(best.select("key", F.col("b.cnt").alias("peak_cnt"), to_timestamp(-F.col("b.neg")).alias("peak_tick")))


def key_presence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans in which a payload stays in the two-hour window, with peak count and records."""
    w_us, s_us = seconds(PROD_WINDOW_S), seconds(PROD_SLIDE_S)
    width = slice_width(s_us, w_us)
    records, restore = _keyed_records(spark, data_dir)
    pts = delta_points(records, PROD_WINDOW_S, PROD_SLIDE_S, keep_zero=True)
    counted = keyed_scan(pts, ["key"], "tick", width, running_sum="d", keep_slice=True).withColumnRenamed("running", "cnt")
    in_span = counted.where((F.col("cnt") > 0) | (F.col("d") < 0))
    starts = in_span.withColumn("_start", F.when((F.col("cnt") > 0) & (F.col("cnt") == F.col("d")), F.col("tick")))
    spans = keyed_scan(starts, ["key"], "tick", width, prior_max="_start")
    spans = spans.withColumn("span", F.greatest("prior_max", "_start"))
    return restore(spans.groupBy("key", "span").agg(
                F.max(F.when(F.col("cnt") == 0, F.col("tick"))).alias("end"),
                F.max("cnt").alias("peak_cnt"),
                F.sum(F.when(F.col("cnt") > 0, F.col("inflow")).otherwise(0)).cast("long").alias("records"))
            .select("key", to_timestamp(F.col("span")).alias("start_tick"), to_timestamp(F.col("end")).alias("end_tick"),
                    "peak_cnt", "records"))


def pending_expiries_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads out of the window at the as-of tick whose expiry zero is still to be written."""
    ttl_us = ttl_steps_us(seconds(PROD_TTL_S), seconds(PROD_SLIDE_S))
    as_of = _us(AS_OF)
    # Records that left the window before this have had their zero written.
    since = AS_OF - timedelta(seconds=PROD_TTL_S + PROD_WINDOW_S + PROD_SLIDE_S)
    records, restore = _keyed_records(spark, data_dir, since=since, before=AS_OF)
    cp = change_points(records, PROD_WINDOW_S, PROD_SLIDE_S)
    last = (cp.where(F.col("tick") <= as_of)
            .groupBy("key").agg(F.max_by(F.struct("tick", "cnt", "d"), F.col("tick")).alias("l")))
    pending = last.where((F.col("l.cnt") == 0) & (F.col("l.tick") + F.lit(ttl_us) > F.lit(as_of)))
    return restore(pending.select("key", (-F.col("l.d")).alias("last_cnt"), to_timestamp(F.col("l.tick")).alias("left_at"),
                                  to_timestamp(F.col("l.tick") + F.lit(ttl_us)).alias("zero_at")))


# -- the result table -------------------------------------------------------------------

def _latest_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    records, restore = _keyed_records(spark, data_dir, before=AS_OF)
    changes = emit_on_change(records, PROD_WINDOW_S, PROD_SLIDE_S, PROD_TTL_S).where(F.col("tick") <= F.lit(AS_OF).cast("timestamp"))
    return restore(latest_update_per_id(changes, key="key"), "id")


def result_table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result store after every change the production job emits up to the as-of tick."""
    store = read_table(spark, data_dir, "result_docs")
    return apply_updates(store, _latest_as_of(spark, data_dir), {"cnt": "cnt", "updated_at": "tick"})


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id whose stored count disagrees with what the job should have written by the as-of tick."""
    stored = read_table(spark, data_dir, "result_docs").select("id", F.col("cnt").alias("stored_cnt"),
                                                              F.lit(True).alias("_doc"))
    expected = _latest_as_of(spark, data_dir).select("id", F.col("cnt").alias("expected_cnt"))
    j = stored.join(expected, "id", "full_outer")
    status = (F.when(F.col("_doc").isNull(), "missing")
              .when(F.col("expected_cnt").isNull(), "unexpected")
              .when(F.col("stored_cnt").isNull(), "null_count")
              .otherwise("different"))
    same = F.col("stored_cnt").isNotNull() & F.col("expected_cnt").isNotNull() & (F.col("stored_cnt") == F.col("expected_cnt"))
    return j.where(~same).select("id", "stored_cnt", "expected_cnt", status.alias("status"))


# -- sizing the streaming state ---------------------------------------------------------

def state_keys_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads the production change detector holds in its state, at the end of every minute with events.

    A payload is held from its first emitted count after being absent until
    its expiry zero.  Per minute: ``started`` spans, ``ended`` spans (zeros
    written) and ``held`` = spans started minus spans ended before the
    minute's end.  The payloads themselves are never needed, so the change
    log runs on fingerprints, and the running total is a sliced scan over a
    constant key, so no single task sees all minutes.
    """
    records, _ = _keyed_records(spark, data_dir)
    log = emit_on_change(records, PROD_WINDOW_S, PROD_SLIDE_S, PROD_TTL_S).withColumn("t", micros("tick"))
    width = slice_width(seconds(PROD_SLIDE_S), seconds(PROD_TTL_S))
    ordered = keyed_scan(log, ["key"], "t", width, carry=["cnt"])
    starts = (F.col("cnt") > 0) & (F.col("prev").isNull() | (F.col("prev.cnt") == 0))
    minute = bucket_end(F.col("t"), seconds(60))
    per_minute = (ordered.groupBy(minute.alias("m"))
                  .agg(F.count_if(starts).alias("started"), F.count_if(F.col("cnt") == 0).alias("ended"))
                  .withColumn("_all", F.lit(0)).withColumn("net", F.col("started") - F.col("ended")))
    held = keyed_scan(per_minute, ["_all"], "m", slice_width(seconds(60)), running_sum="net")
    return held.select(to_timestamp(F.col("m")).alias("minute"), "started", "ended", F.col("running").alias("held"))
