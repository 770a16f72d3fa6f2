"""Streaming forms of the operators: the user transform, the bulk sink, the load generator."""

import os
import shutil
from collections import Counter
from datetime import datetime, timezone

from pyspark.sql import functions as F

from ticktally.operators.validation import openid_key
from ticktally.plans.inputs import counted_kafka
from ticktally.sources.click_events import click_events
from ticktally.sources.kafka import KAFKA_SCHEMA, decode_records
from ticktally.streaming import jobs
from tests.conftest import data_root


def _stream_dir(tmp_path, name):
    src = tmp_path / "src"
    src.mkdir()
    shutil.copy(os.path.join(data_root(), "sf0.001", f"{name}.parquet"), src / "part-0.parquet")
    return str(src)


def test_user_transform_gives_equal_results_on_batch_and_stream(spark, sf0001, tmp_path):
    batch = counted_kafka(spark, sf0001).withColumnRenamed("key", "payload").transform(openid_key)
    want = Counter((r["key"], r["ts"]) for r in batch.collect())
    raw = spark.readStream.schema(KAFKA_SCHEMA).parquet(_stream_dir(tmp_path, "kafka_records"))
    recs = jobs.dedupe_records(decode_records(raw), ["topic", "partition", "offset"], 600)
    keyed = recs.where(F.length("payload") > 0).transform(openid_key).select("key", "ts")
    q = keyed.writeStream.format("memory").queryName("openid_rows").trigger(availableNow=True).start()
    q.awaitTermination(300)
    got = Counter((r["key"], r["ts"]) for r in spark.sql("SELECT * FROM openid_rows").collect())
    assert got == want


class CountingTransport:
    """Acknowledges every item; stands in for a search index in tests."""

    def __call__(self, items):
        return [201] * len(items)


def test_bulk_upsert_stream_sends_newest_change_per_key(spark, tmp_path):
    src = tmp_path / "changes"
    rows = [("a", datetime(2024, 1, 1, 0, 0, s), c) for s, c in [(1, 1), (2, 2), (3, 0)]] + \
           [("b", datetime(2024, 1, 1, 0, 0, 1), 5)]
    spark.createDataFrame(rows, "key string, tick timestamp, cnt long").write.parquet(str(src))
    stream = spark.readStream.schema(jobs.CHANGE_SCHEMA).parquet(str(src))
    metrics = str(tmp_path / "metrics")
    q = jobs.start_bulk_upsert(stream, CountingTransport, "payload_counts", str(tmp_path / "ckpt"), metrics)
    q.awaitTermination(300)
    m = spark.read.parquet(metrics).agg(F.sum("rows"), F.sum("acknowledged")).first()
    assert tuple(m) == (2, 2)


def test_click_event_generator_has_51_payloads_and_one_hot_key(spark):
    ev = click_events(spark, 20_000, datetime(2024, 1, 1, tzinfo=timezone.utc))
    counts = {r["payload"]: r["n"] for r in ev.groupBy("payload").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len(counts) == 51
    hot = max(counts, key=counts.get)
    assert '"openid":""' in hot and 0.4 < counts[hot] / 20_000 < 0.6
    assert all(p.startswith('{"pageCount":"1","ipCityId":"2","loginKey":"","openid":"') for p in counts)


def test_arrival_clock_counts_fall_and_expire_without_new_input(spark, tmp_path):
    import time

    src = tmp_path / "lines"
    spark.createDataFrame([("p",), ("p",), ("q",)], "key string").write.parquet(str(src))
    stream = spark.readStream.schema("key string").parquet(str(src))
    changes = jobs.change_log_stream(jobs.arrival_records(stream), 2, 1, 4, clock="arrival")
    q = (changes.writeStream.format("memory").queryName("arrival_log").outputMode("append")
         .trigger(processingTime="500 milliseconds").start())
    deadline = time.time() + 60
    rows = []
    while time.time() < deadline:
        time.sleep(1)
        rows = spark.sql("SELECT * FROM arrival_log").collect()
        if sum(1 for r in rows if r["cnt"] == 0) >= 2:
            break
    q.stop()
    by_key = {}
    for r in sorted(rows, key=lambda r: r["tick"]):
        by_key.setdefault(r["key"], []).append(r["cnt"])
    # Each key is counted once on arrival, then expires after the idle timeout.
    assert by_key == {"p": [2, 0], "q": [1, 0]}


class FailingOnceTransport:
    """Rejects every item until a marker file exists, then acknowledges; stands in for an index."""

    marker = None

    def __call__(self, items):
        return [200 if os.path.exists(self.marker) else 503] * len(items)


def test_failed_bulk_batch_is_replayed_after_restart(spark, tmp_path):
    import pytest as _pytest

    src = tmp_path / "changes"
    rows = [("a", datetime(2024, 1, 1, 0, 0, 1), 1), ("b", datetime(2024, 1, 1, 0, 0, 2), 2)]
    spark.createDataFrame(rows, "key string, tick timestamp, cnt long").write.parquet(str(src))
    marker = str(tmp_path / "index-up")

    def factory():
        t = FailingOnceTransport()
        t.marker = marker
        return t

    ckpt, metrics = str(tmp_path / "ckpt"), str(tmp_path / "metrics")
    stream = spark.readStream.schema(jobs.CHANGE_SCHEMA).parquet(str(src))
    q = jobs.start_bulk_upsert(stream, factory, "payload_counts", ckpt, metrics)
    with _pytest.raises(Exception):
        q.awaitTermination(300)
    open(marker, "w").close()
    q = jobs.start_bulk_upsert(spark.readStream.schema(jobs.CHANGE_SCHEMA).parquet(str(src)), factory,
                               "payload_counts", ckpt, metrics)
    q.awaitTermination(300)
    m = spark.read.parquet(metrics).agg(F.sum("rows"), F.sum("acknowledged")).first()
    assert tuple(m) == (2, 2)


def test_subscribe_needs_the_kafka_connector(spark):
    import pytest as _pytest

    from ticktally.sources.kafka import subscribe
    # The connector jar is not on this classpath; the lookup fails before any connection.
    with _pytest.raises(Exception, match="(?i)kafka"):
        subscribe(spark, "broker.invalid:9092", "track-web, track-app,,track-web", "wc-test")


def test_text_lines_keep_empty_and_blank_lines_and_drop_crlf(spark, tmp_path):
    from ticktally.sources.lines import line_records, read_lines
    path = tmp_path / "feed"
    path.mkdir()
    (path / "part.txt").write_bytes('{"openid":""}\r\n\r\n \r\n{"openid":"opendid-3"}\r\n'.encode())
    batch = line_records(read_lines(spark, str(path)).withColumn("arrival_ts", F.current_timestamp()), line_id=None)
    assert [r["payload"] for r in batch.collect()] == ['{"openid":""}', "", " ", '{"openid":"opendid-3"}']
    stream = read_lines(spark, str(path), streaming=True)
    q = stream.writeStream.format("memory").queryName("feed_lines_raw").trigger(availableNow=True).start()
    q.awaitTermination(120)
    assert sorted(r["value"] for r in spark.sql("SELECT * FROM feed_lines_raw").collect()) == sorted(
        ['{"openid":""}', "", " ", '{"openid":"opendid-3"}'])


def test_every_tick_stream_equals_batch_sliding_count(spark, sf0001, tmp_path):
    from ticktally.operators.records import drop_empty
    from ticktally.operators.windows import sliding_count
    src = _stream_dir(tmp_path, "kafka_records")
    # A made-up record far in the future, only to move the watermark past every real tick.
    flush = [(None, b"\x00flush", "flush", 0, 0, datetime(2100, 1, 1, tzinfo=timezone.utc), 0)]
    spark.createDataFrame(flush, KAFKA_SCHEMA).write.parquet(src + "/flush")
    raw = spark.readStream.schema(KAFKA_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
    recs = jobs.dedupe_records(decode_records(raw), ["topic", "partition", "offset"], 600)
    keyed = drop_empty(recs).select(F.col("payload").alias("key"), "ts", "event_time")
    counts = jobs.change_log_stream(jobs.detector_input(keyed), 60, 1, 120, 600, every_tick=True)
    q = counts.writeStream.format("memory").queryName("every_tick_counts").trigger(availableNow=True).start()
    q.awaitTermination(300)
    got = Counter(tuple(r) for r in spark.sql("SELECT * FROM every_tick_counts WHERE key <> '\\u0000flush'").collect())
    want = Counter(tuple(r) for r in sliding_count(counted_kafka(spark, sf0001), 60, 1).collect())
    assert got == want


def test_records_behind_the_watermark_are_ignored(spark, tmp_path):
    src = tmp_path / "late"
    src.mkdir()
    on_time = [("k", datetime(2024, 1, 1, 12, 0, s)) for s in range(5)]
    late = [("k", datetime(2024, 1, 1, 9, 0, 0))]  # three hours behind, delivered in a later batch
    flush = [("k", datetime(2100, 1, 1))]  # far future, only to finalise every earlier tick
    for rows in (on_time, late, flush):
        spark.createDataFrame(rows, "key string, ts timestamp").coalesce(1).write.mode("append").parquet(str(src))
    stream = spark.readStream.schema("key string, ts timestamp").option("maxFilesPerTrigger", 1).parquet(str(src))
    changes = jobs.change_log_stream(jobs.detector_input(stream), 60, 1, 120, lateness_s=600)
    q = changes.writeStream.format("memory").queryName("late_check").trigger(availableNow=True).start()
    q.awaitTermination(300)
    ticks = sorted((r["tick"], r["cnt"]) for r in spark.sql("SELECT * FROM late_check").collect()
                   if r["tick"].year < 2100)
    # Only the on-time records count: 1..5 over 12:00:01-12:00:05, out of the window a minute later.
    assert ticks[0] == (datetime(2024, 1, 1, 12, 0, 1), 1) and all(t.hour == 12 for t, _ in ticks)
