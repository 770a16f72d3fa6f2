"""Streaming jobs: change logs with keyed state, windowed counts, and the batch-to-stream handover.

Every sink here is a ``foreachBatch`` that writes the micro-batch to a
folder named by its batch id with ``overwrite``; a batch replayed after a
failure rewrites the same folder, so the log holds each change exactly once.
Upserts into the result store give the same documents when they are repeated.  Offsets and state live in the query's checkpoint location, so a
stopped query resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticktally.functions.ticks import micros, seconds, to_timestamp, ttl_steps_us
from ticktally.operators.changes import emit_on_change
from ticktally.operators.upsert import ResultStore, latest_update_per_id
from ticktally.operators.windows import change_points, delta_points
from ticktally.streaming.detector import (CLOCK_OFFSET_US, INPUT_COLUMNS, NONE, OUTPUT_SCHEMA, STATE_SCHEMA,
                                         UPDATE_OUTPUT_SCHEMA, UPDATE_STATE_SCHEMA, detector, event_time,
                                         update_detector)

CHANGE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("tick", T.TimestampType()), T.StructField("cnt", T.LongType()),
])


def with_event_time(records: DataFrame, lateness_s: float, ts: str = "ts") -> DataFrame:
    """Add the shifted ``event_time`` column and its watermark, unless an upstream step declared it.

    A query may define one watermark per event-time column only, so steps
    that need one (deduplication, windows, keyed state) share this column.
    """
    if "event_time" in records.columns:
        return records
    return records.withColumn("event_time", event_time(micros(ts))).withWatermark(
        "event_time", f"{int(lateness_s)} seconds")


def detector_input(records: DataFrame, key: str = "key", ts: str = "ts") -> DataFrame:
    """Counted records as detector rows (``kind = 0``), keeping an upstream ``event_time``."""
    t = micros(ts)
    nul = F.lit(None).cast("long")
    et = F.col("event_time") if "event_time" in records.columns else event_time(t)
    return records.select(F.col(key).alias("key"), t.alias("t"), F.lit(0).alias("kind"), nul.alias("a"),
                          nul.alias("b"), nul.alias("c"), et.alias("event_time"))


def change_log_stream(inputs: DataFrame, window_s: float, slide_s: float, ttl_s: float,
                      lateness_s: float = 0, clock: str = "event", every_tick: bool = False) -> DataFrame:
    """The change log of a stream of detector rows: ``key, tick, cnt``, appended once ticks are final.

    With the event clock, records more than ``lateness_s`` behind the newest
    event time (behind the watermark) are late and ignored, so rows already
    emitted never change; ``late_record_report`` finds such records in the
    landed data.  With the arrival clock the input's
    ``t`` must be the arrival time (see :func:`arrival_records`) and no row
    is ever late.  With ``every_tick`` the output is the sliding count at
    every positive tick rather than the change log; unlike Spark's
    ``window()`` it does not copy records W / S times, so it suits long
    windows with short slides.
    """
    fn = detector(seconds(window_s), seconds(slide_s), seconds(ttl_s), clock, every_tick)
    if clock == "event" and not _has_watermark(inputs):
        inputs = inputs.withWatermark("event_time", f"{int(lateness_s)} seconds")
    timeout = "EventTimeTimeout" if clock == "event" else "ProcessingTimeTimeout"
    out = inputs.groupBy("key").applyInPandasWithState(fn, OUTPUT_SCHEMA, STATE_SCHEMA, "append", timeout)
    return out.select("key", to_timestamp(F.col("tick")).alias("tick"), "cnt")


def arrival_records(records: DataFrame, key: str = "key") -> DataFrame:
    """Detector rows timed by arrival: every row of a micro-batch gets the batch's time."""
    return detector_input(records.withColumn("_arrival", F.current_timestamp()), key=key, ts="_arrival")


def _has_watermark(df: DataFrame) -> bool:
    return "EventTimeWatermark" in df._jdf.queryExecution().analyzed().toString()


def dedupe_records(records: DataFrame, ids: list[str], lateness_s: float, ts: str = "ts") -> DataFrame:
    """Drop redelivered copies of a record on a stream, keeping ids only while they can recur.

    Declares the shared ``event_time`` watermark (see :func:`with_event_time`).
    """
    return with_event_time(records, lateness_s, ts).dropDuplicatesWithinWatermark(ids)


def handover_seeds(records_before: DataFrame, cut_us: int, window_s: float, slide_s: float, ttl_s: float,
                   key: str = "key", ts: str = "ts") -> tuple[DataFrame, DataFrame]:
    """Run the batch part up to a cut and compute the key state a stream continues from.

    ``records_before`` holds the records with ``ts < cut``.  Returns the batch
    change rows with ``tick <= cut`` (final: they depend on earlier records
    only) and the detector seed rows: each key's pending deltas after the
    cut, and its count at the cut, last emitted count and pending zero.
    """
    s_us = seconds(slide_s)
    ttl_us = ttl_steps_us(seconds(ttl_s), s_us)
    cut = F.lit(cut_us)
    emitted = emit_on_change(records_before, window_s, slide_s, ttl_s, key=key, ts=ts)
    done = emitted.where(micros("tick") <= cut)

    pending = (delta_points(records_before, window_s, slide_s, key, ts).where(F.col("tick") > cut)
               .select("key", F.lit(1).alias("kind"), F.col("tick").alias("a"), F.col("d").alias("b"),
                       F.lit(None).cast("long").alias("c")))
    cp = change_points(records_before, window_s, slide_s, key, ts).where(F.col("tick") <= cut)
    last_cp = cp.groupBy("key").agg(F.max_by(F.struct("tick", "cnt"), "tick").alias("p"))
    last_out = done.groupBy("key").agg(F.max_by("cnt", "tick").alias("last"))
    state = last_cp.join(last_out, "key", "left").select(
        "key", F.lit(2).alias("kind"), F.col("p.cnt").alias("a"),
        F.coalesce("last", F.lit(NONE)).alias("b"),
        F.when((F.col("p.cnt") == 0) & (F.col("p.tick") + F.lit(ttl_us) > cut), F.col("p.tick"))
         .otherwise(F.lit(NONE)).alias("c"))
    seeds = pending.unionByName(state).select(
        "key", cut.alias("t"), F.col("kind").cast("int").alias("kind"), "a", "b", "c",
        event_time(cut - F.lit(1)).alias("event_time"))
    return done, seeds


def start_change_log(changes: DataFrame, log_dir: str, checkpoint: str, store: ResultStore | None = None, drop_keys: list[str] | None = None,
                     available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append each micro-batch's changes to ``log_dir/batch_id=N`` and upsert them into a result store."""

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(~F.col("key").isin(drop_keys)) if drop_keys else batch
        # Per-batch totals, reported in the query's progress as observed metrics.
        rows = rows.observe(f"change_log_{batch_id}", F.count(F.lit(1)).alias("changes"),
                            F.count_if(F.col("cnt") == 0).alias("zeros"))
        path = f"{log_dir}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        if store is not None:
            written = spark.read.schema(CHANGE_SCHEMA).parquet(path)
            store.upsert(latest_update_per_id(written, key="key"), {"cnt": "cnt", "updated_at": "tick"})

    writer = changes.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 second")
    return writer.start()


def read_change_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every change row written by :func:`start_change_log`."""
    return spark.read.schema(CHANGE_SCHEMA).parquet(log_dir).select("key", "tick", "cnt")


def sliding_count_stream(records: DataFrame, window_s: float, slide_s: float, lateness_s: float,
                         key: str = "key", ts: str = "ts") -> DataFrame:
    """Windowed counts with Spark's streaming aggregation (update mode): ``key, tick, cnt``.

    Windows run on the shifted event time so that state is evicted once the
    watermark passes a window's end.
    """
    timed = with_event_time(records, lateness_s, ts)
    agg = (timed.select(F.col(key).alias("key"), "event_time")
           .groupBy("key", F.window("event_time", f"{int(window_s)} seconds", f"{int(slide_s)} seconds"))
           .agg(F.count(F.lit(1)).alias("cnt")))
    return agg.select("key", to_timestamp(micros(F.col("window.end")) - F.lit(CLOCK_OFFSET_US)).alias("tick"), "cnt")


def start_upsert_log(updates: DataFrame, log_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Update-mode output, written per batch id; read back with :func:`read_latest`."""

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{log_dir}/b={batch_id}")

    writer = updates.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_latest(spark: SparkSession, log_dir: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The final value per key of an update-mode log: the row of the highest batch id."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(full).parquet(log_dir)
    value_cols = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def windowed_counts_append(records: DataFrame, window_s: float, lateness_s: float,
                           key: str = "key", ts: str = "ts") -> DataFrame:
    """Tumbling event-time counts in append mode: each window once, after the watermark passes it.

    Rows behind the watermark are dropped.
    """
    timed = with_event_time(records, lateness_s, ts)
    agg = (timed.select(F.col(key).alias("key"), "event_time")
           .groupBy("key", F.window("event_time", f"{int(window_s)} seconds"))
           .agg(F.count(F.lit(1)).alias("cnt")))
    return agg.select("key", to_timestamp(micros(F.col("window.end")) - F.lit(CLOCK_OFFSET_US)).alias("window_end"), "cnt")


def idle_change_stream(updates: DataFrame, ttl_s: float, lateness_s: float, key: str = "id",
                       tick: str = "tick", n: str = "cnt") -> DataFrame:
    """The change detector with an idle timeout over a stream of ``(id, tick, cnt)`` updates.

    The empty id is skipped.  Output ``id, tick, cnt`` rows are appended once
    the watermark makes them final; they equal the batch
    :func:`ticktally.operators.changes.expire_idle` on on-time input.
    """
    t = micros(tick)
    rows = (updates.where(F.col(key) != "")
            .select(F.col(key).alias("id"), t.alias("t"), F.col(n).cast("long").alias("n"), event_time(t).alias("event_time"))
            .withWatermark("event_time", f"{int(lateness_s)} seconds"))
    out = rows.groupBy("id").applyInPandasWithState(update_detector(seconds(ttl_s)), UPDATE_OUTPUT_SCHEMA,
                                                    UPDATE_STATE_SCHEMA, "append", "EventTimeTimeout")
    return out.select("id", to_timestamp(F.col("tick")).alias("tick"), "cnt")


def start_bulk_upsert(changes: DataFrame, transport_factory, index: str, checkpoint: str,
                      metrics_dir: str | None = None, count_field: str = "cnt", date_field: str = "updated_at",
                      available_now: bool = True) -> StreamingQuery:
    """Send each micro-batch's newest change per key to a search index in bulk.

    Runs in ``foreachBatch``: the batch is compacted to one document per key,
    encoded, and sent from the executors (``send_bulk``).  An item still
    failing after the retries raises, which fails the batch; it is then
    replayed from the checkpoint, and the upserts are idempotent.  Per-task
    metrics are written to ``metrics_dir/batch_id=N`` when given.
    """
    from ticktally.operators.sinks import bulk_lines, send_bulk

    def each(batch: DataFrame, batch_id: int) -> None:
        latest = latest_update_per_id(batch, key="key")
        lines = bulk_lines(latest, index, count_field, date_field)
        metrics = send_bulk(lines, transport_factory).withColumn("batch_id", F.lit(batch_id))
        if metrics_dir:
            metrics.write.mode("overwrite").parquet(f"{metrics_dir}/batch_id={batch_id}")
        else:
            metrics.write.format("noop").mode("overwrite").save()

    writer = changes.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def start_console_preview(records: DataFrame, rows: int = 10, processing_time: str = "1 second") -> StreamingQuery:
    """Print the first ``rows`` payloads of each micro-batch, as the echo job does."""
    return (records.select("payload").writeStream.format("console").option("numRows", rows)
            .option("truncate", "false").trigger(processingTime=processing_time).start())


__all__ = ["arrival_records", "start_bulk_upsert", "start_console_preview", "idle_change_stream", "INPUT_COLUMNS", "change_log_stream", "detector_input", "dedupe_records", "handover_seeds",
           "start_change_log", "read_change_log", "sliding_count_stream", "start_upsert_log", "read_latest",
           "windowed_counts_append"]
