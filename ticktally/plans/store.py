"""Queries on the update stream, the result store and the bulk sink's item log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktally.functions.ticks import bucket_end, floor_to, micros, seconds, to_timestamp
from ticktally.operators import changes, validation
from ticktally.operators.sinks import (OK_STATUSES, RETRYABLE_STATUSES, Transport, accept_all, bulk_lines,
                                       result_documents as documents, send_bulk)
from ticktally.operators.upsert import DOCUMENT_SCHEMA, ResultStore, bucket_count, check_no_conflicts, latest_update_per_id as latest
from ticktally.plans.inputs import updates
from ticktally.session import fresh_dir
from ticktally.sources.profiles import resolve_profiles
from ticktally.sources.tables import read_table

RESULT_INDEX = "payload_counts"
UPDATE_TTL_S = 14400
DOCUMENT_PROFILE = "hourly_5m"


def latest_update_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest update per document id, with the number of distinct updates."""
    return latest(updates(spark, data_dir))


def _result_store(spark: SparkSession, data_dir: str) -> ResultStore:
    """A copy of the result store that updates can be applied to."""
    docs = read_table(spark, data_dir, "result_docs")
    store = ResultStore(spark, fresh_dir(spark, "result-store"), DOCUMENT_SCHEMA, buckets=bucket_count(docs.count()))
    store.write(docs)
    return store


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the update stream to a copy of the result store and return all its documents."""
    check_no_conflicts(validation.update_validation(read_table(spark, data_dir, "doc_updates")))
    store = _result_store(spark, data_dir)
    store.upsert(latest(updates(spark, data_dir)), {"cnt": "cnt", "updated_at": "tick"})
    return store.read()


def incremental_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the updates to a copy of the result store hour by hour; per hour, what became of its ids.

    Each batch rewrites only the store's buckets that hold its ids.  ``store_docs`` is how many documents
    the store has after it.
    """
    docs = read_table(spark, data_dir, "result_docs").count()
    store, hour = _result_store(spark, data_dir), to_timestamp(floor_to(micros("tick"), seconds(3600)))
    # One row per id and hour, written once by hour: a batch then reads its own folder only.
    by_hour = fresh_dir(spark, "hourly-updates")
    newest = updates(spark, data_dir).groupBy(hour.alias("hour"), "id").agg(F.max_by("cnt", "tick").alias("cnt"), F.max("tick").alias("tick"))
    newest.select(F.unix_seconds("hour").alias("batch"), "id", "cnt", "tick").hint("rebalance", "batch").write.partitionBy("batch").parquet(by_hour)
    stored = spark.read.schema("id string, cnt long, tick timestamp, batch long").parquet(by_hour)
    same, hours = F.coalesce(F.col("found") & (F.col("cnt") == F.col("was_cnt")), F.lit(False)), []
    for (batch,) in stored.select("batch").distinct().orderBy("batch").collect():
        done = store.upsert(stored.where(F.col("batch") == batch), {"cnt": "cnt", "updated_at": "tick"}).agg(
            F.lit(batch).alias("batch"), F.count(F.lit(1)).alias("written"), F.count_if(~F.col("found")).alias("inserted"),
            F.count_if(F.col("found") & ~same).alias("changed"), F.count_if(same).alias("unchanged")).first()
        docs += done["inserted"]
        hours.append((*done, docs))
    applied = spark.createDataFrame(hours, "batch long, written long, inserted long, changed long, unchanged long, store_docs long")
    return applied.select(F.timestamp_seconds("batch").alias("hour"), *applied.columns[1:])


def result_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per distinct update, with field names from the document profile."""
    prof = resolve_profiles(read_table(spark, data_dir, "job_profiles")).where(F.col("profile") == DOCUMENT_PROFILE)
    row = prof.select("count_field", "date_field").first()
    count_field, date_field = (row["count_field"], row["date_field"]) if row else ("cnt", "updated_at")
    return documents(updates(spark, data_dir), count_field, date_field, key="id")


def bulk_upsert_sink(spark: SparkSession, data_dir: str, transport_factory: Callable[[], Transport] = accept_all,
                     metrics_path: str | None = None) -> DataFrame:
    """Send the newest update of each id in bulk requests, and return the lines that were sent.

    Each task's requests, acknowledged rows and elapsed time are written to ``metrics_path``.  The
    default transport is a dry run; ``HttpBulkTransport`` writes to a search index.
    """
    saved = fresh_dir(spark, "bulk-lines")
    bulk_lines(latest(updates(spark, data_dir)), RESULT_INDEX).write.parquet(saved)
    lines = spark.read.parquet(saved)
    send_bulk(lines, transport_factory).write.parquet(metrics_path or fresh_dir(spark, "bulk-metrics"))
    return lines


def reset_on_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emissions of the change detector without timeout, fed each id's update counts."""
    return changes.reset_on_zero(updates(spark, data_dir))


def expire_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emissions of the change detector with a four-hour idle timeout."""
    return changes.expire_idle(updates(spark, data_dir), UPDATE_TTL_S)


def store_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents the counting job could not have written as they are."""
    return validation.store_validation(read_table(spark, data_dir, "result_docs"))


def update_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update rows with empty or blank ids, negative counts, repeats or conflicts."""
    return validation.update_validation(read_table(spark, data_dir, "doc_updates"))


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bulk_items").withColumn("_ok", F.col("status").isin(*OK_STATUSES))


def bulk_request_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bulk request: items, acknowledged and failed, latency, limit and sequence checks."""
    per = _items(spark, data_dir).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_if("_ok").alias("ok_items"), F.max("took_ms").alias("took_ms"),
        F.min("item_seq").alias("_lo"), F.max("item_seq").alias("_hi"), F.countDistinct("item_seq").alias("_n"))
    return per.select(
        "request_id", "items", "ok_items", (F.col("items") - F.col("ok_items")).alias("failed_items"), "took_ms",
        (F.col("items") > 200).alias("over_limit"),
        ((F.col("_lo") == 0) & (F.col("_hi") == F.col("items") - 1) & (F.col("_n") == F.col("items"))).alias("seq_ok"))


def write_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending task and micro-batch: requests, rows attempted and acknowledged, elapsed time."""
    per_request = _items(spark, data_dir).groupBy("task_partition", "batch_time", "request_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_ok").alias("ok"), F.max("took_ms").alias("took"))
    return per_request.groupBy("task_partition", "batch_time").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("n").cast("long").alias("attempted"),
        F.sum("ok").cast("long").alias("acknowledged"), (F.sum("n") - F.sum("ok")).cast("long").alias("failed"),
        F.sum("took").cast("long").alias("elapsed_ms"))


def sink_failures_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose most recent write attempt failed."""
    items = _items(spark, data_dir)
    order = F.struct("sent_at", "attempt", "request_id", "item_seq")
    per_doc = items.groupBy("doc_id").agg(
        F.max_by(F.struct("status", "error_type", "sent_at"), order).alias("last"),
        F.count_if(~F.col("_ok")).alias("failed_items"))
    return per_doc.where(~F.col("last.status").isin(*OK_STATUSES)).select(
        "doc_id", F.col("last.status").alias("last_status"), F.col("last.error_type").alias("last_error"),
        F.col("last.sent_at").alias("last_sent_at"), "failed_items",
        F.col("last.status").isin(*RETRYABLE_STATUSES).alias("retryable"))


def sink_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk write outcomes per hour and status."""
    hour = to_timestamp(bucket_end(micros("sent_at"), seconds(3600)) - F.lit(seconds(3600)))
    return read_table(spark, data_dir, "bulk_items").groupBy(hour.alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("doc_id").alias("docs"),
        F.countDistinct("request_id").alias("requests"), F.count_if(F.col("attempt") > 1).alias("retries"))


def bulk_retry_replay(spark: SparkSession, data_dir: str, disagreements_path: str | None = None) -> DataFrame:
    """What the sink's retry rules make of the store's logged answers: per document, resends and the last write's outcome.

    A document answered 429 or 503 is sent again, so each such answer but the last one of its document
    has a resend right after it, and no document's answers need to be put in order.  Documents whose
    outcome differs from ``sink_failures_final`` are written to ``disagreements_path``.
    """
    retry = F.col("status").isin(*RETRYABLE_STATUSES)
    order = F.struct("sent_at", "attempt", "request_id", "item_seq")
    per_doc = read_table(spark, data_dir, "bulk_items").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("answers"), F.count_if(retry).alias("retried"), F.max_by("status", order).alias("last_status"))
    last = F.col("last_status")
    outcome = F.when(last.isin(*OK_STATUSES), "delivered").when(last.isin(*RETRYABLE_STATUSES), "pending").otherwise("rejected")
    replayed = per_doc.select("doc_id", "answers", (F.col("retried") - last.isin(*RETRYABLE_STATUSES).cast("long")).alias("resends"),
                              "last_status", outcome.alias("outcome"))
    failed = sink_failures_final(spark, data_dir).select("doc_id", F.col("last_status").alias("failed_status"), "retryable")
    both = replayed.join(failed, "doc_id", "full_outer")
    expected = F.when(F.col("retryable"), "pending").when(~F.col("retryable"), "rejected").otherwise("delivered")
    agree = F.col("outcome").eqNullSafe(expected) & (F.col("failed_status").isNull() | F.col("failed_status").eqNullSafe(last))
    both.where(~agree).write.parquet(disagreements_path or fresh_dir(spark, "retry-disagreements"))
    return replayed


def failed_write_repair(spark: SparkSession, data_dir: str, transport_factory: Callable[[], Transport] = accept_all,
                        quarantine_path: str | None = None, metrics_path: str | None = None) -> DataFrame:
    """Send the documents whose last write failed again, with their current counts.

    Only a rejection for load (429, 503) can be mended by sending again.  Other documents, those without
    a current count and the empty id go to ``quarantine_path`` with their last error; each task's
    acknowledged rows and elapsed time go to ``metrics_path``.  The default transport is a dry run.
    """
    saved = fresh_dir(spark, "write-repairs")
    failed, current = sink_failures_final(spark, data_dir), latest(read_table(spark, data_dir, "doc_updates"))
    resend = F.col("retryable") & F.col("cnt").isNotNull() & (F.col("doc_id") != "")
    found = failed.join(current, failed["doc_id"] == current["id"], "left").withColumn("action", F.when(resend, "resend").otherwise("quarantine"))
    found.select("doc_id", "last_status", "last_error", "cnt", "tick", "action").write.parquet(saved)
    repairs = spark.read.parquet(saved)
    repairs.where("action = 'quarantine'").write.parquet(quarantine_path or fresh_dir(spark, "write-quarantine"))
    lines = bulk_lines(repairs.where("action = 'resend'"), RESULT_INDEX, key="doc_id")
    send_bulk(lines, transport_factory).write.parquet(metrics_path or fresh_dir(spark, "repair-metrics"))
    return repairs.drop("last_error")
