"""Checks on payloads, the result store and update streams, with quarantine routing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticktally.functions.payloads import CLICK_EVENT_FIELDS, blank, click_event_reason, json_object, json_string_field


def _issues(*checks: tuple[Column, str]) -> Column:
    listed = F.array(*[F.when(cond, F.lit(name)) for cond, name in checks])
    return F.filter(listed, lambda x: x.isNotNull())


def payload_schema_validation(records: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``reason`` (first failing check, or 'ok') and ``valid`` for the click-event schema."""
    reason = click_event_reason(payload)
    return records.withColumn("reason", reason).withColumn("valid", F.col("reason") == "ok")


def parse_click_events(records: DataFrame, payload: str = "payload") -> DataFrame:
    """One typed string column per click-event field, for payloads that fit the schema."""
    obj = json_object(payload)
    checked = records.withColumn("_obj", obj).where(click_event_reason(payload) == "ok")
    fields = [F.variant_get(F.col("_obj"), f"$.{name}", "string").alias(name) for name in CLICK_EVENT_FIELDS]
    return checked.select(*[c for c in records.columns if c != payload], *fields)


def openid_key(records: DataFrame, payload: str = "payload") -> DataFrame:
    """A user transform: key each payload by its JSON ``openid`` string; others are dropped."""
    key = json_string_field(json_object(payload), "openid")
    return records.withColumn("key", key).where(F.col("key").isNotNull())


def store_validation(docs: DataFrame) -> DataFrame:
    """Documents the counting job could not have written as they are, with the issues found."""
    issues = _issues(
        (F.col("cnt").isNull(), "null_cnt"),
        (F.col("cnt") < 0, "negative_cnt"),
        (F.col("cnt") == 0, "zero_cnt"),
        (F.col("updated_at").isNull(), "null_updated_at"),
        (F.col("id").rlike("[\r\n]"), "id_line_break"),
        (F.octet_length("id") > 512, "id_over_512_bytes"),
    )
    return docs.select("id", "cnt", "updated_at", issues.alias("issues")).where(F.size("issues") > 0)


def update_validation(updates: DataFrame) -> DataFrame:
    """Distinct update rows with issues: empty or blank ids, negative counts, repeats, conflicts.

    Rows are grouped by ``(id, tick, cnt)`` first; the conflict test is a
    window per ``(id, tick)``, a group of distinct counts for one id and tick.
    """
    rows = updates.groupBy("id", "tick", "cnt").agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.withColumn("_counts", F.count(F.lit(1)).over(Window.partitionBy("id", "tick")))
    issues = _issues(
        (F.col("id") == "", "empty_id"),
        (blank(F.col("id")), "blank_id"),
        (F.col("cnt") < 0, "negative_cnt"),
        (F.col("copies") > 1, "repeated"),
        (F.col("_counts") > 1, "conflict"),
    )
    return rows.select("id", "tick", "cnt", "copies", issues.alias("issues")).where(F.size("issues") > 0)
