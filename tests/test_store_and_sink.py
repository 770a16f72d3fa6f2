"""Upserts into the keyed result table and the bulk sink."""

from datetime import datetime

import pytest

from ticktally.operators.sinks import BulkWriteError, bulk_lines, chunk_sizes, send_bulk, send_partition
from ticktally.operators.upsert import DOCUMENT_SCHEMA, ResultStore, apply_updates, latest_update_per_id

T = [datetime(2024, 1, 1, 0, 0, s) for s in range(11)]


def _store(spark):
    return spark.createDataFrame(
        [("a", 1, T[0], "keep"), ("c", 1, T[1], "keep"), ("d", 5, T[0], None)],
        "id string, cnt long, updated_at timestamp, note string")


def _updates(spark):
    return spark.createDataFrame([("a", 2, T[1]), ("a", 3, T[2]), ("b", 1, T[1]), ("c", 0, T[10])],
                                 "id string, cnt long, tick timestamp")


EXPECTED = {("a", 3, T[2], "keep"), ("b", 1, T[1], None), ("c", 0, T[10], "keep"), ("d", 5, T[0], None)}


def test_upsert_inserts_overwrites_and_keeps(spark):
    out = apply_updates(_store(spark), latest_update_per_id(_updates(spark)), {"cnt": "cnt", "updated_at": "tick"})
    assert {tuple(r) for r in out.collect()} == EXPECTED


def test_upsert_twice_changes_nothing(spark):
    latest = latest_update_per_id(_updates(spark))
    once = apply_updates(_store(spark), latest, {"cnt": "cnt", "updated_at": "tick"})
    twice = apply_updates(once, latest, {"cnt": "cnt", "updated_at": "tick"})
    assert {tuple(r) for r in twice.collect()} == EXPECTED
    empty = latest.limit(0)
    assert {tuple(r) for r in apply_updates(once, empty, {"cnt": "cnt", "updated_at": "tick"}).collect()} == EXPECTED


FIELDS = {"cnt": "cnt", "updated_at": "tick"}


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path / "table"), DOCUMENT_SCHEMA)
    store.write(_store(spark))
    latest = latest_update_per_id(_updates(spark))
    applied = store.upsert(latest, FIELDS)
    assert {(r.id, r.found, r.was_cnt, r.cnt) for r in applied.collect()} == {("a", True, 1, 3), ("b", False, None, 1), ("c", True, 1, 0)}
    store.upsert(latest, FIELDS)
    assert {tuple(r) for r in store.read().collect()} == EXPECTED


def test_a_stopped_batch_is_finished(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path / "table"), DOCUMENT_SCHEMA)
    store.recover()
    store.write(_store(spark))
    store.upsert(latest_update_per_id(_updates(spark)), FIELDS)
    # A made-up stop: a bucket that was being replaced has lost its documents.
    bucket = spark.read.parquet(f"{store.root}/documents").where("id = 'a'").first()["bucket"]
    (tmp_path / "table" / "documents" / f"bucket={bucket}").rename(tmp_path / "lost")
    assert store.read().where("id = 'a'").count() == 0
    store.recover()
    assert {tuple(r) for r in store.read().collect()} == EXPECTED


def test_a_batch_rewrites_only_the_buckets_of_its_ids(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path / "table"), DOCUMENT_SCHEMA, buckets=8)
    store.write(spark.range(200).selectExpr("cast(id as string) id", "id cnt", "timestamp_seconds(0) updated_at", "cast(null as string) note"))
    before = set(store.read().inputFiles())
    latest = latest_update_per_id(spark.createDataFrame([("7", 99, T[5])], "id string, cnt long, tick timestamp"))
    store.upsert(latest, FIELDS)
    after = set(store.read().inputFiles())
    assert len(before) == 8 and len(before & after) == 7 and len(after) == 8
    assert {r.id: r.cnt for r in store.read().collect()} == {str(i): 99 if i == 7 else i for i in range(200)}
    # A batch without updates writes nothing.
    assert store.upsert(latest.limit(0), FIELDS).count() == 0
    assert set(store.read().inputFiles()) == after


def test_an_empty_table_takes_its_first_rows_later(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path / "table"), DOCUMENT_SCHEMA)
    store.write(_store(spark).limit(0))
    latest = latest_update_per_id(_updates(spark))
    store.upsert(latest.limit(0), FIELDS)
    assert store.read().count() == 0
    store.upsert(latest, FIELDS)
    assert {tuple(r)[:2] for r in store.read().collect()} == {("a", 3), ("b", 1), ("c", 0)}


@pytest.mark.parametrize("n,sizes", [(0, []), (1, [1]), (199, [199]), (200, [200]), (201, [200, 1]), (450, [200, 200, 50])])
def test_chunk_sizes(n, sizes):
    assert chunk_sizes(n) == sizes
    sent = []
    m = send_partition(iter([(f"a{i}", f"d{i}") for i in range(n)]), lambda items: sent.append(len(items)) or [200] * len(items))
    assert sent == sizes and m["rows"] == n and m["acknowledged"] == n and m["requests"] == len(sizes)


def test_failed_items_are_retried_then_fail_the_task():
    calls = []

    def flaky(items):
        calls.append(len(items))
        return [429 if len(calls) == 1 and i % 2 == 0 else 201 for i, _ in enumerate(items)]

    m = send_partition(iter([("a", "d")] * 5), flaky)
    assert calls == [5, 3] and m["acknowledged"] == 5 and m["requests"] == 2
    with pytest.raises(BulkWriteError):
        send_partition(iter([("a", "d")] * 3), lambda items: [503] * len(items), retries=2)


class RecordingTransport:
    """Acknowledges every item; stands in for a search index in tests."""

    def __call__(self, items):
        return [200] * len(items)


def test_bulk_lines_and_send_from_executors(spark):
    import json
    latest = latest_update_per_id(_updates(spark))
    lines = bulk_lines(latest, "payload_counts")
    rows = {r["id"]: r for r in lines.collect()}
    assert json.loads(rows["a"]["action_line"]) == {"update": {"_index": "payload_counts", "_id": "a"}}
    assert json.loads(rows["a"]["doc_line"]) == {"doc": {"cnt": 3, "updated_at": int(T[2].timestamp() * 1000)},
                                                  "doc_as_upsert": True}
    metrics = send_bulk(lines.repartition(2), RecordingTransport).collect()
    assert sum(m["rows"] for m in metrics) == 3 and sum(m["acknowledged"] for m in metrics) == 3
