"""Sources, approximate summaries within their stated error, and plan shape."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ticktally.operators.sketches import approx_top_k, heavy_hitters
from ticktally.plans import counting, records, reports
from ticktally.plans.inputs import counted_kafka
from ticktally.sources.kafka import topic_list
from tests.compare import duck_rows
from tests.conftest import duck


def test_random_record_keys_are_32_hex_and_unique(spark, sf001):
    keys = records.assign_record_key(spark, sf001).collect()
    values = [r["record_key"] for r in keys]
    assert all(re.fullmatch(r"[0-9a-f]{32}", v) for v in values)
    assert len(set(values)) == len(values)
    assert len({r["line_id"] for r in keys}) == len(keys)


def test_line_source_keeps_every_line_exactly(spark, sf001):
    got = Counter((r["line_id"], r["payload"]) for r in records.line_source(spark, sf001).collect())
    con = duck(sf001)
    _, rows = duck_rows(con, "SELECT line_id, value FROM feed_lines")
    assert sum(got.values()) == len(rows)
    assert got == Counter((int(a[1]), b[1]) for a, b in rows)


def test_topic_list_trims_drops_empty_and_repeats():
    assert topic_list("track-web , track-app,,track-web") == ["track-web", "track-app"]


def test_heavy_hitters_bounds(spark, sf001):
    recs = counted_kafka(spark, sf001)
    n = recs.count()
    exact = {r["key"]: r["c"] for r in recs.groupBy("key").agg(F.count(F.lit(1)).alias("c")).collect()}
    # Few counters per task force decrements, so the candidate step is exercised.
    got = {r["key"]: r["records"] for r in heavy_hitters(recs.repartition(4), 0.01, k=201).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.005 * n and exact[k] <= est <= exact[k] + 0.005 * n


def test_approx_top_k_bounds(spark, sf001):
    recs = counted_kafka(spark, sf001)
    n = recs.count()
    exact = sorted((r["c"] for r in recs.groupBy("key").agg(F.count(F.lit(1)).alias("c")).collect()), reverse=True)
    counts = {r["key"]: r["c"] for r in recs.groupBy("key").agg(F.count(F.lit(1)).alias("c")).collect()}
    eps = 0.02
    top = approx_top_k(recs.repartition(4), 10, eps).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    tenth = exact[9]
    for r in top:
        assert counts[r["key"]] <= r["est_cnt"] <= counts[r["key"]] + eps * n
        assert counts[r["key"]] >= tenth - eps * n
    ests = [r["est_cnt"] for r in top]
    assert ests == sorted(ests, reverse=True)


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r["tick"]: r["distinct_keys"] for r in reports.distinct_payloads_hourly(spark, sf001).collect()}
    for r in reports.approx_distinct_payloads_hourly(spark, sf001).collect():
        assert abs(r["est_distinct"] - exact[r["tick"]]) <= 0.05 * exact[r["tick"]]


def test_count_quantiles_rank_error(spark, sf001):
    counts = sorted(r["c"] for r in counted_kafka(spark, sf001).groupBy("key").agg(F.count(F.lit(1)).alias("c")).collect())
    k = len(counts)
    for r in reports.approx_count_quantiles(spark, sf001).collect():
        assert r["keys"] == k
        ranks = [i + 1 for i, c in enumerate(counts) if c == r["value"]]
        assert any(abs(rank - r["q"] * k) <= 0.01 * k + 1 for rank in ranks)


def test_approx_top_payloads_at_tick_bounds(spark, sf001):
    exact = {r["key"]: r["cnt"] for r in counting.active_keys(spark, sf001).collect()}
    n = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    for r in counting.approx_top_payloads_at_tick(spark, sf001).collect():
        assert exact[r["key"]] <= r["est_cnt"] <= exact[r["key"]] + 0.001 * n
        assert exact[r["key"]] >= tenth - 0.001 * n


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [counting.window_count_changes, counting.sliding_count, counting.key_presence_intervals,
                                counting.result_table_as_of, reports.hot_key_share])
def test_batch_plans_stay_in_the_jvm(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_delta_plan_has_no_expand_and_never_windows_a_whole_key(spark, sf001):
    plan = counting.window_count_changes(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    # Every window is partitioned by (key, slice), or runs over one key's slice summaries.
    assert specs and all("_slice" in spec for spec in specs)


def test_window_at_pushes_the_time_filter_to_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(counting.active_keys(spark, sf001))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("GreaterThanOrEqual(timestamp" in p and "LessThan(timestamp" in p for p in pushed)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(counting.window_count_changes(spark, sf001))
    read = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert read and all("key:binary" not in r and "timestampType" not in r for r in read)


def test_empty_records_still_move_the_lateness_watermark(spark):
    from datetime import datetime

    from ticktally.operators.audits import on_time_topic_counts
    from ticktally.sources.kafka import KAFKA_SCHEMA
    def t(m):
        return datetime(2024, 1, 1, 0, m)
    rows = [(None, b"x", "t", 0, 0, t(0), 0), (None, b"", "t", 0, 1, t(30), 0), (None, b"y", "t", 0, 2, t(1), 0)]
    out = on_time_topic_counts(spark.createDataFrame(rows, KAFKA_SCHEMA), 600, 300).collect()
    # The empty record at 00:30 makes the one at 00:01 late.
    assert sorted((r["window_end"].minute, r["records"], r["late_dropped"]) for r in out) == [(5, 1, 1)]


def test_state_size_never_negative_and_ends_empty(spark, sf001):
    rows = sorted(counting.state_keys_per_minute(spark, sf001).collect(), key=lambda r: r["minute"])
    held = 0
    for r in rows:
        held += r["started"] - r["ended"]
        assert r["held"] == held >= 0
    # Every key ends on an expiry zero, so nothing is held after the last minute with events.
    assert rows and rows[-1]["held"] == 0
