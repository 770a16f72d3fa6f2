"""Window counts and change detection on small hand-made traces."""

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import strategies as st
from ticktally.operators.windows import incremental_count, sliding_count, tumbling_count

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)
NAIVE_BASE = BASE.replace(tzinfo=None)

# W = 3 s, S = 1 s, TTL = 6 s; times are seconds after BASE.
TRACE = {"a": [0.2, 0.7, 1.5, 6.0], "b": [0.1, 3.4], "c": [0.0, 12.0], "d": [0.5, 9.5], " ": [2.0], "": [1.6], None: [1.7]}
EVERY_TICK = {
    "a": "1:2 2:3 3:3 4:1 7:1 8:1 9:1", "b": "1:1 2:1 3:1 4:1 5:1 6:1", "c": "1:1 2:1 3:1 13:1 14:1 15:1",
    "d": "1:1 2:1 3:1 10:1 11:1 12:1", " ": "3:1 4:1 5:1",
}
IMMEDIATE = {"a": "1:2 2:3 4:1 5:0 7:1 10:0", "b": "1:1 7:0", "c": "1:1 4:0 13:1 16:0", "d": "1:1 4:0 10:1 13:0", " ": "3:1 6:0"}
IDLE = {"a": "1:2 2:3 4:1 16:0", "b": "1:1 13:0", "c": "1:1 10:0 13:1 22:0", "d": "1:1 19:0", " ": "3:1 12:0"}


def _records(spark, trace):
    rows = [(k, BASE + timedelta(seconds=t)) for k, ts in trace.items() for t in ts]
    return spark.createDataFrame(rows, "key string, ts timestamp").where("key IS NOT NULL AND key <> ''")


def _by_key(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["key"], []).append((round((r["tick"] - NAIVE_BASE).total_seconds()), r["cnt"]))
    return {k: " ".join(f"{t}:{c}" for t, c in sorted(v)) for k, v in out.items()}


@pytest.mark.parametrize("plan", ["expand", "delta"])
def test_every_tick_trace(spark, plan):
    assert _by_key(sliding_count(_records(spark, TRACE), 3, 1, plan=plan)) == EVERY_TICK


def test_tumbling_is_sliding_with_slide_equal_window(spark):
    recs = _records(spark, TRACE)
    assert _by_key(tumbling_count(recs, 2)) == _by_key(sliding_count(recs, 2, 2))


def test_slide_longer_than_window_counts_only_own_window(spark):
    # W = 2 s, S = 3 s: a record counts at tick T only when T - 2 <= ts < T.
    recs = _records(spark, {"k": [0.5, 1.0, 2.5, 4.0]})
    assert _by_key(sliding_count(recs, 2, 3, plan="expand")) == {"k": "3:2 6:1"}
    assert _by_key(sliding_count(recs, 2, 3, plan="delta")) == {"k": "3:2 6:1"}


def _updates(spark, seq):
    rows = [("x", BASE + timedelta(seconds=t), n) for t, n in seq]
    return spark.createDataFrame(rows, "id string, tick timestamp, cnt long")


def _emitted(df):
    return [(round((r["tick"] - NAIVE_BASE).total_seconds()), r["cnt"]) for r in df.orderBy("tick").collect()]


keys = st.sampled_from(["a", "b", " ", "c\r\n"])
times = st.floats(min_value=0, max_value=40, allow_nan=False).map(lambda x: round(x, 3))
