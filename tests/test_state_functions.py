"""The streaming state functions, driven directly with a stand-in for Spark's GroupState."""

import math
from datetime import datetime, timezone

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from ticktally.streaming.detector import CLOCK_OFFSET_US, NONE, detector, update_detector

BASE_US = int(datetime(2024, 1, 1, tzinfo=timezone.utc).timestamp()) * 1_000_000
S = 1_000_000


class FakeState:
    """Holds one key's state like Spark's GroupState, with a settable watermark."""

    def __init__(self):
        self.value = None
        self.watermark_ms = 0
        self.timeout_ms = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, v):
        self.value = v

    def remove(self):
        self.value = None
        self.timeout_ms = None

    def getCurrentWatermarkMs(self):
        return self.watermark_ms

    def setTimeoutTimestamp(self, ms):
        self.timeout_ms = ms


def _at(seconds):
    return BASE_US + int(seconds * S)


def _records(times):
    return pd.DataFrame({"key": "k", "t": [_at(t) for t in times], "kind": 0, "a": None, "b": None, "c": None})


def _advance(state, seconds):
    state.watermark_ms = (_at(seconds) + CLOCK_OFFSET_US) // 1000


def _run(fn, state, pdfs):
    out = list(fn(("k",), iter(pdfs), state))
    rows = pd.concat(out) if out else pd.DataFrame(columns=["key", "tick", "cnt"])
    return [((t - BASE_US) // S, c) for t, c in zip(rows["tick"], rows["cnt"])]


def test_golden_trace_in_two_batches_with_timeouts():
    # Key 'a' from the golden trace: records at 0.2, 0.7, 1.5, 6.0 s; W = 3 s, S = 1 s, TTL = 6 s.
    fn = detector(3 * S, S, 6 * S)
    state, got = FakeState(), []
    got += _run(fn, state, [_records([0.2, 0.7, 1.5])])
    _advance(state, 4.5)
    got += _run(fn, state, [_records([6.0])])
    while state.exists:
        _advance(state, (state.timeout_ms * 1000 - CLOCK_OFFSET_US - BASE_US) / S + 0.001)
        got += _run(fn, state, [])
    assert got == [(1, 2), (2, 3), (4, 1), (16, 0)]


def test_seeded_state_continues_a_backfill():
    # Seeds: count 1 at the cut (tick 3), last emitted 1, one pending exit at tick 4.
    fn = detector(3 * S, S, 6 * S)
    seeds = pd.DataFrame({"key": "k", "t": _at(3), "kind": [1, 2], "a": [_at(4), 1], "b": [-1, 1],
                          "c": [None, NONE]})
    state = FakeState()
    _advance(state, 30)
    assert _run(fn, state, [seeds]) == [(10, 0)]
    assert not state.exists


def test_update_detector_matches_the_batch_rules():
    fn = update_detector(10 * S)
    state = FakeState()
    rows = pd.DataFrame({"id": "k", "t": [_at(x) for x in (0, 2, 2, 10, 30)], "n": [4, 4, 4, 0, 4]})
    got = _run_update(fn, state, [rows])
    _advance(state, 100)
    got += _run_update(fn, state, [])
    assert got == [(0, 4), (30, 4), (40, 0)]


def test_update_detector_ignores_inputs_behind_the_watermark():
    fn = update_detector(10 * S)
    state = FakeState()
    _advance(state, 50)
    late = pd.DataFrame({"id": "k", "t": [_at(5)], "n": [3]})
    assert _run_update(fn, state, [late]) == [] and not state.exists


def _run_update(fn, state, pdfs):
    out = list(fn(("k",), iter(pdfs), state))
    if not out:
        return []
    rows = pd.concat(out)
    return [((t - BASE_US) // S, c) for t, c in zip(rows["tick"], rows["cnt"])]


def _stream_run(times, w, s, ttl, cuts):
    """Feed sorted record times in micro-batches; advance the watermark and fire timeouts like Spark."""
    fn = detector(int(w * S), int(s * S), int(ttl * S))
    state, out = FakeState(), []
    batches = [times[a:b] for a, b in zip([0] + cuts, cuts + [len(times)]) if b > a]
    max_event = None
    for batch in batches:
        out += _run(fn, state, [_records(batch)])
        max_event = max(batch) if max_event is None else max(max_event, max(batch))
        _advance(state, max_event)
        while state.exists and state.timeout_ms is not None and state.timeout_ms < state.watermark_ms:
            out += _run(fn, state, [])
    _advance(state, 10_000)
    while state.exists:
        out += _run(fn, state, [])
    return out


def every_tick_simulation(times, w, s):
    first = (math.floor(min(times) / s) + 1) * s
    last = (math.floor((max(times) + w) / s) + 1) * s
    out, t = [], first
    while t <= last:
        c = sum(1 for x in times if t - w <= x < t)
        if c:
            out.append((t, c))
        t += s
    return out


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=40, allow_nan=False).map(lambda x: round(x, 2)), min_size=1, max_size=15),
       st.sampled_from([(3, 1), (4, 2), (2, 3), (5, 2), (60, 1)]),
       st.lists(st.integers(min_value=1, max_value=14), max_size=4))
def test_every_tick_stream_state_equals_simulation(times, params, cuts):
    w, s = params
    times = sorted(times)
    cuts = sorted({c for c in cuts if c < len(times)})
    fn = detector(int(w * S), int(s * S), int(2 * w * S), every_tick=True)
    state, out = FakeState(), []
    batches = [times[a:b] for a, b in zip([0] + cuts, cuts + [len(times)]) if b > a]
    for batch in batches:
        out += _run(fn, state, [_records(batch)])
        _advance(state, max(batch))
        while state.exists and state.timeout_ms is not None and state.timeout_ms < state.watermark_ms:
            out += _run(fn, state, [])
    _advance(state, 10_000)
    while state.exists:
        out += _run(fn, state, [])
    assert sorted(out) == every_tick_simulation(times, w, s)
