"""Idle-timeout detection over update sequences equals a literal simulation, batch and stream."""

from datetime import datetime, timezone

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from ticktally.streaming.detector import CLOCK_OFFSET_US, update_detector
from tests.test_state_functions import FakeState

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)
S = 1_000_000
BASE_US = int(BASE.timestamp()) * S


def simulate(seq, ttl):
    """Inputs (tick, n) in tick order: a zero clears, an equal count is silent, idle state expires once."""
    out, held, last = [], None, None
    for t, n in seq:
        if held is not None and t > last + ttl:
            out.append((last + ttl, 0))
            held = None
        if n == 0:
            held = None
        elif held != n:
            out.append((t, n))
            held = n
        last = t
    if held is not None:
        out.append((last + ttl, 0))
    return out


sequences = st.dictionaries(st.integers(0, 60), st.integers(0, 3), min_size=1, max_size=12).map(
    lambda d: sorted(d.items()))


@settings(max_examples=200, deadline=None)
@given(sequences, st.sampled_from([5, 10, 20]), st.lists(st.integers(1, 11), max_size=3))
def test_update_detector_equals_simulation_for_any_time_ordered_split(seq, ttl, cuts):
    fn = update_detector(ttl * S)
    state, out = FakeState(), []
    cuts = sorted({c for c in cuts if c < len(seq)})
    batches = [seq[a:b] for a, b in zip([0] + cuts, cuts + [len(seq)]) if b > a]

    def call(rows):
        pdf = pd.DataFrame({"id": "x", "t": [BASE_US + t * S for t, _ in rows], "n": [n for _, n in rows]})
        for part in fn(("x",), iter([pdf] if rows else []), state):
            out.extend(((t - BASE_US) // S, c) for t, c in zip(part["tick"], part["cnt"]))

    for batch in batches:
        call(batch)
        state.watermark_ms = (BASE_US + batch[-1][0] * S + CLOCK_OFFSET_US) // 1000
        while state.exists and state.timeout_ms is not None and state.timeout_ms < state.watermark_ms:
            call([])
    state.watermark_ms = (BASE_US + 10_000 * S + CLOCK_OFFSET_US) // 1000
    while state.exists:
        call([])
    assert out == simulate(seq, ttl)
