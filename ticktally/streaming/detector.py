"""The sliding-count change detector as keyed streaming state.

Spark rejects a Python state function after a streaming aggregate, so the
window count and the change detection share one state function per key.
Per key it keeps the pending count deltas (``+1`` at a record's enter tick,
``-1`` at its leave tick), the count as of the last processed tick, the last
emitted count and the tick at which the count fell to zero.

Time is event time.  A tick T is final once the watermark reaches T: every
record with ``ts < T`` has arrived or is dropped as late.  On each call the
function folds in new rows, walks the final ticks in order, emits changes
with the same rules as the batch job (:mod:`ticktally.operators.changes`),
and sets an event-time timeout at the next due tick, so counts fall and
expiry zeros are written while a key receives nothing.

Spark's watermark starts at the epoch and drops rows at or behind it, so
event time is shifted by ``CLOCK_OFFSET_US``: records stamped before 1970
(producers that send no time) stay on time.

Besides records (``kind = 0``) the function accepts seed rows that hand
over state computed elsewhere, such as a batch backfill: ``kind = 1`` is a
pending delta ``(tick = a, d = b)`` and ``kind = 2`` sets
``(cnt = a, last emitted = b, zero tick = c)``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Shift between record time and the event-time column the watermark runs on.
CLOCK_OFFSET_US = 100 * 365 * 86_400 * 1_000_000
NONE = -(1 << 62)

INPUT_COLUMNS = ["key", "t", "kind", "a", "b", "c", "event_time"]
OUTPUT_SCHEMA = "key string, tick long, cnt long"
STATE_SCHEMA = T.StructType([
    T.StructField("ticks", T.ArrayType(T.LongType())),
    T.StructField("ds", T.ArrayType(T.LongType())),
    T.StructField("cnt", T.LongType()),
    T.StructField("last", T.LongType()),
    T.StructField("zero_at", T.LongType()),
    T.StructField("pos", T.LongType()),
])


def event_time(ts_us: Column) -> Column:
    """The shifted event-time column for ``withWatermark``."""
    return F.timestamp_micros(ts_us + F.lit(CLOCK_OFFSET_US))


def detector(window_us: int, slide_us: int, ttl_us: int, clock: str = "event", every_tick: bool = False):
    """The state function for ``applyInPandasWithState`` (output mode ``append``).

    By default it emits the change log.  With ``every_tick`` it emits the
    sliding count at every final tick where it is positive instead: the
    count is carried from one change point to the next and the ticks
    between are listed with numpy, so no record is copied W / S times.

    ``clock="event"`` finalises ticks by the watermark and needs
    ``EventTimeTimeout``.  ``clock="arrival"`` takes record times as their
    arrival (the micro-batch time) and finalises ticks by the processing
    clock with ``ProcessingTimeTimeout``, so counts fall and zeros are
    written while nothing arrives, as a wall-clock job does.
    """
    if clock not in ("event", "arrival"):
        raise ValueError("clock must be 'event' or 'arrival'")
    ttl_steps = (ttl_us // slide_us) * slide_us

    def floor_to(x: np.ndarray, step: int) -> np.ndarray:
        return x - np.mod(x, step)

    def fn(key, pdfs, state):
        (k,) = key
        if state.exists:
            ticks, ds, cnt, last, zero_at, pos = state.get
            ticks, ds = list(ticks), list(ds)
        else:
            ticks, ds, cnt, last, zero_at, pos = [], [], 0, NONE, NONE, NONE
        if clock == "event":
            wm = state.getCurrentWatermarkMs() * 1000 - CLOCK_OFFSET_US
        else:
            wm = state.getCurrentProcessingTimeMs() * 1000
        new_t, new_d = [np.asarray(ticks, dtype=np.int64)], [np.asarray(ds, dtype=np.int64)]
        for pdf in pdfs:
            rec = pdf[pdf["kind"] == 0]["t"].to_numpy(dtype=np.int64)
            if clock == "event":
                # A record behind the watermark is late: every tick it would
                # change may already be emitted, so it is ignored, as Spark's
                # own stateful operators treat rows behind the watermark.
                rec = rec[rec >= wm]
            if len(rec):
                new_t += [floor_to(rec, slide_us) + slide_us, floor_to(rec + window_us, slide_us) + slide_us]
                new_d += [np.ones(len(rec), np.int64), -np.ones(len(rec), np.int64)]
            seeds = pdf[pdf["kind"] == 1]
            if len(seeds):
                new_t.append(seeds["a"].to_numpy(dtype=np.int64))
                new_d.append(seeds["b"].to_numpy(dtype=np.int64))
            for _, s in pdf[pdf["kind"] == 2].iterrows():
                cnt, last, zero_at = int(s["a"]), int(s["b"]), int(s["c"])
        all_t, all_d = np.concatenate(new_t), np.concatenate(new_d)
        uniq, inv = np.unique(all_t, return_inverse=True)
        net = np.bincount(inv, weights=all_d, minlength=len(uniq)).astype(np.int64) if len(uniq) else np.zeros(0, np.int64)

        out_t, out_c = [], []
        due = uniq <= wm
        if every_tick:
            runs_t, runs_c = [], []
            for tick, d in zip(uniq[due].tolist(), net[due].tolist()):
                if d == 0:
                    continue
                if cnt > 0 and pos != NONE and pos < tick:
                    runs_t.append(np.arange(pos, tick, slide_us, dtype=np.int64))
                    runs_c.append(np.full(len(runs_t[-1]), cnt, dtype=np.int64))
                cnt += d
                pos = tick
            end = wm - np.mod(wm, slide_us)
            if cnt > 0 and pos != NONE and pos <= end:
                runs_t.append(np.arange(pos, end + slide_us, slide_us, dtype=np.int64))
                runs_c.append(np.full(len(runs_t[-1]), cnt, dtype=np.int64))
                pos = end + slide_us
            if runs_t:
                out_t, out_c = np.concatenate(runs_t).tolist(), np.concatenate(runs_c).tolist()
        for tick, d in zip([] if every_tick else uniq[due].tolist(), [] if every_tick else net[due].tolist()):
            if d == 0:
                continue
            if zero_at != NONE and tick > zero_at + ttl_steps:
                out_t.append(zero_at + ttl_steps)
                out_c.append(0)
                last, zero_at = 0, NONE
            cnt += d
            if cnt == 0:
                zero_at = tick
                continue
            zero_at = NONE
            if cnt != last:
                out_t.append(tick)
                out_c.append(cnt)
                last = cnt
        if not every_tick and zero_at != NONE and zero_at + ttl_steps <= wm:
            out_t.append(zero_at + ttl_steps)
            out_c.append(0)
            last, zero_at = 0, NONE

        rest = ~due & (net != 0)
        left_t, left_d = uniq[rest], net[rest]
        if len(left_t) == 0 and cnt == 0 and zero_at == NONE:
            state.remove()
        else:
            state.update((left_t.tolist(), left_d.tolist(), int(cnt), int(last), int(zero_at), int(pos)))
            nxt = [int(left_t.min())] if len(left_t) else []
            if zero_at != NONE:
                nxt.append(zero_at + ttl_steps)
            if nxt and clock == "event":
                state.setTimeoutTimestamp((min(nxt) + CLOCK_OFFSET_US) // 1000 - 1)
            elif nxt:
                state.setTimeoutDuration(max(1, -(-(min(nxt) - wm) // 1000)))
        if out_t:
            yield pd.DataFrame({"key": [k] * len(out_t), "tick": out_t, "cnt": out_c})

    return fn


UPDATE_INPUT_SCHEMA = "id string, t long, n long, event_time timestamp"
UPDATE_OUTPUT_SCHEMA = "id string, tick long, cnt long"
UPDATE_STATE_SCHEMA = T.StructType([
    T.StructField("ticks", T.ArrayType(T.LongType())),
    T.StructField("ns", T.ArrayType(T.LongType())),
    T.StructField("last_t", T.LongType()),
    T.StructField("held", T.LongType()),
])


def update_detector(ttl_us: int):
    """State function for count sequences per id (``id, t, n``), with an idle timeout.

    Inputs are processed in tick order once the watermark reaches them; a
    zero clears the id, an equal count is silent, and an id holding a count
    with no input for more than the TTL emits ``(last_input + TTL, 0)``.
    Repeated inputs at one tick count once; inputs behind the watermark are late and ignored.
    """

    def fn(key, pdfs, state):
        (k,) = key
        if state.exists:
            ticks, ns, last_t, held = state.get
        else:
            ticks, ns, last_t, held = [], [], NONE, NONE
        wm = state.getCurrentWatermarkMs() * 1000 - CLOCK_OFFSET_US
        all_t, all_n = [np.asarray(ticks, np.int64)], [np.asarray(ns, np.int64)]
        for pdf in pdfs:
            on_time = pdf["t"].to_numpy(dtype=np.int64) >= wm
            all_t.append(pdf["t"].to_numpy(dtype=np.int64)[on_time])
            all_n.append(pdf["n"].to_numpy(dtype=np.int64)[on_time])
        t_arr, n_arr = np.concatenate(all_t), np.concatenate(all_n)
        uniq, first = np.unique(t_arr, return_index=True)
        vals = n_arr[first]
        out_t, out_c = [], []
        due = uniq <= wm
        for t, n in zip(uniq[due].tolist(), vals[due].tolist()):
            if held != NONE and t > last_t + ttl_us:
                out_t.append(last_t + ttl_us)
                out_c.append(0)
                held = NONE
            if n == 0:
                held = NONE
            elif held != n:
                out_t.append(t)
                out_c.append(n)
                held = n
            last_t = t
        if held != NONE and last_t + ttl_us <= wm:
            out_t.append(last_t + ttl_us)
            out_c.append(0)
            held = NONE
        left_t, left_n = uniq[~due], vals[~due]
        if len(left_t) == 0 and held == NONE:
            state.remove()
        else:
            state.update((left_t.tolist(), left_n.tolist(), int(last_t), int(held)))
            nxt = [int(left_t.min())] if len(left_t) else []
            if held != NONE:
                nxt.append(last_t + ttl_us)
            state.setTimeoutTimestamp((min(nxt) + CLOCK_OFFSET_US) // 1000 - 1)
        if out_t:
            yield pd.DataFrame({"id": [k] * len(out_t), "tick": out_t, "cnt": out_c})

    return fn
