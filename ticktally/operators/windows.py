"""Window counts per key: micro-batch buckets, sliding, tumbling and incremental counts.

Definitions shared by every operator here: W is the window, S the slide,
both in whole microseconds.  Ticks are multiples of S since the epoch and
``cnt(k, T)`` counts records of key ``k`` with ``T - W <= ts < T``.  A record
therefore enters at ``(floor(ts / S) + 1) * S`` and leaves at
``(floor((ts + W) / S) + 1) * S``.

Two plans compute sliding counts:

* the *expand plan* lists the (at most ``ceil(W / S)``) ticks of each
  distinct ``(key, enter, leave)`` and sums.  One shuffle, best when W / S
  is small;
* the *delta plan* turns each record into a +1 row at its enter tick and a -1
  row at its leave tick, sums them per ``(key, tick)`` and runs a sum per key
  (:mod:`ticktally.operators.scan`).  Its shuffles carry two rows per
  record whatever W / S is, and its output is already the change log, so
  it is the plan for long windows with short slides (7,200 s / 1 s).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktally.functions.ticks import DAY_MICROS, bucket_end, enter_tick, leave_tick, micros, seconds, to_timestamp
from ticktally.operators.keys import decode_keys, encode_keys
from ticktally.operators.scan import keyed_scan

# Ratio W / S above which the delta plan replaces the expand plan.
EXPAND_LIMIT = 12


def slice_width(step_us: int, *spans_us: int) -> int:
    """Slice width for keyed scans: at least a day and 16 spans, in whole slides."""
    width = max([DAY_MICROS] + [16 * s for s in spans_us])
    return -(-width // step_us) * step_us


def batch_ticks(df: DataFrame, batch_s: float, ts: str = "ts", out: str = "batch_tick") -> DataFrame:
    """Tag each row with the end of its tumbling B-second bucket ``[end - B, end)``."""
    return df.withColumn(out, to_timestamp(bucket_end(micros(ts), seconds(batch_s))))


def setting_us(v: float | str) -> int | Column:
    """A setting in seconds as microseconds; a string names a column that already holds microseconds.

    Column settings let one plan count several configurations at once (one
    per profile), grouped by the columns passed as ``group``.
    """
    return F.col(v) if isinstance(v, str) else seconds(v)


def delta_points(records: DataFrame, window_s: float | str, slide_s: float | str,
                 key: str = "key", ts: str = "ts", keep_zero: bool = False,
                 group: tuple[str, ...] = ()) -> DataFrame:
    """``*group, key, tick (us), d, inflow``: net count change and entries at each tick.

    Rows whose entries and exits cancel (``d = 0``) are dropped unless
    ``keep_zero``.  The sum is a partial-then-final hash aggregate, so a hot
    key is combined map-side before the shuffle and spread over its ticks after it.
    """
    w_us, s_us = setting_us(window_s), setting_us(slide_s)
    t = micros(ts)
    pts = (records.select(*group, F.col(key).alias("key"), t.alias("_t"),
                          F.inline(F.array(
                              F.struct(enter_tick(t, s_us).alias("tick"), F.lit(1).alias("d"), F.lit(1).alias("i")),
                              F.struct(leave_tick(t, w_us, s_us).alias("tick"), F.lit(-1).alias("d"), F.lit(0).alias("i")),
                          )))
           .groupBy(*group, "key", "tick")
           .agg(F.sum("d").cast("long").alias("d"), F.sum("i").cast("long").alias("inflow")))
    return pts if keep_zero else pts.where(F.col("d") != 0)


def change_points(records: DataFrame, window_s: float | str, slide_s: float | str, key: str = "key", ts: str = "ts",
                  neighbours: bool = False, reach_s: float = 0.0, group: tuple[str, ...] = (),
                  slice_us: int | None = None) -> DataFrame:
    """Every tick at which a key's count moves: ``*group, key, tick (us), d, cnt``.

    With ``neighbours`` the previous and next change of the key are added as
    ``prev`` and ``next`` structs of ``tick, d``.  ``slice_us`` must be given
    when the window or slide is a column.
    """
    pts = delta_points(records, window_s, slide_s, key, ts, group=group)
    width = slice_us or slice_width(seconds(slide_s), seconds(window_s), seconds(reach_s))
    scanned = keyed_scan(pts, [*group, "key"], "tick", width, running_sum="d",
                         carry=["tick", "d"] if neighbours else ())
    return scanned.withColumnRenamed("running", "cnt").drop("inflow")


def incremental_count(records: DataFrame, window_s: float, slide_s: float,
                      key: str = "key", ts: str = "ts") -> DataFrame:
    """``key, tick, cnt`` at every tick where the count differs from the previous tick's.

    Zeros are included at the tick the count falls to 0; an entry and an exit
    at the same tick cancel and give no row.
    """
    cp = change_points(records, window_s, slide_s, key, ts)
    return cp.select("key", to_timestamp(F.col("tick")).alias("tick"), "cnt")


def _expanded_counts(records: DataFrame, window_s: float, slide_s: float, key: str, ts: str) -> DataFrame:
    w_us, s_us = seconds(window_s), seconds(slide_s)
    t = micros(ts)
    spans = (records.select(F.col(key).alias("key"), enter_tick(t, s_us).alias("e"),
                            leave_tick(t, w_us, s_us).alias("l"))
             .where(F.col("l") > F.col("e"))
             .groupBy("key", "e", "l").agg(F.count(F.lit(1)).alias("n")))
    ticks = spans.select("key", "n", F.explode(F.sequence("e", F.col("l") - F.lit(s_us), F.lit(s_us))).alias("tick"))
    return ticks.groupBy("key", "tick").agg(F.sum("n").cast("long").alias("cnt"))


def _delta_counts(records: DataFrame, window_s: float, slide_s: float, key: str, ts: str,
                  compact_keys: bool = False) -> DataFrame:
    s_us = seconds(slide_s)
    if compact_keys:
        coded, dictionary = encode_keys(records.select(F.col(key).alias("key"), F.col(ts).alias("ts")), "key")
        cp = change_points(coded, window_s, slide_s, "key", "ts", neighbours=True, reach_s=window_s + slide_s)
        live = decode_keys(cp.where(F.col("cnt") > 0).select("key", "cnt", "tick", "next"), dictionary, "key")
    else:
        cp = change_points(records, window_s, slide_s, key, ts, neighbours=True, reach_s=window_s + slide_s)
        live = cp.where(F.col("cnt") > 0)
    return live.select("key", "cnt", F.explode(F.sequence("tick", F.col("next.tick") - F.lit(s_us), F.lit(s_us))).alias("tick"))


def sliding_count(records: DataFrame, window_s: float, slide_s: float, key: str = "key", ts: str = "ts",
                  plan: str = "auto", compact_keys: bool = False) -> DataFrame:
    """``key, tick, cnt`` for every tick at which a key's count is positive.

    Windows that are not yet full are emitted too; with ``slide_s == window_s``
    these are tumbling counts.  ``plan`` is ``"expand"``, ``"delta"`` or
    ``"auto"`` (expand up to ``EXPAND_LIMIT`` ticks per record).  With
    ``compact_keys`` both plans run on key fingerprints; the delta plan
    restores the payloads before the ticks are listed, the expand plan at the end.
    """
    if plan == "auto":
        plan = "expand" if -(-seconds(window_s) // seconds(slide_s)) <= EXPAND_LIMIT else "delta"
    if plan == "expand" and compact_keys:
        coded, dictionary = encode_keys(records.select(F.col(key).alias("key"), F.col(ts).alias("ts")), "key")
        out = decode_keys(_expanded_counts(coded, window_s, slide_s, "key", "ts"), dictionary, "key")
    elif plan == "expand":
        out = _expanded_counts(records, window_s, slide_s, key, ts)
    else:
        out = _delta_counts(records, window_s, slide_s, key, ts, compact_keys)
    return out.select("key", to_timestamp(F.col("tick")).alias("tick"), "cnt")


def tumbling_count(records: DataFrame, window_s: float, key: str = "key", ts: str = "ts") -> DataFrame:
    """Counts per key and window end, for windows of ``window_s`` aligned to the epoch."""
    w_us = seconds(window_s)
    return (records.select(F.col(key).alias("key"), bucket_end(micros(ts), w_us).alias("tick"))
            .groupBy("key", "tick").agg(F.count(F.lit(1)).alias("cnt"))
            .select("key", to_timestamp(F.col("tick")).alias("tick"), "cnt"))


def window_at(records: DataFrame, tick, window_s: float, key: str = "key", ts: str = "ts") -> DataFrame:
    """``key, cnt`` for the keys live at one tick: a range filter on ``ts`` (pushed to the scan) and a count."""
    end = F.lit(tick).cast("timestamp")
    start = end - F.expr(f"make_dt_interval(0, 0, 0, {float(window_s)})")
    return (records.where((F.col(ts) >= start) & (F.col(ts) < end))
            .groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("cnt")))
