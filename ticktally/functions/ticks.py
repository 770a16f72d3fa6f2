"""Tick arithmetic on integer microseconds.

A tick is the end of a window.  Ticks are multiples of the slide S counted
from the Unix epoch, so all bucketing is done on ``unix_micros`` with ``pmod``:
it floors toward minus infinity, which keeps instants before 1970 in the
right bucket (``div`` would truncate toward zero).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
DAY_MICROS = 86_400 * MICROS_PER_SECOND


def seconds(s: float | int) -> int:
    """A whole number of seconds as microseconds."""
    return int(round(s * MICROS_PER_SECOND))


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c.cast("timestamp"))


def as_column(v: int | Column) -> Column:
    """A whole number of microseconds as a column (per-row settings stay columns)."""
    return v if isinstance(v, Column) else F.lit(int(v))


def floor_to(us: Column, step_us: int | Column) -> Column:
    """Largest multiple of ``step_us`` not above ``us``."""
    return us - F.pmod(us, as_column(step_us))


def bucket_end(us: Column, step_us: int | Column) -> Column:
    """End of the half-open bucket ``[end - step, end)`` holding ``us``."""
    return floor_to(us, step_us) + as_column(step_us)


def enter_tick(ts_us: Column, slide_us: int | Column) -> Column:
    """First tick whose window ``[T - W, T)`` holds the instant."""
    return bucket_end(ts_us, slide_us)


def leave_tick(ts_us: Column, window_us: int | Column, slide_us: int | Column) -> Column:
    """First tick whose window no longer holds the instant."""
    return bucket_end(ts_us + as_column(window_us), slide_us)


def to_timestamp(us: Column) -> Column:
    return F.timestamp_micros(us)


def ttl_steps_us(ttl_us: int, slide_us: int) -> int:
    """The idle timeout rounded down to whole slides, as the expiry offset."""
    return (ttl_us // slide_us) * slide_us
