"""Run a Python function on each group of rows while the groups stream through a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def _whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that end where a group ends, from batches sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1].as_py()
        if held and held[-1].column(key)[-1].as_py() == last and keys[0].as_py() == last:
            held.append(batch)
            continue
        values = keys.to_numpy(zero_copy_only=False)
        cut = int((values != last).nonzero()[0][-1]) + 1 if (values != last).any() else 0
        held.append(batch.slice(0, cut))
        if any(b.num_rows for b in held):
            yield pa.Table.from_batches(held)
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def map_groups(df: DataFrame, key: str, function: Callable[[pa.Table], Iterable[pa.RecordBatch]], schema: str) -> DataFrame:
    """``function`` sees tables that hold only whole groups of the non-null integer ``key``, in order.

    One shuffle and one sort bring the groups together.  Small groups share a call, so a
    million groups don't cost a million conversions; memory holds one batch and one group.
    """
    def run(batches):
        for table in _whole_groups(batches, key):
            yield from function(table)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)
