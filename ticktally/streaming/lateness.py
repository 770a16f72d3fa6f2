"""Windowed counts of the records that are on time in their topic partition, however a stream is split.

A partition's clock at a record is the second greatest time among the offsets shortly before it, so
one record stamped far ahead cannot move it.  Records further behind the clock than the allowed
lateness are late and left out; all others are counted, each once.

Every micro-batch stores its records and appends by how much they change the counts: its own records
count, and they can move the clock of records that follow them.  The sum of the log therefore equals
one count over all records in offset order.  All folders are named by batch id and overwritten by a
replayed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticktally.functions.payloads import present
from ticktally.functions.ticks import micros, seconds
from ticktally.sources.kafka import RECORD_ID
from ticktally.streaming.detector import event_time
from ticktally.streaming.jobs import sliding_count_stream

#: Offsets before a record that set its partition's clock.
CLOCK_OFFSETS = 64
#: Offsets are judged in slices of two to this power, so a busy partition is shared by many tasks.
SLICE_BITS = 14
SLICE = ["topic", "partition", "slice"]


def _sliced(records: DataFrame) -> DataFrame:
    """Each record in its own slice of offsets, and also in the next one if it sets a clock there."""
    reach = F.array(F.shiftright("offset", SLICE_BITS), F.shiftright(F.col("offset") + CLOCK_OFFSETS, SLICE_BITS))
    return records.withColumn("slice", F.explode(F.array_distinct(reach)))


def _on_time(sliced: DataFrame, lateness_s: float) -> DataFrame:
    """The records of each slice that are not late; rows must be unique per record and slice."""
    before = Window.partitionBy(*SLICE).orderBy("offset").rangeBetween(-CLOCK_OFFSETS, -1)
    clock = F.get(F.sort_array(F.collect_list(micros("ts")).over(before), asc=False), F.lit(1))
    judged = sliced.withColumn("late", F.coalesce(micros("ts") < clock - F.lit(seconds(lateness_s)), F.lit(False)))
    return judged.where(~F.col("late") & (F.col("slice") == F.shiftright("offset", SLICE_BITS)))


def count_batch(batch: DataFrame, batch_id: int, root: str, window_s: float, lateness_s: float) -> None:
    """Store ``batch(topic, partition, offset, key, ts)`` and append the changes that it makes to the counts."""
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(f"{root}/records/batch={batch_id}")
    stored = spark.read.schema(batch.schema).option("basePath", f"{root}/records").parquet(f"{root}/records")
    touched = _sliced(spark.read.schema(batch.schema).parquet(f"{root}/records/batch={batch_id}")).select(*SLICE).distinct()

    def counts(records: DataFrame) -> DataFrame:
        rows = _sliced(records.select(*batch.columns)).join(touched, SLICE, "left_semi").dropDuplicates([*RECORD_ID, "slice"])
        kept = _on_time(rows, lateness_s).where(present("key")).withColumn("event_time", event_time(micros("ts")))
        return sliding_count_stream(kept, window_s, window_s, lateness_s)

    changes = counts(stored)
    if batch_id > 0:
        changes = changes.unionByName(counts(stored.where(F.col("batch") < batch_id)).withColumn("cnt", -F.col("cnt")))
    changes.groupBy("key", "tick").agg(F.sum("cnt").alias("cnt")).where("cnt != 0").write.mode("overwrite").parquet(f"{root}/log/batch={batch_id}")


def start_on_time_counts(records: DataFrame, root: str, window_s: float, lateness_s: float, checkpoint: str) -> StreamingQuery:
    """Start counting a stream of records at ``root``; it stops when all available input is read."""
    return (records.writeStream.foreachBatch(lambda batch, i: count_batch(batch, i, root, window_s, lateness_s))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def on_time_counts(spark: SparkSession, root: str) -> DataFrame:
    """``key``, ``tick`` (the window's end), ``cnt``: the counts so far."""
    log = spark.read.schema("key string, tick timestamp, cnt long").parquet(f"{root}/log")
    return log.groupBy("key", "tick").agg(F.sum("cnt").alias("cnt")).where("cnt > 0")
