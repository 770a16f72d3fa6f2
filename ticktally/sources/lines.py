"""The text-line feed, shaped like Kafka records.

A debug feed delivers newline-delimited lines with no key and no time.  A
line becomes a record with a fresh random 32-hex record key, the exact line
as payload and its arrival time as ``ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def random_record_key() -> Column:
    """32 lower-case hexadecimal digits from a random UUID, different on every row."""
    return F.replace(F.expr("uuid()"), F.lit("-"), F.lit(""))


def assign_record_key(lines: DataFrame) -> DataFrame:
    """Add ``record_key`` to each keyless line."""
    return lines.withColumn("record_key", random_record_key())


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read text files as ``value`` lines (CRLF endings are stripped by the reader)."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(path)


def line_records(lines: DataFrame, value: str = "value", arrival: str = "arrival_ts",
                 line_id: str | None = "line_id") -> DataFrame:
    """Lines as records: ``line_id, record_key, payload, ts``; nothing is dropped or trimmed."""
    cols = [F.col(line_id)] if line_id else []
    return lines.select(*cols, random_record_key().alias("record_key"),
                        F.col(value).alias("payload"), F.col(arrival).alias("ts"))
