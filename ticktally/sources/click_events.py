"""A click-event load generator: deterministic JSON payloads with one hot key.

Each event is the debug feed's one-line JSON object with 22 string fields,
where only ``openid`` varies: for a draw n in 0..99 it is empty when n is
even and ``opendid-<n>`` (spelled so) when n is odd.  That gives 51 distinct
payloads, and the empty-openid payload carries about half of all rows,
which makes the generator a ready hot-key load.  Draws come from a hash of
the row id, so the rows are the same on every run and every executor.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Field values of a click event, in the feed's order; openid is filled per row.
CLICK_EVENT_VALUES = {
    "pageCount": "1", "ipCityId": "2", "loginKey": "", "openid": None, "ip": "121.221.1.1",
    "ipCountryId": "1", "sessionId": "22", "label": "323", "uuid": "323", "brVersion": "33",
    "loginCount": "32", "ipProvinceId": "2", "platCode": "32", "ipCountyid": "23", "productCode": "23",
    "browser": "232", "fromPage": "2323", "chnCode": "323", "action": "2323", "visitDate": "22",
    "category": "222", "value": "22",
}


def click_payload(draw: Column) -> Column:
    """The JSON payload for a draw in 0..99."""
    openid = F.when(F.pmod(draw, F.lit(2)) == 0, F.lit("")).otherwise(F.concat(F.lit("opendid-"), draw.cast("string")))
    fields = [(openid if v is None else F.lit(v)).alias(k) for k, v in CLICK_EVENT_VALUES.items()]
    return F.to_json(F.struct(*fields))


def click_events(spark: SparkSession, rows: int, start: datetime, interval_ms: int = 25, seed: int = 100,
                 partitions: int | None = None) -> DataFrame:
    """``record_key, payload, ts``: ``rows`` events, one every ``interval_ms`` from ``start``."""
    ids = spark.range(0, rows, 1, partitions)
    draw = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(100))
    start_us = int(start.timestamp() * 1_000_000)
    return ids.select(F.md5(F.concat_ws(":", F.lit(seed), F.col("id").cast("string"))).alias("record_key"),
                      click_payload(draw).alias("payload"),
                      F.timestamp_micros(F.lit(start_us) + F.col("id") * F.lit(interval_ms * 1000)).alias("ts"))


def click_event_stream(spark: SparkSession, rows_per_second: int, seed: int = 100) -> DataFrame:
    """The same events as an unbounded stream from Spark's ``rate`` source."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    draw = F.pmod(F.xxhash64(F.col("value"), F.lit(seed)), F.lit(100))
    return rate.select(F.md5(F.concat_ws(":", F.lit(seed), F.col("value").cast("string"))).alias("record_key"),
                       click_payload(draw).alias("payload"), F.col("timestamp").alias("ts"))
