"""Payloads, topic lists, bulk responses and repeats that are easy to get wrong; all inputs are made up."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ticktally.functions.payloads import json_object
from ticktally.operators.sinks import BulkWriteError, send_partition
from ticktally.operators.sketches import heavy_hitters
from ticktally.sources.kafka import kafka_source
from ticktally.sources.profiles import profile_topics


def test_exactly_one_json_object(spark):
    texts = {'{"a":1}': True, ' {"a":{}}\n': True, '{"a":1}{"b":2}': False, '{"a":1} junk }': False, '{"a":1},{"b":2}': False,
             '{"a":1}],[{"b":2}': False, '{"a":1},"w":{"b":2}': False, "[{}]": False, "{}": True, '{"a":': False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in df.select("t", json_object("t").isNotNull().alias("ok")).collect()} == texts


def test_topics_lose_all_white_space(spark):
    df = spark.createDataFrame([("p", " a\t,\tb c　,, a ,\n")], "profile string, topics string")
    assert [r.topic for r in profile_topics(df).orderBy("position").collect()] == ["a", "b c"]


def test_streamed_records_appear_once(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/kafka_records.parquet")
    source, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    for _ in range(2):
        table.write.mode("append").parquet(source)
    stream = kafka_source(spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(source), None)
    stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", tempfile.mkdtemp()).trigger(availableNow=True).start().awaitTermination()
    assert spark.read.parquet(out).count() == kafka_source(table, None).count()


def test_refused_items_are_not_sent_again():
    calls = []
    with pytest.raises(BulkWriteError):
        send_partition(iter([("a", "b")]), lambda items: calls.append(items) or [400] * len(items))
    assert len(calls) == 1


def test_any_payload_can_be_a_heavy_hitter(spark):
    df = spark.range(10).select(F.lit("\0total").alias("key"))
    assert [(r.key, r.records) for r in heavy_hitters(df, 0.5).collect()] == [("\0total", 10)]
