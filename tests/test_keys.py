"""Key fingerprints: exact round trip, and a loud failure if two payloads ever collide."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from ticktally.operators import keys


def test_round_trip_restores_every_payload(spark):
    # Odd keys on purpose: blanks, CRLF, NFC and NFD forms, a long string.
    cafe = "caf\u00e9"
    values = ["a", " ", "a\r\n", cafe, unicodedata.normalize("NFD", cafe), "x" * 30000, "\u3000"]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "key string, n long")
    coded, dictionary = keys.encode_keys(df)
    assert coded.schema["key"].dataType.simpleString() == "struct<a:bigint,b:bigint>"
    back = keys.decode_keys(coded, dictionary)
    assert sorted(map(tuple, back.collect())) == sorted((v, i) for i, v in enumerate(values))
    assert coded.select("key").distinct().count() == len(values)


def test_colliding_fingerprints_fail_the_job(spark, monkeypatch):
    monkeypatch.setattr(keys, "fingerprint", lambda col: F.struct(F.lit(1).alias("a"), F.lit(2).alias("b")))
    df = spark.createDataFrame([("p",), ("q",)], "key string")
    coded, dictionary = keys.encode_keys(df)
    with pytest.raises(Exception, match="share a key fingerprint"):
        keys.decode_keys(coded, dictionary).collect()
