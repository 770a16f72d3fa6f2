"""The corpus pipeline, stage by stage, over whole tables with odd rows."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from ticktally.llm.packing import sequences
from ticktally.sources.tables import read_table

# Made-up rows: no text, no letters, a text with personal data and a copy of it, and one delivered twice.
MADE = "Please write to jane.roe@example.com about the old harbour wall before the end of the month, as the builders need an answer."
ODD = [(900001, None), (900002, "12 34 !!"), (900003, MADE), (900004, MADE + " Thanks"), (900005, MADE[::-1]), (900005, MADE[::-1])]


@pytest.fixture(scope="module")
def stages(spark, sf0001, tmp_path_factory):
    docs = read_table(spark, sf0001, "documents")
    odd = spark.createDataFrame([(i, t, "en", None) for i, t in ODD], "doc_id long, text string, lang string, source string")
    found = {"documents": docs.unionByName(odd.withColumn("n_chars", F.length("text").cast("long")), allowMissingColumns=True)}
    held = found["documents"]
    for name, stage in pipeline.STAGES:
        saved = str(tmp_path_factory.mktemp("stage") / "rows")
        stage(spark, held, sf0001).write.parquet(saved)
        found[name] = held = spark.read.parquet(saved)
    return found


def ids(df):
    return [r.doc_id for r in df.select("doc_id").collect()]


def test_all_but_the_last_stage_keep_the_columns(stages):
    for name in list(stages)[1:-1]:
        assert stages[name].columns == stages["documents"].columns


def test_texts_without_a_language_go(stages):
    before, after = set(ids(stages["documents"])), set(ids(stages["language"]))
    assert {900001, 900002} <= before - after and 900003 in after
    assert len(after) >= 0.95 * len(before)


def test_one_of_each_group_of_near_duplicates_stays(stages):
    after = ids(stages["near duplicates"])
    assert len(after) == len(set(after)) and 900003 in after and 900004 not in after
    texts = [tuple(t.lower().split()) for (t,) in stages["near duplicates"].select("text").collect()]
    assert len(texts) == len(set(texts))


def test_personal_data_is_replaced(stages):
    before, after = stages["near duplicates"], stages["personal data"]
    assert sorted(ids(before)) == sorted(ids(after))
    address = re.compile(r"[\w.]+@[\w.]+\.\w+")
    old = {a for (t,) in before.select("text").collect() for a in address.findall(t)}
    new = {a for (t,) in after.select("text").collect() for a in address.findall(t)}
    assert "jane.roe@example.com" in old and new and not old & new


def test_the_mix_takes_documents_whole(stages):
    before = {r.doc_id: r.text for r in stages["personal data"].collect()}
    after = stages["source mix"].collect()
    assert all(before[r.doc_id] == r.text for r in after)
    assert max(r["count"] for r in stages["source mix"].groupBy("doc_id").count().collect()) <= 2


def test_sequences_hold_every_token(stages):
    mixed, packed = stages["source mix"], stages["packing"]
    copies = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert {r.doc_id: r.copies for r in packed.groupBy("doc_id").agg(F.max("copy").alias("copies")).collect()} == copies
    sizes = [len(r.ids) for r in sequences(packed).collect()]
    assert max(sizes) <= 2048 and sum(sizes) == packed.agg(F.sum("length")).first()[0]


def test_an_empty_table_passes_through(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").limit(0)
    for name, stage in pipeline.STAGES[1:]:
        assert stage(spark, docs, sf0001).count() == 0, name
