"""A training corpus from raw documents: language, near duplicates, personal data, source mix, packing.

Run it on a folder that holds ``documents.parquet``:

    from corpus_pipeline import run
    from ticktally.llm.packing import sequences
    sequences(run(spark, "/data/folder")).write.parquet("/data/sequences")
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktally.llm import jaccard_join, language_crf, mixing, packing, surrogates
from ticktally.llm.queries import surrogate_key
from ticktally.session import fresh_dir
from ticktally.sources.tables import read_table

#: Texts whose main language has a smaller share of their words are rejected, as are texts without letters.
LANGUAGE_SHARE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a recognisable main language."""
    named = language_crf.identify(docs, language_crf.fit(docs, F.lit(True)))
    return named.where((F.col("lang_pred") != language_crf.UNKNOWN) & (F.col("score") >= LANGUAGE_SHARE)).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; repeated rows stay once, rows without an id all stay."""
    classes = jaccard_join.near_duplicates(docs)
    copies = classes.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti")
    # Rows are repeated only where an id is, so only those texts are compared.
    repeated = kept.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    return once.select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return surrogates.replace_entities(docs, surrogate_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once or twice."""
    taken = mixing.with_copies(docs, mixing.source_budgets(docs)).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, placed in training sequences; ``packing.sequences`` puts each sequence together."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), with_ids=True)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        saved = fresh_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(saved)
        docs = spark.read.parquet(saved)
    return docs
