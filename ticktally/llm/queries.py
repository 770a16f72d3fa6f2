"""The corpus queries: each applies one operator with its production settings to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktally.llm import context_tree, graded_quality, jaccard_join, language_crf, mixing, multi_index, packing, surrogates, target_resampling, token_files, voronoi_search
from ticktally.session import fresh_dir
from ticktally.sources.tables import read_table


def _id_hash(name: str):
    return F.crc32(F.col(name).cast("string").cast("binary"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a context-tree model of nine tenths of the corpus."""
    return context_tree.score_texts(read_table(spark, data_dir, "documents"), _id_hash("doc_id") % 10 != 0, F.col("lang"))


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near copies: Jaccard similarity 0.8 or more over 5-word shingles."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Every document's tokens placed in sequences of at most 2,048.

    ``rank_file`` is a byte-level BPE's rank file; by default the one in ``TOKENIZER_DIR``.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(read_table(spark, data_dir, "documents"), rank_file)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the training mix takes each document: sources weigh 3, 1, 2 in turn and share 150% of all words."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from the labelled three quarters of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(_id_hash("doc_id") % 4 == 2, F.lit(False))
    field = language_crf.fit(docs, ~held_out)
    return language_crf.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), field).drop("text")


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its number of near duplicates (cosine 0.9 or more) and its class."""
    return multi_index.near_vectors(read_table(spark, data_dir, "embeddings"))


def vector_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches by integer inner product for every hundredth vector."""
    return voronoi_search.top_matches(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates depend on: ``spark.ticktally.surrogates.key``, to be set for real data."""
    return spark.conf.get("spark.ticktally.surrogates.key", "ticktally")


def private_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` with surrogates for all personal data, after a check that no two entities share one."""
    docs, key = read_table(spark, data_dir, "documents"), surrogate_key(spark)
    shared = surrogates.surrogate_collisions(surrogates.entities(docs, key)).head(5)
    if shared:
        raise ValueError(f"surrogates that are not distinct: {shared}")
    return surrogates.replace_entities(docs, key).withColumn("n_chars", F.length("text").cast("long"))


def text_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade (0 toxic, 1 poor, 2 good) and its probability of not being toxic."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, 1 + F.col("quality"))
    # The sample is drawn from the ratings, so only its texts are joined; its size is a parameter, so it can be broadcast.
    rated = labels.select("doc_id", grade.alias("grade")).where("grade is not null").orderBy(F.xxhash64("doc_id"), "grade").limit(graded_quality.SAMPLE_TEXTS)
    model = graded_quality.fit(docs.join(F.broadcast(rated), "doc_id"))
    return graded_quality.grade_texts(docs.select("doc_id", "text"), model).drop("text")


def texts_towards_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's importance for texts like those of ``benchmark``, and the rank of the tenth that is drawn."""
    return target_resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def token_offsets(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each document's tokens stand in the corpus's token files, read back from them.

    ``tokenizer_file`` is a tokenizer's JSON file; by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    folder = fresh_dir(spark, "token-files")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_file)
    return token_files.read_token_files(spark, folder, files).drop("ids")
