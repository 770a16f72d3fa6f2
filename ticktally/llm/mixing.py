"""Mixing sources to target token weights with hash-threshold histograms.

Every document has a fixed hash.  Tokens are summed by source and hash bucket; the bucket in which
a source's running sum passes its budget is the only one to be refined, twice more with 4,096 times
finer buckets.  What remains is one threshold per source, and the documents below it are taken
by a filter.  Nothing is sorted, and a larger budget always keeps what a smaller one took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticktally.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"
LEVELS, LEVEL_BITS = 3, 12


def words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source``, ``source_size``, ``target``: one row per source of ``sizes(source, size)``.

    Sources by code point, null last, take the weights in turn and share ``share`` times all
    tokens.  No target exceeds ``most`` times its source; the excess goes to the others by weight.
    """
    everything = Window.partitionBy()
    place = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", F.array(*(F.lit(float(w)) for w in weights))[place])
              .withColumns({"cap": F.col("source_size") * F.lit(float(most)), "goal": F.sum("source_size").over(everything) * F.lit(float(share))}))
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before, after = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("goal") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (ranked.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))).over(everything))
            .select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target")))


def _same_source(a: DataFrame, b: DataFrame, how: str = "inner") -> DataFrame:
    return a.join(b.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def _hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("long"), F.lit("mix")), 64 - LEVELS * LEVEL_BITS)


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size``: each row's number of words, written as a table so that texts are read once."""
    saved = fresh_dir(docs.sparkSession, "document-sizes")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", words(F.col("text")).alias("size")).write.parquet(saved)
    return docs.sparkSession.read.parquet(saved)


def source_budgets(docs: DataFrame, **settings) -> DataFrame:
    """``size_budgets`` of ``docs(doc_id, text, source, ...)``."""
    return size_budgets(document_sizes(docs), **settings)


def size_budgets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source``, ``source_size``, ``target``, ``rounds``, ``bucket``: one row per source of ``sizes(doc_id, source, size)``.

    A mix takes each document ``rounds`` times, and once more if its hash lies below ``bucket``.
    """
    spark = sizes.sparkSession
    sizes = sizes.select("source", "size", _hash().alias("hash"))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    saved = fresh_dir(spark, "source-budgets")
    (source_targets(sizes, weights, share, most).withColumn("rounds", rounds.cast("int"))
     .withColumns({"left": F.col("target") - F.col("rounds") * F.col("source_size"), "bucket": F.lit(0).cast("long")}).write.parquet(saved))
    budgets = spark.read.parquet(saved)
    for level in range(1, LEVELS + 1):
        shift = (LEVELS - level) * LEVEL_BITS
        bound = budgets.select("source", "left", F.col("bucket").alias("within"))
        sums = (_same_source(sizes.where("size > 0"), bound).where(F.shiftright("hash", shift + LEVEL_BITS) == F.col("within"))
                .groupBy("source", "left", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("tokens")))
        room = F.col("left") - F.col("sum") + F.col("tokens")
        # In the finest bucket, the nearer of its two ends is the threshold.
        passed = F.when(F.col("tokens") / 2 <= room, 1).otherwise(0) if level == LEVELS else F.lit(0)
        crossing = (sums.withColumn("sum", F.sum("tokens").over(Window.partitionBy("source").orderBy("bucket"))).where("sum > left")
                    .groupBy("source").agg(F.min(F.struct("bucket", room.alias("left"), passed.alias("passed"))).alias("at")))
        saved = fresh_dir(spark, "source-thresholds")
        (_same_source(budgets.select("source", "source_size", "target", "rounds", F.col("bucket").alias("within")), crossing, "left")
         .select("source", "source_size", "target", "rounds", F.coalesce("at.left", F.lit(0.0)).alias("left"),
                 F.coalesce(F.col("at.bucket") + F.col("at.passed"), F.shiftleft(F.col("within") + 1, LEVEL_BITS)).alias("bucket"))
         .write.parquet(saved))
        budgets = spark.read.parquet(saved)
    return budgets.drop("left")


def with_copies(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """``docs`` with ``copies``, how often the mix takes each row, and its source's ``source_size`` and ``target``.

    The hash depends on the id alone, so reruns agree and rows that repeat an id go together.  A
    null source is a source of its own.  Columns of these names are replaced.
    """
    copies = F.col("rounds") + F.when(_hash() < F.col("bucket"), 1).otherwise(0)
    return _same_source(docs.drop("copies", "source_size", "target"), budgets).withColumn("copies", copies).drop("rounds", "bucket")


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` for every row of ``docs(doc_id, text, source, ...)``.

    ``size`` counts the words (0 for a null text) and ``taken`` those that the mix takes, repeats
    included.  ``settings`` are those of ``size_budgets``.
    """
    sizes = document_sizes(docs)
    mixed = with_copies(sizes, size_budgets(sizes, **settings))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
