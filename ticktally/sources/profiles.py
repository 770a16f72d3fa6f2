"""Job profiles: raw property settings resolved into effective job parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values used when a profile leaves a setting out.
DEFAULT_BATCH_S = 1
DEFAULT_WINDOW_S = 60
DEFAULT_SLIDE_S = 1
DEFAULT_PARTITIONS = 1
DEFAULT_COUNT_FIELD = "cnt"
DEFAULT_DATE_FIELD = "updated_at"


def resolve_profiles(profiles: DataFrame) -> DataFrame:
    """Effective settings per profile, with flags for odd window settings."""
    window = F.coalesce("window_s", F.lit(DEFAULT_WINDOW_S)).cast("int")
    slide = F.coalesce("slide_s", F.lit(DEFAULT_SLIDE_S)).cast("int")
    return profiles.select(
        "profile",
        F.coalesce("batch_s", F.lit(DEFAULT_BATCH_S)).cast("int").alias("batch_s"),
        window.alias("window_s"), slide.alias("slide_s"),
        F.coalesce("partitions", F.lit(DEFAULT_PARTITIONS)).cast("int").alias("partitions"),
        (window * 2).cast("int").alias("ttl_s"),
        F.coalesce("count_field", F.lit(DEFAULT_COUNT_FIELD)).alias("count_field"),
        F.coalesce("date_field", F.lit(DEFAULT_DATE_FIELD)).alias("date_field"),
        F.when(F.col("debug"), "feed").otherwise("kafka").alias("source"),
        (F.col("result_index").isNull() | (F.col("result_index") == "")).alias("index_missing"),
        (F.pmod(window, slide) == 0).alias("slide_divides_window"),
        (slide > window).alias("slide_gt_window"),
        F.ceil(window / slide).cast("int").alias("windows_per_record"),
        "topics",
    )


def profile_topics(profiles: DataFrame) -> DataFrame:
    """``profile, topic, position``: trimmed, non-empty topics in order of first appearance."""
    names = F.array_distinct(F.filter(F.transform(F.split("topics", ","), lambda t: F.regexp_replace(t, r"(?U)^\s+|\s+$", "")), lambda t: t != ""))
    return (profiles.select("profile", F.posexplode(names).alias("pos", "topic"))
            .select("profile", "topic", (F.col("pos") + 1).cast("int").alias("position")))
