"""Connected components: within one task (numpy) and over a whole table of links (Spark)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktally.session import work_root


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` items its component's smallest position, given links between positions."""
    label = np.arange(n)
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        while (label != label[label]).any():
            label = label[label]
        if (label == before).all():
            break
    return label


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component``: every linked id with the smallest id it can reach.

    Alternates the large-star and small-star steps, which hang every node under a smaller
    neighbour until each component is a star.  Both steps are minimum aggregates joined back, so
    a node with very many links is combined before the shuffle and split by the skew join.
    Every round is checkpointed.  Null ids and self-links are ignored.
    """
    work_root(links.sparkSession)
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct().checkpoint())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(lowest.select("u", F.col("m").alias("v"))).distinct().checkpoint())
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = now
