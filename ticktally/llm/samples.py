"""Bounded samples for models that are trained on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, size: int, salt: str) -> list[Row]:
    """At most ``size`` of ``rows(doc_id, ...)``: those with the smallest hashes of the id, in that order.

    The hashes alone decide first, so no task or driver ever holds more texts than the sample.
    """
    coded = rows.withColumn("_order", F.xxhash64(F.col("doc_id").cast("long"), F.lit(salt)))
    last = coded.select("_order").orderBy("_order").limit(size).agg(F.max("_order")).first()[0]
    if last is None:
        return []
    return sorted(coded.where(F.col("_order") <= last).limit(size).collect(), key=lambda r: (r["_order"], r["text"] or ""))


def hashed_sample_of_each(rows: DataFrame, group: str, size: int, most_bytes: int, salt: str, long_bytes: int = 1 << 16) -> list[Row]:
    """At most ``size`` of ``rows(doc_id, text, ...)``, as many of each group as of any other while it has more.

    Within a group, those with the smallest hashes come first, and texts over ``long_bytes`` last.
    Texts are taken whole and those that would exceed ``most_bytes`` in all are left out, but never a
    group's first, so every group is in the sample (with more groups than ``size``, one row of each).
    Repeated rows count once.  Sizes and hashes alone decide, so only the sample's texts are fetched.
    """
    size_of = F.octet_length("text")
    coded = rows.withColumn("_order", F.xxhash64(F.col("doc_id").cast("long"), F.col(group), size_of, F.lit(salt)))
    # Hashes are uniform, so a share of them holds several times the rows needed, however large a group is.
    groups = coded.groupBy(group).agg(F.approx_count_distinct("_order").alias("_rows")).collect()
    if not groups:
        return []
    shares = rows.sparkSession.createDataFrame([(g[group], (4 * size + 100) / max(g["_rows"], 1)) for g in groups], f"`{group}` string, _share double")
    few = (coded.select(group, "_order", size_of.alias("_bytes")).join(F.broadcast(shares), group)
           .where(F.col("_order") / F.lit(2.0 ** 64) + 0.5 <= F.col("_share")).select(group, "_order", "_bytes").distinct())
    place = F.row_number().over(Window.partitionBy(group).orderBy(F.col("_bytes") > long_bytes, "_order"))
    ranked = few.withColumn("_place", place).where(F.col("_place") <= size).orderBy("_place", "_order").limit(max(size, len(groups)))
    chosen, total = [], 0
    for row in ranked.collect():
        if row["_place"] == 1 or (len(chosen) < size and total + row["_bytes"] <= most_bytes):
            chosen.append(row["_order"])
            total += row["_bytes"]
    found = coded.where(F.col("_order").isin(chosen)).dropDuplicates(["_order"]).collect()
    return sorted(found, key=lambda r: r["_order"])
