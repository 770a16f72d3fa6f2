"""Approximate summaries of the key space: distinct counts, quantiles, heavy hitters.

Heavy hitters use a Misra-Gries summary per task (``mapInPandas`` over Arrow
batches, bounded to ``k`` counters), merged by key.  A key's summed
estimate undercounts by at most ``N / (k + 1)``, so only keys whose estimate
clears the reporting threshold minus that error can be heavy, and there are
at most ``k + 1`` of them whatever the data size.  That bounded candidate list
is broadcast and counted exactly in a second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktally.session import work_root


def approx_distinct(df: DataFrame, group: list[str], col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates per group (independent of row order)."""
    return df.groupBy(*group).agg(F.approx_count_distinct(col, rsd).cast("double").alias("est_distinct"),
                                  F.count(F.lit(1)).alias("records"))


def count_quantiles(counts: DataFrame, col: str, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """``q, value, keys``: approximate quantiles of a per-key count column (rank error 1/accuracy)."""
    agg = counts.agg(F.percentile_approx(col, qs, accuracy).alias("v"), F.count(F.lit(1)).alias("keys"))
    return (agg.select(F.posexplode("v").alias("i", "value"), "keys")
            .select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
                    F.col("value").cast("long").alias("value"), "keys"))


def misra_gries(keys: DataFrame, k: int, key: str = "key") -> DataFrame:
    """Per task, a Misra-Gries summary of at most ``k`` counters: ``key, est``.

    Each task also emits one row with its row count and the total it decremented
    (``is_total``), so callers can bound the error.
    """
    import pandas as pd

    def summarise(batches):
        counters = pd.Series(dtype="int64")
        total = dropped = 0
        for pdf in batches:
            vc = pdf[key].value_counts()
            total += int(vc.sum())
            counters = counters.add(vc, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = int(counters.nlargest(k + 1).iloc[-1])
                dropped += cut
                counters = counters - cut
                counters = counters[counters > 0]
        out = pd.DataFrame({"key": counters.index.astype(object), "est": counters.values.astype("int64"),
                            "rows": 0, "dropped": 0, "is_total": False})
        extra = pd.DataFrame({"key": [None], "est": [0], "rows": [total], "dropped": [dropped], "is_total": [True]})
        yield pd.concat([out, extra], ignore_index=True)

    return keys.select(F.col(key).alias("key")).mapInPandas(
        summarise, "key string, est long, rows long, dropped long, is_total boolean")


def heavy_hitters(keys: DataFrame, share: float, k: int | None = None, key: str = "key") -> DataFrame:
    """Keys holding at least ``share`` of all rows: ``key, records, share`` with exact counts.

    Candidates come from merged per-task Misra-Gries summaries with
    ``k >= 2 / share`` counters; at most ``k + 1`` candidates reach the exact
    recount, which is a broadcast semi-join of that bounded list.
    """
    k = k or int(2 / share) + 1
    # The summaries are small (k rows per task); checkpointing them to the
    # shared checkpoint folder lets the totals and the merge read them
    # without scanning the input again.
    work_root(keys.sparkSession)
    summary = misra_gries(keys, k, key).checkpoint()
    totals = summary.agg(F.sum("rows").alias("n"), F.sum("dropped").alias("dropped")).first()
    n, dropped = int(totals["n"] or 0), int(totals["dropped"] or 0)
    merged = (summary.where("not is_total").groupBy("key").agg(F.sum("est").alias("est"))
              .where(F.col("est") >= F.lit(share * n - dropped)))
    # At most k + 1 keys can clear this bar, so the list is safe to broadcast.
    candidates = merged.select("key")
    exact = (keys.select(F.col(key).alias("key")).join(F.broadcast(candidates), "key", "left_semi")
             .groupBy("key").agg(F.count(F.lit(1)).alias("records")))
    return (exact.where(F.col("records") >= F.lit(share * n))
            .select("key", "records", (F.col("records") / F.lit(max(n, 1))).cast("double").alias("share")))


def approx_top_k(keys: DataFrame, k_top: int, eps: float, key: str = "key") -> DataFrame:
    """``rank, key, est_cnt``: the ``k_top`` keys with the highest estimated counts.

    Per-task Misra-Gries summaries with ``ceil(1 / eps) - 1`` counters are
    summed per key and raised by the total decrement D, so
    ``c <= est_cnt <= c + D`` with ``D <= eps * N``.  When the summaries hold
    fewer than ``k_top`` keys every key outside them counts at most D, so any
    other live keys, reported at D, complete the list within the same bound.
    """
    from ticktally.operators.rankings import top_k

    counters = max(1, int(round(1 / eps)) - 1)
    work_root(keys.sparkSession)
    summary = misra_gries(keys, counters, key).checkpoint()
    stats = summary.agg(F.sum("dropped").alias("d"),
                        F.countDistinct(F.when(~F.col("is_total"), F.col("key"))).alias("held")).first()
    d, held = int(stats["d"] or 0), int(stats["held"] or 0)
    merged = (summary.where("not is_total").groupBy("key")
              .agg((F.sum("est") + F.lit(d)).cast("long").alias("est_cnt")))
    if held < k_top:
        others = (keys.select(F.col(key).alias("key")).join(merged.select("key"), "key", "left_anti")
                  .distinct().limit(k_top - held).select("key", F.lit(d).cast("long").alias("est_cnt")))
        merged = merged.unionByName(others)
    ranked = top_k(merged, [F.col("est_cnt").desc(), F.col("key").asc()], k_top)
    return ranked.select("rank", "key", "est_cnt")
