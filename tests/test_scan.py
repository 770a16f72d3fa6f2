"""Sliced keyed scans equal plain per-key windows, whatever the slice width."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ticktally.operators.scan import keyed_scan

rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-50, 200), st.integers(-5, 5)),
                min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=15, deadline=None)
@given(rows, st.sampled_from([1, 3, 7, 1000]))
def test_keyed_scan_matches_plain_windows(spark, data, width):
    df = spark.createDataFrame(data, "k string, t long, v long")
    got = keyed_scan(df, ["k"], "t", width, running_sum="v", prior_max="v", carry=["t", "v"])
    w = Window.partitionBy("k").orderBy("t")
    want = df.select(
        "k", "t", "v",
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prior_max"),
        F.lag(F.struct("t", "v")).over(w).alias("prev"),
        F.lead(F.struct("t", "v")).over(w).alias("next"))
    cols = ["k", "t", "v", "running", "prior_max", "prev", "next"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
