"""ticktally: rolling payload counts over event streams and tables, on Spark.

The library counts each distinct payload string over a long sliding window,
emits only the counts that change (with an idle expiry zero), and upserts
the results into a keyed result table or a bulk search-index sink.  Every
operator is a plain DataFrame function, so the same code runs as a batch
backfill and inside a checkpointed Structured Streaming query.

Packages: ``functions`` (column expressions), ``sources``, ``operators``,
``plans`` (whole queries of ``(spark, data_dir)`` with expected-result SQL) and
``streaming`` (keyed state and checkpointed sinks); ``session`` holds the
session defaults and the shared work area.
"""
