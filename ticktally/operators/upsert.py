"""The keyed result table: compacting updates and applying them as upserts.

An upsert inserts a missing id and overwrites only the supplied fields of
an existing one; it never deletes, and a zero count is a value like any
other.  The newest update per id wins, so replaying a batch, or applying
an older batch after a newer one, changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A document of the result store.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("cnt", T.LongType()),
    T.StructField("updated_at", T.TimestampType()), T.StructField("note", T.StringType()),
])


def clean_updates(updates: DataFrame, key: str = "id") -> DataFrame:
    """Exact repeated rows once; the empty id is skipped (a blank id is a real id)."""
    return updates.dropDuplicates().where(F.col(key) != "")


def latest_update_per_id(updates: DataFrame, key: str = "id", tick: str = "tick",
                         value: str = "cnt") -> DataFrame:
    """``id, cnt, tick, updates``: the update with the greatest tick per id, and how many there were.

    ``max_by`` is a partial-then-final aggregate, so a hot id is combined
    map-side before the shuffle.
    """
    return (updates.groupBy(F.col(key).alias("id"))
            .agg(F.max_by(value, tick).alias("cnt"), F.max(tick).alias("tick"), F.count(F.lit(1)).alias("updates")))


def apply_updates(table: DataFrame, latest: DataFrame, fields: dict[str, str], key: str = "id") -> DataFrame:
    """Upsert ``latest`` (one row per id) into ``table`` (one row per id).

    ``fields`` maps table columns to the update columns that overwrite them;
    other table columns are kept, and are NULL for inserted ids.
    """
    upd = latest.select(F.col(key).alias("_uid"), F.lit(True).alias("_hit"),
                        *[F.col(src).alias(f"_u_{dst}") for dst, src in fields.items()])
    joined = table.join(upd, table[key] == upd["_uid"], "full_outer")
    cols = []
    for name in table.columns:
        if name == key:
            cols.append(F.coalesce(F.col(key), F.col("_uid")).alias(key))
        elif name in fields:
            cols.append(F.when(F.col("_hit"), F.col(f"_u_{name}")).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)


def check_no_conflicts(validation: DataFrame) -> None:
    """Stop a write when an update stream holds conflicting counts for one id and tick."""
    bad = validation.where(F.array_contains("issues", "conflict")).limit(1).count()
    if bad:
        raise ValueError("update stream holds conflicting counts for one id and tick; write stopped")


#: Buckets of a new table.  A batch rewrites whole buckets, so large tables want more of them.
BUCKETS = 32
BUCKET_DOCS = 100_000


def bucket_count(docs: int) -> int:
    """Buckets for a table of about ``docs`` documents."""
    return max(4, docs // BUCKET_DOCS)


class ResultStore:
    """A table of one document per id, kept as Parquet folders by a hash of the id.

    A batch reads and rewrites only the buckets of its ids, and Spark's dynamic partition overwrite
    removes the files that it replaces.  ``buckets`` is fixed once the table is written.  Batches run one
    after another; after a failure, call :meth:`recover` and apply the batch again, which gives the same
    documents.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str = "id", buckets: int = BUCKETS):
        self.spark, self.root, self.schema, self.key, self.buckets = spark, root.rstrip("/"), schema, key, buckets

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])).parquet(f"{self.root}/documents")

    def _bucketed(self, rows: DataFrame, key: str) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int"))

    def read(self) -> DataFrame:
        """All documents."""
        return self._stored().drop("bucket")

    def _overwrite(self, rows: DataFrame, mode: str) -> None:
        # The hint gives each bucket as many tasks as its size calls for.
        (rows.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", mode)
         .partitionBy("bucket").parquet(f"{self.root}/documents"))

    def write(self, docs: DataFrame) -> None:
        """Make ``docs`` the whole table."""
        rows = self._bucketed(docs.select(*self.schema.fieldNames()), self.key)
        self._overwrite(rows, "static")
        rows.limit(0).write.mode("overwrite").parquet(f"{self.root}/merged")

    def recover(self) -> None:
        """Finish a batch that was stopped while its buckets were being replaced."""
        schema = T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])
        try:
            merged = self.spark.read.schema(schema).parquet(f"{self.root}/merged")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        self._overwrite(merged, "dynamic")

    def upsert(self, latest: DataFrame, fields: dict[str, str]) -> DataFrame:
        """Apply one update per id (see ``apply_updates``); returns what was applied.

        ``latest`` is read twice, first for the buckets it touches, so let it come from a written table.
        The result has ``id``, ``found`` (the store had the id) and, for each updated field, its value
        before as ``was_<field>``.  It can be read until the next batch.  An empty batch writes nothing.
        """
        merged = f"{self.root}/merged"
        latest = self._bucketed(latest.select(F.col("id").alias(self.key), *set(fields.values())), self.key)
        touched = [r["bucket"] for r in latest.select("bucket").distinct().collect()]
        old = self._stored().where(F.col("bucket").isin(touched))
        kept = old.select(*self.schema.fieldNames(), F.lit(True).alias("found"), F.lit(False).alias("written"),
                          *[F.col(f).alias(f"was_{f}") for f in fields])
        rows = apply_updates(kept, latest.withColumn("written", F.lit(True)), {**fields, "written": "written"}, self.key)
        if touched:
            # A table can't be overwritten while it is read, so the new buckets are set aside first.
            rows = self._bucketed(rows, self.key)
            rows.write.mode("overwrite").parquet(merged)
            rows = self.spark.read.schema(rows.schema).parquet(merged)
            self._overwrite(rows.select(*self.schema.fieldNames(), "bucket"), "dynamic")
        return rows.where("written").select(self.key, F.coalesce("found", F.lit(False)).alias("found"), *fields, *[f"was_{f}" for f in fields])
