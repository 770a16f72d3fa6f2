"""Reading the landed Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame (a folder of part files works too)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
