"""Reading the input tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads ``<data_dir>/<name>.parquet``; filters and projections push down to the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
