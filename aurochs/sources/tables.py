"""Table loading.  Every job reads its inputs through :func:`read_table` so the
scan stays a plain parquet scan that Catalyst can prune and push filters into."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def table_schema(spark: SparkSession, data_dir: str, name: str):
    """Schema of a stored table (used to declare streaming sources)."""
    return read_table(spark, data_dir, name).schema
