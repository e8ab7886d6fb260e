"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aurochs.session import scratch_path


def stored(table: DataFrame) -> DataFrame:
    """Write the table once and read it back.  Later steps start from the files,
    so a lost executor costs no recomputation, and Spark knows their size when it
    chooses joins."""
    path = scratch_path(table.sparkSession, "tables")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
