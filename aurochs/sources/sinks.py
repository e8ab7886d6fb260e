"""Writers for job results.  All write part files in parallel from the
executors; nothing is gathered on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sink_key_value(df: DataFrame, path: str, key: str, value: str,
                   mode: str = "overwrite") -> None:
    """Write ``key TAB value`` lines as they are: no header, quoting or trimming.
    Nulls are written as empty text."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (key, value)]
    df.select(F.concat_ws("\t", *parts).alias("value")).write.mode(mode).text(path)


def read_key_value(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key TAB value`` part files back as ``(key, value)``; the value is
    split at the first tab only and lines without a tab are dropped."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 2)
    return (lines.where(F.size(parts) == 2)
            .select(parts[0].alias("key"), parts[1].alias("value")))


def sink_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as CSV part files with a header line."""
    df.write.mode(mode).option("header", "true").csv(path)


def sink_text(df: DataFrame, path: str, column: str | None = None,
              mode: str = "overwrite", single_file: bool = False) -> None:
    """Write a one-column result as text lines.  ``single_file`` is meant for
    results of bounded size (a digest, a filter, a daily feed) only."""
    col = F.col(column or df.columns[0]).cast("string")
    out = df.select(col.alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).text(path)


def sink_sorted_text(df: DataFrame, path: str, column: str, order: list,
                     mode: str = "overwrite") -> None:
    """Write text lines globally sorted: a range-partitioned sort writes part
    files whose concatenation is in order."""
    df.orderBy(*order).select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)
