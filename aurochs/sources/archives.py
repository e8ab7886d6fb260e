"""Archive sources: expand ``.tar.gz`` / ``.tgz`` and ``.zip`` files of text
into one row per member.

Archives are read with Spark's ``binaryFile`` source and expanded in a
``mapInPandas`` batch, one archive at a time, so a task holds at most one
archive in memory.
"""

from __future__ import annotations

import io
import tarfile
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEMBER_SCHEMA = "archive string, member string, text string"


def _members(name: str, data: bytes):
    buf = io.BytesIO(data)
    if zipfile.is_zipfile(buf):
        with zipfile.ZipFile(buf) as zf:
            for info in zf.infolist():
                if not info.is_dir():
                    yield info.filename, zf.read(info)
        return
    buf.seek(0)
    with tarfile.open(fileobj=buf, mode="r:*") as tf:
        for m in tf.getmembers():
            if m.isfile():
                f = tf.extractfile(m)
                yield m.name, f.read() if f else b""


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for name, data in zip(pdf["archive"], pdf["data"]):
            rows = [(name, member, raw.decode("utf-8", errors="replace"))
                    for member, raw in _members(name, bytes(data))]
            if rows:
                yield pd.DataFrame(rows, columns=["archive", "member", "text"])


def expand_archives(archives: DataFrame, name: str = "archive", data: str = "data") -> DataFrame:
    """``(archive, member, text)`` for every file inside each archive."""
    return (archives.select(F.col(name).alias("archive"), F.col(data).alias("data"))
            .mapInPandas(_expand, MEMBER_SCHEMA))


def scan_archives(spark: SparkSession, paths) -> DataFrame:
    """Expand archive files found at ``paths`` (a path, glob or list)."""
    raw = spark.read.format("binaryFile").load(paths)
    return expand_archives(raw.select(F.col("path").alias("archive"), F.col("content").alias("data")))
