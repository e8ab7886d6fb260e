"""Inverted index of text files, stored as blocks of postings.

A word's postings are cut by file into blocks of bounded size, so the files that
hold a common word are gathered by many tasks.  Look-ups read the blocks of the
words they need; the blocks are sorted by word, so others are skipped."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurochs.functions.text import tokenize

FILES_PER_BLOCK = 10_000


def write_index(files: DataFrame, out: str, files_per_block: int = FILES_PER_BLOCK) -> DataFrame:
    """Index ``files(path, content)`` under the folder ``out`` and return the
    stored blocks ``(word, block, postings)``, where ``postings`` lists each file
    of the block with the word's occurrences ``(path, n)``."""
    spark = files.sparkSession
    blocks = max(1, math.ceil(files.count() / files_per_block))
    counts = (files.select("path", F.explode(tokenize("content", "word")).alias("word"))
              .groupBy("path", "word").agg(F.count(F.lit(1)).alias("n")))
    postings = (counts.groupBy("word", F.pmod(F.xxhash64("path"), F.lit(blocks)).alias("block"))
                .agg(F.collect_list(F.struct("path", "n")).alias("postings")))
    postings.repartitionByRange("word", "block").sortWithinPartitions("word", "block").write.parquet(out)
    return spark.read.schema(postings.schema).parquet(out)


def whole_postings(index: DataFrame) -> DataFrame:
    """``(word, n_files, postings)``: each word's blocks joined, ordered by path."""
    return index.groupBy("word").agg(F.sum(F.size("postings")).alias("n_files"),
                                     F.sort_array(F.flatten(F.collect_list("postings"))).alias("postings"))


def files_with_all(index: DataFrame, words: list[str]) -> DataFrame:
    """``(path, n)`` of the files that hold every one of ``words``, with their
    occurrences in total.  Case doesn't matter; without words there is no file."""
    wanted = sorted({w.lower() for w in words})
    return (index.where(F.col("word").isin(wanted)).select("word", F.inline("postings")).groupBy("path")
            .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("_words")).where(F.col("_words") == len(wanted)).drop("_words"))
