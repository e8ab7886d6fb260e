"""Text-file sources: lines with their file name, whole files, and the lookup
lists (valence lexicon, stop words) the text jobs take as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurochs.functions.text import file_lines


def scan_text_lines(spark: SparkSession, paths) -> DataFrame:
    """Lines of many text files with the file each came from: ``(path, value)``."""
    return (spark.read.text(paths)
            .select(F.col("_metadata.file_path").alias("path"), "value"))


def scan_corpus(spark: SparkSession, paths) -> DataFrame:
    """One row per file, ``(path, content)``."""
    return (spark.read.text(paths, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("value").alias("content")))


def corpus_lines(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """Lines of each file, numbered from 1: ``(path, line_no, line)``."""
    return files.select(path, F.posexplode(file_lines(F.col(content))).alias("_pos", "line")) \
        .select(path, (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def parse_lexicon(lines: DataFrame, line: str = "line") -> DataFrame:
    """Valence lexicon from ``word TAB score`` lines.

    The word is the text before the last tab, kept exactly (multi-word entries
    keep their spaces); the score must be an integer.  A word listed twice keeps
    its highest score."""
    m = F.regexp_extract(F.col(line), r"^(.*)\t([^\t]*)$", 1)
    s = F.regexp_extract(F.col(line), r"^(.*)\t([^\t]*)$", 2)
    parsed = lines.select(
        F.when(F.col(line).contains("\t"), m).alias("word"),
        F.trim(s).try_cast("int").alias("score"))
    return (parsed.where(F.col("word").isNotNull() & F.col("score").isNotNull())
            .groupBy("word").agg(F.max("score").alias("score")))


def parse_stopwords(lines: DataFrame, line: str = "line", extra=()) -> DataFrame:
    """Distinct stop words: lines trimmed and lower-cased, empty ones dropped,
    plus any ``extra`` words."""
    words = lines.select(F.lower(F.regexp_replace(F.col(line), r"^\s+|\s+$", "")).alias("word"))
    if extra:
        more = lines.sparkSession.createDataFrame([(w,) for w in extra], "word string")
        words = words.unionByName(more)
    return words.where(F.col("word") != "").distinct()


def scan_lexicon(spark: SparkSession, paths) -> DataFrame:
    """Valence lexicon read from ``word TAB score`` text files."""
    return parse_lexicon(spark.read.text(paths).withColumnRenamed("value", "line"))


def scan_stopwords(spark: SparkSession, paths, extra=()) -> DataFrame:
    """Stop list read from one-word-per-line text files, plus ``extra``."""
    return parse_stopwords(spark.read.text(paths).withColumnRenamed("value", "line"), extra=extra)


def scan_csv(spark: SparkSession, paths, schema=None) -> DataFrame:
    """CSV files with a header line.  Give a schema; without one the column
    types are inferred, which costs an extra pass over the files."""
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(paths)


def scan_positional(spark: SparkSession, paths, layout, sep: str = "|") -> DataFrame:
    """Headerless delimited files (all files at ``paths``, unioned), fields
    named and typed by position; see :func:`aurochs.operators.flights.parse_positional`."""
    from aurochs.operators.flights import parse_positional
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("source_file"),
                                          F.col("value").alias("line"))
    return parse_positional(lines, layout, sep=sep)
