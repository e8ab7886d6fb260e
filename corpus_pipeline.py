"""Prepare a document table for training, stage by stage.

Every stage takes what the one before it kept and returns documents with the
same columns; the last one returns their tokens.  Stages are stored between
steps, so a lost executor costs one stage at most.

Documents need ``doc_id``, ``text``, ``source`` and ``lang``; other columns, of any
name, are passed on.  Rows without an id or with a null or blank text don't get past
the first stage, rows that repeat an id are judged alike, and an empty table
stays empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from aurochs.llm.jaccard_join import jaccard_components
from aurochs.llm.language_id import UNKNOWN, fit, identify_languages
from aurochs.llm.personal_data import mask_personal_data
from aurochs.llm.prefix_bpe import encode_texts
from aurochs.llm.source_mix import mixing_probabilities
from aurochs.session import checkpoint_root, scratch_path
from aurochs.sources.tables import read_table


def _beside(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Each document, as one value ``doc``, beside its row of ``found``.  So the
    documents' own columns may have any name."""
    return docs.select("doc_id", F.struct("*").alias("doc")).join(found, "doc_id")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no recognisable language: null texts and texts without
    a letter.  Mixed or uncertain texts stay.  Documents without a language get
    the recognised one, by which they are mixed later."""
    found = identify_languages(docs, fit(docs)).where(F.col("lang_pred") != UNKNOWN)
    found = found.groupBy("doc_id").agg(F.min("lang_pred").alias("lang_pred"))
    named = F.col("doc").withField("lang", F.coalesce("doc.lang", "lang_pred"))
    return _beside(docs, found).select(named.alias("doc")).select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies:
    80 % of the five-word shingles alike."""
    groups = jaccard_components(docs)
    return docs.join(groups.where(F.col("component_id") == F.col("doc_id")).select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts and bring their length, if there is such a
    column, up to date."""
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that no source, language or topic dominates.  A document
    that is due several times is repeated."""
    drawn = mixing_probabilities(docs).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    return _beside(docs, drawn).select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, ready for training."""
    return encode_texts(docs).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("personal data", without_personal_data),
    ("mix", mixed_to_targets),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    checkpoint_root(spark)
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
