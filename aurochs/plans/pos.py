"""Part-of-speech jobs over the stories in ``corpus_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aurochs.operators import pos as ops
from aurochs.plans.text import corpus, stopwords
from aurochs.sources.tables import read_table


def stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned stories with the tag of every word, by the part-of-speech lexicon."""
    cleaned = ops.cleaned_stories(corpus(spark, data_dir), stopwords(spark, data_dir))
    return ops.tag_with(cleaned, ops.fit_tagger(read_table(spark, data_dir, "pos_lexicon"), cleaned))


def story_pos_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.pos_tags(stories(spark, data_dir))


def story_words_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.words_by_tag(stories(spark, data_dir))


def story_pos_class_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.class_table(stories(spark, data_dir))


def story_pos_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.class_rates(story_pos_class_table(spark, data_dir))


def pos_rate_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rate_variation(story_pos_rates(spark, data_dir))
