"""Part-of-speech jobs over cleaned stories: tags, words per tag, class
tables, class rates per 1,000 words and their variation.

Tagging runs on the cleaned text (stop words removed), so a story is one
token sequence.  Every step after the clean-up works inside the row with
higher-order functions; only the final variation is an aggregate.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurochs.functions.numeric import rate_per_1000
from aurochs.functions.postag import PENN_TAGS, LexiconTagger, pos_tag
from aurochs.functions.text import path_title, tokenize
from aurochs.operators.relational import coefficient_of_variation
from aurochs.operators.text import without_stopwords

CLASSES = ["NN", "VB", "JJ", "RB"]


def cleaned_stories(files: DataFrame, stop_words: DataFrame, prefix: str = "stories/") -> DataFrame:
    """``(path, title, words)``: each story's cleaned words in order."""
    stories = files.where(F.col("path").startswith(prefix)).select(
        "path", path_title(F.col("path")).alias("title"), tokenize(F.col("content"), "clean").alias("words"))
    return without_stopwords(stories, stop_words)


def tagged_words(stories: DataFrame):
    """Array of ``(word, tag)`` structs in text order."""
    return F.transform(F.col("words"), lambda w: F.struct(w.alias("word"), pos_tag(w).alias("tag")))


def pos_tags(stories: DataFrame) -> DataFrame:
    """``(path, pos, word, tag)`` for every cleaned word (pos from 1)."""
    return (with_tags(stories).select("path", F.posexplode("tagged").alias("_p", "_t"))
            .select("path", (F.col("_p") + 1).cast("int").alias("pos"),
                    F.col("_t.word").alias("word"), F.col("_t.tag").alias("tag")))


def tag_with(stories: DataFrame, tagger) -> DataFrame:
    """Tag with a caller's tagger, ``tagger(words) -> tags`` over one story's
    word list, run per batch of stories in ``mapInPandas``; the result has the
    same ``tagged`` column the rule-based tagger gives."""
    def run(batches):
        for pdf in batches:
            tagged = []
            for words in pdf["words"]:
                words = list(words)
                tags = list(tagger(words)) if words else []
                tagged.append([{"word": w, "tag": t} for w, t in zip(words, tags)])
            out = pdf.copy()
            out["tagged"] = tagged
            yield out

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stories.schema.fields)
    return stories.mapInPandas(run, f"{fields}, tagged array<struct<word:string,tag:string>>")


def fit_tagger(lexicon: DataFrame, stories: DataFrame) -> LexiconTagger:
    """A tagger from ``lexicon(word, tag)``, the words of a language, which every
    task holds.  Which tags follow each other is counted over neighbouring words of
    all stories that have one tag each."""
    entries = [(row["word"], row["tag"]) for row in lexicon.select("word", "tag").collect()]
    known = LexiconTagger(entries).known
    single = {word: next(iter(tags)) for word, tags in known.items() if len(tags) == 1}

    def pairs(batches):
        for pdf in batches:
            found = Counter()
            for words in pdf["words"]:
                tags = [single.get(word) for word in words]
                found.update((a, b) for a, b in zip(tags, tags[1:]) if a and b)
            yield pd.DataFrame([(a, b, n) for (a, b), n in found.items()], columns=["a", "b", "n"])

    counted = stories.select("words").mapInPandas(pairs, "a string, b string, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    return LexiconTagger(entries, {(row["a"], row["b"]): row["n"] for row in counted.collect()})


def _words_of(tagged, tag: str):
    return F.transform(F.filter(tagged, lambda x: x["tag"] == tag), lambda x: x["word"])


def with_tags(stories: DataFrame) -> DataFrame:
    """Add ``tagged``: the tag of every word, computed once per story (kept
    when a caller's tagger already added it)."""
    if "tagged" in stories.columns:
        return stories
    return stories.withColumn("tagged", tagged_words(stories))


def words_by_tag(stories: DataFrame) -> DataFrame:
    """Per story, every Penn tag mapped to its words in text order."""
    stories = with_tags(stories)
    tagged = F.col("tagged")
    entries = F.array(*[F.struct(F.lit(t).alias("key"), _words_of(tagged, t).alias("value"))
                        for t in PENN_TAGS])
    return stories.select("path", "title", F.map_from_entries(entries).alias("tag_words"))


def class_table(stories: DataFrame) -> DataFrame:
    """Title, cleaned text and the words of each class (tags starting NN, VB,
    JJ, RB), grouped by full tag in tag order, then by position."""
    stories = with_tags(stories)
    tagged = F.col("tagged")
    classes = [F.flatten(F.array(*[_words_of(tagged, t) for t in PENN_TAGS if t.startswith(c)])).alias(c)
               for c in CLASSES]
    return stories.select("path", "title", F.array_join("words", " ").alias("text"),
                          F.size("words").cast("long").alias("n_words"), *classes)


def class_rates(table: DataFrame) -> DataFrame:
    """Each class per 1,000 cleaned words, rounded; null for an empty story."""
    return table.select("path", "title", "n_words",
                        *[rate_per_1000(F.col(c), F.col("n_words")).alias(c) for c in CLASSES])


def rate_variation(rates: DataFrame) -> DataFrame:
    """Coefficient of variation of each class rate across stories."""
    return coefficient_of_variation(rates, CLASSES, name="pos_class", out="cv")
