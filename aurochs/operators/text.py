"""Text jobs over a corpus table ``(path, content)``.

Tokens are produced with JVM regex functions and exploded in place.  Lookups are
plain joins, which Spark broadcasts if their size allows.  Only the aggregates
shuffle, after a map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurochs.functions.text import path_author, path_title, tokenize
from aurochs.operators.relational import sum_by_key
from aurochs.session import checkpoint_root

STOP_LIST = 10_000  # words that a plan may hold
SPEECH_PREFIX = "speeches/"
STORY_PREFIX = "stories/"

# Words the term-importance job drops on top of the stop list: they occur in
# almost every speech header or address and say nothing about the author.
TFIDF_EXTRA_STOP = ["title", "date", "america", "american", "country", "government",
                    "nation", "nations", "people", "united", "state", "states", "year",
                    "years", "national"]


def speeches(files: DataFrame) -> DataFrame:
    """Speech files with their author label."""
    return (files.where(F.col("path").startswith(SPEECH_PREFIX))
            .withColumn("author", path_author(F.col("path"))))


def path_labels(files: DataFrame) -> DataFrame:
    """Author and title labels from each file name."""
    return files.select("path", path_author(F.col("path")).alias("author"),
                        path_title(F.col("path")).alias("title"))


def word_pairs(files: DataFrame, content: str = "content") -> DataFrame:
    """``(key, value)`` pairs ``word -> "1"`` for every word-tokenizer token."""
    return files.select(F.explode(tokenize(F.col(content), "word")).alias("key"),
                        F.lit("1").alias("value"))


def word_count(files: DataFrame, content: str = "content") -> DataFrame:
    """Occurrences of each lower-cased word token, summed as key/value pairs."""
    return sum_by_key(word_pairs(files, content), out="n").withColumnRenamed("key", "word")


def word_count_whitespace(lines: DataFrame, value: str = "line") -> DataFrame:
    """Occurrences of each whitespace-separated token (case and punctuation kept)."""
    return (lines.select(F.explode(tokenize(F.col(value), "whitespace")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def without_stopwords(texts: DataFrame, stop_words: DataFrame, key: str = "path",
                      words: str = "words", most: int = STOP_LIST) -> DataFrame:
    """``texts`` with the words of ``stop_words(word)`` taken out of the array
    ``words``, order and repeats kept.  A text that loses every word keeps an empty
    array.

    A list of up to ``most`` words goes into the plan, so texts are read once and
    stay where they are.  A longer one is joined with the words."""
    listed = [row["word"] for row in stop_words.select("word").distinct().limit(most + 1).collect()]
    if len(listed) <= most:
        return texts.withColumn(words, F.filter(words, lambda word: ~word.isin(listed)))
    placed = texts.select(key, F.posexplode(words).alias("_pos", "word"))
    kept = (placed.join(stop_words.select("word"), "word", "left_anti").groupBy(key)
            .agg(F.array_sort(F.collect_list(F.struct("_pos", "word")))["word"].alias("_kept")))
    return (texts.drop(words).join(kept, key, "left")
            .withColumn(words, F.coalesce("_kept", F.array().cast("array<string>"))).drop("_kept"))


def clean_corpus(files: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Cleaned, letter-only text of each file with stop words removed."""
    words = tokenize(F.col("content"), "clean")
    return (without_stopwords(files.select("path", words.alias("_w")), stop_words, words="_w")
            .select("path", F.array_join("_w", " ").alias("clean_text"),
                    F.size("_w").cast("long").alias("n_words")))


def words_by_length(files: DataFrame) -> DataFrame:
    """Per file and token length, the tokens of that length in text order.

    Done inside each row: the tokens are sorted by length once and cut where it
    changes, so no token is shuffled and the cost doesn't grow with the lengths."""
    def cut(placed):
        changes = F.filter(F.transform(placed, lambda _, i: i), lambda i: (i == 0) | (
            F.get(placed, i)["length"] != F.get(placed, i - 1)["length"]))
        return F.flatten(F.transform(F.array(changes), lambda starts: F.transform(starts, lambda start, k: F.struct(
            F.get(placed, start)["length"].alias("length"),
            F.slice(placed, start + 1, F.coalesce(F.get(starts, k + 1), F.size(placed)) - start)["word"].alias("words")))))

    placed = F.sort_array(F.transform(tokenize(F.col("content"), "whitespace"), lambda word, i: F.struct(
        F.char_length(word).alias("length"), i.alias("place"), word.alias("word"))))
    # Inside a lambda the sorted tokens are a value, so they are made once a file.
    return files.select("path", F.inline(F.flatten(F.transform(F.array(placed), cut))))


def token_scores(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tokens (column ``word``) that are lexicon words, with their score."""
    return tokens.join(lexicon.select("word", "score"), "word")


def document_valences(files: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Lexicon scores of each file's known words in text order (``[]`` if none)."""
    toks = files.select("path", F.posexplode(tokenize(F.col("content"), "clean"))
                        .alias("pos", "word"))
    matched = token_scores(toks, lexicon).select("path", "pos", "score")
    markers = files.select("path", F.lit(None).cast("int").alias("pos"),
                           F.lit(None).cast("int").alias("score"))
    entries = F.array_sort(F.collect_list(
        F.when(F.col("pos").isNotNull(), F.struct("pos", "score"))))
    return (matched.unionByName(markers).groupBy("path")
            .agg(F.transform(entries, lambda e: e["score"]).alias("valences")))


def sentiment_by_author(files: DataFrame, lexicon: DataFrame,
                        stop_words: DataFrame | None = None) -> DataFrame:
    """Mean valence of matched word occurrences per speech author.

    With a stop list, stop words never score: they are removed from the lexicon
    (two small tables) instead of from the token stream."""
    if stop_words is not None:
        lexicon = lexicon.join(stop_words.select("word"), "word", "left_anti")
    toks = speeches(files).select("author", F.explode(tokenize(F.col("content"), "clean"))
                                  .alias("word"))
    scored = token_scores(toks, lexicon)
    return (scored.groupBy("author")
            .agg(F.sum("score").alias("_s"), F.count(F.lit(1)).alias("n_matches"))
            .select("author", (F.col("_s") / F.col("n_matches")).alias("mean_valence"),
                    "n_matches"))


def tfidf(docs: DataFrame, stop_words: DataFrame, group: str = "author") -> DataFrame:
    """Smoothed, L2-normalised TF-IDF of each term in each document, every
    ``group`` forming its own corpus: ``(group, path, term, weight)``.

    ``weight = tf * (ln((1 + n) / (1 + df)) + 1)``, divided by the document's
    Euclidean norm; ``n`` counts the group's documents, empty ones included."""
    terms = (docs.select(group, "path", F.explode(tokenize(F.col("content"), "alnum"))
                         .alias("term"))
             .where(F.length("term") > 1)
             .join(stop_words.select(F.col("word").alias("term")),
                   "term", "left_anti"))
    # Term counts feed both the document frequencies and the weights; they
    # are written once to the checkpoint folder so the text is tokenized once.
    checkpoint_root(docs.sparkSession)
    tf = (terms.groupBy(group, "path", "term").agg(F.count(F.lit(1)).alias("tf"))
          .checkpoint(eager=True))
    n_docs = docs.groupBy(group).agg(F.count(F.lit(1)).alias("n_docs"))
    df = tf.groupBy(group, "term").agg(F.count(F.lit(1)).alias("df"))
    # The idf is computed on the (group, term) table, so the per-document
    # rows meet it in one join.
    idf = (df.join(n_docs, group)
           .select(group, "term", (F.log((1 + F.col("n_docs")) / (1 + F.col("df"))) + 1).alias("idf")))
    raw = tf.join(idf, [group, "term"]).withColumn("raw", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("path")))
    return raw.select(group, "path", "term", (F.col("raw") / norm).alias("weight"))


def top_terms(weights: DataFrame, k: int = 15, group: str = "author") -> DataFrame:
    """Per group, the ``k`` terms with the highest maximum weight (ranked on
    the weight rounded to 6 places, then term); ``score`` is unrounded."""
    best = weights.groupBy(group, "term").agg(F.max("weight").alias("score"))
    order = Window.partitionBy(group).orderBy(F.round("score", 6).desc(), F.col("term"))
    return (best.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select(group, "rank", "term", "score"))

