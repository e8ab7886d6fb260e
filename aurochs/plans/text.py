"""Corpus jobs over ``corpus_files(path, content)`` with the lookup lists
``lexicon_lines`` and ``stopword_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurochs.operators import text as ops
from aurochs.operators.search_index import whole_postings, write_index
from aurochs.session import scratch_path
from aurochs.sources.sinks import sink_key_value, sink_sorted_text
from aurochs.sources.archives import expand_archives
from aurochs.sources.tables import read_table
from aurochs.sources.text import corpus_lines, parse_lexicon, parse_stopwords


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_files")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lexicon(read_table(spark, data_dir, "lexicon_lines"))


def stopwords(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    return parse_stopwords(read_table(spark, data_dir, "stopword_lines"), extra=extra)


def lexicon_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valence lexicon as ``(word, score)``."""
    return lexicon(spark, data_dir)


def stopword_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, trimmed, lower-cased stop words."""
    return stopwords(spark, data_dir)


def corpus_word_count(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Word-tokenizer counts over all files; ``out`` writes key TAB value parts."""
    result = ops.word_count(corpus(spark, data_dir))
    if out:
        sink_key_value(result, out, "word", "n")
    return result


def corpus_word_count_whitespace(spark: SparkSession, data_dir: str,
                                 out: str | None = None) -> DataFrame:
    """Whitespace-token counts over the lines of all files."""
    lines = corpus_lines(corpus(spark, data_dir))
    result = ops.word_count_whitespace(lines)
    if out:
        sink_key_value(result, out, "word", "n")
    return result


def corpus_search_index(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """For each word the files that hold it and how often; ``out`` keeps the index
    for look-ups."""
    return whole_postings(write_index(corpus(spark, data_dir), out or scratch_path(spark, "search_index")))


def corpus_path_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author and title of each file from its name."""
    return ops.path_labels(corpus(spark, data_dir))


def corpus_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text of each file, stop words removed."""
    return ops.clean_corpus(corpus(spark, data_dir), stopwords(spark, data_dir))


def corpus_archive_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text file inside the stored archives."""
    return expand_archives(read_table(spark, data_dir, "corpus_archives"))


def words_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's whitespace tokens grouped by length, in text order."""
    return ops.words_by_length(corpus(spark, data_dir))


def document_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon scores of every file's known words in text order."""
    return ops.document_valences(corpus(spark, data_dir), lexicon(spark, data_dir))


def _sentiment(spark, data_dir, stop, out):
    result = ops.sentiment_by_author(corpus(spark, data_dir), lexicon(spark, data_dir), stop)
    result = result.orderBy(F.col("mean_valence").desc(), F.col("author"))
    if out:
        lines = result.select(F.concat_ws("\t", "author", F.col("mean_valence").cast("string"))
                              .alias("line"), "mean_valence", "author")
        sink_sorted_text(lines, out, "line", [F.col("mean_valence").desc(), F.col("author")])
    return result


def author_sentiment(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Mean valence per speech author, highest first; no stop words removed."""
    return _sentiment(spark, data_dir, None, out)


def author_sentiment_no_stopwords(spark: SparkSession, data_dir: str,
                                  out: str | None = None) -> DataFrame:
    """Mean valence per speech author with stop words removed before scoring."""
    return _sentiment(spark, data_dir, stopwords(spark, data_dir), out)


def author_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of each term in each speech, per-author corpora."""
    docs = ops.speeches(corpus(spark, data_dir))
    stop = stopwords(spark, data_dir, extra=ops.TFIDF_EXTRA_STOP)
    return ops.tfidf(docs, stop)


def author_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most characteristic terms of each author."""
    return ops.top_terms(author_tfidf_weights(spark, data_dir), 15)


def lexicon_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon words scored -4 or -5."""
    return lexicon(spark, data_dir).where(F.col("score").isin(-4, -5))


LEXICON_PARSE_SQL = r"""
SELECT word, max(score) AS score FROM (
  SELECT regexp_extract(line, '^(.*)\t([^\t]*)$', 1) AS word,
         TRY_CAST(trim(regexp_extract(line, '^(.*)\t([^\t]*)$', 2)) AS INTEGER) AS score
  FROM lexicon_lines WHERE contains(line, chr(9))
) WHERE score IS NOT NULL GROUP BY word
"""

LEXICON_BLOCKLIST_SQL = f"SELECT * FROM ({LEXICON_PARSE_SQL}) WHERE score IN (-4, -5)"

STOPWORD_LIST_SQL = r"""
SELECT DISTINCT lower(regexp_replace(line, '^\s+|\s+$', '', 'g')) AS word
FROM stopword_lines WHERE lower(regexp_replace(line, '^\s+|\s+$', '', 'g')) <> ''
"""

CORPUS_WORD_COUNT_SQL = r"""
SELECT lower(w) AS word, count(*) AS n
FROM corpus_files, unnest(regexp_extract_all(content, '[a-zA-Z][a-zA-Z0-9]*')) AS t(w)
GROUP BY 1
"""

CORPUS_SEARCH_INDEX_SQL = r"""
SELECT word, count(*) AS n_files, list({'path': path, 'n': n} ORDER BY path) AS postings
FROM (SELECT path, lower(w) AS word, count(*) AS n
      FROM corpus_files, unnest(regexp_extract_all(content, '[a-zA-Z][a-zA-Z0-9]*')) AS t(w) GROUP BY 1, 2)
GROUP BY 1
"""

CORPUS_WORD_COUNT_WHITESPACE_SQL = r"""
SELECT w AS word, count(*) AS n
FROM corpus_files, unnest(regexp_extract_all(content, '[^ \t\n\r\f\v]+')) AS t(w)
GROUP BY 1
"""

_TITLE = "array_to_string(list_transform(string_split({0}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"
_STEM = r"regexp_replace(regexp_extract(path, '[^/]*$'), '^(\.*[^.].*?)\.[^.]*$', '\1')"

CORPUS_PATH_LABELS_SQL = f"""
SELECT path, {_TITLE.format("split_part(" + _STEM + ", '_', 1)")} AS author,
       {_TITLE.format("replace(" + _STEM + ", '_', ' ')")} AS title
FROM corpus_files
"""

_CLEAN_TOKENS = r"regexp_extract_all(regexp_replace(lower(content), '\[[^\]\n]*\]', '', 'g'), '[a-z]+')"

CORPUS_CLEAN_TEXT_SQL = f"""
WITH stop AS ({STOPWORD_LIST_SQL}),
t AS (SELECT path, unnest({_CLEAN_TOKENS}) AS w,
             unnest(generate_series(1, len({_CLEAN_TOKENS}))) AS i FROM corpus_files),
k AS (SELECT path, string_agg(w, ' ' ORDER BY i) AS clean_text, count(*) AS n_words
      FROM t WHERE w NOT IN (SELECT word FROM stop) GROUP BY path)
SELECT f.path, coalesce(k.clean_text, '') AS clean_text, coalesce(k.n_words, 0) AS n_words
FROM corpus_files f LEFT JOIN k USING (path)
"""

WORDS_BY_LENGTH_SQL = r"""
WITH t AS (SELECT path, unnest(regexp_extract_all(content, '[^ \t\n\r\f\v]+')) AS w,
                  unnest(generate_series(1, len(regexp_extract_all(content, '[^ \t\n\r\f\v]+')))) AS i
           FROM corpus_files)
SELECT path, CAST(length(w) AS INTEGER) AS length, list(w ORDER BY i) AS words
FROM t GROUP BY path, length(w)
"""

DOCUMENT_VALENCES_SQL = f"""
WITH lex AS ({LEXICON_PARSE_SQL}),
t AS (SELECT path, unnest({_CLEAN_TOKENS}) AS w,
             unnest(generate_series(1, len({_CLEAN_TOKENS}))) AS i FROM corpus_files),
m AS (SELECT path, list(score ORDER BY i) AS v FROM t JOIN lex ON t.w = lex.word GROUP BY path)
SELECT f.path, coalesce(m.v, []::INTEGER[]) AS valences FROM corpus_files f LEFT JOIN m USING (path)
"""

_SPEECH_AUTHOR = _TITLE.format("split_part(" + _STEM + ", '_', 1)")


def _sentiment_sql(stop_filter: str) -> str:
    return f"""
WITH lex AS ({LEXICON_PARSE_SQL}), stop AS ({STOPWORD_LIST_SQL}),
t AS (SELECT {_SPEECH_AUTHOR} AS author, unnest({_CLEAN_TOKENS}) AS w
      FROM corpus_files WHERE starts_with(path, 'speeches/'))
SELECT author, sum(score) / count(*) AS mean_valence, count(*) AS n_matches
FROM t JOIN lex ON t.w = lex.word {stop_filter}
GROUP BY author ORDER BY mean_valence DESC, author
"""


AUTHOR_SENTIMENT_SQL = _sentiment_sql("")
AUTHOR_SENTIMENT_NO_STOPWORDS_SQL = _sentiment_sql("WHERE t.w NOT IN (SELECT word FROM stop)")

AUTHOR_TFIDF_WEIGHTS_SQL = f"""
WITH stop AS ({STOPWORD_LIST_SQL} UNION SELECT unnest({[w for w in ops.TFIDF_EXTRA_STOP]!r})),
docs AS (SELECT {_SPEECH_AUTHOR} AS author, path, content FROM corpus_files
         WHERE starts_with(path, 'speeches/')),
n AS (SELECT author, count(*) AS n_docs FROM docs GROUP BY author),
t AS (SELECT author, path, unnest(regexp_extract_all(lower(content), '[a-z0-9]+')) AS term FROM docs),
tf AS (SELECT author, path, term, count(*) AS tf FROM t
       WHERE length(term) > 1 AND term NOT IN (SELECT word FROM stop) GROUP BY ALL),
r AS (SELECT tf.*, tf * (ln((1 + n_docs) / (1 + count(*) OVER (PARTITION BY tf.author, term))) + 1) AS raw
      FROM tf JOIN n USING (author))
SELECT author, path, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY path)) AS weight FROM r
"""

AUTHOR_TOP_TERMS_SQL = f"""
WITH w AS ({AUTHOR_TFIDF_WEIGHTS_SQL}),
b AS (SELECT author, term, max(weight) AS score FROM w GROUP BY ALL),
r AS (SELECT author, CAST(row_number() OVER (PARTITION BY author
             ORDER BY round(score, 6) DESC, term) AS INTEGER) AS rank, term, score FROM b)
SELECT * FROM r WHERE rank <= 15
"""
