from aurochs.functions.text import clean_text, file_lines, path_author, path_title, tokenize
from aurochs.operators import text as ops
from aurochs.plans import text as plans
from tests.compare import assert_same_rows, duck_rows

LEXICON = [("yeah", 1), ("winner", 4), ("worst", -3)]


def test_valence_known_answers(spark):
    texts = ["yeah winner worst", '"yeah" "winner" "worst"', "yeah\twinner\nworst",
             "yeah! *winner[\n]worst$%^&", "", "qqqqqq", "\n", "!@#$%"]
    files = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "path string, content string")
    lex = spark.createDataFrame(LEXICON, "word string, score int")
    got = {r.path: r.valences for r in ops.document_valences(files, lex).collect()}
    expected = [[1, 4, -3]] * 4 + [[]] * 4
    assert [got[str(i)] for i in range(len(texts))] == expected


def test_tokenizers_and_clean_text(spark):
    df = spark.createDataFrame([("win[x]ner a1b café The the",)], "t string")
    row = df.select(clean_text("t").alias("c"), tokenize("t", "word").alias("w"),
                    tokenize("t", "whitespace").alias("s")).first()
    assert row.c == "winner a b caf the the"
    assert row.w == ["win", "x", "ner", "a1b", "caf", "the", "the"]
    assert row.s == ["win[x]ner", "a1b", "café", "The", "the"]


def test_file_lines(spark):
    df = spark.createDataFrame([("a\nb\n",), ("",), ("\n",), ("x\r\ny",)], "c string")
    assert [r.l for r in df.select(file_lines("c").alias("l")).collect()] == \
        [["a", "b"], [], [""], ["x\r", "y"]]


def test_path_labels(spark):
    df = spark.createDataFrame([("speeches/van_doren/van_doren_speeches_001.txt",),
                                ("stories/THE_OLD-MAN_0000001",), ("a/.profile",)], "p string")
    rows = df.select(path_author("p").alias("a"), path_title("p").alias("t")).collect()
    assert [(r.a, r.t) for r in rows] == [("Van", "Van Doren Speeches 001"),
                                          ("The", "The Old-man 0000001"),
                                          (".profile", ".profile")]


def test_top_terms_small_group(spark):
    docs = spark.createDataFrame([("g", "d1", "aa aa bb"), ("g", "d2", "aa cc")],
                                 "author string, path string, content string")
    stop = spark.createDataFrame([], "word string")
    rows = ops.top_terms(ops.tfidf(docs, stop), 15).orderBy("rank").collect()
    assert [(r.term, round(r.score, 6)) for r in rows] == [("aa", 0.81818), ("cc", 0.814802),
                                                           ("bb", 0.574962)]


def test_against_sql(spark, sf001):
    cases = [
        (plans.lexicon_parse, plans.LEXICON_PARSE_SQL),
        (plans.lexicon_blocklist, plans.LEXICON_BLOCKLIST_SQL),
        (plans.stopword_list, plans.STOPWORD_LIST_SQL),
        (plans.corpus_word_count, plans.CORPUS_WORD_COUNT_SQL),
        (plans.corpus_word_count_whitespace, plans.CORPUS_WORD_COUNT_WHITESPACE_SQL),
        (plans.corpus_path_labels, plans.CORPUS_PATH_LABELS_SQL),
        (plans.corpus_clean_text, plans.CORPUS_CLEAN_TEXT_SQL),
        (plans.words_by_length, plans.WORDS_BY_LENGTH_SQL),
        (plans.document_valences, plans.DOCUMENT_VALENCES_SQL),
        (plans.author_sentiment, plans.AUTHOR_SENTIMENT_SQL),
        (plans.author_sentiment_no_stopwords, plans.AUTHOR_SENTIMENT_NO_STOPWORDS_SQL),
        (plans.author_tfidf_weights, plans.AUTHOR_TFIDF_WEIGHTS_SQL),
        (plans.author_top_terms, plans.AUTHOR_TOP_TERMS_SQL),
    ]
    for job, sql in cases:
        try:
            assert_same_rows(job(spark, sf001).collect(), duck_rows(sql, sf001))
        except AssertionError as e:
            raise AssertionError(f"{job.__name__}: {e}") from e


def test_sentiment_sorted_output(spark, sf001, tmp_path):
    out = str(tmp_path / "sent")
    result = plans.author_sentiment(spark, sf001, out=out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert len(lines) == result.count()
    assert all("\t" in l for l in lines)
