"""Property checks of the JVM-side parsers against plain-Python statements of
the same rules."""

import string

from pyspark.sql import functions as F

from aurochs.functions.hashing import hash_bucket
from aurochs.functions.weblog import shell_balanced, shell_unquote, shell_words


def split_words(line):
    """Shell word splitting: blanks separate, quotes group and are removed,
    a backslash escapes the next character outside single quotes.  None when
    a quote is unbalanced or a backslash ends the line."""
    words, cur, in_word, i = [], [], False, 0
    while i < len(line):
        c = line[i]
        if c in " \t\r\n":
            if in_word:
                words.append("".join(cur))
                cur, in_word = [], False
            i += 1
        elif c == "\\":
            if i + 1 >= len(line):
                return None
            cur.append(line[i + 1])
            in_word, i = True, i + 2
        elif c == "'":
            j = line.find("'", i + 1)
            if j < 0:
                return None
            cur.append(line[i + 1:j])
            in_word, i = True, j + 1
        elif c == '"':
            i += 1
            in_word = True
            while True:
                if i >= len(line):
                    return None
                if line[i] == "\\" and i + 1 < len(line):
                    cur.append(line[i + 1])
                    i += 2
                elif line[i] == '"':
                    i += 1
                    break
                else:
                    cur.append(line[i])
                    i += 1
        else:
            cur.append(c)
            in_word, i = True, i + 1
    if in_word:
        words.append("".join(cur))
    return words


ALPHABET = "ab -/\"'\\\t" + "x"


def test_shell_words_property(spark):
    import random
    rng = random.Random(7)
    lines = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 18))) for _ in range(1500)]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    words = F.transform(shell_words(F.col("line")), lambda w: shell_unquote(w))
    rows = df.select("line", shell_balanced(F.col("line")).alias("ok"), words.alias("w")).collect()
    for r in rows:
        expected = split_words(r.line)
        assert r.ok == (expected is not None), repr(r.line)
        if expected is not None:
            assert r.w == expected, repr(r.line)


def test_hash_bucket_matches_python(spark):
    import hashlib
    import random
    rng = random.Random(3)
    keys = ["".join(rng.choice(string.printable + "éß漢") for _ in range(rng.randint(0, 12)))
            for _ in range(300)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    for n in (2, 1500, 2 ** 31):
        got = [r.b for r in df.select(hash_bucket("k", n).alias("b")).collect()]
        assert got == [int(hashlib.sha1(k.encode()).hexdigest(), 16) % n for k in keys]


def test_bloom_has_no_false_negatives(spark, sf001):
    from aurochs.plans import sketches, text
    block = {r.word for r in text.lexicon_blocklist(spark, sf001).collect()}
    kept = sketches.bloom_filter_lines(spark, sf001).collect()
    assert kept
    for r in kept:
        assert not block.intersection(r.line.split(" "))


def test_loglog_merge_equals_sketch_of_union(spark, sf001):
    from aurochs.operators import sketches as ops
    from aurochs.plans import sketches
    clicks = sketches.click_parse(spark, sf001)
    a, b = clicks.where("seq % 3 = 0"), clicks.where("seq % 3 <> 0")
    ra = {r.bucket: r.register for r in ops.loglog_distinct(a).collect()}
    rb = {r.bucket: r.register for r in ops.loglog_distinct(b).collect()}
    whole = {r.bucket: r.register for r in ops.loglog_distinct(clicks).collect()}
    assert whole == {k: max(ra[k], rb[k]) for k in whole}


def test_results_ignore_partitioning(spark, sf001):
    from aurochs.plans import graph, text
    from tests.compare import assert_same_rows
    before = spark.conf.get("spark.sql.shuffle.partitions")
    first = [text.author_top_terms(spark, sf001).collect(), graph.area_traffic_rank(spark, sf001).collect()]
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        second = [text.author_top_terms(spark, sf001).collect(), graph.area_traffic_rank(spark, sf001).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for x, y in zip(first, second):
        assert_same_rows(x, y)


def test_results_ignore_session_time_zone(spark, sf001):
    from aurochs.plans import prices, sketches, streams
    from tests.compare import assert_same_rows
    jobs = [prices.price_ingest_ranges, prices.price_fingerprint, prices.daily_open_ticks,
            sketches.click_parse, streams.stream_sliding_price_avg]
    utc = [job(spark, sf001).collect() for job in jobs]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = [job(spark, sf001).collect() for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for x, y in zip(utc, other):
        assert_same_rows(x, y)
