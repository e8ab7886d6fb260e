"""Click-stream sampling and sketch jobs over ``click_lines(seq, value)``, and
the Bloom-filter screen over ``lexicon_lines`` and ``corpus_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurochs.functions.hashing import hash_bucket
from aurochs.operators import sketches as ops
from aurochs.plans.text import LEXICON_PARSE_SQL, lexicon
from aurochs.sources.sinks import sink_text
from aurochs.sources.tables import read_table

SAMPLE_A, SAMPLE_B = 1, 2
HASH_BUCKETS = 1500


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_clicks(read_table(spark, data_dir, "click_lines"))


def first_clicks(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    """The ``n`` earliest delivered lines (a bounded top-n), then parsed."""
    raw = read_table(spark, data_dir, "click_lines").orderBy("seq").limit(n)
    return ops.parse_clicks(raw)


def click_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click lines as ``(seq, ts, user, query)``."""
    return clicks(spark, data_dir)


def click_user_hash_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct sender with its SHA-1 bucket modulo 1500."""
    users = clicks(spark, data_dir).select("user").distinct()
    return users.select("user", hash_bucket(F.col("user"), HASH_BUCKETS).alias("bucket"))


def click_sample_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clicks of the senders in the first of two hash buckets."""
    return ops.sample_by_key(clicks(spark, data_dir), "user", SAMPLE_A, SAMPLE_B)


def click_duplicates_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean repeated queries per sampled user over the whole stream."""
    return ops.duplicates_per_user(click_sample_by_user(spark, data_dir))


def click_duplicates_first_240(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same measure over the first 240 delivered lines."""
    sampled = ops.sample_by_key(first_clicks(spark, data_dir, 240), "user", SAMPLE_A, SAMPLE_B)
    return ops.duplicates_per_user(sampled)


def click_loglog_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """LogLog registers and distinct-sender estimate over all clicks."""
    return ops.loglog_distinct(clicks(spark, data_dir))


def click_loglog_first_10000(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sketch over the first 10,000 delivered lines."""
    return ops.loglog_distinct(first_clicks(spark, data_dir, 10_000))


def click_loglog_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running estimate after every 200 clicks in delivery order."""
    return ops.loglog_convergence(clicks(spark, data_dir))


def bloom_build(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Set slots of the Bloom filter over the blocklisted lexicon words."""
    block = lexicon(spark, data_dir).where(F.col("score").isin(-4, -5))
    slots = ops.bloom_slots(block)
    if out:
        sink_text(slots.orderBy("slot"), out, "slot", single_file=True)
    return slots


def bloom_filter_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus lines that pass the Bloom filter, numbered per file."""
    bits = ops.bloom_bits(bloom_build(spark, data_dir))
    return ops.bloom_screen(read_table(spark, data_dir, "corpus_files"), bits)


def _hash_sql(expr: str, n: int) -> str:
    h = f"sha1({expr})"
    acc = f"(('0x' || substr({h}, 1, 8))::BIGINT % {n})"
    for i in range(1, 5):
        acc = f"(({acc} * 4294967296 + ('0x' || substr({h}, {8 * i + 1}, 8))::BIGINT) % {n})"
    return f"CAST({acc} AS INTEGER)"


def _rev_sql(expr: str) -> str:
    return " || ".join(f"substr(sha1({expr}), {2 * i + 1}, 2)" for i in range(7, -1, -1))


CLICK_PARSE_SQL = r"""
WITH w AS (SELECT seq, string_split_regex(regexp_replace(value, '^\s+|\s+$', '', 'g'), '\s+') AS w
           FROM click_lines),
s AS (SELECT seq, w, regexp_replace(w[2] || ' ' || w[3], ',$', '') AS stamp FROM w WHERE len(w) >= 7)
SELECT seq, CASE WHEN regexp_full_match(stamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                 THEN TRY_CAST(stamp AS TIMESTAMP) END AS ts, w[5] AS "user", w[7] AS query
FROM s
"""

CLICK_USER_HASH_BUCKETS_SQL = f"""
SELECT DISTINCT "user", {_hash_sql('"user"', 1500)} AS bucket FROM ({CLICK_PARSE_SQL})
"""

CLICK_SAMPLE_BY_USER_SQL = f"""
SELECT * FROM ({CLICK_PARSE_SQL}) WHERE {_hash_sql('"user"', 2)} < 1
"""


def _dup_sql(src: str) -> str:
    return f"""
WITH u AS (SELECT "user", count(*) AS c, count(DISTINCT query) AS d FROM ({src}) GROUP BY 1)
SELECT avg(c - d)::DOUBLE AS avg_repeats, count(*) AS n_users, coalesce(sum(c), 0)::BIGINT AS n_clicks FROM u
"""


CLICK_DUPLICATES_SAMPLED_SQL = _dup_sql(CLICK_SAMPLE_BY_USER_SQL)
_FIRST_240 = CLICK_PARSE_SQL.replace("FROM click_lines", "FROM (SELECT * FROM click_lines ORDER BY seq LIMIT 240)")
CLICK_DUPLICATES_FIRST_240_SQL = _dup_sql(f"SELECT * FROM ({_FIRST_240}) WHERE {_hash_sql(chr(34) + 'user' + chr(34), 2)} < 1")


def _loglog_sql(src: str) -> str:
    return f"""
WITH p AS (SELECT ('0x' || substr(r, 1, 1))::INTEGER AS bucket, ('0x' || substr(r, 2, 15))::BIGINT AS rest
           FROM (SELECT {_rev_sql('"user"')} AS r FROM ({src}))),
z AS (SELECT bucket, max(CASE WHEN rest = 0 THEN 60 ELSE 60 - length(bin(rest)) END) AS reg FROM p GROUP BY 1),
d AS (SELECT b::INTEGER AS bucket, coalesce(reg, 0)::INTEGER AS register FROM range(16) t(b)
      LEFT JOIN z ON z.bucket = t.b)
SELECT bucket, register, greatest(16.0, 16 * pow(2.0, sum(register) OVER () / 16.0)) AS estimate FROM d
"""


CLICK_LOGLOG_DISTINCT_SQL = _loglog_sql(CLICK_PARSE_SQL)
CLICK_LOGLOG_FIRST_10000_SQL = _loglog_sql(
    CLICK_PARSE_SQL.replace("FROM click_lines", "FROM (SELECT * FROM click_lines ORDER BY seq LIMIT 10000)"))

CLICK_LOGLOG_CONVERGENCE_SQL = f"""
WITH c AS (SELECT row_number() OVER (ORDER BY seq) AS rn, {_rev_sql('"user"')} AS r FROM ({CLICK_PARSE_SQL})),
p AS (SELECT (rn - 1) // 200 + 1 AS k, rn, ('0x' || substr(r, 1, 1))::INTEGER AS bucket,
             ('0x' || substr(r, 2, 15))::BIGINT AS rest FROM c),
kb AS (SELECT k, bucket, max(CASE WHEN rest = 0 THEN 60 ELSE 60 - length(bin(rest)) END) AS z
       FROM p GROUP BY ALL),
ks AS (SELECT k, max(rn) AS n_rows FROM p GROUP BY k),
g AS (SELECT ks.k, b AS bucket FROM ks, range(16) t(b)),
run AS (SELECT g.k, g.bucket, coalesce(max(kb.z) OVER (PARTITION BY g.bucket ORDER BY g.k), 0) AS reg
        FROM g LEFT JOIN kb ON kb.k = g.k AND kb.bucket = g.bucket)
SELECT CAST(run.k AS INTEGER) AS checkpoint, n_rows::BIGINT AS n_rows,
       greatest(16.0, 16 * pow(2.0, sum(reg) / 16.0)) AS estimate
FROM run JOIN ks USING (k) GROUP BY run.k, n_rows
"""

BLOOM_BUILD_SQL = f"""
SELECT DISTINCT {_hash_sql('word', 1500)} AS slot, 1500 AS num_slots
FROM ({LEXICON_PARSE_SQL}) WHERE score IN (-4, -5)
"""

BLOOM_FILTER_LINES_SQL = f"""
WITH f AS (SELECT path, CASE WHEN content = '' THEN []::VARCHAR[]
                             WHEN ends_with(content, chr(10)) THEN string_split(content, chr(10))[1:-2]
                             ELSE string_split(content, chr(10)) END AS ls FROM corpus_files),
l AS (SELECT path, unnest(ls) AS line, unnest(generate_series(1, len(ls)))::INTEGER AS line_no FROM f),
t AS (SELECT path, line_no, unnest(string_split(line, ' ')) AS tok FROM l),
bad AS (SELECT DISTINCT path, line_no FROM t WHERE {_hash_sql('tok', 1500)} IN (SELECT slot FROM ({BLOOM_BUILD_SQL})))
SELECT path, line_no, line FROM l ANTI JOIN bad USING (path, line_no)
"""
