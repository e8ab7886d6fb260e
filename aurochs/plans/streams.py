"""Streaming jobs: each reads its table as a stream, runs it to the end of the
available input and returns the final result read back from the job's sink.  Given the ``state`` folder
of an earlier run, a job goes on where that run stopped."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aurochs.operators import sketches as sketch_ops
from aurochs.plans.prices import ANCHOR, OTHER
from aurochs.plans.sketches import SAMPLE_A, SAMPLE_B, bloom_build
from aurochs.session import scratch_path
from aurochs.streaming import jobs
from aurochs.streaming.io import stream_table
from aurochs.streaming.pairs import PairFollower


def _paths(spark: SparkSession, name: str, state: str | None):
    """Sink and checkpoint of a job: under ``state`` if given, so that a later
    call with the same folder resumes, else in a fresh folder."""
    root = state or scratch_path(spark, "streams", name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def stream_word_count(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    out, ckpt = _paths(spark, "word_count", state)
    return jobs.run_word_count(stream_table(spark, data_dir, "corpus_files"), out, ckpt)


def stream_bloom_filter(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    out, ckpt = _paths(spark, "bloom_filter", state)
    bits = sketch_ops.bloom_bits(bloom_build(spark, data_dir))
    return jobs.run_bloom_filter(stream_table(spark, data_dir, "corpus_files"), bits, out, ckpt)


def stream_duplicates_per_user(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    out, ckpt = _paths(spark, "duplicates_per_user", state)
    return jobs.run_duplicates_per_user(stream_table(spark, data_dir, "click_lines"),
                                        SAMPLE_A, SAMPLE_B, out, ckpt)


def stream_loglog_distinct(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    out, ckpt = _paths(spark, "loglog_distinct", state)
    return jobs.run_loglog_distinct(stream_table(spark, data_dir, "click_lines"), out, ckpt)


def stream_error_sources_hourly(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """The five addresses with the most client errors in each hour of the log."""
    sources = jobs.ErrorSources(*_paths(spark, "error_sources", state))
    sources.start(stream_table(spark, data_dir, "access_log_lines")).awaitTermination()
    return sources.result(spark)


def _ticks(spark: SparkSession, data_dir: str, name: str, state: str | None, symbols=None) -> DataFrame:
    out, ckpt = _paths(spark, name, state)
    return jobs.run_daily_ticks(stream_table(spark, data_dir, "price_bars"), out, ckpt, symbols)


def stream_daily_price_avg(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    return jobs.daily_avg(_ticks(spark, data_dir, "daily_price_avg", state))


def stream_sliding_price_avg(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Sliding 10- and 40-day means of the daily ticks."""
    return jobs.sliding_avg(_ticks(spark, data_dir, "sliding_price_avg", state))


def _pair(spark: SparkSession, data_dir: str, name: str, state: str | None) -> PairFollower:
    follower = PairFollower(*_paths(spark, name, state), [(ANCHOR, OTHER)])
    follower.start(stream_table(spark, data_dir, "price_bars")).awaitTermination()
    return follower


def stream_aligned_averages(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Means of two symbols, the second scaled to the first, on their common days."""
    return _pair(spark, data_dir, "aligned_averages", state).averages(spark).drop("anchor", "other")


def stream_trade_signals(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Crossover trades of two symbols, logged as text while the stream runs."""
    return _pair(spark, data_dir, "trade_signals", state).signals(spark).select("day", "symbol", "side", "shares")


STREAM_WORD_COUNT_SQL = """
WITH f AS (SELECT CASE WHEN content = '' THEN []::VARCHAR[]
                       WHEN ends_with(content, chr(10)) THEN string_split(content, chr(10))[1:-2]
                       ELSE string_split(content, chr(10)) END AS ls FROM corpus_files),
l AS (SELECT unnest(ls) AS line FROM f)
SELECT w AS word, count(*) AS n FROM l, unnest(string_split(line, ' ')) AS t(w) GROUP BY 1
"""

_TICKS = """
SELECT Symbol AS symbol, CAST(datetime AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(min({'t': datetime, 'o': open}).o AS DECIMAL(18,4)) AS price
FROM price_bars WHERE datetime IS NOT NULL AND Symbol IS NOT NULL AND open IS NOT NULL
GROUP BY 1, 2
"""

STREAM_DAILY_PRICE_AVG_SQL = f"""
SELECT symbol, CAST(day AS TIMESTAMPTZ) AS window_start, CAST(day + 1 AS TIMESTAMPTZ) AS window_end,
       CAST(price AS DOUBLE) AS avg_price, 1::BIGINT AS n_ticks FROM ({_TICKS})
"""

STREAM_SLIDING_PRICE_AVG_SQL = f"""
WITH t AS ({_TICKS}),
w AS (SELECT symbol, n::INTEGER AS length_days, unnest(generate_series(day - (n - 1), day, INTERVAL 1 DAY)) AS s, price
      FROM t, (VALUES (10), (40)) v(n))
SELECT symbol, length_days, CAST(CAST(s AS DATE) AS TIMESTAMPTZ) AS window_start,
       CAST(CAST(s AS DATE) + length_days AS TIMESTAMPTZ) AS window_end,
       avg(CAST(price AS DOUBLE)) AS avg_price, count(*) AS n_ticks
FROM w GROUP BY symbol, length_days, s
"""


def _aligned_sql() -> str:
    from aurochs.plans.prices import REBASED_TICKS_SQL

    def ma(n: int) -> str:
        return (f"avg(price) OVER (PARTITION BY sym ORDER BY day "
                f"RANGE BETWEEN INTERVAL {n - 1} DAYS PRECEDING AND CURRENT ROW)")

    return f"""
WITH r AS ({REBASED_TICKS_SQL}),
s AS (SELECT 'a' AS sym, day, anchor_price AS price FROM r
      UNION ALL SELECT 'b', day, other_price FROM r WHERE other_price IS NOT NULL),
m AS (SELECT sym, day, price, {ma(1)}::DOUBLE AS ma1, {ma(10)}::DOUBLE AS ma10, {ma(40)}::DOUBLE AS ma40 FROM s)
SELECT a.day, a.ma1 AS a_ma1, a.ma10 AS a_ma10, a.ma40 AS a_ma40,
       b.ma1 AS b_ma1, b.ma10 AS b_ma10, b.ma40 AS b_ma40, a.price AS a_price, b.price AS b_price
FROM m a JOIN m b ON a.day = b.day AND a.sym = 'a' AND b.sym = 'b'
"""


STREAM_ALIGNED_AVERAGES_SQL = f"""
SELECT day, a_ma1, a_ma10, a_ma40, b_ma1, b_ma10, b_ma40 FROM ({_aligned_sql()})
"""

STREAM_TRADE_SIGNALS_SQL = f"""
WITH al AS ({_aligned_sql()}),
f AS (SELECT day, a_ma10 > a_ma40 AS a_up, b_ma10 > b_ma40 AS b_up,
             lag(a_ma10 > a_ma40) OVER (ORDER BY day) AS a_prev, lag(b_ma10 > b_ma40) OVER (ORDER BY day) AS b_prev,
             CAST(a_price * 10000 AS HUGEINT) AS au, CAST(b_price * 10000 AS HUGEINT) AS bu FROM al)
SELECT day, 'XAAA' AS symbol, CASE WHEN a_up THEN 'buy' ELSE 'sell' END AS side,
       CAST(1000 AS DECIMAL(18,2)) AS shares
FROM f WHERE a_prev IS NOT NULL AND a_up <> a_prev
UNION ALL
SELECT day, 'XAAB', CASE WHEN b_up THEN 'buy' ELSE 'sell' END,
       CASE WHEN bu <> 0 THEN CAST(((au * 100000 * 2 + bu) // (2 * bu)) AS DECIMAL(38,0)) / 100 END::DECIMAL(18,2)
FROM f WHERE b_prev IS NOT NULL AND b_up <> b_prev
"""
