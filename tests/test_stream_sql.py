"""Streaming results against their SQL statements at the small scale."""

from aurochs.plans import streams
from tests.compare import assert_same_rows, duck_rows


def test_stream_sql(spark, sf001):
    for job, sql in [(streams.stream_word_count, streams.STREAM_WORD_COUNT_SQL),
                     (streams.stream_daily_price_avg, streams.STREAM_DAILY_PRICE_AVG_SQL),
                     (streams.stream_sliding_price_avg, streams.STREAM_SLIDING_PRICE_AVG_SQL)]:
        try:
            assert_same_rows(job(spark, sf001).collect(), duck_rows(sql, sf001))
        except AssertionError as e:
            raise AssertionError(f"{job.__name__}: {e}") from e


def test_pair_stream_sql(spark, sf001):
    for job, sql in [(streams.stream_aligned_averages, streams.STREAM_ALIGNED_AVERAGES_SQL),
                     (streams.stream_trade_signals, streams.STREAM_TRADE_SIGNALS_SQL)]:
        try:
            assert_same_rows(job(spark, sf001).collect(), duck_rows(sql, sf001))
        except AssertionError as e:
            raise AssertionError(f"{job.__name__}: {e}") from e
