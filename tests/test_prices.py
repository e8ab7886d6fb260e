import datetime as dt
from decimal import Decimal

from aurochs.operators import timeseries as ops
from aurochs.plans import prices as plans
from tests.compare import assert_same_rows, duck_rows


def test_crossover_small_windows(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 7)]
    prices = [10, 10, 13, 13, 7, 7]
    ticks = spark.createDataFrame([("S", d, Decimal(p)) for d, p in zip(days, prices)],
                                  "symbol string, day date, price decimal(18,4)")
    rows = ops.crossover_signals(ticks, 2, 3).orderBy("day").collect()
    assert [(r.day.day, r.side) for r in rows] == [(3, "buy"), (5, "sell")]


def test_ingest_ranges_count(spark):
    syms = spark.createDataFrame([("XAAA",), ("XAAB",), (None,)], "Symbol string")
    rows = ops.ingest_ranges(syms, "2020-01-01 08:00", "2024-06-30 22:00").collect()
    assert len(rows) == 20
    last = max(rows, key=lambda r: r.range_no)
    assert last.range_no == 10 and last.range_end.replace(tzinfo=None) <= dt.datetime(2024, 6, 30, 22)


def test_rebase_round_trip(spark, sf001):
    lines = plans.tick_lines_parse(spark, sf001)
    rebased = plans.rebased_ticks(spark, sf001).where("other_price is not null").collect()
    first = min(rebased, key=lambda r: r.day)
    assert first.other_price == first.anchor_price
    assert lines.count() == 2 * len(rebased)


def test_against_sql(spark, sf001):
    cases = [
        (plans.price_bars_in_range, plans.PRICE_BARS_IN_RANGE_SQL),
        (plans.price_series_profile, plans.PRICE_SERIES_PROFILE_SQL),
        (plans.price_fingerprint, plans.PRICE_FINGERPRINT_SQL),
        (plans.price_ingest, plans.PRICE_INGEST_SQL),
        (plans.price_ingest_ranges, plans.PRICE_INGEST_RANGES_SQL),
        (plans.daily_open_ticks, plans.DAILY_OPEN_TICKS_SQL),
        (plans.price_moving_averages, plans.PRICE_MOVING_AVERAGES_SQL),
        (plans.price_crossover_signals, plans.PRICE_CROSSOVER_SIGNALS_SQL),
        (plans.rebased_ticks, plans.REBASED_TICKS_SQL),
        (plans.tick_feed_lines, plans.TICK_FEED_LINES_SQL),
        (plans.tick_lines_parse, plans.TICK_LINES_PARSE_SQL),
    ]
    for job, sql in cases:
        try:
            assert_same_rows(job(spark, sf001).collect(), duck_rows(sql, sf001))
        except AssertionError as e:
            raise AssertionError(f"{job.__name__}: {e}") from e
