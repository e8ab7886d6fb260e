"""Price-series jobs over ``price_bars`` (15-minute bars of many symbols)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurochs.operators import timeseries as ops
from aurochs.sources.sinks import sink_csv, sink_text
from aurochs.sources.tables import read_table

FINGERPRINT_FROM, FINGERPRINT_TO = "2020-01-01 00:00:00", "2024-06-30 00:00:00"
INGEST_START, INGEST_END, INGEST_STEP_DAYS = "2020-01-01 08:00", "2024-06-30 22:00", 7 * 26
ANCHOR, OTHER = "XAAA", "XAAB"


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars")


def price_bars_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bars_in_range(bars(spark, data_dir), FINGERPRINT_FROM, FINGERPRINT_TO)


def price_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.series_profile(bars(spark, data_dir))


def price_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fingerprint(price_bars_in_range(spark, data_dir))


def price_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Distinct bars; ``out`` receives ``bars/`` as CSV and ``fingerprint/`` as one line."""
    result = ops.dedupe_bars(bars(spark, data_dir))
    if out:
        sink_csv(result, f"{out}/bars")
        fp = ops.fingerprint(ops.bars_in_range(result, FINGERPRINT_FROM, FINGERPRINT_TO))
        sink_text(fp, f"{out}/fingerprint", "fingerprint", single_file=True)
    return result


def price_ingest_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ingest_ranges(bars(spark, data_dir), INGEST_START, INGEST_END, INGEST_STEP_DAYS)


def daily_open_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_open(bars(spark, data_dir))


def price_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.moving_averages(daily_open_ticks(spark, data_dir))


def price_crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.crossover_signals(daily_open_ticks(spark, data_dir))


def price_signal_backtest(spark: SparkSession, data_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """Profit of the crossover signals beside that of holding, for the given
    symbols or all."""
    chosen = bars(spark, data_dir)
    if symbols is not None:
        chosen = chosen.where(F.col("Symbol").isin(symbols))
    return ops.backtest(ops.daily_open(chosen))


def rebased_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rebase(daily_open_ticks(spark, data_dir), ANCHOR, OTHER)


def tick_feed_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    result = ops.tick_lines(rebased_ticks(spark, data_dir))
    if out:
        sink_text(result.orderBy("day"), out, "line", single_file=True)
    return result


def tick_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_tick_lines(tick_feed_lines(spark, data_dir), [ANCHOR, OTHER])


PRICE_BARS_IN_RANGE_SQL = """
SELECT * FROM price_bars
WHERE datetime BETWEEN TIMESTAMPTZ '2020-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-06-30 00:00:00+00'
"""

PRICE_SERIES_PROFILE_SQL = """
SELECT list_sort(list(DISTINCT Symbol) FILTER (WHERE Symbol IS NOT NULL)) AS symbols,
       min(datetime) AS first_ts, max(datetime) AS last_ts, count(*) AS n_rows FROM price_bars
"""

PRICE_FINGERPRINT_SQL = f"""
WITH p AS (SELECT DISTINCT datetime, Symbol FROM ({PRICE_BARS_IN_RANGE_SQL}) WHERE Symbol IS NOT NULL),
l AS (SELECT strftime(datetime AT TIME ZONE 'UTC', '%Y-%m-%d') AS day,
             strftime(datetime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || ' ' || Symbol AS line FROM p),
d AS (SELECT day, md5(string_agg(line, chr(10) ORDER BY line)) AS digest, count(*) AS n FROM l GROUP BY day)
SELECT md5(string_agg(day || ' ' || digest, chr(10) ORDER BY day)) AS fingerprint,
       count(*) AS n_days, coalesce(sum(n), 0)::BIGINT AS n_pairs FROM d
"""

PRICE_INGEST_SQL = "SELECT DISTINCT * FROM price_bars"

PRICE_INGEST_RANGES_SQL = """
WITH s AS (SELECT DISTINCT Symbol AS symbol FROM price_bars WHERE Symbol IS NOT NULL),
r AS (SELECT symbol, unnest(generate_series(1, 100)) AS range_no FROM s),
t AS (SELECT symbol, range_no::INTEGER AS range_no,
             TIMESTAMPTZ '2020-01-01 08:00:00+00' + (range_no - 1) * INTERVAL 182 DAYS AS range_start FROM r)
SELECT symbol, range_no, range_start,
       least(range_start + INTERVAL 182 DAYS, TIMESTAMPTZ '2024-06-30 22:00:00+00') AS range_end
FROM t WHERE range_start < TIMESTAMPTZ '2024-06-30 22:00:00+00'
"""

DAILY_OPEN_TICKS_SQL = """
SELECT Symbol AS symbol, CAST(datetime AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(min({'t': datetime, 'o': open}).o AS DECIMAL(18,4)) AS price
FROM price_bars WHERE datetime IS NOT NULL AND Symbol IS NOT NULL AND open IS NOT NULL
GROUP BY 1, 2
"""


def _ma(n: int) -> str:
    return (f"avg(price) OVER (PARTITION BY symbol ORDER BY day "
            f"RANGE BETWEEN INTERVAL {n - 1} DAYS PRECEDING AND CURRENT ROW)")


PRICE_MOVING_AVERAGES_SQL = f"""
SELECT symbol, day, {_ma(1)}::DOUBLE AS ma1, {_ma(10)}::DOUBLE AS ma10, {_ma(40)}::DOUBLE AS ma40
FROM ({DAILY_OPEN_TICKS_SQL})
"""

PRICE_CROSSOVER_SIGNALS_SQL = f"""
WITH m AS (SELECT symbol, day, {_ma(10)} > {_ma(40)} AS above FROM ({DAILY_OPEN_TICKS_SQL})),
l AS (SELECT *, lag(above) OVER (PARTITION BY symbol ORDER BY day) AS prev FROM m)
SELECT symbol, day, CASE WHEN above THEN 'buy' ELSE 'sell' END AS side
FROM l WHERE prev IS NOT NULL AND above <> prev
"""

REBASED_TICKS_SQL = f"""
WITH t AS ({DAILY_OPEN_TICKS_SQL}),
a AS (SELECT day, price AS anchor_price FROM t WHERE symbol = 'XAAA'),
o AS (SELECT day, price AS o FROM t WHERE symbol = 'XAAB'),
f AS (SELECT a.anchor_price AS af, o.o AS of FROM a LEFT JOIN o USING (day) ORDER BY day LIMIT 1)
SELECT a.day, a.anchor_price,
       CAST(round(CAST(o.o AS DECIMAL(38,12)) * f.af / f.of, 4) AS DECIMAL(18,4)) AS other_price
FROM a LEFT JOIN o USING (day), f
"""

TICK_FEED_LINES_SQL = f"""
SELECT day, strftime(day, '%Y-%m-%d') || chr(9) || CAST(anchor_price AS VARCHAR) || chr(9)
            || CAST(other_price AS VARCHAR) AS line
FROM ({REBASED_TICKS_SQL}) WHERE anchor_price IS NOT NULL AND other_price IS NOT NULL
"""

TICK_LINES_PARSE_SQL = f"""
WITH r AS ({REBASED_TICKS_SQL} )
SELECT 'XAAA' AS symbol, CAST(day AS TIMESTAMPTZ) AS ts, anchor_price AS price FROM r
WHERE anchor_price IS NOT NULL AND other_price IS NOT NULL
UNION ALL
SELECT 'XAAB', CAST(day AS TIMESTAMPTZ), other_price FROM r
WHERE anchor_price IS NOT NULL AND other_price IS NOT NULL
"""
