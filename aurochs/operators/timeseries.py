"""Price-series jobs: ingest ranges, range filter, profile, fingerprint,
daily ticks, rebasing, calendar-day moving averages and crossover signals.

Windows are per symbol and ordered by day; a symbol's daily series is small
(one row per trading day), so the per-symbol sort is bounded whatever the bar
volume.  Means are compared exactly (decimal sums cross-multiplied by counts)
so signals do not depend on floating-point rounding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aurochs.functions.datetime import (add_days_exact, format_utc, instant_steps, utc_day,
                                       utc_midnight)
from aurochs.functions.numeric import round_half_away_div

UTC = dt.timezone.utc
BAR_COLUMNS = ["datetime", "open", "high", "low", "close", "volume", "Symbol"]
PRICE = "decimal(18,4)"


def utc_instant(text: str) -> Column:
    """A timestamp literal for a UTC wall-clock string ``yyyy-MM-dd[ HH:mm[:ss]]``."""
    fmt = {10: "%Y-%m-%d", 16: "%Y-%m-%d %H:%M", 19: "%Y-%m-%d %H:%M:%S"}[len(text)]
    return F.lit(dt.datetime.strptime(text, fmt).replace(tzinfo=UTC))


def bars_in_range(bars: DataFrame, lo: str, hi: str, ts: str = "datetime") -> DataFrame:
    """Bars with ``lo <= ts <= hi`` (UTC, both inclusive); pushed to the scan."""
    return bars.where(F.col(ts).between(utc_instant(lo), utc_instant(hi)))


def dedupe_bars(bars: DataFrame) -> DataFrame:
    """Bars that differ in at least one column (nulls compare equal)."""
    return bars.dropDuplicates(BAR_COLUMNS)


def series_profile(bars: DataFrame) -> DataFrame:
    """Distinct symbols (sorted), first and last bar time, row count."""
    return bars.agg(F.array_sort(F.collect_set("Symbol")).alias("symbols"),
                    F.min("datetime").alias("first_ts"), F.max("datetime").alias("last_ts"),
                    F.count(F.lit(1)).alias("n_rows"))


def fingerprint(bars: DataFrame) -> DataFrame:
    """Order-independent MD5 of the distinct ``(datetime, Symbol)`` pairs.

    Each UTC day's sorted ``yyyy-MM-dd HH:mm:ss SYMBOL`` lines are digested
    separately; the fingerprint digests the sorted ``day digest`` lines.  The
    per-day groups bound the work of any one task to one day of pairs."""
    pairs = (bars.where(F.col("Symbol").isNotNull() & F.col("datetime").isNotNull())
             .select("datetime", "Symbol").distinct()
             .select(format_utc(F.col("datetime"), "yyyy-MM-dd").alias("day"),
                     F.concat_ws(" ", format_utc(F.col("datetime"), "yyyy-MM-dd HH:mm:ss"),
                                 F.col("Symbol")).alias("line")))
    days = (pairs.groupBy("day")
            .agg(F.md5(F.array_join(F.array_sort(F.collect_list("line")), "\n")).alias("digest"),
                 F.count(F.lit(1)).alias("n")))
    return days.agg(
        F.md5(F.array_join(F.array_sort(F.collect_list(F.concat_ws(" ", "day", "digest"))), "\n"))
        .alias("fingerprint"),
        F.count(F.lit(1)).alias("n_days"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_pairs"))


def ingest_ranges(symbols: DataFrame, start: str, end: str, step_days: int = 182,
                  symbol: str = "Symbol") -> DataFrame:
    """Consecutive half-open request ranges per symbol: starts every
    ``step_days`` while before ``end``, the last range clipped to ``end``."""
    s, e = utc_instant(start), utc_instant(end)
    starts = instant_steps(s, e, step_days)
    return (symbols.select(F.col(symbol).alias("symbol")).where(F.col("symbol").isNotNull()).distinct()
            .select("symbol", F.posexplode(starts).alias("_i", "range_start"))
            .select("symbol", (F.col("_i") + 1).cast("int").alias("range_no"), "range_start",
                    F.least(add_days_exact(F.col("range_start"), step_days), e).alias("range_end")))


def daily_open(bars: DataFrame) -> DataFrame:
    """One price per symbol and UTC day: the open of the day's first bar
    (smallest open among bars at that time), as a 4-place decimal."""
    valid = bars.where(F.col("datetime").isNotNull() & F.col("Symbol").isNotNull()
                       & F.col("open").isNotNull())
    first = (valid.groupBy(F.col("Symbol").alias("symbol"), utc_day(F.col("datetime")).alias("day"))
             .agg(F.min(F.struct("datetime", "open")).alias("_f")))
    return first.select("symbol", "day", F.col("_f.open").cast(PRICE).alias("price"))


def window_sums(ticks: DataFrame, days: int, price: str = "price"):
    """Sum and count of each symbol's prices over the trailing ``days``
    calendar days (days d-N+1..d)."""
    w = (Window.partitionBy("symbol").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return F.sum(price).over(w), F.count(price).over(w)


def moving_averages(ticks: DataFrame, days=(1, 10, 40), keep_sums: bool = False) -> DataFrame:
    """``ma<N>`` per symbol and trading day for each window length."""
    out = ticks
    for n in days:
        s, c = window_sums(ticks, n)
        out = out.withColumn(f"_s{n}", s).withColumn(f"_c{n}", c)
    cols = ["symbol", "day"] + [(F.col(f"_s{n}").cast("double") / F.col(f"_c{n}")).alias(f"ma{n}")
                                for n in days]
    if keep_sums:
        cols += [f"_s{n}" for n in days] + [f"_c{n}" for n in days]
    return out.select(*cols)


def crossover_signals(ticks: DataFrame, short: int = 10, long: int = 40) -> DataFrame:
    """``(symbol, day, side)``: buy when the short mean rises strictly above
    the long one, sell when it stops being above; the first day gives nothing."""
    ma = moving_averages(ticks, (short, long), keep_sums=True)
    above = (F.col(f"_s{short}") * F.col(f"_c{long}")) > (F.col(f"_s{long}") * F.col(f"_c{short}"))
    prev = F.lag("_above").over(Window.partitionBy("symbol").orderBy("day"))
    return (ma.withColumn("_above", above).withColumn("_prev", prev)
            .where(F.col("_prev").isNotNull() & (F.col("_above") != F.col("_prev")))
            .select("symbol", "day", F.when(F.col("_above"), "buy").otherwise("sell").alias("side")))


def backtest(ticks: DataFrame, lot: int = 1000) -> DataFrame:
    """What following the crossover signals earns per symbol, as ``(symbol,
    n_buys, profit, hold_profit)``.

    Each buy takes ``lot`` shares at the day's price, and the next signal, always
    a sell, gives them back; shares still held count at the last price.  A sell
    without shares does nothing.  ``hold_profit`` is that of holding ``lot``
    shares from the first day to the last.  There are no fees, and amounts are
    exact."""
    span = ticks.groupBy("symbol").agg(F.min_by("price", "day").alias("first"), F.max_by("price", "day").alias("last"))
    signals = crossover_signals(ticks).join(ticks, ["symbol", "day"])
    next_price = F.lead("price").over(Window.partitionBy("symbol").orderBy("day"))
    buys = signals.withColumn("sold", next_price).where(F.col("side") == "buy")
    gain = F.coalesce("sold", "last") - F.col("price")
    money = "decimal(18,2)"
    return (span.join(buys.select("symbol", "price", "sold"), "symbol", "left").groupBy("symbol", "first", "last")
            .agg(F.count("price").alias("n_buys"), F.coalesce(F.sum(gain), F.lit(0)).alias("gain"))
            .select("symbol", "n_buys", (F.col("gain") * lot).cast(money).alias("profit"),
                    ((F.col("last") - F.col("first")) * lot).cast(money).alias("hold_profit")))


def rebase(ticks: DataFrame, anchor: str, other: str) -> DataFrame:
    """Anchor prices per anchor trading day beside the other symbol's price
    scaled to equal the anchor on the anchor's first day:
    ``(day, anchor_price, other_price)``.

    ``other_price = other * anchor[f] / other[f]`` is computed exactly in
    units of 0.0001 and rounded halves away from zero."""
    a = ticks.where(F.col("symbol") == anchor).select(
        F.lit(f"{anchor}/{other}").alias("pair"), "day", F.col("price").alias("anchor_price"))
    o = ticks.where(F.col("symbol") == other).select("day", F.col("price").alias("_o"))
    series = Window.partitionBy("pair").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    joined = (a.join(o, "day", "left")
              .withColumn("_af", F.first("anchor_price").over(series))
              .withColumn("_of", F.first("_o").over(series)))
    units = F.lit(10000)
    num = (F.col("_o") * units).cast("decimal(38,0)") * (F.col("_af") * units).cast("decimal(38,0)")
    den = (F.col("_of") * units).cast("decimal(38,0)")
    scaled = (round_half_away_div(num, den).cast("decimal(38,0)") / 10000).cast(PRICE)
    return joined.select("day", "anchor_price", scaled.alias("other_price"))


def tick_lines(rebased: DataFrame) -> DataFrame:
    """``yyyy-MM-dd TAB anchor TAB other`` lines (4 decimals) for days with both."""
    both = rebased.where(F.col("anchor_price").isNotNull() & F.col("other_price").isNotNull())
    return both.select("day", F.concat_ws("\t", F.date_format("day", "yyyy-MM-dd"),
                                          F.col("anchor_price").cast(PRICE).cast("string"),
                                          F.col("other_price").cast(PRICE).cast("string")).alias("line"))


def parse_tick_lines(lines: DataFrame, symbols: list[str], line: str = "line") -> DataFrame:
    """Tab-separated ``date, price per symbol`` lines as ``(symbol, ts, price)``
    with ``ts`` at 00:00 UTC; a bad date drops the line, a bad price its row."""
    f = F.split(F.col(line), "\t", -1)
    day = F.when(F.get(f, 0).rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(F.get(f, 0), "yyyy-MM-dd"))
    entries = F.array(*[F.struct(F.lit(s).alias("symbol"), F.get(f, i + 1).try_cast(PRICE).alias("price"))
                        for i, s in enumerate(symbols)])
    return (lines.select(day.alias("_d"), F.inline(entries))
            .where(F.col("_d").isNotNull() & F.col("price").isNotNull())
            .select("symbol", utc_midnight(F.col("_d")).alias("ts"), "price"))


BAR_SCHEMA = ("datetime timestamp, open double, high double, low double, close double, "
              "volume bigint, Symbol string")


def load_ranges(ranges: DataFrame, fetch, schema: str = BAR_SCHEMA) -> DataFrame:
    """Load every request range with the caller's ``fetch(symbol, start, end)``
    (returning a pandas frame of bars), tagging rows with the symbol.  Ranges
    are spread over tasks, so requests run in parallel."""
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]

    def run(batches):
        for pdf in batches:
            for sym, start, end in zip(pdf["symbol"], pdf["range_start"], pdf["range_end"]):
                got = fetch(sym, start, end)
                if got is not None and len(got):
                    got = got.copy()
                    got["Symbol"] = sym
                    yield got[cols]

    return ranges.select("symbol", "range_start", "range_end").mapInPandas(run, schema)


def align_series(ticks: DataFrame, symbols: list[str]) -> DataFrame:
    """One price column per symbol on the first symbol's trading days."""
    first_days = ticks.where(F.col("symbol") == symbols[0]).select("day")
    wide = ticks.groupBy("day").pivot("symbol", symbols).agg(F.min("price"))
    return wide.join(first_days, "day", "left_semi")
