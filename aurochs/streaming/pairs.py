"""Averages and crossover trades of symbol pairs, followed day by day in a stream.

The stream keeps the first bar of every symbol's open days as its state.  Each
micro-batch leaves, for every pair, the prices of the last 40 days and the pair's first
prices to the next one.  A closed day is folded in once, so no batch reads earlier
prices again.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from aurochs.functions.datetime import utc_day
from aurochs.streaming.io import BatchSink, latest_batch, open_state, start_stream
from aurochs.streaming.jobs import daily_tick_stream, schema_of

SPANS = (1, 10, 40)
LOT = 1000
MEANS = [f"{side}_ma{n}" for side in "ab" for n in SPANS]
DAY_COLUMNS = ["day", *MEANS, "a_side", "b_side", "b_cents"]
DAY_TYPES = [IntegerType(), *[DoubleType()] * len(MEANS), StringType(), StringType(), LongType()]
STATE = {"a_first": LongType(), "b_first": LongType(), "days_kept": ArrayType(IntegerType()), "a": ArrayType(LongType()),
         "b": ArrayType(LongType()), "a_above": BooleanType(), "b_above": BooleanType()}
STATE_COLUMNS = list(STATE)
DAY = StructType([StructField(name, kind) for name, kind in zip(DAY_COLUMNS, DAY_TYPES)])
PAIR_SCHEMA = StructType([StructField(name, kind) for name, kind in {
    "anchor": StringType(), "other": StringType(), "days": ArrayType(DAY), **STATE}.items()])
LINE = r"^\((\S+) (\S+) (\S+) shares (.*)\)$"


def nearest(num: int, den: int) -> int | None:
    """The integer nearest to ``num / den``, halves away from zero; None for ``den`` 0."""
    if den == 0:
        return None
    size = (2 * abs(num) + abs(den)) // (2 * abs(den))
    return size if (num < 0) == (den < 0) else -size


def follow(state: tuple | None, ticks: list[tuple[int, bool, int]]) -> tuple[list[tuple], tuple]:
    """Rows (``DAY_COLUMNS``) of the days in ``ticks`` on which both symbols have a price,
    and the state after them.

    A tick is ``(day, whether it is the anchor's, price in units of 0.0001)``.  Days must
    be later than those in ``state``.  Days without a price of the anchor don't count.  The
    other symbol (b) is scaled to equal the anchor (a) on the anchor's first day."""
    a_first, b_first, *kept, a_above, b_above = state or (None, None, [], [], [], None, None)
    recent, above, rows = list(zip(*kept)), (a_above, b_above), []
    days: dict[int, dict[bool, int]] = {}
    for day, is_anchor, price in ticks:
        days.setdefault(day, {})[is_anchor] = price
    for day in sorted(d for d, prices in days.items() if True in prices):
        a, b = days[day][True], days[day].get(False)
        if a_first is None:
            a_first, b_first = a, b
        b = nearest(b * a_first, b_first) if b is not None and b_first is not None else None
        recent = [r for r in recent if r[0] > day - SPANS[-1]] + [(day, a, b)]
        if b is None:
            continue
        sums = []
        for side in (1, 2):
            for n in SPANS:
                prices = [r[side] for r in recent if r[0] > day - n and r[side] is not None]
                sums.append((sum(prices), len(prices)))
        now = tuple(short[0] * long[1] > long[0] * short[1] for short, long in (sums[1:3], sums[4:6]))
        sides = [None if was in (None, is_) else "buy" if is_ else "sell" for was, is_ in zip(above, now)]
        rows.append((day, *[total / 10000 / count for total, count in sums], *sides, nearest(LOT * 100 * a, b)))
        above = now
    return rows, (a_first, b_first, *([r[i] for r in recent] for i in range(3)), *above)


def _pair_ticks(ticks: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Each ``(symbol, day, price)`` once for every pair that its symbol belongs to."""
    known = F.array(*[F.struct(F.lit(a).alias("anchor"), F.lit(b).alias("other")) for a, b in pairs])
    mine = F.filter(known, lambda p: (p["anchor"] == F.col("symbol")) | (p["other"] == F.col("symbol")))
    return (ticks.where(F.col("price").isNotNull()).select("symbol", "day", "price", F.inline(mine))
            .select("anchor", "other", F.unix_date("day").alias("day"), (F.col("symbol") == F.col("anchor")).alias("is_anchor"),
                    (F.col("price") * 10000).cast("bigint").alias("units")))


def _advance(ticks: DataFrame, states: DataFrame) -> DataFrame:
    """One row per pair: its new ``days`` and the state after them."""
    def step(key: tuple, ticks: pa.Table, states: pa.Table) -> pa.Table:
        before = [tuple(s[c] for c in STATE_COLUMNS) for s in states.to_pylist()]
        rows, after = follow(before[0] if before else None,
                             [(t["day"], t["is_anchor"], t["units"]) for t in ticks.to_pylist()])
        days = [dict(zip(DAY_COLUMNS, row)) for row in rows]
        pair = dict(zip(("anchor", "other"), (k.as_py() for k in key)))
        return pa.Table.from_pylist([pair | {"days": days} | dict(zip(STATE_COLUMNS, after))], arrow_schema)

    arrow_schema = to_arrow_schema(PAIR_SCHEMA)
    return (ticks.groupBy("anchor", "other").cogroup(states.groupBy("anchor", "other")).applyInArrow(step, PAIR_SCHEMA))


class PairFollower:
    """Follows ``pairs`` of ``(anchor, other)`` symbols through a stream of price bars.
    Each pair trades on its own, so an anchor of two pairs is traded twice.

    A day closes 40 days after its end.  Every micro-batch folds the days that closed in
    it into the state that the batch before left, stores both, and appends the days'
    trades to a text log as ``(yyyy-MM-dd side N shares SYMBOL)`` lines.  Each batch has
    its own folder, so a replayed batch leaves one copy.  ``start`` follows the source
    until stopped or, without ``every``, to the end of the input at hand; later starts
    with the same folders go on from there.

    ``averages`` and ``signals`` add the days still open; read them while the stream is
    stopped."""

    def __init__(self, out: str, checkpoint: str, pairs: list[tuple[str, str]]):
        self.steps = BatchSink(os.path.join(out, "pairs"), PAIR_SCHEMA)
        self.log = BatchSink(os.path.join(out, "log"), schema_of("value string"), "text")
        self.checkpoint, self.pairs = checkpoint, pairs

    def start(self, bars: DataFrame, every: str | None = None) -> StreamingQuery:
        for sink in (self.steps, self.log):
            sink.init(bars.sparkSession)
        symbols = sorted({symbol for pair in self.pairs for symbol in pair})
        return start_stream(daily_tick_stream(bars, symbols), self.checkpoint, every=every, foreach_batch=self.write)

    def write(self, closed: DataFrame, batch_id: int) -> None:
        spark = closed.sparkSession
        before = self.steps.read_batch(spark, batch_id - 1).drop("days")
        self.steps.write(_advance(_pair_ticks(closed, self.pairs), before), batch_id)
        self.log.write(_trades(self.steps.read_batch(spark, batch_id)).select(F.format_string(
            "(%s %s %s shares %s)", F.col("day").cast("string"), "side", F.col("shares").cast("string"), "symbol")
            .alias("value")), batch_id)

    def _open_days(self, spark: SparkSession) -> DataFrame:
        """The pairs with the days that still take in bars, from the stream's state."""
        ticks = open_state(spark, self.checkpoint).select(
            F.col("key.symbol").alias("symbol"), utc_day(F.col("key.window.start")).alias("day"),
            F.col("value.min.open").cast("decimal(18,4)").alias("price"))
        return _advance(_pair_ticks(ticks, self.pairs), latest_batch(self.steps.read(spark).drop("days")))

    def averages(self, spark: SparkSession) -> DataFrame:
        """1-, 10- and 40-day means of both symbols (a: anchor, b: other, rebased) on the
        days on which both have a price."""
        rows = self.steps.read(spark).drop("batch_id").unionByName(self._open_days(spark))
        return (rows.select("anchor", "other", F.inline("days"))
                .select("anchor", "other", F.date_from_unix_date("day").alias("day"), *MEANS))

    def signals(self, spark: SparkSession) -> DataFrame:
        """Trades ``(day, symbol, side, shares)``: those in the log and those of open days."""
        day, side, shares, symbol = (F.regexp_extract("value", LINE, i) for i in (1, 2, 3, 4))
        return _trades(self._open_days(spark)).unionByName(self.log.read(spark).select(
            day.cast("date").alias("day"), symbol.alias("symbol"), side.alias("side"),
            shares.try_cast("decimal(18,2)").alias("shares")))


def _trades(pairs: DataFrame) -> DataFrame:
    """Buy when a symbol's 10-day mean rises strictly above its 40-day mean, sell when it
    stops being above.  The anchor trades 1000 shares, the other the same value."""
    money = "decimal(18,2)"
    trades = F.array(
        F.struct(F.col("anchor").alias("symbol"), F.col("a_side").alias("side"), F.lit(LOT).cast(money).alias("shares")),
        F.struct(F.col("other").alias("symbol"), F.col("b_side").alias("side"),
                 (F.col("b_cents").cast("decimal(20,0)") / 100).cast(money).alias("shares")))
    return (pairs.select("anchor", "other", F.inline("days"))
            .select(F.date_from_unix_date("day").alias("day"), F.inline(trades)).where(F.col("side").isNotNull()))
