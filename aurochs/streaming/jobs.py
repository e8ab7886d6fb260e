"""Streaming jobs.  Each ``*_stream`` function turns a streaming input into the
stateful streaming DataFrame; each ``run_*`` function drives it to the end of
the available input with a checkpoint and returns the result read back from
its sink.  Calling ``run_*`` again with the same folders resumes from the
checkpoint: already counted input is not counted again.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from aurochs.functions.datetime import utc_day, utc_midnight
from aurochs.functions.text import tokenize
from aurochs.operators import sketches
from aurochs.operators.timeseries import PRICE
from aurochs.operators.weblogs import timed_client_errors, top_per_hour
from aurochs.sources.text import corpus_lines
from aurochs.streaming.io import (BatchSink, latest_batch, latest_per_key, open_state, run_available,
                                  start_stream)

LATENESS = "40 days"

_TYPES = {"string": StringType(), "bigint": LongType(), "int": IntegerType(), "date": DateType(),
          "timestamp": TimestampType(), "decimal(18,4)": DecimalType(18, 4),
          "decimal(18,2)": DecimalType(18, 2)}


def schema_of(ddl: str) -> StructType:
    """A StructType from ``name type, ...`` (built without a running session)."""
    fields = [f.strip().split(" ", 1) for f in re.split(r",\s*(?![^()]*\))", ddl)]
    return StructType([StructField(n, _TYPES[t.strip()]) for n, t in fields])


# ------------------------------------------------------------------ word count

def word_count_stream(files: DataFrame) -> DataFrame:
    """Running counts of single-space tokens over the files' lines."""
    lines = corpus_lines(files)
    return (lines.select(F.explode(tokenize(F.col("line"), "space")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def run_word_count(files: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Complete mode: the full count table is written after every batch."""
    spark = files.sparkSession
    sink = BatchSink(out, schema_of("word string, n bigint"))
    sink.init(spark)
    run_available(word_count_stream(files), checkpoint, output_mode="complete", foreach_batch=sink)
    return latest_batch(sink.read(spark))


# ---------------------------------------------------------------- Bloom filter

def run_bloom_filter(files: DataFrame, bits: str, out: str, checkpoint: str) -> DataFrame:
    """Kept lines appended to a file sink (exactly once through its log)."""
    kept = sketches.bloom_screen(files, bits)
    run_available(kept, checkpoint, output_mode="append", path=out)
    return files.sparkSession.read.parquet(out)


# ------------------------------------------------------- clicks: repeats, sketch

def query_counts_stream(click_lines: DataFrame, a: int, b: int) -> DataFrame:
    """Per sampled (user, query) pair, its running click count (the state)."""
    clicks = sketches.sample_by_key(sketches.parse_clicks(click_lines), "user", a, b)
    return clicks.groupBy("user", "query").agg(F.count(F.lit(1)).alias("n"))


def run_duplicates_per_user(click_lines: DataFrame, a: int, b: int, out: str,
                            checkpoint: str) -> DataFrame:
    """Update mode: changed pair counts per batch; the summary is finished on
    the sink (each pair's latest count)."""
    spark = click_lines.sparkSession
    sink = BatchSink(out, schema_of("user string, query string, n bigint"))
    sink.init(spark)
    run_available(query_counts_stream(click_lines, a, b), checkpoint, output_mode="update",
                  foreach_batch=sink)
    pairs = latest_per_key(sink.read(spark), ["user", "query"])
    per_user = (pairs.groupBy("user").agg(F.sum("n").alias("clicks"),
                                          F.count(F.lit(1)).alias("distinct_queries"))
                .withColumn("repeats", F.col("clicks") - F.col("distinct_queries")))
    return sketches.summarize_repeats(per_user)


def loglog_stream(click_lines: DataFrame) -> DataFrame:
    """The 16 registers as streaming state (merged by maximum)."""
    pts = sketches.loglog_points(sketches.parse_clicks(click_lines))
    return pts.groupBy("bucket").agg(F.max("zeros").alias("register"))


def run_loglog_distinct(click_lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    spark = click_lines.sparkSession
    sink = BatchSink(out, schema_of("bucket int, register int"))
    sink.init(spark)
    run_available(loglog_stream(click_lines), checkpoint, output_mode="complete", foreach_batch=sink,
                  state_partitions=sketches.LOGLOG_BUCKETS)
    return sketches.loglog_estimate(sketches.dense_registers(spark, latest_batch(sink.read(spark))))


# ------------------------------------------------------------------- log errors

class ErrorSources:
    """The addresses that cause the most client errors, hour by hour.

    The stream keeps one count per hour and address as state and gives an hour's
    counts out once no line of it is expected any more, ``lateness`` after its end.
    Its ranking then goes to the sink, one partition per micro-batch, so a replayed
    batch leaves one copy.  ``start`` follows the source until stopped or, without
    ``every``, to the end of the input at hand; later starts with the same folders
    go on from there."""

    def __init__(self, out: str, checkpoint: str, k: int = 5, lateness: str = "6 hours"):
        self.sink = BatchSink(out, schema_of("hour timestamp, rank int, ip string, n bigint"))
        self.checkpoint, self.k, self.lateness = checkpoint, k, lateness

    def counts(self, lines: DataFrame, line: str = "line") -> DataFrame:
        return (timed_client_errors(lines, line).withWatermark("served_at", self.lateness)
                .groupBy(F.window("served_at", "1 hour").alias("span"), "ip").agg(F.count(F.lit(1)).alias("n"))
                .select(F.col("span.start").alias("hour"), "ip", "n"))

    def start(self, lines: DataFrame, line: str = "line", every: str | None = None) -> StreamingQuery:
        self.sink.init(lines.sparkSession)
        return start_stream(self.counts(lines, line), self.checkpoint, every=every,
                            foreach_batch=lambda closed, batch_id: self.sink.write(top_per_hour(closed, self.k), batch_id))

    def result(self, spark: SparkSession) -> DataFrame:
        """Ranking of every hour so far, hours that still take in lines included;
        to be read while the stream is stopped."""
        waiting = open_state(spark, self.checkpoint).select(
            F.col("key.window.start").alias("hour"), F.col("key.ip").alias("ip"), F.col("value.count").alias("n"))
        return self.sink.read(spark).drop("batch_id").unionByName(top_per_hour(waiting, self.k))


# ------------------------------------------------------------------ price ticks

TICK_SCHEMA = schema_of(
    "symbol string, window_start timestamp, window_end timestamp, day date, first_at timestamp, "
    "price decimal(18,4)")


def daily_tick_stream(bars: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """Each symbol's daily tick (the open of the day's first bar) kept as
    state per one-day window, with a 40-day lateness bound."""
    valid = bars.where(F.col("datetime").isNotNull() & F.col("Symbol").isNotNull()
                       & F.col("open").isNotNull())
    if symbols:
        valid = valid.where(F.col("Symbol").isin(symbols))
    ticks = (valid.withWatermark("datetime", LATENESS)
             .groupBy(F.col("Symbol").alias("symbol"), F.window("datetime", "1 day").alias("w"))
             .agg(F.min(F.struct("datetime", "open")).alias("_f")))
    return ticks.select("symbol", F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"), utc_day(F.col("w.start")).alias("day"),
                        F.col("_f.datetime").alias("first_at"),
                        F.col("_f.open").cast(PRICE).alias("price"))


def merge_ticks(emitted: DataFrame) -> DataFrame:
    """Final tick per symbol and day from every row the stream emitted for it.

    Each emitted row is the first bar of the bars its state held; a bar that
    arrives after its day's state was dropped starts a fresh state, so rows
    are merged by the earliest bar, never by arrival."""
    first = F.min(F.struct("first_at", "price", "window_end", "day")).alias("_m")
    return (emitted.groupBy("symbol", "window_start").agg(first)
            .select("symbol", "window_start", "_m.window_end", "_m.day", "_m.first_at", "_m.price"))


def run_daily_ticks(bars: DataFrame, out: str, checkpoint: str, symbols=None,
                    foreach_batch=None) -> DataFrame:
    """Drive the tick stream in update mode; returns each symbol-day's latest tick."""
    spark = bars.sparkSession
    sink = BatchSink(out, TICK_SCHEMA)
    sink.init(spark)
    run_available(daily_tick_stream(bars, symbols), checkpoint, output_mode="update",
                  foreach_batch=foreach_batch or sink)
    return merge_ticks(sink.read(spark))


def daily_avg(ticks: DataFrame) -> DataFrame:
    """One-day tumbling windows: each holds its symbol's one daily tick."""
    return ticks.select("symbol", "window_start", "window_end",
                        F.col("price").cast("double").alias("avg_price"),
                        F.lit(1).cast("long").alias("n_ticks"))


def sliding_avg(ticks: DataFrame, lengths=(10, 40)) -> DataFrame:
    """Windows ``[s, s + N days)`` starting at every UTC midnight, for each
    length N: the mean and number of ticks in each window holding one."""
    parts = []
    for n in lengths:
        starts = F.sequence(F.date_sub("day", n - 1), F.col("day"))
        parts.append(ticks.select("symbol", F.lit(n).cast("int").alias("length_days"),
                                  F.explode(starts).alias("_s"), "price"))
    every = parts[0]
    for p in parts[1:]:
        every = every.unionByName(p)
    return (every.groupBy("symbol", "length_days", "_s")
            .agg(F.avg(F.col("price").cast("double")).alias("avg_price"),
                 F.count(F.lit(1)).alias("n_ticks"))
            .select("symbol", "length_days", utc_midnight(F.col("_s")).alias("window_start"),
                    utc_midnight(F.date_add("_s", F.col("length_days"))).alias("window_end"),
                    "avg_price", "n_ticks"))


def run_sliding(bars: DataFrame, out: str, checkpoint: str, lengths=(10, 40)) -> DataFrame:
    """Sliding means over the ticks that the stream has kept so far.  Bars that
    arrive later are added by the next run with the same folders."""
    return sliding_avg(run_daily_ticks(bars, out, checkpoint), lengths)
