import os
import re

from pyspark.sql import functions as F

from aurochs.operators import sketches as sketch_ops
from aurochs.plans import prices, sketches, streams
from aurochs.sources.tables import read_table
from aurochs.streaming import jobs
from aurochs.streaming.io import stream_files
from aurochs.streaming.pairs import PairFollower, follow
from tests.compare import assert_same_rows, duck_rows


def _split(spark, data_dir, name, tmp_path, parts=4, order=None):
    """Write a table as several files so a stream sees several micro-batches."""
    df = read_table(spark, data_dir, name)
    out = str(tmp_path / f"{name}_split")
    df = df.orderBy(order) if order else df
    df.repartitionByRange(parts, order).write.parquet(out) if order else \
        df.repartition(parts).write.parquet(out)
    # The file source takes files in modification-time order; make that the
    # name order so time-ranged parts arrive oldest first.
    names = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    for i, name in enumerate(names):
        os.utime(os.path.join(out, name), (1_700_000_000 + i, 1_700_000_000 + i))
    return stream_files(spark, out, df.schema, max_files_per_trigger=1), out


def test_word_count_matches_batch_and_restart(spark, sf001, tmp_path):
    files, _ = _split(spark, sf001, "corpus_files", tmp_path)
    out, ckpt = str(tmp_path / "wc"), str(tmp_path / "wc_ckpt")
    got = jobs.run_word_count(files, out, ckpt)
    lines = read_table(spark, sf001, "corpus_files")
    expected = jobs.word_count_stream(lines)  # same plan, run as a batch
    assert_same_rows(got.collect(), expected.collect())
    # A restart over the same input counts nothing twice.
    again = jobs.run_word_count(files, out, ckpt)
    assert_same_rows(again.collect(), expected.collect())


def test_bloom_stream_equals_batch(spark, sf001, tmp_path):
    files, _ = _split(spark, sf001, "corpus_files", tmp_path)
    bits = sketch_ops.bloom_bits(sketches.bloom_build(spark, sf001))
    got = jobs.run_bloom_filter(files, bits, str(tmp_path / "bf"), str(tmp_path / "bf_ckpt"))
    assert_same_rows(got.collect(), sketches.bloom_filter_lines(spark, sf001).collect())


def test_click_streams_equal_batch(spark, sf001, tmp_path):
    clicks, _ = _split(spark, sf001, "click_lines", tmp_path, order="seq")
    dup = jobs.run_duplicates_per_user(clicks, 1, 2, str(tmp_path / "d"), str(tmp_path / "d_ckpt"))
    assert_same_rows(dup.collect(), sketches.click_duplicates_sampled(spark, sf001).collect())
    ll = jobs.run_loglog_distinct(clicks, str(tmp_path / "l"), str(tmp_path / "l_ckpt"))
    assert_same_rows(ll.collect(), sketches.click_loglog_distinct(spark, sf001).collect())


def test_price_streams_equal_batch(spark, sf001, tmp_path):
    bars, _ = _split(spark, sf001, "price_bars", tmp_path, order="datetime")
    ticks = jobs.run_daily_ticks(bars, str(tmp_path / "t"), str(tmp_path / "t_ckpt"))
    batch_ticks = prices.daily_open_ticks(spark, sf001)
    assert_same_rows(ticks.select("symbol", "day", "price").collect(), batch_ticks.collect())
    follower = PairFollower(str(tmp_path / "p"), str(tmp_path / "p_ckpt"), [("XAAA", "XAAB")])
    follower.start(bars).awaitTermination()
    aligned = follower.averages(spark)
    ma = prices.price_moving_averages(spark, sf001)
    a = ma.where("symbol = 'XAAA'").select("day", "ma10")
    got = {r.day: r.a_ma10 for r in aligned.collect()}
    assert got
    for r in a.collect():
        if r.day in got:
            assert abs(got[r.day] - r.ma10) < 1e-9


def _signals(bars, root, ckpt):
    follower = PairFollower(root, ckpt, [("XAAA", "XAAB")])
    follower.start(bars).awaitTermination()
    return follower.signals(bars.sparkSession)


def test_trade_signals_stream_restart(spark, sf001, tmp_path):
    bars, split_dir = _split(spark, sf001, "price_bars", tmp_path, parts=6, order="datetime")
    root, ckpt = str(tmp_path / "sig"), str(tmp_path / "sig_ckpt")
    first = _signals(bars, root, ckpt).collect()
    second = _signals(bars, root, ckpt).collect()
    assert sorted(first) == sorted(second)
    keys = [(r.day, r.symbol) for r in first]
    assert len(keys) == len(set(keys))
    for sym in ("XAAA", "XAAB"):
        sides = [r.side for r in sorted(first, key=lambda r: r.day) if r.symbol == sym]
        assert all(x != y for x, y in zip(sides, sides[1:]))
    # Every logged line has the signal-log format.
    lines = [r.value for r in spark.read.text(os.path.join(root, "log")).collect()]
    assert lines and len(lines) == len(set(lines))
    assert all(re.fullmatch(r"\(\d{4}-\d\d-\d\d (buy|sell) \d+\.\d\d shares XAA[AB]\)", line) for line in lines)


def test_registered_stream_queries_run(spark, sf0001):
    assert streams.stream_word_count(spark, sf0001).count() > 0
    assert streams.stream_trade_signals(spark, sf0001).columns == ["day", "symbol", "side", "shares"]
    assert streams.stream_sliding_price_avg(spark, sf0001).where(F.col("n_ticks") < 1).count() == 0


def test_sliding_windows_in_stream(spark, sf001, tmp_path):
    bars, _ = _split(spark, sf001, "price_bars", tmp_path, parts=5, order="datetime")
    got = jobs.run_sliding(bars, str(tmp_path / "sl"), str(tmp_path / "sl_ckpt"))
    expected = jobs.sliding_avg(prices.daily_open_ticks(spark, sf001))
    assert_same_rows(got.collect(), expected.collect())


def test_sliding_windows_resume(spark, tmp_path):
    schema = "datetime timestamp, open double, Symbol string"

    def bars(day: str) -> None:
        spark.sql(f"select timestamp'{day} 10:00:00Z' datetime, 5D open, 'S' Symbol").write.parquet(str(tmp_path / "in" / day))

    bars("2024-03-01")
    stream = stream_files(spark, str(tmp_path / "in" / "*"), spark.createDataFrame([], schema).schema)
    folders = str(tmp_path / "out"), str(tmp_path / "ckpt")
    assert jobs.run_sliding(stream, *folders).count() == 50
    bars("2024-06-01")
    assert jobs.run_sliding(stream, *folders).count() == 100


def test_trade_signals_resume_after_stop(spark, sf001, tmp_path):
    bars = read_table(spark, sf001, "price_bars").where("Symbol in ('XAAA', 'XAAB')")
    cut = bars.agg(F.expr("percentile_approx(unix_seconds(datetime), 0.6)")).first()[0]
    src = tmp_path / "bars"
    bars.where(F.unix_seconds("datetime") <= cut).write.parquet(str(src / "p1"))
    stream = stream_files(spark, str(src / "*"), bars.schema)
    root, ckpt = str(tmp_path / "sig"), str(tmp_path / "sig_ckpt")
    _signals(stream, root, ckpt)
    bars.where(F.unix_seconds("datetime") > cut).write.parquet(str(src / "p2"))
    resumed = _signals(stream, root, ckpt).collect()
    whole_src = tmp_path / "whole"
    bars.write.parquet(str(whole_src / "all"))
    whole = _signals(stream_files(spark, str(whole_src / "*"), bars.schema),
                     str(tmp_path / "sig2"), str(tmp_path / "sig2_ckpt")).collect()
    assert sorted(resumed) == sorted(whole)
    keys = [(r.day, r.symbol) for r in resumed]
    assert len(keys) == len(set(keys))
    assert_same_rows(whole, duck_rows(streams.STREAM_TRADE_SIGNALS_SQL, sf001))


def test_late_bars_never_replace_the_first_bar(spark, tmp_path):
    import datetime as dt
    utc = dt.timezone.utc
    schema = "datetime timestamp, open double, high double, low double, close double, volume bigint, Symbol string"

    def bar(day, hour, price):
        return (dt.datetime(2024, *day, hour, tzinfo=utc), price, price, price, price, 1, "S")

    src = tmp_path / "bars"
    # Made-up bars: the second file holds a later bar of a day already 50 days
    # old (ignored, or merged as a later bar) and a bar 19 days late (counted).
    spark.createDataFrame([bar((3, 1), 10, 10.0), bar((4, 20), 10, 20.0)], schema).coalesce(1) \
        .write.parquet(str(src / "a"))
    spark.createDataFrame([bar((3, 1), 12, 9.0), bar((4, 1), 10, 7.0)], schema).coalesce(1) \
        .write.parquet(str(src / "b"))
    for i, part in enumerate(["a", "b"]):
        for f in os.listdir(src / part):
            os.utime(src / part / f, (1_700_000_000 + i, 1_700_000_000 + i))
    stream = stream_files(spark, str(src / "*"), spark.createDataFrame([], schema).schema, max_files_per_trigger=1)
    ticks = jobs.run_daily_ticks(stream, str(tmp_path / "t"), str(tmp_path / "t_ckpt"))
    got = {r.day.isoformat(): float(r.price) for r in ticks.collect()}
    assert got == {"2024-03-01": 10.0, "2024-04-01": 7.0, "2024-04-20": 20.0}


def test_replayed_batch_leaves_log_unchanged(spark, tmp_path):
    """Two pairs share an anchor; folding the same closed days in again changes nothing."""
    follower = PairFollower(str(tmp_path / "out"), str(tmp_path / "ckpt"), [("A", "B"), ("A", "C")])
    follower.steps.init(spark)
    follower.log.init(spark)
    # Made-up prices: A falls, then jumps above its mean; B mirrors it; C stays level.
    closed = spark.range(60).selectExpr(
        "date_add(date'2024-01-01', cast(id as int)) day",
        "inline(array(struct('A' symbol, if(id < 50, 100 - id, 200L) price), struct('B' symbol, 100 + id price), struct('C' symbol, 50L price)))")
    closed = closed.selectExpr("symbol", "day", "cast(price as decimal(18,4)) price")

    def log():
        return sorted(r.value for r in spark.read.text(str(tmp_path / "out" / "log")).collect())

    follower.write(closed.where("day < '2024-02-10'"), 0)
    follower.write(closed.where("day >= '2024-02-10'"), 1)
    first = log()
    # A's means are 69.5 and 73.25 on 20 February, 83.6 and 76.025 a day later; both pairs trade it.
    assert first.count("(2024-02-21 buy 1000.00 shares A)") == 2
    assert "(2024-01-11 buy 818.18 shares B)" in first
    follower.write(closed.where("day >= '2024-02-10'"), 1)
    assert log() == first


def test_days_followed_one_by_one_or_at_once():
    # Made-up prices: the other symbol misses every fifth day, the anchor every seventh.
    ticks = [(day, is_anchor, 10_000 + (day * 7919) % 997 * (1 if is_anchor else 3))
             for day in range(1, 120) for is_anchor in (True, False) if day % (7 if is_anchor else 5)]
    whole, last = follow(None, ticks)
    state, rows = None, []
    for day in range(1, 120):
        new, state = follow(state, [t for t in ticks if t[0] == day])
        rows += new
    assert rows == whole and state == last
    assert len(state[2]) <= 40 and {row[7] for row in rows} == {None, "buy", "sell"}
    assert follow(None, [(1, True, 5), (2, True, 5), (2, False, 5)])[0] == []  # no first price to scale by
    assert follow(None, []) == ([], (None, None, [], [], [], None, None))
