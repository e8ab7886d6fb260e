import datetime as dt
import os
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from aurochs.operators import timeseries as ts
from aurochs.operators.relational import group_collect, mean_by_key, observe_totals
from aurochs.sources.text import scan_csv, scan_lexicon, scan_positional, scan_stopwords


def test_group_collect_known_answer(spark):
    words = "hi dog me bad good".split()
    df = spark.createDataFrame(list(enumerate(words)), "pos int, w string")
    got = {r.key: r.values for r in group_collect(df, F.length("w"), "w", "pos").collect()}
    assert got == {2: ["hi", "me"], 3: ["dog", "bad"], 4: ["good"]}


def test_mean_by_key_and_observed_sum(spark):
    df = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "x")], "key string, value string")
    assert [tuple(r) for r in mean_by_key(df).collect()] == [("a", 1.5, 2)]
    nums, obs = observe_totals(spark.range(1, 6), "sum", total=F.sum("id"))
    nums.write.format("noop").mode("overwrite").save()
    assert obs.get["total"] == 15


def test_file_scans(spark, tmp_path):
    (tmp_path / "lex.txt").write_text("good\t3\nbad\t-2\nnot a line\nbad\t-1\nsuper cool\t2\n")
    lex = {r.word: r.score for r in scan_lexicon(spark, str(tmp_path / "lex.txt")).collect()}
    assert lex == {"good": 3, "bad": -1, "super cool": 2}
    (tmp_path / "stop.txt").write_text("The\nthe \n\nand\n")
    stop = sorted(r.word for r in scan_stopwords(spark, str(tmp_path / "stop.txt"), ["extra"]).collect())
    assert stop == ["and", "extra", "the"]
    (tmp_path / "a.csv").write_text("x,y\n1,b\n")
    assert scan_csv(spark, str(tmp_path / "a.csv"), "x int, y string").first() == (1, "b")
    (tmp_path / "m").mkdir()
    (tmp_path / "m" / "jan.asc").write_text("AA| 12|x\nBB||y\n")
    (tmp_path / "m" / "feb.asc").write_text("CC|7\n")
    rows = scan_positional(spark, str(tmp_path / "m"), [("code", 0, "string"), ("n", 1, "int"),
                                                         ("t", 2, "string")]).collect()
    assert sorted((r.code, r.n, r.t) for r in rows) == [("AA", 12, "x"), ("BB", None, "y"), ("CC", 7, None)]
    assert all(os.path.basename(r.source_file) in ("jan.asc", "feb.asc") for r in rows)


def test_load_ranges_with_fetch(spark):
    syms = spark.createDataFrame([("XA",), ("XB",)], "Symbol string")
    ranges = ts.ingest_ranges(syms, "2024-01-01 00:00", "2024-03-01 00:00", 30)

    def fetch(symbol, start, end):
        # Made-up bars: one per range, at its start.
        return pd.DataFrame({"datetime": [start], "open": [1.0], "high": [1.0], "low": [1.0],
                             "close": [1.0], "volume": [1]})

    bars = ts.load_ranges(ranges, fetch)
    assert bars.count() == ranges.count() == 4
    assert sorted({r.Symbol for r in bars.collect()}) == ["XA", "XB"]


def test_align_series(spark):
    d = [dt.date(2024, 1, i) for i in (1, 2, 3)]
    ticks = spark.createDataFrame([("A", d[0], Decimal(1)), ("A", d[1], Decimal(2)), ("B", d[1], Decimal(5)),
                                   ("B", d[2], Decimal(6))], "symbol string, day date, price decimal(18,4)")
    rows = ts.align_series(ticks, ["A", "B"]).orderBy("day").collect()
    assert [(r.day.day, r.A, r.B) for r in rows] == [(1, Decimal("1.0000"), None),
                                                      (2, Decimal("2.0000"), Decimal("5.0000"))]
