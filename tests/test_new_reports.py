"""Search index, page rank, backtest, rank correlation and hourly error sources."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from aurochs.operators.graph import damped_rank
from aurochs.operators.relational import rank_correlation
from aurochs.operators.search_index import files_with_all, whole_postings, write_index
from aurochs.operators.timeseries import backtest
from aurochs.operators.weblogs import timed_client_errors
from aurochs.plans import text
from aurochs.sources.tables import read_table
from aurochs.streaming.io import stream_source
from aurochs.streaming.jobs import ErrorSources
from tests.compare import assert_same_rows, duck_rows


def test_search_index_matches_sql(spark, sf001):
    assert_same_rows(text.corpus_search_index(spark, sf001).collect(), duck_rows(text.CORPUS_SEARCH_INDEX_SQL, sf001))


def test_postings_are_built_in_blocks(spark, tmp_path):
    files = spark.createDataFrame([(f"f{i:03}", f"The tree {'oak' * (i % 3)}, THE end") for i in range(40)] + [("g", "... 7"), ("h", "")],
                                  "path string, content string")
    index = write_index(files, str(tmp_path / "index"), files_per_block=5)
    assert index.where("word = 'the'").count() > 3
    [the] = whole_postings(index).where("word = 'the'").collect()
    assert the.n_files == 40 and [tuple(p) for p in the.postings] == [(f"f{i:03}", 2) for i in range(40)]
    assert sorted(tuple(r) for r in files_with_all(index, ["Oak", "the"]).collect()) == [(f"f{i:03}", 3) for i in range(1, 40, 3)]
    assert files_with_all(index, ["the", "absent"]).count() == files_with_all(index, []).count() == 0


def test_page_scores_match_the_solved_equations(spark):
    links = [("a", "b"), ("a", "c"), ("a", "b"), ("b", "c"), ("c", "a"), ("c", "c"), ("d", "c"), ("d", "gone"), ("gone", "d")]
    names = ["a", "b", "c", "d", "e"]
    known = {(s, t) for s, t in links if s in names and t in names}
    out = Counter(s for s, _ in known)
    n = len(names)
    matrix = np.array([[(((s, t) in known) / out[s] if out[s] else 1 / n) for s in names] for t in names])
    expected = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / n))
    nodes = spark.createDataFrame([(x,) for x in [*names, "a"]], "node string")
    found = {r.node: r for r in damped_rank(nodes, spark.createDataFrame(links, "src string, dst string")).collect()}
    assert {x: found[x].n_in for x in names} == {x: sum(t == x for _, t in known) for x in names}
    assert all(abs(found[x].score / score - 1) < 1e-5 for x, score in zip(names, expected))
    assert damped_rank(nodes.limit(0), spark.createDataFrame(links, "src string, dst string")).count() == 0


def test_backtest_of_a_hand_worked_series(spark):
    start = date(2024, 1, 1)
    # Falling, rising (buy), falling (sell), rising again (buy, held to the end).
    prices = [100 - i for i in range(50)] + [51 + 2 * i for i in range(40)] + [130 - 3 * i for i in range(35)] + [26 + 4 * i for i in range(30)]
    rows = [("UP", start + timedelta(i), Decimal(p) / 4) for i, p in enumerate(prices)] + [("ONE", start, Decimal("7.1234"))]
    above = []
    for i in range(len(prices)):
        short, long = prices[max(0, i - 9):i + 1], prices[max(0, i - 39):i + 1]
        above.append(sum(short) * len(long) > sum(long) * len(short))
    profit, held, buys = Decimal(0), None, 0
    for i in range(1, len(prices)):
        if above[i] and not above[i - 1]:
            held, buys = prices[i], buys + 1
        elif above[i - 1] and not above[i] and held is not None:
            profit, held = profit + prices[i] - held, None
    assert buys == 2 and held is not None
    profit += prices[-1] - held
    found = {r.symbol: tuple(r)[1:] for r in backtest(spark.createDataFrame(rows, "symbol string, day date, price decimal(18,4)")).collect()}
    assert found == {"UP": (2, profit * 250, Decimal(prices[-1] - prices[0]) * 250), "ONE": (0, 0, 0)}


def test_rank_correlation_with_ties_nulls_and_constants(spark):
    rows = [(0.1, 1.0, 5, None, 3), (0.1 * (1 + 1e-12), 2.0, 5, None, 1), (0.5, 2.0, 5, 1, None), (0.9, 4.0, 5, None, 1), (None, 9.0, 5, 2, 1)]
    found = {r.measure: (r.n, r.correlation) for r in
             rank_correlation(spark.createDataFrame(rows, "s double, up double, same int, one int, down int"), "s", ["up", "same", "one", "down"]).collect()}
    ranks = np.corrcoef([1.5, 1.5, 3, 4], [1, 2.5, 2.5, 4])[0, 1]
    down = np.corrcoef([1.5, 1.5, 3], [3, 1.5, 1.5])[0, 1]
    assert found["same"] == (4, None) and found["one"] == (1, None)
    assert found["up"] == (4, pytest.approx(ranks)) and found["down"] == (3, pytest.approx(down))


def top_errors(spark, lines) -> set:
    counts = Counter((r.served_at.replace(minute=0, second=0), r.ip) for r in timed_client_errors(lines).collect())
    hours = {}
    for (hour, ip), n in counts.items():
        hours.setdefault(hour, []).append((n, ip))
    return {(hour, rank + 1, ip, n) for hour, own in hours.items() for rank, (n, ip) in enumerate(sorted(own, reverse=True)[:5])}


@pytest.mark.parametrize("fmt", ["parquet", "text"])
def test_error_sources_go_on_after_a_stop(spark, sf0001, tmp_path, fmt):
    """Lines arrive in time order in several files; the stream is stopped between
    them, reads another format as well and counts every line once."""
    lines = read_table(spark, sf0001, "access_log_lines").where(~F.col("line").contains("\n"))
    parts = lines.withColumn("at", F.try_to_timestamp(F.regexp_extract("line", r"\[([^ ]+)", 1), F.lit("dd/MMM/yyyy:HH:mm:ss"))).where("at IS NOT NULL")
    cut = parts.agg(F.expr("percentile_approx(unix_seconds(at), 0.5)")).first()[0]
    source, column = str(tmp_path / "lines"), "line" if fmt == "parquet" else "value"
    schema = "line string" if fmt == "parquet" else None
    sources = ErrorSources(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    for early in (True, False):
        half = parts.where((F.unix_seconds("at") <= cut) == early).select("line")
        half.coalesce(1).write.mode("append").format(fmt).save(source)
        stream = stream_source(spark, fmt, {"path": source, "maxFilesPerTrigger": "1"}, schema)
        sources.start(stream, column).awaitTermination()
    found = sources.result(spark).collect()
    assert len(found) == len({(r.hour, r["rank"]) for r in found})
    assert {tuple(r) for r in found} == top_errors(spark, parts)
    query = sources.start(stream, column, every="1 second")
    assert query.isActive
    query.processAllAvailable()
    query.stop()
    assert {tuple(r) for r in sources.result(spark).collect()} == {tuple(r) for r in found}
