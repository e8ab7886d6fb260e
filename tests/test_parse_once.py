"""Plans in which each row is split and hashed once, and no window takes in a
whole growing table."""

from pyspark.sql import functions as F

from aurochs.operators import sketches, weblogs


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_log_lines_are_split_once(spark):
    lines = spark.createDataFrame([("f", "a")], "log_file string, line string")
    errors = weblogs.client_errors_per_ip(weblogs.parse_access_log(lines))
    assert optimized(errors).count("regexp_extract_all(line") == 1


def test_clicks_are_split_and_hashed_once(spark):
    lines = spark.createDataFrame([(1, "a")], "seq long, value string")
    plan = optimized(sketches.sample_by_key(sketches.parse_clicks(lines), "user", 1, 2))
    assert plan.count("split(") == 1 and plan.count("sha1(") + plan.count("StaticInvoke") <= 1


def test_method_share_has_no_window(spark):
    log = spark.createDataFrame([("GET",), ("GET",), ("PUT",), (None,)], "method string")
    share = weblogs.method_share(log)
    assert {r.method: (r.n, r.share) for r in share.collect()} == {"GET": (2, 0.5), "PUT": (1, 0.25), None: (1, 0.25)}
    assert "Window" not in optimized(share)


def test_ranks_over_a_wide_range_use_few_blocks(spark, monkeypatch):
    monkeypatch.setattr(sketches, "MAX_BLOCKS", 5)
    rows = spark.range(0, 900, 7).select((F.col("id") * 1000).alias("seq"))
    ranked = sketches.rank_in_order(rows, "seq", block_size=10).orderBy("seq").collect()
    assert [r["_rank"] for r in ranked] == list(range(1, 130))
