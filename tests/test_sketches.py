from aurochs.functions.hashing import hash_bucket
from aurochs.operators import sketches as ops
from aurochs.plans import sketches as plans
from tests.compare import assert_same_rows, duck_rows


def test_hash_bucket_known_values(spark):
    keys = [f"sndr000{i}" for i in range(6)] + [""]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r.b for r in df.select(hash_bucket("k", 1500).alias("b")).collect()]
    assert got == [43, 1114, 868, 71, 208, 1291, 805]
    sampled = ops.sample_by_key(df, "k", 1, 2).collect()
    assert sorted(r.k for r in sampled) == ["sndr0001", "sndr0002", "sndr0004"]


def test_loglog_known_estimate(spark):
    df = spark.createDataFrame([(f"sndr{i:04d}",) for i in range(8000)], "user string")
    rows = ops.loglog_distinct(df).orderBy("bucket").collect()
    assert [r.register for r in rows] == [10, 9, 9, 7, 8, 10, 8, 11, 9, 10, 9, 9, 10, 9, 10, 9]
    assert round(rows[0].estimate, 4) == 9328.9565
    # Order and repeats do not change the sketch.
    again = ops.loglog_distinct(df.union(df).orderBy("user", ascending=False)).collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in rows)


def test_convergence_matches_brute_force(spark):
    # Made-up click rows with gaps in seq and small blocks, to cross block edges.
    data = [(s * 3, f"u{(s * 7) % 50}") for s in range(1000)]
    df = spark.createDataFrame(data, "seq long, user string")
    got = ops.loglog_convergence(df, every=37, block=4).orderBy("checkpoint").collect()
    expected = []
    for k in range(1, (1000 + 36) // 37 + 1):
        sub = spark.createDataFrame(data[: min(37 * k, 1000)], "seq long, user string")
        expected.append(ops.loglog_distinct(sub).first().estimate)
    assert [r.n_rows for r in got] == [min(37 * k, 1000) for k in range(1, len(expected) + 1)]
    assert [round(r.estimate, 6) for r in got] == [round(e, 6) for e in expected]


def test_bloom_screen_drops_flagged_tokens(spark):
    words = spark.createDataFrame([("hate",), ("awful",)], "word string")
    bits = ops.bloom_bits(ops.bloom_slots(words))
    files = spark.createDataFrame([("a", "i hate it\nHate it\n\nfine day\nawful\n"), ("b", "fine"), ("c", "")],
                                  "path string, content string")
    assert {tuple(r) for r in ops.bloom_screen(files, bits).collect()} == {
        ("a", 2, "Hate it"), ("a", 3, ""), ("a", 4, "fine day"), ("b", 1, "fine")}


def test_against_sql(spark, sf001):
    cases = [
        (plans.click_parse, plans.CLICK_PARSE_SQL),
        (plans.click_user_hash_buckets, plans.CLICK_USER_HASH_BUCKETS_SQL),
        (plans.click_sample_by_user, plans.CLICK_SAMPLE_BY_USER_SQL),
        (plans.click_duplicates_sampled, plans.CLICK_DUPLICATES_SAMPLED_SQL),
        (plans.click_duplicates_first_240, plans.CLICK_DUPLICATES_FIRST_240_SQL),
        (plans.click_loglog_distinct, plans.CLICK_LOGLOG_DISTINCT_SQL),
        (plans.click_loglog_first_10000, plans.CLICK_LOGLOG_FIRST_10000_SQL),
        (plans.click_loglog_convergence, plans.CLICK_LOGLOG_CONVERGENCE_SQL),
        (plans.bloom_build, plans.BLOOM_BUILD_SQL),
        (plans.bloom_filter_lines, plans.BLOOM_FILTER_LINES_SQL),
    ]
    for job, sql in cases:
        try:
            assert_same_rows(job(spark, sf001).collect(), duck_rows(sql, sf001))
        except AssertionError as e:
            raise AssertionError(f"{job.__name__}: {e}") from e
