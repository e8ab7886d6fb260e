from pyspark.sql import functions as F

from aurochs.operators import weblogs as ops
from aurochs.plans import weblogs as plans
from tests.compare import assert_same_rows, duck_rows


def test_parse_rules(spark):
    # Made-up log lines for the test, including malformed ones.
    lines = [
        '192.0.2.1 - - [01/Jan/2024:00:00:07 +0000] "GET /a HTTP/1.1" 200 512 "-" "Agent/1.0 (X; Y)" "-"',
        '192.0.2.2 - - [01/Jan/2024:00:00:08 +0000] "get /b HTTP/1.1" 404 - "-" "A \\"q\\" B" "-"',
        '192.0.2.3 - - [01/Jan/2024:00:00:09 +0000] "GET /c HTTP/1.1" 500 1 "-" "Agent"',
        '192.0.2.4 - - [01/Jan/2024:00:00:09 +0000] "GET /d HTTP/1.1 404 1 "-" "Agent" "-"',
        '', '-', '\t',
        "192.0.2.5 - - [x +0000] 'POST /e' 302 1 - a\\ b -",
        '192.0.2.6 - - [x +0000] "" "" 1 - a b',
    ]
    df = spark.createDataFrame([("f", l) for l in lines], "log_file string, line string")
    rows = {r.ip: r for r in ops.parse_access_log(df).collect()}
    assert set(rows) == {"192.0.2.1", "192.0.2.2", "192.0.2.5", "192.0.2.6"}
    assert rows["192.0.2.1"].method == "GET" and rows["192.0.2.1"].status_class == "200-299"
    assert rows["192.0.2.2"].method == "GET" and rows["192.0.2.2"].status == "404"
    assert rows["192.0.2.5"].request == "POST /e" and rows["192.0.2.5"].method == "POST"
    assert rows["192.0.2.6"].method == "" and rows["192.0.2.6"].status_class is None


def test_top_error_ties_prefer_larger_address(spark):
    log = spark.createDataFrame([("a", "404"), ("b", "404"), ("c", "200"), ("b", "410")],
                                "ip string, status string")
    out = ops.top_error_ips(log, 5).collect()
    assert [(r.rank, r.ip, r.n) for r in out] == [(1, "b", 2), (2, "a", 1)]


def test_against_sql(spark, sf001):
    cases = [
        (plans.weblog_parse, plans.WEBLOG_PARSE_SQL),
        (plans.weblog_method_share, plans.WEBLOG_METHOD_SHARE_SQL),
        (plans.weblog_status_share, plans.WEBLOG_STATUS_SHARE_SQL),
        (plans.weblog_client_errors_per_ip, plans.WEBLOG_CLIENT_ERRORS_PER_IP_SQL),
        (plans.weblog_top_error_ips, plans.WEBLOG_TOP_ERROR_IPS_SQL),
    ]
    for job, sql in cases:
        assert_same_rows(job(spark, sf001).collect(), duck_rows(sql, sf001))


def test_key_value_sink_round_trip(spark, sf001, tmp_path):
    from aurochs.sources.sinks import read_key_value
    out = str(tmp_path / "errors")
    result = plans.weblog_client_errors_per_ip(spark, sf001, out=out)
    back = read_key_value(spark, out).select("key", F.col("value").cast("long"))
    assert sorted(back.collect()) == sorted((r.ip, r.n) for r in result.collect())
