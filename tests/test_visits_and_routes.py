import time

from aurochs.operators import flights, weblogs
from aurochs.streaming.io import BatchSink, start_stream, stream_files


def test_visits_end_after_more_than_the_gap(spark):
    # Made-up log lines for the test.
    def line(ip, at, status="200", zone="+0000"):
        return (f'{ip} - - [{at} {zone}] "GET /a HTTP/1.1" {status} 5 "-" "Agent" "-"',)

    rows = [line("a", "01/Mar/2024:23:50:00"), line("a", "02/Mar/2024:00:20:00", "404"),
            line("a", "02/Mar/2024:00:50:01"), line("a", "02/Mar/2024:00:50:01", "410"),
            line("b", "02/Mar/2024:02:00:00", zone="+0100"), line("b", "02/Mar/2024:01:10:00"),
            line("b", "no time"), ("junk",)]
    got = weblogs.visits(spark.createDataFrame(rows, "line string")).selectExpr(
        "ip", "date_format(visit_start, 'dd HH:mm:ss') s", "date_format(visit_end, 'dd HH:mm:ss') e", "n_requests",
        "n_errors")
    assert sorted(map(tuple, got.collect())) == [
        ("a", "01 23:50:00", "02 00:20:00", 2, 1), ("a", "02 00:50:01", "02 00:50:01", 2, 1),
        ("b", "02 01:00:00", "02 01:10:00", 2, 0)]


def test_route_names_its_least_delayed_carrier(spark):
    rows = [("A", "B", "YY", 10, 10, None), ("A", "B", "XX", 5, 15, None), ("A", "B", None, 0, 1, None),
            ("A", "B", "ZZ", None, 0, "W"), ("B", "A", "ZZ", None, None, "W"), (None, "A", "ZZ", 1, 1, None)]
    table = spark.createDataFrame(rows, "origin string, dest string, carrier string, dep_delay int, arr_delay int, "
                                        "cancellation_code string")
    names = spark.createDataFrame([("XX", "Example Air")], "code string, name string")
    assert sorted(map(tuple, flights.route_punctuality(table, names).collect())) == [
        ("A", "B", 4, 1, 5.5, "XX", "Example Air"), ("B", "A", 1, 1, None, None, None)]


def test_stream_runs_until_stopped(spark, tmp_path):
    rows = spark.createDataFrame([(1,)], "n long")
    rows.write.parquet(str(tmp_path / "in"))
    sink = BatchSink(str(tmp_path / "out"), rows.schema)
    sink.init(spark)
    query = start_stream(stream_files(spark, str(tmp_path / "in"), rows.schema), str(tmp_path / "state"),
                         every="1 second", foreach_batch=sink)
    try:
        query.processAllAvailable()
        rows.write.mode("append").parquet(str(tmp_path / "in"))
        limit = time.time() + 60
        while sink.read(spark).count() < 2 and time.time() < limit:
            time.sleep(0.5)
        assert query.isActive and sink.read(spark).count() == 2
    finally:
        query.stop()
