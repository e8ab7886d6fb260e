from aurochs.plans import flights, weblogs
from tests.compare import assert_same_rows, duck_rows


def test_added_jobs_against_sql(spark, sf001):
    for job, sql in [(weblogs.weblog_requests_per_hour, weblogs.WEBLOG_REQUESTS_PER_HOUR_SQL),
                     (flights.flight_delay_by_weekday, flights.FLIGHT_DELAY_BY_WEEKDAY_SQL)]:
        try:
            assert_same_rows(job(spark, sf001).collect(), duck_rows(sql, sf001))
        except AssertionError as e:
            raise AssertionError(f"{job.__name__}: {e}") from e


def test_hours_cover_parsed_lines(spark, sf001):
    hours = weblogs.weblog_requests_per_hour(spark, sf001)
    total = hours.agg({"n": "sum"}).first()[0]
    assert total == weblogs.weblog_parse(spark, sf001).count()


def test_bytes_per_status_against_sql(spark, sf001):
    assert_same_rows(weblogs.weblog_bytes_per_status(spark, sf001).collect(),
                     duck_rows(weblogs.WEBLOG_BYTES_PER_STATUS_SQL, sf001))
    total = sum(r.n for r in weblogs.weblog_bytes_per_status(spark, sf001).collect())
    assert total == weblogs.weblog_parse(spark, sf001).where("status_class is not null").count()
