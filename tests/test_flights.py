from aurochs.functions.datetime import time_of_day
from aurochs.plans import flights as plans
from tests.compare import assert_same_rows, duck_rows


def test_time_of_day_bounds(spark):
    df = spark.createDataFrame([(v,) for v in [559, 600, 959, 1000, 2159, 2200, None]], "h int")
    got = [r.p.split("(")[0] for r in df.select(time_of_day("h").alias("p")).collect()]
    assert got == ["night", "morning", "morning", "midday", "evening", "night", "night"]


def test_carrier_last_entry_wins(spark):
    from aurochs.operators.flights import carrier_names
    body = '{\n "QA": "Old",\n "QB": "B \\"q\\"",\n "QA": "New"\n}'
    df = spark.createDataFrame([("a.json", body)], "file_name string, body string")
    assert sorted(tuple(r) for r in carrier_names(df).collect()) == [("QA", "New"), ("QB", 'B "q"')]


def test_against_sql(spark, sf001):
    cases = [
        (plans.flight_records_parse, plans.FLIGHT_RECORDS_PARSE_SQL),
        (plans.carrier_lookup, plans.CARRIER_LOOKUP_SQL),
        (plans.airport_lookup, plans.AIRPORT_LOOKUP_SQL),
        (plans.flight_delay_by_carrier, plans.FLIGHT_DELAY_BY_CARRIER_SQL),
        (plans.flight_delay_by_time_of_day, plans.FLIGHT_DELAY_BY_TIME_OF_DAY_SQL),
        (plans.flight_delay_by_airport, plans.FLIGHT_DELAY_BY_AIRPORT_SQL),
        (plans.busiest_airports, plans.BUSIEST_AIRPORTS_SQL),
    ]
    for job, sql in cases:
        try:
            assert_same_rows(job(spark, sf001).collect(), duck_rows(sql, sf001))
        except AssertionError as e:
            raise AssertionError(f"{job.__name__}: {e}") from e
