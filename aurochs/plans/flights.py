"""Flight reports over ``flight_lines``, ``carrier_json`` and ``airports``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aurochs.operators import flights as ops
from aurochs.sources.tables import read_table


def flight_records_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight records named by field position."""
    return ops.parse_positional(read_table(spark, data_dir, "flight_lines"))


def carrier_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline code to name."""
    return ops.carrier_names(read_table(spark, data_dir, "carrier_json"))


def airport_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport code to name, for airports with a code."""
    return ops.airport_names(read_table(spark, data_dir, "airports"))


def flight_delay_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.delay_by_carrier(flight_records_parse(spark, data_dir), carrier_lookup(spark, data_dir))


def flight_delay_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.delay_by_time_of_day(flight_records_parse(spark, data_dir))


def flight_delay_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.delay_by_airport(flight_records_parse(spark, data_dir),
                                read_table(spark, data_dir, "airports"), 20)


def busiest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.busiest_airports(flight_records_parse(spark, data_dir),
                                read_table(spark, data_dir, "airports"), 5)


def route_on_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuality of every route and its least delayed airline."""
    return ops.route_punctuality(flight_records_parse(spark, data_dir), carrier_lookup(spark, data_dir))


_FIELDS = ",\n  ".join(
    (f"TRY_CAST(try_strptime(nullif(trim(string_split(line, '|')[{p + 1}]), ''), '%Y%m%d') AS DATE) AS {n}"
     if t == "date" else
     f"nullif(trim(string_split(line, '|')[{p + 1}]), '') AS {n}" if t == "string" else
     f"TRY_CAST(nullif(trim(string_split(line, '|')[{p + 1}]), '') AS INTEGER) AS {n}")
    for n, p, t in ops.FLIGHT_LAYOUT)

FLIGHT_RECORDS_PARSE_SQL = f"SELECT source_file,\n  {_FIELDS}\nFROM flight_lines"

_PAIR = r'"((?:[^"\\]|\\.)*)"\s*:\s*"((?:[^"\\]|\\.)*)"'

CARRIER_LOOKUP_SQL = f"""
WITH e AS (
  SELECT file_name, unnest(regexp_extract_all(body, '{_PAIR}', 1)) AS k,
         unnest(regexp_extract_all(body, '{_PAIR}', 2)) AS v,
         unnest(generate_series(1, len(regexp_extract_all(body, '{_PAIR}', 1)))) AS i
  FROM carrier_json)
SELECT json_extract_string('"' || k || '"', '$') AS code,
       arg_max(json_extract_string('"' || v || '"', '$'), (file_name, i)) AS name
FROM e GROUP BY 1
"""

FLIGHT_DELAY_BY_CARRIER_SQL = f"""
WITH f AS ({FLIGHT_RECORDS_PARSE_SQL}),
c AS (SELECT carrier, avg((dep_delay + arr_delay) / 2) AS m FROM f
      WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL GROUP BY 1)
SELECT carrier, l.name, round(m, 2) AS avg_delay
FROM c JOIN ({CARRIER_LOOKUP_SQL}) l ON l.code = c.carrier ORDER BY avg_delay
"""

AIRPORT_LOOKUP_SQL = "SELECT iata_code, name FROM airports WHERE iata_code IS NOT NULL"

FLIGHT_DELAY_BY_TIME_OF_DAY_SQL = f"""
WITH f AS ({FLIGHT_RECORDS_PARSE_SQL})
SELECT CASE WHEN sched_dep BETWEEN 600 AND 959 THEN 'morning(6AM-10AM)'
            WHEN sched_dep BETWEEN 1000 AND 1359 THEN 'midday(10AM-2PM)'
            WHEN sched_dep BETWEEN 1400 AND 1759 THEN 'afternoon(2PM-6PM)'
            WHEN sched_dep BETWEEN 1800 AND 2159 THEN 'evening(6PM-10PM)'
            ELSE 'night(10PM-6AM)' END AS time_of_day,
       round(avg((dep_delay + arr_delay) / 2), 2) AS avg_delay
FROM f WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY 1 ORDER BY 2
"""

BUSIEST_AIRPORTS_SQL = f"""
WITH f AS ({FLIGHT_RECORDS_PARSE_SQL}),
d AS (SELECT origin AS code, count(*) AS departures FROM f WHERE origin IS NOT NULL GROUP BY 1),
a AS (SELECT dest AS code, count(*) AS arrivals FROM f WHERE dest IS NOT NULL GROUP BY 1),
j AS (SELECT l.iata_code, l.name, departures, arrivals, departures + arrivals AS total
      FROM d JOIN a USING (code) JOIN ({AIRPORT_LOOKUP_SQL}) l ON l.iata_code = code)
SELECT CAST(row_number() OVER (ORDER BY total DESC, iata_code, name) AS INTEGER) AS rank, *
FROM j ORDER BY total DESC, iata_code, name LIMIT 5
"""

FLIGHT_DELAY_BY_AIRPORT_SQL = f"""
WITH f AS ({FLIGHT_RECORDS_PARSE_SQL}),
d AS (SELECT origin AS code, avg(dep_delay) AS avg_dep_delay FROM f
      WHERE origin IS NOT NULL AND dep_delay IS NOT NULL GROUP BY 1),
a AS (SELECT dest AS code, avg(arr_delay) AS avg_arr_delay FROM f
      WHERE dest IS NOT NULL AND arr_delay IS NOT NULL GROUP BY 1),
j AS (SELECT l.iata_code, l.name, avg_dep_delay, avg_arr_delay,
             round(avg_dep_delay + avg_arr_delay, 2) AS total_delay
      FROM d JOIN a USING (code) JOIN ({AIRPORT_LOOKUP_SQL}) l ON l.iata_code = code)
SELECT CAST(row_number() OVER (ORDER BY total_delay DESC, iata_code, name) AS INTEGER) AS rank, *
FROM j ORDER BY total_delay DESC, iata_code, name LIMIT 20
"""


def flight_delay_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean flight delay per weekday of the flight date."""
    return ops.delay_by_weekday(flight_records_parse(spark, data_dir))


FLIGHT_DELAY_BY_WEEKDAY_SQL = f"""
WITH f AS ({FLIGHT_RECORDS_PARSE_SQL})
SELECT CAST(isodow(flight_date) AS INTEGER) AS weekday, dayname(flight_date) AS day_name,
       round(avg((dep_delay + arr_delay) / 2), 2) AS avg_delay, count(*) AS n_flights
FROM f WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL AND flight_date IS NOT NULL
GROUP BY 1, 2
"""
