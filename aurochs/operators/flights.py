"""On-time flight reports: parse positional records, lookups, delay means.

Every report aggregates the flights first and joins the name
lookups afterwards.  The airport reports explode each flight into its two
roles so one scan and one aggregate serve both origin and destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurochs.functions.datetime import time_of_day
from aurochs.functions.numeric import round_ratio
from aurochs.operators.relational import top_k

# Field positions (0-based) of the pipe-delimited record that the reports use.
FLIGHT_LAYOUT = [
    ("carrier", 0, "string"),
    ("flight_number", 1, "int"),
    ("origin", 6, "string"),
    ("dest", 7, "string"),
    ("flight_date", 8, "date"),
    ("sched_dep", 10, "int"),
    ("dep_delay", 20, "int"),
    ("arr_delay", 21, "int"),
    ("tail_number", 25, "string"),
    ("cancellation_code", 29, "string"),
]


def parse_positional(lines: DataFrame, layout=FLIGHT_LAYOUT, line: str = "line",
                     sep: str = "|", keep=("source_file",)) -> DataFrame:
    """Name and type fields by position; trimmed, empty or invalid fields are
    null, a missing position is null, and no row is dropped."""
    fields = F.split(F.col(line), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep, -1)
    cols = []
    for name, pos, typ in layout:
        raw = F.trim(F.get(fields, pos))
        raw = F.when(raw != "", raw)
        if typ == "date":
            val = F.try_to_date(raw, "yyyyMMdd")
        elif typ == "string":
            val = raw
        else:
            val = raw.try_cast(typ)
        cols.append(val.alias(name))
    return lines.select(*keep, *cols)


def carrier_names(docs: DataFrame, body: str = "body", file_name: str = "file_name") -> DataFrame:
    """``(code, name)`` from JSON objects mapping a code to a name; when a code
    repeats, the entry appearing last wins."""
    string = r'"((?:[^"\\]|\\.)*)"'
    pair = string + r"\s*:\s*" + string
    keys = F.regexp_extract_all(F.col(body), F.lit(pair), 1)
    vals = F.regexp_extract_all(F.col(body), F.lit(pair), 2)
    entries = docs.select(file_name, F.posexplode(F.arrays_zip(keys.alias("k"), vals.alias("v")))
                          .alias("pos", "e"))

    def decode(c):
        return F.from_json(F.concat(F.lit('["'), c, F.lit('"]')), "array<string>")[0]

    return (entries.select(decode(F.col("e.k")).alias("code"), decode(F.col("e.v")).alias("name"),
                           F.struct(file_name, "pos").alias("_at"))
            .groupBy("code").agg(F.max_by("name", "_at").alias("name")))


def airport_names(airports: DataFrame) -> DataFrame:
    """``(iata_code, name)`` of airports that have a code; not deduplicated."""
    return airports.where(F.col("iata_code").isNotNull()).select("iata_code", "name")


def _both_delays(flights: DataFrame) -> DataFrame:
    return flights.where(F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())


def delay_by_carrier(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Mean of ``(dep + arr) / 2`` per named carrier, 2 places, lowest first."""
    agg = (_both_delays(flights).groupBy("carrier")
           .agg(F.sum(F.col("dep_delay").cast("long") + F.col("arr_delay")).alias("_s"),
                F.count(F.lit(1)).alias("_n")))
    named = agg.join(carriers, agg.carrier == carriers.code)
    return (named.select("carrier", "name", round_ratio(F.col("_s"), F.col("_n") * 2, 2)
                         .alias("avg_delay"))
            .orderBy("avg_delay", "carrier"))


def delay_by_time_of_day(flights: DataFrame) -> DataFrame:
    """The same mean per scheduled departure period, lowest first."""
    agg = (_both_delays(flights).groupBy(time_of_day(F.col("sched_dep")).alias("time_of_day"))
           .agg(F.sum(F.col("dep_delay").cast("long") + F.col("arr_delay")).alias("_s"),
                F.count(F.lit(1)).alias("_n")))
    return (agg.select("time_of_day", round_ratio(F.col("_s"), F.col("_n") * 2, 2).alias("avg_delay"))
            .orderBy("avg_delay", "time_of_day"))


def _roles(flights: DataFrame, dep_value, arr_value) -> DataFrame:
    """Each flight as two rows: its origin with the departure value and its
    destination with the arrival value."""
    roles = F.array(F.struct(F.col("origin").alias("code"), dep_value.alias("dep"),
                             F.lit(None).cast("long").alias("arr")),
                    F.struct(F.col("dest").alias("code"), F.lit(None).cast("long").alias("dep"),
                             arr_value.alias("arr")))
    return flights.select(F.inline(roles)).where(F.col("code").isNotNull())


def delay_by_airport(flights: DataFrame, airports: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` airports by mean departure delay as origin plus mean arrival
    delay as destination (both unrounded; the total rounded last)."""
    roles = _roles(flights, F.col("dep_delay").cast("long"), F.col("arr_delay").cast("long"))
    agg = (roles.groupBy("code")
           .agg(F.sum("dep").alias("sd"), F.count("dep").alias("cd"),
                F.sum("arr").alias("sa"), F.count("arr").alias("ca"))
           .where((F.col("cd") > 0) & (F.col("ca") > 0)))
    # Exact total: (sd * ca + sa * cd) / (cd * ca), rounded half away from zero.
    num = (F.col("sd").cast("decimal(38,0)") * F.col("ca") + F.col("sa").cast("decimal(38,0)") * F.col("cd"))
    den = F.col("cd").cast("decimal(38,0)") * F.col("ca")
    scored = agg.select("code", (F.col("sd") / F.col("cd")).alias("avg_dep_delay"),
                        (F.col("sa") / F.col("ca")).alias("avg_arr_delay"),
                        round_ratio(num, den, 2).alias("total_delay"))
    names = airport_names(airports)
    named = scored.join(names, scored.code == names.iata_code)
    ranked = top_k(named, k, [F.col("total_delay").desc(), F.col("iata_code"), F.col("name")])
    return ranked.select("rank", "iata_code", "name", "avg_dep_delay", "avg_arr_delay", "total_delay")


def busiest_airports(flights: DataFrame, airports: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` airports by departures plus arrivals (every flight counts)."""
    roles = _roles(flights, F.lit(1).cast("long"), F.lit(1).cast("long"))
    agg = (roles.groupBy("code")
           .agg(F.count("dep").alias("departures"), F.count("arr").alias("arrivals"))
           .where((F.col("departures") > 0) & (F.col("arrivals") > 0)))
    names = airport_names(airports)
    named = (agg.join(names, agg.code == names.iata_code)
             .withColumn("total", F.col("departures") + F.col("arrivals")))
    ranked = top_k(named, k, [F.col("total").desc(), F.col("iata_code"), F.col("name")])
    return ranked.select("rank", "iata_code", "name", "departures", "arrivals", "total")


WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def delay_by_weekday(flights: DataFrame) -> DataFrame:
    """Mean of ``(dep + arr) / 2`` per weekday of the flight date (Monday 1),
    2 places, with the number of flights counted."""
    weekday = ((F.dayofweek("flight_date") + 5) % 7 + 1).alias("weekday")
    agg = (_both_delays(flights).where(F.col("flight_date").isNotNull()).groupBy(weekday)
           .agg(F.sum(F.col("dep_delay").cast("long") + F.col("arr_delay")).alias("_s"),
                F.count(F.lit(1)).alias("n_flights")))
    names = F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("weekday"))
    return agg.select(F.col("weekday").cast("int"), names.alias("day_name"),
                      round_ratio(F.col("_s"), F.col("n_flights") * 2, 2).alias("avg_delay"),
                      "n_flights")


def route_punctuality(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Flights, cancellations and median arrival delay of every route, and the
    carrier with the least mean of departure and arrival delay on it."""
    route = ["origin", "dest"]
    flights = flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
    totals = flights.groupBy(*route).agg(
        F.count(F.lit(1)).alias("flights"), F.count("cancellation_code").alias("cancelled"),
        F.median("arr_delay").alias("median_arr_delay"))
    # Means come from exact integer sums, so equal ones compare as equal.
    delay = F.col("dep_delay").cast("long") + F.col("arr_delay")
    best = (flights.where(F.col("carrier").isNotNull() & delay.isNotNull())
            .groupBy(*route, "carrier").agg((F.sum(delay) / F.count(delay)).alias("mean"))
            .groupBy(*route).agg(F.min_by("carrier", F.struct("mean", "carrier")).alias("best_carrier")))
    names = carriers.select(F.col("code").alias("best_carrier"), F.col("name").alias("best_carrier_name"))
    return (totals.join(best, route, "left").join(names, "best_carrier", "left")
            .select(*route, "flights", "cancelled", "median_arr_delay", "best_carrier", "best_carrier_name"))
