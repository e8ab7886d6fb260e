"""Trip-graph jobs over ``taxi_trip_counts`` and ``community_areas``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurochs.operators import graph as ops
from aurochs.operators.relational import coefficient_of_variation, rank_correlation
from aurochs.sources.tables import read_table

AREA_MEASURES = ["hardship", "crowded_pct", "poverty_pct", "unemployed_pct",
                 "no_diploma_pct", "dependent_pct", "income"]


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trip_counts")


def areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "community_areas")


def area_transition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.transition_weights(trips(spark, data_dir))


def area_traffic_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.traffic_rank(trips(spark, data_dir))


def area_traffic_rank_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.traffic_rank_steps(trips(spark, data_dir))


def area_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flow_matrix(trips(spark, data_dir), areas(spark, data_dir))


def area_rank_vs_hardship(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rank_vs_index(areas(spark, data_dir), area_traffic_rank(spark, data_dir))


def area_index_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = areas(spark, data_dir).where(F.col("area").isNotNull())
    return coefficient_of_variation(rows, AREA_MEASURES)


def area_traffic_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly an area's traffic rank goes together with each social measure."""
    ranks = area_traffic_rank(spark, data_dir).select(F.col("node").alias("area"), "score")
    scored = areas(spark, data_dir).where(F.col("area").isNotNull()).join(ranks, "area")
    return rank_correlation(scored, "score", AREA_MEASURES).withColumnRenamed("n", "n_areas")


def trip_total_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip total and rows read, gathered while the edge table is built."""
    _, totals = ops.materialized_edges(trips(spark, data_dir))
    return spark.createDataFrame([(int(totals["total_trips"]), int(totals["n_rows"]))],
                                 "total_trips bigint, n_rows bigint")


_EDGES = """
SELECT pickup_community_area AS src, dropoff_community_area AS dst, sum(trips)::BIGINT AS trips
FROM taxi_trip_counts
WHERE pickup_community_area IS NOT NULL AND dropoff_community_area IS NOT NULL AND trips IS NOT NULL
GROUP BY 1, 2
"""

AREA_TRANSITION_WEIGHTS_SQL = f"""
SELECT src, dst, trips, trips / sum(trips) OVER (PARTITION BY src) AS p FROM ({_EDGES})
"""


def _steps_sql() -> str:
    parts = [f"e AS ({AREA_TRANSITION_WEIGHTS_SQL})",
             "n AS (SELECT src AS node FROM e UNION SELECT dst FROM e)",
             "s0 AS (SELECT node, 1.0 / (SELECT sum(trips) FROM e) AS score FROM n)"]
    for k in range(1, 7):
        parts.append(f"s{k} AS (SELECT n.node, coalesce(f.score, 0.0) AS score FROM n LEFT JOIN "
                     f"(SELECT dst AS node, sum(p * score) AS score FROM e JOIN s{k - 1} ON e.src = s{k - 1}.node "
                     f"GROUP BY dst) f USING (node))")
    return "WITH " + ",\n".join(parts)


AREA_TRAFFIC_RANK_STEPS_SQL = _steps_sql() + "\n" + "\nUNION ALL ".join(
    f"SELECT node, {k}::INTEGER AS step, score FROM s{k}" for k in range(7))

AREA_TRAFFIC_RANK_SQL = _steps_sql() + """
SELECT node, score, CAST(row_number() OVER (ORDER BY score DESC, node) AS INTEGER) AS rank
FROM s6 WHERE node <> 0
"""

AREA_FLOW_MATRIX_SQL = f"""
WITH n AS (SELECT DISTINCT area FROM community_areas WHERE area IS NOT NULL)
SELECT a.area AS pickup_area, b.area AS dropoff_area,
       CASE WHEN e.trips > 0 THEN log10(e.trips) END AS log_trips
FROM n a, n b LEFT JOIN ({_EDGES}) e ON e.src = a.area AND e.dst = b.area
"""

AREA_RANK_VS_HARDSHIP_SQL = f"""
WITH r AS ({AREA_TRAFFIC_RANK_SQL})
SELECT area, name, hardship, income, r.score, r.rank,
       CASE WHEN hardship <> 0 THEN 1.0 / hardship END AS inverse_hardship
FROM community_areas LEFT JOIN r ON r.node = area WHERE area IS NOT NULL
"""

AREA_INDEX_VARIATION_SQL = "\nUNION ALL ".join(
    f"SELECT '{m}' AS measure, CASE WHEN avg({m}) <> 0 THEN stddev_pop({m}) / avg({m}) END AS cv "
    f"FROM community_areas WHERE area IS NOT NULL" for m in AREA_MEASURES)

TRIP_TOTAL_OBSERVED_SQL = """
SELECT coalesce(sum(trips), 0)::BIGINT AS total_trips, count(*)::BIGINT AS n_rows FROM taxi_trip_counts
"""
