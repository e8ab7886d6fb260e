"""Per-order list jobs over ``lineitem``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aurochs.operators import arrays as ops
from aurochs.sources.tables import read_table


def lineitems(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lineitem")


def order_quantity_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.quantity_folds(lineitems(spark, data_dir))


def order_line_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.line_zip(lineitems(spark, data_dir))


def array_flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integers of each nested list, in order."""
    return ops.flatten_nested(read_table(spark, data_dir, "nested_lists"))


ORDER_QUANTITY_FOLDS_SQL = """
WITH q AS (SELECT l_orderkey, list_sort(list(CAST(trunc(l_quantity) AS BIGINT)) FILTER (WHERE l_quantity IS NOT NULL)) AS quantities
           FROM lineitem GROUP BY 1),
q2 AS (SELECT l_orderkey, coalesce(quantities, []::BIGINT[]) AS quantities FROM q)
SELECT l_orderkey, quantities, coalesce(list_sum(quantities), 0)::BIGINT AS q_sum,
       CASE WHEN len(quantities) > 0 THEN (2 * quantities[1] - list_sum(quantities))::BIGINT END AS q_sub_left,
       CASE WHEN len(quantities) > 0 THEN list_sum(list_transform(quantities, lambda x, i: CASE WHEN i % 2 = 1 THEN x ELSE -x END))::BIGINT END AS q_sub_right
FROM q2
"""

ORDER_LINE_ZIP_SQL = """
WITH l AS (SELECT l_orderkey, list({'quantity': l_quantity, 'price': l_extendedprice, 'discount': l_discount}
             ORDER BY l_linenumber, l_quantity, l_extendedprice, l_discount)
             FILTER (WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL) AS z
           FROM lineitem GROUP BY 1)
SELECT l_orderkey, coalesce(z, []) AS zipped,
       coalesce(list_transform(z, lambda e: e.price * (1 - e.discount)), []::DOUBLE[]) AS net FROM l
"""
