"""Per-order list jobs: folds, zips and flattening over collected lines.

Lines are collected per order key (a bounded group: an order's lines) after a
single shuffle on the key; everything after that is per-row higher-order
functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurochs.functions.arrays import (array_flatten_text, array_sub_left, array_sub_right,
                                      array_sum, array_zip)


def quantity_folds(lines: DataFrame) -> DataFrame:
    """Sorted integer quantities per order with their sum and the left and
    right subtraction folds."""
    per_order = (lines.groupBy("l_orderkey")
                 .agg(F.array_sort(F.collect_list(F.col("l_quantity").cast("long"))).alias("quantities")))
    q = F.col("quantities")
    return per_order.select("l_orderkey", "quantities", array_sum(q).alias("q_sum"),
                            array_sub_left(q).alias("q_sub_left"),
                            array_sub_right(q).alias("q_sub_right"))


def line_zip(lines: DataFrame) -> DataFrame:
    """Per order, its lines' (quantity, price, discount) zipped position by
    position in line-number order, and ``price * (1 - discount)`` of each."""
    complete = (F.col("l_quantity").isNotNull() & F.col("l_extendedprice").isNotNull()
                & F.col("l_discount").isNotNull())
    # Lines without a line number sort after the numbered ones.
    entry = F.struct(F.col("l_linenumber").isNull().alias("_no_line"), "l_linenumber",
                     "l_quantity", "l_extendedprice", "l_discount")
    per_order = (lines.groupBy("l_orderkey")
                 .agg(F.array_sort(F.collect_list(F.when(complete, entry))).alias("_e")))
    e = F.col("_e")
    quantities = F.transform(e, lambda x: x["l_quantity"])
    prices = F.transform(e, lambda x: x["l_extendedprice"])
    discounts = F.transform(e, lambda x: x["l_discount"])
    zipped = array_zip(quantities, prices, discounts, names=["quantity", "price", "discount"])
    return (per_order.select("l_orderkey", zipped.alias("zipped"))
            .withColumn("net", F.transform("zipped", lambda z: z["price"] * (1 - z["discount"]))))


def flatten_nested(df: DataFrame, column: str = "nested") -> DataFrame:
    """Add ``flat``: the integers of a nested-list text in left-to-right order."""
    return df.withColumn("flat", array_flatten_text(F.col(column)))
