"""Generic relational building blocks shared by the domain jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F


def sum_by_key(pairs: DataFrame, key: str = "key", value: str = "value",
               out: str = "value") -> DataFrame:
    """Sum of integral values per key; values that are not integers are skipped
    (a reducer reading ``key TAB value`` pairs)."""
    v = F.col(value).cast("string").try_cast("long")
    return (pairs.where(v.isNotNull())
            .groupBy(key).agg(F.sum(v).alias(out)))


def mean_by_key(pairs: DataFrame, key: str = "key", value: str = "value",
                out: str = "mean") -> DataFrame:
    """Mean of numeric values per key, with the count behind it."""
    v = F.col(value).cast("string").try_cast("double")
    return (pairs.where(v.isNotNull())
            .groupBy(key).agg((F.sum(v) / F.count(v)).alias(out),
                              F.count(v).alias("n")))


def group_collect(df: DataFrame, key: Column, value: str, order: str,
                  key_name: str = "key", out: str = "values") -> DataFrame:
    """Values per computed key, listed in ``order`` order."""
    entries = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"),
                                                   F.col(value).alias("v"))))
    return (df.groupBy(key.alias(key_name))
            .agg(F.transform(entries, lambda e: e["v"]).alias(out)))


def with_share(counts: DataFrame, n: str = "n", out: str = "share") -> DataFrame:
    """Add ``n / sum(n)``.  The total is an aggregate of its own, so any number of
    groups stays spread over tasks."""
    total = counts.agg(F.sum(n)).scalar()
    return counts.withColumn(out, F.col(n).cast("double") / total)


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (every tie broken by the caller),
    numbered 1..k.  Planned as a bounded top-k, not a full sort."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def coefficient_of_variation(df: DataFrame, columns: list[str],
                             name: str = "measure", out: str = "cv") -> DataFrame:
    """Population standard deviation over mean of each column, one row per
    column; null when the column has no value or its mean is 0."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        mean = F.avg(x)
        aggs.append(F.when(mean != 0, F.stddev_pop(x) / mean).alias(c))
    wide = df.agg(*aggs)
    return wide.unpivot([], columns, name, out)


def rank_correlation(df: DataFrame, score: str, columns: list[str], name: str = "measure",
                     same: float = 1e-9) -> DataFrame:
    """Spearman's rank correlation of ``score`` with each column, as
    ``(measure, n, correlation)``.

    Each column counts the rows in which it and the score have a value; equal
    values share the mean of their ranks, and so do scores within a relative
    ``same``.  The result is null for fewer than two rows or if one side is
    constant."""
    long = df.select(score, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot([score], columns, name, "_value")
    long = long.where(F.col(score).isNotNull() & F.col("_value").isNotNull())
    by_score = Window.partitionBy(name).orderBy(score)
    apart = F.col(score) - F.lag(score).over(by_score) > same * F.abs(score)
    classes = long.withColumn("_apart", F.coalesce(apart.cast("int"), F.lit(0))).withColumn("_class", F.sum("_apart").over(by_score))

    def mean_rank(column: str) -> Column:
        ties = F.count(F.lit(1)).over(Window.partitionBy(name, column))
        return F.rank().over(Window.partitionBy(name).orderBy(column)) + (ties - 1) / 2

    ranks = classes.select(name, mean_rank("_class").alias("_x"), mean_rank("_value").alias("_y"))
    found = ranks.groupBy(name).agg(F.count(F.lit(1)).alias("n"), F.try_divide(
        F.covar_pop("_x", "_y"), F.stddev_pop("_x") * F.stddev_pop("_y")).alias("correlation"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], f"{name} string")
    return names.join(found, name, "left").select(name, F.coalesce("n", F.lit(0)).alias("n"), "correlation")


def observe_totals(df: DataFrame, name: str, **metrics: Column):
    """Attach an :class:`Observation` that gathers global metrics as a side
    result of whatever job consumes ``df``."""
    obs = Observation(name)
    return df.observe(obs, *[m.alias(k) for k, m in metrics.items()]), obs
