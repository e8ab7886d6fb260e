"""Access-log jobs: parse, method and status shares, client errors per address.

One scan of the raw lines feeds every report; all parsing is JVM-side regex
work, and every report is a partial + final hash aggregate, so a hot client
address (a large share of all lines) is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurochs.functions.weblog import (request_method, shell_balanced, shell_unquote,
                                      shell_words, status_class)
from aurochs.operators.relational import top_k, with_share

LOG_FIELDS = 11  # address, ident, user, time, zone, request, status, bytes, referer, agent, extra


def well_formed(lines: DataFrame, line: str, keep: tuple[str, ...], **fields: int) -> DataFrame:
    """The named fields, given by position, of balanced lines of exactly eleven
    shell words.  A generator splits each line once; filters on the fields stay
    above it and do not repeat the split."""
    def picked(words):
        return F.struct(*[shell_unquote(F.get(words, at)).alias(name) for name, at in fields.items()])

    whole = F.filter(F.array(shell_words(F.col(line))), lambda words: F.size(words) == LOG_FIELDS)
    return lines.where(shell_balanced(F.col(line))).select(*keep, F.inline(F.transform(whole, picked)))


def parse_access_log(lines: DataFrame, line: str = "line",
                     keep: tuple[str, ...] = ("log_file",)) -> DataFrame:
    """Typed requests from well-formed raw log lines.  Repeated input lines give
    repeated rows."""
    return well_formed(lines, line, keep, ip=0, request=5, status=6).select(
        *keep, "ip", "request", request_method(F.col("request")).alias("method"),
        "status", status_class(F.col("status")).alias("status_class"))


def client_errors(log: DataFrame) -> DataFrame:
    """Requests whose status starts with ``4``."""
    return log.where(F.col("status").startswith("4"))


def method_share(log: DataFrame) -> DataFrame:
    """Count and fraction of requests per method."""
    counts = log.groupBy("method").agg(F.count(F.lit(1)).alias("n"))
    return with_share(counts)


def status_share(log: DataFrame) -> DataFrame:
    """Count and fraction of responses per status class (null class excluded)."""
    counts = (log.where(F.col("status_class").isNotNull())
              .groupBy("status_class").agg(F.count(F.lit(1)).alias("n")))
    return with_share(counts)


def client_errors_per_ip(log: DataFrame) -> DataFrame:
    """Number of client-error responses per address."""
    return client_errors(log).groupBy("ip").agg(F.count(F.lit(1)).alias("n"))


def top_error_ips(log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` addresses with most client errors; ties go to the larger
    address string, as a reverse text sort orders them."""
    counts = client_errors_per_ip(log)
    ranked = top_k(counts, k, [F.col("n").desc(), F.col("ip").desc()])
    return ranked.select("rank", "ip", "n")


def _served_at():
    """Time from the ``[dd/Mon/yyyy:HH:mm:ss`` and ``zone]`` fields, null if invalid."""
    stamp = F.concat_ws(" ", F.regexp_replace("day_time", r"^\[", ""), F.regexp_replace("zone", r"\]$", ""))
    return F.try_to_timestamp(stamp, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def timed_client_errors(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(ip, served_at)`` of each client error with a valid time."""
    hits = well_formed(lines, line, (), ip=0, day_time=3, zone=4, status=6).select("ip", _served_at().alias("served_at"), "status")
    return client_errors(hits).where(F.col("served_at").isNotNull()).select("ip", "served_at")


def top_per_hour(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` addresses with the largest ``n`` of each hour, ranked; equal ones
    go to the larger address string."""
    order = Window.partitionBy("hour").orderBy(F.col("n").desc(), F.col("ip").desc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("hour", "rank", "ip", "n")


def request_hours(lines: DataFrame, line: str = "line") -> DataFrame:
    """Well-formed requests with the UTC hour they were served in; unparsable
    times are null."""
    return well_formed(lines, line, (), day_time=3, zone=4, status=6).select(
        F.date_trunc("hour", _served_at()).alias("hour"), "status")


def _runs(spans: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Join spans of one key that follow each other within the gap."""
    in_time = Window.partitionBy(*keys).orderBy("visit_start")
    gap = F.unix_micros("visit_start") - F.unix_micros(F.lag("visit_end").over(in_time))
    new = F.when(gap > gap_minutes * 60_000_000, 1).otherwise(0)
    return (spans.withColumn("_new", new).withColumn("_run", F.sum("_new").over(in_time))
            .groupBy(*keys, "_run").agg(F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
                                        F.sum("n_requests").alias("n_requests"), F.sum("n_errors").alias("n_errors"))
            .drop("_run"))


def visits(lines: DataFrame, line: str = "line", gap_minutes: int = 30) -> DataFrame:
    """Requests of one address without a pause of more than ``gap_minutes``, as
    ``(ip, visit_start, visit_end, n_requests, n_errors)``.  Lines without a valid
    time are left out.

    Requests are joined within each UTC day first and the days' visits afterwards,
    so an address that sends a large share of all lines is spread over tasks."""
    hits = well_formed(lines, line, (), ip=0, day_time=3, zone=4, status=6).select(
        "ip", _served_at().alias("visit_start"), F.col("status").startswith("4").cast("long").alias("_error"))
    seconds = (hits.where(F.col("visit_start").isNotNull()).groupBy("ip", "visit_start")
               .agg(F.count(F.lit(1)).alias("n_requests"), F.sum("_error").alias("n_errors"))
               .withColumn("visit_end", F.col("visit_start"))
               .withColumn("_day", F.floor(F.unix_seconds("visit_start") / 86400)))
    return _runs(_runs(seconds, ["ip", "_day"], gap_minutes), ["ip"], gap_minutes)


def requests_per_hour(lines: DataFrame) -> DataFrame:
    """Requests and client errors per UTC hour of well-formed log lines."""
    return (request_hours(lines).groupBy("hour")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("status").startswith("4"), 1)).alias("n_client_errors")))


def bytes_per_status(lines: DataFrame, line: str = "line") -> DataFrame:
    """Requests and bytes served per status class of well-formed lines; a
    bytes field of ``-`` counts as 0, any other non-number as unknown."""
    parsed = well_formed(lines, line, (), status=6, _b=7).select(status_class("status").alias("status_class"), "_b")
    size = F.when(F.col("_b") == "-", F.lit(0).cast("long")).otherwise(F.col("_b").try_cast("long"))
    return (parsed.where(F.col("status_class").isNotNull())
            .groupBy("status_class")
            .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("bytes"),
                 F.count(F.when(size.isNull(), 1)).alias("n_unknown_bytes")))
