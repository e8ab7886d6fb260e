"""Access-log reports over ``access_log_lines(log_file, line)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aurochs.operators import weblogs as ops
from aurochs.sources.sinks import sink_key_value
from aurochs.sources.tables import read_table


def parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_access_log(read_table(spark, data_dir, "access_log_lines"))


def weblog_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed 11-field log lines as typed requests."""
    return parsed_log(spark, data_dir)


def weblog_method_share(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fraction of requests per HTTP method; ``out`` also writes key TAB value files."""
    result = ops.method_share(parsed_log(spark, data_dir))
    if out:
        sink_key_value(result, out, "method", "share")
    return result


def weblog_status_share(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fraction of responses per status class such as 400-499."""
    result = ops.status_share(parsed_log(spark, data_dir))
    if out:
        sink_key_value(result, out, "status_class", "share")
    return result


def weblog_client_errors_per_ip(spark: SparkSession, data_dir: str,
                                out: str | None = None) -> DataFrame:
    """Client-error responses per address (every address with one)."""
    result = ops.client_errors_per_ip(parsed_log(spark, data_dir))
    if out:
        sink_key_value(result, out, "ip", "n")
    return result


def weblog_top_error_ips(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The five addresses with the most client errors."""
    result = ops.top_error_ips(parsed_log(spark, data_dir), 5)
    if out:
        sink_key_value(result.orderBy("rank"), out, "ip", "n")
    return result


# Shell-word splitting restated for a linear-time regex engine.
_PIECE = r"""[^ \t\r\n"'\\]+|\\.|"(?:[^"\\]|\\.)*"|'[^']*'"""
_WORD = r"(?s)(?:" + _PIECE + r")+"
_LINE = r"(?s)[ \t\r\n]*(?:(?:" + _PIECE + r")+[ \t\r\n]*)*"
_QPIECE = r"""(?s)[^"'\\]+|\\.|"(?:[^"\\]|\\.)*"|'[^']*'"""


def _q(s: str) -> str:
    return s.replace("'", "''")


def _unquote_sql(expr: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({expr}, '{_q(_QPIECE)}'), "
            "lambda p: CASE WHEN p[1] = '\"' THEN regexp_replace(p[2:-2], '(?s)\\\\(.)', '\\1', 'g') "
            "WHEN p[1] = '''' THEN p[2:-2] WHEN p[1] = '\\' THEN p[2:] ELSE p END), '')")


WEBLOG_PARSE_SQL = f"""
WITH w AS (
  SELECT log_file, regexp_extract_all(line, '{_q(_WORD)}') AS w
  FROM access_log_lines
  WHERE regexp_full_match(line, '{_q(_LINE)}')
), f AS (
  SELECT log_file, {_unquote_sql('w[1]')} AS ip, {_unquote_sql('w[6]')} AS request,
         {_unquote_sql('w[7]')} AS status
  FROM w WHERE len(w) = 11
)
SELECT log_file, ip, request, upper(split_part(request, ' ', 1)) AS method, status,
       CASE WHEN status = '' THEN NULL
            ELSE substr(status, 1, 1) || '00-' || substr(status, 1, 1) || '99' END AS status_class
FROM f
"""

WEBLOG_METHOD_SHARE_SQL = f"""
WITH p AS ({WEBLOG_PARSE_SQL}), c AS (SELECT method, count(*) AS n FROM p GROUP BY method)
SELECT method, n, n / sum(n) OVER () AS share FROM c
"""

WEBLOG_STATUS_SHARE_SQL = f"""
WITH p AS ({WEBLOG_PARSE_SQL}),
c AS (SELECT status_class, count(*) AS n FROM p WHERE status_class IS NOT NULL GROUP BY 1)
SELECT status_class, n, n / sum(n) OVER () AS share FROM c
"""

WEBLOG_CLIENT_ERRORS_PER_IP_SQL = f"""
WITH p AS ({WEBLOG_PARSE_SQL})
SELECT ip, count(*) AS n FROM p WHERE starts_with(status, '4') GROUP BY ip
"""

WEBLOG_TOP_ERROR_IPS_SQL = f"""
WITH c AS ({WEBLOG_CLIENT_ERRORS_PER_IP_SQL})
SELECT CAST(row_number() OVER (ORDER BY n DESC, ip DESC) AS INTEGER) AS rank, ip, n
FROM c ORDER BY n DESC, ip DESC LIMIT 5
"""


def weblog_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address's requests cut into visits at pauses of over 30 minutes."""
    return ops.visits(read_table(spark, data_dir, "access_log_lines"))


def weblog_requests_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic profile: well-formed requests and client errors per UTC hour."""
    return ops.requests_per_hour(read_table(spark, data_dir, "access_log_lines"))


WEBLOG_REQUESTS_PER_HOUR_SQL = f"""
WITH w AS (
  SELECT regexp_extract_all(line, '{_q(_WORD)}') AS w FROM access_log_lines
  WHERE regexp_full_match(line, '{_q(_LINE)}')
), f AS (
  SELECT {_unquote_sql('w[4]')} AS t, {_unquote_sql('w[5]')} AS z, {_unquote_sql('w[7]')} AS status
  FROM w WHERE len(w) = 11
)
SELECT date_trunc('hour', try_strptime(regexp_replace(t, '^\\[', '') || ' ' || regexp_replace(z, '\\]$', ''),
                                        '%d/%b/%Y:%H:%M:%S %z')) AS hour,
       count(*) AS n, count(*) FILTER (WHERE starts_with(status, '4')) AS n_client_errors
FROM f GROUP BY 1
"""


def weblog_bytes_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes served per status class."""
    return ops.bytes_per_status(read_table(spark, data_dir, "access_log_lines"))


WEBLOG_BYTES_PER_STATUS_SQL = f"""
WITH w AS (
  SELECT regexp_extract_all(line, '{_q(_WORD)}') AS w FROM access_log_lines
  WHERE regexp_full_match(line, '{_q(_LINE)}')
), f AS (
  SELECT {_unquote_sql('w[7]')} AS status, {_unquote_sql('w[8]')} AS b FROM w WHERE len(w) = 11
), g AS (
  SELECT substr(status, 1, 1) || '00-' || substr(status, 1, 1) || '99' AS status_class,
         CASE WHEN b = '-' THEN 0 ELSE TRY_CAST(b AS BIGINT) END AS size
  FROM f WHERE status <> ''
)
SELECT status_class, count(*) AS n, coalesce(sum(size), 0)::BIGINT AS bytes,
       count(*) FILTER (WHERE size IS NULL) AS n_unknown_bytes
FROM g GROUP BY 1
"""
