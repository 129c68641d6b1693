"""Parse web-server access-log lines (combined format plus response time).

A line is well formed when it is exactly::

    IP - USER [dd/Mon/yyyy:HH:MM:SS +0000] "METHOD PATH PROTO" STATUS BYTES "REFERRER" "AGENT" rt=SECONDS

with METHOD in capital letters, PATH and PROTO without spaces, a
three-digit STATUS, BYTES digits or '-', and SECONDS digits with a decimal
point.  Anything else (cut-off lines, junk, extra fields) is not parsed
and goes to quarantine.  Parsing is a map-only step with JVM regular
expressions: no shuffle, and it scales with the number of input files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.spread import SPREAD_COL, spread

# One anchored pattern for the whole line; \z (not $) so that a trailing
# line break does not pass as well formed.
LINE_PATTERN = (r'^(\S+) - (\S+) \[(\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2}) \+0000\] '
                r'"([A-Z]+) (\S+) (\S+)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)" rt=(\d+\.\d+)\z')
STAMP_FORMAT = "dd/MMM/yyyy:HH:mm:ss"
GROUPS = {"client_ip": 1, "user_name": 2, "_stamp": 3, "method": 4, "path": 5,
          "protocol": 6, "status": 7, "bytes": 8, "referrer": 9, "user_agent": 10,
          "response_seconds": 11}
PARSED_COLUMNS = ["line_no", "server", "client_ip", "user_name", "request_time", "method",
                  "path", "protocol", "status", "bytes", "referrer", "user_agent",
                  "response_seconds"]


# The match rewrites a line into its groups separated by this character.
_SEP = "\u0001"
_REWRITE = _SEP.join(f"${i}" for i in range(1, len(GROUPS) + 1))


def _line_fields(line: Column) -> Column:
    """The groups of a matching line as an array; another length if it does
    not match.  Only a line that contains the separator itself is matched
    group by group."""
    groups = F.array(*[F.regexp_extract(line, LINE_PATTERN, i) for i in GROUPS.values()])
    return (F.when(~line.contains(_SEP), F.split(F.regexp_replace(line, LINE_PATTERN, _REWRITE), _SEP, -1))
            .when(line.rlike(LINE_PATTERN), groups))


def _dash_null(c: Column) -> Column:
    return F.when(c != "-", c)


def with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add the parsed request columns and ``_ok`` (line is well formed).

    Each line is matched once: the array of its fields is computed beside the
    partition id, below which Spark pushes no filter, and all later columns
    and filters read that array.
    """
    df = spread(lines).withColumns({"_f": _line_fields(F.col("line")), SPREAD_COL: F.spark_partition_id()})
    df = df.withColumn("_m", F.coalesce(F.size("_f") == len(GROUPS), F.lit(False)))

    def field(name: str) -> Column:
        return F.when(F.col("_m"), F.col("_f")[GROUPS[name] - 1])

    stamp = F.try_to_timestamp(field("_stamp"), F.lit(STAMP_FORMAT))
    df = df.select(
        "*",
        field("client_ip").alias("client_ip"),
        _dash_null(field("user_name")).alias("user_name"),
        stamp.cast("timestamp_ntz").alias("request_time"),
        field("method").alias("method"),
        field("path").alias("path"),
        field("protocol").alias("protocol"),
        field("status").try_cast("int").alias("status"),
        _dash_null(field("bytes")).try_cast("bigint").alias("bytes"),
        field("bytes").alias("_raw_bytes"),
        _dash_null(field("referrer")).alias("referrer"),
        _dash_null(field("user_agent")).alias("user_agent"),
        field("response_seconds").try_cast("double").alias("response_seconds"))
    ok = (F.col("_m") & F.col("request_time").isNotNull()
          & (F.col("bytes").isNotNull() | (F.col("_raw_bytes") == "-"))
          & (F.col(SPREAD_COL) >= 0))  # keeps the match below filters on _ok
    return (df.withColumn("_ok", F.coalesce(ok, F.lit(False)))
            .drop("_m", "_f", "_raw_bytes", SPREAD_COL))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Well-formed lines as typed request rows."""
    return with_parsed_fields(lines).filter(F.col("_ok")).select(*PARSED_COLUMNS)


def unparsed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not well formed, for the quarantine table."""
    return (with_parsed_fields(lines).filter(~F.col("_ok"))
            .select("line_no", "server", "line"))


# DuckDB statement of the same layout (RE2 syntax is compatible here).
_NAMES = ["client_ip", "user_name", "stamp", "method", "path", "protocol", "status", "bytes",
          "referrer", "user_agent", "seconds"]
PARSED_REQUESTS_SQL = rf"""
m AS (
  SELECT line_no, server, regexp_extract(line, '{LINE_PATTERN}', {_NAMES!r}) AS g
  FROM access_log WHERE regexp_full_match(line, '{LINE_PATTERN[1:-2]}')),
parsed AS (
  SELECT line_no, server, g.client_ip, nullif(g.user_name, '-') AS user_name,
    strptime(g.stamp, '%d/%b/%Y:%H:%M:%S') AS request_time, g.method, g.path, g.protocol,
    CAST(g.status AS INTEGER) AS status, TRY_CAST(nullif(g.bytes, '-') AS BIGINT) AS bytes,
    nullif(g.referrer, '-') AS referrer, nullif(g.user_agent, '-') AS user_agent,
    CAST(g.seconds AS DOUBLE) AS response_seconds
  FROM m)"""
