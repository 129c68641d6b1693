"""Reports over parsed access-log requests.

Totals used for shares are uncorrelated scalar subqueries
(``DataFrame.scalar()``): computed once and used as a literal, so no
per-row table is joined or gathered in one task.  Busy clients (a crawler
or shared gateways sending a tenth of all lines) only meet hash
aggregations, which combine partial counts before the shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.useragent import browser_family
from tidemark.operators.topk import top_k
from tidemark.session import new_run_dir
from tidemark.sources.access_log import (PARSED_COLUMNS, PARSED_REQUESTS_SQL, parse_lines,
                                         unparsed_lines)
from tidemark.sources.tables import Tables, schema_of
from tidemark.sources.versioned import latest_version_path, write_version

_W = "WITH " + PARSED_REQUESTS_SQL


def _is_error(status):
    return (status >= 500) & (status <= 599)


def parse_access_log(spark: SparkSession, log_path: str, out_dir: str) -> dict[str, str]:
    """Write parsed requests partitioned by request date, and the lines
    that do not parse (line_no, server, line) to a quarantine table, each
    as a new version below ``out_dir``."""
    lines = spark.read.schema(schema_of("access_log")).parquet(log_path)
    parsed_path = os.path.join(out_dir, "requests")
    quarantine_path = os.path.join(out_dir, "quarantine")
    write_version(parse_lines(lines).withColumn("request_date", F.to_date("request_time")),
                  parsed_path, ["request_date"])
    write_version(unparsed_lines(lines), quarantine_path)
    return {"requests": parsed_path, "quarantine": quarantine_path}


def parse_access_log_job(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "parse_access_log")
    paths = parse_access_log(spark, f"{root}/access_log.parquet", out)
    return (spark.read.parquet(latest_version_path(spark, paths["requests"]))
            .select(*PARSED_COLUMNS))


PARSE_ACCESS_LOG_SQL = _W + "\nSELECT * FROM parsed"


def requests(spark: SparkSession, root: str) -> DataFrame:
    return parse_lines(Tables(spark, root).access_log)


def top_request_paths(reqs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested paths (query string removed)."""
    per = (reqs.withColumn("path_only", F.substring_index("path", "?", 1))
           .groupBy("path_only")
           .agg(F.count(F.lit(1)).alias("n_requests"),
                F.countDistinct("client_ip").alias("n_clients"),
                F.count(F.when(_is_error(F.col("status")), 1)).alias("n_errors")))
    top = top_k(per, [F.col("n_requests").desc(), F.col("path_only").asc()], k)
    return top.select(F.col("rank").cast("int"), "path_only", "n_requests", "n_clients",
                      "n_errors")


TOP_REQUEST_PATHS_SQL = _W + """
, p AS (
  SELECT split_part(path, '?', 1) AS path_only, count(*) AS n_requests,
         count(DISTINCT client_ip) AS n_clients,
         count(CASE WHEN status BETWEEN 500 AND 599 THEN 1 END) AS n_errors
  FROM parsed GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, path_only) AS INTEGER) AS rank,
         path_only, n_requests, n_clients, n_errors FROM p)
WHERE rank <= 20"""


def top_client_ips(reqs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest client addresses with bytes sent and share."""
    per = reqs.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("n_bytes"))
    total = per.select(F.sum("n_requests")).scalar()
    top = top_k(per, [F.col("n_requests").desc(), F.col("client_ip").asc()], k)
    return top.select(F.col("rank").cast("int"), "client_ip", "n_requests", "n_bytes",
                      (F.col("n_requests") / total).alias("share"))


TOP_CLIENT_IPS_SQL = _W + """
, c AS (SELECT client_ip, count(*) AS n_requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS n_bytes
        FROM parsed GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, client_ip) AS INTEGER) AS rank,
         client_ip, n_requests, n_bytes, n_requests / (SELECT count(*) FROM parsed) AS share
  FROM c)
WHERE rank <= 10"""


def browser_share(reqs: DataFrame) -> DataFrame:
    """Share of requests per browser family."""
    per = (reqs.groupBy(browser_family(F.col("user_agent")).alias("family"))
           .agg(F.count(F.lit(1)).alias("n_requests")))
    total = per.select(F.sum("n_requests")).scalar()
    return per.withColumn("share", F.col("n_requests") / total)


BROWSER_SHARE_SQL = _W + """
, f AS (
  SELECT CASE WHEN user_agent IS NULL OR user_agent = '-' THEN 'unknown'
              WHEN lower(user_agent) LIKE '%bot%' OR lower(user_agent) LIKE '%crawler%' THEN 'bot'
              WHEN starts_with(user_agent, 'curl/') THEN 'cli'
              WHEN starts_with(user_agent, 'shopapp/') THEN 'app'
              WHEN contains(user_agent, 'Firefox/') THEN 'firefox'
              WHEN contains(user_agent, 'Chrome/') THEN 'chrome'
              WHEN contains(user_agent, 'Safari/') THEN 'safari'
              ELSE 'other' END AS family
  FROM parsed)
SELECT family, count(*) AS n_requests, count(*) / (SELECT count(*) FROM parsed) AS share
FROM f GROUP BY 1"""


def heavy_client_ips(reqs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Clients sending at least ``min_share`` of all requests, with signals
    that tell crawlers (many paths, no referrer, bursts) from gateways."""
    counts = reqs.groupBy("client_ip").agg(F.count(F.lit(1)).alias("n_requests"))
    total = counts.select(F.sum("n_requests")).scalar()
    # At most 1 / min_share clients can be heavy, so they are sent to the
    # requests; only the heavy clients' requests are looked at further.
    heavy = counts.filter(F.col("n_requests") >= F.lit(min_share) * total)
    theirs = reqs.join(F.broadcast(heavy.select("client_ip")), "client_ip", "left_semi")
    signals = theirs.groupBy("client_ip").agg(
        F.countDistinct("path").alias("n_paths"),
        F.count(F.when(F.col("referrer").isNull(), 1)).alias("_no_ref"),
        F.array_sort(F.collect_set("user_agent")).alias("agents"))
    minute = F.date_trunc("minute", "request_time")
    peaks = (theirs.groupBy("client_ip", minute.alias("_minute")).agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("client_ip").agg(F.max("_n").alias("peak_minute")))
    return (heavy.join(signals, "client_ip").join(peaks, "client_ip")
            .select("client_ip", "n_requests", (F.col("n_requests") / total).alias("share"),
                    "n_paths", "peak_minute",
                    (F.col("_no_ref") / F.col("n_requests")).alias("no_referrer_share"),
                    "agents"))


HEAVY_CLIENT_IPS_SQL = _W + """
, tot AS (SELECT count(*) AS n FROM parsed),
per AS (
  SELECT client_ip, count(*) AS n_requests, count(DISTINCT path) AS n_paths,
         count(CASE WHEN referrer IS NULL THEN 1 END) AS no_ref,
         list_sort(list(DISTINCT user_agent) FILTER (WHERE user_agent IS NOT NULL)) AS agents
  FROM parsed GROUP BY 1),
pk AS (
  SELECT client_ip, max(n) AS peak_minute FROM (
    SELECT client_ip, date_trunc('minute', request_time), count(*) AS n FROM parsed GROUP BY 1, 2)
  GROUP BY 1)
SELECT client_ip, n_requests, n_requests / tot.n AS share, n_paths, peak_minute,
       no_ref / n_requests AS no_referrer_share, agents
FROM per JOIN pk USING (client_ip), tot
WHERE n_requests >= 0.01 * tot.n"""


def response_time_percentiles(reqs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 response time per request date and path
    family.  ``percentile_approx`` returns input values with rank error at
    most 1/accuracy of the group size, from mergeable per-task summaries."""
    family = F.regexp_extract("path", r"^[^/]*/([^/?]*)", 1)
    q = F.percentile_approx("response_seconds", [0.5, 0.95, 0.99], accuracy)
    out = (reqs.groupBy(F.to_date("request_time").alias("request_date"),
                        family.alias("family"))
           .agg(F.count(F.lit(1)).alias("n_requests"), q.alias("_q")))
    return out.select("request_date", "family", "n_requests",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                      F.col("_q")[2].alias("p99"))


def sliding_error_rate(reqs: DataFrame, length: str = "5 minutes",
                       slide: str = "1 minute") -> DataFrame:
    """Server error rate over sliding windows (5 minutes, every minute)."""
    w = F.window("request_time", length, slide)
    out = (reqs.groupBy(w.alias("w"))
           .agg(F.count(F.lit(1)).alias("n_requests"),
                F.count(F.when(_is_error(F.col("status")), 1)).alias("n_errors")))
    return out.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                      "n_requests", "n_errors",
                      (F.col("n_errors") / F.col("n_requests")).alias("error_rate"))


SLIDING_ERROR_RATE_SQL = _W + """
, w AS (
  SELECT date_trunc('minute', request_time) - to_minutes(CAST(k AS BIGINT)) AS window_start, status
  FROM parsed, range(5) r(k))
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS n_requests,
       count(CASE WHEN status BETWEEN 500 AND 599 THEN 1 END) AS n_errors,
       count(CASE WHEN status BETWEEN 500 AND 599 THEN 1 END) / count(*) AS error_rate
FROM w GROUP BY 1"""


def top_request_paths_job(spark: SparkSession, root: str) -> DataFrame:
    return top_request_paths(requests(spark, root))


def top_client_ips_job(spark: SparkSession, root: str) -> DataFrame:
    return top_client_ips(requests(spark, root))


def browser_share_job(spark: SparkSession, root: str) -> DataFrame:
    return browser_share(requests(spark, root))


def heavy_client_ips_job(spark: SparkSession, root: str) -> DataFrame:
    return heavy_client_ips(requests(spark, root))


def response_time_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return response_time_percentiles(requests(spark, root))


def sliding_error_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return sliding_error_rate(requests(spark, root))


def bot_traffic_daily(reqs: DataFrame) -> DataFrame:
    """Per request date and server: requests and bytes, and the part of
    them sent by user agents classified as bots."""
    is_bot = browser_family(F.col("user_agent")) == "bot"
    b = F.coalesce(F.col("bytes"), F.lit(0))
    out = (reqs.groupBy(F.to_date("request_time").alias("request_date"), "server")
           .agg(F.count(F.lit(1)).alias("n_requests"),
                F.count(F.when(is_bot, 1)).alias("n_bot_requests"),
                F.sum(b).cast("bigint").alias("n_bytes"),
                F.coalesce(F.sum(F.when(is_bot, b)), F.lit(0)).cast("bigint")
                .alias("bot_bytes")))
    return out.withColumn("bot_share", F.col("n_bot_requests") / F.col("n_requests"))


BOT_TRAFFIC_DAILY_SQL = _W + """
, b AS (SELECT *, user_agent IS NOT NULL AND user_agent <> '-'
                  AND (lower(user_agent) LIKE '%bot%' OR lower(user_agent) LIKE '%crawler%') AS is_bot
        FROM parsed)
SELECT CAST(request_time AS DATE) AS request_date, server, count(*) AS n_requests,
       count(CASE WHEN is_bot THEN 1 END) AS n_bot_requests,
       CAST(coalesce(sum(coalesce(bytes, 0)), 0) AS BIGINT) AS n_bytes,
       CAST(coalesce(sum(CASE WHEN is_bot THEN coalesce(bytes, 0) END), 0) AS BIGINT) AS bot_bytes,
       count(CASE WHEN is_bot THEN 1 END) / count(*) AS bot_share
FROM b GROUP BY 1, 2"""


def bot_traffic_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return bot_traffic_daily(requests(spark, root))
