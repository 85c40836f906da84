"""Traffic reports over the request feed, as runnable queries.

Each function takes the session and the folder holding the tables and returns the lazy
report. `start`/`end` bound the time window (inclusive; datetimes or 'YYYY-MM-DDTHH:mm'
text read as UTC). The `*_SQL` constants state the same reports in plain SQL over the
tables registered as views; the tests check the Spark plans against them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.timewindow import Bound, parse_bound, time_window
from logsift.operators import reports, rollup, visits
from logsift.session import job_dir
from logsift.sources.tables import read_requests


def requests_in(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Rows of the request feed inside the window (all rows without bounds)."""
    return time_window(read_requests(spark, data_dir), start, end)


def top_ips(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None, limit: int = 10) -> DataFrame:
    """The client addresses with the most requests."""
    return reports.top_ips(requests_in(spark, data_dir, start, end), limit)


TOP_IPS_SQL = """
SELECT remote_host AS ip, count(*) AS request_count
FROM requests GROUP BY remote_host
ORDER BY request_count DESC, ip LIMIT 10
"""


def time_window_top_ips(
    spark: SparkSession,
    data_dir: str,
    start: str = "2026-03-05T00:00",
    end: str = "2026-03-06T12:00",
    limit: int = 10,
) -> DataFrame:
    """Top addresses in a window given as dashboard text; malformed text means no filter."""
    return reports.top_ips(requests_in(spark, data_dir, start, end), limit)


TIME_WINDOW_TOP_IPS_SQL = """
SELECT remote_host AS ip, count(*) AS request_count
FROM requests
WHERE "timestamp" BETWEEN TIMESTAMPTZ '2026-03-05 00:00:00+00' AND TIMESTAMPTZ '2026-03-06 12:00:00+00'
GROUP BY remote_host
ORDER BY request_count DESC, ip LIMIT 10
"""


def status_codes(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Requests per HTTP status code."""
    return reports.status_codes(requests_in(spark, data_dir, start, end))


STATUS_CODES_SQL = """
SELECT status_code, count(*) AS count FROM requests GROUP BY status_code
"""


def hourly_requests(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Requests per UTC hour of day, all days together."""
    return reports.hourly_requests(requests_in(spark, data_dir, start, end))


HOURLY_REQUESTS_SQL = """
SELECT CAST(hour("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS request_count
FROM requests GROUP BY 1
"""


def suspicious_requests(
    spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None, min_requests: int = 100
) -> DataFrame:
    """Addresses with many requests and their error, not-found and distinct-path counts."""
    return reports.suspicious_requests(requests_in(spark, data_dir, start, end), min_requests)


SUSPICIOUS_REQUESTS_SQL = """
SELECT remote_host AS ip, count(*) AS request_count,
       count(*) FILTER (WHERE status_code >= 400) AS error_count,
       count(*) FILTER (WHERE status_code = 404) AS not_found_count,
       count(DISTINCT path) AS unique_paths
FROM requests GROUP BY remote_host HAVING count(*) >= 100
"""


def suspicious_requests_approx(
    spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None, min_requests: int = 100
) -> DataFrame:
    """Suspicious addresses with a sketch-based distinct path count."""
    return reports.suspicious_requests(requests_in(spark, data_dir, start, end), min_requests, approx=True)


def user_agents(
    spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None, limit: int = 20
) -> DataFrame:
    """The most frequent user agents with their distinct addresses."""
    return reports.user_agents(requests_in(spark, data_dir, start, end), limit)


USER_AGENTS_SQL = """
SELECT user_agent, count(*) AS request_count, count(DISTINCT remote_host) AS unique_ips
FROM requests WHERE user_agent IS NOT NULL AND user_agent <> ''
GROUP BY user_agent ORDER BY request_count DESC, user_agent LIMIT 20
"""


def user_agents_approx(
    spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None, limit: int = 20
) -> DataFrame:
    """Top user agents with a sketch-based distinct address count."""
    return reports.user_agents(requests_in(spark, data_dir, start, end), limit, approx=True)


def user_agent_view(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Table form of the top ten agents, long agents shortened."""
    return reports.user_agent_view(requests_in(spark, data_dir, start, end))


USER_AGENT_VIEW_SQL = """
WITH top AS (
  SELECT user_agent, count(*) AS request_count, count(DISTINCT remote_host) AS unique_ips
  FROM requests WHERE user_agent IS NOT NULL AND user_agent <> ''
  GROUP BY user_agent ORDER BY request_count DESC, user_agent LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY request_count DESC, user_agent) AS INTEGER) AS rank,
       CASE WHEN length(user_agent) > 80 THEN substr(user_agent, 1, 80) || '...' ELSE user_agent END AS display_agent,
       user_agent AS full_agent, request_count, unique_ips
FROM top
"""


def dataset_summary(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """One row: rows, distinct addresses, earliest and latest request."""
    return reports.dataset_summary(requests_in(spark, data_dir, start, end))


DATASET_SUMMARY_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT remote_host) AS unique_ips,
       min("timestamp") AS earliest_request, max("timestamp") AS latest_request
FROM requests
"""


def dataset_summary_approx(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """One-row summary with a sketch-based distinct address count."""
    return reports.dataset_summary(requests_in(spark, data_dir, start, end), approx=True)


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest request time."""
    return reports.time_range(read_requests(spark, data_dir))


TIME_RANGE_SQL = """
SELECT min("timestamp") AS earliest, max("timestamp") AS latest FROM requests
"""


def per_ip_profile(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Per-address request, error, not-found, success, path and agent counts."""
    return reports.per_ip_profile(requests_in(spark, data_dir, start, end))


PER_IP_PROFILE_SQL = """
SELECT remote_host AS ip, count(*) AS request_count,
       count(*) FILTER (WHERE status_code >= 400) AS error_count,
       count(*) FILTER (WHERE status_code = 404) AS not_found_count,
       count(*) FILTER (WHERE status_code = 200) AS success_count,
       count(DISTINCT path) AS unique_paths, count(DISTINCT user_agent) AS unique_agents,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM requests GROUP BY remote_host
"""


def per_ip_profile_approx(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Per-address profile with sketch-based distinct counts."""
    return reports.per_ip_profile(requests_in(spark, data_dir, start, end), approx=True)


def daily_top_ips(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Per UTC day, the ten addresses with the most requests."""
    return reports.daily_top_ips(read_requests(spark, data_dir), limit)


DAILY_TOP_IPS_SQL = """
WITH c AS (
  SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS date, remote_host AS ip, count(*) AS request_count
  FROM requests GROUP BY 1, 2),
r AS (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY request_count DESC, ip) AS INTEGER) AS rank,
         ip, request_count FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def traffic_heatmap(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Requests, errors and distinct addresses per UTC date and hour."""
    return reports.traffic_heatmap(requests_in(spark, data_dir, start, end))


TRAFFIC_HEATMAP_SQL = """
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(hour("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) AS request_count, count(*) FILTER (WHERE status_code >= 400) AS error_count,
       count(DISTINCT remote_host) AS unique_ips
FROM requests GROUP BY 1, 2
"""


def response_size_histogram(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Requests and bytes per decade bucket of response size."""
    return reports.response_size_histogram(requests_in(spark, data_dir, start, end))


RESPONSE_SIZE_HISTOGRAM_SQL = """
SELECT CASE WHEN response_size = 0 THEN 0
            ELSE CAST(pow(10, length(CAST(response_size AS VARCHAR)) - 1) AS BIGINT) END AS bucket_low,
       count(*) AS request_count, CAST(sum(response_size) AS BIGINT) AS total_bytes
FROM requests WHERE response_size IS NOT NULL GROUP BY 1
"""


def file_extensions(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Requests per file extension of the requested path."""
    return reports.file_extensions(requests_in(spark, data_dir, start, end))


FILE_EXTENSIONS_SQL = """
SELECT coalesce(nullif(regexp_extract(path, '\\.([a-zA-Z0-9]+)$', 1), ''), 'no_extension') AS file_extension,
       count(*) AS request_count
FROM requests GROUP BY 1
"""


def client_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of each client address: a pause of more than `gap_minutes` starts a new one."""
    return visits.client_sessions(read_requests(spark, data_dir), gap_minutes)


def request_time_timeline(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Response times per server and UTC hour with exact percentiles."""
    return visits.request_time_timeline(requests_in(spark, data_dir, start, end))


REPORT_SET = {
    "top_ips": lambda df: reports.top_ips(df, 10),
    "status_codes": reports.status_codes,
    "hourly_requests": reports.hourly_requests,
    "suspicious_requests": lambda df: reports.suspicious_requests(df, 100),
    "user_agents": lambda df: reports.user_agents(df, 20),
    "dataset_summary": reports.dataset_summary,
}


def write_report_set(df: DataFrame, out_dir: str) -> DataFrame:
    """Write the six fixed reports of one window as Parquet tables under `out_dir` and
    return (report, row_count) for each, read back from what was written."""
    spark = df.sparkSession
    counts = None
    for name, build in REPORT_SET.items():
        path = os.path.join(out_dir, name)
        build(df).write.mode("overwrite").parquet(path)
        part = spark.read.parquet(path).groupBy().count().selectExpr(f"'{name}' AS report", "count AS row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def traffic_report_set(
    spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None, out_dir: str | None = None
) -> DataFrame:
    """Dashboard batch job: the six fixed reports for one window, each written as a table."""
    df = requests_in(spark, data_dir, start, end)
    target = out_dir or job_dir(spark, "traffic_report_set", uuid.uuid4().hex)
    return write_report_set(df, target)


DELIVERIES = "delivery string, run_id string"


def _deliveries(spark: SparkSession, target: str) -> DataFrame:
    try:
        return spark.read.schema(DELIVERIES).parquet(os.path.join(target, "_deliveries"))
    except AnalysisException:
        return spark.createDataFrame([], DELIVERIES)


def add_to_rollup(requests: DataFrame, target: str, delivery: str) -> None:
    """Add the requests of one delivery to the hourly summaries in `target`; earlier ones are not read.

    The entry in target/_deliveries is written last and commits the delivery: a stopped run can be
    repeated, and a delivery that is already in is not added twice. Runs on one target must not
    overlap.
    """
    spark = requests.sparkSession
    if not _deliveries(spark, target).where(F.col("delivery") == delivery).isEmpty():
        return
    run_id = "r" + uuid.uuid4().hex
    summaries = rollup.summarise(requests).withColumn("date", F.to_date("hour_start"))
    by_day = summaries.hint("rebalance", F.col("date")).sortWithinPartitions("date", "kind", "hour_start")
    by_day.write.partitionBy("date").parquet(os.path.join(target, "data", f"run_id={run_id}"))
    spark.createDataFrame([(delivery, run_id)], DELIVERIES).write.mode("append").parquet(os.path.join(target, "_deliveries"))


def rollup_reports(spark: SparkSession, target: str, start: Bound, end: Bound) -> DataFrame:
    """The six dashboard reports for the whole UTC hours from `start` up to but not including `end`,
    from the hourly summaries alone."""
    first, last = parse_bound(start), parse_bound(end)
    hours = (F.col("hour_start") >= F.lit(first)) & (F.col("hour_start") < F.lit(last))
    days = F.col("date").between(F.lit(first.date()), F.lit(last.date()))
    committed = _deliveries(spark, target).select("run_id")
    summaries = spark.read.parquet(os.path.join(target, "data")).where(days & hours)
    return rollup.reports_of(summaries.join(committed, "run_id", "left_semi"))


def traffic_rollup(
    spark: SparkSession,
    data_dir: str,
    start: Bound = "2026-03-05T00:00",
    end: Bound = "2026-03-06T12:00",
    target: str | None = None,
) -> DataFrame:
    """Summarise all requests by the hour and answer the six dashboard reports of one window from it.

    The newest day of the feed is added as a delivery of its own, as a daily job would do.
    """
    target = target or job_dir(spark, "traffic_rollup", uuid.uuid4().hex)
    requests = read_requests(spark, data_dir)
    newest = requests.agg(F.to_date(F.max("ingested_at"))).first()[0]
    is_new = F.coalesce(F.col("ingested_at") >= F.lit(newest).cast("timestamp"), F.lit(False))
    add_to_rollup(requests.where(~is_new), target, "history")
    add_to_rollup(requests.where(is_new), target, str(newest))
    return rollup_reports(spark, target, start, end)
