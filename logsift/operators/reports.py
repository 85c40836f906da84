"""Fixed traffic reports over the access-log table.

Every report takes the access-log DataFrame (already cut to a time window by the caller,
see `logsift.functions.timewindow.time_window`) and returns a lazy DataFrame. Repeated
rows count like any other: the reports describe traffic as logged.

The per-address profile is the shared aggregate: `top_ips` and `suspicious_requests`
are projections of it, and Catalyst drops the aggregates a projection does not use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logsift.functions.columns import (
    distinct_count,
    file_extension as file_extension_of,
    shorten,
    utc_date,
    utc_hour,
)
from logsift.operators.common import ranked, top_k

def _rows():
    return F.count(F.lit(1))


def per_ip_profile(df: DataFrame, approx: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """One row per remote_host value ('' and '-' included) with request, error (>= 400),
    not-found (404) and success (200) counts, distinct paths and agents, first and last
    request time."""
    s = F.col("status_code")
    return df.groupBy(*by, F.col("remote_host").alias("ip")).agg(
        _rows().alias("request_count"),
        F.count_if(s >= 400).alias("error_count"),
        F.count_if(s == 404).alias("not_found_count"),
        F.count_if(s == 200).alias("success_count"),
        distinct_count(F.col("path"), StringType(), approx).alias("unique_paths"),
        distinct_count(F.col("user_agent"), StringType(), approx).alias("unique_agents"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def top_ips(df: DataFrame, limit: int = 10) -> DataFrame:
    """The `limit` addresses with most requests; ties by address ascending."""
    prof = per_ip_profile(df).select("ip", "request_count")
    return top_k(prof, limit, [F.desc("request_count"), F.asc("ip")])


def daily_top_ips(df: DataFrame, limit: int = 10) -> DataFrame:
    """Per UTC date, the `limit` addresses with most requests that day, ranked 1..limit."""
    days = df.withColumn("date", utc_date(F.col("timestamp")))
    prof = per_ip_profile(days, by=["date"]).select("date", "ip", "request_count")
    order = [F.desc("request_count"), F.asc("ip")]
    best = top_k(prof, limit, order, by=["date"])
    return ranked(best, "rank", order, by=["date"]).select("date", "rank", "ip", "request_count")


def status_codes(df: DataFrame) -> DataFrame:
    """Requests per HTTP status code (0 included)."""
    return df.groupBy("status_code").agg(_rows().alias("count"))


def hourly_requests(df: DataFrame) -> DataFrame:
    """Requests per UTC hour of day, all days together."""
    return df.groupBy(utc_hour(F.col("timestamp")).alias("hour")).agg(_rows().alias("request_count"))


def suspicious_requests(df: DataFrame, min_requests: int = 100, approx: bool = False) -> DataFrame:
    """Addresses with at least `min_requests` requests, with error, not-found and
    distinct-path counts; no limit."""
    prof = per_ip_profile(df, approx=approx)
    return prof.where(F.col("request_count") >= min_requests).select(
        "ip", "request_count", "error_count", "not_found_count", "unique_paths"
    )


def user_agents(df: DataFrame, limit: int = 20, approx: bool = False) -> DataFrame:
    """The `limit` most frequent non-empty user agents with their distinct addresses."""
    ua = F.col("user_agent")
    agg = (
        df.where(ua.isNotNull() & (ua != ""))
        .groupBy("user_agent")
        .agg(
            _rows().alias("request_count"),
            distinct_count(F.col("remote_host"), StringType(), approx).alias("unique_ips"),
        )
    )
    return top_k(agg, limit, [F.desc("request_count"), F.asc("user_agent")])


def user_agent_view(df: DataFrame, limit: int = 10, max_chars: int = 80) -> DataFrame:
    """Table form of the top agents: rank, agent shortened to `max_chars` plus '...'."""
    order = [F.desc("request_count"), F.asc("user_agent")]
    top = ranked(user_agents(df, limit=limit), "rank", order)
    return top.select(
        F.col("rank").cast("int"),
        shorten(F.col("user_agent"), max_chars).alias("display_agent"),
        F.col("user_agent").alias("full_agent"),
        "request_count",
        "unique_ips",
    )


def dataset_summary(df: DataFrame, approx: bool = False) -> DataFrame:
    """One row: rows, distinct addresses, earliest and latest request."""
    return df.agg(
        _rows().alias("total_rows"),
        distinct_count(F.col("remote_host"), StringType(), approx).alias("unique_ips"),
        F.min("timestamp").alias("earliest_request"),
        F.max("timestamp").alias("latest_request"),
    )


def time_range(df: DataFrame) -> DataFrame:
    """One row: earliest and latest request time."""
    return df.agg(F.min("timestamp").alias("earliest"), F.max("timestamp").alias("latest"))


def traffic_heatmap(df: DataFrame) -> DataFrame:
    """Requests, errors and distinct addresses per (UTC date, hour of day)."""
    ts = F.col("timestamp")
    return df.groupBy(utc_date(ts).alias("date"), utc_hour(ts).alias("hour")).agg(
        _rows().alias("request_count"),
        F.count_if(F.col("status_code") >= 400).alias("error_count"),
        F.count_distinct("remote_host").alias("unique_ips"),
    )


def response_size_histogram(df: DataFrame) -> DataFrame:
    """Rows and bytes per decade bucket of response_size: 0, 1, 10, 100, ...

    The bucket is 10^(digits - 1), found from the decimal length, which stays exact for
    every bigint (a log10 of a double can round up just below a power of ten).
    """
    size = F.col("response_size")
    digits = F.length(size.cast("string"))
    bucket = (
        F.when(size == 0, F.lit(0).cast("long"))
        .when(size > 0, F.pow(F.lit(10.0), digits - 1).cast("long"))
        .otherwise(F.lit(None).cast("long"))
    )
    return (
        df.where(size.isNotNull())
        .groupBy(bucket.alias("bucket_low"))
        .agg(_rows().alias("request_count"), F.sum(size).alias("total_bytes"))
    )


def file_extensions(df: DataFrame) -> DataFrame:
    """Requests per file extension of the path ('no_extension' when none)."""
    return df.groupBy(file_extension_of(F.col("path")).alias("file_extension")).agg(
        _rows().alias("request_count")
    )
