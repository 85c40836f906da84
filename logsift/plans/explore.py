"""Exploration queries over the request feed: column profile and its reports, drill-down,
chart rows and value distribution; plus the explorer's start job over shipped lines.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.timewindow import Bound
from logsift.operators import explore, profile, reports
from logsift.plans.loading import load_access_logs
from logsift.plans.traffic import requests_in
from logsift.schema import REQUESTS
from logsift.session import job_dir
from logsift.sources.tables import read_requests

REQUEST_COLUMNS = [f.name for f in REQUESTS.fields]


def request_profile(spark: SparkSession, data_dir: str, approx: bool = False) -> DataFrame:
    """Profile of every column of the request feed."""
    return profile.column_profile(read_requests(spark, data_dir), REQUEST_COLUMNS, approx=approx)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the request table: counts, samples, top values, class, range,
    mean length, value kind and anomaly score."""
    return request_profile(spark, data_dir)


def windowed_column_profile(
    spark: SparkSession, data_dir: str, start: Bound = "2026-03-09T00:00", end: Bound = "2026-03-09T23:59"
) -> DataFrame:
    """Profile of every request column over the rows of one time window; a row for each column
    even when the window is empty."""
    rows = requests_in(spark, data_dir, start, end)
    return profile.column_profile(rows, REQUEST_COLUMNS).select(
        "column_name",
        "total_count",
        "null_count",
        "cardinality",
        F.col("samples").alias("sample_values"),
        F.col("top_values").alias("most_common"),
        "analysis_type",
        "min_value",
        "max_value",
        "avg_length",
        "value_kind",
        "anomaly_score",
    )


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rows without a value and exact distinct values of every column."""
    return profile.column_stats_quick(read_requests(spark, data_dir), REQUEST_COLUMNS, approx=False)


def column_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column statistics with sketch-based distinct counts; other counts exact."""
    return profile.column_stats_quick(read_requests(spark, data_dir), REQUEST_COLUMNS, approx=True)


def column_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten smallest distinct values of every request column, as text."""
    return profile.column_samples(request_profile(spark, data_dir))


def column_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most common values of every request column with their share of all rows."""
    return profile.column_top_values(request_profile(spark, data_dir))


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class (temporal, numerical, text, categorical) of every request column."""
    return profile.column_types(request_profile(spark, data_dir))


def column_value_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind of values (address, URL, agent, number, text) of every request column."""
    return profile.column_value_kinds(request_profile(spark, data_dir))


def column_anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly score 0-1 of every request column."""
    return profile.column_anomaly_score(request_profile(spark, data_dir))


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview of the non-empty request columns for the explorer's column list."""
    return profile.column_overview(request_profile(spark, data_dir))


def drilldown(
    spark: SparkSession,
    data_dir: str,
    start: Bound = None,
    end: Bound = None,
    columns: Sequence[str] = ("method", "status_code"),
    limit: int = 100,
) -> DataFrame:
    """Most frequent value combinations of the chosen columns in the window."""
    return explore.drilldown(requests_in(spark, data_dir, start, end), columns, limit)


def drilldown_chart(
    spark: SparkSession,
    data_dir: str,
    start: Bound = None,
    end: Bound = None,
    columns: Sequence[str] = ("method", "status_code"),
) -> DataFrame:
    """The twenty largest drill-down groups with a short joined label, for a bar chart."""
    return explore.drilldown_chart(requests_in(spark, data_dir, start, end), columns)


def column_distribution(
    spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None, column: str = "path", limit: int = 100
) -> DataFrame:
    """Most frequent values of one column with their share of rows that have a value."""
    return explore.column_distribution(requests_in(spark, data_dir, start, end), column, limit)


def explorer_startup_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Explorer start job: load the shipped lines, then profile every column of the
    parsed table, with the table's earliest and latest request on every row."""
    target = out_dir or job_dir(spark, "explorer_startup_profile", uuid.uuid4().hex)
    parsed = load_access_logs(spark, data_dir, out_dir=target)
    prof = profile.column_profile(parsed)
    span = reports.time_range(parsed)
    return prof.withColumns(
        {
            "earliest": span.select("earliest").scalar(),
            "latest": span.select("latest").scalar(),
        }
    )


DRILLDOWN_SQL = """
SELECT method, status_code, count(*) AS frequency,
  CAST(count(*) AS DOUBLE) * 100.0 / (SELECT count(*) FROM requests) AS percentage
FROM requests WHERE method IS NOT NULL AND method <> '' AND status_code IS NOT NULL
GROUP BY method, status_code ORDER BY frequency DESC, method, status_code LIMIT 100
"""

DRILLDOWN_CHART_SQL = f"""
WITH d AS ({DRILLDOWN_SQL})
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, method, status_code) AS INTEGER) AS rank,
  (CASE WHEN length(method) > 20 THEN substr(method, 1, 20) || '...' ELSE method END) || ' | ' ||
  CAST(status_code AS VARCHAR) AS label, frequency
FROM d ORDER BY rank LIMIT 20
"""

COLUMN_DISTRIBUTION_SQL = """
SELECT path AS value, count(*) AS frequency,
  CAST(count(*) AS DOUBLE) * 100.0 / (SELECT count(*) FROM requests WHERE path IS NOT NULL AND path <> '') AS percentage
FROM requests WHERE path IS NOT NULL AND path <> ''
GROUP BY path ORDER BY frequency DESC, path LIMIT 100
"""


def _stats_sql(name: str, is_string: bool) -> str:
    no_value = f'"{name}" IS NULL' + (f" OR \"{name}\" = ''" if is_string else "")
    return (
        f"SELECT '{name}' AS column_name, count(*) AS total_count, "
        f"count(*) FILTER (WHERE {no_value}) AS null_count, count(DISTINCT \"{name}\") AS cardinality FROM requests"
    )


COLUMN_STATS_SQL = "\nUNION ALL\n".join(
    _stats_sql(f.name, f.dataType.simpleString() == "string") for f in REQUESTS.fields
)
