"""Fixed schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw lines of shipped log files: one row per line, numbered from 1 within its file.
ACCESS_LINES = StructType(
    [
        StructField("source_file", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("value", StringType(), False),
    ]
)

# Parsed access-log table, keyed by (source_file, line_no).
ACCESS_LOG = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("remote_host", StringType()),
        StructField("remote_logname", StringType()),
        StructField("remote_user", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("tz_offset", StringType()),
        StructField("request_line", StringType()),
        StructField("method", StringType()),
        StructField("path", StringType()),
        StructField("protocol", StringType()),
        StructField("status_code", IntegerType()),
        StructField("response_size", LongType()),
        StructField("referer", StringType()),
        StructField("user_agent", StringType()),
        StructField("request_time", DoubleType()),
    ]
)

# Structured request feed, keyed by request_id (a re-delivered record repeats its id).
REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("server", StringType()),
        StructField("remote_host", StringType()),
        StructField("remote_logname", StringType()),
        StructField("remote_user", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("tz_offset", StringType()),
        StructField("request_line", StringType()),
        StructField("method", StringType()),
        StructField("path", StringType()),
        StructField("protocol", StringType()),
        StructField("status_code", IntegerType()),
        StructField("response_size", LongType()),
        StructField("referer", StringType()),
        StructField("user_agent", StringType()),
        StructField("request_time", DoubleType()),
        StructField("ingested_at", TimestampType()),
    ]
)

# One anomaly alert.
ALERT = StructType(
    [
        StructField("alert_type", StringType()),
        StructField("severity", StringType()),
        StructField("column", StringType()),
        StructField("description", StringType()),
        StructField("value", StringType()),
        StructField("frequency", LongType()),
        StructField("percentage", DoubleType()),
        StructField("baseline", DoubleType()),
        StructField("deviation", DoubleType()),
        StructField("recommendations", ArrayType(StringType())),
    ]
)

ALERT_COLUMNS = [f.name for f in ALERT.fields]

# Columns every abuse detector shares, after its own detail columns.
THREAT_COLUMNS = [
    "pattern_type",
    "severity",
    "description",
    "affected_ips",
    "request_count",
    "confidence",
]

LOG_FORMATS = StructType(
    [
        StructField("format_name", StringType(), False),
        StructField("kind", StringType(), False),
        StructField("pattern", StringType(), False),
    ]
)

BOOLEAN = BooleanType()
