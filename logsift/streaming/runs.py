"""Streaming jobs over the tables of one folder, run until the input is drained.

Each job keeps its sinks and checkpoints under the shared folder (spark.checkpoint.dir),
in a place fixed by the input folder and the job's parameters, so running it again
resumes from its checkpoint: input already processed is not read twice.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from logsift.schema import ACCESS_LINES, REQUESTS
from logsift.session import job_dir
from logsift.sources.tables import read_log_files, read_log_formats, table_path
from logsift.streaming import live


def _place(spark: SparkSession, job: str, data_dir: str, *params) -> str:
    key = hashlib.sha1(repr((os.path.abspath(data_dir), params)).encode()).hexdigest()[:16]
    return job_dir(spark, job, key)


def _drain(queries) -> None:
    for q in queries:
        q.awaitTermination()


def _changes(spark: SparkSession, counts: DataFrame, table_dir: str) -> DataFrame:
    schema = StructType(counts.schema.fields + [StructField("batch_id", LongType())])
    return spark.read.schema(schema).parquet(table_dir)


def stream_ingest_lines(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the shipped lines into the access-log table and a reject table; returns the
    access-log rows in the sink."""
    base = work_dir or _place(spark, "stream_ingest_lines", data_dir)
    lines = live.read_stream(spark, table_path(data_dir, "access_lines"), ACCESS_LINES)
    _drain(
        live.ingest_lines(
            lines,
            read_log_files(spark, data_dir),
            read_log_formats(spark, data_dir),
            os.path.join(base, "parsed"),
            os.path.join(base, "rejects"),
            os.path.join(base, "_checkpoints"),
        )
    )
    return live.read_ingested(spark, os.path.join(base, "parsed"))


def stream_brute_force_windows(
    spark: SparkSession,
    data_dir: str,
    window_hours: int = 1,
    min_attempts: int = 50,
    error_threshold: float = 0.8,
    lateness_hours: int = 48,
    work_dir: str | None = None,
    closed_only: bool = False,
) -> DataFrame:
    """Password-guessing windows: per address and tumbling event-time window, kept when
    busy enough and mostly failing. `closed_only` leaves out windows that late rows may still
    change."""
    base = work_dir or _place(spark, "password_guessing_windows", data_dir, window_hours, lateness_hours)
    requests = live.read_stream(spark, table_path(data_dir, "requests"), REQUESTS)
    counts = live.brute_force_windows(requests, window_hours, lateness_hours)
    _drain([live.start_updates(counts, os.path.join(base, "changes"), os.path.join(base, "_checkpoint"))])
    windows = live.latest(_changes(spark, counts, os.path.join(base, "changes")), ["remote_host", "window_start"])
    if closed_only:
        windows = live.closed_windows(windows, lateness_hours)
    return live.gate_brute_force(windows, min_attempts, error_threshold)


def stream_ip_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Live per-address counters with a sketch-based distinct path count."""
    base = work_dir or _place(spark, "stream_ip_counts", data_dir)
    requests = live.read_stream(spark, table_path(data_dir, "requests"), REQUESTS)
    counts = live.ip_counters(requests)
    _drain([live.start_updates(counts, os.path.join(base, "changes"), os.path.join(base, "_checkpoint"))])
    return live.latest(_changes(spark, counts, os.path.join(base, "changes")), ["ip"])


def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, lateness_hours: int = 48, work_dir: str | None = None
) -> DataFrame:
    """Live traffic per UTC clock hour, corrected as late rows arrive."""
    base = work_dir or _place(spark, "stream_hourly_traffic", data_dir, lateness_hours)
    requests = live.read_stream(spark, table_path(data_dir, "requests"), REQUESTS)
    counts = live.hourly_traffic(requests, lateness_hours)
    _drain([live.start_updates(counts, os.path.join(base, "changes"), os.path.join(base, "_checkpoint"))])
    return live.latest(_changes(spark, counts, os.path.join(base, "changes")), ["hour_start"])


def live_visits(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Follow the request feed and return the visits so far, open ones included."""
    base = work_dir or _place(spark, "live_visits", data_dir)
    slots = live.visit_slots(live.read_stream(spark, table_path(data_dir, "requests"), REQUESTS))
    table = os.path.join(base, "changes")
    _drain([live.start_updates(slots, table, os.path.join(base, "_checkpoint"))])
    return live.visits_now(live.latest(_changes(spark, slots, table), ["ip", "slot"]))
