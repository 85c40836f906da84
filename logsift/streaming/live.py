"""Structured Streaming jobs: line ingest and live counters over the request feed.

Sources are Parquet tables read as file streams: new files dropped into a table's folder
become new micro-batches. Every query keeps its progress and state in a checkpoint, so a
stopped query restarted on the same checkpoint neither loses nor repeats input.

Ingest appends parsed rows and rejects to two Parquet file sinks (exactly-once through
the sink's commit log). Counters run in update mode: each micro-batch writes the rows
whose aggregate changed, tagged with the batch id, to an append-only table; readers keep
the row of the newest batch per key (`latest`). A batch replayed after a failure writes
the same rows again under the same batch id, which `latest` folds together. Windowed
counters carry a watermark so their state is dropped once a window can no longer change.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsift.functions.columns import distinct_count
from logsift.operators.parse import parse_lines
from logsift.operators.visits import with_session_start
from logsift.plans.loading import compiled_formats
from logsift.schema import ACCESS_LOG, REQUESTS
from logsift.session import use_utc


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a
    glob that matches only itself (the source wants a folder or a pattern)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a file stream, new files becoming new micro-batches."""
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def ingest_lines(
    lines: DataFrame,
    log_files: DataFrame,
    log_formats: DataFrame,
    sink_dir: str,
    reject_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the ingest of a stream of (source_file, line_no, value) lines.

    Repeated lines are dropped by streaming deduplication on (source_file, line_no); its
    state holds one key per line seen and lives in the checkpoint (use the RocksDB state
    store on large inputs). The file list and formats are static lookups. Lines of files that
    are not listed go to the rejects, so a file listed late can still be loaded from there.
    """
    formats = compiled_formats(log_formats)
    files = log_files.select("source_file", "format_name")
    distinct = lines.dropDuplicates(["source_file", "line_no"])
    classified = parse_lines(distinct.join(files, "source_file", "left"), formats)
    parsed = classified.where("ok").select(
        *[F.col(f.name).cast(f.dataType) for f in ACCESS_LOG.fields], F.to_date("timestamp").alias("date")
    )
    rejects = classified.where(~F.coalesce("ok", F.lit(False)) & ~F.col("blank")).select("source_file", "line_no", "value")

    def start(df: DataFrame, path: str, name: str, partition: Sequence[str] = ()) -> StreamingQuery:
        w = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("path", path)
            .option("checkpointLocation", os.path.join(checkpoint_dir, name))
        )
        if partition:
            w = w.partitionBy(*partition)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start()

    return [start(parsed, sink_dir, "parsed", ["date"]), start(rejects, reject_dir, "rejects")]


def read_ingested(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The access-log rows an ingest stream has committed to its sink."""
    return spark.read.parquet(sink_dir).select(*[F.col(f.name).cast(f.dataType) for f in ACCESS_LOG.fields])


def _batch_writer(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(table_dir)

    return write


def start_updates(
    counts: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Run an aggregating stream in update mode into an append-only table of changes."""
    w = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(table_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def latest(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row per key of a change table written by `start_updates`."""
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def brute_force_windows(
    requests: DataFrame, window_hours: int = 1, lateness_hours: int = 48
) -> DataFrame:
    """Requests and failures per (address, tumbling event-time window), and its newest request."""
    span = f"{window_hours} hours"
    return (
        requests.withWatermark("timestamp", f"{lateness_hours} hours")
        .groupBy("remote_host", F.window("timestamp", span).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("status_code") >= 400).alias("errors"),
            F.max("timestamp").alias("newest"),
        )
        .select(
            "remote_host",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "total",
            "errors",
            "newest",
        )
    )


def closed_windows(windows: DataFrame, lateness_hours: int = 48) -> DataFrame:
    """Windows that late rows can no longer change: those that ended at least `lateness_hours`
    before the newest request of all windows."""
    newest = windows.agg(F.max("newest")).scalar()
    return windows.where(F.col("window_end") <= newest - F.make_interval(hours=F.lit(lateness_hours)))


def gate_brute_force(windows: DataFrame, min_attempts: int = 50, error_threshold: float = 0.8) -> DataFrame:
    """Windows with at least `min_attempts` requests, `error_threshold` of them failed."""
    rate = F.col("errors") / F.col("total")
    out = windows.withColumn("error_rate", rate).where(
        (F.col("total") >= min_attempts) & (F.col("error_rate") >= error_threshold)
    )
    conf = F.least(F.lit(1.0), (F.col("error_rate") - error_threshold) * 2 + (F.col("total") / min_attempts) * 0.3)
    out = out.withColumn("confidence", conf)
    return out.select(
        "remote_host",
        "window_start",
        "window_end",
        "total",
        "errors",
        "error_rate",
        "confidence",
        F.when(F.col("confidence") > 0.8, F.lit("high")).otherwise(F.lit("medium")).alias("severity"),
    )


def ip_counters(requests: DataFrame) -> DataFrame:
    """Per-address request, error and not-found counts with a sketch of distinct paths."""
    s = F.col("status_code")
    return requests.groupBy(F.col("remote_host").alias("ip")).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(s >= 400).alias("error_count"),
        F.count_if(s == 404).alias("not_found_count"),
        distinct_count(F.col("path"), REQUESTS["path"].dataType, approx=True).alias("unique_paths"),
    )


def hourly_traffic(requests: DataFrame, lateness_hours: int = 48) -> DataFrame:
    """Requests, errors and server errors per UTC clock hour."""
    s = F.col("status_code")
    return (
        requests.withWatermark("timestamp", f"{lateness_hours} hours")
        .groupBy(F.window("timestamp", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.count_if(s >= 400).alias("error_count"),
            F.count_if(s >= 500).alias("server_error_count"),
        )
        .select(F.col("w.start").alias("hour_start"), "request_count", "error_count", "server_error_count")
    )


def visit_slots(requests: DataFrame, gap_minutes: int = 30, lateness_hours: int = 48) -> DataFrame:
    """Requests per address in time slots as long as the pause that ends a visit.

    Rows of one slot always belong to one visit, so slots can be joined into visits at any time, and
    a late row only changes its own slot. State is dropped once a slot is out of reach of late rows.
    """
    return (
        requests.withWatermark("timestamp", f"{lateness_hours} hours")
        .groupBy(F.col("remote_host").alias("ip"), F.window("timestamp", f"{gap_minutes} minutes").alias("w"))
        .agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status_code") >= 400).alias("errors"),
        )
        .select("ip", F.col("w.start").alias("slot"), "first", "last", "requests", "errors")
    )


def visits_now(slots: DataFrame, gap_minutes: int = 30, min_attempts: int = 50, error_threshold: float = 0.8) -> DataFrame:
    """Visits so far, from the newest state of the slots; open ones may still go on, and those that
    look like password guessing carry an alert."""
    gap = gap_minutes * 60_000_000
    newest = slots.agg(F.unix_micros(F.max("last"))).scalar()
    return (
        with_session_start(slots, gap)
        .groupBy("ip", F.col("session_start").alias("visit_start"))
        .agg(F.max("last").alias("visit_end"), F.sum("requests").alias("request_count"), F.sum("errors").alias("error_count"))
        .withColumn("is_open", newest - F.unix_micros("visit_end") <= gap)
        .withColumn(
            "alert",
            (F.col("request_count") >= min_attempts) & (F.col("error_count") / F.col("request_count") >= error_threshold),
        )
    )
