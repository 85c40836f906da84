"""Streaming jobs: drained results equal the batch results, and a stop and restart on
the same checkpoint neither loses nor repeats input."""

from __future__ import annotations

import os
from datetime import timedelta

from conftest import spark_rows
from pyspark.sql import functions as F

from logsift.operators import reports
from logsift.plans import loading
from logsift.schema import ACCESS_LINES
from logsift.sources.tables import read_access_lines, read_log_files, read_log_formats, read_requests
from logsift.streaming import live, runs


def test_ingest_equals_batch_load_and_survives_restart(spark, sf_dir, tmp_path):
    # split the lines into three files so the stream sees three micro-batches
    src = str(tmp_path / "lines")
    lines = read_access_lines(spark, sf_dir)
    lines.withColumn("_part", F.pmod(F.hash("source_file"), F.lit(3))).write.partitionBy("_part").parquet(src)
    files = [os.path.join(src, d) for d in sorted(os.listdir(src)) if d.startswith("_part=")]
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    base = str(tmp_path / "ingest")

    def run_once():
        stream = live.read_stream(spark, inbox, ACCESS_LINES, max_files_per_trigger=1)
        qs = live.ingest_lines(
            stream,
            read_log_files(spark, sf_dir),
            read_log_formats(spark, sf_dir),
            os.path.join(base, "parsed"),
            os.path.join(base, "rejects"),
            os.path.join(base, "_checkpoints"),
        )
        for q in qs:
            q.awaitTermination()

    # first run sees one file, the restart sees the rest plus a repeat of the first
    for i, f in enumerate(files):
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                os.link(os.path.join(f, name), os.path.join(inbox, f"{i}-{name}"))
        run_once()
    again = os.path.join(files[0], [n for n in os.listdir(files[0]) if n.endswith(".parquet")][0])
    os.link(again, os.path.join(inbox, "repeat.parquet"))
    run_once()
    got = spark_rows(live.read_ingested(spark, os.path.join(base, "parsed")))
    assert got == spark_rows(loading.load_access_logs(spark, sf_dir))
    rejects = spark.read.parquet(os.path.join(base, "rejects"))
    assert spark_rows(rejects) == spark_rows(loading.parse_rejects(spark, sf_dir))


def test_stream_ingest_query_equals_batch(spark, sf_dir, tmp_path):
    got = runs.stream_ingest_lines(spark, sf_dir, work_dir=str(tmp_path / "w"))
    assert spark_rows(got) == spark_rows(loading.load_access_logs(spark, sf_dir))


def test_brute_force_windows_equal_batch(spark, sf_dir, tmp_path):
    got = runs.stream_brute_force_windows(spark, sf_dir, work_dir=str(tmp_path / "w"))
    req = read_requests(spark, sf_dir)
    batch = live.gate_brute_force(
        req.groupBy("remote_host", F.window("timestamp", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("status_code") >= 400).alias("errors"))
        .select("remote_host", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total", "errors")
    )
    assert got.count() > 0
    assert spark_rows(got) == spark_rows(batch)


def test_ip_counts_equal_batch(spark, sf_dir, tmp_path):
    got = {r.ip: r for r in runs.stream_ip_counts(spark, sf_dir, work_dir=str(tmp_path / "w")).collect()}
    want = {r.ip: r for r in reports.per_ip_profile(read_requests(spark, sf_dir)).collect()}
    assert got.keys() == want.keys()
    for ip, w in want.items():
        g = got[ip]
        assert (g.request_count, g.error_count, g.not_found_count) == (w.request_count, w.error_count, w.not_found_count)
        if w.unique_paths <= 100:
            assert g.unique_paths == w.unique_paths
        else:
            assert abs(g.unique_paths - w.unique_paths) <= 0.1 * w.unique_paths


def test_hourly_traffic_equals_batch(spark, sf_dir, tmp_path):
    got = runs.stream_hourly_traffic(spark, sf_dir, work_dir=str(tmp_path / "w"))
    s = F.col("status_code")
    batch = (
        read_requests(spark, sf_dir)
        .groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("request_count"), F.count_if(s >= 400).alias("error_count"), F.count_if(s >= 500).alias("server_error_count"))
    )
    assert spark_rows(got) == spark_rows(batch)


def test_counters_survive_restarts_and_late_batches(spark, sf_dir, tmp_path):
    # the feed cut into three files in arrival order; rows arriving up to 36 hours late put
    # rows of earlier hours into later files, so later runs update earlier windows
    from pyspark.sql import Window

    src = str(tmp_path / "req")
    req = read_requests(spark, sf_dir)
    part = F.ntile(3).over(Window.orderBy("ingested_at", "request_id"))
    req.withColumn("_part", part).write.partitionBy("_part").parquet(src)
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    base = str(tmp_path / "hourly")
    from logsift.schema import REQUESTS

    for i, d in enumerate(sorted(x for x in os.listdir(src) if x.startswith("_part="))):
        for name in os.listdir(os.path.join(src, d)):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, d, name), os.path.join(inbox, f"{i}-{name}"))
        stream = live.read_stream(spark, inbox, REQUESTS)
        counts = live.hourly_traffic(stream)
        live.start_updates(counts, os.path.join(base, "changes"), os.path.join(base, "_checkpoint")).awaitTermination()
    changes = spark.read.parquet(os.path.join(base, "changes"))
    assert changes.select("batch_id").distinct().count() >= 3
    # some hour was written by more than one batch: a later file updated it
    assert changes.groupBy("hour_start").count().where("count > 1").count() > 0
    got = live.latest(changes, ["hour_start"])
    s = F.col("status_code")
    batch = req.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(s >= 400).alias("error_count"),
        F.count_if(s >= 500).alias("server_error_count"),
    )
    assert spark_rows(got) == spark_rows(batch)


def test_stream_ingest_on_odd_rows_equals_batch(spark, odd_dir, tmp_path):
    got = runs.stream_ingest_lines(spark, odd_dir, work_dir=str(tmp_path / "w"))
    assert spark_rows(got) == spark_rows(loading.load_access_logs(spark, odd_dir))


def test_closed_windows_end_before_the_lateness_allowance(spark, sf_dir, tmp_path):
    work = str(tmp_path / "w")
    every = runs.stream_brute_force_windows(spark, sf_dir, work_dir=work, min_attempts=1, error_threshold=0.0).collect()
    # the second run goes on from the first one's checkpoint and finds nothing new
    closed = runs.stream_brute_force_windows(
        spark, sf_dir, work_dir=work, min_attempts=1, error_threshold=0.0, closed_only=True
    ).collect()
    newest = read_requests(spark, sf_dir).agg({"timestamp": "max"}).first()[0]
    expected = {r for r in every if r.window_end <= newest - timedelta(hours=48)}
    assert 0 < len(expected) < len(every)
    assert set(closed) == expected
