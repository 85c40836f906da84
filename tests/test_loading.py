"""Load jobs over the shipped lines: laws between parsed rows, rejects and blanks, the
incremental load's restart behaviour, and the request feed load."""

from __future__ import annotations

import os

from conftest import assert_same, spark_rows
from pyspark.sql import functions as F

from logsift.plans import loading
from logsift.sources.tables import read_access_lines, read_log_files, read_log_formats


def test_load_writes_parsed_and_rejects(spark, sf_dir, tmp_path):
    out = str(tmp_path / "load")
    parsed = loading.load_access_logs(spark, sf_dir, out_dir=out)
    keys = parsed.select("source_file", "line_no")
    assert keys.count() == keys.distinct().count()
    rejects = loading.read_load(spark, out, "rejected")
    assert spark_rows(rejects) == spark_rows(loading.parse_rejects(spark, sf_dir))
    dates = {os.path.basename(p) for p in os.listdir(os.path.join(out, "kind=parsed"))}
    assert all(d.startswith("date=") for d in dates)


def test_file_summary_law(spark, odd_dir):
    summary = loading.parse_file_summary(spark, odd_dir).collect()
    files = read_log_files(spark, odd_dir).count()
    assert len(summary) == files
    lines = read_access_lines(spark, odd_dir)
    distinct = {r.source_file: r.n for r in lines.groupBy("source_file").agg(F.count_distinct("line_no").alias("n")).collect()}
    rows = {r.source_file: r.n for r in lines.groupBy("source_file").count().withColumnRenamed("count", "n").collect()}
    parsed = {r.source_file: r["count"] for r in loading.load_access_logs(spark, odd_dir).groupBy("source_file").count().collect()}
    rejected = {r.source_file: r["count"] for r in loading.parse_rejects(spark, odd_dir).groupBy("source_file").count().collect()}
    for s in summary:
        assert s.lines == s.parsed + s.blank + s.rejected == distinct.get(s.source_file, 0)
        assert s.duplicate_rows == rows.get(s.source_file, 0) - s.lines
        assert s.parsed == parsed.get(s.source_file, 0)
        assert s.rejected == rejected.get(s.source_file, 0)


def test_single_format_parses_other_files_mostly_as_rejects(spark, sf_dir):
    one = loading.parse_single_format(spark, sf_dir, "combined_with_time")
    by_file = one.groupBy("source_file").count()
    files = read_log_files(spark, sf_dir).where(F.col("format_name") == "combined_with_time")
    own = by_file.join(files, "source_file").agg(F.sum("count")).first()[0]
    assert own == one.count()


def test_preview_first_lines(spark, sf_dir):
    prev = loading.parse_preview(spark, sf_dir)
    files = read_log_files(spark, sf_dir).count()
    assert prev.count() == 10 * files
    full = loading.load_access_logs(spark, sf_dir).select("source_file", "line_no", "remote_host", "status_code")
    joined = prev.where("matched").join(full, ["source_file", "line_no"], "left_anti")
    assert joined.count() == 0
    assert prev.where(~F.col("matched") & F.col("remote_host").isNotNull()).count() == 0


def test_incremental_load_reruns_and_recovers(spark, sf_dir, tmp_path):
    target = str(tmp_path / "inc")
    lines = read_access_lines(spark, sf_dir)
    files = read_log_files(spark, sf_dir)
    formats = read_log_formats(spark, sf_dir)
    first_half = files.orderBy("source_file").limit(5)
    loading.incremental_load(spark, lines, first_half, formats, target)
    # a stopped run: data written for every file but no commit recorded
    stopped = os.path.join(target, "data", "run_id=rstopped")
    classified = loading.classify(loading.distinct_lines(lines), files, loading.compiled_formats(formats))
    loading.write_load(classified, stopped)
    result = loading.incremental_load(spark, lines, files, formats, target)
    want = spark_rows(loading.load_access_logs(spark, sf_dir))
    assert spark_rows(result) == want
    again = loading.incremental_load(spark, lines, files, formats, target)
    assert spark_rows(again) == want
    assert len(os.listdir(os.path.join(target, "data"))) == 3


def test_incremental_load_follows_growing_and_delisted_files(spark, sf_dir, tmp_path):
    target = str(tmp_path / "inc")
    lines, files = read_access_lines(spark, sf_dir), read_log_files(spark, sf_dir)
    formats = read_log_formats(spark, sf_dir)
    early = loading.incremental_load(spark, lines.where("line_no <= 20"), files, formats, target)
    assert early.agg(F.max("line_no")).first()[0] <= 20
    grown = loading.incremental_load(spark, lines, files, formats, target)
    assert spark_rows(grown) == spark_rows(loading.load_access_logs(spark, sf_dir))
    # lines shipped once more are no new lines: nothing is parsed again
    runs = len(os.listdir(os.path.join(target, "data")))
    again = loading.incremental_load(spark, lines.union(lines.limit(5)), files, formats, target)
    assert len(os.listdir(os.path.join(target, "data"))) == runs
    assert again.count() == grown.count()
    one = files.orderBy("source_file").limit(1)
    left = loading.incremental_load(spark, lines, one, formats, target)
    assert {r[0] for r in left.select("source_file").distinct().collect()} == {one.first()["source_file"]}


def test_load_requests_keeps_one_row_per_id(spark, sf_dir, tmp_path):
    out = loading.load_requests(spark, sf_dir, out_dir=str(tmp_path / "req"))
    assert_same(out, sf_dir, loading.LOAD_REQUESTS_SQL)


def test_window_on_loaded_table_prunes_date_partitions(spark, sf_dir, tmp_path):
    out = str(tmp_path / "load")
    full = loading.load_access_logs(spark, sf_dir, out_dir=out)
    day = loading.read_access_log(spark, out, "2026-03-05T00:00", "2026-03-05T23:59")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    want = full.where("timestamp >= '2026-03-05 00:00:00' and timestamp <= '2026-03-05 23:59:00'")
    assert spark_rows(day) == spark_rows(want)


def test_incremental_and_batch_agree_on_odd_rows(spark, odd_dir, tmp_path):
    got = loading.incremental_ingest(spark, odd_dir, target=str(tmp_path / "inc"))
    assert spark_rows(got) == spark_rows(loading.load_access_logs(spark, odd_dir))


def test_load_fails_when_nothing_parses_or_a_file_is_missing(spark, tmp_path):
    import pytest

    from logsift.schema import LOG_FORMATS

    # made-up lines that match no format
    lines = spark.createDataFrame([("f.log", 1, "junk"), ("f.log", 2, "more junk")], "source_file string, line_no long, value string")
    files = spark.createDataFrame([("f.log", "common")], "source_file string, format_name string")
    formats = spark.createDataFrame([("common", "logformat", '%h %l %u %t "%r" %>s %O')], LOG_FORMATS)
    with pytest.raises(loading.LoadError):
        loading.run_load(spark, lines, files, formats, str(tmp_path / "a"))
    listed = spark.createDataFrame([("f.log", "common"), ("gone.log", "common")], "source_file string, format_name string")
    with pytest.raises(loading.LoadError):
        loading.run_load(spark, lines, listed, formats, str(tmp_path / "b"))
