"""Load jobs: shipped log lines and the structured request feed into the access-log table.

The raw side is three tables: `access_lines` (source_file, line_no, value), `log_files`
(source_file -> format_name) and `log_formats` (format_name -> kind, pattern). Lines of a
file may be shipped twice; a (source_file, line_no) pair always carries the same text,
so one copy is kept.

Plan shape of a load: one shuffle to drop repeated lines (a hash aggregate keyed by file,
line number and text, so one huge file still spreads over many tasks), a join to the file list
as Spark sees fit, the parse as plain expressions, and one write that puts parsed rows and rejects side by
side, partitioned by kind and UTC date.
"""

from __future__ import annotations

import hashlib
import logging
import os
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from logsift.functions.timewindow import time_window
from logsift.operators.discovery import propose_formats
from logsift.operators.parse import (
    PARSED_FIELDS,
    LineFormat,
    compile_format,
    is_blank,
    looks_like_logformat,
    parse_lines,
)
from logsift.schema import ACCESS_LOG, REQUESTS
from logsift.operators.templates import line_templates
from logsift.session import job_dir
from logsift.sources.tables import read_access_lines, read_log_files, read_log_formats, read_requests

log = logging.getLogger(__name__)

ACCESS_LOG_COLUMNS = [f.name for f in ACCESS_LOG.fields]


class LoadError(RuntimeError):
    """A load that must not go on: a listed file has no lines, or no line parses."""


def compiled_formats(log_formats: DataFrame) -> list[LineFormat]:
    """Compile every format of the format table (a small configuration table)."""
    rows = log_formats.select("format_name", "kind", "pattern").collect()
    return [compile_format(r.pattern, r.kind, r.format_name) for r in rows]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no) with its text and how many copies were shipped.

    Copies carry the same text, so the text is part of the grouping key: that keeps the
    aggregate hash-based (a string in the aggregate buffer would force a sort of all lines).
    """
    return lines.groupBy("source_file", "line_no", "value").agg(F.count(F.lit(1)).alias("copies"))


def with_formats(lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Lines with their file's format name, joined from the file list."""
    files = log_files.select("source_file", "format_name")
    return lines.join(files, "source_file", "inner")


def classify(lines: DataFrame, log_files: DataFrame, formats: list[LineFormat]) -> DataFrame:
    """Lines (already one per file and line number) parsed by their file's format."""
    return parse_lines(with_formats(lines, log_files), formats)


def classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct shipped line of a folder, classified and parsed by its file's format."""
    formats = compiled_formats(read_log_formats(spark, data_dir))
    lines = distinct_lines(read_access_lines(spark, data_dir))
    return classify(lines, read_log_files(spark, data_dir), formats)


def parsed_rows(classified: DataFrame) -> DataFrame:
    """The access-log rows of classified lines."""
    return classified.where("ok").select(*ACCESS_LOG_COLUMNS)


def reject_rows(classified: DataFrame) -> DataFrame:
    """The non-blank lines that did not parse, as stored."""
    return classified.where(~F.col("ok") & ~F.col("blank")).select("source_file", "line_no", "value")


def missing_files(lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Listed files that have no lines at all."""
    present = lines.select("source_file").distinct()
    return log_files.select("source_file").join(present, "source_file", "left_anti")


def write_load(classified: DataFrame, out_dir: str) -> None:
    """Write parsed rows and rejects of classified lines in one pass.

    Layout: out_dir/kind=parsed/date=YYYY-MM-DD/ and out_dir/kind=rejected/; blank lines
    are not written. Sorting within each task by kind and date keeps one open file per
    task at a time. The rebalance makes files follow the amount of data per date: large dates
    are split over tasks, small ones written by one.
    """
    ok = F.col("ok")
    out = classified.where(~F.col("blank")).select(
        F.when(ok, F.lit("parsed")).otherwise(F.lit("rejected")).alias("kind"),
        "source_file",
        "line_no",
        F.when(~ok, F.col("value")).alias("value"),
        *[F.col(c) for c in PARSED_FIELDS],
        F.to_date("timestamp").alias("date"),
    )
    spread = out.hint("rebalance", F.col("kind"), F.col("date"))
    spread.sortWithinPartitions("kind", "date").write.partitionBy("kind", "date").parquet(out_dir)


def read_load(spark: SparkSession, out_dir: str, kind: str = "parsed") -> DataFrame:
    """Parsed rows ('parsed') or rejects ('rejected') of a load written by `write_load`."""
    df = spark.read.option("basePath", out_dir).parquet(out_dir).where(F.col("kind") == kind)
    if kind == "parsed":
        return df.select(*[F.col(f.name).cast(f.dataType) for f in ACCESS_LOG.fields])
    return df.select("source_file", "line_no", "value")


def read_access_log(spark: SparkSession, out_dir: str, start=None, end=None) -> DataFrame:
    """Parsed rows of a load inside a time window. The window is applied while the
    `date` partition column is still there, so only the partitions of the window's dates
    are listed and read."""
    df = spark.read.option("basePath", out_dir).parquet(out_dir).where(F.col("kind") == "parsed")
    df = time_window(df, start, end)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in ACCESS_LOG.fields])


def run_load(spark: SparkSession, lines: DataFrame, log_files: DataFrame, log_formats: DataFrame, out_dir: str) -> DataFrame:
    """Parse shipped lines into `out_dir` and return the parsed table read back.

    Fails when a listed file has no lines or when no line parses.
    """
    missing = missing_files(lines, log_files).limit(5).collect()
    if missing:
        raise LoadError(f"listed log files not found: {[r.source_file for r in missing]}")
    classified = classify(distinct_lines(lines), log_files, compiled_formats(log_formats))
    write_load(classified, out_dir)
    # one small job: rows per kind, answered from the Parquet footers
    written = spark.read.option("basePath", out_dir).parquet(out_dir).groupBy("kind").count().collect()
    counts = {r["kind"]: r["count"] for r in written}
    if not counts.get("parsed"):
        raise LoadError("no line of the listed log files parses under its format")
    if counts.get("rejected"):
        log.warning("%d log lines did not parse; they are kept in %s/kind=rejected", counts["rejected"], out_dir)
    return read_load(spark, out_dir, "parsed")


def _run_dir(spark: SparkSession, job: str) -> str:
    return job_dir(spark, job, uuid.uuid4().hex)


def load_access_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch load: parse every shipped line by its file's format, quarantine rejects,
    write Parquet partitioned by UTC date, and return the parsed table."""
    target = out_dir or _run_dir(spark, "load_access_logs")
    return run_load(
        spark,
        read_access_lines(spark, data_dir),
        read_log_files(spark, data_dir),
        read_log_formats(spark, data_dir),
        target,
    )


def parse_single_format(spark: SparkSession, data_dir: str, format_name: str = "combined_with_time") -> DataFrame:
    """Parse all lines with one named format, whatever each file's own format is."""
    fmt_rows = read_log_formats(spark, data_dir).where(F.col("format_name") == format_name).collect()
    if not fmt_rows:
        raise LoadError(f"unknown format {format_name!r}")
    fmt = compile_format(fmt_rows[0].pattern, fmt_rows[0].kind, format_name)
    lines = distinct_lines(read_access_lines(spark, data_dir))
    return parsed_rows(parse_lines(lines, [fmt], format_col=None))


def parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines that do not parse under their file's format."""
    return reject_rows(classified_lines(spark, data_dir))


def reject_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the lines that do not parse have in common: templates with counts, files and an example."""
    return line_templates(parse_rejects(spark, data_dir))


def parse_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed file: distinct lines, parsed, blank, rejected and repeated rows."""
    c = classified_lines(spark, data_dir)
    ok, blank = F.col("ok"), F.col("blank")
    per_file = c.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("parsed"),
        F.count_if(blank).alias("blank"),
        F.count_if(~ok & ~blank).alias("rejected"),
        (F.sum("copies") - F.count(F.lit(1))).alias("duplicate_rows"),
    )
    files = read_log_files(spark, data_dir).select("source_file", "format_name")
    out = files.join(per_file, "source_file", "left")
    counts = ["lines", "parsed", "blank", "rejected", "duplicate_rows"]
    return out.select(
        "source_file", "format_name", *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in counts]
    )


def parse_preview(spark: SparkSession, data_dir: str, lines_per_file: int = 10) -> DataFrame:
    """The first lines of each file (blank ones included) with a matched flag and the
    main parsed fields.

    Only the first `lines_per_file` line numbers of each file are shuffled: the rank
    filter runs as a per-task group limit before the exchange.
    """
    from pyspark.sql import Window

    lines = read_access_lines(spark, data_dir)
    w = Window.partitionBy("source_file").orderBy("line_no")
    first = lines.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= lines_per_file).drop("_r")
    formats = compiled_formats(read_log_formats(spark, data_dir))
    c = classify(distinct_lines(first), read_log_files(spark, data_dir), formats)
    return c.select(
        "source_file",
        "line_no",
        "value",
        F.col("ok").alias("matched"),
        "remote_host",
        "timestamp",
        "request_line",
        "status_code",
    )


# A line of the common log format without a logged-in user
PLAIN_LINE = (
    r'(?P<remote_host>\S+) - - \[(?P<timestamp>[^\]]+)\] "(?P<request_line>[^"]*)" (?P<status_code>\d+) (?P<response_size>\S+)'
)


def typed_format(text: str) -> LineFormat:
    """A format typed by a user, named by its own text; ValueError when it is neither a valid
    LogFormat string nor a valid regular expression with the required groups."""
    if looks_like_logformat(text):
        return compile_format(text, "logformat", text)
    try:
        re.compile(text)
    except re.error as exc:
        raise ValueError(f"not a line format: {text!r} ({exc})") from exc
    return compile_format(text, "regex", text)


def format_trial(
    spark: SparkSession, data_dir: str, format_strings: Sequence[str] = (PLAIN_LINE,), out_dir: str | None = None
) -> DataFrame:
    """Try every known format and the typed `format_strings` on every file: per file and format
    the lines tried (blank ones are not) and matched.

    For the typed formats each tried line is written to `out_dir` with a matched flag, the client
    address and the request line. The formats are a handful, so each line is parsed once per
    format in one pass and counted before the shuffle.
    """
    typed = [typed_format(text) for text in dict.fromkeys(format_strings)]
    known = compiled_formats(read_log_formats(spark, data_dir))
    lines = distinct_lines(read_access_lines(spark, data_dir)).where(~is_blank(F.col("value")))

    def tried(formats: list[LineFormat]) -> DataFrame:
        return parse_lines(lines.withColumn("format_name", _each(formats)), formats)

    if typed:
        shown = tried(typed).select(
            "source_file", "line_no", "format_name", "value", F.col("ok").alias("matched"), "remote_host", "request_line"
        )
        shown.write.parquet(out_dir or _run_dir(spark, "format_trial"))
    counts = (
        tried(known + typed)
        .groupBy("source_file", "format_name")
        .agg(F.count("*").alias("tried"), F.count_if("ok").alias("matched"))
    )
    files = read_log_files(spark, data_dir).select("source_file", F.col("format_name").alias("own"))
    pairs = files.withColumn("format_name", _each(known + typed))
    return pairs.join(counts, ["source_file", "format_name"], "left").select(
        "source_file",
        "format_name",
        (F.col("own") == F.col("format_name")).alias("is_own"),
        F.coalesce("tried", F.lit(0)).cast("long").alias("tried"),
        F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
    )


def format_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work out a format for every file from its lines, and count the lines it parses.

    Files written alike get the same format, so the distinct ones are a handful and each line is
    parsed once. A file whose lines show no format has null and no matches.
    """
    lines = distinct_lines(read_access_lines(spark, data_dir))
    filled = ~is_blank(F.col("value"))
    path = _run_dir(spark, "format_discovery")
    propose_formats(lines.where(filled)).write.parquet(path)
    proposed = spark.read.parquet(path)
    formats = [typed_format(r[0]) for r in proposed.select("proposed_format").distinct().collect()]
    tried = lines.join(proposed.withColumnRenamed("proposed_format", "format_name"), "source_file", "left")
    parsed = parse_lines(tried, formats) if formats else tried.withColumn("ok", F.lit(False))
    return parsed.groupBy("source_file", F.col("format_name").alias("proposed_format")).agg(
        F.count_if(filled).alias("tried"), F.count_if(F.col("ok") & F.col("format_name").isNotNull()).alias("matched")
    )


def _each(formats: list[LineFormat]) -> Column:
    return F.explode(F.array(*[F.lit(f.name) for f in formats]))


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id.

    Re-delivered records are exact copies, so dropping repeated whole rows keeps one row
    per id; grouping on every column stays a hash aggregate, where keeping the first row
    per id would sort the whole feed.
    """
    return requests.distinct()


def load_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the request feed once per request_id, written partitioned by UTC date."""
    target = out_dir or _run_dir(spark, "load_requests")
    rows = dedupe_requests(read_requests(spark, data_dir)).withColumn("date", F.to_date("timestamp"))
    rows.hint("rebalance", F.col("date")).sortWithinPartitions("date").write.partitionBy("date").parquet(target)
    back = spark.read.parquet(target)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in REQUESTS.fields])


def _stable_key(data_dir: str) -> str:
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:16]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


MANIFEST = "source_file string, run_id string, file_rows bigint, file_lines bigint, entry bigint"


def _manifest(spark: SparkSession, target: str) -> DataFrame:
    """The newest manifest entry of each file: the run that holds it, its rows and distinct lines."""
    try:
        entries = spark.read.schema(MANIFEST).parquet(os.path.join(target, "_manifest"))
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST)
    values = F.struct("run_id", "file_rows", "file_lines", "entry")
    newest = entries.groupBy("source_file").agg(F.max_by(values, F.coalesce("entry", F.lit(0))).alias("v"))
    return newest.select("source_file", "v.*")


def incremental_view(spark: SparkSession, target: str, log_files: DataFrame | None = None) -> DataFrame:
    """Rows of the target from each file's newest committed run; only of listed files when the
    file list is given."""
    data = _read_or_none(spark, os.path.join(target, "data"))
    if data is None:
        return spark.createDataFrame([], ACCESS_LOG)
    committed = _manifest(spark, target).select("source_file", "run_id")
    if log_files is not None:
        committed = committed.join(log_files.select("source_file"), "source_file", "left_semi")
    rows = data.where(F.col("kind") == "parsed").join(committed, ["source_file", "run_id"], "left_semi")
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in ACCESS_LOG.fields])


def incremental_load(
    spark: SparkSession,
    lines: DataFrame,
    log_files: DataFrame,
    log_formats: DataFrame,
    target: str,
) -> DataFrame:
    """Parse files that are new or have grown since their last load; safe to rerun.

    The manifest keeps each file's number of rows and of distinct lines. Files with another
    number of rows than before are counted anew, and those with new lines are parsed again as
    a whole. Each run writes under target/data/run_id=<id>/ and then appends to
    target/_manifest, which is the commit: readers take a file's rows from its newest committed
    run, so output of a stopped run, which stays on disk, is ignored. Runs on one target must
    not overlap.
    """
    known = _manifest(spark, target).withColumnsRenamed(
        {"run_id": "old_run", "file_rows": "old_rows", "file_lines": "old_lines"}
    )
    files = log_files.select("source_file").join(known, "source_file", "left")
    rows = lines.groupBy("source_file").agg(F.count("*").alias("file_rows"))
    found = files.join(rows, "source_file", "left")
    run_id = "r" + uuid.uuid4().hex
    # pin this run's files in the shared folder: it is what the commit will record
    pinned = os.path.join(target, "_runs", run_id)
    found.where(~F.col("file_rows").eqNullSafe(F.col("old_rows"))).write.parquet(pinned)
    changed = spark.read.parquet(pinned)
    missing = changed.where("file_rows is null and old_run is null").limit(5).collect()
    if missing:
        raise LoadError(f"listed log files not found: {[r.source_file for r in missing]}")
    changed = changed.where("file_rows is not null")
    if changed.isEmpty():
        return incremental_view(spark, target, log_files)
    changed_lines = distinct_lines(lines.join(changed.select("source_file"), "source_file", "left_semi"))
    counted = changed_lines.groupBy("source_file").agg(F.count("*").alias("file_lines"))
    counted.write.parquet(pinned + "-lines")
    changed = changed.join(spark.read.parquet(pinned + "-lines"), "source_file")
    grown = ~F.col("file_lines").eqNullSafe(F.col("old_lines"))
    new = changed.where(grown).select("source_file")
    if not new.isEmpty():
        new_lines = changed_lines.join(new, "source_file", "left_semi")
        classified = classify(new_lines, log_files, compiled_formats(log_formats))
        write_load(classified, os.path.join(target, "data", f"run_id={run_id}"))
    entries = changed.select(
        "source_file",
        F.when(grown, F.lit(run_id)).otherwise(F.col("old_run")).alias("run_id"),
        "file_rows",
        "file_lines",
        (F.coalesce("entry", F.lit(0)) + 1).alias("entry"),
    )
    entries.write.mode("append").parquet(os.path.join(target, "_manifest"))
    return incremental_view(spark, target, log_files)


def incremental_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Daily load into a target kept across runs (one per input folder by default)."""
    target = target or job_dir(spark, "incremental_ingest", _stable_key(data_dir))
    return incremental_load(
        spark,
        read_access_lines(spark, data_dir),
        read_log_files(spark, data_dir),
        read_log_formats(spark, data_dir),
        target,
    )


LOAD_REQUESTS_SQL = """
SELECT DISTINCT request_id, server, remote_host, remote_logname, remote_user, "timestamp", tz_offset, request_line,
  method, path, protocol, status_code, response_size, referer, user_agent, request_time, ingested_at
FROM requests
"""
