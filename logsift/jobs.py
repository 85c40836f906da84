"""Batch jobs for spark-submit.

    spark-submit --py-files logsift.zip logsift/jobs.py load   --log-dir LOGS --format combined --out OUT
    spark-submit --py-files logsift.zip logsift/jobs.py load   --data-dir TABLES --out OUT
    spark-submit --py-files logsift.zip logsift/jobs.py report --table ACCESS_LOG --out OUT [--start T --end T]
    spark-submit --py-files logsift.zip logsift/jobs.py alerts --table ACCESS_LOG --out OUT [--start T --end T]
    spark-submit --py-files logsift.zip logsift/jobs.py abuse  --table ACCESS_LOG --out OUT [--start T --end T]
    spark-submit --py-files logsift.zip logsift/jobs.py profile --table ACCESS_LOG --out OUT

`load` parses raw log files (one line format for all, given by name, LogFormat string or
regex) or the tabled lines of a folder (each file's own format) into the access-log table
under OUT/access_logs, with rejects beside it. The others read an access-log Parquet table
and write their results as Parquet tables under OUT. Times are 'YYYY-MM-DDTHH:mm' in UTC.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.timewindow import time_window
from logsift.operators import abuse, anomalies, profile
from logsift.plans.loading import read_access_log, run_load
from logsift.plans.traffic import write_report_set
from logsift.schema import LOG_FORMATS
from logsift.session import build_session
from logsift.sources.tables import read_access_lines, read_log_files, read_log_formats
from logsift.sources.text import read_log_lines
from logsift.operators.parse import NAMED_LOGFORMATS, compile_format


def _write(df: DataFrame, out: str, name: str) -> None:
    df.write.mode("errorifexists").parquet(os.path.join(out, name))


def load(spark: SparkSession, args) -> None:
    """Parse raw log files or tabled lines into OUT/access_logs, rejects beside the rows."""
    target = os.path.join(args.out, "access_logs")
    if args.log_dir:
        lines = read_log_lines(spark, args.log_dir)
        spec = NAMED_LOGFORMATS.get(args.format, args.format)
        fmt = compile_format(spec)
        formats = spark.createDataFrame([("run_format", fmt.kind, spec)], LOG_FORMATS)
        files = lines.select("source_file").distinct().withColumn("format_name", F.lit("run_format"))
        run_load(spark, lines, files, formats, target)
    else:
        run_load(
            spark,
            read_access_lines(spark, args.data_dir),
            read_log_files(spark, args.data_dir),
            read_log_formats(spark, args.data_dir),
            target,
        )


def _table(spark: SparkSession, args) -> DataFrame:
    """The table's rows in the window; of a load's output folder only the parsed rows."""
    table = spark.read.parquet(args.table)
    if "kind" in table.columns:
        return read_access_log(spark, args.table, args.start, args.end)
    return time_window(table, args.start, args.end)


def report(spark: SparkSession, args) -> None:
    """Write the six fixed traffic reports of the window under OUT."""
    write_report_set(_table(spark, args), args.out)


def alerts(spark: SparkSession, args) -> None:
    """Write the ranked anomaly alerts, then the summary and severity counts read from them."""
    df = _table(spark, args)
    ranked = anomalies.alerts_ranked(df)
    _write(ranked, args.out, "alerts")
    written = spark.read.parquet(os.path.join(args.out, "alerts"))
    _write(anomalies.security_summary(written), args.out, "security_summary")
    _write(anomalies.alerts_by_severity(written), args.out, "alerts_by_severity")


def abuse_patterns(spark: SparkSession, args) -> None:
    """Write the top threats and the count of patterns per type."""
    df = _table(spark, args)
    _write(abuse.top_threats(df), args.out, "top_threats")
    _write(abuse.pattern_counts(df), args.out, "pattern_counts")


def column_profile(spark: SparkSession, args) -> None:
    """Write the profile of every column of the table."""
    _write(profile.column_profile(_table(spark, args)), args.out, "column_profile")


COMMANDS = {"load": load, "report": report, "alerts": alerts, "abuse": abuse_patterns, "profile": column_profile}


def main(argv: list[str] | None = None) -> None:
    """Command-line entry: parse arguments, start the session and run one job."""
    parser = argparse.ArgumentParser(prog="logsift.jobs", description=__doc__.split("\n\n")[0])
    parser.add_argument("command", choices=sorted(COMMANDS))
    parser.add_argument("--log-dir", nargs="+", help="raw log files, folders or globs (load)")
    parser.add_argument("--format", default="combined", help="line format name, LogFormat string or regex (load)")
    parser.add_argument("--data-dir", help="folder of access_lines, log_files, log_formats tables (load)")
    parser.add_argument("--table", help="access-log Parquet table")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--start")
    parser.add_argument("--end")
    args = parser.parse_args(argv)
    if args.command == "load" and not (args.log_dir or args.data_dir):
        parser.error("load needs --log-dir or --data-dir")
    if args.command != "load" and not args.table:
        parser.error(f"{args.command} needs --table")
    spark = build_session("logsift-" + args.command)
    COMMANDS[args.command](spark, args)


if __name__ == "__main__":
    main()
