"""Formats worked out from lines, against the parse under each file's own format."""

from __future__ import annotations

import re

import pytest

from logsift.operators.discovery import propose_formats
from logsift.plans import loading

ADDRESS = re.compile(r"(?<![\w.:])(?:\d{1,3}(?:\.\d{1,3}){3}|[0-9a-f]*:[0-9a-f]*:[0-9a-f:.]*)(?![\w.:])")


def test_formats_of_lines_made_up_for_the_test(spark):
    time = "[10/Oct/2025:13:55:36 +0000]"
    texts = {
        "named": [f'c.ip=10.0.0.{i} at={time} took=0.{i} req="GET /\\"{i}" code=404 {"x " * i}' for i in range(9)],
        "prose": ["nothing to see here"] * 9,
        "no request": [f"10.0.0.1 {time} 200"] * 9,
    }
    rows = [(name, line) for name, lines in texts.items() for line in lines]
    found = propose_formats(spark.createDataFrame(rows, "source_file string, value string")).collect()
    (only,) = found
    match = re.match(only.proposed_format, texts["named"][3])
    assert match.groupdict() == {
        "remote_host": "10.0.0.3",
        "timestamp": time[1:-1],
        "request_line": 'GET /\\"3',
        "status_code": "404",
    }
    assert propose_formats(spark.createDataFrame([], "source_file string, value string")).count() == 0


def test_lines_are_split_only_where_their_fields_are_used(spark, tmp_path):
    """Splitting is the dear step; filters on its result would repeat it below the removal of repeated lines."""
    spark.createDataFrame([("a", 1, "x"), ("b", 1, "")], "source_file string, line_no bigint, value string").write.parquet(str(tmp_path / "l"))
    found = propose_formats(loading.distinct_lines(spark.read.parquet(str(tmp_path / "l"))))
    assert found.count() == 0
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "regexp_extract_all" in line]
