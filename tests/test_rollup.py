"""Reports from hourly summaries against the reports over the requests themselves."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from logsift.operators import reports
from logsift.plans import traffic
from logsift.sources.tables import read_requests

WINDOW = "2026-03-05T00:00", "2026-03-06T12:00"


def exact_reports(df):
    """(report, key) -> request, error, not-found and distinct counts, first and last request."""
    end = traffic.parse_bound(WINDOW[1]) - timedelta(microseconds=1)
    rows = traffic.time_window(df, WINDOW[0], end)
    found = {("top_ips", r[0]): (r[1], None, None, None, None, None) for r in reports.top_ips(rows).collect()}
    for name in ("status_codes", "hourly_requests"):
        found |= {(name, str(r[0])): (r[1], None, None, None, None, None) for r in getattr(reports, name)(rows).collect()}
    found |= {("suspicious_requests", r[0]): (*r[1:], None, None) for r in reports.suspicious_requests(rows).collect()}
    found |= {("user_agents", r[0]): (r[1], None, None, r[2], None, None) for r in reports.user_agents(rows).collect()}
    (total,) = reports.dataset_summary(rows).collect()
    return found | {("dataset_summary", "all"): (total[0], None, None, *total[1:])}


def assert_equal(found, expected):
    assert {(r.report, r.key) for r in found} == expected.keys()
    for r in found:
        figures, want = list(r)[2:], list(expected[r.report, r.key])
        near = 0 if (want[3] or 0) <= 100 else 0.05
        assert (figures.pop(3) or 0) == pytest.approx(want.pop(3) or 0, rel=near)
        assert figures == want


def test_reports_match_those_over_the_requests(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_equal(traffic.traffic_rollup(spark, folder, *WINDOW).collect(), exact_reports(read_requests(spark, folder)))


def test_deliveries_add_up_and_count_once(spark, sf_dir, tmp_path):
    df, target = read_requests(spark, sf_dir), str(tmp_path / "rollup")
    for part in (0, 1, 1):  # the second delivery is sent twice
        traffic.add_to_rollup(df.where(F.abs(F.hash("request_id")) % 2 == part), target, f"part {part}")
    # what a stopped run left behind is not read
    spark.read.parquet(f"{target}/data").where("date = '2026-03-05'").drop("run_id").write.partitionBy("date").parquet(
        f"{target}/data/run_id=stopped"
    )
    assert_equal(traffic.rollup_reports(spark, target, *WINDOW).collect(), exact_reports(df))


def test_a_window_without_requests(spark, sf_dir):
    (row,) = traffic.traffic_rollup(spark, sf_dir, "1999-01-01T00:00", "1999-01-02T00:00").collect()
    assert (row.report, row.request_count, row.distinct_count, row.latest_request) == ("dataset_summary", 0, 0, None)
