"""Traffic reports against SQL restatements of them, plus laws the reports must keep."""

from __future__ import annotations

import pytest
from conftest import assert_same, spark_rows

from logsift.plans import traffic

CASES = [
    (traffic.top_ips, traffic.TOP_IPS_SQL),
    (traffic.time_window_top_ips, traffic.TIME_WINDOW_TOP_IPS_SQL),
    (traffic.status_codes, traffic.STATUS_CODES_SQL),
    (traffic.hourly_requests, traffic.HOURLY_REQUESTS_SQL),
    (traffic.suspicious_requests, traffic.SUSPICIOUS_REQUESTS_SQL),
    (traffic.user_agents, traffic.USER_AGENTS_SQL),
    (traffic.user_agent_view, traffic.USER_AGENT_VIEW_SQL),
    (traffic.dataset_summary, traffic.DATASET_SUMMARY_SQL),
    (traffic.time_range, traffic.TIME_RANGE_SQL),
    (traffic.per_ip_profile, traffic.PER_IP_PROFILE_SQL),
    (traffic.daily_top_ips, traffic.DAILY_TOP_IPS_SQL),
    (traffic.traffic_heatmap, traffic.TRAFFIC_HEATMAP_SQL),
    (traffic.response_size_histogram, traffic.RESPONSE_SIZE_HISTOGRAM_SQL),
    (traffic.file_extensions, traffic.FILE_EXTENSIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_malformed_window_text_means_no_filter(spark, sf_dir):
    full = spark_rows(traffic.top_ips(spark, sf_dir))
    bad = spark_rows(traffic.time_window_top_ips(spark, sf_dir, start="2026-03-05 00:00", end="2026-03-06T12:00"))
    assert bad == full


def test_status_counts_sum_to_rows(spark, sf_dir):
    from logsift.sources.tables import read_requests

    total = read_requests(spark, sf_dir).count()
    counts = traffic.status_codes(spark, sf_dir).groupBy().sum("count").first()[0]
    assert counts == total


@pytest.mark.parametrize(
    "approx,exact,key,cols",
    [
        (traffic.suspicious_requests_approx, traffic.suspicious_requests, "ip", ["unique_paths"]),
        (traffic.user_agents_approx, traffic.user_agents, "user_agent", ["unique_ips"]),
        (traffic.per_ip_profile_approx, traffic.per_ip_profile, "ip", ["unique_paths", "unique_agents"]),
        (traffic.dataset_summary_approx, traffic.dataset_summary, None, ["unique_ips"]),
    ],
)
def test_approximate_counts_within_bounds(spark, sf_dir, approx, exact, key, cols):
    a = {(r[key] if key else 0): r for r in approx(spark, sf_dir).collect()}
    e = {(r[key] if key else 0): r for r in exact(spark, sf_dir).collect()}
    assert a.keys() == e.keys()
    for k, row in e.items():
        for c in row.asDict():
            if c in cols:
                want, got = row[c], a[k][c]
                if want <= 100:
                    assert got == want, (k, c, got, want)
                else:
                    assert abs(got - want) <= 0.1 * want, (k, c, got, want)
            else:
                assert a[k][c] == row[c]


def test_report_set_counts_written_rows(spark, sf_dir, tmp_path):
    out = traffic.traffic_report_set(spark, sf_dir, out_dir=str(tmp_path / "reports"))
    got = {r.report: r.row_count for r in out.collect()}
    assert set(got) == set(traffic.REPORT_SET)
    assert got["top_ips"] == 10
    assert got["dataset_summary"] == 1
    assert got["status_codes"] == traffic.status_codes(spark, sf_dir).count()


def test_window_text_forms():
    import datetime as dt

    from logsift.functions.timewindow import BadBound, parse_bound

    utc = dt.timezone.utc
    assert parse_bound("2026-03-05T10:30") == dt.datetime(2026, 3, 5, 10, 30, tzinfo=utc)
    with pytest.raises(BadBound):
        parse_bound("2026-03-05 10:30")
    with pytest.raises(BadBound):
        parse_bound("2026-13-05T10:30")
    assert parse_bound("2026-03-05 10:30:15", strict=False) == dt.datetime(2026, 3, 5, 10, 30, 15, tzinfo=utc)
    assert parse_bound("2026-03-05T10:30:00+01:00", strict=False) == dt.datetime(2026, 3, 5, 9, 30, tzinfo=utc)
    with pytest.raises(BadBound):
        parse_bound("yesterday", strict=False)
