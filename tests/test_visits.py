"""Visits, response times, per-day abuse, case files and the security job, recomputed row by row."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from logsift.operators import visits
from logsift.plans import explore, security, traffic
from logsift.sources.tables import read_requests


def visits_by_hand(rows, gap):
    per_ip = defaultdict(list)
    for r in rows:
        per_ip[r.remote_host].append(r)
    out = set()
    for ip, own in per_ip.items():
        own.sort(key=lambda r: (r.timestamp, r.request_id))
        groups = [[own[0]]]
        for before, row in zip(own, own[1:]):
            if row.timestamp - before.timestamp > gap:
                groups.append([])
            groups[-1].append(row)
        for g in groups:
            errors = sum((r.status_code or 0) >= 400 for r in g)
            paths = len({r.path for r in g} - {None})
            out.add((ip, g[0].timestamp, g[-1].timestamp, len(g), errors, paths, g[0].path, g[-1].path))
    return out


def test_sessions_match_a_walk_over_each_address(spark, tiny_dir):
    found = [tuple(r) for r in traffic.client_sessions(spark, tiny_dir).collect()]
    expected = visits_by_hand(read_requests(spark, tiny_dir).collect(), timedelta(minutes=30))
    assert len(found) == len(expected)
    assert set(found) == expected


def test_a_pause_of_exactly_the_gap_stays_in_the_session(spark):
    rows = spark.sql(
        """select 'a' remote_host, timestamp(t) timestamp, 200 status_code, p path, i request_id from values
        ('2026-01-01 23:50:00', '/1', 'x'), ('2026-01-02 00:20:00', null, 'y'), ('2026-01-02 00:50:00.000001', '/3', 'z')
        as v(t, p, i)"""
    )
    found = visits.client_sessions(rows).orderBy("session_start").collect()
    assert [(r.request_count, r.entry_path, r.exit_path) for r in found] == [(2, "/1", None), (1, "/3", "/3")]
    assert visits.client_sessions(rows.limit(0)).count() == 0


def test_response_time_percentiles_occur_and_cut_exactly(spark, tiny_dir):
    times, rows = defaultdict(list), defaultdict(int)
    for r in read_requests(spark, tiny_dir).collect():
        key = r.server, r.timestamp.replace(minute=0, second=0, microsecond=0)
        rows[key] += 1
        if r.request_time is not None and r.request_time == r.request_time:
            times[key].append(r.request_time)
    found = traffic.request_time_timeline(spark, tiny_dir).collect()
    assert {(r.server, r.hour_start): r.request_count for r in found} == rows
    for r in found:
        own = sorted(times[r.server, r.hour_start])
        assert r.timed_count == len(own)
        if own:
            assert r.mean_time == pytest.approx(sum(own) / len(own))
            at = [own[-(-len(own) * p // 100) - 1] for p in (50, 95, 100)]
            assert [r.median_time, r.p95_time, r.max_time] == at
        else:
            assert (r.mean_time, r.median_time, r.p95_time, r.max_time) == (None,) * 4


def test_a_day_of_daily_abuse_equals_the_detectors_in_that_window(spark, sf_dir):
    daily = security.daily_abuse(spark, sf_dir).collect()
    day = max({r.date for r in daily}, key=lambda d: sum(r.date == d for r in daily))
    window = f"{day}T00:00:00", f"{day}T23:59:59.999999"
    expected = set()
    for detector in (security.brute_force, security.ddos, security.scanning, security.bots):
        for r in detector(spark, sf_dir, *window).collect():
            row = r.asDict()
            subject = row.get("remote_host", row.get("user_agent"))
            expected.add((r.pattern_type, subject, row.get("hour"), r.description, r.confidence))
    assert expected
    own = [r for r in daily if r.date == day]
    assert len(own) == len(expected)
    assert {(r.pattern_type, r.subject, r.hour, r.description, r.confidence) for r in own} == expected


def test_case_files_agree_with_detectors_profile_and_evidence(spark, sf_dir, tmp_path):
    files = {r.ip: r for r in security.flagged_addresses(spark, sf_dir, out_dir=str(tmp_path / "out")).collect()}
    types = defaultdict(set)
    for detector in (security.brute_force, security.ddos, security.scanning):
        for r in detector(spark, sf_dir).where("remote_host not in ('', '-')").collect():
            types[r.remote_host].add(r.pattern_type)
    assert files and {ip: r.pattern_types for ip, r in files.items()} == {ip: sorted(t) for ip, t in types.items()}
    profile = traffic.per_ip_profile(spark, sf_dir).where(F.col("ip").isin(*files)).collect()
    for p in profile:
        own = files[p.ip]
        for name in ("request_count", "error_count", "unique_paths", "first_seen", "last_seen"):
            assert own[name] == p[name]
    evidence = spark.read.parquet(str(tmp_path / "out" / "evidence"))
    assert evidence.columns == read_requests(spark, sf_dir).columns
    assert evidence.count() == sum(r.request_count for r in files.values())


def test_security_reports_are_written_and_add_up(spark, sf_dir, tmp_path):
    out = str(tmp_path / "reports")
    rows = {r.report: r.row_count for r in security.security_report_set(spark, sf_dir, out_dir=out).collect()}
    assert len(rows) == 10
    written = {name: spark.read.parquet(f"{out}/{name}") for name in rows}
    assert written["alerts_by_severity"].agg(F.sum("alert_count")).first()[0] == rows["alerts_ranked"]
    assert rows["top_alerts"] == min(10, rows["alerts_ranked"])
    patterns = {r.pattern_type: r.pattern_count for r in written["pattern_counts"].collect()}
    detectors = {"brute_force": "brute_force", "ddos": "ddos", "scanning": "scanning", "bot_behavior": "bots"}
    assert patterns == {kind: rows[name] for kind, name in detectors.items()}
    assert written["top_threats"].collect() == security.top_threats(spark, sf_dir).collect()


def test_profile_of_an_empty_window_lists_every_column(spark, tiny_dir):
    found = explore.windowed_column_profile(spark, tiny_dir, "1999-01-01T00:00", "1999-01-02T00:00").collect()
    assert len(found) == 17
    for r in found:
        assert (r.total_count, r.null_count, r.cardinality, r.anomaly_score) == (0, 0, 0, 0.0)
        assert (r.sample_values, r.most_common, r.min_value, r.value_kind) == ([], [], None, "unknown")
    assert {r.column_name: r.analysis_type for r in found}["status_code"] == "numerical"


def test_profile_of_a_window_with_all_rows_is_the_whole_profile(spark, tiny_dir):
    whole = explore.column_profile(spark, tiny_dir).collect()
    found = explore.windowed_column_profile(spark, tiny_dir, None, None).collect()
    assert {(r.column_name, r.cardinality, tuple(r.sample_values)) for r in found} == {
        (r.column_name, r.cardinality, tuple(r.samples)) for r in whole
    }
