"""Anomaly and abuse detectors against SQL restatements of them, and the rollups over them."""

from __future__ import annotations

import pytest
from conftest import assert_same

from logsift.plans import security

CASES = [
    (security.anomaly_ip, security.ANOMALY_IP_SQL),
    (security.anomaly_status, security.ANOMALY_STATUS_SQL),
    (security.anomaly_user_agent, security.ANOMALY_USER_AGENT_SQL),
    (security.anomaly_path, security.ANOMALY_PATH_SQL),
    (security.anomaly_hour, security.ANOMALY_HOUR_SQL),
    (security.anomaly_response_size, security.ANOMALY_RESPONSE_SIZE_SQL),
    (security.alerts_ranked, security.ALERTS_RANKED_SQL),
    (security.alerts_by_severity, security.ALERTS_BY_SEVERITY_SQL),
    (security.brute_force, security.BRUTE_FORCE_SQL),
    (security.ddos, security.DDOS_SQL),
    (security.scanning, security.SCANNING_SQL),
    (security.bots, security.BOTS_SQL),
    (security.bot_affected_ips, security.BOT_AFFECTED_IPS_SQL),
    (security.pattern_counts, security.PATTERN_COUNTS_SQL),
    (security.top_threats, security.TOP_THREATS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_detector_matches_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_detector_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_security_summary_follows_ranked_alerts(spark, sf_dir):
    alerts = security.alerts_ranked(spark, sf_dir).collect()
    row = security.security_summary(spark, sf_dir).first()
    assert row.total_alerts == len(alerts)
    assert row.critical_count == sum(a.severity == "critical" for a in alerts)
    assert row.high_count == sum(a.severity == "high" for a in alerts)
    assert row.medium_count == sum(a.severity == "medium" for a in alerts)
    types = {}
    for a in alerts:
        types[a.alert_type] = types.get(a.alert_type, 0) + 1
    assert dict(row.alert_types) == types
    recs = sorted({r for a in alerts if a.position <= 20 for r in a.recommendations})[:10]
    assert list(row.recommendations) == recs


def test_security_summary_of_empty_window(spark, sf_dir):
    row = security.security_summary(spark, sf_dir, start="1990-01-01T00:00", end="1990-01-02T00:00").first()
    assert (row.total_alerts, row.critical_count, row.high_count, row.medium_count) == (0, 0, 0, 0)
    assert dict(row.alert_types) == {}
    assert list(row.recommendations) == []


def test_daily_alerts_equal_per_day_runs(spark, sf_dir):
    daily = security.daily_alerts(spark, sf_dir)
    day = daily.select("date").distinct().orderBy("date").first().date
    # the daily run covers the whole day; compare on a day's window through the datetime form
    import datetime as dt

    lo = dt.datetime.combine(day, dt.time(0), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(day, dt.time(23, 59, 59, 999999), tzinfo=dt.timezone.utc)
    one = security.alerts_ranked(spark, sf_dir, lo, hi).collect()
    got = daily.where(daily.date == day).drop("date").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, one), key=repr)


def test_windowed_threats_use_only_window_rows(spark, sf_dir):
    import datetime as dt

    lo = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
    hi = dt.datetime(2026, 3, 9, 23, 59, tzinfo=dt.timezone.utc)
    a = security.windowed_top_threats(spark, sf_dir).collect()
    b = security.top_threats(spark, sf_dir, lo, hi).collect()
    assert a == b
