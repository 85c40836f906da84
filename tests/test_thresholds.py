"""Detectors at their thresholds, on a small request table built here.

The rows are made up for the test: counts are chosen so that status shares sit exactly on
the 20 %, 10 % and 1 % marks or just past them, and the abuse gates see 49/50 attempts,
error rates of 0.79/0.80, 999/1000 requests, 5/6 paths, 19/20 not-found requests and more
than ten bot agents. Every detector is compared with its SQL restatement on this table.
"""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same, spark_rows

from logsift.plans import security
from logsift.schema import REQUESTS

UTC = dt.timezone.utc
BROWSER = "Mozilla/5.0 (X11; Linux x86_64) Firefox/125.0"
LONG_AGENT = "Longagent " + "x" * 120


def _rows():
    rows = []

    def add(n, host, path, status, agent=BROWSER, size=1500, hour=12, method="GET"):
        for i in range(n):
            ts = dt.datetime(2026, 3, 2 + (i % 3), hour, (i * 7) % 60, i % 60, tzinfo=UTC)
            rid = len(rows) + 1
            line = f"{method} {path} HTTP/1.1"
            sz = None if status == 404 and size == 1500 else size
            if callable(host):
                h = host(i)
            else:
                h = host
            p = path(i) if callable(path) else path
            rows.append(
                (rid, "shop.example.com", h, None, None, ts, "+0000", line if not callable(path) else f"{method} {p} HTTP/1.1",
                 method, p, "HTTP/1.1", status, sz, None, agent(i) if callable(agent) else agent, 0.01, ts)
            )

    # not-found traffic: two scanners at the scanning gate, a 404-heavy path and filler
    add(20, "10.0.0.9", lambda i: f"/probe/{i % 16}.php", 404, "curl/8.5.0")
    add(19, "10.0.0.8", lambda i: f"/probe/{i}.bak", 404, "curl/8.5.0")
    add(590, lambda i: f"10.1.0.{1 + i % 2}", "/a", 404)
    add(81, lambda i: f"10.5.0.{i % 40}", "/u", 404)
    add(1290, lambda i: f"192.168.{i % 7}.{i % 200}", lambda i: f"/missing/{i % 500}", 404)
    # password guessing at the brute-force gate
    add(40, "10.2.0.1", "/wp-login.php", 401, "python-requests/2.31", hour=3, method="POST")
    add(49, "10.2.0.2", "/wp-login.php", 401, "python-requests/2.31", hour=4, method="POST")
    add(79, "10.2.0.3", "/wp-login.php", 401, "python-requests/2.31", hour=5, method="POST")
    add(250, "10.2.0.4", "/wp-login.php", 401, "python-requests/2.31", hour=6, method="POST")
    add(582, "203.0.113.50", "/login", 401, "python-requests/2.31", hour=3, method="POST")
    add(1001, lambda i: f"172.16.{i % 100}.9", "/admin/panel", 403)
    # flooding at the DDoS gate: 1000 rows on 5 paths, 999 rows, 1000 rows on 6 paths
    flood = [(100, 429), (101, 503), (510, 500), (289, 200)]
    for n, status in flood:
        add(n, "10.3.0.1", lambda i, s=status: f"/api/p{(i + s) % 5}", status, "curl/8.5.0", size=10)
    add(999, "10.3.0.2", lambda i: f"/api/q{i % 2}", 200, "curl/8.5.0", size=10)
    add(1000, "10.3.0.3", lambda i: f"/api/r{i % 6}", 200, "curl/8.5.0", size=10)
    # the rest of the brute-force hosts' hours, and paths at the path rules
    add(10, "10.2.0.1", "/wp-login.php", 200, "python-requests/2.31", hour=3)
    add(21, "10.2.0.3", "/wp-login.php", 200, "python-requests/2.31", hour=5)
    add(10, lambda i: f"10.1.0.{1 + i % 2}", "/a", 200)
    add(18, "203.0.113.50", "/login", 200, "python-requests/2.31", hour=3)
    add(20, lambda i: f"10.5.0.{i % 40}", "/u", 200)
    # sizes: over 10 MB, exactly 10 MB, tiny and dominant
    add(101, lambda i: f"10.6.0.{i % 30}", "/dl/big", 200, size=10_000_001)
    add(101, lambda i: f"10.6.0.{i % 30}", "/dl/big2", 200, size=10_000_000)
    add(2001, lambda i: f"10.7.{i % 50}.{i % 9}", lambda i: f"/p/{i % 300}", 204, size=99)
    # agents: too short, long (cut at 100), one address only, and twelve named bots
    add(101, lambda i: f"10.8.0.{i % 20}", "/s", 200, "abcdefghi", size=1200)
    add(150, lambda i: f"10.9.0.{i % 20}", "/l", 200, LONG_AGENT, size=1300)
    add(101, "10.10.0.1", "/solo", 200, "Solo/1.0 (x y)", size=1400)
    for b in range(1, 13):
        add(5, f"10.11.0.{b}", "/robots.txt", 200, f"ZBot-{b} (+https://bots.example.org)", size=70)
    filler = 10_000 - len(rows)
    add(filler, lambda i: f"192.0.2.{i % 250}", lambda i: f"/page/{i % 400}", 200, size=1500)
    return rows


@pytest.fixture(scope="module")
def crafted(spark, tmp_path_factory):
    rows = _rows()
    assert len(rows) == 10_000
    folder = tmp_path_factory.mktemp("crafted")
    spark.createDataFrame(rows, REQUESTS).coalesce(1).write.parquet(str(folder / "requests.parquet"))
    return str(folder)


CASES = [
    (security.anomaly_ip, security.ANOMALY_IP_SQL),
    (security.anomaly_status, security.ANOMALY_STATUS_SQL),
    (security.anomaly_user_agent, security.ANOMALY_USER_AGENT_SQL),
    (security.anomaly_path, security.ANOMALY_PATH_SQL),
    (security.anomaly_hour, security.ANOMALY_HOUR_SQL),
    (security.anomaly_response_size, security.ANOMALY_RESPONSE_SIZE_SQL),
    (security.alerts_ranked, security.ALERTS_RANKED_SQL),
    (security.brute_force, security.BRUTE_FORCE_SQL),
    (security.ddos, security.DDOS_SQL),
    (security.scanning, security.SCANNING_SQL),
    (security.bots, security.BOTS_SQL),
    (security.bot_affected_ips, security.BOT_AFFECTED_IPS_SQL),
    (security.top_threats, security.TOP_THREATS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_detector_at_thresholds(spark, crafted, query, sql):
    assert_same(query(spark, crafted), crafted, sql)


def test_status_shares_on_the_marks(spark, crafted):
    got = {r.value: r.severity for r in security.anomaly_status(spark, crafted).collect()}
    # 404 at exactly 20 %, 401 at exactly 10 %, 429 at exactly 1 %: no alert
    assert "404" not in got and "401" not in got and "429" not in got
    assert got["403"] == "medium"  # 10.01 %
    assert got["503"] == "medium"  # 1.01 %, under the 5 % server-error mark
    assert got["500"] == "critical"  # 5.1 %


def test_abuse_gates(spark, crafted):
    brute = {r.remote_host: r for r in security.brute_force(spark, crafted).collect()}
    assert "10.2.0.1" in brute and brute["10.2.0.1"].severity == "medium"
    assert "10.2.0.2" not in brute and "10.2.0.3" not in brute
    assert brute["10.2.0.4"].confidence == 1.0 and brute["10.2.0.4"].severity == "high"
    ddos = {r.remote_host for r in security.ddos(spark, crafted).collect()}
    assert ddos == {"10.3.0.1"}
    scans = {r.remote_host for r in security.scanning(spark, crafted).collect()}
    assert "10.0.0.9" in scans and "10.0.0.8" not in scans
    bots = [r.user_agent for r in security.bots(spark, crafted).collect()]
    assert len(bots) == 10 and sorted(bots) == sorted(bots)[:10]
    assert "Solo/1.0 (x y)" in bots and "ZBot-9 (+https://bots.example.org)" not in bots


def test_path_and_size_rules(spark, crafted):
    paths = {r.value: r for r in security.anomaly_path(spark, crafted).collect()}
    assert paths["/login"].severity == "high"
    assert paths["/u"].severity == "medium"
    sizes = {r.value: r.severity for r in security.anomaly_response_size(spark, crafted).collect()}
    assert sizes.get("10000001") == "high" and "10000000" not in sizes
    assert sizes.get("99") == "medium"
    agents = {r.value for r in security.anomaly_user_agent(spark, crafted).collect()}
    assert LONG_AGENT[:100] + "..." in agents and "abcdefghi" in agents


@pytest.mark.parametrize(
    "counts,expect",
    [((9, 1, 1, 1), []), ((10, 1, 1, 1), [("0:00", "medium")]), ((100,) + (1,) * 23, [("0:00", "high")]), ((5,), [])],
)
def test_hour_deviation_marks(spark, tmp_path, counts, expect):
    rows = []
    for hour, n in enumerate(counts):
        for i in range(n):
            ts = dt.datetime(2026, 3, 2, hour, i % 60, tzinfo=UTC)
            rows.append((len(rows) + 1, "s", "10.0.0.1", None, None, ts, None, "GET / HTTP/1.1", "GET", "/", "HTTP/1.1",
                         200, 1, None, BROWSER, None, ts))
    folder = tmp_path / "hours"
    spark.createDataFrame(rows, REQUESTS).write.parquet(str(folder / "requests.parquet"))
    got = [(r.value, r.severity) for r in security.anomaly_hour(spark, str(folder)).collect()]
    assert got == expect
    assert spark_rows(security.anomaly_hour(spark, str(folder))) == sorted(
        spark_rows(security.anomaly_hour(spark, str(folder))), key=repr
    )
