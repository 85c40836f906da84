"""Networks, attack chains, incidents, drift and client groups against walks over all rows."""

from __future__ import annotations

import ipaddress
import itertools
import re
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from logsift.operators import chains, coordination, drift, networks
from logsift.sources.tables import read_requests

HOUR, DAY = timedelta(hours=1), timedelta(days=1)


@pytest.fixture(scope="module", params=["sf", "odd"])
def requests(request, spark, sf_dir, odd_dir):
    """The feed and its rows."""
    df = read_requests(spark, sf_dir if request.param == "sf" else odd_dir)
    return df, df.collect()


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def walk_networks(rows, percent):
    days = defaultdict(list)
    for r in rows:
        days[r.timestamp.date()].append(r)
    for day, every in days.items():
        own = []
        for r in every:
            try:
                own.append((ipaddress.IPv4Address(r.remote_host), r))
            except ValueError:
                pass
        left, inside = own, own
        for bits in (32, 24, 16, 8):
            groups = defaultdict(list)
            for address, r in left:
                groups[ipaddress.ip_network(f"{address}/{bits}", strict=False)].append((address, r))
            heavy = {n for n, g in groups.items() if len(g) * 100 > percent * len(every)}
            left = [x for n, g in groups.items() if n not in heavy for x in g]
            for network in heavy if bits < 32 else ():
                mine = [r for _, r in groups[network]]
                errors = sum((r.status_code or 0) >= 400 for r in mine)
                paths = len({r.path for r in mine} - {None})
                total = sum(address in network for address, _ in inside)
                share = pytest.approx(len(mine) * 100 / len(every))
                yield day, str(network), len(mine), share, errors, len({r.remote_host for r in mine}), paths, total


@pytest.mark.parametrize("percent", [5, 1])
def test_heavy_networks(requests, percent):
    df, rows = requests
    found = rows_of(networks.heavy_networks(df, percent))
    expected = sorted(walk_networks(rows, percent), key=lambda r: repr(r[:2]))
    assert [r[:2] for r in found] == [r[:2] for r in expected]
    assert found == expected


def request(host, at, status, path="/login", agent="a", server="s"):
    return (host, datetime(2026, 1, 1) + at, status, path, agent, server)


ROW = "remote_host string, timestamp timestamp, status_code int, path string, user_agent string, server string"


def test_a_flood_counts_for_its_narrowest_network(spark):
    spread = [request(f"10.{i}.0.1", HOUR, 200) for i in range(40)]
    close = [request(f"10.0.9.{i}", HOUR, 404, None) for i in range(30)]
    alone = [request("10.0.9.200", HOUR, 200)] * 30
    other = [request(h, HOUR, 200) for h in ("10.0.9.01", "1.2.3.256", "::1", "", None)] * 20
    df = spark.createDataFrame(spread + close + alone + other, ROW)
    found = {r.network: (r.request_count, r.unique_ips, r.unique_paths, r.total_count) for r in networks.heavy_networks(df, 10).collect()}
    assert found == {"10.0.9.0/24": (30, 30, 0, 60), "10.0.0.0/8": (40, 40, 1, 100)}
    assert networks.heavy_networks(df.limit(0)).count() == 0


def test_rows_are_not_gathered_by_day(spark):
    """A day's rows would all meet in one task if they were joined to the day's networks by a shuffle."""
    rows = spark.createDataFrame([request(f"10.0.0.{i}", DAY * (i % 2), 200) for i in range(100)], ROW)
    found = networks.heavy_networks(rows, 10)
    assert found.count() == 2
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and not re.search(r"(SortMergeJoin|ShuffledHashJoin) \[date#\d+\],", plan)


def walk_chains(rows, least):
    clients = defaultdict(list)
    for r in rows:
        if r.path is not None and r.remote_host not in ("", "-", None):
            clients[r.remote_host].append(r)
    for ip, own in clients.items():
        failures = sorted((r.timestamp, r.path) for r in own if r.status_code in (401, 403))
        found = defaultdict(list)
        for r in own:
            if 200 <= (r.status_code or 0) <= 399:
                before = [(t, p) for t, p in failures if r.timestamp - HOUR <= t < r.timestamp]
                if len(before) >= least and any(p == r.path for _, p in before):
                    found[r.path].append((r.timestamp, len(before), before[0][0]))
        for path, hits in found.items():
            at, count, since = min(hits)
            missed = [(r.timestamp, r.path) for r in own if r.status_code == 404 and r.timestamp < since]
            yield ip, path, at, len(hits), count, since, len({p for _, p in missed}), min(missed)[0] if missed else None


@pytest.mark.parametrize("least", [50, 2])
def test_attack_chains(requests, least):
    df, rows = requests
    found = rows_of(chains.attack_chains(df, least))
    assert found == sorted(walk_chains(rows, least), key=repr)
    assert found or least == 50


def test_many_guesses_of_one_address_are_added_up_once(spark):
    """A frame that slides is added up anew for each row, so its cost grows with the square of a burst."""
    seconds = spark.range(6000).select(
        F.lit("10.0.0.1").alias("remote_host"),
        F.timestamp_seconds(1_767_225_600 + F.col("id")).alias("timestamp"),
        F.when(F.col("id") % 100 == 99, 200).otherwise(401).alias("status_code"),
        F.lit("/login").alias("path"),
    )
    broken = chains.break_ins(seconds, 3564)
    frames = re.findall(r"specifiedwindowframe\(\w+, ([^,]+),", broken._jdf.queryExecution().analyzed().toString())
    assert frames and set(frames) == {"unboundedpreceding$()"}
    (row,) = broken.collect()
    # 99 of 100 seconds fail, so an hour holds at most 3564 failures, first the one before second 3599
    start = datetime(2026, 1, 1).replace(tzinfo=timezone.utc).timestamp()
    assert (row["first"].at / 1e6 - start, row["first"].failures_before, row["first"].since / 1e6 - start) == (3599, 3564, 0)
    assert row.break_in_count == 25


def test_a_chain_ends_exactly_at_the_allowed_time(spark):
    second = timedelta(seconds=1)
    scan = [request("a", i * DAY, 404, p) for i, p in enumerate(["/x", "/y", "/x"])]
    guesses = [request("a", 2 * DAY + HOUR, 401), request("a", 2 * DAY + HOUR + second, 403, "/admin")]
    inside = [request("a", 2 * DAY + 2 * HOUR, 200)]
    df = spark.createDataFrame(scan + guesses + inside, ROW)
    (row,) = chains.attack_chains(df, 2).collect()
    assert (row.path, row.failures_before, row.scan_paths, row.scan_since) == ("/login", 2, 2, datetime(2026, 1, 1))
    late = spark.createDataFrame(guesses + [request("a", 2 * DAY + 2 * HOUR + second, 200)], ROW)
    same = spark.createDataFrame([*guesses, request("a", 2 * DAY + HOUR + second, 200, "/admin")], ROW)
    assert chains.attack_chains(late, 2).count() == 0 == chains.attack_chains(same, 2).count()


def counted(rows):
    for r in rows:
        hour = r.timestamp.replace(minute=0, second=0, microsecond=0)
        yield (r.server, "requests", hour), r
        if (r.status_code or 0) >= 500:
            yield (r.server, "errors", hour), r


def usual(counts, server, kind, hour, dates):
    return statistics.median(counts.get((server, kind, d.replace(hour=hour)), 0) for d in dates)


def walk_incidents(rows):
    """Hours per (server, kind, start of incident) with their rows and the usual number."""
    counts = Counter(key for key, _ in counted(rows))
    first, last = (f(r.timestamp for r in rows).replace(hour=0, minute=0, second=0, microsecond=0) for f in (min, max))
    dates = [first + i * DAY for i in range((last - first).days + 1)]
    out, begun = defaultdict(list), {}
    for server, kind, hour in sorted(counts):
        n, typical = counts[server, kind, hour], usual(counts, server, kind, hour.hour, dates)
        if n >= 50 and n > 3 * typical:
            begun[server, kind, hour] = begun.get((server, kind, hour - HOUR), hour)
            out[server, kind, begun[server, kind, hour]].append((hour, n, typical))
    return out, dates


def walk_causes(rows):
    found, dates = walk_incidents(rows)
    per_value = defaultdict(Counter)
    for key, r in counted(rows):
        values = (r.remote_host, r.path, r.status_code, r.user_agent)
        for mask in itertools.product([0, 1], repeat=4):
            chosen = tuple(v if m else None for m, v in zip(mask, values))
            if any(mask) and all(v is not None for m, v in zip(mask, values) if m):
                per_value[chosen][key] += 1
    for (server, kind, start), hours in found.items():
        total = sum(n - u for _, n, u in hours)
        explains = {}
        for chosen, counts in per_value.items():
            n = sum(counts.get((server, kind, h), 0) for h, _, _ in hours)
            if n * 5 >= total:
                typical = sum(usual(counts, server, kind, h.hour, dates) for h, _, _ in hours)
                if 5 * (n - typical) >= total and 10 * typical <= n:
                    explains[chosen] = n, float(typical), (n - typical) / total
        for chosen, figures in explains.items():
            if not any(o != chosen and all(a in (None, b) for a, b in zip(o, chosen)) for o in explains):
                yield server, kind, start, *chosen, *figures


def drift_value(name, value):
    if value is None or value != value:
        return None
    if name in ("response_size", "request_time"):
        value = value * 1000 if name == "request_time" else value
        return "0" if value < 1 else "1" + "0" * (len(str(int(value))) - 1)
    return str(value)


def walk_drift(rows, before, after):
    sides = [[r for r in rows if str(r.timestamp.date()) == day] for day in (before, after)]
    out = []
    for name in drift.COLUMNS:
        b, a = (Counter(drift_value(name, r[name]) for r in side) for side in sides)
        change, rest = {}, Fraction(0)
        for value in a.keys() | b.keys():
            x, y = Fraction(b[value], len(sides[0])), Fraction(a[value], len(sides[1]))
            if max(x, y) * 100 < 1:
                rest += y - x
            elif x != y:
                change[value] = (-abs(y - x), value is None, value or "", float(x), float(y))
        distance = (sum(-c[0] for c in change.values()) + abs(rest)) / 2
        top = sorted((c, v) for v, c in change.items() if v is not None) + [(c, v) for v, c in change.items() if v is None]
        top = [(v, c[3], c[4]) for c, v in sorted(top, key=lambda x: x[0][:3])[:5]]
        out.append((-distance, name, top))
    return [(name, rank, float(-d), top) for rank, (d, name, top) in enumerate(sorted(out, key=lambda x: x[:2]), 1)]


def walk_groups(rows):
    traces = defaultdict(set)
    for r in rows:
        if r.remote_host not in ("", "-", None):
            traces[r.remote_host] |= {("p", r.path)} - {("p", None)} | {("a", r.user_agent)} - {("a", None), ("a", "")}
    clients = Counter(t for own in traces.values() for t in own)
    rare = {c: {t for t in own if 2 <= clients[t] <= 50} for c, own in traces.items()}
    group = {}
    for a, b in itertools.combinations(sorted(c for c, own in rare.items() if len(own) >= 5), 2):
        shared = len(rare[a] & rare[b])
        if shared >= 5 and 2 * shared >= max(len(rare[a]), len(rare[b])):
            joined = group.get(a, {a}) | group.get(b, {b})
            group.update(dict.fromkeys(joined, joined))
    for members in {min(g): g for g in group.values()}.values():
        own = [r for r in rows if r.remote_host in members]
        shared = sum(n >= 2 for n in Counter(t for c in members for t in rare[c]).values())
        times = [r.timestamp for r in own]
        errors = sum((r.status_code or 0) >= 400 for r in own)
        yield min(members), sorted(members), len(members), shared, len(own), errors, min(times), max(times)


def test_coordinated_clients(spark, requests, sf_dir, odd_dir):
    df, rows = requests
    found = rows_of(coordination.coordinated_clients(df, lambda x: x.sparkSession.createDataFrame(x.collect(), x.schema)))
    assert found == sorted(walk_groups(rows), key=repr)


def test_a_planted_botnet_is_one_group_and_visitors_are_none(spark):
    # a chain: each bot shares eight of its twelve traces with the next one
    bots = [request(f"bot{i:02}", HOUR, 404, f"/rare{4 * i + j}", None) for i in range(20) for j in range(12)]
    visitors = [request(f"v{i}", HOUR, 200, f"/{i % 3}", f"browser {i % 4}") for i in range(300)]
    df = spark.createDataFrame(bots + visitors, ROW)
    (group,) = coordination.coordinated_clients(df, lambda x: spark.createDataFrame(x.collect(), x.schema)).collect()
    assert (group.group_id, group.member_count, group.request_count) == ("bot00", 20, 240)
