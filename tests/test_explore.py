"""Column profile reports and drill-downs, against SQL restatements and a row-by-row check."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same

from logsift.plans import explore
from logsift.sources.tables import read_requests


@pytest.mark.parametrize(
    "query,sql",
    [
        (explore.drilldown, explore.DRILLDOWN_SQL),
        (explore.drilldown_chart, explore.DRILLDOWN_CHART_SQL),
        (explore.column_distribution, explore.COLUMN_DISTRIBUTION_SQL),
        (explore.column_stats, explore.COLUMN_STATS_SQL),
    ],
    ids=["drilldown", "drilldown_chart", "column_distribution", "column_stats"],
)
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_explore_matches_sql(spark, sf_dir, odd_dir, query, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(query(spark, d), d, sql)


def _text(v):
    if isinstance(v, float):
        return repr(v) if "e" not in repr(v) else format(v, "f").rstrip("0")
    if isinstance(v, dt.datetime):
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        s = v.strftime("%Y-%m-%d %H:%M:%S")
        if v.microsecond:
            s += ("." + f"{v.microsecond:06d}").rstrip("0")
        return s
    return str(v)


def test_samples_and_top_values_by_brute_force(spark, odd_dir):
    df = read_requests(spark, odd_dir)
    integral = {f.name for f in df.schema.fields if f.dataType.simpleString() in ("int", "bigint")}
    pdf = df.toPandas()
    samples = {}
    for r in explore.column_samples(spark, odd_dir).collect():
        samples.setdefault(r.column_name, []).append((r.rank, r.value))
    tops = {}
    for r in explore.column_top_values(spark, odd_dir).collect():
        tops.setdefault(r.column_name, []).append((r.rank, r.value, r.frequency, round(r.percentage, 6)))
    total = len(pdf)
    for name in pdf.columns:
        s = pdf[name]
        vals = [v for v in s.tolist() if v is not None and v == v and v != ""]
        if hasattr(vals[0] if vals else None, "to_pydatetime"):
            vals = [v.to_pydatetime() for v in vals]
        if name in integral:
            vals = [int(v) for v in vals]
        distinct = sorted(set(vals))
        want = [(i + 1, _text(v)) for i, v in enumerate(distinct[:10])]
        assert sorted(samples.get(name, [])) == want, name
        counts = {}
        for v in vals:
            counts[v] = counts.get(v, 0) + 1
        ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want_top = [(i + 1, _text(v), n, round(n * 100.0 / total, 6)) for i, (v, n) in enumerate(ordered)]
        assert sorted(tops.get(name, [])) == want_top, name


def test_profile_classes_and_overview(spark, sf_dir):
    prof = {r.column_name: r for r in explore.column_profile(spark, sf_dir).collect()}
    assert prof["timestamp"].analysis_type == "temporal"
    assert prof["request_time"].analysis_type == "temporal"
    assert prof["status_code"].analysis_type == "numerical"
    assert prof["server"].analysis_type == "categorical"
    assert prof["remote_host"].value_kind in ("ip_address", "string")
    assert all(0.0 <= r.anomaly_score <= 1.0 for r in prof.values())
    over = {r.column_name: r for r in explore.column_overview(spark, sf_dir).collect()}
    assert set(over) <= set(prof)
    for name, r in over.items():
        p = prof[name]
        assert r.samples == p.samples[:3]
        assert r.null_percent == pytest.approx(p.null_count * 100.0 / p.total_count)
        cls = "high" if p.anomaly_score > 0.6 else "medium" if p.anomaly_score > 0.3 else "low"
        assert r.anomaly_class == cls


def test_approximate_stats_within_bounds(spark, sf_dir):
    exact = {r.column_name: r for r in explore.column_stats(spark, sf_dir).collect()}
    approx = {r.column_name: r for r in explore.column_stats_approx(spark, sf_dir).collect()}
    assert exact.keys() == approx.keys()
    for name, e in exact.items():
        a = approx[name]
        assert (a.total_count, a.null_count) == (e.total_count, e.null_count)
        if e.cardinality <= 100:
            assert a.cardinality == e.cardinality, name
        else:
            assert abs(a.cardinality - e.cardinality) <= 0.1 * e.cardinality, name
