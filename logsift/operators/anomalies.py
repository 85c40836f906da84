"""Anomaly detectors and the ranked alert list built from them.

Each detector aggregates the access-log rows, gates the groups, keeps a top-k, then
applies its rules as column expressions. Rules run in order and a later hit overwrites
the severity (it can go down), while recommendations accumulate in rule order; so the
severity is one `when` chain read from the last rule to the first, and the
recommendations are `array_compact(array(when(rule_1, text_1), ...))`.

Every detector takes `by`: extra grouping keys (for example the UTC date) for running the
same detection once per key in a single plan. All detectors output the alert columns of
`logsift.schema.ALERT`, after the `by` keys.

The counts come from `facet_counts`, one aggregate over all detector keys. A detector run
alone computes only its own keys; `alerts_ranked` computes them all once and hands the
same aggregate to all six, so the input is read once for the whole list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.columns import contains_any, fixed, shorten, thousands, utc_date, utc_hour
from logsift.operators.common import ranked, share, top_k
from logsift.schema import ALERT_COLUMNS

# Words that mark a user agent as automated or hostile (lower-case substrings).
AGENT_WORDS = ["bot", "crawler", "spider", "scraper", "python", "curl", "wget", "scan", "test", "exploit", "attack"]
# Browser names; a high-volume agent with none of them is treated as non-browser.
BROWSER_WORDS = ["mozilla", "chrome", "safari", "firefox"]
# Path fragments of sensitive endpoints (lower-case substrings).
PATH_WORDS = ["admin", "login", "wp-", "phpmyadmin", "sql", "config", "backup", "test", "dev", "debug", ".env", "api/", "shell"]

SEVERITY_LEVELS = ["critical", "high", "medium", "low"]

def _n():
    return F.col("n")


def _pct():
    return F.col("percentage")


def _null_double():
    return F.lit(None).cast("double")


def severity_rank(sev: Column) -> Column:
    """critical 4, high 3, medium 2, low 1, anything else 0."""
    return (
        F.when(sev == "critical", 4)
        .when(sev == "high", 3)
        .when(sev == "medium", 2)
        .when(sev == "low", 1)
        .otherwise(0)
    )


def _rules(rules: Sequence[tuple[Column, str | None, str | None]], start: str | None = "low"):
    """Severity and recommendations of an ordered rule list.

    Each rule is (condition, severity or None, recommendation or None); a later hit
    overwrites the severity. Returns (severity column, recommendations column).
    """
    sev = None
    for cond, level, _ in reversed(rules):
        if level is None:
            continue
        sev = F.when(cond, F.lit(level)) if sev is None else sev.when(cond, F.lit(level))
    sev = sev.otherwise(F.lit(start)) if start is not None else sev
    recs = F.array_compact(F.array(*[F.when(cond, F.lit(text)) for cond, _, text in rules if text]))
    return sev, recs


def _alerts(df: DataFrame, by: Sequence[str], **cols: Column) -> DataFrame:
    """Project to the alert columns in their fixed order and types."""
    types = {
        "frequency": "long",
        "percentage": "double",
        "baseline": "double",
        "deviation": "double",
    }
    out = [F.col(k) for k in by]
    for name in ALERT_COLUMNS:
        c = cols[name]
        out.append((c.cast(types[name]) if name in types else c).alias(name))
    return df.select(*out)


# Facets of a request the detectors group by: (id, key kind). String keys go in `skey`,
# numeric ones in `nkey`; `aux` is the value whose distinct count the detector needs.
FACET_IP, FACET_STATUS, FACET_AGENT, FACET_PATH, FACET_HOUR, FACET_SIZE = range(1, 7)


def facet_counts(df: DataFrame, by: Sequence[str] = (), facets: Sequence[int] | None = None) -> DataFrame:
    """Counts of all six detectors from one pass over the rows.

    Each row becomes up to six facet rows (its address, status, agent, path, hour of day
    and size, each only when the detector looks at it); one aggregate keyed by
    (by, facet, key) counts rows, errors, not-found rows and distinct `aux` values, and the
    hour facet also carries the non-null counts of agent, path and size, whose sums are
    the detectors' denominators. So the input is scanned once for the whole alert list,
    and a distinct count per key first aggregates by (key, aux), which spreads a hot key.
    """
    host, ua, path = F.col("remote_host"), F.col("user_agent"), F.col("path")
    size, status = F.col("response_size"), F.col("status_code")
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("long")

    def cell(facet: int, cond: Column, skey: Column, nkey: Column, aux: Column) -> Column:
        return F.when(
            cond,
            F.struct(
                F.lit(facet).alias("facet"),
                skey.alias("skey"),
                nkey.alias("nkey"),
                aux.alias("aux"),
                F.lit(facet == FACET_HOUR).alias("base"),
            ),
        )

    all_cells = {
        FACET_IP: cell(FACET_IP, host.isNotNull() & (host != ""), host, null_l, path),
        FACET_STATUS: cell(FACET_STATUS, status.isNotNull(), null_s, status.cast("long"), null_s),
        FACET_AGENT: cell(FACET_AGENT, ua.isNotNull() & (ua != ""), ua, null_l, host),
        FACET_PATH: cell(FACET_PATH, path.isNotNull() & (path != ""), path, null_l, host),
        FACET_HOUR: cell(FACET_HOUR, F.lit(True), null_s, utc_hour(F.col("timestamp")).cast("long"), null_s),
        FACET_SIZE: cell(FACET_SIZE, size > 0, null_s, size, null_s),
    }
    wanted = sorted(set(facets or all_cells) | {FACET_HOUR})
    cells = F.array(*[all_cells[f] for f in wanted])
    rows = df.select(
        *by,
        status.alias("_status"),
        ua.isNotNull().alias("_has_agent"),
        path.isNotNull().alias("_has_path"),
        size.isNotNull().alias("_has_size"),
        F.inline(cells),
    ).where(F.col("facet").isNotNull())
    base = F.col("base")
    st = F.col("_status")
    return rows.groupBy(*by, "facet", "skey", "nkey").agg(
        F.first("facet").alias("facet_of"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(st >= 400).alias("errors"),
        F.count_if(st == 404).alias("nf"),
        F.count_distinct("aux").alias("uniq"),
        F.count_if(base & F.col("_has_agent")).alias("with_agent"),
        F.count_if(base & F.col("_has_path")).alias("with_path"),
        F.count_if(base & F.col("_has_size")).alias("with_size"),
    )


COUNT_COLUMNS = ["n", "errors", "nf", "uniq", "with_agent", "with_path", "with_size"]


def _facet(counts: DataFrame, facet: int) -> DataFrame:
    """Rows of one facet. The condition reads aggregate outputs only (facet_of, and all
    counts, never negative): a filter on the grouping key would be pushed below the
    aggregate, and unread counts would be pruned from it, either way giving each detector
    its own aggregate instead of one shared shuffle."""
    shared = F.greatest(*[F.col(c) for c in COUNT_COLUMNS]) >= 0
    return counts.where((F.col("facet_of") == facet) & shared)


DENOMINATORS = {"rows": "n", "with_agent": "with_agent", "with_path": "with_path", "with_size": "with_size"}


def _with_total(agg: DataFrame, counts: DataFrame, field: str, by: Sequence[str]) -> DataFrame:
    """Adds `total`: the detector's denominator (all rows, or rows with an agent, a path
    or a size), summed from the hour facet, per `by` key.

    All four denominators come from one aggregate, so every detector shares it: without
    keys it is one scalar subquery (computed once and reused), with keys a table of one
    row per key joined back.
    """
    hours = _facet(counts, FACET_HOUR)
    sums = [F.sum(F.col(src)).alias(name) for name, src in DENOMINATORS.items()]
    if not by:
        totals = hours.agg(F.struct(*sums).alias("t")).scalar()
        return agg.withColumn("total", totals.getField(field))
    totals = hours.groupBy(*by).agg(*sums)
    return agg.join(totals.select(*by, F.col(field).alias("total")), list(by), "left")


def ip_alerts(df: DataFrame, by: Sequence[str] = (), counts: DataFrame | None = None) -> DataFrame:
    """Addresses with outsized volume: n > 1000 or over 5 % of rows, the 20 largest.

    Every kept address alerts. Volume sets the first severity (critical > 10000,
    high > 5000, medium over 10 %); an error rate over one half then sets 'high', also
    down from critical; a narrow path set only adds a recommendation.
    """
    counts = counts if counts is not None else facet_counts(df, by, [FACET_IP])
    host = F.col("remote_host")
    agg = _facet(counts, FACET_IP).select(
        *by, F.col("skey").alias("remote_host"), "n", "errors", F.col("uniq").alias("paths")
    )
    agg = _with_total(agg, counts, "rows", by).withColumn("percentage", share(_n(), F.col("total")))
    gated = agg.where((_n() > 1000) | (_pct() > 5))
    top = top_k(gated, 20, [F.desc("n"), F.asc("remote_host")], by)
    err_rate = F.col("errors") / _n()
    diversity = F.col("paths") / _n()
    volume = (
        F.when(_n() > 10000, F.lit("Investigate potential DDoS attack"))
        .when(_n() > 5000, F.lit("Monitor for sustained high activity"))
        .when(_pct() > 10, F.lit("Review traffic patterns from this IP"))
    )
    first = F.when(_n() > 10000, "critical").when(_n() > 5000, "high").when(_pct() > 10, "medium").otherwise("low")
    severity = F.when(err_rate > 0.5, F.lit("high")).otherwise(first)
    recs = F.array_compact(
        F.array(
            volume,
            F.when(err_rate > 0.5, F.lit("High error rate suggests scanning/brute force")),
            F.when((diversity < 0.1) & (_n() > 1000), F.lit("Low path diversity indicates focused attack")),
        )
    )
    return _alerts(
        top,
        by,
        alert_type=F.lit("spike"),
        severity=severity,
        column=F.lit("remote_host"),
        description=F.format_string(
            "IP %s generated %s requests (%s%% of total)", host, thousands(_n()), fixed(_pct(), 1)
        ),
        value=host,
        frequency=_n(),
        percentage=_pct(),
        baseline=_null_double(),
        deviation=_null_double(),
        recommendations=recs,
    )


def status_alerts(df: DataFrame, by: Sequence[str] = (), counts: DataFrame | None = None) -> DataFrame:
    """Status codes whose share breaks a threshold; the first matching rule decides."""
    code = F.col("status_code")
    counts = counts if counts is not None else facet_counts(df, by, [FACET_STATUS])
    agg = _facet(counts, FACET_STATUS).select(*by, F.col("nkey").cast("int").alias("status_code"), "n")
    agg = _with_total(agg, counts, "rows", by).withColumn("percentage", share(_n(), F.col("total")))
    rules = [
        ((code >= 500) & (_pct() > 5), "critical", "High server error rate - investigate backend issues"),
        ((code == 404) & (_pct() > 20), "high", "High 404 rate suggests scanning activity"),
        (code.isin(401, 403) & (_pct() > 10), "medium", "High authentication failure rate"),
        (code.isin(429, 503) & (_pct() > 1), "medium", "Rate limiting or service unavailability detected"),
    ]
    severity = None
    rec = None
    for cond, level, text in rules:
        severity = F.when(cond, F.lit(level)) if severity is None else severity.when(cond, F.lit(level))
        rec = F.when(cond, F.lit(text)) if rec is None else rec.when(cond, F.lit(text))
    hits = agg.withColumn("severity", severity).where(F.col("severity").isNotNull())
    return _alerts(
        hits,
        by,
        alert_type=F.lit("threshold_breach"),
        severity=F.col("severity"),
        column=F.lit("status_code"),
        description=F.format_string("Status code %s appears in %s%% of requests", code.cast("string"), fixed(_pct(), 1)),
        value=code.cast("string"),
        frequency=_n(),
        percentage=_pct(),
        baseline=_null_double(),
        deviation=_null_double(),
        recommendations=F.array(rec),
    )


def user_agent_alerts(df: DataFrame, by: Sequence[str] = (), counts: DataFrame | None = None) -> DataFrame:
    """Agents over 100 requests (top 50) that look automated, short or non-browser."""
    ua = F.col("user_agent")
    counts = counts if counts is not None else facet_counts(df, by, [FACET_AGENT])
    agg = _facet(counts, FACET_AGENT).select(
        *by, F.col("skey").alias("user_agent"), "n", F.col("uniq").alias("unique_ips")
    )
    agg = _with_total(agg, counts, "with_agent", by)
    agg = agg.withColumn("percentage", share(_n(), F.col("total")))
    top = top_k(agg.where(_n() > 100), 50, [F.desc("n"), F.asc("user_agent")], by)
    lower = F.lower(ua)
    spaces = F.char_length(ua) - F.char_length(F.replace(ua, F.lit(" "), F.lit("")))
    severity, recs = _rules(
        [
            ((F.col("unique_ips") == 1) & (_n() > 1000), "medium", "Single IP with high frequency suggests automation"),
            (contains_any(lower, AGENT_WORDS) & (_n() > 500), "medium", "Potential malicious bot activity detected"),
            ((F.char_length(ua) < 10) | (spaces < 2), "medium", "Unusually short or simple user agent string"),
            ((_pct() > 10) & ~contains_any(lower, BROWSER_WORDS), "high", "High frequency non-browser user agent"),
        ]
    )
    hits = top.withColumn("recommendations", recs).where(F.size("recommendations") > 0)
    return _alerts(
        hits,
        by,
        alert_type=F.lit("pattern_break"),
        severity=severity,
        column=F.lit("user_agent"),
        description=F.format_string("Suspicious user agent with %s requests (%s%%)", thousands(_n()), fixed(_pct(), 1)),
        value=shorten(ua, 100),
        frequency=_n(),
        percentage=_pct(),
        baseline=_null_double(),
        deviation=_null_double(),
        recommendations=F.col("recommendations"),
    )


def path_alerts(df: DataFrame, by: Sequence[str] = (), counts: DataFrame | None = None) -> DataFrame:
    """Paths over 50 requests (top 100) drawing scanning, attacks or few-address floods."""
    path = F.col("path")
    counts = counts if counts is not None else facet_counts(df, by, [FACET_PATH])
    agg = _facet(counts, FACET_PATH).select(
        *by, F.col("skey").alias("path"), "n", F.col("uniq").alias("unique_ips"), "nf"
    )
    agg = _with_total(agg, counts, "with_path", by)
    agg = agg.withColumn("percentage", share(_n(), F.col("total")))
    top = top_k(agg.where(_n() > 50), 100, [F.desc("n"), F.asc("path")], by)
    hit = contains_any(F.lower(path), PATH_WORDS)
    nf_rate = F.col("nf") / _n()
    severity, recs = _rules(
        [
            ((nf_rate > 0.8) & (_n() > 100), "medium", "High 404 rate suggests scanning for vulnerabilities"),
            (hit & (_n() > 200), "high", "Potential attack on sensitive endpoint"),
            ((F.col("unique_ips") < 3) & (_n() > 500), "medium", "Few IPs accessing path frequently - potential attack"),
            ((_pct() > 5) & (hit | (nf_rate > 0.5)), "high", "High percentage of suspicious path requests"),
        ]
    )
    hits = top.withColumn("recommendations", recs).where(F.size("recommendations") > 0)
    return _alerts(
        hits,
        by,
        alert_type=F.lit("pattern_break"),
        severity=severity,
        column=F.lit("path"),
        description=F.format_string("Suspicious path '%s' accessed %s times (%s%%)", path, thousands(_n()), fixed(_pct(), 1)),
        value=path,
        frequency=_n(),
        percentage=_pct(),
        baseline=_null_double(),
        deviation=_null_double(),
        recommendations=F.col("recommendations"),
    )


def hour_alerts(df: DataFrame, by: Sequence[str] = (), counts: DataFrame | None = None) -> DataFrame:
    """Hours of day whose traffic is more than 3x the mean hour (deviation > 2).

    The hourly table has at most 24 rows per key, so the mean and the total are windows
    over the key.
    """
    counts = counts if counts is not None else facet_counts(df, by, [FACET_HOUR])
    hours = _facet(counts, FACET_HOUR).select(*by, F.col("nkey").cast("int").alias("hour"), "n")
    per_key = Window.partitionBy(*by) if by else Window.partitionBy()
    base = F.col("baseline")
    hours = hours.withColumns(
        {
            "baseline": F.avg(_n().cast("double")).over(per_key),
            "percentage": share(_n(), F.sum(_n()).over(per_key)),
        }
    ).withColumn("deviation", F.when(base == 0, F.lit(0.0)).otherwise((_n() - base) / base))
    dev = F.col("deviation")
    hits = hours.where(dev > 2)
    value = F.concat(F.col("hour").cast("string"), F.lit(":00"))
    return _alerts(
        hits,
        by,
        alert_type=F.lit("spike"),
        severity=F.when(dev > 5, F.lit("high")).otherwise(F.lit("medium")),
        column=F.lit("timestamp"),
        description=F.format_string(
            "Traffic spike at hour %s - %s requests (%s%% above average)",
            value,
            thousands(_n()),
            fixed(dev * 100, 0),
        ),
        value=value,
        frequency=_n(),
        percentage=_pct(),
        baseline=base,
        deviation=dev,
        recommendations=F.array(
            F.lit("Investigate traffic spike during this hour"),
            F.lit("Check for coordinated attacks or unusual events"),
        ),
    )


def response_size_alerts(df: DataFrame, by: Sequence[str] = (), counts: DataFrame | None = None) -> DataFrame:
    """Exact sizes over 100 responses; of the 20 largest such sizes, huge repeated ones
    (> 10 MB, possible exfiltration) and tiny dominant ones (< 100 bytes, over 20 %)."""
    size = F.col("response_size")
    counts = counts if counts is not None else facet_counts(df, by, [FACET_SIZE])
    agg = _facet(counts, FACET_SIZE).select(*by, F.col("nkey").alias("response_size"), "n")
    agg = _with_total(agg, counts, "with_size", by)
    agg = agg.withColumn("percentage", share(_n(), F.col("total")))
    top = top_k(agg.where(_n() > 100), 20, [F.desc("response_size")], by)
    big = (size > 10_000_000) & (_n() > 10)
    small = (size < 100) & (_pct() > 20)
    severity = F.when(big, F.lit("high")).when(small, F.lit("medium"))
    rec = (
        F.when(big, F.lit("Large response sizes may indicate data exfiltration"))
        .when(small, F.lit("Many small responses may indicate errors or blocked requests"))
    )
    hits = top.withColumn("severity", severity).where(F.col("severity").isNotNull())
    return _alerts(
        hits,
        by,
        alert_type=F.lit("outlier"),
        severity=F.col("severity"),
        column=F.lit("response_size"),
        description=F.format_string(
            "Unusual response size %s bytes in %s requests (%s%%)", thousands(size), thousands(_n()), fixed(_pct(), 1)
        ),
        value=size.cast("string"),
        frequency=_n(),
        percentage=_pct(),
        baseline=_null_double(),
        deviation=_null_double(),
        recommendations=F.array(rec),
    )


DETECTORS = [ip_alerts, status_alerts, user_agent_alerts, path_alerts, hour_alerts, response_size_alerts]

def _rank_order():
    return [F.desc("_sev_rank"), F.desc("frequency"), F.asc("detector_ord"), F.asc("value")]


def alerts_ranked(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Alerts of all six detectors, numbered by severity, frequency, detector, value.

    Each detector's output is bounded by its own top-k or by the number of status codes
    and hours, so numbering them in one window per key is cheap.
    """
    counts = facet_counts(df, by)
    parts = [
        det(df, by, counts).withColumn("detector_ord", F.lit(i).cast("int"))
        for i, det in enumerate(DETECTORS, start=1)
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    union = union.withColumn("_sev_rank", severity_rank(F.col("severity")))
    out = ranked(union, "position", _rank_order(), by)
    cols = [*by, F.col("position").cast("int").alias("position"), "detector_ord", *ALERT_COLUMNS]
    return out.select(*cols)


def daily_alerts(df: DataFrame) -> DataFrame:
    """alerts_ranked run separately for every UTC date, numbered from 1 per date."""
    return alerts_ranked(df.withColumn("date", utc_date(F.col("timestamp"))), by=["date"])


def security_summary(alerts: DataFrame) -> DataFrame:
    """One row over ranked alerts: counts by severity, a map of counts by alert type and
    the distinct recommendations of the first 20 alerts (sorted, first 10)."""
    sev = F.col("severity")
    types = F.collect_list("alert_type")
    top_recs = F.flatten(F.collect_list(F.when(F.col("position") <= 20, F.col("recommendations"))))
    return alerts.agg(
        F.count(F.lit(1)).alias("total_alerts"),
        F.count_if(sev == "critical").alias("critical_count"),
        F.count_if(sev == "high").alias("high_count"),
        F.count_if(sev == "medium").alias("medium_count"),
        types.alias("_types"),
        top_recs.alias("_recs"),
    ).select(
        "total_alerts",
        "critical_count",
        "high_count",
        "medium_count",
        F.map_from_entries(
            F.transform(
                F.array_sort(F.array_distinct("_types")),
                lambda t: F.struct(
                    t.alias("key"),
                    F.size(F.filter("_types", lambda x: x == t)).cast("long").alias("value"),
                ),
            )
        ).alias("alert_types"),
        F.slice(F.array_sort(F.array_distinct("_recs")), 1, 10).alias("recommendations"),
    )


def alerts_by_severity(alerts: DataFrame) -> DataFrame:
    """Alert count for each of the four severity levels, 0 when none."""
    sev = F.col("severity")
    counts = alerts.agg(*[F.count_if(sev == level).alias(level) for level in SEVERITY_LEVELS])
    entries = F.array(
        *[F.struct(F.lit(level).alias("severity"), F.col(level).alias("alert_count")) for level in SEVERITY_LEVELS]
    )
    return counts.select(F.inline(entries))
