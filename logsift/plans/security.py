"""Security queries over the request feed: anomaly alerts and abuse detection.

Each function takes the session and the folder holding the tables; `start`/`end` bound
the time window (inclusive). The `*_SQL` constants restate the detectors in plain SQL over
the tables registered as views, for the tests.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.timewindow import Bound, time_window
from logsift.operators import abuse, anomalies
from logsift.session import job_dir
from logsift.sources.tables import read_requests


def requests_in(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Requests in the window."""
    return time_window(read_requests(spark, data_dir), start, end, strict=False)


def anomaly_ip(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Alerts on addresses with outsized volume, high error rates or narrow path use."""
    return anomalies.ip_alerts(requests_in(spark, data_dir, start, end))


def anomaly_status(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Alerts on status codes whose share of requests breaks a threshold."""
    return anomalies.status_alerts(requests_in(spark, data_dir, start, end))


def anomaly_user_agent(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Alerts on user agents that look automated, malicious, too simple or non-browser."""
    return anomalies.user_agent_alerts(requests_in(spark, data_dir, start, end))


def anomaly_path(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Alerts on paths drawing scanning, attacks on sensitive endpoints or few-address floods."""
    return anomalies.path_alerts(requests_in(spark, data_dir, start, end))


def anomaly_hour(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Alerts on hours of the day far above the mean hour."""
    return anomalies.hour_alerts(requests_in(spark, data_dir, start, end))


def anomaly_response_size(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Alerts on exact response sizes that are huge and repeated, or tiny and dominant."""
    return anomalies.response_size_alerts(requests_in(spark, data_dir, start, end))


def alerts_ranked(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """All anomaly alerts in one list, ranked by severity, frequency, detector and value."""
    return anomalies.alerts_ranked(requests_in(spark, data_dir, start, end))


def security_summary(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """One-row summary of the ranked alerts: counts by severity and type, leading advice."""
    return anomalies.security_summary(alerts_ranked(spark, data_dir, start, end))


def alerts_by_severity(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Number of ranked alerts per severity level, all four levels listed."""
    return anomalies.alerts_by_severity(alerts_ranked(spark, data_dir, start, end))


def daily_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked alerts computed separately for every UTC day."""
    return anomalies.daily_alerts(read_requests(spark, data_dir))


def brute_force(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Password guessing: addresses with many failing requests in one hour of day."""
    return abuse.brute_force(requests_in(spark, data_dir, start, end))


def ddos(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Flooding: addresses sending very many requests to very few paths."""
    return abuse.ddos(requests_in(spark, data_dir, start, end))


def scanning(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Scanning: addresses whose not-found requests spread over many paths."""
    return abuse.scanning(requests_in(spark, data_dir, start, end))


def bots(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Bot user agents: self-declared automation, or one address sending many requests."""
    return abuse.bots(requests_in(spark, data_dir, start, end))


def bot_affected_ips(
    spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None, max_ips: int = 10
) -> DataFrame:
    """Bot user agents with the first addresses that sent each of them."""
    return abuse.bots_with_addresses(requests_in(spark, data_dir, start, end), max_ips=max_ips)


def pattern_counts(spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Number of detected abuse patterns per type, all four types listed."""
    return abuse.pattern_counts(requests_in(spark, data_dir, start, end))


def top_threats(
    spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None, limit: int = 10
) -> DataFrame:
    """All abuse patterns ranked by severity and confidence; the first `limit`."""
    return abuse.top_threats(requests_in(spark, data_dir, start, end), limit)


def windowed_top_threats(
    spark: SparkSession,
    data_dir: str,
    start: Bound = "2026-03-09T00:00",
    end: Bound = "2026-03-09T23:59",
    limit: int = 10,
) -> DataFrame:
    """Top threats of one dashboard window; every detector sees only rows in it."""
    return abuse.top_threats(requests_in(spark, data_dir, start, end), limit)


def daily_abuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four abuse detectors run separately for every UTC day."""
    return abuse.daily_abuse(read_requests(spark, data_dir))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def flagged_addresses(
    spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None, out_dir: str | None = None
) -> DataFrame:
    """Case file per abusive address; all its requests in the window are written to
    `out_dir`/evidence."""
    target = out_dir or job_dir(spark, "flagged_addresses", uuid.uuid4().hex)
    requests = requests_in(spark, data_dir, start, end)
    caught = _written(abuse.flagged(requests), os.path.join(target, "flagged"))
    theirs = requests.join(caught.select(F.col("ip").alias("remote_host")), "remote_host", "left_semi")
    evidence = _written(theirs.select(*requests.columns), os.path.join(target, "evidence"))
    return abuse.case_files(caught, evidence)


def security_report_set(
    spark: SparkSession, data_dir: str, start: Bound = None, end: Bound = None, out_dir: str | None = None
) -> DataFrame:
    """Security batch job: alerts, abuse patterns and their summaries of one window, each written
    as a table under `out_dir`; returns the rows per report. Summaries are computed from the
    written alerts and patterns, so each detector runs once."""
    target = out_dir or job_dir(spark, "security_report_set", uuid.uuid4().hex)
    requests = requests_in(spark, data_dir, start, end)
    reports: dict[str, DataFrame] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        reports[name] = _written(df, os.path.join(target, name))
        return reports[name]

    alerts = write("alerts_ranked", anomalies.alerts_ranked(requests))
    write("top_alerts", alerts.where("position <= 10"))
    write("security_summary", anomalies.security_summary(alerts))
    write("alerts_by_severity", anomalies.alerts_by_severity(alerts))
    names = ("brute_force", "ddos", "scanning", "bots")
    found = [write(name, df) for name, df in zip(names, abuse.detect(requests), strict=True)]
    write("pattern_counts", abuse.count_patterns(found))
    write("top_threats", abuse.rank_threats(found))
    counts = [df.groupBy().count().select(F.lit(name).alias("report"), F.col("count").alias("row_count")) for name, df in reports.items()]
    return reduce(DataFrame.unionByName, counts)


_PCT = "CAST(n AS DOUBLE) * 100.0 / total"

ANOMALY_IP_SQL = f"""
WITH t AS (SELECT count(*) AS total FROM requests),
g AS (SELECT remote_host, count(*) AS n, count(*) FILTER (WHERE status_code >= 400) AS errors,
             count(DISTINCT path) AS paths
      FROM requests WHERE remote_host <> '' GROUP BY remote_host),
k AS (SELECT g.*, {_PCT} AS pct FROM g, t WHERE n > 1000 OR {_PCT} > 5 ORDER BY n DESC, remote_host LIMIT 20)
SELECT 'spike' AS alert_type,
  CASE WHEN errors / n > 0.5 THEN 'high' WHEN n > 10000 THEN 'critical' WHEN n > 5000 THEN 'high'
       WHEN pct > 10 THEN 'medium' ELSE 'low' END AS severity,
  'remote_host' AS "column",
  'IP ' || remote_host || ' generated ' || format('{{:,}}', n) || ' requests (' || format('{{:.1f}}', pct) || '% of total)' AS description,
  remote_host AS value, n AS frequency, pct AS percentage, NULL::DOUBLE AS baseline, NULL::DOUBLE AS deviation,
  list_filter([
    CASE WHEN n > 10000 THEN 'Investigate potential DDoS attack' WHEN n > 5000 THEN 'Monitor for sustained high activity'
         WHEN pct > 10 THEN 'Review traffic patterns from this IP' END,
    CASE WHEN errors / n > 0.5 THEN 'High error rate suggests scanning/brute force' END,
    CASE WHEN paths / n < 0.1 AND n > 1000 THEN 'Low path diversity indicates focused attack' END], lambda x: x IS NOT NULL)
    AS recommendations
FROM k
"""

ANOMALY_STATUS_SQL = f"""
WITH t AS (SELECT count(*) AS total FROM requests),
g AS (SELECT status_code, count(*) AS n FROM requests WHERE status_code IS NOT NULL GROUP BY status_code),
r AS (SELECT g.*, {_PCT} AS pct,
        CASE WHEN status_code >= 500 AND {_PCT} > 5 THEN 1 WHEN status_code = 404 AND {_PCT} > 20 THEN 2
             WHEN status_code IN (401, 403) AND {_PCT} > 10 THEN 3 WHEN status_code IN (429, 503) AND {_PCT} > 1 THEN 4
        END AS rule FROM g, t)
SELECT 'threshold_breach' AS alert_type,
  ['critical', 'high', 'medium', 'medium'][rule] AS severity, 'status_code' AS "column",
  'Status code ' || status_code || ' appears in ' || format('{{:.1f}}', pct) || '% of requests' AS description,
  CAST(status_code AS VARCHAR) AS value, n AS frequency, pct AS percentage,
  NULL::DOUBLE AS baseline, NULL::DOUBLE AS deviation,
  [['High server error rate - investigate backend issues', 'High 404 rate suggests scanning activity',
    'High authentication failure rate', 'Rate limiting or service unavailability detected'][rule]] AS recommendations
FROM r WHERE rule IS NOT NULL
"""

ANOMALY_USER_AGENT_SQL = f"""
WITH t AS (SELECT count(*) AS total FROM requests WHERE user_agent IS NOT NULL),
g AS (SELECT user_agent, count(*) AS n, count(DISTINCT remote_host) AS unique_ips
      FROM requests WHERE user_agent <> '' GROUP BY user_agent),
k AS (SELECT g.*, {_PCT} AS pct, lower(user_agent) AS lo FROM g, t WHERE n > 100
      ORDER BY n DESC, user_agent LIMIT 50),
r AS (SELECT k.*,
        unique_ips = 1 AND n > 1000 AS r1,
        regexp_matches(lo, 'bot|crawler|spider|scraper|python|curl|wget|scan|test|exploit|attack') AND n > 500 AS r2,
        length(user_agent) < 10 OR length(user_agent) - length(replace(user_agent, ' ', '')) < 2 AS r3,
        pct > 10 AND NOT regexp_matches(lo, 'mozilla|chrome|safari|firefox') AS r4
      FROM k)
SELECT 'pattern_break' AS alert_type,
  CASE WHEN r4 THEN 'high' ELSE 'medium' END AS severity, 'user_agent' AS "column",
  'Suspicious user agent with ' || format('{{:,}}', n) || ' requests (' || format('{{:.1f}}', pct) || '%)' AS description,
  CASE WHEN length(user_agent) > 100 THEN substr(user_agent, 1, 100) || '...' ELSE user_agent END AS value,
  n AS frequency, pct AS percentage, NULL::DOUBLE AS baseline, NULL::DOUBLE AS deviation,
  list_filter([CASE WHEN r1 THEN 'Single IP with high frequency suggests automation' END,
               CASE WHEN r2 THEN 'Potential malicious bot activity detected' END,
               CASE WHEN r3 THEN 'Unusually short or simple user agent string' END,
               CASE WHEN r4 THEN 'High frequency non-browser user agent' END], lambda x: x IS NOT NULL) AS recommendations
FROM r WHERE r1 OR r2 OR r3 OR r4
"""

ANOMALY_PATH_SQL = f"""
WITH t AS (SELECT count(*) AS total FROM requests WHERE path IS NOT NULL),
g AS (SELECT path, count(*) AS n, count(DISTINCT remote_host) AS unique_ips,
             count(*) FILTER (WHERE status_code = 404) AS nf
      FROM requests WHERE path <> '' GROUP BY path),
k AS (SELECT g.*, {_PCT} AS pct FROM g, t WHERE n > 50 ORDER BY n DESC, path LIMIT 100),
h AS (SELECT k.*, regexp_matches(lower(path), 'admin|login|wp-|phpmyadmin|sql|config|backup|test|dev|debug|\\.env|api/|shell') AS hit
      FROM k),
r AS (SELECT h.*, nf / n > 0.8 AND n > 100 AS r1, hit AND n > 200 AS r2, unique_ips < 3 AND n > 500 AS r3,
             pct > 5 AND (hit OR nf / n > 0.5) AS r4 FROM h)
SELECT 'pattern_break' AS alert_type,
  CASE WHEN r4 THEN 'high' WHEN r3 THEN 'medium' WHEN r2 THEN 'high' ELSE 'medium' END AS severity, 'path' AS "column",
  'Suspicious path ''' || path || ''' accessed ' || format('{{:,}}', n) || ' times (' || format('{{:.1f}}', pct) || '%)' AS description,
  path AS value, n AS frequency, pct AS percentage, NULL::DOUBLE AS baseline, NULL::DOUBLE AS deviation,
  list_filter([CASE WHEN r1 THEN 'High 404 rate suggests scanning for vulnerabilities' END,
               CASE WHEN r2 THEN 'Potential attack on sensitive endpoint' END,
               CASE WHEN r3 THEN 'Few IPs accessing path frequently - potential attack' END,
               CASE WHEN r4 THEN 'High percentage of suspicious path requests' END], lambda x: x IS NOT NULL) AS recommendations
FROM r WHERE r1 OR r2 OR r3 OR r4
"""

ANOMALY_HOUR_SQL = """
WITH g AS (SELECT CAST(hour("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS n FROM requests GROUP BY 1),
b AS (SELECT g.*, avg(n) OVER () AS baseline, CAST(n AS DOUBLE) * 100.0 / sum(n) OVER () AS pct FROM g),
d AS (SELECT b.*, CASE WHEN baseline = 0 THEN 0.0 ELSE (n - baseline) / baseline END AS deviation FROM b)
SELECT 'spike' AS alert_type, CASE WHEN deviation > 5 THEN 'high' ELSE 'medium' END AS severity,
  'timestamp' AS "column",
  'Traffic spike at hour ' || hour || ':00 - ' || format('{:,}', n) || ' requests (' || format('{:.0f}', deviation * 100) || '% above average)' AS description,
  hour || ':00' AS value, n AS frequency, pct AS percentage, baseline, deviation,
  ['Investigate traffic spike during this hour', 'Check for coordinated attacks or unusual events'] AS recommendations
FROM d WHERE deviation > 2
"""

ANOMALY_RESPONSE_SIZE_SQL = f"""
WITH t AS (SELECT count(*) AS total FROM requests WHERE response_size IS NOT NULL),
g AS (SELECT response_size, count(*) AS n FROM requests WHERE response_size > 0 GROUP BY response_size),
k AS (SELECT g.*, {_PCT} AS pct FROM g, t WHERE n > 100 ORDER BY response_size DESC LIMIT 20),
r AS (SELECT k.*, CASE WHEN response_size > 10000000 AND n > 10 THEN 1 WHEN response_size < 100 AND pct > 20 THEN 2 END AS rule
      FROM k)
SELECT 'outlier' AS alert_type, ['high', 'medium'][rule] AS severity, 'response_size' AS "column",
  'Unusual response size ' || format('{{:,}}', response_size) || ' bytes in ' || format('{{:,}}', n) || ' requests (' || format('{{:.1f}}', pct) || '%)' AS description,
  CAST(response_size AS VARCHAR) AS value, n AS frequency, pct AS percentage,
  NULL::DOUBLE AS baseline, NULL::DOUBLE AS deviation,
  [['Large response sizes may indicate data exfiltration', 'Many small responses may indicate errors or blocked requests'][rule]]
    AS recommendations
FROM r WHERE rule IS NOT NULL
"""

BRUTE_FORCE_SQL = """
WITH g AS (
  SELECT remote_host, CAST(hour("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS total,
         count(*) FILTER (WHERE status_code >= 400) AS errors, count(DISTINCT path) AS unique_paths
  FROM requests GROUP BY 1, 2),
k AS (SELECT g.*, errors / total AS error_rate,
             least(1.0, (errors / total - 0.8) * 2 + (total / 50) * 0.3) AS confidence
      FROM g WHERE total >= 50 AND errors / total >= 0.8)
SELECT remote_host, hour, error_rate, unique_paths, 'brute_force' AS pattern_type,
  CASE WHEN confidence > 0.8 THEN 'high' ELSE 'medium' END AS severity,
  'High error rate (' || format('{:.1f}', error_rate * 100) || '%) with ' || total || ' requests' AS description,
  [remote_host] AS affected_ips, total AS request_count, confidence
FROM k
"""

DDOS_SQL = """
WITH g AS (
  SELECT remote_host, count(path) AS total, count(DISTINCT path) AS unique_paths,
         count(*) FILTER (WHERE status_code = 200) AS success, count(DISTINCT user_agent) AS unique_agents
  FROM requests GROUP BY 1)
SELECT remote_host, unique_paths, success / total AS success_rate, unique_paths / total AS path_diversity, unique_agents,
  'ddos' AS pattern_type, CASE WHEN total > 5000 THEN 'critical' ELSE 'high' END AS severity,
  'High volume (' || total || ' requests) targeting few paths' AS description,
  [remote_host] AS affected_ips, total AS request_count,
  least(1.0, (total / 1000) * 0.5 + (1 - unique_paths / total) * 0.5) AS confidence
FROM g WHERE total >= 1000 AND unique_paths <= 5
"""

SCANNING_SQL = """
WITH g AS (
  SELECT remote_host, count(path) AS n, count(DISTINCT path) AS unique_404_paths, count(DISTINCT user_agent) AS unique_agents
  FROM requests WHERE status_code = 404 GROUP BY 1)
SELECT remote_host, unique_404_paths, unique_404_paths / n AS path_diversity_404, unique_agents,
  'scanning' AS pattern_type, 'medium' AS severity,
  'High path diversity in 404s (' || unique_404_paths || ' unique paths)' AS description,
  [remote_host] AS affected_ips, n AS request_count,
  least(1.0, (unique_404_paths / n - 0.8) * 2 + (n / 20) * 0.3) AS confidence
FROM g WHERE n >= 20 AND unique_404_paths / n >= 0.8
"""

BOTS_SQL = """
WITH g AS (
  SELECT user_agent, count(*) AS total, count(DISTINCT remote_host) AS unique_ips, count(DISTINCT path) AS unique_paths,
         regexp_matches(lower(user_agent), 'bot|crawler|spider|scraper|python|curl|wget|automation|headless|phantom|selenium')
           AS is_explicit_bot
  FROM requests WHERE user_agent IS NOT NULL GROUP BY 1),
k AS (SELECT * FROM g WHERE is_explicit_bot OR (total > 100 AND unique_ips = 1) ORDER BY user_agent LIMIT 10)
SELECT user_agent, unique_ips, unique_paths, is_explicit_bot, 'bot_behavior' AS pattern_type,
  CASE WHEN is_explicit_bot THEN 'low' ELSE 'medium' END AS severity,
  'Bot-like user agent with ' || total || ' requests' AS description,
  []::VARCHAR[] AS affected_ips, total AS request_count, CASE WHEN is_explicit_bot THEN 0.9 ELSE 0.6 END AS confidence
FROM k
"""

BOT_AFFECTED_IPS_SQL = f"""
WITH b AS ({BOTS_SQL}),
s AS (SELECT DISTINCT user_agent, remote_host FROM requests WHERE remote_host <> ''
      AND user_agent IN (SELECT user_agent FROM b)),
r AS (SELECT user_agent, remote_host, row_number() OVER (PARTITION BY user_agent ORDER BY remote_host) AS rn FROM s),
l AS (SELECT user_agent, list(remote_host ORDER BY remote_host) AS ips FROM r WHERE rn <= 10 GROUP BY 1)
SELECT b.user_agent, unique_ips, unique_paths, is_explicit_bot, pattern_type, severity, description,
  coalesce(l.ips, []::VARCHAR[]) AS affected_ips, request_count, confidence
FROM b LEFT JOIN l USING (user_agent)
"""

PATTERN_COUNTS_SQL = f"""
SELECT 'brute_force' AS pattern_type, (SELECT count(*) FROM ({BRUTE_FORCE_SQL})) AS pattern_count
UNION ALL SELECT 'ddos', (SELECT count(*) FROM ({DDOS_SQL}))
UNION ALL SELECT 'scanning', (SELECT count(*) FROM ({SCANNING_SQL}))
UNION ALL SELECT 'bot_behavior', (SELECT count(*) FROM ({BOTS_SQL}))
"""

_SEV = "CASE severity WHEN 'critical' THEN 4 WHEN 'high' THEN 3 WHEN 'medium' THEN 2 WHEN 'low' THEN 1 ELSE 0 END"

TOP_THREATS_SQL = f"""
WITH u AS (
  SELECT remote_host AS subject, hour, pattern_type, severity, description, affected_ips, request_count, confidence, 1 AS o
  FROM ({BRUTE_FORCE_SQL})
  UNION ALL SELECT remote_host, NULL, pattern_type, severity, description, affected_ips, request_count, confidence, 2
  FROM ({DDOS_SQL})
  UNION ALL SELECT remote_host, NULL, pattern_type, severity, description, affected_ips, request_count, confidence, 3
  FROM ({SCANNING_SQL})
  UNION ALL SELECT user_agent, NULL, pattern_type, severity, description, affected_ips, request_count, confidence, 4
  FROM ({BOTS_SQL})),
r AS (SELECT u.*, row_number() OVER (ORDER BY {_SEV} DESC, confidence DESC, o, subject, hour NULLS FIRST) AS position FROM u)
SELECT CAST(position AS INTEGER) AS position, subject, CAST(hour AS INTEGER) AS hour, pattern_type, severity, description,
  affected_ips, request_count, confidence
FROM r WHERE position <= 10
"""

_DETECTOR_SQL = [
    ANOMALY_IP_SQL,
    ANOMALY_STATUS_SQL,
    ANOMALY_USER_AGENT_SQL,
    ANOMALY_PATH_SQL,
    ANOMALY_HOUR_SQL,
    ANOMALY_RESPONSE_SIZE_SQL,
]

_ALERT_UNION = " UNION ALL ".join(f"SELECT {i} AS detector_ord, * FROM ({sql})" for i, sql in enumerate(_DETECTOR_SQL, 1))

ALERTS_RANKED_SQL = f"""
WITH u AS ({_ALERT_UNION})
SELECT CAST(row_number() OVER (ORDER BY {_SEV} DESC, frequency DESC, detector_ord, value) AS INTEGER) AS position,
  CAST(detector_ord AS INTEGER) AS detector_ord, alert_type, severity, "column", description, value, frequency,
  percentage, baseline, deviation, recommendations
FROM u
"""

ALERTS_BY_SEVERITY_SQL = f"""
WITH a AS ({ALERTS_RANKED_SQL}), l(severity) AS (VALUES ('critical'), ('high'), ('medium'), ('low'))
SELECT l.severity, count(a.severity) AS alert_count FROM l LEFT JOIN a USING (severity) GROUP BY l.severity
"""


def startup_abuse_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Start job: load every shipped line (rejects quarantined, parsed table written),
    then count the abuse patterns of the four detectors over all parsed rows."""
    from logsift.plans.loading import load_access_logs

    parsed = load_access_logs(spark, data_dir, out_dir=out_dir)
    return abuse.pattern_counts(parsed)
