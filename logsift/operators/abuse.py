"""Abuse detectors: password guessing, flooding, scanning and bots.

Each detector is one aggregate, a gate on it and a few score columns. They share the
threat columns of `logsift.schema.THREAT_COLUMNS` after their own detail columns, so
they can be counted and ranked together. Any time window is applied by the caller to the
input rows, so every aggregate, gate and confidence only sees rows in the window. With `by`
(for example a date column) a detector runs once per key and its rows carry the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from logsift.functions.columns import contains_any, fixed, utc_date, utc_hour
from logsift.operators.anomalies import severity_rank
from logsift.operators.common import ranked, top_k
from logsift.operators.reports import per_ip_profile

# Words that mark a user agent as a self-declared bot or automation tool (lower-case substrings).
BOT_WORDS = [
    "bot", "crawler", "spider", "scraper", "python", "curl", "wget",
    "automation", "headless", "phantom", "selenium",
]

PATTERN_TYPES = ["brute_force", "ddos", "scanning", "bot_behavior"]

def _rows():
    return F.count(F.lit(1))


def _no_ips():
    return F.array().cast(ArrayType(StringType()))


def _threat(pattern_type: str, severity: Column, description: Column, affected: Column, count: Column, confidence: Column):
    return [
        F.lit(pattern_type).alias("pattern_type"),
        severity.alias("severity"),
        description.alias("description"),
        affected.alias("affected_ips"),
        count.cast("long").alias("request_count"),
        confidence.cast("double").alias("confidence"),
    ]


def brute_force(df: DataFrame, min_attempts: int = 50, error_threshold: float = 0.8, by: Sequence[str] = ()) -> DataFrame:
    """Addresses with at least `min_attempts` requests in one hour of day (all days
    together) of which at least `error_threshold` failed (status >= 400)."""
    host = F.col("remote_host")
    agg = (
        df.where(host.isNotNull())
        .groupBy(*by, "remote_host", utc_hour(F.col("timestamp")).alias("hour"))
        .agg(
            _rows().alias("total"),
            F.count_if(F.col("status_code") >= 400).alias("errors"),
            F.count_distinct("path").alias("unique_paths"),
        )
        .withColumn("error_rate", F.col("errors") / F.col("total"))
    )
    total, rate = F.col("total"), F.col("error_rate")
    kept = agg.where((total >= min_attempts) & (rate >= error_threshold))
    confidence = F.least(F.lit(1.0), (rate - error_threshold) * 2 + (total / min_attempts) * 0.3)
    kept = kept.withColumn("confidence", confidence)
    conf = F.col("confidence")
    return kept.select(
        *by,
        "remote_host",
        F.col("hour").cast("int"),
        "error_rate",
        "unique_paths",
        *_threat(
            "brute_force",
            F.when(conf > 0.8, F.lit("high")).otherwise(F.lit("medium")),
            F.format_string("High error rate (%s%%) with %s requests", fixed(rate * 100.0, 1), total.cast("string")),
            F.array(host),
            total,
            conf,
        ),
    )


def ddos(df: DataFrame, request_threshold: int = 1000, unique_path_threshold: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """Addresses sending at least `request_threshold` requests to at most
    `unique_path_threshold` distinct paths."""
    host = F.col("remote_host")
    agg = (
        df.where(host.isNotNull())
        .groupBy(*by, "remote_host")
        .agg(
            F.count("path").alias("total"),
            F.count_distinct("path").alias("unique_paths"),
            F.count_if(F.col("status_code") == 200).alias("success"),
            F.count_distinct("user_agent").alias("unique_agents"),
        )
    )
    total = F.col("total")
    kept = agg.where((total >= request_threshold) & (F.col("unique_paths") <= unique_path_threshold))
    kept = kept.withColumns(
        {
            "path_diversity": F.col("unique_paths") / total,
            "success_rate": F.col("success") / total,
        }
    )
    confidence = F.least(
        F.lit(1.0), (total / request_threshold) * 0.5 + (1 - F.col("path_diversity")) * 0.5
    )
    return kept.select(
        *by,
        "remote_host",
        "unique_paths",
        "success_rate",
        "path_diversity",
        "unique_agents",
        *_threat(
            "ddos",
            F.when(total > 5 * request_threshold, F.lit("critical")).otherwise(F.lit("high")),
            F.format_string("High volume (%s requests) targeting few paths", total.cast("string")),
            F.array(host),
            total,
            confidence,
        ),
    )


def scanning(df: DataFrame, min_404_requests: int = 20, path_diversity_threshold: float = 0.8, by: Sequence[str] = ()) -> DataFrame:
    """Addresses whose not-found (404) requests, at least `min_404_requests`, spread over
    many distinct paths (distinct / requests >= `path_diversity_threshold`)."""
    host = F.col("remote_host")
    agg = (
        df.where(host.isNotNull() & (F.col("status_code") == 404))
        .groupBy(*by, "remote_host")
        .agg(
            F.count("path").alias("n"),
            F.count_distinct("path").alias("unique_404_paths"),
            F.count_distinct("user_agent").alias("unique_agents"),
        )
        .withColumn("path_diversity_404", F.try_divide(F.col("unique_404_paths"), F.col("n").cast("double")))
    )
    n, div = F.col("n"), F.col("path_diversity_404")
    kept = agg.where((n >= min_404_requests) & (div >= path_diversity_threshold))
    confidence = F.least(F.lit(1.0), (div - path_diversity_threshold) * 2 + (n / min_404_requests) * 0.3)
    return kept.select(
        *by,
        "remote_host",
        "unique_404_paths",
        "path_diversity_404",
        "unique_agents",
        *_threat(
            "scanning",
            F.lit("medium"),
            F.format_string("High path diversity in 404s (%s unique paths)", F.col("unique_404_paths").cast("string")),
            F.array(host),
            n,
            confidence,
        ),
    )


def _bot_candidates(df: DataFrame, limit: int, by: Sequence[str] = ()) -> DataFrame:
    ua = F.col("user_agent")
    agg = (
        df.where(ua.isNotNull())
        .groupBy(*by, "user_agent")
        .agg(
            _rows().alias("total"),
            F.count_distinct("remote_host").alias("unique_ips"),
            F.count_distinct("path").alias("unique_paths"),
        )
        .withColumn("is_explicit_bot", contains_any(F.lower(ua), BOT_WORDS))
    )
    kept = agg.where(
        F.col("is_explicit_bot") | ((F.col("total") > 100) & (F.col("unique_ips") == 1))
    )
    # the first agents by name, not by volume
    return top_k(kept, limit, [F.asc("user_agent")], by)


def _bot_rows(kept: DataFrame, affected: Column, by: Sequence[str] = ()) -> DataFrame:
    bot = F.col("is_explicit_bot")
    total = F.col("total")
    return kept.select(
        *by,
        "user_agent",
        "unique_ips",
        "unique_paths",
        "is_explicit_bot",
        *_threat(
            "bot_behavior",
            F.when(bot, F.lit("low")).otherwise(F.lit("medium")),
            F.format_string("Bot-like user agent with %s requests", total.cast("string")),
            affected,
            total,
            F.when(bot, F.lit(0.9)).otherwise(F.lit(0.6)),
        ),
    )


def bots(df: DataFrame, limit: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Agents that name themselves as automation, or that one address sends over 100
    times; the first `limit` such agents in code-point order."""
    return _bot_rows(_bot_candidates(df, limit, by), _no_ips(), by)


def bots_with_addresses(df: DataFrame, limit: int = 10, max_ips: int = 10) -> DataFrame:
    """`bots` with affected_ips filled: the first `max_ips` distinct non-empty addresses
    (code-point order) that sent each kept agent.

    The kept agents are at most `limit` rows, so they are broadcast to pick their rows;
    each agent then ships at most `max_ips` addresses per map task to the final ranking,
    however many addresses sent it.
    """
    kept = _bot_candidates(df, limit)
    host = F.col("remote_host")
    senders = (
        df.where(host.isNotNull() & (host != ""))
        .join(F.broadcast(kept.select("user_agent")), "user_agent", "left_semi")
        .select("user_agent", "remote_host")
        .distinct()
    )
    first = top_k(senders, max_ips, [F.asc("remote_host")], by=["user_agent"])
    lists = first.groupBy("user_agent").agg(
        F.array_sort(F.collect_list("remote_host")).alias("_ips")
    )
    joined = kept.join(lists, "user_agent", "left")
    return _bot_rows(joined, F.coalesce(F.col("_ips"), _no_ips()))


def detect(df: DataFrame, by: Sequence[str] = ()) -> list[DataFrame]:
    """The rows of the four detectors with default parameters, in the order of PATTERN_TYPES."""
    return [detector(df, by=by) for detector in (brute_force, ddos, scanning, bots)]


def pattern_counts(df: DataFrame) -> DataFrame:
    """Rows found by each of the four detectors with default parameters, 0 included."""
    return count_patterns(detect(df))


def count_patterns(found: list[DataFrame]) -> DataFrame:
    """Rows per pattern type of what `detect` found."""
    parts = [
        d.agg(_rows().alias("pattern_count")).select(F.lit(t).alias("pattern_type"), "pattern_count")
        for t, d in zip(PATTERN_TYPES, found, strict=True)
    ]
    return reduce(DataFrame.unionByName, parts)


THREAT = ["severity", "description", "affected_ips", "request_count", "confidence"]


def all_threats(found: list[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """What `detect` found in one table: the address or agent as `subject`, `hour` for password
    guessing only, and the detector's place as `_ord`."""
    parts = [
        d.select(
            *by,
            F.col("user_agent" if t == "bot_behavior" else "remote_host").alias("subject"),
            (F.col("hour") if t == "brute_force" else F.lit(None)).cast("int").alias("hour"),
            "pattern_type",
            *THREAT,
            F.lit(place).alias("_ord"),
        )
        for place, (t, d) in enumerate(zip(PATTERN_TYPES, found, strict=False))
    ]
    return reduce(DataFrame.unionByName, parts)


def top_threats(df: DataFrame, limit: int = 10) -> DataFrame:
    """All detected patterns ranked by severity then confidence; equal keys keep the
    detector order (brute force, DDoS, scanning, bots), then subject and hour."""
    return rank_threats(detect(df), limit)


def rank_threats(found: list[DataFrame], limit: int = 10) -> DataFrame:
    """The first `limit` of what `detect` found, ranked as `top_threats` says."""
    union = all_threats(found).withColumn("_sev", severity_rank(F.col("severity")))
    order = [F.desc("_sev"), F.desc("confidence"), F.asc("_ord"), F.asc("subject"), F.asc_nulls_first("hour")]
    best = union.orderBy(*order).limit(limit)
    return ranked(best, "position", order).select(
        F.col("position").cast("int"), "subject", "hour", "pattern_type", *THREAT
    )


def daily_abuse(df: DataFrame) -> DataFrame:
    """The four detectors run separately for each UTC date: one row per pattern and day."""
    days = df.withColumn("date", utc_date(F.col("timestamp")))
    found = all_threats(detect(days, by=["date"]), by=["date"])
    return found.select("date", "pattern_type", "subject", "hour", *THREAT)


def flagged(df: DataFrame) -> DataFrame:
    """Addresses caught for password guessing, flooding or scanning, with the pattern types, the
    highest severity and the largest confidence. '' and '-' name no client and are left out."""
    threats = all_threats(detect(df)[:3]).where(~F.col("subject").isin("", "-"))
    return threats.groupBy(F.col("subject").alias("ip")).agg(
        F.array_sort(F.collect_set("pattern_type")).alias("pattern_types"),
        F.max_by("severity", severity_rank(F.col("severity"))).alias("severity"),
        F.max("confidence").alias("confidence"),
    )


def case_files(caught: DataFrame, evidence: DataFrame) -> DataFrame:
    """One row per address of `caught` (see `flagged`) with counts, times and the most requested
    path over `evidence`, the requests of these addresses."""
    profile = per_ip_profile(evidence).select(
        "ip", "request_count", "error_count", "unique_paths", "first_seen", "last_seen"
    )
    hits = evidence.where("path is not null").groupBy(F.col("remote_host").alias("ip"), "path").agg(_rows().alias("n"))
    top = top_k(hits, 1, [F.desc("n"), F.asc("path")], by=["ip"]).select("ip", F.col("path").alias("top_path"))
    return caught.join(profile, "ip").join(top, "ip", "left")
