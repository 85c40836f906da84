"""Hourly summaries of requests that answer the six dashboard reports without the requests.

A summary row counts the requests of one hour for one key: an address, a status code, an agent, or
all of them. Distinct values are kept as sketches, which merge, so any run of hours can be added up,
and so can summaries written for later deliveries of the same hour.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketches of 2**14 registers: a standard error of 0.8 %, and exact while they hold few values
LG_K = 14
KEYS = {"address": "remote_host", "status": "status_code", "agent": "user_agent", "all": None}
# What is counted distinctly per kind of key
_COUNTED = {"address": "path", "agent": "remote_host", "all": "remote_host"}


def summarise(df: DataFrame) -> DataFrame:
    """Summaries of the requests `df`: per UTC hour and key its counts, first and last request, and a
    sketch of its paths (addresses) or addresses (agents and all)."""
    parts = []
    for kind, column in KEYS.items():
        key = F.col(column).cast("string") if column else F.lit("all")
        rows = df.where("user_agent <> ''") if kind == "agent" else df
        # the sketch skips empty strings, which are values here
        value = F.concat(F.lit("v"), _COUNTED[kind]) if kind in _COUNTED else F.lit(None).cast("string")
        parts.append(
            rows.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"), F.lit(kind).alias("kind"), key.alias("key")).agg(
                F.count("*").alias("request_count"),
                F.count_if(F.col("status_code") >= 400).alias("error_count"),
                F.count_if(F.col("status_code") == 404).alias("not_found_count"),
                F.min("timestamp").alias("earliest_request"),
                F.max("timestamp").alias("latest_request"),
                F.hll_sketch_agg(value, LG_K).alias("sketch"),
            )
        )
    return reduce(DataFrame.union, parts)


def reports_of(summaries: DataFrame, limit: int = 10, min_requests: int = 100, agents: int = 20) -> DataFrame:
    """The six reports over the hours in `summaries`, one row per report and key."""
    counts = ["request_count", "error_count", "not_found_count"]

    def total(kind: str, *keys: str | Column) -> DataFrame:
        return (
            summaries.where(F.col("kind") == kind)
            .groupBy(*keys)
            .agg(
                *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
                F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).alias("distinct_count"),
                F.min("earliest_request").alias("earliest_request"),
                F.max("latest_request").alias("latest_request"),
            )
        )

    def report(name: str, rows: DataFrame, *filled: str) -> DataFrame:
        types = {c: "bigint" for c in [*counts, "distinct_count"]} | {c: "timestamp" for c in ("earliest_request", "latest_request")}
        shown = {"request_count", *filled}
        return rows.select(
            F.lit(name).alias("report"), "key", *[(F.col(c) if c in shown else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
        )

    most = [F.desc("request_count"), F.asc("key")]
    addresses = total("address", "key")
    return reduce(
        DataFrame.union,
        [
            report("top_ips", addresses.orderBy(*most).limit(limit)),
            report("status_codes", total("status", "key")),
            report("hourly_requests", total("all", F.hour("hour_start").cast("string").alias("key"))),
            report("suspicious_requests", addresses.where(F.col("request_count") >= min_requests), *counts, "distinct_count"),
            report("user_agents", total("agent", "key").orderBy(*most).limit(agents), "distinct_count"),
            report(
                "dataset_summary",
                total("all").withColumn("key", F.lit("all")),
                "distinct_count",
                "earliest_request",
                "latest_request",
            ),
        ],
    )
