"""Floods that come from a whole network: hierarchical heavy hitters over address prefixes.

A flood spread over many addresses shows in none of them. Requests are therefore also counted per
network, from small to large ones. What a heavy address or a heavy smaller network already explains
is not counted again for the network around it, so each report names the narrowest source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.columns import utc_date

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"\A(?:{_OCTET}\.){{3}}{_OCTET}\z"
# Networks are judged in this order
PREFIX_BITS = (24, 16, 8)


def network_of(address: Column, bits: int) -> Column:
    """The network of an IPv4 address or of a smaller network, e.g. '198.51.0.0/16'."""
    octets = bits // 8
    return F.concat(F.substring_index(address, ".", octets), F.lit(".0" * (4 - octets) + f"/{bits}"))


def heavy_networks(df: DataFrame, percent: int = 5) -> DataFrame:
    """Per UTC date, the networks whose own rows are more than `percent` of the day's rows.

    A network's own rows are those of its IPv4 addresses that are neither heavy themselves nor in a
    heavy smaller network. Counting goes over addresses, then networks, so a flood costs its
    addresses, not its requests. At most 100 / `percent` sources a day can be heavy; distinct
    addresses and paths are counted for their rows alone. What is known of a day is one small row,
    sent to all tasks: joined by a shuffle, all requests of a day would meet in one task.
    """
    days = df.withColumn("date", utc_date(F.col("timestamp")))
    totals = days.groupBy("date").agg(F.count("*").alias("day_rows"))
    members = days.where(F.col("remote_host").rlike(IPV4))
    heavy = F.col("own") * 100 > F.col("day_rows") * percent

    def judged(sources: DataFrame) -> DataFrame:
        return sources.join(F.broadcast(totals), "date").withColumn("heavy", heavy)

    level = judged(
        members.groupBy("date", F.col("remote_host").alias("source")).agg(F.count("*").alias("own"), F.count("*").alias("total_count"))
    )
    found = [level.where("heavy")]
    for bits in PREFIX_BITS:
        left = F.when(F.col("heavy"), 0).otherwise(F.col("own"))
        networks = level.groupBy("date", network_of(F.col("source"), bits).alias("source"))
        level = judged(networks.agg(F.sum(left).alias("own"), F.sum("total_count").alias("total_count")))
        found.append(level.where("heavy"))
    heavies = reduce(DataFrame.union, found).select("date", "source", "total_count", "day_rows")

    # each row belongs to its narrowest heavy source; those of heavy addresses drop out again
    by_day = heavies.groupBy("date").agg(F.collect_set("source").alias("sources"))
    candidates = F.array("remote_host", *[network_of(F.col("remote_host"), bits) for bits in PREFIX_BITS])
    narrowest = F.get(F.filter(candidates, lambda c: F.array_contains("sources", c)), F.lit(0))
    own = members.join(F.broadcast(by_day), "date").withColumn("network", narrowest).where(F.col("network").contains("/"))
    counted = own.groupBy("date", "network").agg(
        F.count("*").alias("request_count"),
        F.count_if(F.col("status_code") >= 400).alias("error_count"),
        F.count_distinct("remote_host").alias("unique_ips"),
        F.count_distinct("path").alias("unique_paths"),
    )
    return counted.join(heavies.withColumnRenamed("source", "network"), ["date", "network"]).select(
        "date",
        "network",
        "request_count",
        (F.col("request_count") * 100.0 / F.col("day_rows")).alias("percentage"),
        "error_count",
        "unique_ips",
        "unique_paths",
        "total_count",
    )
