"""Visits of client addresses and response times per server.

Both reduce the rows to a few per address or server before any window function runs, so one
address or server may hold a large share of all requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def client_sessions(df: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: requests of one address with no pause longer than `gap_minutes`.

    Rows are first folded into time slots as long as the gap. Rows of one slot always belong to
    the same visit, so only slots are put in order: at most 48 per address and day with the
    default gap, however many requests there are. Entry and exit path are those of the earliest
    and latest row (ties: smallest and largest request_id).
    """
    gap = gap_minutes * 60_000_000
    slot, micros = max(gap, 1), F.unix_micros("timestamp")
    rows = df.select(
        F.col("remote_host").alias("ip"),
        (micros - F.pmod(micros, F.lit(slot))).alias("slot"),
        "timestamp",
        "status_code",
        "path",
        "request_id",
    )
    order = F.struct("timestamp", "request_id")
    slots = rows.groupBy("ip", "slot").agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.count("*").alias("requests"),
        F.count_if(F.col("status_code") >= 400).alias("errors"),
        F.min_by("path", order).alias("entry"),
        F.max_by("path", order).alias("exit"),
    )
    slots = with_session_start(slots, gap)
    visits = slots.groupBy("ip", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("requests").alias("request_count"),
        F.sum("errors").alias("error_count"),
        F.min_by("entry", "slot").alias("entry_path"),
        F.max_by("exit", "slot").alias("exit_path"),
    )
    paths = rows.where("path is not null").select("ip", "slot", "path").distinct()
    counted = (
        paths.join(slots.select("ip", "slot", "session_start"), ["ip", "slot"])
        .groupBy("ip", "session_start")
        .agg(F.count_distinct("path").alias("unique_paths"))
    )
    return visits.join(counted, ["ip", "session_start"], "left").select(
        "ip",
        "session_start",
        "session_end",
        "request_count",
        "error_count",
        F.coalesce("unique_paths", F.lit(0)).cast("long").alias("unique_paths"),
        "entry_path",
        "exit_path",
    )


def with_session_start(slots: DataFrame, gap: int) -> DataFrame:
    """Slots (ip, slot, first, last) with the start of their visit; `gap` is in microseconds."""
    in_time = Window.partitionBy("ip").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    begins = F.when(pause <= gap, F.lit(None)).otherwise(F.col("first"))
    return slots.withColumn("begins", begins).withColumn(
        "session_start", F.last("begins", ignorenulls=True).over(in_time)
    )


def request_time_timeline(df: DataFrame) -> DataFrame:
    """Response times per server and UTC hour: mean, median, 95th percentile and maximum.

    Percentiles are exact and always a value that occurs: the smallest with at least that share
    of the timed rows at or below it. They are read off the counts per distinct time, so a busy
    hour costs its distinct times, not its requests.
    """
    time = F.when(~F.isnan("request_time"), F.col("request_time"))
    keys = ["server", "hour_start"]
    counts = df.groupBy("server", F.date_trunc("hour", "timestamp").alias("hour_start"), time.alias("time")).agg(
        F.count("*").alias("n"), F.sum(time).alias("total")
    )
    timed = F.when(F.col("time").isNotNull(), F.col("n")).otherwise(F.lit(0))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumns({"timed": timed}).withColumns(
        {"below": F.sum("timed").over(upto), "all": F.sum("timed").over(group)}
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("below") * 100 >= F.col("all") * percent, F.col("time")))

    return placed.groupBy(*keys).agg(
        F.sum("n").alias("request_count"),
        F.sum("timed").alias("timed_count"),
        F.try_divide(F.sum("total"), F.sum("timed")).alias("mean_time"),
        percentile(50).alias("median_time"),
        percentile(95).alias("p95_time"),
        F.max("time").alias("max_time"),
    )
