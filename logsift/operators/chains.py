"""Attack chains: an address scans for pages, guesses passwords, and gets in.

The steps are matched in time per client. One address may send a large share of all rows, so its
rows are never put in order as a whole: failures are counted before successes within slots as
long as the time allowed, and earlier scans are counted per day first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def break_ins(df: DataFrame, min_failures: int = 50, minutes: int = 60) -> DataFrame:
    """Per address and path, the successes that follow at least `min_failures` failed logins
    (401, 403) of the address within `minutes`, one of them on the same path.

    A failure counts from its own time until `minutes` later. Both changes are added up in order of
    time, so the cost follows the number of rows, however many failures one address sends at once.
    A failure may count in its own slot and the next one; rows of the same path and time are counted
    together before that.
    """
    span = minutes * 60_000_000
    status = F.col("status_code")
    failed, passed = status.isin(401, 403), status.between(200, 399)
    at = F.unix_micros("timestamp")
    moments = (
        df.where("path is not null and remote_host not in ('', '-')")
        .where(failed | passed)
        .groupBy(F.col("remote_host").alias("ip"), "path", at.alias("at"))
        .agg(F.count_if(failed).alias("failures"), F.count_if(passed).alias("successes"))
    )
    guessers = moments.groupBy("ip").agg(F.sum("failures").alias("f")).where(F.col("f") >= min_failures).select("ip")
    moments = moments.join(guessers, "ip", "left_semi")

    def change(slot: Column, at: Column, failures: Column, successes: Column) -> Column:
        return F.struct(slot.alias("slot"), at.alias("at"), failures.alias("change"), successes.alias("successes"))

    own, at, failures, none = F.floor(F.col("at") / span), F.col("at"), F.col("failures"), F.lit(0).cast("long")
    here = change(own, at, failures, F.col("successes"))
    later = [change(own + 1, at, failures, none), change(own + 1, at + span, -failures, none)]
    changes = F.when(failures > 0, F.array(here, *later)).otherwise(F.array(here))
    # dealt by slot as well, or the join above would leave each address in one task
    slotted = moments.select("ip", "path", F.inline(changes)).repartition("ip", "slot")
    slot = Window.partitionBy("ip", "slot")
    before = slot.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    on_path = Window.partitionBy("ip", "slot", "path").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    onward = slot.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # the earliest failure that counts is the next one to end, else the first one of the slot
    ending = F.min(F.when(F.col("change") < 0, at)).over(onward) - span
    starting = F.min(F.when((F.col("change") > 0) & (at >= F.col("slot") * span), at)).over(before)
    matched = slotted.select(
        "*",
        F.sum("change").over(before).alias("failures_before"),
        F.coalesce(ending, starting).alias("since"),
        F.sum("change").over(on_path).alias("on_path"),
    ).where((F.col("successes") > 0) & (F.col("failures_before") >= min_failures) & (F.col("on_path") > 0))
    first = F.min(F.struct("at", "failures_before", "since")).alias("first")
    return matched.groupBy("ip", "path").agg(first, F.sum("successes").alias("break_in_count"))


def attack_chains(df: DataFrame, min_failures: int = 50, minutes: int = 60) -> DataFrame:
    """One row per address and path that was broken into, with the scan that came before: paths the
    address asked for in vain (404) before it began to guess."""
    chain = F.struct("path", "first.at", "break_in_count", "first.failures_before", "first.since").alias("chain")
    broken = break_ins(df, min_failures, minutes).select("ip", chain)
    misses = (
        df.where("path is not null and status_code = 404")
        .groupBy(F.col("remote_host").alias("ip"), "path")
        .agg(F.unix_micros(F.min("timestamp")).alias("at"))
        .join(broken.select("ip").distinct(), "ip", "left_semi")
    )
    # paths first missed before `since`: those of earlier days plus those earlier that day
    none = F.lit(None).cast(broken.schema["chain"].dataType)
    events = misses.select("ip", none.alias("chain"), "at", F.lit(1).alias("missed")).union(
        broken.select("ip", "chain", F.col("chain.since").alias("at"), F.lit(0))
    )
    events = events.withColumn("day", F.floor(F.col("at") / DAY)).repartition("ip", "day")
    earlier_days = Window.partitionBy("ip").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = events.groupBy("ip", "day").agg(F.sum("missed").alias("n"), F.min(F.when(F.col("missed") == 1, F.col("at"))).alias("at"))
    per_day = per_day.select(
        "ip", "day", F.sum("n").over(earlier_days).alias("days_n"), F.min("at").over(earlier_days).alias("days_at")
    )
    that_day = Window.partitionBy("ip", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    counted = events.select(
        "ip",
        "chain",
        "day",
        "missed",
        F.sum("missed").over(that_day).alias("day_n"),
        F.min(F.when(F.col("missed") == 1, F.col("at"))).over(that_day).alias("day_at"),
    ).where("missed = 0")
    return counted.join(per_day, ["ip", "day"]).select(
        "ip",
        "chain.path",
        F.timestamp_micros("chain.at").alias("break_in_at"),
        "chain.break_in_count",
        "chain.failures_before",
        F.timestamp_micros("chain.since").alias("guessing_since"),
        (F.coalesce("days_n", F.lit(0)) + F.coalesce("day_n", F.lit(0))).alias("scan_paths"),
        F.timestamp_micros(F.coalesce("days_at", "day_at")).alias("scan_since"),
    )
