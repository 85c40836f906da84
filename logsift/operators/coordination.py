"""Clients that act as one: groups of addresses that share rare paths and agents.

A trace that many clients leave says nothing, so only traces of a few clients link them. That also
bounds the pairs of clients that are compared: a trace of 50 clients has 1,225.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Store = Callable[[DataFrame], DataFrame]


def rare_traces(df: DataFrame, most_clients: int = 50) -> DataFrame:
    """(client, trace) for the paths and agents that 2 to `most_clients` clients left."""
    path = F.when(F.col("path").isNotNull(), F.concat(F.lit("p"), "path"))
    agent = F.when(F.col("user_agent") != "", F.concat(F.lit("a"), "user_agent"))
    left = df.where("remote_host not in ('', '-')").select(
        F.col("remote_host").alias("client"), F.explode(F.array_compact(F.array(path, agent))).alias("trace")
    )
    left = left.distinct()
    rare = left.groupBy("trace").agg(F.count("*").alias("clients")).where(F.col("clients").between(2, most_clients))
    return left.join(rare.select("trace"), "trace")


def client_links(traces: DataFrame, least: int = 5) -> DataFrame:
    """Pairs (a, b) of clients, a < b, that share at least `least` rare traces, half of each one's own."""
    own = traces.groupBy("client").agg(F.count("*").alias("own")).where(F.col("own") >= least)
    lists = traces.join(own, "client").groupBy("trace").agg(F.array_sort(F.collect_list(F.struct("client", "own"))).alias("all"))
    first = lists.select("all", F.posexplode("all").alias("place", "a"))
    pairs = first.select("a", F.explode(F.expr("slice(all, place + 2, size(all))")).alias("b"))
    shared = pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))
    enough = (F.col("shared") >= least) & (F.col("shared") * 2 >= F.greatest("a.own", "b.own"))
    return shared.where(enough).select(F.col("a.client").alias("a"), F.col("b.client").alias("b"))


def connected_groups(links: DataFrame, store: Store) -> DataFrame:
    """(client, group_id) for all linked clients; a group is named by its smallest client.

    Every client takes the smallest name among its own group's and its neighbours', then the name
    that this one has itself taken, which halves the way left in each pass. `store` writes a pass to
    shared storage and reads it back, so that a lost executor costs one pass.
    """
    both = store(links.union(links.select("b", "a")))
    names = store(both.groupBy(F.col("a").alias("client")).agg(F.least(F.min("b"), F.col("client")).alias("group_id")))
    while True:
        near = both.join(names, both["b"] == names["client"]).groupBy(F.col("a").alias("client")).agg(F.min("group_id").alias("near"))
        closer = names.join(near, "client").select("client", F.least("group_id", "near").alias("via"), F.col("group_id").alias("old"))
        jump = names.select(F.col("client").alias("via"), F.col("group_id").alias("further"))
        step = store(closer.join(jump, "via").select("client", F.least("via", "further").alias("group_id"), "old"))
        names = step.drop("old")
        if step.where("group_id <> old").isEmpty():
            return names


def coordinated_clients(df: DataFrame, store: Store) -> DataFrame:
    """One row per group of linked clients with its members, shared traces and requests."""
    traces = store(rare_traces(df))
    groups = connected_groups(client_links(traces), store)
    shared = traces.join(groups, "client").groupBy("group_id", "trace").agg(F.count("*").alias("n")).where("n >= 2")
    shared = shared.groupBy("group_id").agg(F.count("*").alias("shared_traces"))
    members = groups.groupBy("group_id").agg(
        F.array_sort(F.collect_list("client")).alias("members"), F.count("*").alias("member_count")
    )
    traffic = (
        df.join(groups, df["remote_host"] == groups["client"])
        .groupBy("group_id")
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(F.col("status_code") >= 400).alias("error_count"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    return members.join(shared, "group_id").join(traffic, "group_id").select(
        "group_id", "members", "member_count", "shared_traces", "request_count", "error_count", "first_seen", "last_seen"
    )
