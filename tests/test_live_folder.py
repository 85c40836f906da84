"""The live load of a folder of log files, and live visits, across stops and late rows."""

from __future__ import annotations

import gzip
import os
from datetime import datetime, timedelta

import pytest

from logsift.operators.visits import client_sessions
from logsift.schema import REQUESTS
from logsift.sources.tables import read_requests
from logsift.streaming import live

FORMATS = [("common", "logformat", '%h %l %u %t "%r" %>s %b')]


def line(host, path=b"/"):
    return host + b' - - [10/Oct/2025:13:55:36 +0000] "GET ' + path + b' HTTP/1.1" 200 5'


def drop(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with (gzip.open if name.endswith(".gz") else open)(path, "wb") as file:
        file.write(b"\n".join(lines) + b"\n")


def visits_of(df):
    return {(r[0], r[1], r[2], r[3], r[4]) for r in df.select("ip", df.columns[1], df.columns[2], "request_count", "error_count").collect()}


def test_live_visits_grow_and_join(spark, tmp_path):
    start, minute = datetime(2026, 1, 1), timedelta(minutes=1)

    def arrive(number, *minutes):
        rows = [(1, "s", "a", *[None] * 2, start + m * minute, *[None] * 5, 401, *[None] * 5) for m in minutes]
        spark.createDataFrame(rows, REQUESTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "requests"))
        slots = live.visit_slots(live.read_stream(spark, str(tmp_path / "requests"), REQUESTS))
        live.start_updates(slots, str(tmp_path / "changes"), str(tmp_path / "checkpoint")).awaitTermination()
        found = live.visits_now(live.latest(spark.read.parquet(str(tmp_path / "changes")), ["ip", "slot"])).orderBy("visit_start")
        return [((r.visit_start - start) / minute, (r.visit_end - start) / minute, r.request_count, r.is_open) for r in found.collect()]

    assert arrive(1, 0, 5, 65) == [(0, 5, 2, False), (65, 65, 1, True)]
    assert arrive(2, 95) == [(0, 5, 2, False), (65, 95, 2, True)]
    # a late row joins both visits
    assert arrive(3, 35, 126) == [(0, 95, 5, False), (126, 126, 1, True)]


def test_live_visits_match_a_batch_over_all_rows(spark, sf_dir, tmp_path):
    requests = read_requests(spark, sf_dir)
    requests.repartitionByRange(4, "ingested_at").write.parquet(str(tmp_path / "requests"))
    # tasks finish in any order, but the files are to arrive in that of their rows
    for second, path in enumerate(sorted((tmp_path / "requests").glob("part-*"))):
        os.utime(path, (10**9 + second, 10**9 + second))
    slots = live.visit_slots(live.read_stream(spark, str(tmp_path / "requests"), REQUESTS, 1))
    live.start_updates(slots, str(tmp_path / "changes"), str(tmp_path / "checkpoint")).awaitTermination()
    changes = spark.read.parquet(str(tmp_path / "changes"))
    assert changes.select("batch_id").distinct().count() > 1
    found = live.visits_now(live.latest(changes, ["ip", "slot"]))
    assert visits_of(found) == visits_of(client_sessions(requests))
    guessing = found.where("alert").first()
    assert guessing is None or guessing["request_count"] >= 50


@pytest.mark.parametrize("gap", [30, 7])
def test_slots_of_any_length_give_the_same_visits(spark, tiny_dir, gap):
    requests = read_requests(spark, tiny_dir)
    assert visits_of(live.visits_now(live.visit_slots(requests, gap), gap)) == visits_of(client_sessions(requests, gap))
