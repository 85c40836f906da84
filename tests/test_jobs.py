"""The spark-submit jobs end to end on a small folder of made-up log files."""

from __future__ import annotations

import os

from logsift import jobs


def test_load_then_reports_alerts_abuse_profile(spark, tmp_path):
    # made-up combined-format lines, one junk line and one blank line
    logs = tmp_path / "logs"
    logs.mkdir()
    lines = [
        f'10.0.0.{i % 5} - - [02/Mar/2026:{i % 24:02d}:00:00 +0000] "GET /p/{i % 7} HTTP/1.1" {200 if i % 3 else 404} {i} "-" "curl/8"'
        for i in range(500)
    ]
    (logs / "a.log").write_text("\n".join(lines + ["junk", ""]) + "\n")
    out = str(tmp_path / "out")
    jobs.main(["load", "--log-dir", str(logs), "--format", "combined", "--out", out])
    table = os.path.join(out, "access_logs")
    parsed = spark.read.parquet(table).where("kind = 'parsed'")
    assert parsed.count() == 500
    assert spark.read.parquet(table).where("kind = 'rejected'").count() == 1
    for command in ("report", "alerts", "abuse", "profile"):
        jobs.main([command, "--table", table, "--out", os.path.join(out, command)])
    # the rejected line beside the parsed rows is not counted
    statuses = spark.read.parquet(os.path.join(out, "report", "status_codes"))
    assert statuses.agg({"count": "sum"}).first()[0] == 500
    assert spark.read.parquet(os.path.join(out, "report", "top_ips")).count() == 5
    assert spark.read.parquet(os.path.join(out, "abuse", "pattern_counts")).count() == 4
    assert spark.read.parquet(os.path.join(out, "alerts", "alerts_by_severity")).count() == 4
    assert spark.read.parquet(os.path.join(out, "profile", "column_profile")).count() > 10


def test_load_from_tables_and_windowed_report(spark, sf_dir, tmp_path):
    from conftest import spark_rows

    from logsift.plans import loading, traffic

    out = str(tmp_path / "out")
    jobs.main(["load", "--data-dir", sf_dir, "--out", out])
    table = os.path.join(out, "access_logs")
    parsed = spark.read.parquet(table).where("kind = 'parsed'").drop("kind", "value", "date")
    assert spark_rows(parsed.select(*loading.ACCESS_LOG_COLUMNS)) == spark_rows(loading.load_access_logs(spark, sf_dir))
    reqs = str(tmp_path / "requests")
    spark.read.parquet(os.path.join(sf_dir, "requests.parquet")).write.parquet(reqs)
    jobs.main(["report", "--table", reqs, "--out", os.path.join(out, "report"), "--start", "2026-03-05T00:00", "--end", "2026-03-06T12:00"])
    got = spark.read.parquet(os.path.join(out, "report", "top_ips"))
    assert spark_rows(got) == spark_rows(traffic.time_window_top_ips(spark, sf_dir))
