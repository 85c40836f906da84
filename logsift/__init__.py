"""Web access-log analytics and abuse detection on Spark.

Modules: `sources` (tables and raw log files), `operators` (parsing, reports, anomaly and
abuse detectors, column profile, drill-downs), `plans` (runnable queries over a folder of
tables and batch jobs), `streaming` (ingest and live counters), `jobs` (spark-submit).
Every operator takes a DataFrame and returns a lazy DataFrame.
"""
