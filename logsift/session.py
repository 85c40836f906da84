"""Session settings the library relies on, and the shared work folder.

Every operator reads hours and dates in UTC, so the session time zone must be UTC.
Adaptive query execution re-plans joins and shuffle partition counts at run time and
splits skewed partitions; that matters here because one client address can hold a
large share of all rows.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings applied by build_session; a cluster deployment may pass more through `extra`.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.ui.enabled": "false",
    # PySpark otherwise records the Python call site of every DataFrame call, which
    # dominates driver time when the detectors build their plans
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "logsift",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a SparkSession configured for the log operators."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Make the session read and print timestamps in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Folder that every executor and the driver can read and write.

    It is the cluster's `spark.checkpoint.dir`. When that is unset and the session runs
    in local mode (tests, a laptop), a fresh folder is made and registered as the
    checkpoint folder; a cluster without the setting is refused, since a machine-local
    folder would lose data when an executor goes away.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage "
            "(HDFS, S3, ...) that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="logsift-")
    sc.setCheckpointDir(folder)
    # the context files its checkpoints in a sub-folder; the returned folder stays ours
    return folder


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for a job's tables, e.g. job_dir(spark, 'loads', key)."""
    return os.path.join(shared_dir(spark), "logsift", *parts)
