"""Work tables of the operators: results written to shared storage and read back.

A written table cuts the lineage, so a lost executor costs only the step at hand, and its
size is known when Spark plans the next join, so small sides are broadcast by Spark's own limit.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from logsift.session import job_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a fresh folder on the cluster's shared storage."""
    return job_dir(spark, "llm", f"{name}-{uuid.uuid4().hex[:12]}")


def settle(df: DataFrame, name: str) -> DataFrame:
    """`df` written to shared storage and read back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
