"""Readers for the tables the jobs start from.

Each table is a Parquet data set named `<name>.parquet` under one folder. Reading goes
through `spark.read.parquet`, so filters on `timestamp` and column selections reach
the scan (row-group skipping and column pruning).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logsift.schema import ACCESS_LINES, REQUESTS
from logsift.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    """Path of table `name` in `data_dir`."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table `name` of `data_dir`, read with the session at UTC."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, schema) -> DataFrame:
    """`df` with the columns of `schema` in its order and types (casting only where the
    stored type differs)."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    if [f.name for f in df.schema.fields] == schema.fieldNames() and all(
        stored[f.name] == f.dataType for f in schema.fields
    ):
        return df
    return df.select(
        *[(df[f.name] if stored.get(f.name) == f.dataType else df[f.name].cast(f.dataType)).alias(f.name) for f in schema.fields]
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The structured request feed, in its declared column order and types."""
    return conform(read_table(spark, data_dir, "requests"), REQUESTS)


def read_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped log lines: (source_file, line_no, value)."""
    return conform(read_table(spark, data_dir, "access_lines"), ACCESS_LINES)


def read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped files and their line formats."""
    return read_table(spark, data_dir, "log_files")


def read_log_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line formats: name, kind and pattern."""
    return read_table(spark, data_dir, "log_formats")
