"""Exploration over the access-log table: group-by drill-down, its chart rows, and the
value distribution of one column.

Both rank groups with `orderBy(...).limit(k)`, which Spark runs as a top-k per task
merged in one small task, so the full group table is never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.columns import col_of, has_value, shorten, value_text
from logsift.operators.common import ranked, share, with_count_of


def _all_have_values(df: DataFrame, columns: Sequence[str]):
    cond = None
    for name in columns:
        c = has_value(col_of(name), df.schema[name].dataType)
        cond = c if cond is None else cond & c
    return cond


def drilldown(df: DataFrame, columns: Sequence[str] = ("method", "status_code"), limit: int = 100) -> DataFrame:
    """Most frequent value combinations of `columns` among rows where each has a value;
    percentage of all rows in the input (rows lacking a value included)."""
    cols = list(columns)
    groups = df.where(_all_have_values(df, cols)).groupBy(*[col_of(c) for c in cols]).agg(
        F.count(F.lit(1)).alias("frequency")
    )
    groups = with_count_of(groups, df, "_total").withColumn("percentage", share(F.col("frequency"), F.col("_total")))
    order = [F.desc("frequency"), *[col_of(c).asc() for c in cols]]
    return groups.orderBy(*order).limit(limit).select(*[col_of(c) for c in cols], "frequency", "percentage")


def drilldown_chart(
    df: DataFrame, columns: Sequence[str] = ("method", "status_code"), limit: int = 20, max_chars: int = 20
) -> DataFrame:
    """The first `limit` drill-down groups with a label of their values, each cut to
    `max_chars` characters plus '...', null shown as 'N/A', joined by ' | '."""
    cols = list(columns)
    top = drilldown(df, cols, limit)
    parts = [
        F.coalesce(shorten(value_text(col_of(c), df.schema[c].dataType), max_chars), F.lit("N/A")) for c in cols
    ]
    order = [F.desc("frequency"), *[col_of(c).asc() for c in cols]]
    return ranked(top, "rank", order).select(
        F.col("rank").cast("int"), F.concat_ws(" | ", *parts).alias("label"), "frequency"
    )


def column_distribution(df: DataFrame, column: str = "path", limit: int = 100) -> DataFrame:
    """Most frequent values of one column with their share of rows that have a value."""
    c = col_of(column)
    valued = df.where(has_value(c, df.schema[column].dataType))
    groups = valued.groupBy(c.alias("_v")).agg(F.count(F.lit(1)).alias("frequency"))
    groups = with_count_of(groups, valued, "_total").withColumn(
        "percentage", share(F.col("frequency"), F.col("_total"))
    )
    top = groups.orderBy(F.desc("frequency"), F.asc("_v")).limit(limit)
    return top.select(value_text(F.col("_v"), df.schema[column].dataType).alias("value"), "frequency", "percentage")
