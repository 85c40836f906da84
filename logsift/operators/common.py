"""Building blocks the operators share: top-k, ranks and share-of-total denominators.

Operators can run over the whole table or once per key (for example per UTC date),
given as `by`. Without keys a top-k is `orderBy(...).limit(k)`, which Spark runs as a
per-partition top-k merged in one small task (TakeOrderedAndProject). With keys it is a
`row_number` filter, which Spark runs as a per-partition group limit before the shuffle
and a final limit after it, so no group ever ships more than k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], by: Sequence[str] = ()) -> DataFrame:
    """The first k rows in `order`, over the whole frame or per `by` key."""
    if not by:
        return df.orderBy(*order).limit(k)
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def ranked(df: DataFrame, name: str, order: Sequence[Column], by: Sequence[str] = ()) -> DataFrame:
    """Adds 1-based rank `name` in `order` (per `by` key).

    Only for frames already cut to a bounded size (a top-k or a fixed set of groups):
    without keys the window gathers all rows into one task.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def with_count_of(
    grouped: DataFrame, rows: DataFrame, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Adds column `name` = number of rows of `rows` (per `by` key) to every row of `grouped`.

    Without keys the count is a scalar subquery, computed once and inlined as a value;
    with keys it is a per-key count joined back (one row per key; Spark broadcasts it
    when AQE sees it is small).
    """
    if not by:
        return grouped.withColumn(name, rows.agg(F.count(F.lit(1))).scalar())
    counts = rows.groupBy(*by).agg(F.count(F.lit(1)).alias(name))
    return grouped.join(counts, on=list(by), how="left").fillna(0, subset=[name])


def share(part: Column, whole: Column) -> Column:
    """part × 100 / whole as a double; null when whole is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
