"""What changed between two sets of requests, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COLUMNS = [
    "server", "remote_host", "remote_logname", "remote_user", "tz_offset", "method", "path", "protocol",
    "status_code", "response_size", "referer", "user_agent", "request_time",
]


def _power_of_ten(amount: Column) -> Column:
    """The largest power of ten not above `amount`, as text; '0' below 1."""
    whole = F.floor(amount).try_cast("decimal(38, 0)")
    return F.when(amount < 1, F.lit("0")).otherwise(F.rpad(F.lit("1"), F.length(whole.cast("string")), "0"))


def value_text(name: str) -> Column:
    """Value of a column as compared: sizes and times (in milliseconds) by their power of ten."""
    if name == "response_size":
        return _power_of_ten(F.col(name))
    if name == "request_time":
        return _power_of_ten(F.when(~F.isnan(name), F.col(name) * 1000))
    return F.col(name).cast("string")


def column_drift(df: DataFrame, before: Column, after: Column, rest_percent: int = 1, moved: int = 5) -> DataFrame:
    """Per column of `df` the distance between the values of the rows where `before` holds and those
    where `after` does, and the values whose share changed most.

    The distance is half the sum of all changes in share; values below `rest_percent` on both sides
    count as one. Each value is counted in one pass over both sides, and changes are compared as
    whole numbers (n_after * rows_before - n_before * rows_after).
    """
    sides = df.select(before.alias("b"), after.alias("a"), *[value_text(c).alias(c) for c in COLUMNS]).where("a or b")
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in COLUMNS])).alias("cell")
    counts = sides.select("a", "b", cells).groupBy("cell").agg(F.count_if("b").alias("nb"), F.count_if("a").alias("na"))
    # every column holds each row once
    column = Window.partitionBy("column_name")
    sized = counts.select("cell.*", "nb", "na").withColumns({"rb": F.sum("nb").over(column), "ra": F.sum("na").over(column)})
    is_rest = (F.col("nb") * 100 < F.col("rb") * rest_percent) & (F.col("na") * 100 < F.col("ra") * rest_percent)
    shares = sized.withColumn("rest", is_rest).groupBy("column_name", "rest", F.when(~is_rest, F.col("value")).alias("value"))
    shares = shares.agg(F.sum("nb").alias("nb"), F.sum("na").alias("na"), F.first("rb").alias("rb"), F.first("ra").alias("ra"))
    exact = [F.col(c).cast("decimal(19, 0)") for c in ("na", "rb", "nb", "ra")]
    shares = shares.withColumn("change", F.abs(exact[0] * exact[1] - exact[2] * exact[3]))

    def share(count: str, rows: str) -> Column:
        return F.try_divide(count, rows).alias(f"share_{'before' if count == 'nb' else 'after'}")

    entry = F.struct(
        (-F.col("change")).alias("order"), F.col("value").isNull().alias("last"), "value", share("nb", "rb"), share("na", "ra")
    )
    both = F.bool_or((F.col("rb") > 0) & (F.col("ra") > 0))
    changed = F.slice(F.array_sort(F.collect_list(F.when(~F.col("rest") & (F.col("change") > 0), entry))), 1, moved)
    found = shares.groupBy("column_name").agg(
        F.sum("change").alias("change"), F.first("rb").alias("rb"), F.first("ra").alias("ra"), both.alias("both"), changed.alias("moved")
    )
    found = found.where("both").select(
        "column_name",
        (F.col("change").cast("double") / (2.0 * F.col("rb") * F.col("ra"))).alias("distance"),
        F.transform("moved", lambda m: F.struct(m["value"].alias("value"), m["share_before"], m["share_after"])).alias("moved"),
    )
    # a side without rows has no distance, but every column has its row
    names = df.sparkSession.createDataFrame([(c,) for c in COLUMNS], "column_name string")
    every = names.join(found, "column_name", "left")
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("distance"), "column_name"))
    empty = F.array().cast("array<struct<value:string,share_before:double,share_after:double>>")
    return every.select("column_name", rank.alias("rank"), "distance", F.coalesce("moved", empty).alias("moved"))
