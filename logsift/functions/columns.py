"""Column builders shared by the operators.

All of these are plain Spark SQL expressions, so they stay inside whole-stage code
generation; none of them is a Python UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

NUMERIC_TYPES = (IntegerType, LongType, ShortType, DoubleType, FloatType)


def col_of(name: str) -> Column:
    """Column by its exact name, safe for names with dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def dtype_of(df: DataFrame, name: str) -> DataType:
    """Spark type of column `name` of `df`."""
    return df.schema[name].dataType


def has_value(column: Column, dtype: DataType) -> Column:
    """A value counts when it is not null and, for strings, not ''."""
    if isinstance(dtype, StringType):
        return column.isNotNull() & (column != F.lit(""))
    return column.isNotNull()


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 in the session zone, which the library keeps at UTC."""
    return F.hour(ts)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in the session zone, which the library keeps at UTC."""
    return F.to_date(ts)


def contains_any(text: Column, words: list[str]) -> Column:
    """True when `text` contains any of the words as a plain substring (no regex)."""
    return reduce(lambda a, b: a | b, [text.contains(F.lit(w)) for w in words])


def shorten(text: Column, max_chars: int) -> Column:
    """Text cut to its first `max_chars` characters plus '...' when longer."""
    return F.when(
        F.char_length(text) > max_chars,
        F.concat(F.substring(text, 1, max_chars), F.lit("...")),
    ).otherwise(text)


def thousands(n: Column) -> Column:
    """Integer with comma thousands separators, e.g. 1,234,567."""
    return F.format_string("%,d", n)


def fixed(x: Column, decimals: int) -> Column:
    """Number with a fixed count of decimals and no separators.

    Rounds the exact binary value half-to-even, which is how Python's '{:.1f}' prints.
    """
    return F.regexp_replace(F.format_number(x, decimals), ",", "")


def file_extension(path: Column) -> Column:
    """Run of ASCII letters and digits after the last '.', when that run ends the path."""
    ext = F.regexp_extract(path, r"\.([a-zA-Z0-9]+)\z", 1)
    return F.coalesce(F.nullif(ext, F.lit("")), F.lit("no_extension"))


def double_text(x: Column) -> Column:
    """Shortest decimal that reads back as the same double, without an exponent.

    Spark prints doubles below 1e-3 or from 1e7 on in scientific form ('1.0E-4');
    this rewrites that form by moving the decimal point.
    """
    s = x.cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, sci, 1)
    digits = F.concat(F.regexp_extract(s, sci, 2), F.regexp_extract(s, sci, 3))
    exp = F.regexp_extract(s, sci, 4).try_cast("int")
    # digits without trailing zeros, at least one digit left
    sig = F.regexp_replace(digits, "(?<=[0-9])0+$", "")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), sig)
    int_len = exp + 1
    big_whole = F.concat(sign, sig, F.repeat(F.lit("0"), int_len - F.length(sig)), F.lit(".0"))
    big_frac = F.concat(
        sign, sig.substr(F.lit(1), int_len), F.lit("."), sig.substr(int_len + 1, F.length(sig))
    )
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(~s.rlike(sci), s)
        .when(exp < 0, small)
        .when(F.length(sig) <= int_len, big_whole)
        .otherwise(big_frac)
    )


def value_text(column: Column, dtype: DataType) -> Column:
    """Text form of a typed value: integers in decimal, doubles as shortest decimal,
    timestamps as 'yyyy-MM-dd HH:mm:ss[.fraction]' in UTC with trailing zeros dropped."""
    if isinstance(dtype, (DoubleType, FloatType)):
        return double_text(column.cast("double"))
    # Spark prints timestamps in the session zone without trailing zeros of the fraction
    return column.cast("string")


def distinct_count(column: Column, dtype: DataType, approx: bool = False, lg_k: int = 12) -> Column:
    """Number of distinct non-null values.

    Exact by default. With `approx=True` it is a mergeable HLL sketch (lg_k=12: about
    1.6 % relative error, 4 KiB per group), which keeps small counts exact because
    the sketch holds individual hashes until it fills. Sketches merge map-side, so a
    hot group costs one sketch, not a shuffle of its distinct values.
    """
    if not approx:
        return F.count_distinct(column)
    if isinstance(dtype, (DoubleType, FloatType, BooleanType)):
        column = column.cast("string")
    elif isinstance(dtype, (TimestampType, TimestampNTZType)):
        column = F.unix_micros(column.cast("timestamp"))
    if isinstance(dtype, (StringType, DoubleType, FloatType, BooleanType)):
        # the sketch skips empty strings; a fixed prefix keeps '' as a value and stays one-to-one
        column = F.concat(F.lit("v"), column)
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)), F.lit(0).cast("long"))
