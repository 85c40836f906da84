"""Column helpers against Python's own formatting on made-up values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logsift.functions.columns import double_text, file_extension, fixed, shorten, thousands


def _one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_fixed_rounds_like_python(spark):
    values = [0.25, 0.35, 0.45, 0.05, 0.15, 2.5, 3.5, 12.25, 99.95, 0.125, 1234.5, 20.0, 1e-9, 87.6543]
    got1 = _one(spark, fixed(F.col("x"), 1), [(v,) for v in values], "x double")
    got0 = _one(spark, fixed(F.col("x"), 0), [(v,) for v in values], "x double")
    assert got1 == [f"{v:.1f}" for v in values]
    assert got0 == [f"{v:.0f}" for v in values]


def test_thousands_like_python(spark):
    values = [0, 7, 999, 1000, 1234567, 10_000_001, -4321]
    assert _one(spark, thousands(F.col("n")), [(v,) for v in values], "n long") == [f"{v:,}" for v in values]


@pytest.mark.parametrize(
    "value,text",
    [
        (0.025, "0.025"),
        (1e-4, "0.0001"),
        (1.25e-5, "0.0000125"),
        (-3.4e-4, "-0.00034"),
        (1.5e7, "15000000.0"),
        (123456789.0, "123456789.0"),
        (1.2345e9, "1234500000.0"),
        (12345678.9, "12345678.9"),
        (100.0, "100.0"),
        (0.0, "0.0"),
    ],
)
def test_double_text_has_no_exponent(spark, value, text):
    assert _one(spark, double_text(F.col("x")), [(value,)], "x double") == [text]


def test_file_extension(spark):
    paths = ["/a.php", "/a.php?x=1", "/x/y.tar.gz", "/.env", "/a.", "/a.b-c", "/JPG.JPG", None, "/a.php\n", "/dir/"]
    want = ["php", "no_extension", "gz", "env", "no_extension", "no_extension", "JPG", "no_extension", "no_extension", "no_extension"]
    assert _one(spark, file_extension(F.col("p")), [(p,) for p in paths], "p string") == want


def test_shorten_counts_characters(spark):
    values = ["a" * 80, "a" * 81, "é" * 81, None]
    got = _one(spark, shorten(F.col("s"), 80), [(v,) for v in values], "s string")
    assert got == ["a" * 80, "a" * 80 + "...", "é" * 80 + "...", None]
