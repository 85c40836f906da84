"""Line formats tried on all shipped files before a load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logsift.plans import loading


def test_own_formats_match_what_a_load_parses(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "lines")
    found = loading.format_trial(spark, tiny_dir, out_dir=out).collect()
    summary = {r.source_file: r for r in loading.parse_file_summary(spark, tiny_dir).collect()}
    own = {r.source_file: r for r in found if r.is_own}
    assert own.keys() == summary.keys()
    for name, r in own.items():
        assert r.matched == summary[name].parsed
        assert r.tried == summary[name].lines - summary[name].blank
    typed = [r for r in found if r.format_name == loading.PLAIN_LINE]
    assert len(typed) == len(summary)
    lines = spark.read.parquet(out)
    assert lines.count() == sum(r.tried for r in typed)
    assert lines.where("matched").count() == sum(r.matched for r in typed) > 0


@pytest.mark.parametrize("text", ["(unclosed", "no groups at all"])
def test_a_string_that_is_no_format_is_refused(text):
    with pytest.raises(ValueError):
        loading.typed_format(text)


def test_directives_make_a_logformat_unless_a_regex_has_its_groups():
    assert loading.typed_format("%a %>s %b").kind == "logformat"
    assert loading.typed_format(loading.PLAIN_LINE + " 100%d").kind == "regex"


def test_an_unquoted_request_line_holds_no_blank(spark):
    fmt = loading.typed_format("%h %r %>s")
    lines = spark.createDataFrame([("a GET 200",), ("a GET / 200",)], "value string").withColumn("format_name", F.lit(fmt.name))
    assert [r[0] for r in lines.select(F.regexp_like("value", F.lit(fmt.regex))).collect()] == [True, False]
