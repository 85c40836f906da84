"""Templates of rejected lines, checked by their rules and on log lines made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from logsift.operators.templates import VARIES, line_templates, merge_patterns
from logsift.plans import loading

SPECIAL = re.compile(r'(?s)(?:"(?:\\.|[^"\\])*(?:"|\\?\Z)|\[[^\]]*\]?|[^ \t"\[])+')


def words_of(line):
    found = (m[0] for m in SPECIAL.finditer(line))
    return [VARIES if re.search(r'[0-9"\[]', w) else w for w in found]


def assert_templates(rows, lines):
    """Every line fits one template; none is too broad or too narrow; all counts are right."""
    templates = {tuple(r.template.split(" ")): r for r in rows}
    assert len(templates) == len(rows)
    members = {t: [] for t in templates}
    for source, line in lines:
        own = words_of(line)
        (fit,) = {
            max(
                (t for t in templates if len(t) == len(own) and all(a in (VARIES, b) for a, b in zip(t, own))),
                key=lambda t: len(t) - t.count(VARIES),
            )
        }
        members[fit].append((source, line, tuple(own)))
    for template, own in members.items():
        row = templates[template]
        assert (row.line_count, row.file_count) == (len(own), len({s for s, _, _ in own}))
        assert row.example in {line for _, line, _ in own}
        fixed = len(template) - template.count(VARIES)
        assert 2 * fixed >= len(template) or len({w for _, _, w in own}) == 1
    for a in templates:
        for b in templates:
            if a < b and len(a) == len(b):
                assert 2 * sum(x == y != VARIES for x, y in zip(a, b)) < len(a)


def test_rejected_lines(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        lines = [(r.source_file, r.value) for r in loading.parse_rejects(spark, folder).collect()]
        rows = loading.reject_templates(spark, folder).collect()
        assert sum(r.line_count for r in rows) == len(lines)
        assert_templates(rows, lines)


def test_lines_made_up_for_the_test(spark):
    texts = [
        "disk full on sda1", "disk full on sdb", "disk slow on sdc", "user ann logged in", "user bob logged in",
        "user bob  logged\tout", 'said "a b \\" c" loudly', 'said "open', "x [a b] y", "x [a b", "]", "\\", '"\\', "a" + '"b" ' * 3000,
        '"' * 9001, '"' + "\\x16" * 4000, "<*> b", "new\nline here",
    ]
    lines = [(f"f{i % 3}", t) for i, t in enumerate(texts * 2)]
    rows = line_templates(spark.createDataFrame(lines, "source_file string, value string")).collect()
    assert_templates(rows, lines)
    counts = {r.template: r.line_count for r in rows}
    assert counts["user <*> logged <*>"] == 6 and counts["disk <*> on <*>"] == 6
    assert line_templates(spark.createDataFrame([], "source_file string, value string")).count() == 0


@pytest.mark.parametrize("order", [1, -1])
def test_templates_keep_apart_in_any_order(order):
    patterns = [(a, b, c, "z") for a in "pq" for b in "rst" for c in "uvw"][::order]
    merged = merge_patterns(patterns)
    for pattern, template in zip(patterns, merged):
        assert all(t in (VARIES, p) for p, t in zip(pattern, template))
    for a in Counter(merged):
        assert all(a == b or 2 * sum(x == y != VARIES for x, y in zip(a, b)) < 4 for b in merged)
