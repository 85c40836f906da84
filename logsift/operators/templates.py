"""Templates of log lines: what lines of one kind have in common, with `<*>` where they vary.

Spark masks the words that always vary and counts equal lines, so only distinct patterns are
compared. Patterns of as many words meet in a tree of fixed depth: word count, then place and word.
A pattern that has the same fixed word as a template in half or more of its places joins it, and
the template keeps the shared words. Patterns are merged in shares first and the templates of all
shares then, so the last step sees templates only.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VARIES = "<*>"
# "..." with backslash escapes and [...]; an unclosed one runs to the line's end
_QUOTED = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+(?:"|\\?\z)|\[[^\]]*+\]?'
_SHARES = 64


def masked_words(line: Column) -> Column:
    """Words between blanks and tabs; those with a digit, a quote or a bracket are `<*>`."""
    words = F.filter(F.split(F.regexp_replace(line, _QUOTED, '"'), "[ \t]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.when(w.rlike('[0-9"]'), F.lit(VARIES)).otherwise(w))


def merge_patterns(patterns: Sequence[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """The template of each pattern; all have as many words.

    No two templates share fixed words in half or more places: a new pattern that does so joins the
    closest template, and losing words only takes a template further from the others.
    """
    templates: list[tuple[str, ...]] = []
    holders: dict[tuple[int, str], set[int]] = defaultdict(set)
    member_of = []
    for pattern in patterns:
        fixed = [(place, word) for place, word in enumerate(pattern) if word != VARIES]
        shared = Counter(t for key in fixed for t in holders[key])
        best, places = min(shared.items(), key=lambda found: (-found[1], found[0]), default=(0, 0))
        if fixed and 2 * places >= len(pattern):
            old = templates[best]
            merged = tuple(a if a == b else VARIES for a, b in zip(old, pattern, strict=True))
            for place, word in enumerate(old):
                if word != merged[place]:
                    holders[place, word].discard(best)
            templates[best] = merged
        else:
            best = len(templates)
            templates.append(pattern)
            for key in fixed:
                holders[key].add(best)
        member_of.append(best)
    return [templates[t] for t in member_of]


def _merged(patterns: DataFrame, shares: int) -> DataFrame:
    """(pattern, template) for the rows (pattern, n) of `patterns`, merged per word count in `shares` shares."""

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["n", "pattern"], ascending=[False, True])
        found = merge_patterns([tuple(p.split(" ")) for p in group["pattern"]])
        return pd.DataFrame({"pattern": group["pattern"], "template": [" ".join(t) for t in found]})

    words = F.size(F.split("pattern", " "))
    return patterns.groupBy(words, F.pmod(F.xxhash64("pattern"), F.lit(shares))).applyInPandas(merge, "pattern string, template string")


def line_templates(lines: DataFrame) -> DataFrame:
    """Templates of `lines` (source_file, value) with their lines, files and one example."""
    pattern = F.array_join(masked_words(F.col("value")), " ")
    per_file = lines.groupBy(pattern.alias("pattern"), "source_file").agg(F.count("*").alias("n"), F.min("value").alias("example"))
    patterns = per_file.groupBy("pattern").agg(F.sum("n").alias("n"))
    first = _merged(patterns, _SHARES)
    found = first.join(patterns, "pattern").groupBy("template").agg(F.sum("n").alias("n"))
    last = _merged(found.withColumnRenamed("template", "pattern"), 1)
    final = first.join(last.select(F.col("pattern").alias("template"), F.col("template").alias("final")), "template")
    return (
        per_file.join(final.select("pattern", F.col("final").alias("template")), "pattern")
        .groupBy("template")
        .agg(
            F.sum("n").alias("line_count"),
            F.count_distinct("source_file").alias("file_count"),
            F.min("example").alias("example"),
        )
    )
