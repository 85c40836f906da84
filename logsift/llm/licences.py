"""Licence scan: an Aho-Corasick automaton finds notices, a parser evaluates tag expressions.

Words are runs of ASCII letters and digits and non-ASCII characters, compared in lower case
(A-Z only). A notice phrase is found where its words stand consecutively, whatever stands
between them. `SPDX-License-Identifier:` tags are followed by an expression with `AND`, `OR`,
`WITH` and brackets, which a shunting-yard parser turns into licence labels and a verdict.

Defined results: a null text counts as empty; an empty text has no words and no labels;
repeated rows each keep their row; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame

# Notice phrases and the label each gives; these are always reported
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Further notices, with the confidence that the text is under that licence
MORE_PHRASES = {
    "licensed under the apache license": ("apache-2", 0.8),
    "gnu general public license version 2": ("gpl-2", 0.9),
    "gnu general public license version 3": ("gpl-3", 0.9),
    "gnu lesser general public license": ("lgpl", 0.8),
    "gnu affero general public license": ("agpl", 0.9),
    "mozilla public license version 2": ("mpl-2", 0.9),
    "mozilla public license v 2": ("mpl-2", 0.9),
    "eclipse public license": ("epl", 0.8),
    "bsd 2 clause": ("bsd-2-clause", 0.8),
    "bsd 3 clause": ("bsd-3-clause", 0.8),
    "redistribution and use in source and binary forms": ("bsd", 0.9),
    "boost software license": ("bsl-1", 0.8),
    "permission is hereby granted free of charge to any person obtaining a copy": ("mit", 0.9),
    "cc by sa": ("cc-by-sa", 0.8),
    "cc by nd": ("cc-by-nd", 0.8),
    "cc0 1 0": ("cc0", 0.8),
    "dedicated to the public domain": ("public-domain", 0.7),
}
BASE_CONFIDENCE = 0.9
TAG_WORDS = "spdx license identifier"
TAG_CONFIDENCE = 0.95
TAG = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
# Licence families that allow use in a training corpus without further terms
PERMISSIVE = ("mit", "apache", "bsd", "bsl", "isc", "cc0", "cc-by-4", "cc-by-3", "unlicense", "zlib", "public-domain")

SCHEMA = (
    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels array<string>, labels array<string>, expression_allowed boolean, score double"
)

# ASCII letters in lower case and digits stay, other ASCII separates words
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_STRENGTH = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
# Families of licence identifiers; a tag's expression ends at any other word
FAMILIES = (
    "0bsd", "afl", "agpl", "apache", "artistic", "blueoak", "bsd", "bsl", "cc", "cc0", "cddl", "cecill", "cpl", "curl", "ecl", "epl",
    "eupl", "ftl", "gfdl", "gpl", "hpnd", "icu", "ijg", "isc", "lgpl", "libpng", "licenseref", "lppl", "mit", "mpl", "ms", "mulanpsl",
    "ncsa", "odbl", "ofl", "openssl", "osl", "php", "postgresql", "psf", "python", "qpl", "ruby", "tcl", "unicode", "unlicense", "upl",
    "vim", "w3c", "wtfpl", "x11", "zlib", "zpl",
)
_IDENTIFIER = re.compile(rf"(?:{'|'.join(FAMILIES)})(?:-[a-z0-9.-]+)?\+?")
# `Apache-2.0`, `GPL-3.0-or-later` and `GPL-3.0+` give the labels of the notices, `apache-2` and `gpl-3`
_DETAIL = re.compile(r"(?:\.0)?(?:-only|-or-later|\+)?$")


def parse_expression(text: str) -> tuple[frozenset[str], bool] | None:
    """Labels and permissive verdict of a licence expression, or None when it has none.

    A choice (`OR`) is allowed if one side is, a sum (`AND`) if both are, an exception
    (`WITH`) only adds permissions. Parsing stops at the first token that cannot continue
    the expression, so trailing comment marks do no harm.
    """
    operands: list[tuple[frozenset[str], bool]] = []
    waiting: list[str] = []

    def apply() -> None:
        op = waiting.pop()
        right, left = operands.pop(), operands.pop()
        if op == "with":
            operands.append(left)
        elif op == "or":
            operands.append((left[0] | right[0], left[1] or right[1]))
        else:
            operands.append((left[0] | right[0], left[1] and right[1]))

    want_operand = True
    for token in _TOKEN.findall(text):
        word = token.lower()
        if want_operand:
            if word == "(":
                waiting.append(word)
            elif word == ")" or word in _STRENGTH:
                break
            elif not _IDENTIFIER.fullmatch(word) and waiting[-1:] != ["with"]:
                break
            else:
                operands.append((frozenset([_DETAIL.sub("", word, count=1)]), word.startswith(PERMISSIVE)))
                want_operand = False
        elif word == ")":
            if "(" not in waiting:
                break
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif word in _STRENGTH:
            while waiting and waiting[-1] != "(" and _STRENGTH[waiting[-1]] >= _STRENGTH[word]:
                apply()
            waiting.append(word)
            want_operand = True
        else:
            break
    if want_operand and waiting and waiting[-1] != "(":
        waiting.pop()  # an operator without a right side
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        elif len(operands) > 1:
            apply()
        else:
            waiting.pop()
    return operands[-1] if operands else None


def _automaton() -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    notices = {p: (label, BASE_CONFIDENCE, True) for p, label in BASE_PHRASES.items()}
    notices |= {p: (label, weight, False) for p, (label, weight) in MORE_PHRASES.items()}
    notices[TAG_WORDS] = (None, 0.0, False)
    for phrase, notice in notices.items():
        finder.add_word(f" {phrase} ", (len(phrase) + 1, *notice))
    finder.make_automaton()
    return finder


def scan_text(text: str | None, finder: ahocorasick.Automaton) -> tuple:
    """The output row of one text, without its id."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").translate(_FOLD).split()
    # one character per byte, so that the automaton's positions count bytes
    line = f" {b' '.join(words).decode('latin-1')} "
    base, labels, doubt, allowed = [], set(), 1.0, None
    base_labels, tagged = set(), False
    for end, (size, label, weight, is_base) in finder.iter(line):
        if label is None:
            tagged = True
            continue
        labels.add(label)
        doubt *= 1 - weight
        if is_base:
            base_labels.add(label)
            base.append(end - size)
    for tag in TAG.finditer(text) if tagged else ():
        if found := parse_expression(tag[1]):
            labels |= found[0]
            allowed = found[1] if allowed is None else allowed and found[1]
            doubt *= 1 - TAG_CONFIDENCE
    first = line.count(" ", 0, min(base)) if base else None
    last = line.count(" ", 0, max(base)) if base else None
    return len(words), len(base), first, last, sorted(base_labels), sorted(labels | base_labels), allowed, 1 - doubt


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text) with its word count, notices, labels and score.

    `score` is the confidence that the text carries a licence notice: 1 minus the product
    of the doubts left by each notice.
    """

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = _automaton()
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        for batch in batches:
            rows = [(i, *scan_text(t, finder)) for i, t in zip(batch["doc_id"], batch["text"], strict=True)]
            out = pd.DataFrame(rows, columns=names)
            yield out.astype({"first_word": "Int64", "last_word": "Int64", "expression_allowed": "boolean"})

    return docs.select("doc_id", "text").mapInPandas(scan, SCHEMA)
