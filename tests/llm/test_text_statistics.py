"""Byte model, phrases and source differences against plain restatements, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from logsift.llm import code_length, phrases, queries, source_divergence
from logsift.llm.words import chunks, number_words

COLUMNS = "doc_id bigint, text string, lang string, source string, n bigint, word string, batch string"


@pytest.fixture(scope="module")
def made_up():
    """Random texts with repeats, odd characters and nulls."""
    draw = random.Random(5)
    stock = ["The", "the", "Sea", "of", "sea-side", "été", "x1y", "of.the", "AND", "\x01z", "İ"]
    texts = []
    for _ in range(150):
        words = draw.choices(stock, weights=range(len(stock), 0, -1), k=draw.randrange(0, 60))
        texts.append("".join(w + draw.choice([" ", " ", " ", "\t", ", ", ".\n", " "]) for w in words))
    texts += ["of the sea and the sea of the " * 3000, "", None, None, " \n ", "?!", texts[0], texts[0]]
    langs = ["en", "de", None, ""]
    return [(i, t, langs[i % 7 % 4], [None, "", "a", "b", "é"][i % 5], i, "w", "b") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, made_up, tmp_path_factory):
    path = tmp_path_factory.mktemp("texts")
    spark.createDataFrame(made_up, COLUMNS).repartition(3).write.parquet(str(path / "documents.parquet"))
    return str(path)


def log_chance(trained: dict[bytes, Counter], context: bytes, byte: int) -> float:
    """Escape method D with exclusion, byte by byte."""
    out: set[int] = set()
    value = 0.0
    while True:
        seen = trained.get(context, {})
        left = {b: n for b, n in seen.items() if b not in out}
        if byte in left:
            return value + math.log10((2 * left[byte] - 1) / (2 * sum(left.values())))
        if left:
            value += math.log10(len(left) / (2 * sum(left.values())))
        out |= set(seen)
        if not context:
            return value - math.log10(code_length.SYMBOLS - len(out))
        context = context[1:]


def test_byte_model_matches_a_plain_walk(spark, folder, made_up, monkeypatch):
    monkeypatch.setattr(code_length, "BATCH_BYTES", 3000)
    order = code_length.ORDER
    words = {i: (t or "").encode().lower().split() for i, t, *_ in made_up}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in words}
    trained, counts = defaultdict(Counter), Counter()
    for i, own in words.items():
        if not held[i]:
            counts.update([*own, b"\n"])
            text = b"\n" * order + b" ".join(own) + b"\n"
            for at in range(order, len(text)):
                for length in range(order + 1):
                    trained[text[at - length : at]][text[at]] += 1
    whole = sum(counts.values()) + 0.5 * (len(counts) + 1)
    found = {r["doc_id"]: r for r in queries.text_predictability(spark, folder).collect()}
    assert found.keys() == words.keys()
    for i, own in words.items():
        row, tokens, text = found[i], [*own, b"\n"], b"\n" * order + b" ".join(own) + b"\n"
        assert row["held_out"] == held[i] and row["train_tokens"] == sum(counts.values())
        assert (row["n_tokens"], row["n_known"]) == (len(tokens), sum(w in counts for w in tokens))
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / whole) for w in tokens))
        if len(text) < 5000:
            expected = sum(log_chance(trained, text[at - order : at], text[at]) for at in range(order, len(text)))
            assert row["score"] == pytest.approx(expected)


def test_byte_model_without_rows_or_learning(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert code_length.score_texts(docs.limit(0), docs["lang"] == "en").count() == 0
    rows = code_length.score_texts(docs.where("doc_id < 9"), docs["lang"] == "none").collect()
    symbols = [len(b" ".join((r[1] or "").encode().lower().split())) + 1 for r in docs.where("doc_id < 9").collect()]
    assert sorted(r["score"] for r in rows) == pytest.approx(sorted(-n * math.log10(code_length.SYMBOLS) for n in symbols))


def best_phrases(rows, least, limit):
    out, counts, totals = [], defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            own = re.findall("[^ \t]+", piece)
            totals[lang] += len(own)
            for size in range(1, 6):
                counts[lang].update(tuple(own[i : i + size]) for i in range(len(own) - size + 1))
    for lang, seen in counts.items():
        found = []
        for phrase, a in seen.items():
            if len(phrase) > 1 and a >= least:
                inside = any(
                    n >= a and len(p) > len(phrase) and phrase in [p[i : i + len(phrase)] for i in range(len(p))]
                    for p, n in seen.items()
                    if n >= least
                )
                cuts = [(seen[phrase[:k]], seen[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
                if not inside:
                    found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:limit], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("least", "limit"), [(100, 2000), (3, 40)])
def test_phrases_match_separate_counts_per_length(spark, folder, made_up, least, limit):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = sorted(tuple(r) for r in phrases.collocations(docs, least, limit).collect())
    assert found == best_phrases(made_up, least, limit)
    assert len(found) > 20 or least == 100


def test_phrases_with_counts_beyond_64_bits(spark):
    big = 10**11
    row = spark.createDataFrame([(big, big, big + 1, 10**13)], "a bigint, l bigint, r bigint, n bigint")
    assert row.select(phrases._ratio()).first()[0] == 1000 * big * 10**13 // (big * (big + 1))
    assert phrases.collocations(spark.createDataFrame([], COLUMNS)).count() == 0


def differences(rows, min_docs, top):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall("[^\x00-@\\[-`{-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, source in uses:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = {s: own for (name, s), own in uses.items() if name == lang}
        everywhere = sum(groups.values(), Counter())

        def shares(own, kept=kept):
            return [1 + 10**9 * (own[t] + 2) // (sum(own[k] for k in kept) + 2 * len(kept)) for t in kept]

        p = shares(groups[source])
        pairs = [(s, sum((x - y) ** 2 // (x + y) for x, y in zip(p, shares(own)))) for s, own in groups.items() if s != source]
        terms = [
            (t, (x - y) ** 2 // (x + y)) for t, x, y in zip(kept, p, shares(everywhere)) if x > y and groups[source][t]
        ]
        for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
            ordered = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:limit]
            out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ordered, 1)]
    return sorted(out)


@pytest.mark.parametrize("min_docs", [10, 1, 10**6])
def test_source_differences_match_word_by_word_sums(spark, folder, made_up, min_docs, monkeypatch):
    monkeypatch.setattr(source_divergence, "PANEL", 4)
    monkeypatch.setattr(source_divergence, "BLOCK_WORDS", 3)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = sorted(tuple(r) for r in source_divergence.source_differences(docs, min_docs, 4).collect())
    assert found == differences(made_up, min_docs, 4)


def test_no_documents_have_no_differences(spark):
    assert source_divergence.source_differences(spark.createDataFrame([], COLUMNS)).count() == 0
    assert source_divergence.share(10**12, 10**13, 10**7) == 1 + 10**9 * (10**12 + 2) // (10**13 + 2 * 10**7)


def test_words_of_many_texts_are_numbered_in_small_parts():
    texts = [b"some words of a made up text " * 4000] * 80
    tracemalloc.start()
    assert sum(len(number_words(texts[part]).ids) for part in chunks(texts)) == 80 * 7 * 4000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 << 20


def test_windows_of_a_batch_are_counted_range_by_range(monkeypatch):
    monkeypatch.setattr(code_length, "_RANGE", 6400)
    draw = random.Random(3)
    texts = [bytes(draw.choices(b"abcdefghijklmnop ", k=20000)) for _ in range(4)]
    ranges = [dict(zip(windows.tolist(), counts.tolist(), strict=True)) for windows, counts in code_length.count_windows(texts)]
    assert len(ranges) > 5 and max(map(len, ranges)) < 2 * 6400
    assert all(max(low) < min(high) for low, high in pairwise(ranges))
    padded = [b"\n" * code_length.ORDER + text + b"\n" for text in texts]
    every = Counter(int.from_bytes(text[at : at + 6]) for text in padded for at in range(len(text) - 5))
    assert dict(i for own in ranges for i in own.items()) == every
