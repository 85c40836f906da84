"""How far the sources of a language differ in their words, by one-hot level products.

Two sources are compared by the triangular discrimination of their smoothed word shares. A word's
part in it depends only on how often the word occurs in each of the two, its count levels. So each
block of words becomes a matrix of indicator columns, one per source and count level that occurs.
This matrix transposed times itself holds, for every two sources at once, the joint table of their
levels: how many words have count i in the one and j in the other. Each pair of levels is then
priced once and weighted with its words. Sums add up over blocks, so words are dealt
into blocks of bounded size.

All figures are whole numbers: a share is p = 1 + floor(10**9 * (count + 2) / (N + 2 * V)) for V
kept words that occur N times in the group, and a difference floor((p - q)**2 / (p + q)).

Defined results: null text, lang and source count as ''. Groups without words are compared too;
where a language keeps no words all differences are 0. Repeated rows count as documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.words import chunks, number_words
from logsift.llm.work import settle
from logsift.operators.common import ranked, top_k

SCALE = 10**9
# Words per block of the matrix, on average
BLOCK_WORDS = 512
# Indicator columns multiplied at once; one source may have more, at most one per word
PANEL = 2048
# ASCII letters in lower case and bytes above ASCII are kept, all else separates words
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _count_terms(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word per language and source, and the documents that hold it."""
    for record in records:
        groups: dict[tuple[str, str], int] = {}
        owners = zip(record.column("lang").to_pylist(), record.column("source").to_pylist(), strict=True)
        group = np.array([groups.setdefault(owner, len(groups)) for owner in owners])
        langs, sources = (pa.array(names, pa.string()) for names in zip(*groups, strict=True))
        texts = record.column("text").to_pylist()
        for part in chunks(texts):
            words = number_words([text.translate(_FOLD) for text in texts[part]])
            size = max(len(words.known), 1)
            document = np.repeat(np.arange(part.start, part.stop), words.lengths)
            held, counts = np.unique(document * size + words.ids, return_counts=True)
            keys, at = np.unique(group[held // size] * size + held % size, return_inverse=True)
            columns = [
                langs.take(pa.array(keys // size)),
                sources.take(pa.array(keys // size)),
                words.known.take(pa.array(keys % size)).cast(pa.string()),
                pa.array(np.bincount(at, counts, len(keys)).astype(np.int64)),
                pa.array(np.bincount(at, minlength=len(keys))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def share(count: int, total: int, kept: int) -> int:
    """Smoothed share of a word that makes up `count` of `total` words; `kept` different ones are kept."""
    return 1 + SCALE * (count + 2) // (total + 2 * kept)


def compare_block(counts: np.ndarray, totals: list[int], kept: int) -> np.ndarray:
    """Difference of every two sources over one block: `counts` has a row per word and a column per source."""
    panels: list[tuple[list[int], list[np.ndarray], list[int]]] = [([], [], [])]
    for source, total in enumerate(totals):
        levels, level = np.unique(counts[:, source], return_inverse=True)
        if len(panels[-1][2]) + len(levels) > PANEL and panels[-1][0]:
            panels.append(([], [], []))
        starts, places, shares = panels[-1]
        starts.append(len(shares))
        places.append(len(shares) + level)
        shares += [share(int(n), total, kept) for n in levels]

    def indicators(places: list[np.ndarray], width: int) -> np.ndarray:
        matrix = np.zeros((len(counts), width), np.float32)  # exact for sums below 2**24
        for place in places:
            matrix[np.arange(len(counts)), place] = 1
        return matrix

    rows = []
    for starts, places, shares in panels:
        left, p = indicators(places, len(shares)).T, np.array(shares)[:, None]
        row = []
        for other_starts, other_places, other_shares in panels:
            joint = (left @ indicators(other_places, len(other_shares))).astype(np.int64)
            q = np.array(other_shares)[None, :]
            priced = joint * ((p - q) ** 2 // (p + q))
            row.append(np.add.reduceat(np.add.reduceat(priced, starts, axis=0), other_starts, axis=1))
        rows.append(np.concatenate(row, axis=1))
    return np.concatenate(rows)


def count_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term, total, sources) for the words in at least `min_docs` documents of a language;
    `sources` lists (source, n)."""
    per_source = docs.mapInArrow(_count_terms, "lang string, source string, term string, n bigint, docs bigint")
    per_source = per_source.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = per_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    return terms.where(F.col("docs") >= min_docs).drop("docs")


def source_differences(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """How each source of `docs` (text, lang, source) differs from the others of its language.

    Part `pair` ranks all other sources by difference over all kept words. Part `term` ranks the
    `top_terms` words that the source uses more than its language as a whole. q is the share, or
    the other source's name, compared with.
    """
    rows = docs.select(
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    terms = settle(count_terms(rows, min_docs), "terms")
    uses = terms.select("lang", "term", "total", F.inline("sources"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("lang_words"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = settle(
        rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0),
        "sources",
    )

    order = [F.desc("value"), F.asc("item")]
    pairs = ranked(_pairs(terms, groups), "rank", order, by=["lang", "source"]).withColumn("part", F.lit("pair"))
    p, q = _share("n", "words"), _share("total", "lang_words")
    typical = uses.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    typical = typical.where("p > q").withColumn("value", F.expr("((p - q) * (p - q)) div (p + q)"))
    best = ranked(top_k(typical, top_terms, order, by=["lang", "source"]), "rank", order, by=["lang", "source"])
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.select(*columns).union(best.withColumn("part", F.lit("term")).select(*columns))


def _share(count: str, total: str) -> Column:
    """`share` as a column."""
    scaled = f"cast({SCALE} as decimal(10, 0)) * (cast({count} as decimal(18, 0)) + 2)"
    return F.expr(f"1 + ({scaled}) div (cast({total} as decimal(19, 0)) + 2 * kept)")


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language."""
    # The result has a row for every two sources, so their list is small beside it
    known: dict[str, tuple[dict[str, int], list[int], int]] = {}
    for row in groups.orderBy("lang", "source").toLocalIterator():
        places, totals, _ = known.setdefault(row["lang"], ({}, [], row["kept"]))
        places[row["source"]] = len(totals)
        totals.append(row["words"])
    shared = terms.sparkSession.sparkContext.broadcast(known)

    def compare(key: tuple, block: pa.Table) -> pa.Table:
        lang = key[0].as_py()
        places, totals, kept = shared.value[lang]
        listed = block["sources"].combine_chunks()
        entries = listed.flatten()
        counts = np.zeros((len(block), len(totals)), np.int64)
        word = np.repeat(np.arange(len(block)), listed.value_lengths().to_numpy())
        counts[word, [places[s] for s in entries.field("source").to_pylist()]] = entries.field("n").to_numpy()
        value = compare_block(counts, totals, kept)
        names = np.array(list(places), object)
        first, second = np.nonzero(~np.eye(len(names), dtype=bool))
        columns = {"lang": [lang] * len(first), "source": names[first], "item": names[second], "value": value[first, second]}
        return pa.table({c: pa.array(v, pa.int64() if c == "value" else pa.string()) for c, v in columns.items()})

    blocks = F.ceil(F.col("kept") / BLOCK_WORDS)
    dealt = terms.join(groups.select("lang", "kept").distinct(), "lang").withColumn("block", F.pmod(F.xxhash64("term"), blocks))
    compared = (
        dealt.select("lang", "block", "sources")
        .groupBy("lang", "block")
        .applyInArrow(compare, "lang string, source string, item string, value bigint")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    every = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    return every.join(compared, ["lang", "source", "item"], "left").fillna(0)
