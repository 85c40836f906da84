"""Phrases whose words belong together, by top-order marginalisation.

Each word is counted once, as the head of the longest window that starts there: the word and the
four after it, padded where the piece of text ends. The number of times a shorter phrase occurs is
the sum over all windows that begin with it, which Spark's ROLLUP takes over successively shorter
prefixes, so texts are never expanded again per phrase length.

Windows are cut before the first pair of words that is too rare to lie in any wanted phrase. Pairs
are known by a bit in a filter of fixed size, built from the exact counts of their hashes. A clash
of hashes only keeps a window longer than needed; it never changes a count.

Defined results: null texts have no words; a null language is `und`; repeated rows count each time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.words import Words, chunks, number_words
from logsift.llm.work import settle
from logsift.operators.common import ranked, top_k

LONGEST = 5
COLUMNS = [f"w{i}" for i in range(1, LONGEST + 1)]
# Bits of the filter, as a power of two: 16 MB
FILTER_BITS = 27
_BLOCK = 1 << 15
# Hashes counted at once in a task
_HASHES = 1 << 22
# Punctuation and line breaks end a piece of text
_BREAKS = bytes.maketrans(b".,;:!?\v\f\r", b"\n" * 9)


def _read(records: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Words, np.ndarray, np.ndarray, np.ndarray]]:
    """Language, words, hash per word, hash per pair with the next word, and whether there is a next word."""
    for record in records:
        langs = record.column("lang").dictionary_encode()
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            own = record.column("text").filter(pa.array(langs.indices.to_numpy() == number)).to_pylist()
            for part in chunks(own):
                words = number_words(b"\n".join(own[part]).lower().translate(_BREAKS).split(b"\n"))
                seed = zlib.crc32(lang.encode())
                known = (xxhash.xxh3_64_intdigest(w, seed) for w in words.known.to_pylist())
                single = np.fromiter(known, np.uint64, len(words.known))[words.ids]
                follows = np.ones(len(words.ids), bool)
                follows[np.cumsum(words.lengths)[words.lengths > 0] - 1] = False
                pair = (single * np.uint64(0x9E3779B97F4A7C15) + np.roll(single, -1)) * np.uint64(0xC2B2AE3D27D4EB4F)
                yield lang, words, single, pair, follows


def _count_hashes(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(waiting), return_counts=True)
        waiting.clear()
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["hash", "n"])

    for _, _, single, pair, follows in _read(records):
        waiting += [single, pair[follows]]
        if sum(map(len, waiting)) >= _HASHES:
            yield counted()
    if waiting:
        yield counted()


def _frequent(texts: DataFrame, least: int) -> np.ndarray:
    """Filter of the words and word pairs that occur at least `least` times: bytes of 8 bits."""
    hashes = texts.mapInArrow(_count_hashes, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    blocks = (
        hashes.where(F.col("n") >= least)
        .groupBy(F.shiftright(place, 15).alias("block"))
        .agg(F.bitmap_construct_agg(place.bitwiseAND(_BLOCK - 1)).alias("bits"))
        .collect()  # at most 2 ** FILTER_BITS bits
    )
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for block, own in blocks:
        bits[block * _BLOCK // 8 : (block + 1) * _BLOCK // 8] = np.frombuffer(own, np.uint8)
    return bits


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """(lang, words, phrase, n) for every phrase of up to LONGEST words that occurs at least `least`
    times in the texts of a language; the row with 0 words counts all its words."""
    texts = docs.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(texts, least))

    def is_frequent(hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - FILTER_BITS)
        return frequent.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1

    def windows(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, single, pair, follows in _read(records):
            padding = len(words.known)
            goes_on, whole = follows & is_frequent(pair), is_frequent(single)
            columns = {}
            for ahead, name in enumerate(COLUMNS):
                if ahead:
                    whole = whole & np.roll(goes_on, 1 - ahead)
                columns[name] = np.where(whole, np.roll(words.ids, -ahead), padding)
            counted = pa.table(columns).group_by(COLUMNS, use_threads=False).aggregate([([], "count_all")])
            texts = pa.concat_arrays([words.known, pa.array([b""])]).cast(pa.string())
            named = [texts.take(counted[name].combine_chunks()) for name in COLUMNS]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counted), pa.string()), *named, counted["count_all"].combine_chunks()], ["lang", *COLUMNS, "n"]
            )

    schema = ", ".join(f"{name} string" for name in ["lang", *COLUMNS])
    longest = texts.mapInArrow(windows, f"{schema}, n bigint").groupBy("lang", *COLUMNS).agg(F.sum("n").alias("n"))
    sums = longest.rollup("lang", *COLUMNS).agg(F.sum("n").alias("n"), F.grouping_id().alias("rolled"))
    # a prefix of k words has the last LONGEST - k columns rolled up; padded prefixes repeat a shorter one
    words = F.lit(LONGEST) - F.bit_count("rolled")
    phrases = sums.where("lang is not null").select(
        "lang", words.alias("words"), F.array(*COLUMNS).alias("all"), F.concat_ws(" ", *COLUMNS).alias("phrase"), "n"
    )
    is_whole = (F.col("words") == 0) | ((F.get("all", F.col("words") - 1) != "") & (F.col("n") >= least))
    return phrases.where(is_whole).drop("all")


def collocations(docs: DataFrame, least: int = 100, limit: int = 2000) -> DataFrame:
    """The `limit` best phrases of 2 to LONGEST words of each language in `docs` (text, lang).

    A phrase is scored at its weakest cut into two parts: floor(1000 * a * n / (l * r)), where a, l
    and r count the phrase and its parts and n all words of the language. Phrases that occur only
    within one longer phrase are left out.
    """
    counts = settle(count_phrases(docs, least), "phrases")
    found = counts.where("words >= 2").withColumnRenamed("n", "a")
    all_words = counts.where("words = 0").select("lang", "n")

    def part(name: str, count: str) -> DataFrame:
        return counts.where("words >= 1").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))

    cuts = (
        found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
        .withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
        .join(part("first", "l"), ["lang", "first"])
        .join(part("rest", "r"), ["lang", "rest"])
        .join(all_words, "lang")
    )
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(_ratio().alias("score"), "k", "l", "r")).alias("cut"))
    # a longer phrase never occurs more often, so one word more is enough to look at
    longer = counts.where("words >= 3").withColumn("inner", F.explode(F.array(_without_last(), _without_first())))
    held = longer.select("lang", F.col("inner").alias("phrase"), F.col("n").alias("a"))
    free = weakest.join(held, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = ranked(top_k(free, limit, order, by=["lang"]), "rank", order, by=["lang"])
    return best.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _ratio() -> Column:
    """floor(1000 * a * n / (l * r)) in decimals of 38 digits."""
    return F.expr("(cast(1000 as decimal(4, 0)) * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")


def _without_last() -> Column:
    return F.regexp_replace("phrase", r" [^ ]*\z", "")


def _without_first() -> Column:
    return F.regexp_replace("phrase", r"\A[^ ]* ", "")
