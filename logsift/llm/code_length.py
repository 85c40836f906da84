"""How predictable texts are: prediction by partial matching over bytes.

The model is a trie of byte contexts, up to ORDER bytes long, with the bytes that followed each
while learning. A byte is predicted from the longest context in which it was seen. Every longer
context costs an escape: where n bytes followed, k of them different, its chance is k / 2n, and a byte
seen c times has (2c - 1) / 2n (escape method D). Bytes that a longer context has already ruled out
are left out of the shorter one (symbol exclusion). The score of a text is the log10 probability of all its bytes.

The trie covers the whole learning set and grows with it, so it is never in one place. A byte's
probability depends on the ORDER bytes before it alone, so each distinct window of ORDER + 1 bytes
is priced once, wherever it occurs:

1. Texts are packed into batches of bounded size, which list their distinct windows and words.
2. Spark sums the lists. Windows with the same three bytes before the last form one branch of the
   trie, at most 2**24 windows however large the corpus is. Contexts shorter than that are shared by
   all branches and bounded alike. Whole branches are dealt into groups and priced there.
3. Prices go back to the batches that asked, and each batch adds up its texts.

A text is read as its words in lower case (A-Z only), joined by single blanks, then an end mark.

Defined results: null texts count as empty ones, which still have their end mark; repeated rows
each keep their row; without rows to learn from all bytes are equally likely.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.work import settle

ORDER = 5
# Contexts up to this length are known to every task
SHORT = 2
END = b"\n"
# Bytes that a prepared text can hold: no white space but the blank and the end mark
SYMBOLS = 252
# Text per batch; a longer text is a batch of its own
BATCH_BYTES = 16 << 20
# Windows per group of branches, on average
GROUP_WINDOWS = 1 << 19
# Windows looked up at once
_STEP = 1 << 20
# Windows of a batch counted and sent at once, about; their ranges follow from every 64th window
_RANGE, _SAMPLED = 1 << 18, 64


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Value of each wanted key in ascending `keys`, 0 where it is missing."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class Prices:
    """Values of known windows, found through a table of hashes."""

    BITS = 22

    def __init__(self, windows: np.ndarray, values: np.ndarray):
        order = np.argsort(windows)
        self.windows, self.values = windows[order], values[order]
        self.places = np.zeros(1 << self.BITS, np.int32)
        self.places[self._slot(self.windows)] = np.arange(len(windows))

    def _slot(self, windows: np.ndarray) -> np.ndarray:
        return windows.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.BITS)

    def of(self, windows: np.ndarray) -> np.ndarray:
        at = self.places[self._slot(windows)]
        clash = np.flatnonzero(self.windows[at] != windows)
        at[clash] = np.searchsorted(self.windows, windows[clash])
        return self.values[at]


@dataclass
class Contexts:
    """All contexts of one length with what followed them."""

    seen: np.ndarray  # context and following byte as one number, ascending
    counts: np.ndarray
    contexts: np.ndarray  # ascending
    totals: np.ndarray  # occurrences per context
    kinds: np.ndarray  # different following bytes per context
    excluded: np.ndarray  # occurrences of these bytes after the context one byte shorter

    @classmethod
    def build(cls, windows: np.ndarray, counts: np.ndarray, length: int, shorter: Contexts | None) -> Contexts:
        seen, at = np.unique(windows & (256 ** (length + 1) - 1), return_inverse=True)
        counts = np.bincount(at, counts, len(seen))
        contexts, at = np.unique(seen >> 8, return_inverse=True)
        below = _find(shorter.seen, shorter.counts, seen & (256**length - 1)) if shorter else np.zeros(len(seen))
        sums = [np.bincount(at, w, len(contexts)) for w in (counts, np.ones(len(seen)), below)]
        return cls(seen, counts, contexts, *sums)


def grow(levels: list[Contexts], windows: np.ndarray, counts: np.ndarray, upto: int) -> list[Contexts]:
    """`levels` (contexts of length 0, 1, ...) continued with lengths up to `upto`."""
    levels = list(levels)
    for length in range(len(levels), upto + 1):
        levels.append(Contexts.build(windows, counts, length, levels[-1] if levels else None))
    return levels


def price(levels: list[Contexts], windows: np.ndarray) -> np.ndarray:
    """log10 probability of each window's last byte after the bytes before it."""
    value = np.zeros(len(windows))
    open_ = np.ones(len(windows), bool)
    excluded = ruled_out = np.zeros(len(windows))
    for length in range(len(levels) - 1, -1, -1):
        level, code = levels[length], windows & (256 ** (length + 1) - 1)
        context = code >> 8
        known = _find(level.contexts, level.kinds, context)
        total, kinds = _find(level.contexts, level.totals, context) - excluded, known - ruled_out
        count = _find(level.seen, level.counts, code)
        hit = open_ & (count > 0)
        value[hit] += np.log10((2 * count[hit] - 1) / (2 * total[hit]))
        open_ &= ~hit
        escaped = open_ & (kinds > 0)
        value[escaped] += np.log10(kinds[escaped] / (2 * total[escaped]))
        excluded, ruled_out = _find(level.contexts, level.excluded, context), known
    value[open_] -= np.log10(np.maximum(SYMBOLS - ruled_out[open_], 1))
    return value


def windows_of(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows that end at each byte and end mark of `texts`, with the number of their text."""
    padded = np.frombuffer(b"".join(END * ORDER + text + END for text in texts), np.uint8)
    starts = np.cumsum([0] + [len(text) + ORDER + 1 for text in texts[:-1]])
    for low in range(ORDER, len(padded), _STEP):
        high = min(low + _STEP, len(padded))
        code = np.zeros(high - low, np.int64)
        for back in range(ORDER, -1, -1):
            code <<= 8
            code |= padded[low - back : high - back]
        places = np.arange(low, high)
        owner = np.searchsorted(starts, places, "right") - 1
        predicted = places - starts[owner] >= ORDER
        yield code[predicted], owner[predicted]


def count_windows(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct windows of `texts` with their occurrences, in a few ascending ranges."""
    parts = []
    for code, _ in windows_of(texts):
        windows, counts = np.unique(code, return_counts=True)
        parts.append((windows, counts.astype(np.int32)))
    every = np.sort(np.concatenate([windows[::_SAMPLED] for windows, _ in parts]))
    bounds = np.unique(every[_RANGE // _SAMPLED :: _RANGE // _SAMPLED])
    cuts = [[0, *np.searchsorted(windows, bounds).tolist(), len(windows)] for windows, _ in parts]
    for k in range(len(bounds) + 1):
        own = [(windows[cut[k] : cut[k + 1]], counts[cut[k] : cut[k + 1]]) for (windows, counts), cut in zip(parts, cuts, strict=True)]
        windows, at = np.unique(np.concatenate([w for w, _ in own]), return_inverse=True)
        if len(windows):
            yield windows, np.bincount(at, np.concatenate([c for _, c in own]), len(windows)).astype(np.int64)


def _pack(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of prepared texts; a batch holds only texts to learn from or only others."""
    waiting: dict[bool, tuple[list, list]] = {True: ([], []), False: ([], [])}
    sizes = {True: 0, False: 0}

    def batch(learned: bool, keys: pa.DataType) -> pa.RecordBatch:
        rows, texts = waiting[learned]
        packed = zstandard.compress(END.join(texts))
        columns = [
            pa.array([uuid.uuid4().int >> 65], pa.int64()),
            pa.array([learned]),
            pa.array([rows], pa.list_(keys)),
            pa.array([packed], pa.binary()),
        ]
        waiting[learned], sizes[learned] = ([], []), 0
        return pa.RecordBatch.from_arrays(columns, ["batch", "learned", "keys", "texts"])

    keys = None
    for record in records:
        keys = record.schema.field("keys").type
        for row, text, learned in zip(*(record.column(c) for c in ("keys", "text", "learned")), strict=True):
            learned = bool(learned.as_py())
            prepared = b" ".join(text.as_py().lower().split())
            waiting[learned][0].append(row.as_py())
            waiting[learned][1].append(prepared)
            sizes[learned] += len(prepared) + 1
            if sizes[learned] >= BATCH_BYTES:
                yield batch(learned, keys)
    for learned, (rows, _) in waiting.items():
        if rows:
            yield batch(learned, keys)


def _texts(packed: bytes) -> list[bytes]:
    return zstandard.decompress(packed).split(END)


def _list_items(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct windows and words of each batch; n is 0 where the batch is not learned from."""

    def items(batch: int, learned: bool, windows: pa.Array, words: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(np.full(len(counts), batch)), windows, words, pa.array(counts * learned)]
        return pa.RecordBatch.from_arrays(columns, ["batch", "window", "word", "n"])

    for record in records:
        for batch, learned, packed in zip(*(record.column(c) for c in ("batch", "learned", "texts")), strict=True):
            batch, learned, texts = batch.as_py(), learned.as_py(), _texts(packed.as_py())
            words = Counter({END: len(texts)})
            for text in texts:
                words.update(text.split())
            counts = np.fromiter(words.values(), np.int64, len(words))
            yield items(batch, learned, pa.nulls(len(words), pa.int64()), pa.array(list(words), pa.binary()), counts)
            del words
            for windows, counts in count_windows(texts):
                yield items(batch, learned, pa.array(windows), pa.nulls(len(windows), pa.binary()), counts)


def score_texts(docs: DataFrame, learned: Column, keep: Iterable[str | Column] = ("doc_id",)) -> DataFrame:
    """Score every row of `docs` (text) with a model of the rows where `learned` is true.

    Returns the `keep` columns with n_tokens (words and the end), n_known (those that occur while
    learning), train_tokens, base_score (log10 probability under smoothed word frequencies) and
    score (log10 probability under the byte model).
    """
    rows = docs.select(
        F.struct(*keep).alias("keys"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.coalesce(learned, F.lit(False)).alias("learned"),
    )
    keys = rows.schema["keys"].dataType
    batches = settle(
        rows.mapInArrow(_pack, f"batch bigint, learned boolean, keys array<{keys.simpleString()}>, texts binary"), "text-batches"
    )
    listed = batches.drop("keys").mapInArrow(_list_items, "batch bigint, window bigint, word binary, n bigint")
    counted = settle(
        listed.groupBy("window", "word").agg(F.sum("n").alias("n"), F.collect_list("batch").alias("batches")), "text-items"
    )
    words, windows = counted.where("word is not null"), counted.where("window is not null").drop("word")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    asked = F.explode("batches").alias("batch")
    answers = words.select(asked, F.lit(None).cast("bigint").alias("window"), "word", F.col("n").cast("double").alias("value"))
    priced = windows.join(_price_all(windows), "window")
    answers = answers.union(priced.select(asked, "window", F.lit(None).cast("binary"), "value"))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keys.fields)
    return (
        batches.groupBy("batch")
        .cogroup(answers.groupBy("batch"))
        .applyInArrow(
            _adder(*totals), f"{fields}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
        )
    )


def _price_all(windows: DataFrame) -> DataFrame:
    """(window, value) for every distinct window, branch by branch of the trie."""
    start = F.col("window").bitwiseAND(256 ** (SHORT + 1) - 1)
    # one row per run of SHORT + 1 bytes, so 2**24 at most
    starts = windows.where("n > 0").groupBy(start.alias("start")).agg(F.sum("n").alias("n")).toPandas()
    levels = grow([], starts["start"].to_numpy(np.int64), starts["n"].to_numpy(np.int64), SHORT)
    shared = windows.sparkSession.sparkContext.broadcast(levels)

    def price_branches(group: pa.Table) -> pa.Table:
        codes, counts = (group[c].to_numpy() for c in ("window", "n"))
        learned = counts > 0
        value = price(grow(shared.value, codes[learned], counts[learned], ORDER), codes)
        return pa.table({"window": codes, "value": value})

    groups = windows.count() // GROUP_WINDOWS + 1
    branch = F.shiftright("window", 8).bitwiseAND(256 ** (SHORT + 1) - 1)
    dealt = windows.select("window", "n").groupBy(F.pmod(F.xxhash64(branch), F.lit(groups)))
    return dealt.applyInArrow(price_branches, "window bigint, value double")


def _adder(tokens: int, distinct: int):
    """Function that adds up the answers for the texts of one batch."""
    whole = tokens + 0.5 * (distinct + 1)

    def add(batch: pa.Table, answers: pa.Table) -> pa.Table:
        keys = batch["keys"].combine_chunks().flatten()
        texts = _texts(batch["texts"][0].as_py())
        words = answers.select(["word", "value"]).filter(answers["word"].is_valid())
        chances = np.log10((words["value"].to_numpy() + 0.5) / whole)
        base = dict(zip(words["word"].to_pylist(), chances.tolist(), strict=True))
        unseen = np.log10(0.5 / whole)
        n_tokens, n_known, base_score = [], [], []
        for text in texts:
            own = np.array([base[w] for w in text.split()] + [base[END]])
            n_tokens.append(len(own))
            n_known.append(int((own > unseen).sum()))
            base_score.append(float(own.sum()))
        del base, words
        priced = answers.select(["window", "value"]).filter(answers["window"].is_valid())
        prices = Prices(priced["window"].to_numpy(), priced["value"].to_numpy())
        del priced
        score = np.zeros(len(texts))
        for codes, owner in windows_of(texts):
            score += np.bincount(owner, prices.of(codes), len(texts))
        columns = dict(zip([f.name for f in keys.type], keys.flatten(), strict=True))
        counts = {"n_tokens": n_tokens, "n_known": n_known, "train_tokens": np.full(len(texts), tokens)}
        return pa.table(columns | counts | {"base_score": base_score, "score": score})

    return add
