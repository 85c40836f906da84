"""Benchmark leaks: passages of benchmark items that occur in documents, also lightly edited.

Texts are compared as words (runs of letters and digits, lower case), by edit distance over
words. Three steps find every passage within `MAX_EDITS` edits per word of an item:

1. Windows. An item of n words with at most e edits keeps at least one of any e + 1 of its
   words. Its e + 1 longest and rarest words are its anchors, and each anchor in a document
   proposes the item-sized window that puts the word in its place.
2. Sketches. Windows and items are embedded by CGK random walks, in which edit distance becomes
   Hamming distance: a walk repeats or advances at each step by a random bit of the current word.
   Samples of positions are compared; enough repetitions reach the target recall.
3. Proof. The exact edit distance decides for windows that share a sample with their item.

Items are a small table by nature and go to every task; documents are read once, unshuffled.

Defined results: null and empty texts and items give no rows, and neither do items under
`MIN_WORDS` words, which occur by chance; of repeated rows each is searched; a document has at
most one row per item, its closest passage.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame

MAX_EDITS = 0.2
MIN_WORDS = 5
# Random walks, and position samples per walk; a sample compares SAMPLE_SIZE positions
WALKS = 4
SAMPLES = 12
SAMPLE_SIZE = 2
# Windows embedded at once
BLOCK = 4096
# Windows gathered from documents before they are embedded
HELD = 1 << 16

SCHEMA = "doc_id bigint, item_id bigint, first_word bigint, edits int, similarity double"

_FOLD = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_ODD = np.random.default_rng(11).integers(1 << 62, (1 << 63) - 1, (WALKS, 1 << 16), dtype=np.uint64) | np.uint64(1)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_FOLD).split()


def symbols(words: list[bytes]) -> np.ndarray:
    """Words as numbers; 0 is left for the end of a text."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) | np.uint64(1)


def embed(windows: np.ndarray, walk: int, steps: int) -> np.ndarray:
    """CGK embedding of each row of `windows` (symbols, 0 after the end)."""
    rows, last = np.arange(len(windows)), windows.shape[1] - 1
    at = np.zeros(len(windows), np.int64)
    out = np.empty((len(windows), steps), np.uint64)
    for step in range(steps):
        symbol = windows[rows, np.minimum(at, last)]
        out[:, step] = symbol
        at += (symbol * _ODD[walk, step % _ODD.shape[1]] >> np.uint64(63)).astype(np.int64)
    return out


def edit_distance(item: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """Fewest edits between `item` and any stretch of `region`, and where that stretch ends."""
    columns = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for i, symbol in enumerate(item, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (region != symbol))
        best = np.concatenate(([i], best))
        # insertions run along the row
        row = np.minimum.accumulate(best - columns) + columns
    end = int(np.argmin(row))
    return int(row[end]), end


@dataclass
class Benchmark:
    """Items with their anchors and the samples of their embeddings."""

    ids: list[int]
    items: list[np.ndarray]
    anchors: dict[bytes, list[tuple[int, int]]]

    @classmethod
    def build(cls, rows: Iterable[tuple[int, str | None]]) -> Benchmark:
        texts = [(i, words) for i, text in rows if i is not None and len(words := words_of(text)) >= MIN_WORDS]
        spread = Counter(word for _, words in texts for word in set(words))
        anchors = defaultdict(list)
        for index, (_, words) in enumerate(texts):
            rarest = sorted(range(len(words)), key=lambda p: (-len(words[p]), spread[words[p]], p))
            for place in rarest[: int(MAX_EDITS * len(words)) + 1]:
                anchors[words[place]].append((index, place))
        return cls([i for i, _ in texts], [symbols(w) for _, w in texts], dict(anchors))

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.items), default=0)
        drawn = np.random.default_rng(5).random((SAMPLES, SAMPLE_SIZE))
        # a walk passes n words in about 2 n steps
        self.places = [(drawn * 2 * len(item)).astype(np.int64) for item in self.items]
        self.sketches = [self._sketch(item[None, :], np.array([i])) for i, item in enumerate(self.items)]

    def _sketch(self, windows: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Symbols at the sampled places: one row per window, by walk, sample and place."""
        padded = np.concatenate([windows, np.zeros((len(windows), 1), np.uint64)], axis=1)
        places = np.array([self.places[i] for i in items])
        rows = np.arange(len(windows))[:, None, None]
        walks = [embed(padded, walk, 2 * windows.shape[1])[rows, places] for walk in range(WALKS)]
        return np.stack(walks, axis=1)

    def alike(self, windows: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Which windows share a whole sample with their item."""
        own = np.concatenate([self.sketches[i] for i in items])
        return (self._sketch(windows, items) == own).all(axis=3).any(axis=(1, 2))


def _confirmed(benchmark: Benchmark, texts: list[np.ndarray], found: list[tuple[int, int, int]]) -> Iterator[tuple]:
    """(text, item, first word, edits) of the proposed windows (text, item, start) that hold."""
    by_length = defaultdict(list)
    for window in found:
        # windows of about equal length are embedded together
        by_length[len(benchmark.items[window[1]]).bit_length()].append(window)
    for group in by_length.values():
        for at in range(0, len(group), BLOCK):
            block = group[at : at + BLOCK]
            items = np.array([item for _, item, _ in block])
            width = max(len(benchmark.items[i]) for i in items)
            windows = np.zeros((len(block), width), np.uint64)
            for row, (text, item, start) in enumerate(block):
                part = texts[text][max(start, 0) : start + len(benchmark.items[item])]
                windows[row, : len(part)] = part
            for (text, item, start), alike in zip(block, benchmark.alike(windows, items), strict=True):
                if alike:
                    size = len(benchmark.items[item])
                    slack = int(MAX_EDITS * size)
                    first = max(start - slack, 0)
                    edits, end = edit_distance(benchmark.items[item], texts[text][first : start + size + slack])
                    if edits <= slack:
                        yield text, item, max(first + end - size, 0), edits


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document (doc_id, text) and benchmark item (item_id, text) that it holds."""
    rows = [(r["item_id"], r["text"]) for r in items.select("item_id", "text").toLocalIterator()]
    shared = docs.sparkSession.sparkContext.broadcast(rows)

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        benchmark = Benchmark.build(shared.value)
        anchors = benchmark.anchors

        def leaks(ids: list[int], texts: list[np.ndarray], found: list[tuple[int, int, int]]) -> pd.DataFrame:
            best: dict[tuple[int, int], tuple[int, int]] = {}
            for text, item, first, edits in _confirmed(benchmark, texts, found):
                best[text, item] = min(best.get((text, item), (edits, first)), (edits, first))
            return pd.DataFrame(
                [
                    (ids[text], benchmark.ids[item], first, edits, 1 - edits / len(benchmark.items[item]))
                    for (text, item), (edits, first) in best.items()
                ],
                columns=[f.split()[0] for f in SCHEMA.split(", ")],
            )

        for batch in batches:
            ids, texts, found = [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = words_of(text)
                if anchors.keys().isdisjoint(words):
                    continue
                seeds = {(i, at - place) for at, w in enumerate(words) if w in anchors for i, place in anchors[w]}
                found += [(len(ids), item, start) for item, start in seeds]
                ids.append(doc_id)
                texts.append(symbols(words))
                if len(found) >= HELD:
                    yield leaks(ids, texts, found)
                    ids, texts, found = [], [], []
            yield leaks(ids, texts, found)

    return docs.select("doc_id", "text").mapInPandas(search, SCHEMA)
