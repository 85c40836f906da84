"""Sequence packing: documents are tokenized and placed into windows of equal length.

Placement is online sum-of-squares packing. An array counts the partly filled windows at
each fill level; a piece goes to the level (or a new window) for which the sum of squared
counts becomes smallest, which keeps the levels varied, so that later pieces find a gap that
fits exactly. Documents longer than a window first fill whole windows; their rest is placed.

Each task packs the rows of its own partition, so nothing is shuffled. Every `ROUND_TOKENS`
tokens the open windows are closed: the emptiest give their tokens to the gaps of the
fullest, and what is left of the last window becomes sequences whose lengths are powers of
two. No sequence needs padding then, at the price of a few cuts per round.

Defined results: a null or empty text is the end token alone; repeated rows are packed once
each; extra columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

WINDOW = 4096
# Tokens held in open windows before they are closed: 32 MB of ids
ROUND_TOKENS = 8 << 20
# Words whose ids a Python worker remembers before it starts over: about 350 MB
WORD_CACHE = 1_800_000

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, sequence_length int"
)

Piece = tuple[int, int, int]  # document, first token, number of tokens


class WordTokenizer:
    """Ids of texts for a byte-pair tokenizer that drops white space and marks word ends.

    Words are then independent of each other. Texts are cut at blanks and line breaks and the
    ids of each part are remembered, which gives the ids of the whole text at a fraction of the
    cost. A new part made of letters and closing punctuation is put together from those two.
    """

    _WORD = re.compile(r"([^\W\d_]+)([.,;:!?*#$%&()\"-]*)")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        suffix = json.loads(definition)["model"]["end_of_word_suffix"]
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._known: dict[str, bytes] = {"": b""}

    def ids(self, text: str) -> bytes:
        """Ids of `text` as little-endian unsigned 32-bit integers."""
        parts = text.replace("\n", " ").split(" ")
        found = list(map(self._known.get, parts))
        if None in found:
            if len(self._known) > WORD_CACHE:
                self._known = {"": b""}
            missing = [i for i, ids in enumerate(found) if ids is None]
            self._learn({parts[i] for i in missing})
            for i in missing:
                found[i] = self._known[parts[i]]
        return b"".join(found)

    def _learn(self, new: set[str]) -> None:
        known, simple, words = self._known, [], set()
        for part in new:
            if match := self._WORD.fullmatch(part):
                simple.append((part, *match.groups()))
                words.update(w for w in match.groups() if w not in known)
            else:
                known[part] = self._encode(part).tobytes()
        if words:
            # one call for all: each word is one run of letters or of marks, so it ends once
            words = list(words)
            ids = self._encode(" ".join(words))
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(words):
                coded, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
                known.update((w, coded[a:b]) for w, a, b in zip(words, cuts, cuts[1:], strict=False))
            else:  # a letter whose lower case has a separate accent, such as a dotted capital I
                known.update((w, self._encode(w).tobytes()) for w in words)
        for part, letters, marks in simple:
            known[part] = known[letters] + known[marks]

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


@cache
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, which Spark keeps for many tasks."""
    return WordTokenizer(definition)


class Packer:
    """Online sum-of-squares packing of pieces into windows of `window` tokens."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(window + 1)]
        self.full: list[list[Piece]] = []

    def add(self, doc: int, tokens: int) -> None:
        """Place a document of `tokens` tokens."""
        rest = tokens % self.window
        self.full += [[(doc, at, self.window)] for at in range(0, tokens - rest, self.window)]
        if rest:
            self._place((doc, tokens - rest, rest))

    def _place(self, piece: Piece) -> None:
        size, window, levels = piece[2], self.window, self.levels
        # levels with a window that has room, the fullest first
        able = np.flatnonzero(levels[: window + 1 - size])[::-1]
        # change of the sum of squares when a window at level h moves to level h + size
        change = 2 * (levels[able + size] - levels[able]) + 2
        if len(able) and able[0] + size == window:
            change[0] -= 1  # the window is full and leaves the array
        best = int(np.argmin(change)) if len(able) else -1
        # a new window only adds one at its level
        level = int(able[best]) if best >= 0 and change[best] <= 2 * levels[size] + 1 else 0
        pieces = []
        if level:
            pieces = self.open[level].pop()
            levels[level] -= 1
        pieces.append(piece)
        if level + size == window:
            self.full.append(pieces)
        else:
            self.open[level + size].append(pieces)
            levels[level + size] += 1

    def close(self) -> list[list[Piece]]:
        """All windows; the open ones are completed from each other, the last is cut to powers of two."""
        left = [(level, pieces) for level in range(self.window) for pieces in self.open[level]]
        spare: list[Piece] = []
        while left:
            fill, pieces = left.pop()
            while fill < self.window and (spare or left):
                if not spare:
                    spare = left.pop(0)[1]
                doc, start, size = spare.pop()
                used = min(size, self.window - fill)
                pieces.append((doc, start, used))
                fill += used
                if used < size:
                    spare.append((doc, start + used, size - used))
            if fill == self.window:
                self.full.append(pieces)
            else:
                self.full += _powers_of_two(pieces, fill)
            if not left and spare:
                left, spare = [(sum(p[2] for p in spare), spare)], []
        done, self.full = self.full, []
        self.levels[:] = 0
        self.open = [[] for _ in range(self.window + 1)]
        return done


def _powers_of_two(pieces: list[Piece], fill: int) -> list[list[Piece]]:
    """The tokens of one window as sequences with the powers of two that add up to `fill`."""
    rest, sequences = pieces[::-1], []
    for bit in range(fill.bit_length() - 1, -1, -1):
        room = fill & (1 << bit)
        sequence = []
        while room:
            doc, start, size = rest.pop()
            used = min(size, room)
            sequence.append((doc, start, used))
            room -= used
            if used < size:
                rest.append((doc, start + used, size - used))
        if sequence:
            sequences.append(sequence)
    return sequences


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int = 2, window: int = WINDOW, round_tokens: int = ROUND_TOKENS
) -> DataFrame:
    """Pieces of the packed documents (doc_id, text), one row each.

    `ids` holds the piece's token ids as little-endian unsigned 32-bit integers; `offset` is
    its place in the sequence and `start` its place in the document. `tokenizer_file` is read
    on the driver and must describe a byte-pair tokenizer that drops white space and marks word ends.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(definition)
        end = np.array([end_id], "<u4").tobytes()
        packer, held, total = Packer(window), [], 0
        # ids of a partition's sequences start at a multiple of 2^40
        next_id = TaskContext.get().partitionId() << 40

        def flush() -> pd.DataFrame:
            nonlocal next_id
            rows = []
            for sequence in packer.close():
                offset, length = 0, sum(p[2] for p in sequence)
                for doc, start, size in sequence:
                    doc_id, ids = held[doc]
                    part = ids[4 * start : 4 * (start + size)]
                    rows.append((doc_id, start, size, part, len(ids) // 4, next_id, offset, length))
                    offset += size
                next_id += 1
            return pd.DataFrame(rows, columns=[f.split()[0] for f in SCHEMA.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = tokenizer.ids(text or "") + end
                packer.add(len(held), len(ids) // 4)
                held.append((doc_id, ids))
                total += len(ids) // 4
                if total >= round_tokens:
                    yield flush()
                    held, total = [], 0
        if held:
            yield flush()

    return docs.select("doc_id", "text").mapInPandas(pack, SCHEMA)
