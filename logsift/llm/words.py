"""Words of many texts at once, as numbers."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text read at once; a longer text is read alone
CHUNK_BYTES = 2 << 20


class Words(NamedTuple):
    """Words of a list of pieces, in order."""

    known: pa.Array  # the distinct words
    ids: np.ndarray  # place in `known` of each word
    lengths: np.ndarray  # words per piece


def number_words(pieces: list[bytes]) -> Words:
    """Words of `pieces` between white space."""
    lists = [piece.split() for piece in pieces]
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    coded = pa.array(chain.from_iterable(lists), pa.binary()).dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), lengths)


def chunks(texts: list[bytes]) -> Iterator[slice]:
    """Slices of `texts` that hold about CHUNK_BYTES each."""
    start = size = 0
    for at, text in enumerate(texts):
        if size and size + len(text) > CHUNK_BYTES:
            yield slice(start, at)
            start, size = at, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
