"""Words of many texts at once, as numpy arrays.

Operators that look at every word run inside ``mapInArrow``. These helpers
find and hash the words of a whole Arrow batch with array operations, without
a Python object per word, in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: space and the controls tab to carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes outside runs of letters. Bytes from 0x80 belong to letters of UTF-8 texts.
NON_LETTERS = np.ones(256, dtype=bool)
NON_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)[_LOWER]


class Texts(NamedTuple):
    """UTF-8 bytes of consecutive texts and where each starts (one more offset than texts)."""
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Where words start and end in the bytes, and the index of each text's first word."""
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with about ``max_bytes`` of text each; a longer text is a part by itself."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > max_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < batch.num_rows:
        yield batch.slice(start)
    pa.default_memory_pool().release_unused()  # workers live on between stages


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(raw[at[0]:at[-1]], at - at[0])


def words_of(texts: Texts, separators: np.ndarray = SPACES) -> Words:
    """Maximal runs of bytes that are not separators; no word crosses texts."""
    data, offsets = texts
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts_here = inside[1:-1] & ~inside[:-2]
    starts_here[edges] = inside[1:-1][edges]
    ends_here = inside[1:-1] & ~inside[2:]
    lasts = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends_here[lasts] = inside[1:-1][lasts]
    starts = np.flatnonzero(starts_here)
    return Words(starts, np.flatnonzero(ends_here) + 1, np.searchsorted(starts, offsets))


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 to ``length`` of the base, and their inverses modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(length + 1, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_spans(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, equal for spans that differ in the case of A-Z only."""
    powers, inverses = _powers(1 << max(20, int(len(texts.data)).bit_length()))
    sums = np.zeros(len(texts.data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[texts.data] * powers[:len(texts.data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def shingles_of(texts: Texts, width: int) -> list[np.ndarray]:
    """Each text's distinct hashes of ``width`` consecutive words, sorted.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    words = words_of(texts)
    hashes = hash_spans(texts, words.starts, words.ends)
    factors = np.random.default_rng(11).integers(0, 2**63, width, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    runs = sum(padded[k:k + len(hashes)] * factors[k] for k in range(width))
    runs = mix(runs + np.uint64(width)) if len(hashes) else hashes
    sets = []
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if last - first >= width:
            sets.append(np.unique(runs[first:last - width + 1]))
        elif last > first:
            short = sum((hashes[first + k:first + k + 1] * factors[k] for k in range(last - first)), np.zeros(1, np.uint64))
            sets.append(mix(short + np.uint64(last - first)))
        else:
            sets.append(hashes[:0])
    return sets
