"""Vectorised word splitting and hashing over Arrow string columns.

Words are maximal runs of word bytes after lower-casing ``A-Z``. Which bytes are
word bytes is a 256-entry table, so the split is exact for UTF-8 text as long as
all bytes from 0x80 up are on one side of the line. Every word gets a 64-bit hash
of its bytes; work goes through the text in slices of whole documents, so memory
follows the longest document rather than the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_ODD = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
_MASK = (1 << 64) - 1


def _byte_table(separators: str) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators.encode("latin-1"))] = False
    return table


#: Words as runs of anything but ASCII white space.
NON_SPACE = _byte_table(" \t\n\v\f\r")
#: Words as runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = _byte_table(
    "".join(chr(c) for c in range(128) if not (48 <= c <= 57 or 97 <= c <= 122))
)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(which: str, size: int) -> np.ndarray:
    """Powers 0..size-1 of the hash base ('up') or of its inverse ('down')."""
    table = _powers[which]
    if len(table) < size:
        base = _ODD if which == "up" else pow(_ODD, -1, 1 << 64)
        table = np.full(max(size, SLICE_BYTES), base, np.uint64)
        table[0] = 1
        table = _powers[which] = np.multiply.accumulate(table)
    return table


@dataclass
class WordSlice:
    """Words of some consecutive documents of a batch, in text order."""

    first_doc: int  # index of the slice's first document in its batch
    sizes: np.ndarray  # bytes per document
    counts: np.ndarray  # words per document
    hashes: np.ndarray  # uint64 per word
    data: np.ndarray  # the slice's bytes, and each word's place in them
    begin: np.ndarray
    end: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """Index of each document's first word, and the total at the end."""
        return np.concatenate([[0], np.cumsum(self.counts)])


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first document, bytes, document offsets into them) per slice; nulls are empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def hashed_words(texts: pa.Array, word_bytes: np.ndarray, fold: bool = True) -> Iterator[WordSlice]:
    """The hashed words of every text, slice by slice; ``fold`` lower-cases ``A-Z`` first."""
    for first, data, offsets in text_slices(texts):
        data = _LOWER[data] if fold else data
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = word_bytes[data]
        # A word also ends where its document does.
        begins = inside[1:] & ~inside[:-1]
        cuts = offsets[1:-1]
        begins[cuts] = inside[1:][cuts]
        ends = inside[:-1] & ~inside[1:]
        ends[cuts] = inside[:-1][cuts]
        begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power_table("up", len(data))[: len(data)], out=sums[1:])
        hashes = (sums[end] - sums[begin]) * _power_table("down", len(data) + 1)[begin]
        counts = np.diff(np.searchsorted(begin, offsets))
        yield WordSlice(first, np.diff(offsets), counts, mix(hashes ^ (end - begin).astype(np.uint64)), data, begin, end)


def shingles(words: WordSlice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(document index in the slice, shingle hash) of every run of ``width`` words.

    A document with fewer words, but not none, has one shingle: all its words.
    """
    starts, counts, n = words.starts, words.counts, len(words.hashes)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(n) - starts[:-1][owner]
    left = counts[owner] - place  # words from here to the document's end
    hashes = np.full(n, width, np.uint64) if n else np.zeros(0, np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    short = np.minimum(counts, width)[owner]
    for k in range(width):
        hashes = np.where(k < short, mix(hashes * np.uint64(_ODD) + padded[k : k + n]), hashes)
    keep = (left >= width) | ((place == 0) & (counts[owner] < width))
    return owner[keep], hashes[keep]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each range, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
