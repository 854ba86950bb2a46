"""Word and n-gram hashes of whole Arrow text columns with numpy.

Python code that touches every word is slow, so the word-based operators
work on the UTF-8 bytes of many texts at once: a 256-entry table says which
bytes belong to words, prefix sums of a polynomial give each word's 64-bit
hash, and n-grams are combinations of neighbouring word hashes.  All bytes of
a non-ASCII character are at least 0x80, so tables over bytes can state word
patterns that treat non-ASCII characters alike.

Hashes depend only on the words, never on the batch or the machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_R = np.uint64(0x9E3779B97F4A7C13)
_R_INVERSE = np.uint64(pow(int(_R), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POW = _powers(_R, SLICE_BYTES + 1)
_INV = _powers(_R_INVERSE, SLICE_BYTES + 1)

_FOLD = np.arange(256)
_FOLD[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUE = mix((_FOLD + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_EXACT_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

# Words are runs of anything but white space (space, tab to carriage return).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False

# Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class HashedWords:
    """The words of texts ``first`` to ``first + len(counts) - 1`` of a column.

    ``hashes`` holds the words of all texts one after another, ``bounds[i]``
    to ``bounds[i + 1]`` those of the i-th; ``at`` says where in the column's
    bytes each word starts, ``text`` in which text."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    at: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words within a text, and the position
        of each run's first word in ``hashes``."""
        return gram_hashes(self.hashes, self.text, n)


def gram_hashes(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    count = max(0, len(hashes) - n + 1)
    out = hashes[:count].copy()
    for i in range(1, n):
        out = mix(out + np.uint64(i)) + hashes[i:i + count]
    at = np.flatnonzero(text[:count] == text[n - 1:n - 1 + count])
    return mix(out[at] + np.uint64(n)), at


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` neighbouring elements, also of runs that cross
    the end of a text; takes the same time for any ``n``."""
    count = max(0, len(hashes) - n + 1)
    powers, inverse = ((_POW, _INV) if len(hashes) <= SLICE_BYTES else
                       (_powers(_R, len(hashes)), _powers(_R_INVERSE, len(hashes))))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:len(hashes)], out=sums[1:])
    return mix((sums[n:n + count] - sums[:count]) * inverse[:count] + np.uint64(n))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's bounds in them; a
    missing text is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def text_slices(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut texts into runs of about SLICE_BYTES bytes, at least one text each,
    so that temporary arrays stay small."""
    i, n = 0, len(bounds) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + SLICE_BYTES, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def _hash_block(data: np.ndarray, starts_text: np.ndarray, word_bytes: np.ndarray, values: np.ndarray):
    """Word hashes of one block and where in it each word starts."""
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[starts_text] = inside[starts_text]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    before = starts_text[starts_text > 0] - 1
    ends[before] = inside[before]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    n = len(data)
    powers, inverse = (_POW, _INV) if n <= SLICE_BYTES else (_powers(_R, n), _powers(_R_INVERSE, n))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values[data] * powers[:n], out=sums[1:])
    hashes = (sums[ends] - sums[begins]) * inverse[begins]
    return mix(hashes + (ends - begins).astype(np.uint64)), begins


def _cut(data: np.ndarray, at: int, stop: int, word_bytes: np.ndarray) -> int:
    """The end of a block from ``at``: behind the last separator within
    SLICE_BYTES, else behind the first one after them."""
    end = at + SLICE_BYTES
    if end >= stop:
        return stop
    inner = np.flatnonzero(~word_bytes[data[at:end]])
    if len(inner):
        return at + int(inner[-1]) + 1
    while end < stop:
        outer = np.flatnonzero(~word_bytes[data[end:min(end + SLICE_BYTES, stop)]])
        if len(outer):
            return end + int(outer[0]) + 1
        end += SLICE_BYTES
    return stop


def hashed_words(column: pa.Array, word_bytes: np.ndarray = NOT_SPACE, fold_case: bool = True) -> Iterator[HashedWords]:
    """The hashed words of a text column, a few texts at a time; ASCII
    capitals count as small letters unless ``fold_case`` is False."""
    values = _VALUE if fold_case else _EXACT_VALUE
    data, bounds = text_bytes(column)
    for i, j in text_slices(bounds):
        begin, stop = int(bounds[i]), int(bounds[j])
        if stop - begin <= SLICE_BYTES or j - i > 1:
            starts = bounds[i:j] - begin
            hashes, at = _hash_block(data[begin:stop], starts[starts < stop - begin], word_bytes, values)
            yield HashedWords(i, hashes, np.searchsorted(at, bounds[i:j + 1] - begin), at + begin)
            continue
        parts, block = [], begin
        while block < stop:
            end = _cut(data, block, stop, word_bytes)
            hashes, at = _hash_block(data[block:end], np.array([0]), word_bytes, values)
            parts.append((hashes, at + block))
            block = end
        hashes, at = (np.concatenate(p) for p in zip(*parts))
        yield HashedWords(i, hashes, np.array([0, len(hashes)]), at)
