"""Words, word hashes and word windows of whole Arrow string columns, in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Texts are handled as one byte buffer, so no Python object is made per word. Hashes are 64
bits, equal in every process, and depend only on the bytes of the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WORD = np.uint64(0xD1342543DE82EF95)
_WORD_INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Texts are taken in slices of about this many bytes, so that the numpy arrays stay small.
SLICE_BYTES = 1 << 20

_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.cumprod(have, out=have)
        _powers[int(base)] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some consecutive texts.

    ``data`` is the texts' bytes; ``starts`` and ``ends`` are byte positions of each word in it;
    ``first`` has, per text, the number of its first word, and one more entry at the end.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(self.data)), out=sums[1:])
        own = (sums[self.ends] - sums[self.starts]) * powers(_BASE_INVERSE, len(self.data) + 1)[self.starts]
        return mix(own)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive word hashes, text borders ignored."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(_WORD, len(hashes)), out=sums[1:])
    return mix((sums[width:] - sums[:n]) * powers(_WORD_INVERSE, n))


def split_words(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> Words:
    """Find the words of the texts that lie in ``data`` between consecutive ``offsets`` (from 0)."""
    inside = ~space[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | border[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | border[1:-1]
    at = np.flatnonzero(starts)
    return Words(data, at, np.flatnonzero(ends) + 1, np.searchsorted(at, offsets))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its texts; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]] if len(column) else data[:0], offsets - offsets[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``size`` bytes.

    Yields the first and last row (exclusive), the bytes and the offsets within them.
    """
    data, offsets = text_bytes(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def pieces(column: pa.Array, width: int, step: int = 1, space: np.ndarray = SPACE, size: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, Words]]:
    """The words of a string column for about ``size`` bytes at a time; longer texts come in pieces.

    Yields, for each text or piece, its row and how many of its words count as begun there, and the
    words. A piece is continued at the first multiple of ``step`` whose run of ``width`` words it does
    not hold, so that every such run lies whole in one piece and begins in the part that counts there.
    """
    for low, high, data, offsets in slices(column, size):
        if len(data) <= 2 * size:
            words = split_words(data, offsets, space)
            yield np.arange(low, high), words.counts, words
            continue
        for row, begin, end in zip(range(low, high), offsets.tolist(), offsets[1:].tolist()):
            take = size
            while begin < end:
                stop = min(end, begin + take)
                # Up to the next byte that is no part of a word.
                while stop < end and not space[data[stop]]:
                    stop += 1
                words = split_words(data[begin:stop], np.array([0, stop - begin]), space)
                count = len(words.starts)
                fresh = count if stop == end else max(0, (count - width) // step + 1) * step
                if stop < end and not 0 < fresh < count:
                    take *= 2
                    continue
                yield np.array([row]), np.array([fresh]), words
                begin = end if stop == end else begin + int(words.starts[fresh])
