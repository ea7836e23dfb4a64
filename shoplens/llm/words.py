"""Words of whole Arrow text columns, found and hashed with array operations.

A word is a maximal run of digits, ASCII letters and non-ASCII characters; ASCII letters
count in lower case.  In UTF-8 every byte of a non-ASCII character is 0x80 or above, so
words can be found byte by byte without decoding.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE = 1 << 19          # bytes hashed at a time; bounds the working arrays
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[48:58] = IS_WORD[97:123] = IS_WORD[128:] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finaliser)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (np.cumprod(np.concatenate(
                [np.ones(1, np.uint64), np.full(n - 1, x, np.uint64)]))
                for x in (BASE, pow(BASE, -1, 1 << 64)))
        return self.up, self.down


_powers = _Powers()


class Words(NamedTuple):
    """Parallel arrays, one entry per word in text order."""

    row: np.ndarray     # row of the block that holds the word
    start: np.ndarray   # first byte, counted from the start of the block
    end: np.ndarray     # byte after the last
    hash: np.ndarray    # uint64, equal for equal words
    prefix: np.ndarray  # uint64, one column per asked-for prefix length; 0 for shorter words


class Block(NamedTuple):
    """Consecutive rows of a text column."""

    first: int            # first row
    data: np.ndarray      # the rows' UTF-8 bytes, end to end
    offsets: np.ndarray   # where each row starts, and the end


def text_blocks(column: pa.Array | pa.ChunkedArray, size: int = 1 << 20) -> Iterator[Block]:
    """Cut a text column into blocks of about ``size`` bytes; a longer text stands alone."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        lo, hi = offsets[first], offsets[last]
        yield Block(first, data[lo:hi], offsets[first:last + 1] - lo)
        first = last


def find_words(block: Block, prefixes: tuple[int, ...] = ()) -> Words:
    """All words of a block.  Words never reach over the end of a row.  ``prefixes`` asks for
    hashes of each word's first bytes as well."""
    data, offsets = block.data, block.offsets
    breaks = offsets[1:-1]
    parts, at = [], 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data) and IS_WORD[LOWER[data[end - 1]]]:
            end += 1                                 # never cut a word
        low = LOWER[data[at:end]]
        inside = IS_WORD[low]
        before = np.empty_like(inside)
        before[0], before[1:] = False, inside[:-1]
        after = np.empty_like(inside)
        after[-1], after[:-1] = False, inside[1:]
        own = breaks[np.searchsorted(breaks, at, "right"):np.searchsorted(breaks, end)] - at
        before[own] = False
        after[own - 1] = False
        start = np.flatnonzero(inside & ~before)
        stop = np.flatnonzero(inside & ~after) + 1
        up, down = _powers.upto(end - at)
        sums = BYTE_VALUE[low]
        sums *= up[:end - at]
        np.cumsum(sums, out=sums)
        earlier = np.where(start > 0, sums[start - 1], np.uint64(0))
        first = np.zeros((len(start), len(prefixes)), np.uint64)
        for i, n in enumerate(prefixes):
            long = stop - start >= n
            first[long, i] = mix((sums[start[long] + n - 1] - earlier[long]) * down[start[long]] + np.uint64(n))
        parts.append((start + at, stop + at, mix((sums[stop - 1] - earlier) * down[start]), first))
        at = end
    if not parts:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64), np.zeros((0, len(prefixes)), np.uint64))
    start, stop, value, first = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Words(np.searchsorted(offsets, start, "right") - 1, start, stop, value, first)
