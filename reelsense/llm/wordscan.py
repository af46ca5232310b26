"""Words, word hashes and n-gram hashes of many texts at once.

Texts arrive as Arrow string columns.  Their UTF-8 bytes are scanned with
numpy, so cost per word is a few machine operations and memory is bounded by
the chunk size, whatever the length of a batch.  A word is a maximal run of
bytes outside ``separators``; as separators are ASCII, characters of more than
one byte are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITESPACE = b"\t\n\x0b\x0c\r "
CHUNK_BYTES = 2_000_000

_U = np.uint64
_BASE = 0x9E6C63D0876A68E5 | 1
_SPAN = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser, so that every bit of a hash depends on every input bit."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & (2**64 - 1), dtype=_U)
    steps[0] = 1
    return np.cumprod(steps, dtype=_U)


_POWERS = _powers(_BASE, _SPAN + 1)
_INVERSES = _powers(pow(_BASE, -1, 2**64), _SPAN + 1)


@dataclass
class Words:
    """Words of consecutive texts: byte spans, hashes, and where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The index of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes: first row, end row, bytes, offsets.

    A null is an empty text.  One text longer than the limit is a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offset_buffer, value_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(value_buffer, dtype=np.uint8) if value_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        end = min(end, n)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def fold_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; other characters stay as they are."""
    upper = (data >= 65) & (data <= 90)
    return data + (upper * np.uint8(32)).astype(np.uint8)


def word_mask(separators: bytes) -> np.ndarray:
    """For each byte value, whether it belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, from running sums over stretches of bounded length."""
    out = np.empty(len(start), dtype=_U)
    at = 0
    while at < len(start):
        origin = int(start[at])
        stop = max(at + 1, int(np.searchsorted(end, origin + _SPAN, side="right")))
        if end[at] - origin > _SPAN:
            out[at] = _long_hash(data[origin : end[at]])
            at += 1
            continue
        length = int(end[stop - 1]) - origin
        sums = np.zeros(length + 1, dtype=_U)
        np.cumsum(_BYTE_VALUES[data[origin : origin + length]] * _POWERS[:length], out=sums[1:])
        a, b = start[at:stop] - origin, end[at:stop] - origin
        out[at:stop] = (sums[b] - sums[a]) * _INVERSES[a]
        at = stop
    return mix(out + (end - start).astype(_U) * _U(0xD6E8FEB86659FD93))


def _long_hash(span: np.ndarray) -> int:
    """The same value as for a short span, for one longer than a stretch."""
    total, scale = 0, 1
    for i in range(0, len(span), _SPAN):
        part = span[i : i + _SPAN]
        total += scale * int(np.sum(_BYTE_VALUES[part] * _POWERS[: len(part)], dtype=_U))
        scale = scale * int(_POWERS[_SPAN]) % 2**64
    return total % 2**64


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, cuts: np.ndarray | None = None) -> Words:
    """The words of the texts that ``offsets`` mark in ``data``; a word also ends at each of the places ``cuts``."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    bounds = offsets[:-1][np.diff(offsets) > 0]
    begins[bounds] = inside[bounds]
    if cuts is not None:
        begins[cuts] = True
    start = np.flatnonzero(begins)
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    cut = offsets[1:]
    cut = cut[cut > 0]
    ends[cut] = inside[cut - 1]
    if cuts is not None:
        ends[cuts] = True
    end = np.flatnonzero(ends)
    return Words(start, end, span_hashes(data, start, end), np.searchsorted(start, offsets))


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``n`` words, and where each text's runs begin.

    A text of fewer words, but not none, has its whole sequence as one run.
    """
    counts = words.counts
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(sizes)])
    # A run begins at every word, also where it reaches into the next text; those are left out below.
    runs = np.full(len(words.hashes), n, dtype=_U)
    for k in range(n):
        runs[: max(0, len(runs) - k)] = _next_hash(runs[: max(0, len(runs) - k)], words.hashes[k:])
    short = np.flatnonzero((counts > 0) & (counts < n))
    whole = np.full(len(short), n, dtype=_U)
    for k in range(n - 1):
        here = counts[short] > k
        whole[here] = _next_hash(whole[here], words.hashes[words.first[short[here]] + k])
    runs[words.first[short]] = whole
    return runs[np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], sizes)], first


def _next_hash(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(hashes * _U(0x9FB21C651E98DF25) + words)


def order_within(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The order by ``owner``, numbers from 0, then by hash.

    One sort of a key of both does it, unless two hashes of an owner differ in their last bits only.
    """
    bits = int(owner.max(initial=0)).bit_length()
    order = np.argsort(owner.astype(_U) << _U(64 - bits) | hashes >> _U(bits) if bits else hashes)
    sorted_, own = hashes[order], owner[order]
    if np.any((sorted_[1:] < sorted_[:-1]) & (own[1:] == own[:-1])):
        return np.lexsort((hashes, owner))
    return order
