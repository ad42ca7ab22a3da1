"""Vectorised work on whole Arrow string columns: words, hashes and word n-grams.

The functions read the UTF-8 bytes of many texts at once, straight from the Arrow
buffers, so a task handles millions of words with a few numpy passes instead of a
Python loop over words.  Texts are taken in slices of a few megabytes, which bounds
the memory of a task whatever the number of rows in an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A truth value for each of the 256 bytes: true inside the given ranges, ends included."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


SPACE_BYTES = byte_table((0x09, 0x0D), (0x20, 0x20))
#: Letters and digits of ASCII (after lower-casing) and every character beyond ASCII.
ALNUM_BYTES = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


class Slice(NamedTuple):
    """Some rows of a batch: the rows, the bytes of their texts and where each text begins."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Where words start and end in the bytes; ``offsets[d]`` is the first word of text ``d``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cuts batches into runs of whole texts of about ``limit`` bytes; a null text is an empty one."""
    for batch in batches:
        text = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        buffers = text.buffers()
        offsets = np.frombuffer(buffers[1], np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(buffers[2] or b"", np.uint8)
        first = 0
        while first < len(text):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
            yield Slice(
                batch.slice(first, last - first),
                data[offsets[first] : offsets[last]],
                offsets[first : last + 1] - offsets[first],
            )
            first = last


def binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary value for each run of items between two bounds, holding their raw bytes."""
    offsets = pa.py_buffer((bounds * items.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(items))])


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Maximal runs of word bytes; a run never crosses from one text to the next."""
    inside = word_bytes[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (begins[:-1] | ~before))
    ends = np.flatnonzero(inside & (begins[1:] | ~after)) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64; the longest table made so far is kept."""
    if len(_powers[base]) < n:
        table = np.full(max(n, SLICE_BYTES + (1 << 16)), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of values, whatever its length, from one prefix sum over all of them."""
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * powers(_INVERSE, len(values) + 1)[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span."""
    return run_hashes((_LOWER_VALUES if fold_case else _BYTE_VALUES)[data], starts, ends)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` neighbouring words, one for each position it can start at."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + hashes[i : i + n]
    return mix(total)


def gram_starts(words: Words, size: int) -> np.ndarray:
    """Word positions where a run of ``size`` words fits into the same text."""
    text = words.text_of()
    n = max(0, len(text) - size + 1)
    return np.flatnonzero(text[:n] == text[size - 1 :]) if n else np.zeros(0, np.int64)


def winnow(hashes: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash in every run of ``window`` neighbours with one owner.

    Equal runs select equal relative positions, so two texts that share a run of
    ``window`` hashes share a selected one.
    """
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    n = len(hashes) - window + 1
    least = hashes[:n].copy()
    where = np.zeros(n, np.int64)
    for i in range(1, window):
        smaller = hashes[i : i + n] < least
        np.copyto(least, hashes[i : i + n], where=smaller)
        where[smaller] = i
    full = owner[:n] == owner[window - 1 :]
    chosen = np.zeros(len(hashes), bool)
    chosen[(np.arange(n) + where)[full]] = True
    return np.flatnonzero(chosen)
