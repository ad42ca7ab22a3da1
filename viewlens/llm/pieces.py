"""Cutting texts into the pieces that byte-level BPE encodes one by one.

The pattern of the tokenizers is

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Its matches tile a text, so they follow from where the class of the characters
changes: letters, numbers, white space or others.  A text repeats most of its pieces,
and every piece always gets the same ids; so only the different pieces of a slice are
encoded, and whole texts are put together from their ids.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable
from functools import cache

import numpy as np

from viewlens.llm.text import span_hashes

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Characters with the Unicode property White_Space: first and last of each run.
WHITE_SPACE = [(0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
               (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000)]
#: What may follow an apostrophe in a piece of its own.
ENDINGS = [b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"]


@cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    major = "".join(unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1))
    found = np.frombuffer(major.encode(), np.uint8)
    table = np.where(found == ord("L"), LETTER, np.where(found == ord("N"), NUMBER, OTHER)).astype(np.uint8)
    for first, last in WHITE_SPACE:
        table[first : last + 1] = SPACE
    return table


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that each UTF-8 byte belongs to."""
    table = _classes()
    found = table[data]
    lead = np.flatnonzero(data >= 0xC0)
    width = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0).astype(np.int64)
    code = (data[lead] & (0x7F >> width)).astype(np.int64)
    for i in range(1, 4):
        more = width > i
        code[more] = code[more] << 6 | data[lead[more] + i] & 0x3F
    kind = table[code]
    for i in range(4):
        more = width > i
        found[lead[more] + i] = kind[more]
    return found


def split_pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin in the bytes of many texts; each ends where the next begins."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    kind = _byte_classes(data)
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    first = first[:n]
    start = first.copy()
    start[1:] |= kind[1:] != kind[:-1]
    # A run after white space: the last white-space character stands alone, or joins the run if it is a blank.
    runs = np.flatnonzero(start & ~first & (kind != SPACE))
    runs = runs[kind[runs - 1] == SPACE]
    last = runs - 1
    for _ in range(2):
        last = last - ((data[last] & 0xC0) == 0x80)
    start[last] = True
    start[runs[data[runs - 1] == 0x20]] = False
    # A lone apostrophe takes one of the endings from the letters behind it.
    quote = np.flatnonzero((data[:-1] == 0x27) & start[:-1] & start[1:] & ~first[1:] & (kind[1:] == LETTER))
    padded = np.concatenate((data, np.zeros(2, np.uint8)))
    same = np.concatenate((~first, np.zeros(2, bool)))  # still in the text of the byte before
    for ending in ENDINGS:
        at = quote[(padded[quote + 1] == ending[0])]
        if len(ending) == 2:
            at = at[(padded[at + 2] == ending[1]) & same[at + 2]]
        start[at + 1] = False
        after = at + 1 + len(ending)
        start[after[after < n]] = True
    return np.flatnonzero(start)


class PieceEncoder:
    """Encodes whole texts from the ids of their pieces.

    ``encode`` turns a list of different pieces into a list of id arrays.  Pieces seen
    before are remembered, up to ``capacity`` of them; then the memory starts afresh.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[np.ndarray]], capacity: int = 1_000_000):
        self._encode = encode
        self._capacity = capacity
        self._known: dict[int, bytes] = {}

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin, with the end."""
        starts = split_pieces(data, offsets)
        ends = np.append(starts[1:], len(data))
        keys, sample, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        keys = keys.tolist()
        new = [i for i, key in enumerate(keys) if key not in self._known]
        if len(self._known) + len(new) > self._capacity:
            self._known.clear()
            new = range(len(keys))
        if new:
            raw = data.tobytes()
            pieces = [raw[starts[s] : ends[s]] for s in sample[np.array(new)]]
            for i, ids in zip(new, self._encode(pieces), strict=True):
                self._known[keys[i]] = np.asarray(ids, np.uint32).tobytes()
        parts = [self._known[key] for key in keys]
        ids = np.frombuffer(b"".join(parts), np.uint32)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        begins = np.cumsum(sizes) - sizes
        size = sizes[which]
        bounds = np.concatenate(([0], np.cumsum(size)))
        flat = ids[np.repeat(begins[which] - bounds[:-1], size) + np.arange(bounds[-1])]
        return flat, bounds[np.searchsorted(starts, offsets)]
