"""Re-Pair grammar compression of token ids, with random access.

A sequence is compressed by replacing neighbouring pairs that occur more than once with new
symbols, again and again, until every pair is unique.  Each round counts the pairs and replaces
as many as do not overlap; where two would, the more frequent one wins and the other waits for
a later round.  A new symbol's rule is its pair.  With the number of ids that each rule stands
for, any range of the sequence is decoded without the rest.  Pairs never cross the end of a document.

A replacement only makes pairs with its new symbol, so a pair that is unique once stays so.
Rounds therefore look only at pairs that were repeated before and at those around replacements.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SLOT_BITS = 20


class Grammar(NamedTuple):
    first: int  # the first symbol that is a rule; symbols below are ids
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray  # ids that each rule stands for
    symbols: np.ndarray


def _maybe_repeated(at: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leaves out pairs that are alone in their slot of a hash table, which saves sorting them."""
    if len(at) < 1 << 16:
        return at, pairs
    slot = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    shared = np.bincount(slot, minlength=1 << SLOT_BITS)[slot] > 1
    return at[shared], pairs[shared]


def compress(ids: np.ndarray, ends: np.ndarray, first: int) -> tuple[Grammar, np.ndarray]:
    """The grammar of ``ids``, and where documents end among its symbols.

    ``ends`` are the positions behind each document's last id; ``first`` is above all ids.
    """
    n = len(ids)
    # The symbol at each place, and the places of its neighbours; place n stands behind the last one.
    symbols = np.append(ids, 0).astype(np.uint64)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    last = np.zeros(n + 1, bool)
    last[ends[ends > 0] - 1] = True
    last[n - 1 :] = True
    kept, waits = np.ones(n, bool), np.zeros(n, bool)
    weight = np.zeros(n + 1, np.int64)
    left, right, rules = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], 0
    at = np.flatnonzero(~last)  # where pairs begin that may be repeated
    while len(at):
        pairs = symbols[at] << np.uint64(32) | symbols[after[at]]
        at, pairs = _maybe_repeated(at, pairs)
        # In a run of one pair, such as that of a repeated id, every second place may win.
        new_run = np.ones(len(at), bool)
        new_run[1:] = (pairs[1:] != pairs[:-1]) | (after[at[:-1]] != at[1:])
        index = np.arange(len(at))
        even = (index - np.maximum.accumulate(np.where(new_run, index, 0))) % 2 == 0
        known, which = np.unique(pairs, return_inverse=True)
        count = np.bincount(which[even], minlength=len(known))
        repeated = count[which] > 1
        at, which, even = at[repeated], which[repeated], even[repeated]
        weight[at] = np.where(even, count[which] * len(known) + which + 1, 0)
        wins = even & (weight[at] > weight[after[at]]) & (weight[at] > weight[before[at]])
        weight[at] = 0
        used = np.bincount(which[wins], minlength=len(known)) > 1
        wins &= used[which]
        left.append(known[used] >> np.uint64(32))
        right.append(known[used] & np.uint64(0xFFFFFFFF))
        place, gone = at[wins], after[at[wins]]
        symbols[place] = (first + rules + np.cumsum(used) - 1)[which[wins]]
        rules += int(used.sum())
        kept[gone] = False
        last[place] = last[gone]
        after[place] = after[gone]
        before[after[place]] = place
        # The pairs around a replacement are new; others may still be repeated.
        begins = np.concatenate((at[~wins], place, before[place]))
        begins = begins[begins >= 0]
        waits[begins[kept[begins] & ~last[begins]]] = True
        at = np.flatnonzero(waits)
        waits[at] = False
    symbols = symbols[:n][kept]
    left, right = np.concatenate(left), np.concatenate(right)
    lengths = np.ones(rules, np.int64)
    done = 0
    for part_end in _levels(left, right, first):
        part = slice(done, part_end)
        lengths[part] = _length(lengths, left[part], first) + _length(lengths, right[part], first)
        done = part_end
    grammar = Grammar(first, left.astype(np.uint32), right.astype(np.uint32), lengths, symbols.astype(np.uint32))
    return grammar, np.searchsorted(np.cumsum(symbol_lengths(grammar)), ends) + (ends > 0)


def _levels(left: np.ndarray, right: np.ndarray, first: int) -> list[int]:
    """Cuts the rules into runs that only use rules of earlier runs."""
    cuts, done = [], 0
    highest = np.maximum(left, right).astype(np.int64) - first
    while done < len(left):
        later = np.flatnonzero(highest[done:] >= done)
        done = done + int(later[0]) if len(later) else len(left)
        cuts.append(done)
    return cuts


def _length(lengths: np.ndarray, symbols: np.ndarray, first: int) -> np.ndarray:
    rule = symbols.astype(np.int64) - first
    return np.where(rule >= 0, lengths[np.maximum(rule, 0)] if len(lengths) else 1, 1)


def symbol_lengths(grammar: Grammar) -> np.ndarray:
    """How many ids each symbol of the sequence stands for."""
    return _length(grammar.lengths, grammar.symbols, grammar.first)


def expand(grammar: Grammar, symbols: np.ndarray | None = None) -> np.ndarray:
    """The ids that symbols stand for; all of the sequence by default."""
    symbols = grammar.symbols if symbols is None else symbols
    while len(rules := np.flatnonzero(symbols >= grammar.first)):
        size = np.ones(len(symbols), np.int64)
        size[rules] = 2
        at = np.cumsum(size) - size
        rule = symbols[rules] - grammar.first
        symbols = np.repeat(symbols, size)
        symbols[at[rules]] = grammar.left[rule]
        symbols[at[rules] + 1] = grammar.right[rule]
    return symbols


def ids_between(grammar: Grammar, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` (exclusive) of the sequence, expanding only the symbols they lie in."""
    bounds = np.concatenate(([0], np.cumsum(symbol_lengths(grammar))))
    a = int(np.searchsorted(bounds, start, "right")) - 1
    b = int(np.searchsorted(bounds, end, "left"))
    return expand(grammar, grammar.symbols[a:b])[start - bounds[a] : end - bounds[a]] if end > start else grammar.symbols[:0]
