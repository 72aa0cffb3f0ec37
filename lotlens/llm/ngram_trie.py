"""A compact trie of word pairs: Elias-Fano levels, monotone pointers, quantised values.

The first level holds the words, the second the words that came before each of them.
Both are ascending integers in Elias-Fano code: the low bytes of each value stand in an
array, the rest in a bit vector of about two bits a value.  To make the second level
ascend, the contexts of a word are stored relative to the last value of the word before;
pointers, ascending too, tell where each word's contexts begin.  All arrays are flat, so
they take little memory and are read in place.  All searches work on many queries at once.
"""

from __future__ import annotations

import numpy as np

STEP = 1_000  # quantised values are thousandths

_WIDTHS = (32, 16, 8, 4, 2, 1)
_AT_ONCE = 1 << 18  # pairs that are searched together


def _select(words: np.ndarray, before: np.ndarray, i: np.ndarray, ones: bool) -> np.ndarray:
    """Positions of the i-th one or zero bits; ``before`` counts them ahead of each 64-bit word."""
    word = np.searchsorted(before, i, "right") - 1
    rank, bits, place = i - before[word], words[word] if ones else ~words[word], word * 64
    for width in _WIDTHS:
        low = bits & np.uint64((1 << width) - 1)
        count = np.bitwise_count(low).astype(np.int64)
        beyond = rank >= count
        place += beyond * width
        rank -= beyond * count
        bits = np.where(beyond, bits >> np.uint64(width), low)
    return place


class Ascending:
    """Ascending non-negative integers below 2**63 in Elias-Fano code."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.n, greatest = len(values), int(values[-1]) if len(values) else 0
        self.low_bytes = -(-(greatest // max(1, self.n)).bit_length() // 8)
        self.low = values.view(np.uint8).reshape(-1, 8)[:, :self.low_bytes].copy()
        high = (values >> np.uint64(8 * self.low_bytes)).astype(np.int64)
        self.greatest_high = greatest >> 8 * self.low_bytes
        bits = np.zeros(-(-(self.n + self.greatest_high + 2) // 64) * 64, np.uint8)
        bits[high + np.arange(self.n)] = 1
        self.high = np.packbits(bits, bitorder="little").view(np.uint64)
        ones = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)
        self.ones = np.concatenate([[0], ones[:-1]])
        self.zeros = np.arange(len(self.high)) * 64 - self.ones

    def _low(self, i: np.ndarray) -> np.ndarray:
        whole = np.zeros((len(i), 8), np.uint8)
        whole[:, :self.low_bytes] = self.low[i]
        return whole.view(np.uint64).ravel()

    def at(self, i: np.ndarray) -> np.ndarray:
        """The values at positions."""
        high = _select(self.high, self.ones, i, True) - i
        return high.astype(np.uint64) << np.uint64(8 * self.low_bytes) | self._low(i)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The position of each value, or -1 where it is not in the sequence."""
        values = values.astype(np.uint64)
        high = (values >> np.uint64(8 * self.low_bytes)).astype(np.int64)
        inside = np.minimum(high, self.greatest_high)
        end = _select(self.high, self.zeros, inside, False) - inside
        start = np.where(inside > 0, _select(self.high, self.zeros, np.maximum(inside - 1, 0), False) - inside + 1, 0)
        low = values & np.uint64((1 << 8 * self.low_bytes) - 1)
        last = end.copy()
        while (open_ := np.flatnonzero(start < end)).size:  # successor search among values with equal high parts
            middle = (start[open_] + end[open_]) // 2
            less = self._low(middle) < low[open_]
            start[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]
        found = np.flatnonzero((start < last) & (high == inside))
        found = found[self._low(start[found]) == low[found]]
        out = np.full(len(values), -1)
        out[found] = start[found]
        return out


class PairTrie:
    """Values of words and of (word, context) pairs.

    ``words`` ascend and are below 2**63; ``owner`` (a position in ``words``) and ``context``
    (32 bits) describe the pairs, in ascending order of both.
    """

    def __init__(self, words: np.ndarray, word_values: np.ndarray, owner: np.ndarray, context: np.ndarray, pair_values: np.ndarray):
        ends = np.searchsorted(owner, np.arange(len(words)), "right")
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        last = np.where(ends > starts, context[np.maximum(ends, 1) - 1].astype(np.int64) + 1 if len(context) else 0, 0)
        base = np.concatenate([[0], np.cumsum(last)])[:-1]
        self.words, self.pointers = Ascending(words), Ascending(np.concatenate([starts, [len(owner)]]))
        self.contexts = Ascending(base[owner] + context.astype(np.int64))
        self.word_values, self.pair_values = (np.rint(v * STEP).astype(np.uint16) for v in (word_values, pair_values))

    def look_up(self, words: np.ndarray, owner: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The positions of words (-1: unknown), their values, and those of pairs, 0 where unknown.

        ``owner`` gives the position in ``words`` of each pair's word.
        """
        node = self.words.find(words)
        known = np.maximum(node, 0)
        value = np.where(node >= 0, self.word_values[known], 0) / STEP if len(self.word_values) else np.zeros(len(words))
        if not len(self.pair_values):
            return node, value, np.zeros(len(owner))
        start, end = self.pointers.at(known).astype(np.int64), self.pointers.at(known + 1).astype(np.int64)
        base = np.where(start > 0, self.contexts.at(np.maximum(start - 1, 0)).astype(np.int64) + 1, 0)
        end[node < 0] = 0
        more = np.zeros(len(owner))
        for at in range(0, len(owner), _AT_ONCE):
            own = owner[at:at + _AT_ONCE]
            place = self.contexts.find(base[own] + context[at:at + _AT_ONCE].astype(np.int64))
            found = np.flatnonzero((place >= start[own]) & (place < end[own]))
            more[at + found] = self.pair_values[place[found]] / STEP
        return node, value, more
