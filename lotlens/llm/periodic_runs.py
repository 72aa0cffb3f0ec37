"""Periodic runs of words in texts, found through minimizers at several scales.

A run is a stretch of words that repeats itself at some distance, its period, at
least four times over, and that cannot grow at either end.  Such loops come from
broken pages and from generated text.

Periods up to ``SHORTEST_SCALE // 2`` are found by comparing the words with themselves
at each of these lags.  Longer ones share scales: the scale ``s`` covers periods above
``s / 2`` up to ``s``.  There the runs of ``s`` words are hashed, and of each ``s / 2``
neighbouring hashes the least is noted.  Inside a periodic run the noted positions
repeat at the distance of the period, with nothing equal between them, so two equal
minima that follow each other at such a distance are a seed.  Each seed is extended
to both sides by comparing words, which also makes the result exact.  The work grows
with the length of a text and the logarithm of the longest period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SHORTEST_SCALE = 16
LEAST_REPEATS, LEAST_WORDS = 4, 6

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SLICE_CHARS = 1_000_000  # of texts that are searched together
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RESULT = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(30))


def _long_enough(length, period):
    return length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)


def _at_lag(codes: np.ndarray, lag: int) -> np.ndarray:
    """All runs that repeat at a lag, as rows of (start, end, lag)."""
    same = np.concatenate([[False], codes[lag:] == codes[:-lag], [False]])
    start, end = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
    end = end + lag
    found = _long_enough(end - start, lag)
    return np.stack([start[found], end[found], np.full(found.sum(), lag)], 1)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    rows = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(values.dtype).max).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _seeds(hashes: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of equal minima that follow each other at a period of this scale."""
    bits = np.uint64(len(hashes).bit_length())
    places = np.arange(len(hashes), dtype=np.uint64)
    minima = np.unique(_sliding_minima((hashes >> bits << bits) | places, scale // 2))
    place = (minima & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    distance = np.diff(place)
    good = (minima[1:] >> bits == minima[:-1] >> bits) & (distance > scale // 2) & (distance <= scale)
    return place[:-1][good], distance[good]


def _matching(codes: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from a place on, forward or back, equal those at the lag behind them."""
    count, block = 0, 64
    while True:
        if step > 0:
            a, b = at + count, min(at + count + block, len(codes) - lag)
            same = codes[a:b] == codes[a + lag:b + lag]
        else:
            a, b = max(0, at - count - block), at - count
            same = (codes[a:b] == codes[a + lag:b + lag])[::-1]
        if not same.all():
            return count + int(same.argmin())
        count += len(same)
        if len(same) < block:
            return count
        block *= 2


def find_runs(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs in several sequences that stand one after another.

    ``codes`` holds equal numbers for equal words, ``lengths`` the length of each
    sequence.  Each sequence must end with a number found nowhere else.  Returns rows of
    (start, end, period) in ascending order, with the least period of each run.
    """
    found = [_at_lag(codes, lag) for lag in range(1, min(SHORTEST_SCALE // 2, len(codes) - 1) + 1)]
    places, hashes, width, scale = np.arange(len(codes)), _mixed(codes.view(np.uint64)), 1, SHORTEST_SCALE
    while True:
        long = lengths > LEAST_REPEATS * (scale // 2 + 1)
        if not long.any():
            break
        kept = np.repeat(long, lengths)
        places, hashes, lengths = places[kept], hashes[kept], lengths[long]
        while width < scale:  # a hash that reaches over the end of its sequence is equal to no other
            hashes = _mixed(hashes + np.roll(hashes, -width) * np.uint64(3))
            width *= 2
        place, distance = _seeds(hashes, scale)
        order = np.lexsort((place, distance))
        lag, end = 0, 0
        for seed, period in zip(places[place[order]].tolist(), distance[order].tolist(), strict=True):
            if period == lag and seed < end:
                continue  # in the run found last
            lag, end = period, seed + _matching(codes, seed, period, 1) + period
            start = seed - _matching(codes, seed, period, -1)
            if _long_enough(end - start, period):
                found.append(np.array([[start, end, period]]))
        scale *= 2
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    repeated = np.zeros(len(runs), bool)
    repeated[1:] = (runs[1:, :2] == runs[:-1, :2]).all(1)  # the same run at a multiple of its period
    runs = runs[~repeated]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _slices(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of texts, a bounded number of characters at a time."""
    words, size = [], 0
    for text in texts:
        data = (text.as_py() or "").encode(errors="replace")
        words.append(data.split())  # at ASCII white space
        size += len(data)
        if size >= _SLICE_CHARS:
            yield words
            words, size = [], 0
    if words:
        yield words


def _searched(documents: list[list[bytes]]) -> pa.StructArray:
    counts = np.array([len(words) for words in documents])
    ends = np.cumsum(counts + 1)  # each followed by a code of its own
    codes = np.zeros(ends[-1], np.int64)
    within = np.ones(len(codes), bool)
    within[ends - 1] = False
    codes[within] = np.fromiter((hash(w) for words in documents for w in words), np.int64, counts.sum())
    codes[ends - 1] = np.random.default_rng(13).integers(-1 << 62, 1 << 62, len(ends))
    runs = find_runs(codes, counts + 1)
    owner = np.searchsorted(ends, runs[:, 0], "right")
    starts = runs[:, 0] - (ends - counts - 1)[owner]
    dropped: dict[int, np.ndarray] = {}
    for document, start, length, period in zip(owner.tolist(), starts.tolist(), (runs[:, 1] - runs[:, 0]).tolist(), runs[:, 2].tolist(), strict=True):
        mask = dropped.setdefault(document, np.zeros(counts[document], bool))
        mask[start + period:start + length] = True
    collapsed = [b" ".join(words if i not in dropped else [w for w, gone in zip(words, dropped[i].tolist(), strict=True) if not gone])
                 for i, words in enumerate(documents)]
    offsets = np.searchsorted(owner, np.arange(len(documents) + 1)).astype(np.int32)
    rows = pa.StructArray.from_arrays([pa.array(starts), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], fields=list(_RUN))
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), rows), pa.array(collapsed, pa.binary()).cast(pa.string())],
        ["n_words", "runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """The periodic runs of a text column and the text without their repetitions.

    Words are separated by ASCII white space and numbered from 0.  Returns a struct of
    ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words, by start, then
    period) and ``collapsed``: the words joined by single spaces, with only the first
    period of each run.  A null or empty text has no words and no runs.
    """
    @F.arrow_udf(_RESULT)
    def found(texts: pa.Array) -> pa.Array:
        parts = [_searched(documents) for documents in _slices(texts)]
        return pa.concat_arrays(parts or [_searched([[]]).slice(0, 0)])

    return found(text)
