"""Byte-level BPE encoding and decoding by a vocabulary of ranks.

A text is cut by the split pattern; the bytes of each match are merged pair by
pair, the pair of the lowest rank first, the leftmost of equals first.  Pairs
wait in a queue with buckets by rank.  A bitmap marks the buckets in use, so that
finding the lowest bit set gives the next one, and a bucket holds positions in the
linked list of parts.  Merging leaves entries of pairs that no longer exist; they
are skipped when their turn comes.

Matches do not affect each other, so many of them share one queue.  Those of usual
length are merged together: a bucket spans many ranks, and each turn merges the
lowest pair of every match in it at once.  A long match takes a queue with one
bucket for each rank and a second level of bits, where the work for n bytes grows
with n, not with its square.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.chunks import PieceEncoder, id_lists
from lotlens.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_GROUP_BITS = 8
_BUCKET_BITS = 10
_PLACE_BITS, _RANK_BITS = 22, 21  # of a pair's place in its order; the rest is the number of its match
_LONG_WORD = 256  # bytes
_WORDS_TOGETHER = 16_000  # short matches that share a queue; their places fit the bits above
_SLOT_BITS = 20
_SLICE = 500  # texts that are encoded at once
_CACHED_PIECES = 600_000
_LONGEST_SPACE = 10_000
_LONG_SPACE = regex.compile(r"\s{%d}" % _LONGEST_SPACE)


class RankQueue:
    """Positions by rank; the lowest rank comes first."""

    __slots__ = ("buckets", "groups", "used")

    def __init__(self):
        self.buckets: dict[int, list[int]] = {}
        self.groups: dict[int, int] = {}
        self.used = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            bucket.append(position)
            return
        self.buckets[rank] = [position]
        group = rank >> _GROUP_BITS
        self.groups[group] = self.groups.get(group, 0) | 1 << (rank & ((1 << _GROUP_BITS) - 1))
        self.used |= 1 << group

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank and its positions, ascending."""
        group = (self.used & -self.used).bit_length() - 1
        bits = self.groups[group]
        rank = group << _GROUP_BITS | (bits & -bits).bit_length() - 1
        bits &= bits - 1
        self.groups[group] = bits
        if not bits:
            self.used &= self.used - 1
        return rank, sorted(self.buckets.pop(rank))


def merge_words(words: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """The ids of each of several matches of the split pattern.

    All matches lie in one buffer, each followed by a byte that no part reaches
    over, and share one queue.
    """
    text = b"\n".join(words) + b"\n"
    n, rank_of = len(text), ranks.get
    end = list(range(1, n + 1))  # of the part that starts here; 0 at the byte behind a match
    before = list(range(-1, n - 1))  # start of the part before; -1 at the start of a match
    starts, at = [], 0
    for word in words:
        starts.append(at)
        before[at] = -1
        at += len(word) + 1
        end[at - 1] = 0
    pair: list[int | None] = [rank_of(text[i:i + 2]) if e and end[e] else None for i, e in enumerate(end)]
    queue = RankQueue()
    for i, rank in enumerate(pair):
        if rank is not None:
            queue.push(rank, i)
    while queue.used:
        rank, positions = queue.pop()
        for k, i in enumerate(positions):
            if pair[i] != rank:
                continue
            right = end[i]
            stop = end[i] = end[right]
            pair[right] = None
            lower = False
            after = end[stop]
            if after:
                before[stop] = i
                pair[i] = new = rank_of(text[i:after])
                if new is not None:
                    queue.push(new, i)
                    lower = new < rank
            else:
                pair[i] = None
            left = before[i]
            if left >= 0:
                pair[left] = new = rank_of(text[left:stop])
                if new is not None:
                    queue.push(new, left)
                    lower = lower or new < rank
            if lower:  # its turn comes before the rest of this bucket
                for later in positions[k + 1:]:
                    queue.push(rank, later)
                break
    out = []
    for i in starts:
        ids = []
        while end[i]:
            ids.append(ranks[text[i:end[i]]])
            i = end[i]
        out.append(ids)
    return out


class PairRanks:
    """The rank of what two tokens make together, for many pairs at once; -1 where they make none."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 2
        self.none = self.size - 1  # stands between matches and makes a token with nothing
        halves = ((ranks.get(t[:i]), ranks.get(t[i:]), rank) for t, rank in ranks.items() for i in range(1, len(t)))
        pairs = sorted((a * self.size + b, rank) for a, b, rank in halves if a is not None and b is not None)
        self.pairs, self.ranks = np.array([*pairs, (-1, -1), (-1, -1)], np.int64).T.copy()
        slots = self._slot(self.pairs[:-2])
        self.slots = np.full(1 << _SLOT_BITS, -1, np.int32)
        self.slots[slots] = np.arange(len(slots))
        self.slots[np.bincount(slots, minlength=1 << _SLOT_BITS) > 1] = -2  # several pairs: these are searched for
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int64)

    @staticmethod
    def _slot(pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * self.size + right
        at = self.slots[self._slot(pairs)]
        shared = np.flatnonzero(at == -2)
        at[shared] = np.searchsorted(self.pairs[:-2], pairs[shared])
        return np.where(self.pairs[at] == pairs, self.ranks[at], -1)


def merge_together(words: list[bytes], pair_ranks: PairRanks) -> list[bytes]:
    """The ids of each of many short matches, as little-endian int32; each turn merges one pair in every match of a bucket."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    behind = np.cumsum(lengths)  # the place behind each match; the first is at 1
    token = np.append(pair_ranks.none, pair_ranks.bytes[np.frombuffer(b"\n".join([*words, b""]), np.uint8)])
    token[behind] = pair_ranks.none
    word = np.append(0, np.repeat(np.arange(len(words)), lengths)) << _PLACE_BITS + _RANK_BITS
    after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
    pair = np.append(pair_ranks(token[:-1], token[1:]), -1)
    buckets: dict[int, list[np.ndarray]] = {}
    used, places = 0, np.flatnonzero(pair >= 0)
    while used or len(places):
        if len(places):
            bucket = (pair[places] >> _BUCKET_BITS).astype(np.uint16)
            order = np.argsort(bucket, kind="stable")
            bucket, places = bucket[order], places[order]
            cuts = np.flatnonzero(bucket[1:] != bucket[:-1]) + 1
            for b, some in zip(bucket[np.append(0, cuts)].tolist(), np.split(places, cuts)):
                buckets.setdefault(b, []).append(some)
                used |= 1 << b
        lowest = (used & -used).bit_length() - 1
        used &= used - 1
        places = np.concatenate(buckets.pop(lowest))
        places = places[pair[places] >> _BUCKET_BITS == lowest]
        # By match, rank and place; the first of each match is merged and the others wait.
        keys = np.sort(word[places] | pair[places] << _PLACE_BITS | places)
        places, match = keys & (1 << _PLACE_BITS) - 1, keys >> _PLACE_BITS + _RANK_BITS
        first = np.diff(match, prepend=-1) != 0
        left, waiting = places[first], places[~first]
        right, merged = after[left], pair[left]
        stop, start = after[right], before[left]
        token[left], token[right], pair[right] = merged, -1, -1
        after[left], before[stop] = stop, left
        changed = np.concatenate([left, start])
        pair[changed] = pair_ranks(np.concatenate([merged, token[start]]), np.concatenate([token[stop], merged]))
        places = np.concatenate([changed, waiting])
        places = places[pair[places] >= 0]
    kept = (token >= 0) & (token != pair_ranks.none)
    ids, ends = token[kept].astype("<i4").tobytes(), (4 * np.cumsum(kept)[behind]).tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends)]


def read_ranks(data: bytes) -> dict[bytes, int]:
    """The vocabulary in a rank file: one base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def encode_words(words: list[str], ranks: dict[bytes, int], pair_ranks: PairRanks) -> list[bytes]:
    """The ids of each match, as little-endian int32."""
    data = [word.encode() for word in words]
    out = [b"" if rank is None else rank.to_bytes(4, "little") for rank in map(ranks.get, data)]
    rest = [i for i, ids in enumerate(out) if not ids]
    short = [i for i in rest if len(data[i]) <= _LONG_WORD]
    for at in range(0, len(short), _WORDS_TOGETHER):
        some = short[at:at + _WORDS_TOGETHER]
        for i, ids in zip(some, merge_together([data[i] for i in some], pair_ranks), strict=True):
            out[i] = ids
    if len(short) < len(rest):
        for i in rest:
            if len(data[i]) > _LONG_WORD:
                out[i] = array("i", merge_words([data[i]], ranks)[0]).tobytes()
    return out


def _is_word(piece: str) -> bool:
    """Whether a piece is letters behind one space or none, which ``SPLIT_PATTERN`` matches as a whole."""
    return piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha())


@functools.lru_cache(maxsize=2)
def _encoder(data: bytes, pattern: str) -> PieceEncoder:
    ranks, split = read_ranks(data), regex.compile(pattern)
    pair_ranks = PairRanks(ranks)

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        whole = set(filter(_is_word, pieces)) if pattern == SPLIT_PATTERN else set()
        matches = {p: split.findall(p) for p in pieces if p not in whole}
        words = list(whole.union(*matches.values()))
        known = dict(zip(words, encode_words(words, ranks, pair_ranks), strict=True))
        return [known[p] if p in whole else b"".join([known[m] for m in matches[p]]) for p in pieces]

    return PieceEncoder(encode_pieces, "int32", _CACHED_PIECES)


@functools.lru_cache(maxsize=2)
def _token_bytes(data: bytes) -> pa.Array:
    """The bytes of each id; null for one without a token."""
    tokens = {rank: token for token, rank in read_ranks(data).items()}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_binary())


def encode(text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The token ids of a text column as an array of int.

    ``rank_file`` is the content of the rank file.  A null or empty text has no
    ids.  Text that looks like a special token is ordinary text.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = _encoder(rank_file, pattern)
        slices = [id_lists(encoder(texts.slice(at, _SLICE).to_pylist()), encoder.dtype) for at in range(0, len(texts), _SLICE)]
        return pa.concat_arrays(slices) if slices else pa.array([], pa.list_(pa.int32()))

    return ids(text)


@functools.lru_cache(maxsize=2)
def _library(data: bytes, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("counting", pat_str=pattern, mergeable_ranks=read_ranks(data), special_tokens={})


def count_tokens(text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """How many ids :func:`encode` gives a text column.

    Only the number matters here, so the texts go through the tiktoken library, but
    for those with so much white space in a row that its pattern search gives up.
    """
    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        library, encoder = _library(rank_file, pattern), _encoder(rank_file, pattern)

        def count(text: str) -> int:
            if len(text) > _LONGEST_SPACE and _LONG_SPACE.search(text):
                return len(encoder([text])[0]) // encoder.dtype.itemsize
            return len(library.encode_ordinary(text))

        return pa.array([count(t.as_py() or "") for t in texts], pa.int64())

    return counts(text)


def decode(ids: Column, rank_file: bytes) -> Column:
    """The bytes that an array of token ids stands for; none for a null or empty array."""
    @F.arrow_udf("binary")
    def joined(lists: pa.Array) -> pa.Array:
        parts = _token_bytes(rank_file).take(lists.flatten())
        if parts.null_count:
            raise ValueError("an id that the vocabulary lacks")
        whole = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0), dtype=np.int64)), parts)
        return pc.binary_join(whole, pa.scalar(b"", pa.large_binary())).cast(pa.binary())

    return joined(ids)


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the decoded bytes), one row for each row of
    the table, whatever its doc_id.
    """
    ranks = read_vocabulary("byte_bpe_multi_50k.tiktoken")
    ids = read_table(spark, folder, "documents").select("doc_id", encode(F.col("text"), ranks).alias("ids"))
    return ids.select("doc_id", "ids", decode(F.col("ids"), ranks).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
