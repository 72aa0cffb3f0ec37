"""Encoding whole texts piece by piece, each distinct piece once.

A split-pattern tokenizer never joins what stands before and after a single
space between two non-space characters: the space opens the next pre-token.
Texts can therefore be cut there, and because words repeat, most pieces are
found in a cache of already encoded ones.  The result is the encoding of the
whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

_OTHER_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c != " "]
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_LONGEST_CACHED = 64


def _has_unsafe_space(text: str) -> bool:
    """Whether a space is at either end or beside other white space, where cutting would change pre-tokens."""
    return text[0] == " " or text[-1] == " " or "  " in text or any(
        f" {c}" in text or f"{c} " in text for c in _OTHER_SPACES if c in text)


class RecentCache:
    """A dict of bounded size: entries unused for a whole generation are dropped."""

    def __init__(self, generation: int):
        self.generation = generation
        self.young: dict = {}
        self.old: dict = {}

    def find(self, keys: Iterable) -> set:
        """Move what is known among the keys to the young generation; return the unknown keys."""
        unknown = set(keys).difference(self.young)
        for key in [k for k in unknown if k in self.old]:
            self.young[key] = self.old[key]
            unknown.discard(key)
        return unknown

    def turn(self) -> None:
        """Start a new generation once the young one is full."""
        if len(self.young) > self.generation:
            self.old, self.young = self.young, {}


class PieceEncoder:
    """Encodes texts to token ids through a cache of pieces.

    ``encode`` maps a list of texts to one ``bytes`` of little-endian ids of type
    ``dtype`` for each.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], dtype: str, generation: int = 400_000):
        self.encode = encode
        self.dtype = np.dtype(dtype)
        self.cache = RecentCache(generation)

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each whole text; none for a null."""
        known = self.cache.young.get
        keys = [self._keys(t) if t else [] for t in texts]
        found = [list(map(known, each)) for each in keys]
        unknown = {k for each, ids in zip(keys, found) if None in ids for k, i in zip(each, ids) if i is None}
        new = self._encoded(unknown) if unknown else {}
        out = [b"".join([new[k] if i is None else i for k, i in zip(each, ids)] if None in ids else ids)
               for each, ids in zip(keys, found)]
        self.cache.turn()
        return out

    def _encoded(self, keys: set) -> dict:
        """The ids of keys that the young generation lacks; short ones are added to it."""
        missing = list(self.cache.find(keys))
        out = {k: self.cache.young[k] for k in keys.difference(missing)}
        pieces = [k[0] if type(k) is tuple else " " + k for k in missing]
        new = dict(zip(missing, self.encode(pieces), strict=True))
        out.update(new)
        for key, piece in zip(missing, pieces):
            if len(piece) > _LONGEST_CACHED:
                del new[key]
        self.cache.young.update(new)
        return out

    @staticmethod
    def _keys(text: str) -> list:
        """The pieces without the space before them; the first, which has none, in a tuple."""
        pieces: list = _SAFE_SPACE.split(text) if _has_unsafe_space(text) else text.split(" ")
        pieces[0] = (pieces[0],)
        return pieces


def id_lists(encoded: list[bytes], dtype: np.dtype) -> pa.ListArray:
    """One list of int32 ids for each text."""
    ids = np.frombuffer(b"".join(encoded), dtype).astype(np.int32, copy=False)
    ends = np.cumsum([0, *[len(e) // dtype.itemsize for e in encoded]])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
