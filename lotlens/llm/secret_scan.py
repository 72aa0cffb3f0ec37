"""Secrets in texts, by pattern and by compression novelty.

Three patterns find assigned credentials, access key ids and long hexadecimal
strings.  Other candidates are long strings near a sensitive word such as
``secret`` or ``auth``, before or after it, and those that adjoin a reported one:
lines of a key, parts of a token.  A compressor primed with common code and identifiers
first gets the text around a candidate, then the same with the candidate; the
bytes it adds are its novelty.  Words, paths and names compress well; random
keys hardly do, and those are reported.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect_left

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.sources.tables import read_table

KINDS = ("assign", "access", "hex", "novel")
NOVEL_SHARE = 0.7  # added compressed bytes for each byte of a candidate
CONTEXT_CHARS = 200
REACH_CHARS = 80  # between a sensitive word and a candidate
CONTINUED_SHARE = 0.6  # enough for what continues a secret: single lines of a random key fall just below the other share
ADJOINING_CHARS = 16  # between parts of one secret: line breaks, quotes, indentation

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_HEX_MARKS = bytes(1 if chr(c) in "0123456789abcdef" else 0 for c in range(256))
_SENSITIVE_WORDS = ("secret", "token", "passw", "pwd", "credential", "auth", "bearer", "private", "apikey", "api_key",
                    "api key", "access key", "signature")
_SENSITIVE = re.compile("|".join(_SENSITIVE_WORDS), re.I | re.A)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# What is too short for a candidate but ends a secret: parts after dots, and the last line of a key.
_REST = re.compile(r"(?:\.[A-Za-z0-9_-]{1,19}(?![A-Za-z0-9+/_=-]))+|(?:\s|\\[nr])+[A-Za-z0-9+/=]{1,19}(?=(?:\s|\\[nr])*-----END)")

# What surrounds secrets in source code and configuration, and is none.
_CODE = (
    "import os sys json requests from return None True False self def class function const let var export string "
    "public private static void int new this null undefined http:// https:// www. .com .org .net /api/v1/ /api/v2/ "
    "/usr/local/bin/ /home/user/ /var/log/ config settings environment production development localhost username "
    "password passwd secret_key access_key_id secret_access_key api_key apikey auth_token access_token refresh_token "
    "bearer authorization credentials private_key public_key client_id client_secret database_url connection_string "
    "signature session_id user_id example placeholder changeme your_api_key_here abcdefghijklmnopqrstuvwxyz "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 xxxxxxxxxxxxxxxxxxxxxxxx 000000000000000000000000 "
)
_SPAN = "array<struct<kind:string,start:int,end:int,value_start:int>>"


@functools.lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    primed = zstandard.ZstdCompressionDict(_CODE.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False, write_checksum=False)


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes that a part of the text adds to what surrounds it, for each of its own bytes."""
    before, after = text[max(0, start - CONTEXT_CHARS):start], text[end:end + CONTEXT_CHARS]
    part = text[start:end]
    size = [len(_compressor().compress((before + x + after).encode(errors="replace"))) for x in ("", part)]
    return (size[1] - size[0]) / len(part.encode(errors="replace"))


def _meets(spans: list[tuple[int, int]], start: int, end: int, reach: int) -> bool:
    """Whether one of some ascending spans is at most ``reach`` characters away; -1 asks for a common character."""
    at = bisect_left(spans, start - reach, key=lambda s: s[1])
    return at < len(spans) and spans[at][0] <= end + reach


def _novel(text: str, patterns: list[list[tuple[int, int]]]) -> list[tuple[int, int]]:
    """Spans of novel candidates in a sensitive context that overlap no span found by pattern.

    What is reported carries the context on to the candidates that adjoin it, in both directions.
    """
    words = [m.span() for m in _SENSITIVE.finditer(text)]
    candidates = [m.span() for m in _CANDIDATE.finditer(text)]
    share: dict[tuple[int, int], float] = {}
    secret: dict[tuple[int, int], tuple[int, int]] = {}  # candidate: what of it is reported

    def overlaps(start: int, end: int) -> bool:
        return any(_meets(spans, start, end, -1) for spans in patterns)

    def measured(start: int, end: int) -> float:
        if (start, end) not in share:
            share[start, end] = novelty(text, start, end)
        return share[start, end]

    for order in (candidates, candidates[::-1]):
        last = None
        for start, end in order:
            continued = last is not None and max(start - last[1], last[0] - end) <= ADJOINING_CHARS
            if not continued and not _meets(words, start, end, REACH_CHARS):
                continue
            if overlaps(start, end):
                last = start, end
                continue
            if (start, end) not in secret:
                word = _SENSITIVE.search(text, start, end)  # a name may stand before the value
                for at in (start, word.start() if word else start):
                    if end - at >= 20 and measured(at, end) >= (CONTINUED_SHARE if continued else NOVEL_SHARE):
                        secret[start, end] = at, end
                        break
            if (start, end) in secret:
                last = start, end
    spans = []
    for start, end in sorted(secret.values()):
        rest = _REST.match(text, end)
        spans.append((start, rest.end() if rest and not overlaps(end, rest.end()) else end))
    return spans


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """All spans as (kind, start, end, start of the value), by start and then kind.

    Positions are code points, ends exclusive.  Spans of different kinds can overlap;
    those found by novelty overlap none found by pattern.
    """
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(w in lower for w in _ASSIGN_WORDS):
        found += [("assign", *m.span(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span(), m.start()) for m in _ACCESS.finditer(text)]
    if b"\1" * 16 in text.encode(errors="replace").translate(_HEX_MARKS):
        found += [("hex", *m.span(), m.start()) for m in _HEX.finditer(text)]
    if any(w in lower for w in _SENSITIVE_WORDS):
        patterns = [[(s, e) for k, s, e, _ in found if k == kind] for kind in KINDS[:3]]
        found += [("novel", start, end, start) for start, end in _novel(text, patterns)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def secrets(text: Column) -> Column:
    """The spans of :func:`find_secrets` for a text column; none for a null."""
    @F.arrow_udf(_SPAN)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value_start", pa.int32())])
        names = [f.name for f in kind]
        return pa.array([[dict(zip(names, s)) for s in find_secrets(t.as_py())] for t in texts], pa.list_(kind))

    return spans(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document.

    Returns ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, how many each pattern
    found; ``base_sha256``, a digest of those as ``kind:start:end`` joined by commas;
    and ``spans``, all of them and those found by novelty, written likewise.
    """
    found = read_table(spark, folder, "documents").select("doc_id", secrets(F.col("text")).alias("all"))

    def count(kind: str) -> Column:
        return F.size(F.filter("all", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("all", lambda s: s["kind"] != "novel")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("all")).alias("spans"))


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with the value of every secret replaced by a mark; ``n_chars`` follows the text."""
    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            parts, at = [], 0
            for _, _, end, value in find_secrets(text):
                if end > at:
                    parts += [text[at:value], mark] if value >= at else []
                    at = end
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pa.array(out, pa.string())

    changed = docs.withColumn("text", redacted(F.col("text")))
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed
