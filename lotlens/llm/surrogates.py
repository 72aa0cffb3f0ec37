"""Personal data replaced by consistent surrogates.

E-mail addresses, phone numbers, payment cards and IP addresses are found by
pattern, names after a title or by a common first name, and then every further
mention of a part of a name.  Each is read as a number written in the alphabet of
its own format: digits stay digits, vowels stay vowels of the same script and
case, punctuation stays where it is.  A keyed permutation maps this number to
another of the same format.  So one entity gets the same surrogate everywhere,
without a table of all entities, two entities never share one, and no entity is
its own surrogate.  A surrogate may be the name of somebody else in the text, who then has
another surrogate too, so they are not mixed up.  Names are replaced part by part, so a surname stays the same
with and without a first name.  First names move within their gender; other names
keep their last letter, which often tells it.
"""

from __future__ import annotations

import functools
import hashlib
import re
import secrets
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.quality_rules import COMMON_WORDS
from lotlens.sources.tables import read_table

# Common first names by gender; a name is replaced by another of its line.
FIRST_NAMES = (
    "James John Robert Michael William David Richard Thomas Charles Daniel Paul Mark George Peter Hans Karl Jean Pierre Luis Carlos",
    "Mary Anna Linda Susan Sarah Karen Nancy Lisa Emma Laura Julia Helen Maria Claire Sophie Ursula Monika Carmen Lucia Elena",
    "Иван Сергей Алексей Дмитрий Андрей Михаил Николай Владимир",
    "Анна Мария Елена Ольга Татьяна Наталья Ирина Светлана",
)
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora", "Sr", "Sra",
          "г-н", "г-жа")
PARTICLES = ("von", "van", "der", "den", "de", "del", "della", "di", "da", "du", "la", "le")  # before a surname; they stay
# Letters that may take each other's place: vowels and consonants of each script.
LETTERS = (
    "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåæèéêëìíîïòóôõöøùúûüýÿœ", "çñšžß",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
KEY_SETTING = "spark.lotlens.surrogateKey"
KINDS = ("email", "ip", "card", "phone", "name")

_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
_IP = re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)", re.A)
_CARD = re.compile(r"(?<![\w.+-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)", re.A)
_PHONE = re.compile(r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{4}(?!\w)"
                    r"|(?<![\w.])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)", re.A)
_FIRST = {name: line.split() for line in FIRST_NAMES for name in line.split()}
_WORD = r"[^\W\d_]+(?:['’][A-Z][^\W\d_]+)?"
_SURNAME = rf"(?:(?:{'|'.join(PARTICLES)})[ ])*{_WORD}(?:-{_WORD})?(?![^\W\d_]|@)"
_FULL_NAME = rf"(?:{'|'.join(_FIRST)})(?:[ -](?:{'|'.join(_FIRST)}|[^\W\d_]\.))*[ -]{_SURNAME}"
_NAMED = re.compile(_FULL_NAME)
_TITLED = re.compile(rf"(?:(?<=\W)|\A)(?:{'|'.join(TITLES)})\.?[ ]({_FULL_NAME}|{_SURNAME}(?:[ ]{_SURNAME})?)")
_WORDS = re.compile(_WORD)
_BETWEEN = re.compile(r"([ .-]+)")
_ROUNDS = 6


def permuted(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of the integers below ``size`` that moves every one of them (if there are two)."""
    return _walk(_walk(value, size, key, range(_ROUNDS)) + 1, size, key, range(_ROUNDS - 1, -1, -1)) if size > 1 else value


def _walk(value: int, size: int, key: bytes, rounds: range) -> int:
    """A Feistel network over the next even number of bits, repeated until it falls below ``size``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    value %= size
    while True:
        left, right = value >> half, value & mask
        for r in rounds:
            if rounds.step > 0:
                left, right = right, left ^ _hash(key, r, right, half)
            else:
                left, right = right ^ _hash(key, r, left, half), left
        value = left << half | right
        if value < size:
            return value


def _hash(key: bytes, r: int, value: int, bits: int) -> int:
    size = -(-bits // 8)
    digest = b"".join(hashlib.blake2b(value.to_bytes(size, "little"), key=key, person=bytes([r, i])).digest() for i in range(-(-size // 64)))
    return int.from_bytes(digest[:size], "little") & ((1 << bits) - 1)


@functools.cache
def _alphabets() -> dict[str, str]:
    groups = ["0123456789", *LETTERS, *[g.replace("ß", "").upper() for g in LETTERS]]
    return {c: g for g in groups for c in g}


def same_format(text: str, key: bytes) -> str:
    """Another text of the same format."""
    groups = [_alphabets().get(c) for c in text]
    value, size = 0, 1
    for c, group in zip(text, groups, strict=True):
        if group:
            value, size = value * len(group) + group.index(c), size * len(group)
    value, out = permuted(value, size, key), []
    for c, group in zip(reversed(text), reversed(groups), strict=True):
        if group:
            value, place = divmod(value, len(group))
            c = group[place]
        out.append(c)
    return "".join(reversed(out))


def _email(text: str, key: bytes) -> str:
    name, top = text.lower().rsplit(".", 1)
    return f"{same_format(name, key)}.{top}"


def _ip(text: str, key: bytes) -> str:
    value = permuted(int.from_bytes(bytes(map(int, text.split("."))), "big"), 1 << 32, key)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _check_digit(digits: str) -> int:
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _card(text: str, key: bytes) -> str:
    """A valid number stays valid, an invalid one invalid."""
    digits = re.sub(r"\D", "", text)
    body = same_format(digits[:-1], key)
    new = iter(body + str((int(digits[-1]) - _check_digit(digits[:-1]) + _check_digit(body)) % 10))
    return "".join(next(new) if c.isdigit() else c for c in text)


def _phone(text: str, key: bytes) -> str:
    """The country code stays."""
    code = re.match(r"\+\d{1,3}(?=[ .(-])|", text)[0]
    return code + same_format(text[len(code):], key)


def _name_part(text: str, key: bytes) -> str:
    """A first name for a first name, and for any other part one that is none."""
    if names := _FIRST.get(text):
        return names[permuted(names.index(text), len(names), key)]
    new = same_format(text[:-1], key) + text[-1]
    while new in _FIRST or new in PARTICLES:
        new = same_format(new[:-1], key) + new[-1]
    return new


_MAKE: dict[str, Callable[[str, bytes], str]] = dict(zip(KINDS, (_email, _ip, _card, _phone, _name_part), strict=True))


def _without_small_words(name: str) -> str:
    """A name without the words in small letters after its last capital one."""
    parts = _BETWEEN.split(name)
    capital = [i for i in range(0, len(parts), 2) if parts[i] and not parts[i][0].islower()]
    return "".join(parts[:capital[-1] + 1]) if capital else name


def _find_names(text: str) -> list[tuple[int, int]]:
    """Spans of names and of further mentions of their parts; they can overlap."""
    found = []
    if any(f"{t} " in text or f"{t}. " in text for t in TITLES):
        found += [(m.start(1), m.start(1) + len(_without_small_words(m[1]))) for m in _TITLED.finditer(text)]
    for m in _NAMED.finditer(text):
        name = _without_small_words(m[0])
        if _BETWEEN.search(name) and not text[max(0, m.start() - 1):m.start()].isalpha():
            found.append((m.start(), m.start() + len(name)))
    parts = {p for start, end in found for p in _BETWEEN.split(text[start:end])[::2]}
    parts = {p for p in parts if len(p) > 1 and not p[0].islower() and p.lower() not in COMMON_WORDS}
    return found + [m.span() for m in _WORDS.finditer(text) if m[0] in parts] if parts else found


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Spans of personal data as (start, end, kind), ascending and apart."""
    found = [(*m.span(), "email") for m in _EMAIL.finditer(text)] if "@" in text else []
    found += [(*m.span(), kind) for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)) for m in pattern.finditer(text)]
    found += [(start, end, "name") for start, end in _find_names(text)]
    kept, end = [], 0
    for span in sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), -s[1])):
        if span[0] >= end:
            kept.append(span)
            end = span[1]
    return kept


def replace_entities(text: str, key: bytes) -> tuple[str, list[tuple[str, str, str]]]:
    """The text with surrogates, and each distinct (kind, entity, surrogate)."""
    spans = find_entities(text)
    entities = {(kind, text[start:end]) for start, end, kind in spans}
    surrogate: dict[tuple[str, str], str] = {}
    for kind in sorted({k for k, _ in entities}):
        own = {e for k, e in entities if k == kind}
        parts = {p for e in own for p in _BETWEEN.split(e)[::2] if len(p) > 1 and p not in PARTICLES} if kind == "name" else own
        new = {p: _MAKE[kind](p, key) for p in parts}
        surrogate |= {(kind, e): "".join(new.get(p, p) for p in _BETWEEN.split(e)) if kind == "name" else new[e] for e in own}
    parts, at = [], 0
    for start, end, kind in spans:
        parts += [text[at:start], surrogate[kind, text[start:end]]]
        at = end
    return "".join([*parts, text[at:]]), [(*k, v) for k, v in surrogate.items()]


def with_surrogates(text: Column, key: bytes) -> Column:
    """A struct of the ``text`` with surrogates and ``n_entities``, how many distinct ones it had; null stays null."""
    @F.arrow_udf("struct<text:string,n_entities:int>")
    def replaced(texts: pa.Array) -> pa.Array:
        out = [(None, []) if t is None else replace_entities(t, key) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in out], pa.string()), pa.array([len(e) for _, e in out], pa.int32())],
                                          ["text", "n_entities"])

    return replaced(text)


def document_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with surrogates: ``doc_id``, ``text``, ``n_entities``.

    The key is the session's setting ``spark.lotlens.surrogateKey``.  Without it each call draws a key that
    is not kept, so its surrogates agree with each other but not with those of other calls.
    """
    secret = spark.conf.get(KEY_SETTING, None)
    key = hashlib.sha256(secret.encode()).digest() if secret else secrets.token_bytes(32)
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", with_surrogates(F.col("text"), key).alias("new")).select("doc_id", "new.*")
