"""Column functions against plain-Python statements of the same rules, on random dirty texts."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotlens.functions import parse as P
from lotlens.functions import text as T

# Made-up field texts: digits, signs, money symbols, white space of several kinds, words.
ALPHABET = "0123456789+-.eE$, \t\n\xa0 abcNnULlaéß_'/x"
TEXTS = st.lists(
    st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=10),
              st.sampled_from([" 2019 ", "2019.0", "-3", "7.9", "$12,500.50", "NaN", "null", " NULL ",
                               "\xa02024 ", "1e400", "5 seats", "1.2.3", "-500", "", "  "])),
    min_size=20, max_size=80,
)
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
WS = "".join(ch for ch in map(chr, range(0x3001)) if re.fullmatch(r"\s", ch) and ch not in "\x1c\x1d\x1e\x1f")


def py_decimal(t):
    if t is None or not DEC.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def py_trunc(t, mode):
    if t is None:
        return -1
    if mode == "integral":
        return int(t) if re.fullmatch(r"-?[0-9]+", t) and -2 ** 31 <= int(t) < 2 ** 31 else -1
    v = py_decimal(t.strip(WS))
    if v is None or not (-2 ** 31 - 1 < v < 2 ** 31):
        return -1
    i = int(v)
    if not -2 ** 31 <= i < 2 ** 31:
        return -1
    return -1 if mode == "unsigned" and i < 0 else i


def py_money(t):
    return None if t is None else py_decimal("".join(ch for ch in t if ch not in "$," + WS))


def py_digits(t):
    if t is None:
        return None
    rest = "".join(ch for ch in t if ch in "0123456789.")
    return float(rest) if re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", rest) else None


def _run(spark, texts, *cols):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [tuple(r) for r in df.select("t", *cols).collect()]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(TEXTS)
def test_numbers_match_python(spark, texts):
    rows = _run(spark, texts, P.read_decimal("t").alias("d"), P.parse_money("t").alias("m"),
                P.parse_digits("t").alias("g"), P.coerce_int("t", "truncate").alias("tr"),
                P.coerce_int("t", "unsigned").alias("un"), P.coerce_int("t", "integral").alias("ig"))
    for t, d, m, g, tr, un, ig in rows:
        assert d == py_decimal(t), t
        assert m == py_money(t), t
        assert g == py_digits(t), t
        assert (tr, un, ig) == (py_trunc(t, "truncate"), py_trunc(t, "unsigned"), py_trunc(t, "integral")), t


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(TEXTS)
def test_text_predicates_match_python(spark, texts):
    rows = _run(spark, texts, P.strip_outer_space("t").alias("s"), P.is_blank("t").alias("b"),
                P.is_null_word("t").alias("n"))
    for t, s, b, n in rows:
        if t is None:
            assert s is None
            continue
        assert s == t.strip(WS), repr(t)
        assert b == (t.strip(WS) == ""), repr(t)
        assert n == (t.strip(WS).upper() == "NULL"), repr(t)


WORDS = st.lists(st.text(alphabet="abcXYZ éü4_'.,!-\t\xa0", max_size=40), min_size=10, max_size=40)
STOP = {"and", "the", "a", "in", "of", "to", "for", "on", "with", "our", "your"}


def py_tokens(t, kind):
    if kind == "nonword":
        return [w.lower() for w in re.split(r"[^A-Za-z0-9_]+", t) if w]
    if kind == "letters":
        return [w for w in re.split(r"[^\w]+", t.lower()) if re.fullmatch(r"[a-z]{2,}", w)]
    out = []
    for piece in re.split(f"[{WS}]+", t.lower()):
        w = re.sub(r"^[^\w]+|[^\w]+$", "", piece)
        if len(w) >= 3 and w.isalpha() and w not in STOP:
            out.append(w)
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(WORDS)
def test_tokenizers_match_python(spark, texts):
    rows = _run(spark, texts, *[T.tokens("t", k).alias(k) for k in T.TOKENIZERS])
    for t, *got in rows:
        for kind, words in zip(T.TOKENIZERS, got):
            assert list(words) == py_tokens(t, kind), (kind, t)
    assert F is not None
