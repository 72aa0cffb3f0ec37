"""Reading numbers out of raw listing text, as native Spark column expressions.

Every function here maps text columns to typed columns without Python
evaluation, so parsing stays inside whole-stage code generation.  ANSI mode
stays on: casts are guarded by patterns or done with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent.  NaN, Infinity and other words do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The same with outer white space allowed (a cast to double ignores it).
PADDED_DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
UNICODE_PADDED_DECIMAL_PATTERN = r"(?U)^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# Whole-number text: an optional minus and digits, nothing else.
INTEGRAL_PATTERN = r"^-?[0-9]+\z"
# What money parsing strips before reading the number: dollar signs, commas, white space.
MONEY_NOISE = r"(?U)[$,\s]"
# Outer white space, Unicode-aware (tabs, line breaks, no-break spaces).
OUTER_WHITE_SPACE = r"(?U)^\s+|\s+\z"
# Digits-and-dots parsing keeps these characters only.
NOT_DIGIT_OR_DOT = r"[^0-9.]"
DIGITS_AND_ONE_DOT = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"

INT_MIN = -2147483648
INT_MAX = 2147483647

COERCE_MODES = ("truncate", "unsigned", "integral")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; null stays null."""
    return F.regexp_replace(_col(c), OUTER_WHITE_SPACE, "")


def read_decimal(c: Column | str, trim: bool = False) -> Column:
    """The text as a finite double when it is a decimal number, else null.

    ``trim`` ignores outer white space (the cast ignores it too).  The pattern
    is matched once and the cast is cheap, so the expression stays small when
    the optimizer inlines it into several predicates.
    """
    text = _col(c)
    if trim:
        # ASCII padding is ignored by the cast itself; other white space is stripped first,
        # which is only tried when the fast path gives nothing.
        value = F.coalesce(
            F.when(text.rlike(PADDED_DECIMAL_PATTERN), text.try_cast("double")),
            F.when(text.rlike(UNICODE_PADDED_DECIMAL_PATTERN), strip_outer_space(text).try_cast("double")),
        )
    else:
        value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_money(c: Column | str) -> Column:
    """Money text: strip ``$``, thousands commas and white space, keep the sign."""
    return read_decimal(F.regexp_replace(_col(c), MONEY_NOISE, ""))


def parse_digits(c: Column | str) -> Column:
    """Keep only digits and dots, then read; so ``2000 cc`` is 2000 and ``-500`` is 500.

    An empty rest, a lone dot or more than one dot gives null.
    """
    rest = F.regexp_replace(_col(c), NOT_DIGIT_OR_DOT, "")
    return F.when(rest.rlike(DIGITS_AND_ONE_DOT), rest).try_cast("double")


def coerce_int(c: Column | str, mode: str = "truncate", default: int = -1) -> Column:
    """Integer with a fallback, under one of three rules.

    ``truncate``: outer white space ignored, a decimal truncated toward zero.
    ``unsigned``: as ``truncate``, but negative results take the fallback.
    ``integral``: the untrimmed text must be an optional minus and digits.
    Text that is unreadable or outside 32 bits takes the fallback.
    """
    col = _col(c)
    if mode in ("truncate", "unsigned"):
        # try_cast from double truncates toward zero and gives null outside 32 bits.
        truncated = read_decimal(col, trim=True).try_cast("int")
        if mode == "unsigned":
            truncated = F.when(truncated >= 0, truncated)
    elif mode == "integral":
        truncated = F.when(col.rlike(INTEGRAL_PATTERN), col).try_cast("int")
    else:
        raise ValueError(f"unknown coercion mode {mode!r}; expected one of {COERCE_MODES}")
    return F.coalesce(truncated, F.lit(default))


def digits_id(c: Column | str) -> Column:
    """Digits-only text as a 64-bit id, else null."""
    col = _col(c)
    return F.when(col.rlike(r"^[0-9]+\z"), col).try_cast("bigint")


_SPACE = r"(?U)\s"


def _maybe_padded(col: Column, short_bytes: int = 64) -> Column:
    """Cheap pre-check: a text that is short, or starts or ends with white space.

    A padded word or a blank text always passes it, so long free texts skip the
    full pattern match.
    """
    return ((F.octet_length(col) <= short_bytes) | F.substring(col, 1, 1).rlike(_SPACE)
            | F.substring(col, -1, 1).rlike(_SPACE))


def is_word(c: Column | str, word: str) -> Column:
    """True when the text, outer white space ignored, is ``word`` in any case."""
    col = _col(c)
    return _maybe_padded(col) & col.rlike(rf"(?U)(?i)^\s*{word}\s*\z")


def is_null_word(c: Column | str) -> Column:
    """True when the trimmed text is the word NULL in any case."""
    return is_word(c, "null")


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or white space only."""
    col = _col(c)
    return _maybe_padded(col) & col.rlike(r"(?U)^\s*\z")
