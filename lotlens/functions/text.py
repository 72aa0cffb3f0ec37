"""Text tokenisers and validation patterns as native array and string expressions.

A tokeniser is two steps: :func:`token_pieces` splits the text into raw pieces
(an array), and :func:`token_word` turns one piece into its word, or null when
the piece is dropped.  Word counting explodes the pieces first and applies
:func:`token_word` as an ordinary row expression, which Spark compiles into
the same generated code as the scan; lambda-based array functions are
evaluated without code generation and cost far more per word.
:func:`tokens` gives the whole array of words for a single text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters accepted in city names: ASCII letters and the Latin-1 letters.
CITY_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Strict: 1 to 50 letters, apostrophes, hyphens and spaces.
CITY_STRICT = rf"^[{CITY_LETTERS}' \-]{{1,50}}\z"
# Permissive: 1 to 100 letters, digits, white space, apostrophes, hyphens, commas and dots.
CITY_PERMISSIVE = rf"(?U)^[{CITY_LETTERS}0-9\s\x1C-\x1F'\-,.]{{1,100}}\z"

# Stop words dropped by the white-space tokeniser.
STOP_WORDS = ("and", "the", "a", "in", "of", "to", "for", "on", "with", "our", "your")

TOKENIZERS = ("nonword", "letters", "stopworded")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_pieces(c: Column | str, tokenizer: str) -> Column:
    """The raw pieces of a text for a tokeniser, before normalising and filtering."""
    col = _col(c)
    if tokenizer == "nonword":
        return F.split(col, r"[^A-Za-z0-9_]+")
    if tokenizer == "letters":
        return F.split(F.lower(col), r"[^\p{L}\p{N}_]+")
    if tokenizer == "stopworded":
        return F.split(F.lower(col), r"(?U)\s+")
    raise ValueError(f"unknown tokenizer {tokenizer!r}; expected one of {TOKENIZERS}")


def token_word(piece: Column | str, tokenizer: str, stop_words=STOP_WORDS, min_len: int = 3) -> Column:
    """The word a raw piece gives under a tokeniser, or null when the piece is dropped."""
    p = _col(piece)
    if tokenizer == "nonword":
        return F.when(p != F.lit(""), F.lower(p))
    if tokenizer == "letters":
        return F.when(p.rlike(r"^[a-z]{2,}\z"), p)
    if tokenizer == "stopworded":
        # Edge punctuation stripped, the rest all letters and not a stop word: one extraction.
        edge = r"[^\p{L}\p{N}_]*"
        stop = "|".join(stop_words)
        pattern = rf"^{edge}(?!(?:{stop}){edge}\z)(\p{{L}}{{{min_len},}}){edge}\z"
        return F.nullif(F.regexp_extract(p, pattern, 1), F.lit(""))
    raise ValueError(f"unknown tokenizer {tokenizer!r}; expected one of {TOKENIZERS}")


def nonword_tokens(c: Column | str) -> Column:
    """Words split on runs of characters other than ASCII letters, digits and underscore, lower-cased.

    Empty pieces are dropped; so ``café`` gives ``caf``.
    """
    return tokens(c, "nonword")


def letter_tokens(c: Column | str) -> Column:
    """Words of two or more ASCII letters, with Unicode-aware word boundaries.

    The text is lower-cased and split on runs of characters other than Unicode
    letters, digits and underscore; pieces such as ``café`` or ``4x4`` give nothing.
    """
    return tokens(c, "letters")


def stopworded_tokens(c: Column | str) -> Column:
    """White-space split, edge punctuation stripped, three or more letters, stop words removed."""
    return tokens(c, "stopworded")


def tokens(c: Column | str, tokenizer: str) -> Column:
    """All words of a text under the tokeniser named ``nonword``, ``letters`` or ``stopworded``."""
    if tokenizer not in TOKENIZERS:
        raise ValueError(f"unknown tokenizer {tokenizer!r}; expected one of {TOKENIZERS}")
    words = F.transform(token_pieces(c, tokenizer), lambda p: token_word(p, tokenizer))
    return F.filter(words, lambda w: w.isNotNull())


def city_ok(c: Column | str, mode: str = "strict") -> Column:
    """Whether the whole city text passes the strict or permissive pattern (null fails)."""
    pattern = {"strict": CITY_STRICT, "permissive": CITY_PERMISSIVE}[mode]
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))
