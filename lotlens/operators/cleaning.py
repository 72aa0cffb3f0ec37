"""Cleaning raw listing text into typed rows, and quarantining what fails.

A :class:`CleaningProfile` is a row of settings, not a code path: which fields
are required and how missing values are spelled, which price parser and cap,
how years and days are read, whether shifted rows and city texts are tested.
Its checks form an ordered list of named rules, so the same definition gives
the kept rows (every rule passes) and the rejected rows (first rule that fails).

Everything is one ``select`` and one ``filter`` of native expressions, so the
cleaning pass fuses with the scan in one whole-stage-codegen stage and the
filters on raw columns are visible to the optimizer.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.parse import (
    DIGITS_AND_ONE_DOT,
    coerce_int,
    digits_id,
    is_blank,
    is_null_word,
    is_word,
    parse_digits,
    parse_money,
    read_decimal,
    strip_outer_space,
)
from lotlens.functions.text import city_ok

CORE_FOUR = ("make_name", "model_name", "horsepower", "engine_displacement")
NUMERIC_FIELDS = ("horsepower", "engine_displacement", "price", "year", "daysonmarket")
# A make that is a length such as "35.1 in": the mark of fields slid right after a stray comma.
MEASUREMENT_MAKE = r"^[0-9]+(\.[0-9]+)? in\z"

MISSING_MODES = ("null", "blank", "literal")
PRICE_PARSERS = ("money", "money_trimmed", "digits", "plain")
YEAR_MODES = ("truncate", "unsigned", "integral", "dotted", None)


@dataclass(frozen=True)
class CleaningProfile:
    """Settings of one cleaning pass.

    required / missing: fields that must be present, and what counts as missing:
        ``null`` (null), ``blank`` (also empty or white space only), ``literal``
        (also the word NULL in any case); with nan_missing, the text NaN in a
        numeric field is missing too.
    positive_features: horsepower and displacement must read as decimals above 0.
    price_parser / price_cap: ``money`` strips $, commas and white space; ``money_trimmed``
        strips $ and commas and trims; ``digits`` keeps digits and dots; ``plain`` reads
        the text as it is.  The price must exceed 0 and, with a cap, stay below it.
    year_mode: how the year is read (None: not checked); year_range both ends closed.
    reject_measurement_make: drop makes such as "35.1 in".
    city_mode / trim_city: city pattern to pass (None: no test), tested trimmed or not.
    days_mode / days_missing: how days on market are read and what unreadable days become
        (None keeps them null, so means skip them).
    trim_keys: make and model are reported trimmed of outer white space.
    """

    name: str
    required: tuple[str, ...] = CORE_FOUR
    missing: str = "null"
    nan_missing: bool = True
    positive_features: bool = True
    price_parser: str = "money"
    price_cap: float | None = 1_000_000.0
    year_mode: str | None = "truncate"
    year_range: tuple[int, int] = (1900, 2025)
    reject_measurement_make: bool = True
    city_mode: str | None = None
    trim_city: bool = False
    days_mode: str = "truncate"
    days_missing: int | None = -1
    trim_keys: bool = True

    def with_(self, **changes) -> "CleaningProfile":
        return replace(self, **changes)


def field_missing(c: str, mode: str, nan_missing: bool = True) -> Column:
    """Whether a raw field is missing under a missing-value rule."""
    col = F.col(c)
    missing = col.isNull()
    if nan_missing and c in NUMERIC_FIELDS:
        missing = missing | is_word(col, "nan")
    if mode in ("blank", "literal"):
        missing = missing | is_blank(col)
    if mode == "literal":
        missing = missing | is_null_word(col)
    if mode not in MISSING_MODES:
        raise ValueError(f"unknown missing-value mode {mode!r}")
    return missing


def price_value(c: Column | str, parser: str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    if parser == "money":
        return parse_money(col)
    if parser == "money_trimmed":
        return read_decimal(F.regexp_replace(col, r"[$,]", ""), trim=True)
    if parser == "digits":
        return parse_digits(col)
    if parser == "plain":
        return read_decimal(col)
    raise ValueError(f"unknown price parser {parser!r}; expected one of {PRICE_PARSERS}")


def year_value(c: Column | str, mode: str | None) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    if mode is None:
        return coerce_int(col, "truncate")
    if mode == "dotted":
        text = strip_outer_space(col)
        return F.coalesce(
            F.when(text.rlike(DIGITS_AND_ONE_DOT), text.try_cast("double").try_cast("int")), F.lit(0)
        )
    return coerce_int(col, mode)


def days_value(c: Column | str, mode: str, missing: int | None) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    if missing is None:
        marker = -2147483648
        v = coerce_int(col, mode, default=marker)
        return F.when(v != F.lit(marker), v)
    return coerce_int(col, mode, default=missing)


def key_value(c: str, trim: bool) -> Column:
    return strip_outer_space(F.col(c)) if trim else F.col(c)


def rules(profile: CleaningProfile) -> list[tuple[str, Column]]:
    """The profile's checks, in order, each a (reason, passes) pair; null counts as failing."""
    out: list[tuple[str, Column]] = []
    if profile.required:
        present = reduce(lambda a, b: a & b, [~field_missing(c, profile.missing, profile.nan_missing) for c in profile.required])
        out.append(("missing", present))
    if profile.positive_features:
        out.append(("feature", (read_decimal("horsepower") > 0) & (read_decimal("engine_displacement") > 0)))
    price = price_value("price", profile.price_parser)
    price_ok = price > 0
    if profile.price_cap is not None:
        price_ok = price_ok & (price < F.lit(profile.price_cap))
    out.append(("price", price_ok))
    if profile.year_mode is not None:
        lo, hi = profile.year_range
        out.append(("year", year_value("year", profile.year_mode).between(lo, hi)))
    if profile.reject_measurement_make:
        make = key_value("make_name", profile.trim_keys)
        out.append(("make", ~F.coalesce(make.rlike(MEASUREMENT_MAKE), F.lit(False))))
    if profile.city_mode is not None:
        city = strip_outer_space("city") if profile.trim_city else F.col("city")
        out.append(("city", city_ok(city, profile.city_mode)))
    return [(reason, F.coalesce(ok, F.lit(False))) for reason, ok in out]


def keep_condition(profile: CleaningProfile) -> Column:
    return reduce(lambda a, b: a & b, [ok for _, ok in rules(profile)], F.lit(True))


def first_failure(profile: CleaningProfile) -> Column:
    """The reason of the first failing rule, or null when the row is kept."""
    return F.coalesce(*[F.when(~ok, F.lit(reason)) for reason, ok in rules(profile)], F.lit(None).cast("string"))


def typed_columns(profile: CleaningProfile, columns: list[str], carry: tuple[str, ...] = ()) -> list[Column]:
    """The typed projection of a cleaned row; ``carry`` columns pass through unchanged."""
    out = [
        digits_id("listing_id").alias("listing_id"),
        key_value("make_name", profile.trim_keys).alias("make_name"),
        key_value("model_name", profile.trim_keys).alias("model_name"),
        price_value("price", profile.price_parser).alias("price"),
        year_value("year", profile.year_mode).alias("year"),
        (strip_outer_space("city") if profile.trim_city else F.col("city")).alias("city"),
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        read_decimal("horsepower").alias("horsepower"),
        read_decimal("engine_displacement").alias("engine_displacement"),
        days_value("daysonmarket", profile.days_mode, profile.days_missing).alias("daysonmarket"),
    ]
    for c in ("dealer_zip", "owner_count", "maximum_seating"):
        if c in columns:
            out.append(coerce_int(c, "truncate").alias(c))
    if "source_file" in columns:
        out.append(F.col("source_file"))
    out.extend(F.col(c) for c in carry)
    return out


def clean(raw: DataFrame, profile: CleaningProfile, carry: tuple[str, ...] = ()) -> DataFrame:
    """Kept rows of a raw listing table, typed; each input copy stays a row.

    A repeated header row never passes: its price text is the word ``price``,
    which no price parser reads, so reports built on cleaned rows need no
    separate header pass (and the scan reads only the columns they use).
    ``carry`` names extra columns (such as a file key) kept as they are.
    """
    return raw.filter(keep_condition(profile)).select(*typed_columns(profile, raw.columns, carry))


def rejected(raw: DataFrame, profile: CleaningProfile, keep: tuple[str, ...] = ("listing_id", "source_file")) -> DataFrame:
    """Rows the profile drops, with the first rule each broke as ``reason``."""
    return (
        raw.select(*[F.col(c) for c in keep], first_failure(profile).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def reason_counts(rejected_rows: DataFrame) -> DataFrame:
    """How many rows each rule rejected."""
    return rejected_rows.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
