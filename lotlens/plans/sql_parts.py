"""DuckDB SQL fragments for the reference queries that state what each job returns.

The jobs themselves are DataFrame code; these fragments spell the same rules in
plain SQL so that tests can compare a job with an independent engine over the
same tables.  Patterns are RE2, so ``$`` matches only at the end of the text.
"""

from __future__ import annotations

from lotlens.sources.tables import LISTING_COLUMNS

DEC_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
WS = r"[\s\x0b\x85\p{Z}]"
CITY_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Apostrophes are doubled: these patterns sit inside SQL string literals.
CITY_STRICT_RE = f"[{CITY_LETTERS}'' \\-]{{1,50}}"
_OTHER_SPACE = r"\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
CITY_PERMISSIVE_RE = f"[{CITY_LETTERS}0-9\\s{_OTHER_SPACE}''\\-,.]{{1,100}}"
MEASUREMENT_MAKE_RE = r"[0-9]+(\.[0-9]+)? in"


def dec(x: str) -> str:
    """A finite double when the text is a decimal number, else NULL."""
    return (f"(CASE WHEN regexp_full_match({x}, '{DEC_RE}') AND isfinite(TRY_CAST({x} AS DOUBLE)) "
            f"THEN TRY_CAST({x} AS DOUBLE) END)")


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def money(x: str) -> str:
    return dec(f"regexp_replace({x}, '[$,\\s\\x0b\\x85\\p{{Z}}]', '', 'g')")


def digits(x: str) -> str:
    rest = f"regexp_replace({x}, '[^0-9.]', '', 'g')"
    return f"(CASE WHEN regexp_full_match({rest}, '([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST({rest} AS DOUBLE) END)"


def trunc_int(x: str, default: int = -1) -> str:
    d = dec(strip(x))
    return (f"COALESCE(CASE WHEN {d} > -2147483649 AND {d} < 2147483648 "
            f"THEN CAST(trunc({d}) AS INTEGER) END, {default})")


def unsigned_int(x: str, default: int = -1) -> str:
    t = trunc_int(x, -1)
    return f"(CASE WHEN {t} >= 0 THEN {t} ELSE {default} END)"


def integral_int(x: str, default: int = -1) -> str:
    return f"COALESCE(CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END, {default})"


def nan_or_null(x: str) -> str:
    return f"({x} IS NULL OR upper({strip(x)}) = 'NAN')"


def null_word(x: str) -> str:
    return f"(upper({strip(x)}) = 'NULL')"


def blank(x: str) -> str:
    return f"({strip(x)} = '')"


def mean2(x: str) -> str:
    """Mean rounded half away from zero to two places, over integer hundredths."""
    u = f"CAST(round({x} * 100) AS HUGEINT)"
    return (f"(CASE WHEN count({x}) > 0 THEN CAST(sign(sum({u})) * ((2 * abs(sum({u})) + count({x})) "
            f"// (2 * count({x}))) AS DOUBLE) / 100 END)")


def not_header(cols=LISTING_COLUMNS, ignore=("source_file",)) -> str:
    checks = " AND ".join(f"COALESCE({c} = '{c}', false)" for c in cols if c not in ignore)
    return f"NOT ({checks})"


def measurement_make(x: str) -> str:
    return f"COALESCE(regexp_full_match({x}, '{MEASUREMENT_MAKE_RE}'), false)"


# The cleaning of the model statistics report, as a WHERE clause over car_listings.
MODEL_STATS_WHERE = (
    f"make_name IS NOT NULL AND model_name IS NOT NULL "
    f"AND {dec('horsepower')} > 0 AND {dec('engine_displacement')} > 0 "
    f"AND {money('price')} > 0 AND {money('price')} < 1000000 "
    f"AND {trunc_int('year')} BETWEEN 1900 AND 2025 "
    f"AND NOT {measurement_make(strip('make_name'))}"
)

# The cleaning of the SQL price band report.
PRICE_BAND_WHERE = (
    f"make_name IS NOT NULL AND model_name IS NOT NULL "
    f"AND {dec('horsepower')} > 0 AND {dec('engine_displacement')} > 0 "
    f"AND {money('price')} > 0 AND {money('price')} < 1000000 "
    f"AND {integral_int('year')} BETWEEN 1900 AND 2025 "
    f"AND NOT {measurement_make(strip('make_name'))} "
    f"AND COALESCE(regexp_full_match(city, '{CITY_STRICT_RE}'), false)"
)


def band(price: str) -> str:
    return f"(CASE WHEN {price} > 50000 THEN 'high' WHEN {price} >= 20000 THEN 'medium' ELSE 'low' END)"


def nonword_words(x: str) -> str:
    """Lower-case words split on non-ASCII-word characters, empties dropped."""
    return f"list_filter(list_transform(regexp_split_to_array({x}, '[^A-Za-z0-9_]+'), lambda w: lower(w)), lambda w: w <> '')"


def fmt_num(x: str) -> str:
    """Shortest decimal text of a two-decimal double, at least one fraction digit."""
    s = f"CAST(CAST({x} AS DECIMAL(38,2)) AS VARCHAR)"
    return f"regexp_replace(regexp_replace({s}, '0+$', ''), '\\.$', '.0')"
