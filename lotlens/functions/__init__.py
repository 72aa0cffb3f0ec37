"""Column-level functions: parsing, text, tokenising, rounding and formatting."""

from lotlens.functions.numeric import format_number, half_up_mean, mean_from_units, quoted_list, scaled_units
from lotlens.functions.parse import (
    coerce_int,
    digits_id,
    is_blank,
    is_null_word,
    parse_digits,
    parse_money,
    read_decimal,
    strip_outer_space,
)
from lotlens.functions.text import city_ok, letter_tokens, nonword_tokens, stopworded_tokens, tokens

__all__ = [
    "city_ok",
    "coerce_int",
    "digits_id",
    "format_number",
    "half_up_mean",
    "is_blank",
    "is_null_word",
    "letter_tokens",
    "mean_from_units",
    "nonword_tokens",
    "parse_digits",
    "parse_money",
    "quoted_list",
    "read_decimal",
    "scaled_units",
    "stopworded_tokens",
    "strip_outer_space",
    "tokens",
]
