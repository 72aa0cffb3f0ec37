"""The fourteen cleaning profiles the reports are offered under.

Each report can be asked for under several cleanings that give different
answers; each difference is a setting of
:class:`~lotlens.operators.cleaning.CleaningProfile`.  Keys are
``<report>.<cleaning>``; every report function takes a profile argument.
"""

from __future__ import annotations

from lotlens.operators.cleaning import CORE_FOUR, CleaningProfile

# Model statistics.
MODEL_STATS = CleaningProfile("model_stats.default")
MODEL_STATS_ANY_FEATURES = MODEL_STATS.with_(name="model_stats.any_features", positive_features=False)
MODEL_STATS_BLANK_KEYS = MODEL_STATS.with_(
    name="model_stats.blank_keys_uncapped", required=("make_name", "model_name"), missing="blank",
    positive_features=False, price_cap=None, year_mode="integral", reject_measurement_make=False,
)
MODEL_STATS_NULL_WORDS = MODEL_STATS.with_(
    name="model_stats.null_words", missing="literal", positive_features=False, reject_measurement_make=False,
)

# Price bands.
PRICE_BAND = MODEL_STATS.with_(
    name="price_band.default", year_mode="integral", city_mode="strict",
    days_mode="integral", days_missing=-1,
)
PRICE_BAND_ANY_FEATURES = PRICE_BAND.with_(name="price_band.any_features", positive_features=False)
PRICE_BAND_UNBIASED = PRICE_BAND.with_(name="price_band.known_days", days_missing=None)
PRICE_BAND_DIGIT_PRICES = CleaningProfile(
    "price_band.digit_prices", required=(), positive_features=False, price_parser="digits", price_cap=None,
    year_mode="truncate", reject_measurement_make=False, city_mode="permissive",
    days_mode="truncate", days_missing=0,
)
PRICE_BAND_NULL_WORDS = CleaningProfile(
    "price_band.null_words", required=CORE_FOUR + ("city", "description"), missing="literal",
    nan_missing=False,
    positive_features=False, year_mode="truncate", reject_measurement_make=False,
    city_mode="strict", trim_city=True, days_mode="unsigned", days_missing=0,
)
# The same checks as logged for skipped rows: price trimmed after dropping $ and commas,
# year as digits with at most one dot.
PRICE_BAND_NULL_WORD_CHECKS = PRICE_BAND_NULL_WORDS.with_(
    name="price_band.null_word_checks", price_parser="money_trimmed", year_mode="dotted",
)
PRICE_BAND_NULL_WORDS_ANY_ROW = PRICE_BAND_NULL_WORDS.with_(name="price_band.null_words_any_row", required=())

# Similar models.
SIMILAR_COMPONENTS = CleaningProfile(
    "similar_models.components", required=("model_name",), missing="blank", positive_features=True,
    price_cap=None, year_mode=None, reject_measurement_make=False,
)
SIMILAR_CLOSED = MODEL_STATS.with_(name="similar_models.closed", year_mode="integral")
SIMILAR_FORWARD = MODEL_STATS.with_(name="similar_models.forward", positive_features=False)
SIMILAR_WEIGHTED = SIMILAR_COMPONENTS.with_(name="similar_models.plain_prices", price_parser="plain")
SIMILAR_CAPPED = SIMILAR_COMPONENTS.with_(
    name="similar_models.capped", price_cap=1_000_000.0, year_mode="truncate", reject_measurement_make=True,
)

PROFILES: dict[str, CleaningProfile] = {
    p.name: p
    for p in (
        MODEL_STATS, MODEL_STATS_ANY_FEATURES, MODEL_STATS_BLANK_KEYS, MODEL_STATS_NULL_WORDS,
        PRICE_BAND, PRICE_BAND_ANY_FEATURES, PRICE_BAND_DIGIT_PRICES, PRICE_BAND_NULL_WORDS, PRICE_BAND_NULL_WORDS_ANY_ROW,
        SIMILAR_CLOSED, SIMILAR_FORWARD, SIMILAR_WEIGHTED, SIMILAR_CAPPED, SIMILAR_COMPONENTS,
    )
}
