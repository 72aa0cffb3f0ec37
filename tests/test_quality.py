"""Data-quality jobs against their reference SQL."""

from __future__ import annotations

import pytest

from lotlens.plans import quality as Q
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (Q.required_field_counts, Q.REQUIRED_FIELD_COUNTS_SQL),
    (Q.positive_feature_rows, Q.POSITIVE_FEATURE_ROWS_SQL),
    (Q.price_range_rows, Q.PRICE_RANGE_ROWS_SQL),
    (Q.year_range_rows, Q.YEAR_RANGE_ROWS_SQL),
    (Q.measurement_make_rows, Q.MEASUREMENT_MAKE_ROWS_SQL),
    (Q.price_money_parse, Q.PRICE_MONEY_PARSE_SQL),
    (Q.price_digits_parse, Q.PRICE_DIGITS_PARSE_SQL),
    (Q.integer_coercion, Q.INTEGER_COERCION_SQL),
    (Q.key_text_normalization, Q.KEY_TEXT_NORMALIZATION_SQL),
    (Q.city_validation, Q.CITY_VALIDATION_SQL),
    (Q.shared_model_names, Q.SHARED_MODEL_NAMES_SQL),
    (Q.repeated_listing_ids, Q.REPEATED_LISTING_IDS_SQL),
    (Q.drop_repeated_headers_job, Q.DROP_REPEATED_HEADERS_SQL),
    (Q.price_band_assignment, Q.PRICE_BAND_ASSIGNMENT_SQL),
])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, folder), sql, folder) > 0


def test_required_counts_never_grow(spark, medium):
    kept = {r["mode"]: r["kept_rows"] for r in Q.required_field_counts(spark, medium).collect()}
    assert kept["null"] >= kept["blank"] >= kept["literal"]


def test_raw_profile_counts(spark, odd):
    rows = {r["column_name"]: r for r in Q.raw_field_profile(spark, odd).collect()}
    total = rows["listing_id"]["rows"]
    assert rows["listing_id"]["nulls"] == 0
    assert all(r["rows"] == total for r in rows.values())
    assert rows["make_name"]["null_words"] > 0
    assert len(rows) == 28


def test_profile_counts_cover_fourteen(spark, medium):
    out = Q.cleaning_profile_counts(spark, medium).collect()
    assert len(out) == 14
    assert all(0 < r["kept_rows"] <= r["rows"] for r in out)


def test_distinct_estimate_within_bound(spark, medium):
    from tests.oracle import duck_rows
    _, exact = duck_rows(
        f"SELECT make_name, count(*), count(DISTINCT listing_id) FROM car_listings WHERE {Q._NOT_HEADER} GROUP BY 1",
        medium)
    est = {r["make_name"]: (r["rows"], r["distinct_listings_estimate"])
           for r in Q.make_distinct_listings_approx(spark, medium).collect()}
    for make, rows, distinct in exact:
        assert est[make][0] == rows
        assert abs(est[make][1] - distinct) <= 0.05 * distinct
