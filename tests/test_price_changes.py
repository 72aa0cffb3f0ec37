"""Price changes of re-listed cars."""

from __future__ import annotations

import datetime as dt

import pytest

from lotlens.plans.price_changes import LISTING_PRICE_CHANGES_SQL, listing_price_changes, price_changes
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(listing_price_changes(spark, folder), LISTING_PRICE_CHANGES_SQL, folder, places=9) > 0


def test_lowest_price_of_a_time_counts(spark):
    days = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    rows = [("a", 0, 10.0), ("a", 0, 9.0), ("a", 1, 9.0), ("a", 1, 9.0), ("a", 2, 7.0), ("a", 3, 8.0), ("a", 3, 12.0), ("b", 0, 1.0), ("b", 0, 2.0)]
    prices = spark.createDataFrame([(i, days[d], p) for i, d, p in rows], "listing_id string, at timestamp, price double")
    assert [tuple(r) for r in price_changes(prices).collect()] == [("a", days[0], days[3], 9.0, 8.0, 1, 1)]
