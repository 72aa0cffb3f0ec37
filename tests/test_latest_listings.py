"""The bucketed table of latest versions.  All listings are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from lotlens.plans import latest_listings
from lotlens.plans.latest_listings import merge_deliveries


def tables(spark, rows, days):
    files = [(name, dt.datetime(2024, 1, day)) for name, day in days.items()]
    return (spark.createDataFrame(rows, "listing_id string, price string, make_name string, source_file string"),
            spark.createDataFrame(files, "file_name string, delivered_at timestamp"))


def prices(table):
    return {r["listing_id"]: r["price"] for r in table.collect()}


def test_a_delivery_rewrites_only_its_buckets(spark, scratch, monkeypatch):
    first = [(str(i), "1", "O", "a.csv") for i in range(50)] + [("7", "2", "O", "b.csv"), (None, "5", "O", None)]
    days = {"a.csv": 2, "b.csv": 3}
    assert merge_deliveries(*tables(spark, [], days), scratch, buckets=16) is None
    before = {**{str(i): "1" for i in range(50)}, "7": "2", None: "5"}
    assert prices(merge_deliveries(*tables(spark, first, days), scratch, buckets=16)) == before
    paths = latest_listings._bucket_paths(spark, scratch)

    more = first + [("7", "0", "O", "late.csv"), ("8", "3", "O", "c.csv"), ("new", "4", "O", "c.csv")]
    days |= {"late.csv": 1, "c.csv": 4}
    with monkeypatch.context() as stopping:  # after the buckets were written, before the manifest was
        def stop(*_):
            raise RuntimeError("stopped")
        stopping.setattr(latest_listings, "write_table", stop)
        with pytest.raises(RuntimeError):
            merge_deliveries(*tables(spark, more, days), scratch, buckets=16)
    assert prices(latest_listings.latest_listings(spark, scratch)) == before

    after = {**before, "8": "3", "new": "4"}
    assert prices(merge_deliveries(*tables(spark, more, days), scratch, buckets=16)) == after
    now = latest_listings._bucket_paths(spark, scratch)
    assert 1 <= sum(paths.get(b) != p for b, p in now.items()) <= 3
    assert prices(merge_deliveries(*tables(spark, more, days), scratch, buckets=16)) == after
    assert latest_listings._bucket_paths(spark, scratch) == now
