"""Streaming and incremental jobs: restart from checkpoints, final results equal the batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lotlens.operators.headers import drop_repeated_headers
from lotlens.plans import model_stats, price_band, similar_models
from lotlens.sources.tables import listing_files, listings
from lotlens.streaming import incremental, jobs, reports
from tests.oracle import assert_same_rows


def _rows(df):
    from collections import Counter
    from tests.oracle import _norm
    return Counter(_norm(tuple(r), None) for r in df.collect())


@pytest.fixture()
def landing(spark, medium, scratch):
    """The listing table split by source file and id into several Parquet drops, delivered in two halves."""
    raw = listings(spark, medium).withColumn("_part", F.abs(F.hash("listing_id", "source_file")) % 6)
    staged = os.path.join(scratch, "staged")
    raw.write.partitionBy("_part").parquet(staged)
    land = os.path.join(scratch, "landing")
    os.makedirs(land)

    def deliver(parts):
        for p in parts:
            spark.read.parquet(os.path.join(staged, f"_part={p}")).coalesce(1) \
                .write.parquet(os.path.join(land, f"drop_{p}"))
    return land, deliver


def _two_halves(start, spark, landing, scratch):
    land, deliver = landing
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    deliver([0, 1, 2])
    result = start(spark, f"{land}/*", out, ckpt, max_files_per_trigger=1)
    for q in result if isinstance(result, tuple) else (result,):
        q.awaitTermination()
    deliver([3, 4, 5])
    result = start(spark, f"{land}/*", out, ckpt, max_files_per_trigger=2)
    for q in result if isinstance(result, tuple) else (result,):
        q.awaitTermination()
    return out


def test_model_stats_stream_restart(spark, medium, landing, scratch):
    out = _two_halves(reports.start_model_stats, spark, landing, scratch)
    got = reports.current(spark, out)
    assert _rows(got) == _rows(model_stats.model_stats_report(listings(spark, medium)))


def test_price_band_stream_restart(spark, medium, landing, scratch):
    out = _two_halves(reports.start_price_band, spark, landing, scratch)
    got = reports.current(spark, out)
    assert _rows(got) == _rows(price_band.price_band_report(listings(spark, medium)))


def test_daily_new_listings_stream_restart(spark, medium, landing, scratch):
    out = _two_halves(reports.start_daily_new_listings, spark, landing, scratch)
    assert assert_same_rows(reports.daily_new_listings_result(spark, out), jobs.DAILY_NEW_LISTINGS_SQL, medium) > 0


def test_similar_models_stream_restart(spark, medium, landing, scratch):
    out = _two_halves(reports.start_similar_models, spark, landing, scratch)
    got = reports.current(spark, out)
    want = similar_models.similar_models_job(spark, medium, out=os.path.join(scratch, "batch"))
    assert _rows(got) == _rows(want)


def test_registered_stream_jobs_run(spark, small):
    assert jobs.model_stats_streaming(spark, small).count() > 0
    assert jobs.daily_new_listings_by_make(spark, small).count() > 0


def test_delivered_files_load_resumes(spark, medium, scratch):
    out = os.path.join(scratch, "loads")
    files, rows = listing_files(spark, medium), listings(spark, medium)
    first = incremental.load_delivered_files(spark, files, rows, out, files_per_step=1)
    again = incremental.load_delivered_files(spark, files, rows, out, files_per_step=1)
    assert _rows(first) == _rows(again)
    assert assert_same_rows(again, jobs.DELIVERED_FILES_SQL, medium) > 0
    steps = spark.read.parquet(f"{out}/progress")
    assert steps.count() == steps.select("file_name").distinct().count()


def test_upsert_in_parts_equals_one_shot(spark, medium):
    files = listing_files(spark, medium)
    stamped = incremental.with_delivery_time(listings(spark, medium), files)
    first, second = stamped.filter(F.col("source_file") < "listings_000001"), \
        stamped.filter(F.col("source_file") >= "listings_000001")
    parts = incremental.upsert_latest(incremental.upsert_latest(None, second), first)
    whole = incremental.latest_versions(listings(spark, medium), files)
    assert _rows(parts) == _rows(whole)
    n_ids = drop_repeated_headers(listings(spark, medium)).select("listing_id").distinct().count()
    assert whole.count() == n_ids
