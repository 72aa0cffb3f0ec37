"""The cars SQL view and the price estimation model."""

from __future__ import annotations

import os

from lotlens.plans import price_model, sql_view
from lotlens.plans import sql_parts as S
from lotlens.sources.sinks import latest_run
from tests.oracle import assert_same_rows, duck_rows


def test_cars_view_answers_sql(spark, medium):
    assert assert_same_rows(sql_view.cars_sql_view(spark, medium), sql_view.CARS_MAKE_OVERVIEW_SQL, medium) > 0
    assert spark.sql("SELECT count(*) FROM cars").first()[0] > 0


def test_price_model_beats_per_model_median(spark, medium, scratch):
    preds = price_model.price_estimate_model(spark, medium, out=os.path.join(scratch, "model")).collect()
    by_id = {r["listing_id"]: r["predicted_price"] for r in preds}
    assert all(p > 0 for p in by_id.values())
    rows_sql = f"""
        SELECT listing_id, {S.strip('make_name')} AS mk, {S.strip('model_name')} AS md, {S.money('price')} AS p
        FROM car_listings
        WHERE {S.not_header()} AND make_name IS NOT NULL AND model_name IS NOT NULL
          AND {S.money('price')} > 0 AND {S.money('price')} < 1000000
          AND {S.trunc_int('year')} BETWEEN 1900 AND 2025"""
    _, held = duck_rows(f"SELECT * FROM ({rows_sql}) WHERE listing_id LIKE '%0'", medium)
    _, base = duck_rows(f"SELECT mk, md, median(p) FROM ({rows_sql}) WHERE listing_id NOT LIKE '%0' GROUP BY 1, 2",
                        medium)
    _, glob = duck_rows(f"SELECT median(p) FROM ({rows_sql}) WHERE listing_id NOT LIKE '%0'", medium)
    baseline = {(mk, md): m for mk, md, m in base}
    assert set(by_id) == {r[0] for r in held}

    def median(xs):
        xs = sorted(xs)
        return xs[len(xs) // 2]

    model_err = median(abs(by_id[i] - p) / p for i, _, _, p in held)
    base_err = median(abs(baseline.get((mk, md), glob[0][0]) - p) / p for _, mk, md, p in held)
    assert model_err <= base_err
    run = latest_run(spark, os.path.join(scratch, "model"))
    metrics = spark.read.parquet(f"{run}/metrics").first()
    assert metrics["model_error"] <= metrics["baseline_error"]
    assert os.path.isdir(os.path.join(run, "model"))
