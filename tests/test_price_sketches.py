"""Price percentiles from stored sketches against a direct ranking."""

from __future__ import annotations

from collections import defaultdict

from lotlens.plans import price_sketches
from lotlens.plans.model_stats import _CLEAN_ROWS, SAMPLE_LABELS_SQL
from lotlens.sources.tables import listings
from tests.oracle import duck_rows


def test_ranks_within_the_stated_error(spark, medium, scratch):
    _, rows = duck_rows(f"SELECT sample_label, make_name, model_name, p FROM ({_CLEAN_ROWS}) JOIN ({SAMPLE_LABELS_SQL}) ON source_file = file_name", medium)
    prices = defaultdict(list)
    for *key, price in rows:
        prices[tuple(key)].append(price)
    got = price_sketches.price_quantiles_per_sample(spark, medium, scratch).collect()
    assert {tuple(r)[:3]: r["n"] for r in got} == {key: len(p) for key, p in prices.items()}
    for r in got:
        own = prices[tuple(r)[:3]]
        for percent in (10, 50, 90):
            value, slack = r[f"p{percent}"], 0.005 * len(own) + 1
            assert value in own
            assert sum(p < value for p in own) - slack <= percent / 100 * len(own) <= sum(p <= value for p in own) + slack


def test_only_new_files_are_sketched(spark, medium, scratch):
    raw = listings(spark, medium)
    first = raw.select("source_file").filter("source_file is not null").orderBy("source_file").first()[0]
    price_sketches.add_price_sketches(raw.filter(raw["source_file"] == first), scratch)
    (before,) = price_sketches.finished_runs(spark, scratch)
    sketches = price_sketches.add_price_sketches(raw, scratch)
    assert len(price_sketches.finished_runs(spark, scratch)) == 2
    assert {r[0] for r in spark.read.parquet(f"{before}/sketches").select("source_file").distinct().collect()} == {first}
    whole = price_sketches.merged_percentiles(sketches).select("n").groupBy().sum().first()[0]
    assert whole == price_sketches.clean(raw.filter("source_file is not null"), price_sketches.P.MODEL_STATS).count()
    price_sketches.add_price_sketches(raw, scratch)
    assert len(price_sketches.finished_runs(spark, scratch)) == 2
