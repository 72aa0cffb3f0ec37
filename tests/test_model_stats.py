"""Model statistics reports against their reference SQL, and small cases."""

from __future__ import annotations

import pytest

from lotlens.plans import model_stats as M
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (M.model_stats_job, M.MODEL_STATS_SQL),
    (M.model_stats_report_rdd, M.MODEL_STATS_BLANK_KEYS_SQL),
    (M.model_stats_report_mr, M.MODEL_STATS_NULL_WORDS_SQL),
    (M.model_stats_report_local, M.MODEL_STATS_ANY_FEATURES_SQL),
    (M.make_model_stats_rollup, M.MAKE_MODEL_ROLLUP_SQL),
    (M.model_price_quantiles, M.MODEL_PRICE_QUANTILES_SQL),
    (M.model_stats_per_sample, M.MODEL_STATS_PER_SAMPLE_SQL),
    (M.clean_listings, M.CLEAN_LISTINGS_SQL),
    (M.rejected_listings, M.REJECTED_LISTINGS_SQL),
    (M.model_stats_text_lines, M.MODEL_STATS_LINES_SQL),
    (M.model_stats_preview, M.MODEL_STATS_PREVIEW_SQL),
])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    n = assert_same_rows(job(spark, folder), sql, folder)
    assert n > 0


def test_percentiles_on_hot_group(spark):
    """A made-up group holding most rows, with repeated and spread-out values, against a direct ranking."""
    import random
    from lotlens.operators.stats import exact_percentiles
    rng = random.Random(3)
    rows = [("hot", float(rng.choice([rng.randint(1, 5000), 100, 100, 250000]))) for _ in range(3000)]
    rows += [("cold", float(x)) for x in (5, 1, 3)] + [("one", 7.0), ("neg", -2.0), ("neg", 0.0), ("neg", 3.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["n"], r["p10"], r["p50"], r["p90"]) for r in exact_percentiles(df, ["g"], "v").collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        want = tuple(vals[max(1, -(-p * n // 100)) - 1] for p in (10, 50, 90))
        assert got[g] == (n, *want), g
