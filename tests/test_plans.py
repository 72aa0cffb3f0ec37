"""Plan shapes: no nested-loop joins, no Python evaluation in the reports, pruned scans."""

from __future__ import annotations

import pytest

from lotlens.operators import profiles as P
from lotlens.operators.similarity import similar_pairs
from lotlens.plans import model_stats, price_band, quality, similar_models


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [similar_models.similar_model_pairs, similar_models.similar_models_closed,
                                 similar_models.similar_models_forward, similar_models.similar_models_open])
def test_similarity_has_no_nested_loop_join(spark, small, job):
    plan = _plan(job(spark, small))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_grid_join_is_an_equi_join(spark, small):
    feats = similar_models.features_of(model_stats.listings(spark, small), P.SIMILAR_CLOSED, rounded=False)
    plan = _plan(similar_pairs(feats))
    assert "NestedLoopJoin" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


@pytest.mark.parametrize("job", [model_stats.model_stats_report_local, price_band.price_band_report_letters,
                                 price_band.description_words_stopworded, quality.raw_field_profile])
def test_reports_run_without_python(spark, small, job):
    plan = _plan(job(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_price_bands_clean_and_split_rows_once(spark, small):
    rows = price_band.banded(model_stats.listings(spark, small), P.PRICE_BAND_NULL_WORDS)
    plan = _plan(price_band.per_word_counts(rows, "letters"))
    assert plan.count("FileScan") == 1 and plan.count("Generate ") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(quality.positive_feature_rows(spark, small))
    assert "ReadSchema: struct<horsepower:string,engine_displacement:string,source_file:string>" in plan


def test_header_check_pushes_its_filter(spark, small):
    plan = _plan(price_band.description_words_nonword(spark, small))
    assert "EqualTo(listing_id,listing_id)" in plan
