"""Means of unrounded and huge values, and readers that meet broken or unfinished output."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest

from lotlens.functions.numeric import half_up_mean
from lotlens.functions.text import city_ok
from lotlens.sources.sinks import new_run, write_lines
from lotlens.streaming import reports
from lotlens.streaming.incremental import _read_or_empty


@pytest.mark.parametrize("values", [[10.004, 10.005], [0.005], [23995.0, 24000.5, 1.25], [12345678901234567890.0], [1e30, 5.0], [-1.005]])
def test_mean_rounds_once(spark, values):
    got = spark.createDataFrame([(v,) for v in values], "v double").agg(half_up_mean("v")).first()[0]
    exact = sum(Decimal(str(v)) for v in values) / len(values)
    expected = float(exact) if max(values) >= 1e18 else float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert got == pytest.approx(expected, rel=1e-15)


def test_unreadable_log_is_an_error(spark, scratch):
    assert _read_or_empty(spark, f"{scratch}/none", "step string").count() == 0
    with open(f"{scratch}/broken.parquet", "w") as file:
        file.write("made up: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        _read_or_empty(spark, f"{scratch}/broken.parquet", "step string").count()


def test_unfinished_report_is_skipped(spark, scratch):
    spark.range(3).write.parquet(f"{reports.snapshot_folder(scratch, 1)}/report")
    spark.range(5).write.parquet(f"{reports.snapshot_folder(scratch, 2)}/other")
    assert reports.current(spark, scratch).count() == 3
    assert new_run(scratch) < new_run(scratch)


def test_line_breaks_stay_within_a_line(spark, scratch):
    write_lines(spark.createDataFrame([("b",), ("a\nx\ry",)], "line string"), f"{scratch}/lines")
    assert [r["value"] for r in spark.read.text(f"{scratch}/lines").orderBy("value").collect()] == ["a\\nx\\ry", "b"]


def test_permissive_cities_hold_any_white_space(spark):
    cities = ["New\xa0Lomar", "New\u2003Lomar", "New\tLomar", "New\x1cLomar", "New_Lomar", ""]
    rows = spark.createDataFrame([(c,) for c in cities], "city string").select(city_ok("city", "permissive").alias("ok")).collect()
    assert [r["ok"] for r in rows] == [True] * 4 + [False] * 2
