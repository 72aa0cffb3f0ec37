"""Price band reports and description word counts against their reference SQL."""

from __future__ import annotations

import pytest

from lotlens.operators.words import approx_top_words
from lotlens.plans import price_band as B
from tests.oracle import assert_same_rows, duck_rows


@pytest.mark.parametrize("job, sql", [
    (B.price_band_job, B.PRICE_BAND_SQL),
    (B.price_band_report_unbiased, B.PRICE_BAND_UNBIASED_SQL),
    (B.price_band_report_letters, B.PRICE_BAND_LETTERS_SQL),
    (B.price_band_report_stopworded, B.PRICE_BAND_STOPWORDED_SQL),
    (B.price_band_per_sample, B.PRICE_BAND_PER_SAMPLE_SQL),
    (B.price_band_text_lines, B.PRICE_BAND_LINES_SQL),
    (B.price_band_word_counts, B.PRICE_BAND_WORD_COUNTS_SQL),
    (B.description_words_nonword, B.DESCRIPTION_WORDS_NONWORD_SQL),
    (B.description_words_letters, B.DESCRIPTION_WORDS_LETTERS_SQL),
    (B.description_words_stopworded, B.DESCRIPTION_WORDS_STOPWORDED_SQL),
    (B.rejected_price_band_rows, B.REJECTED_PRICE_BAND_ROWS_SQL),
])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, folder), sql, folder) > 0


def test_city_top_words_within_bounds(spark, medium):
    _, exact = duck_rows(
        "SELECT city, word, count(*) FROM (SELECT city, unnest(list_filter(list_transform("
        "regexp_split_to_array(description, '[^A-Za-z0-9_]+'), lambda w: lower(w)), lambda w: w <> '')) AS word "
        f"FROM car_listings WHERE city IS NOT NULL AND description IS NOT NULL AND {B.S.not_header()}) GROUP BY 1, 2",
        medium)
    true = {}
    for city, word, n in exact:
        true.setdefault(city, {})[word] = n
    got = {}
    for r in B.city_top_words_approx(spark, medium).collect():
        got.setdefault(r["city"], {})[r["word"]] = r["n_approx"]
    assert set(got) == set(true)
    for city, words in true.items():
        total = sum(words.values())
        tenth = sorted(words.values(), reverse=True)[9] if len(words) >= 10 else 0
        assert len(got[city]) == min(10, len(words))
        for word, n in got[city].items():
            assert abs(n - words[word]) <= 0.001 * total
            assert words[word] >= tenth - 0.002 * total


def test_top_words_of_large_vocabularies(spark):
    """Made-up groups: one with frequent words among very many rare ones, one with rare words only, one of three words."""
    rows = spark.range(60_000).selectExpr("'flat' AS g", "concat('w', id) AS text") \
        .unionByName(spark.range(60_000).selectExpr("'steep' AS g", "concat('w', id, ' top', id % 10, ' top', id % 10) AS text")) \
        .unionByName(spark.createDataFrame([("few", "a b b"), ("few", "c, b"), ("none", "--")], "g string, text string"))
    got = {}
    for r in approx_top_words(rows, "g", text="text").collect():
        got.setdefault(r["g"], {})[r["word"]] = r["n"]
    assert got["few"] == {"a": 1, "b": 3, "c": 1} and "none" not in got
    assert len(got["flat"]) == 10 and all(abs(n - 1) <= 60 for n in got["flat"].values())
    assert set(got["steep"]) == {f"top{i}" for i in range(10)} and all(abs(n - 12_000) <= 180 for n in got["steep"].values())


def test_tokenizers_on_example(spark):
    from pyspark.sql import functions as F
    from lotlens.functions.text import letter_tokens, nonword_tokens, stopworded_tokens
    df = spark.createDataFrame([("The GREAT café, great 4x4 and A/C: don't miss x_y!",)], "d string")
    row = df.select(nonword_tokens("d").alias("a"), letter_tokens("d").alias("b"),
                    stopworded_tokens("d").alias("c")).first()
    assert row["a"] == ["the", "great", "caf", "great", "4x4", "and", "a", "c", "don", "t", "miss", "x_y"]
    assert row["b"] == ["the", "great", "great", "and", "don", "miss"]
    assert row["c"] == ["great", "café", "great", "miss"]
    assert F is not None


def test_city_test_skipped_without_city_column(spark, small):
    raw = B.listings(spark, small).drop("city")
    rows = B.price_band_report(raw).collect()
    assert rows and all(r["city"] is None for r in rows)
    assert sum(r["num_auto"] for r in rows) > 0
