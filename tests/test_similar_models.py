"""Similar-model groups: tolerance join, components and the five group definitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lotlens.operators.graph import connected_components
from lotlens.operators.similarity import cheapest_similar, model_features, similar_pairs, spanning_links
from lotlens.operators import similarity
from lotlens.plans import similar_models as M
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (M.model_features_job, M.MODEL_FEATURES_SQL),
    (M.similar_model_pairs, M.SIMILAR_MODEL_PAIRS_SQL),
    (M.similar_model_pairs_either, M.SIMILAR_MODEL_PAIRS_EITHER_SQL),
    (M.model_components, M.MODEL_COMPONENTS_SQL),
    (M.similar_models_job, M.SIMILAR_MODELS_SQL),
    (M.similar_models_text_lines, M.SIMILAR_MODELS_LINES_SQL),
    (M.largest_similar_groups, M.LARGEST_SIMILAR_GROUPS_SQL),
    (M.model_neighbourhoods_closed, M.MODEL_NEIGHBOURHOODS_CLOSED_SQL),
    (M.similar_models_closed, M.SIMILAR_MODELS_CLOSED_SQL),
    (M.similar_models_forward, M.SIMILAR_MODELS_FORWARD_SQL),
    (M.similar_models_open, M.SIMILAR_MODELS_OPEN_SQL),
    (M.similar_models_open_weighted, M.SIMILAR_MODELS_OPEN_WEIGHTED_SQL),
    (M.cheaper_similar_models, M.CHEAPER_SIMILAR_MODELS_SQL),
    (M.similar_models_per_sample, M.SIMILAR_MODELS_PER_SAMPLE_SQL),
])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, folder), sql, folder, places=9) > 0


# Eleven made-up listings of eight models: A-B-C is a chain, D is isolated, E-F passes
# only from F's side, and G-H passes each feature from a different side.
SMALL_CASE = [
    ("A", 70, 2000, 10000), ("A", 130, 2000, 20000), ("B", 108, 2000, 30000), ("C", 106, 2000, 40000),
    ("C", 116, 2000, 60000), ("C", 126, 2000, 50000), ("D", 300, 5000, 70000), ("E", 180, 3000, 8000),
    ("F", 200, 3000, 12000), ("G", 400, 1800, 90000), ("H", 360, 2000, 80000),
]


@pytest.fixture()
def small_features(spark):
    rows = [(m, float(hp), float(ed), float(p)) for m, hp, ed, p in SMALL_CASE]
    df = spark.createDataFrame(rows, "model_name string, horsepower double, engine_displacement double, "
                                           "price double")
    return model_features(df, rounded=True)


def all_pairs_reference(features, tol, anchor):
    """Brute force: test every pair of models (a nested-loop join), for small inputs only."""
    p = features.select(F.col("model_name").alias("m"), "avg_hp", "avg_ed") \
        .filter((F.col("avg_hp") > 0) & (F.col("avg_ed") > 0))
    a = p.select(F.col("m").alias("a_m"), F.col("avg_hp").alias("a_hp"), F.col("avg_ed").alias("a_ed"))
    b = p.select(F.col("m").alias("b_m"), F.col("avg_hp").alias("b_hp"), F.col("avg_ed").alias("b_ed"))
    d_hp, d_ed = F.abs(F.col("a_hp") - F.col("b_hp")), F.abs(F.col("a_ed") - F.col("b_ed"))
    test = (d_hp / F.col("a_hp") <= tol) & (d_ed / F.col("a_ed") <= tol)
    if anchor == "either":
        test = test | ((d_hp / F.col("b_hp") <= tol) & (d_ed / F.col("b_ed") <= tol))
    return a.join(b, (F.col("a_m") < F.col("b_m")) & test).select(F.col("a_m").alias("src"), F.col("b_m").alias("dst"))


def _pairs(df):
    return sorted((r["src"], r["dst"]) for r in df.collect())


def test_small_case_edges(small_features):
    assert _pairs(similar_pairs(small_features, 0.1, "first_name")) == [("A", "B"), ("B", "C")]
    assert _pairs(similar_pairs(small_features, 0.1, "either")) == [("A", "B"), ("B", "C"), ("E", "F")]


def test_small_case_components(small_features):
    edges = similar_pairs(small_features, 0.1, "either")
    rows = sorted(tuple(r) for r in M.component_groups(small_features, edges).collect())
    assert rows == [("A", ["A", "B", "C"], 31666.67, "C"), ("E", ["E", "F"], 10000.0, "F")]


@pytest.mark.parametrize("anchor", ["first_name", "either"])
def test_grid_join_equals_all_pairs(spark, anchor):
    import random
    rng = random.Random(7)
    rows = []
    for i in range(400):
        hp = rng.choice([rng.uniform(50, 600), 100.0, 110.0, 90.0, 111.11])
        ed = rng.choice([rng.uniform(900, 6000), 2000.0, 2200.0, 1800.0])
        rows.append((f"m{i:04d}", round(hp, 2), round(ed, 2)))
    rows.append(("zero", 0.0, 1000.0))
    feats = spark.createDataFrame(rows, "model_name string, avg_hp double, avg_ed double")
    assert _pairs(similar_pairs(feats, 0.1, anchor)) == _pairs(all_pairs_reference(feats, 0.1, anchor))


def test_components_on_long_chain(spark):
    n = 300
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n)] +
                                  [("x1", "x2"), ("x3", "x2")], "src string, dst string")
    comps = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert len(comps) == n + 1 + 3
    assert set(comps[f"n{i:04d}"] for i in range(n + 1)) == {"n0000"}
    assert comps["x3"] == "x1"


def test_components_round_limit(spark):
    from lotlens.operators.graph import ComponentsDidNotConverge
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(64)], "src string, dst string")
    with pytest.raises(ComponentsDidNotConverge):
        connected_components(edges, max_rounds=1)
    assert F is not None


def random_features(spark, n, spread):
    """Made-up models, many of them alike, some on the very edge of the tolerance."""
    rng = random.Random(n)
    rows = []
    for i in range(n):
        hp, ed = (rng.choice([100.0, 110.0, 111.12, 90.0, 121.0, 99.99]) * (1 + rng.choice([0, spread]) * rng.random()) for _ in range(2))
        rows.append((f"m{i:04d}", round(hp, 2), round(ed * 20 ** rng.choice([0, 1]), 2), round(rng.choice([5e3, 7e3, 9e3]) + rng.choice([0, rng.random()]) * 900, 2)))
    rows += [("zero", 0.0, 100.0, 5.0), ("none", None, 100.0, 5.0)]
    return spark.createDataFrame(rows, "model_name string, avg_hp double, avg_ed double, avg_price double")


@pytest.mark.parametrize("n, spread", [(0, 0), (1, 0), (60, 0.3), (150, 0.02), (250, 1.5)])
def test_links_and_partners_equal_all_pairs(spark, monkeypatch, n, spread):
    monkeypatch.setattr(similarity, "BLOCK_MODELS", 7)
    features = random_features(spark, n, spread).cache()
    pairs = _pairs(all_pairs_reference(features, 0.1, "either"))
    assert _pairs(similar_pairs(features, 0.1, "either")) == pairs
    links = _pairs(spanning_links(features, 0.1))
    assert set(links) <= set(pairs)

    def component_of(edges):
        least = {}
        for a, b in edges:
            x, y = least.setdefault(a, a), least.setdefault(b, b)
            least.update({k: min(x, y) for k, v in least.items() if v in (x, y)})
        return least

    assert component_of(links) == component_of(pairs)
    price = {r["model_name"]: r["avg_price"] for r in features.collect()}
    expected = {}
    for a, b in pairs + [(b, a) for a, b in pairs]:
        if price[b] < price[a]:
            expected[a] = min(expected.get(a, (price[b], b)), (price[b], b))
    found = {r["model_name"]: (r["alternative_avg_price"], r["alternative"]) for r in cheapest_similar(features, 0.1).collect()}
    assert found == expected


def test_equal_models_need_one_link_each(spark):
    features = spark.range(10_000).selectExpr("concat('m', id) as model_name", "200.0 + id % 7 as avg_hp", "2000.0D as avg_ed", "1.0D as avg_price")
    assert spanning_links(features.withColumn("avg_hp", F.col("avg_hp").cast("double")), 0.1).count() < 10_100


def test_a_huge_price_does_not_stop_a_report(spark):
    rows = [("A", 100.0, 2000.0, 1e37), ("A", 100.0, 2000.0, 5.0), ("B", 101.0, 2000.0, 10.004), ("B", 101.0, 2000.0, 10.005)]
    df = spark.createDataFrame(rows, "model_name string, horsepower double, engine_displacement double, price double")
    features = model_features(df)
    merged = similarity.features_from_sums(similarity.feature_sums(df))
    for table in (features, merged):
        assert [r["avg_price"] for r in table.orderBy("model_name").collect()] == [pytest.approx(5e36), 10.0]
    groups = M.component_groups(features, spanning_links(features, 0.1))
    assert [r["line"] for r in M.similar_models_lines(groups).collect()] == ["A | members=['A', 'B'] | avg_price=2.5E36 | top_power_model=B"]
