"""Properties: components match a union-find, kept plus rejected rows are the input, layout changes nothing."""

from __future__ import annotations

import random

import pytest

from lotlens.operators import profiles as P
from lotlens.operators.cleaning import clean, rejected
from lotlens.operators.graph import connected_components
from lotlens.plans import model_stats, price_band
from lotlens.sources.tables import listings


def union_find_labels(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    nodes = [f"m{i:03d}" for i in range(80)]
    edges = [tuple(rng.sample(nodes, 2)) for _ in range(rng.randint(20, 90))]
    edges += [(nodes[i], nodes[i + 1]) for i in range(10, 30)]  # a long chain
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == union_find_labels(edges)


@pytest.mark.parametrize("profile", [P.MODEL_STATS, P.PRICE_BAND_NULL_WORD_CHECKS, P.SIMILAR_COMPONENTS])
def test_kept_plus_rejected_is_the_input(spark, odd, profile):
    raw = listings(spark, odd)
    assert clean(raw, profile).count() + rejected(raw, profile).count() == raw.count()


def test_repartitioning_changes_nothing(spark, medium):
    raw = listings(spark, medium)
    for report in (model_stats.model_stats_report, price_band.price_band_report):
        a = sorted(map(tuple, report(raw).collect()))
        b = sorted(map(tuple, report(raw.repartition(7, "model_name")).collect()))
        assert a == b
