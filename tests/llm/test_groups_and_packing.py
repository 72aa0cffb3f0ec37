"""Near-duplicate groups against all pairs, and packing against its input.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from lotlens.llm import near_duplicates, packing


def _set(text, n_words):
    words = (text or "").split()
    return {tuple(words[i:i + n_words]) for i in range(max(1, len(words) - n_words + 1))} if words else set()


def _groups(n, links):
    group = list(range(n))
    for a, b in links:
        least, other = sorted((group[a], group[b]))
        group = [least if g == other else g for g in group]
    return group


def test_blocks_of_a_key_join_all_that_links_join():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 80, np.int64).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[i:], rng.integers(0, 1 << 63, i, np.int64).astype(np.uint64)])) for i in range(0, 40, 3)]
    n = len(sets)
    ids, side, keys = np.arange(n), np.arange(n) % 2, np.tile([7, 8], (n, 1))
    signature = np.array([near_duplicates.minima(s).astype(np.uint8) for s in sets])

    def links(key):
        found = []
        for sides in ([0], [1], [0, 1]):
            m = np.flatnonzero(np.isin(side, sides))
            found += near_duplicates._links_across(key, side[m], ids[m], ids[m], signature[m], keys[m], [sets[i] for i in m])
        return found

    similar = [(i, j) for i in range(n) for j in range(i) if 100 * len({*sets[i]} & {*sets[j]}) >= 80 * len({*sets[i]} | {*sets[j]})]
    assert 1 < len(set(_groups(n, similar))) < n
    assert _groups(n, links(7)) == _groups(n, similar)
    assert links(8) == []


def test_two_that_were_compared_are_not_fetched_again(spark, monkeypatch):
    texts = []
    for pair in range(20):  # two thirds of the word pairs are shared: enough to meet, too few for a link
        words = [f"p{pair}w{i}" for i in range(100)]
        texts += [" ".join(words), " ".join(words[:80] + [f"x{w}" for w in words[80:]])]
    fetched, full_sets = [], near_duplicates._full_sets

    def noted(docs, ids, n_words):
        fetched.append(ids.count())
        return full_sets(docs, ids, n_words)
    monkeypatch.setattr(near_duplicates, "_full_sets", noted)
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2).collect()
    assert len(groups) == len(texts) and all(r["kept"] for r in groups)
    assert fetched[1:] == [0]


def test_texts_are_filtered_by_id_before_they_are_shuffled(spark):
    docs = spark.range(-5000, 5000).selectExpr("id", "string(id) as text").unionByName(spark.sql("select bigint(null) as id, 'none' as text"))
    found = [r["id"] for r in near_duplicates._likely(docs, spark.range(-5000, 5000, 50)).collect()]
    assert set(range(-5000, 5000, 50)) <= set(found) and len(found) < 250


def test_only_wanted_texts_are_shuffled(spark, monkeypatch):
    planned, stage = [], near_duplicates.stage

    def noted(frame, path):
        planned.append(frame._jdf.queryExecution().optimizedPlan().toString())
        return stage(frame, path)

    monkeypatch.setattr(near_duplicates, "stage", noted)
    docs = spark.range(40).select("id", F.concat_ws(" ", F.lit("text"), "id").alias("text"))
    wanted = spark.range(0, 60, 7)
    assert sorted(r["id"] for r in near_duplicates._full_sets(docs, wanted, 2).collect()) == list(range(0, 40, 7))
    outer, inner = (line for line in planned[0].splitlines() if "Join " in line)
    assert "broadcast" in inner and "broadcast" not in outer  # the filter comes first


def test_rows_are_dropped_not_ids(spark):
    copied, other = "this text is here twice and one of the two must go", "something else that happens to have an id in use already"
    rows = [(3, copied), (5, copied), (5, other), (7, "said three times over by mistake"), (7, "said three times over by mistake"),
            (7, "said three times over by mistake"), (None, None), (8, None), (8, "")]
    kept = near_duplicates.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = sorted((r["text"] or "") for r in kept)
    assert texts == ["", "", "", "said three times over by mistake", other, copied]


def test_packing_wastes_little():
    rng = random.Random(1)
    sizes = [min(32_768, int(rng.lognormvariate(7, 1.2)) + 1) for _ in range(5000)]
    packed = packing.pack(sizes)
    assert sorted(i for _, items in packed for i in items) == list(range(5000))
    assert sum(sizes) > 0.98 * sum(capacity for capacity, _ in packed)
