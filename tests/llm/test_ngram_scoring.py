"""The word-pair model against plain counting.  All texts are made up for these tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotlens.llm import ngram_scoring as scoring
from lotlens.llm.ngram_trie import Ascending, PairTrie


@pytest.mark.parametrize("values", [[], [0], [7], [0, 1, 2, 3], [5, 1 << 40, (1 << 63) - 1],
                                    np.cumsum(np.random.default_rng(3).integers(1, 90_000, 5_000)).tolist()])
def test_ascending_integers(values):
    sequence = Ascending(np.array(values, np.uint64))
    places = np.arange(len(values))
    assert sequence.at(places).tolist() == values if values else sequence.n == 0
    others = sorted({v + d for v in [0, *values] for d in (-1, 1, 1000)} - set(values) - {-1, 1 << 63, (1 << 63) + 999})
    assert sequence.find(np.array(values, np.uint64)).tolist() == places.tolist()
    assert set(sequence.find(np.array(others, np.uint64)).tolist()) == {-1}


def test_trie_knows_its_pairs_only():
    rng = random.Random(5)
    words = sorted(rng.sample(range(1 << 62), 300))
    pairs = {(rng.randrange(300), rng.choice([0, 1, 7, (1 << 32) - 1, rng.randrange(1 << 32)])): rng.random() * 9 for _ in range(2_000)}
    owner, context = np.array(sorted(pairs)).T
    trie = PairTrie(np.array(words, np.uint64), np.arange(300) / 100, owner, context.astype(np.uint64), np.array([pairs[p] for p in sorted(pairs)]))
    asked = [*pairs, *[(rng.randrange(301), rng.choice([0, 1, 7, 8, (1 << 32) - 1])) for _ in range(2_000)]]
    node, value, more = trie.look_up(np.array([*words, 5], np.uint64), *np.array(asked).T)
    assert node.tolist() == [*range(300), -1] and value.tolist() == [*(np.arange(300) / 100).tolist(), 0]
    assert np.allclose(more, [pairs.get(p, 0) for p in asked], atol=6e-4)


def brute_force(texts, trains):
    tokens = ["".join(c.lower() if c.isascii() else c for c in t or "").encode().split() + [b""] for t in texts]
    pairs = [list(zip([b" ", *t], t)) for t in tokens]
    count = Counter(w for t, use in zip(tokens, trains) if use for w in t)
    pair = Counter(p for t, use in zip(pairs, trains) if use for p in t)
    context = Counter(p[0] for t, use in zip(pairs, trains) if use for p in t)
    total = sum(count.values()) + len(count) + 1
    for t, p in zip(tokens, pairs):
        share = {w: (count[w] + 1) / total for w in t}
        yield (len(t), sum(count[w] > 0 for w in t), sum(count.values()), sum(math.log10(share[w]) for w in t),
               sum(math.log10((pair[u, w] + scoring.PRIOR * share[w]) / (context[u] + scoring.PRIOR)) for u, w in p))


def test_scores_equal_brute_force(spark, monkeypatch):
    rng = random.Random(11)
    words = ["the", "The", "é", "É", "of", *["".join(rng.choice("abc") for _ in range(5)) for _ in range(60)]]
    texts = [" ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randint(0, 200))) for _ in range(150)]
    texts += [None, "", " \t", "the the the the", "never seen", "a\xa0b\x0bc", texts[0], "the of " * 4_000]
    docs = spark.createDataFrame([(i, t, i % 7 != 2, 0.5) for i, t in enumerate(texts)] + [(0, texts[0], True, 0.5), (None, "the of", None, 0.5)],
                                 "doc_id long, text string, trains boolean, score double").repartition(3)
    rows = [r.asDict() for r in docs.collect()]
    expected = {(r["doc_id"], r["text"]): e for r, e in zip(rows, brute_force([r["text"] for r in rows], [r["trains"] for r in rows]))}
    for shard, frequent in ((scoring.SHARD_TOKENS, scoring.FREQUENT_TOKENS), (1_000, 300)):  # then many shards, with words and pairs over several
        monkeypatch.setattr(scoring, "SHARD_TOKENS", shard)
        monkeypatch.setattr(scoring, "FREQUENT_TOKENS", frequent)
        found = scoring.score_texts(docs, F.col("trains")).collect()
        assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r["doc_id"]) for r in rows)
        text = {r["doc_id"]: r["text"] for r in rows}
        for r in found:
            e = expected[r["doc_id"], text[r["doc_id"]]]
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == e[:3]
            assert r["base_score"] == pytest.approx(e[3], abs=1e-6)
            assert r["score"] == pytest.approx(e[4], abs=2e-3 * e[0])
    assert scoring.score_texts(docs.limit(0), F.col("trains")).count() == 0
