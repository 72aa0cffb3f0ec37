"""Periodic runs against a search over all periods.  All texts are made up for these tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lotlens.llm.periodic_runs import periodic_runs


def brute_force(words):
    """All runs as (start, length, period), by comparing the words at every lag."""
    least = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i > start and i + period - start >= max(6, 4 * period):
                    least.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in least.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng = random.Random(13)
    texts = [None, "", "  ", "a", "a a a a a", "a a a a a a", "a\x0ba\x0ca\ra a\ta\na", "a a\xa0a a a a a a a",
             "x " * 5000, "é ü é ü é ü é ü", "a b a b a b a b a b b a b b a b b a b b a b b", "same " * 7, "same " * 7]
    for _ in range(400):
        words = []
        while len(words) < rng.randint(0, 300):
            part = [rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 5, 9, 17, 33, 40]))]
            words += (part * rng.randint(1, 7))[:rng.randint(1, 250)]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    for period in (8, 9, 15, 16, 17, 31, 32, 33, 64, 65, 250):
        part = [str(rng.random()) for _ in range(period)]
        texts.append(" ".join(["before", *(part * 5)[:4 * period + rng.randint(0, 5)], "after"]))
        texts.append(" ".join((part * 4)[:4 * period - 1]))
    return texts


def test_runs_equal_brute_force(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").coalesce(2)
    rows = df.select("doc_id", periodic_runs(F.col("text")).alias("found")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = [w.decode() for w in (texts[r["doc_id"]] or "").encode().split()]
        expected = brute_force(words)
        assert [tuple(x) for x in r["found"]["runs"]] == expected
        assert r["found"]["n_words"] == len(words)
        assert r["found"]["collapsed"] == collapsed(words, expected)
    assert df.limit(0).select(periodic_runs(F.col("text"))).count() == 0


def test_texts_without_any_run(spark):
    for texts in ([None], [""], ["a b c d e f g h i j"], ["a b c", None, "d e f g h i j k l m n o p q r s t u v w x y z"]):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
        found = [r["found"] for r in df.select("doc_id", periodic_runs(F.col("text")).alias("found")).orderBy("doc_id").collect()]
        assert [f["runs"] for f in found] == [[]] * len(texts)
        assert [f["collapsed"] for f in found] == [t or "" for t in texts]
