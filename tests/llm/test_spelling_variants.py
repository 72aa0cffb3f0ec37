"""Spelling variants against a comparison of all pairs.  All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from lotlens.llm import spelling_variants as variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def brute_force(texts):
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", "".join(c.lower() if c.isascii() else c for c in t)))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    rows = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, words[w], len(near[w]), words.get(form[w]))
    return rows


def made_up_texts():
    rng = random.Random(12)
    stems = ["".join(rng.choice("aabcdeé") for _ in range(rng.randint(6, 10))) for _ in range(60)] + ["abcabc", "bcabca", "Éabcab", "éabcab"]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([5, 30, 200])
        for _ in range(8):
            i, letter = rng.randrange(len(stem) + 1), rng.choice("aabcdeé")
            variant = rng.choice([stem[:i] + stem[i + 1:], stem[:i] + letter + stem[i:], stem[:i] + letter + stem[i + 1:]])
            words += [variant] * rng.choice([1, 4, 5, 6, 30])
    chain = ["chainedword", "chainedwor", "chainedwo", "chainedw"]
    for i, word in enumerate(chain):
        words += [word] * 8 ** (len(chain) - i)
    rng.shuffle(words)
    joined = [rng.choice([" ", "7", "-", ", "]).join(w.upper() if w.isascii() and rng.random() < 0.2 else w for w in words[i:i + 40])
              for i in range(0, len(words), 40)]
    return [*joined, None, "", "short words", joined[0], joined[0]]


def test_variants_equal_brute_force(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    expected = brute_force(texts)
    assert sum(r[0] is not None for r in expected.values()) > 50 and expected["chainedw"][1] == "chainedword"
    for block in (variants.BLOCK_WORDS, 2):  # the least blocks make every signature a crowded one
        monkeypatch.setattr(variants, "BLOCK_WORDS", block)
        rows = variants.spelling_variants(variants.word_counts(docs)).collect()
        assert len(rows) == len(expected)
        assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows} == expected
    assert variants.spelling_variants(variants.word_counts(docs.limit(0))).count() == 0
