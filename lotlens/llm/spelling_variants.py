"""Groups of spelling variants among the words of all documents, by PartEnum signatures.

A word is taken as the multiset of its letters: a binary vector with a place for the
first, second, ... occurrence of each letter.  Words one edit apart differ in at most
two places.  The places are dealt into ``PARTS`` parts, so two such words agree on all
but two of them; each choice of the remaining parts gives one signature, and words meet
where a signature is equal.  They also share their first or their last letters, which
are part of the signature and keep the groups small.  The edit distance confirms
each pair.  Signatures that many words share are joined in blocks.

A word's form is the near word that is most frequent, if it is much more frequent than
the word itself; following forms leads to the root of a group of variants.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.session import fresh_work_path
from lotlens.sources.sinks import stage

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS, MIN_COUNT = 6, 5
FORM_RATIO = 5  # how many times as frequent a form is as its variant
PARTS = 4
BLOCK_WORDS = 2_000  # of one signature that a task compares with each other

_ENDS = 3  # two words of MIN_LETTERS or more that are one edit apart share as many letters at one end
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_LONG_TEXT = 1_000_000
_COUNTED = 300_000  # distinct words that a task counts before it hands them on


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word of ``MIN_LETTERS`` letters or more occurs in the texts, as (word, n).

    A word is a run of letters that no letter extends; A-Z count as a-z.  Words of fewer
    than ``MIN_COUNT`` occurrences in all texts are left out.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = re.compile(f"[{LETTERS}]{{{MIN_LETTERS},}}")
        counts: Counter = Counter()
        for batch in batches:
            for value in batch["text"]:
                text = (value.as_py() or "").encode(errors="replace").lower().decode()  # bytes have no capitals but A-Z
                counts.update(word.findall(text) if len(text) < _LONG_TEXT else map(re.Match.group, word.finditer(text)))
                if len(counts) > _COUNTED:
                    yield pa.RecordBatch.from_arrays([pa.array(counts), pa.array(counts.values(), pa.int64())], ["word", "n"])
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(counted, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(30))


def signatures(words: list[str]) -> np.ndarray:
    """The signatures of words, one row for each."""
    sizes = np.array([len(w) for w in words], np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(words)), sizes)
    order = np.lexsort((letters, owner))  # leaves owner as it is
    ordered = letters[order]
    new = np.concatenate([[True], (ordered[1:] != ordered[:-1]) | (owner[1:] != owner[:-1])])
    at = np.arange(len(ordered))
    occurrence = (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64)
    sums = np.zeros((len(words), PARTS), np.uint64)
    np.add.at(sums, (owner, ((ordered + occurrence) % np.uint64(PARTS)).astype(np.int64)), _mixed(ordered << np.uint64(32) | occurrence + np.uint64(1)))
    head, tail = (sum(letters[first + k] << np.uint64(18 * k) for k in range(_ENDS)) for first in (ends - sizes, ends - _ENDS))
    total, made = sums.sum(1), []
    for left_out in itertools.combinations(range(PARTS), 2):
        rest = total - sums[:, left_out].sum(1)
        made += [_mixed(rest + _mixed(end ^ np.uint64(len(made) + k + 1 << 56))) for k, end in enumerate((head, tail))]
    return np.stack(made, 1)


def _signed(words: DataFrame) -> DataFrame:
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = signatures(batch["word"].to_pylist())
                rows = pa.array(np.repeat(np.arange(batch.num_rows), keys.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)), batch["word"].take(rows), batch["n"].take(rows)], ["key", "word", "n"])

    return words.select("word", "n").mapInArrow(signed, "key long, word string, n long")


def near_pairs(words: DataFrame) -> DataFrame:
    """Each two words one inserted, deleted or replaced letter apart, as (a, a_n, b, b_n) with a before b.

    ``words`` holds each word once, with its count ``n``.
    """
    keyed = _signed(words)
    crowded = stage(keyed.groupBy("key").count().filter(F.col("count") > BLOCK_WORDS)
                    .select("key", F.ceil(F.col("count") / BLOCK_WORDS).cast("int").alias("blocks")),
                    fresh_work_path(words.sparkSession, "crowded_signatures"))
    dealt = keyed.join(crowded, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    a = dealt.select("key", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int").alias("block"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = dealt.select("key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    met = a.join(b, (a["key"] == b["key"]) & (a["block"] == b["block"]) & (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    return met.select("a", "a_n", "b", "b_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """For each (word, form) the last word that forms lead to; every step at least multiplies the count by ``FORM_RATIO``."""
    spark = forms.sparkSession
    greatest = forms.agg(F.max("form_n")).first()[0] or 1
    longest = math.ceil(math.log(max(greatest / MIN_COUNT, FORM_RATIO), FORM_RATIO)) + 1
    found = forms.select("word", F.col("form").alias("root"))
    for _ in range(longest.bit_length()):  # each round doubles the steps taken
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = stage(found.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), fresh_work_path(spark, "roots"))
    return found


def spelling_variants(words: DataFrame) -> DataFrame:
    """The variants among words, given each once with its count, as (word, n).

    Returns one row for each word: ``form``, the near word of the greatest count, ties to
    the least in code-point order, or null if it is less than ``FORM_RATIO`` times as
    frequent as the word; ``root``, where forms lead to from the word, itself if it has
    none; ``n``; ``n_near``, how many words are near; and ``form_n``, the form's count.
    """
    spark = words.sparkSession
    words = stage(words.select("word", "n"), fresh_work_path(spark, "words"))
    pairs = stage(near_pairs(words), fresh_work_path(spark, "near_words"))
    near = pairs.select(F.col("a").alias("word"), F.col("b").alias("other"), F.col("b_n").alias("other_n")) \
        .unionByName(pairs.select(F.col("b").alias("word"), F.col("a").alias("other"), F.col("a_n").alias("other_n")))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    is_form = -F.col("best.n") >= FORM_RATIO * F.col("n")
    found = stage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")), fresh_work_path(spark, "forms"))
    roots = _roots(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
