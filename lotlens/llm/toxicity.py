"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled documents: one from the
words that are typical of toxic text, one from the words of ordinary text.
Each word of a document is a window that both compress; the difference of the
lengths tells which kind of text the word comes from.  How much a difference
counts depends on the word's length, as the labelled documents show, and a
threshold calibrated on them turns the sum into a score.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.chunks import RecentCache
from lotlens.llm.sampling import hash_remainder, labelled_texts
from lotlens.session import fresh_work_path
from lotlens.sources.sinks import stage
from lotlens.sources.tables import read_table

SAMPLE_PER_LABEL = 3_000
DICTIONARY_BYTES = 32_768
GRAM = 6  # bytes of the sequences that tell which words are typical of toxic text
TYPICAL_Z = 6.0

# Follows every window: a compressor looks for no match in the last bytes of its input, and both dictionaries hold it.
_TAIL = bytes(range(128, 160))
_EDGES = b".,;:!?|$%&*#\"'()<>"
_LONGEST_WINDOW = 32
_LENGTHS, _DIFFERENCES = 17, 16


def windows(text: str | None) -> set[bytes]:
    """The distinct lower-case words of a text; long runs without a space are cut."""
    words = {w.strip(_EDGES) for w in (text or "").lower().encode(errors="replace").split()}
    for word in [w for w in words if len(w) > _LONGEST_WINDOW]:
        words.discard(word)
        words.update(word[i:i + _LONGEST_WINDOW] for i in range(0, len(word), _LONGEST_WINDOW))
    words.discard(b"")
    return words


def _grams(word: bytes) -> list[bytes]:
    word = b" " + word + b" "
    return [word[i:i + GRAM] for i in range(max(1, len(word) - GRAM + 1))]


def _dictionary(words: DataFrame) -> bytes:
    """The commonest words, the commonest last: near matches take the fewest bits."""
    most = DICTIONARY_BYTES // 2  # words of one byte and a space
    kept, size = [], 0
    for row in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).collect():
        size += len(row["word"]) + 1
        if size > DICTIONARY_BYTES:
            break
        kept.append(b" " + bytes(row["word"]))
    return b"".join(reversed(kept)) + b" " + _TAIL


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, the weight of each (length, difference) cell, and the threshold on their sum."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]
    threshold: float


@functools.lru_cache(maxsize=2)
def _compressors(toxic: bytes, ordinary: bytes):
    settings = zstandard.ZstdCompressionParameters(
        compression_level=3, min_match=3, strategy=zstandard.STRATEGY_BTULTRA, target_length=64, search_log=6,
        window_log=17, hash_log=14, chain_log=14, write_content_size=False, write_checksum=False, write_dict_id=False)
    made = [zstandard.ZstdCompressor(compression_params=settings,
                                     dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for d in (toxic, ordinary)]
    return *made, RecentCache(400_000)


def cell_counts(texts: list[str | None], toxic: bytes, ordinary: bytes) -> np.ndarray:
    """For each text, how many of its windows fall in each cell of window length and compression difference."""
    by_toxic, by_ordinary, cache = _compressors(toxic, ordinary)
    found = [windows(t) for t in texts]
    for word in cache.find(set().union(*found)):
        window = b" " + word + b" " + _TAIL
        difference = len(by_ordinary.compress(window)) - len(by_toxic.compress(window))
        cache.young[word] = min(len(word) // 2, _LENGTHS - 1) * _DIFFERENCES + min(max(difference + 4, 0), _DIFFERENCES - 1)
    counts = np.array([np.bincount([cache.young[w] for w in ws] or [0], minlength=_LENGTHS * _DIFFERENCES) * bool(ws)
                       for ws in found]).reshape(len(texts), -1)
    cache.turn()
    return counts


def _regression(x: np.ndarray, y: np.ndarray, ridge: float = 3.0, rounds: int = 25) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty, w = np.full(x.shape[1], ridge), np.zeros(x.shape[1])
    penalty[-1] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _sample_words(sample: DataFrame) -> DataFrame:
    """Each distinct word of each sampled text as ``label``, ``text_no``, ``word`` and its ``grams``."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text_no, text in zip(batch["label"].to_pylist(), batch["text_no"].to_pylist(), batch["text"], strict=True):
                own = sorted(windows(text.as_py()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label] * len(own), pa.string()), pa.array([text_no] * len(own), pa.int64()), pa.array(own, pa.binary()),
                     pa.array([_grams(w) for w in own], pa.list_(pa.binary()))], ["label", "text_no", "word", "grams"])

    numbered = sample.select("label", "text", F.monotonically_increasing_id().alias("text_no"))
    return stage(numbered.mapInArrow(words, "label string, text_no long, word binary, grams array<binary>"),
                 fresh_work_path(sample.sparkSession, "toxicity_words"))


def fit(sample: DataFrame, ordinary_share: float = 1.0) -> ToxicityModel | None:
    """Fit on rows of ``label`` ("0" or "1") and ``text``; None unless both labels occur.

    ``ordinary_share`` is the share of all ordinary documents that is in the sample,
    relative to that of toxic ones; the threshold gives the best F1 at their real ratio.
    The driver gets both dictionaries and one short array of counts for each text.
    """
    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n0, n1 = size.get("0", 0), size.get("1", 0)
    if not n0 or not n1:
        return None
    words = _sample_words(sample)
    in_texts = [F.count(F.when(F.col("label") == label, 1)).alias(name) for label, name in (("0", "ordinary"), ("1", "toxic"))]
    grams = words.select("label", "text_no", F.explode("grams").alias("gram")).distinct().groupBy("gram").agg(*in_texts)
    typical = grams.filter(
        (F.col("toxic") / n1 - F.col("ordinary") / n0 > TYPICAL_Z * F.sqrt((F.col("toxic") + F.col("ordinary")) / (n0 + n1) / n1))
        & (F.col("toxic") / n1 > 3 * F.col("ordinary") / n0)).select("gram")
    toxic = words.filter("label = '1'")
    typical_words = toxic.select("word", F.explode("grams").alias("gram")).distinct().join(typical, "gram").select("word").distinct()
    dictionaries = _dictionary(toxic.join(typical_words, "word")), _dictionary(words.filter("label = '0'"))

    @F.arrow_udf("array<int>")
    def cells(texts: pa.Array) -> pa.Array:
        found = [cell_counts(texts.slice(at, 1000).to_pylist(), *dictionaries) for at in range(0, len(texts), 1000)]
        return pa.array([row for part in found for row in part.tolist()], pa.list_(pa.int32()))

    counted = sorted((r["label"], r["cells"]) for r in sample.select("label", cells("text").alias("cells")).collect())
    y = np.array([label == "1" for label, _ in counted])
    x = np.log1p(np.array([c for _, c in counted]))
    w = _regression(x, y.astype(float))
    sums = x @ w[:-1] + w[-1]
    order = np.argsort(-sums, kind="stable")
    hits, false = np.cumsum(y[order]), np.cumsum(~y[order]) / ordinary_share
    best = int(np.argmax(2 * hits / (hits + false + n1)))
    cut = (sums[order[best]] + sums[order[min(best + 1, len(y) - 1)]]) / 2
    return ToxicityModel(*dictionaries, tuple(w), float(cut))


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """A score from 0 to 1 for a text column; 0.5 and more is toxic.

    A null text counts as empty.  Without a model every score is 0.
    """
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights, parts = np.array(model.weights), []
        for at in range(0, len(texts), 1000):
            counts = np.log1p(cell_counts(texts.slice(at, 1000).to_pylist(), model.toxic, model.ordinary))
            parts.append(1 / (1 + np.exp(-np.clip(counts @ weights[:-1] + weights[-1] - model.threshold, -30, 30))))
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit on up to ``SAMPLE_PER_LABEL`` documents of each label, without the held-out fold."""
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & (hash_remainder("doc_id", 5) != 0)) \
        .select("doc_id", F.col("toxic").cast("int").cast("string").alias("label"))
    total = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    sample = labelled_texts(docs, known, SAMPLE_PER_LABEL)
    taken = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    share = taken["0"] * total["1"] / (total["0"] * taken["1"]) if len(taken) == 2 else 1.0
    return fit(sample, share)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5)."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", toxicity(F.col("text"), model).alias("score"))
    return scored.select("doc_id", (F.coalesce(hash_remainder("doc_id", 5), F.lit(1)) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
