"""Language identification by error-correcting output codes.

Every language has a codeword of bits, and a binary classifier over character
n-grams predicts each bit.  A text gets the language whose codeword has the
least loss over all bits, each weighted by how well its classifier separated
the fitted documents; a wrong bit or two are thus outvoted.  When the second-best
codeword is nearly as close, the text is flagged as ambiguous.  A text whose n-grams are
much rarer in its language than those of the fitted documents is foreign: it is in
no language that was learned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.sampling import hash_remainder, labelled_texts
from lotlens.sources.tables import read_table

UNKNOWN = "und"
ORDERS = (1, 2, 3, 4)  # bytes of an n-gram
BUCKETS = 1 << 15
AMBIGUOUS_BELOW = 0.6  # score of the best language
FOREIGN_BELOW = (2.0, 8.0)  # distance from a usual mean log share: for long texts, and further for one character (falls with the root)
SAMPLE_PER_LANGUAGE = 400

_LETTER = regex.compile(r"\p{L}")
_ASCII_TO_SPACE = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_SPACES = re.compile(rb"  +")
_BLOCK = 1 << 16  # bytes whose n-grams are looked up at once
_RESULT = "struct<lang_pred:string,score:double,ambiguous:boolean,foreign:boolean>"


def _ngrams(data: np.ndarray) -> np.ndarray:
    """The hashed n-grams of a byte array."""
    out, code = [], np.zeros(len(data), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        code = code[:len(data) - order + 1] * np.uint32(257) + data[order - 1:]
        if order in ORDERS:
            out.append((code * np.uint32(2654435761) + np.uint32(order * 40503)) >> np.uint32(17))
    return np.concatenate(out)


def _letters(text: str) -> np.ndarray:
    data = _SPACES.sub(b" ", b" " + text.lower().encode(errors="replace").translate(_ASCII_TO_SPACE) + b" ")
    return np.frombuffer(data, np.uint8).astype(np.uint32)


def codewords(n: int) -> np.ndarray:
    """A codeword of +1 and -1 for each of n classes.

    Up to seven classes get every way to split them in two; more get random
    codewords, of which those with the greatest least distance are kept.
    """
    if n <= 7:
        splits = np.arange(1, 1 << max(0, n - 1))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1, -1) if n > 1 else np.ones((n, 1), int)
    rng = np.random.default_rng(n)
    best, most = None, -1
    for _ in range(50):
        code = rng.choice([-1, 1], (n, 8 * int(np.ceil(np.log2(n)))))
        distance = (code.shape[1] - code @ code.T) // 2 + np.eye(n, dtype=int) * code.shape[1]
        if distance.min() > most and (np.abs(code.sum(0)) < n).all():
            best, most = code, distance.min()
    return best


@dataclass
class LanguageCodes:
    """Languages, their codewords, weights of all n-grams for each bit and language, and weights of the bits.

    The weight of an n-gram for a language is the logarithm of its share there; ``usual`` is the
    mean of these over the n-grams of a middling text in the language.
    """

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray
    usual: np.ndarray
    scale: float = 20.0

    def margins(self, text: str) -> np.ndarray:
        """Mean weight of the text's n-grams for each bit, whose sign is the bit, and for each language."""
        data, total, count = _letters(text), np.zeros(self.weights.shape[1]), 0
        for at in range(0, len(data), _BLOCK):
            grams = _ngrams(data[at:at + _BLOCK + max(ORDERS) - 1])
            total += self.weights[grams].sum(0)
            count += len(grams)
        return total / max(1, count)

    def predict(self, text: str | None) -> tuple[str, float, bool, bool]:
        """The language, its score, whether another is nearly as likely and whether the text is foreign."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0, False, False
        margins, likely = self.margins(text), np.ones(1)
        if len(self.languages) > 1:
            evidence = np.clip(self.scale * margins[:-len(self.languages)], -30, 30)
            loss = np.log1p(np.exp(-self.codes * evidence)) @ self.bit_weights
            likely = np.exp(loss.min() - loss)
            likely /= likely.sum()
        best = int(likely.argmax())
        foreign = margins[best - len(self.languages)] < self.usual[best] - FOREIGN_BELOW[0] - FOREIGN_BELOW[1] / len(text) ** 0.5
        return self.languages[best], float(likely[best]), bool(likely[best] < AMBIGUOUS_BELOW), bool(foreign)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, np.ndarray] = {}
        for label, text in zip(batch["label"].to_pylist(), batch["text"], strict=True):
            data, own = _letters(text.as_py()), counts.setdefault(label, np.zeros(BUCKETS, np.int64))
            for at in range(0, len(data), _BLOCK):
                own += np.bincount(_ngrams(data[at:at + _BLOCK + max(ORDERS) - 1]), minlength=BUCKETS)
        for label, own in counts.items():
            grams = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(grams), pa.string()), pa.array(grams), pa.array(own[grams])], ["label", "gram", "n"])


def fit(sample: DataFrame) -> LanguageCodes:
    """Fit the bit classifiers on rows of ``label`` and ``text``; every language weighs the same.

    Texts are counted where they are.  The driver gets counts of n-grams for each language and margins for each text.
    """
    totals = sample.mapInArrow(_gram_counts, "label string, gram long, n long").groupBy("label", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(totals["label"].unique())
    codes = codewords(len(languages))
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, totals["label"]), totals["gram"]] = totals["n"]
    shares = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
    bits = codes.shape[1]
    weights = np.zeros((BUCKETS, bits + len(languages)), np.float32)
    weights[:, bits:] = np.log(shares).T
    for bit in range(bits) if len(languages) > 1 else ():
        weights[:, bit] = np.log(shares[codes[:, bit] > 0].mean(0) / shares[codes[:, bit] < 0].mean(0))
    model = LanguageCodes(languages, codes, weights, np.ones(bits) / bits, np.full(len(languages), -np.inf))
    if languages:
        @F.arrow_udf("array<double>")
        def margins(texts: pa.Array) -> pa.Array:
            return pa.array([model.margins(t.as_py()) for t in texts], pa.list_(pa.float64()))

        found = sample.select("label", margins("text").alias("margins")).toPandas()
        margin, lang = np.array(found["margins"].tolist()), np.searchsorted(languages, found["label"])
        if len(languages) > 1:
            model.bit_weights = np.clip((margin[:, :bits] * codes[lang] > 0).mean(0) - 0.5, 0.01, None) * 4
        own = margin[np.arange(len(lang)), bits + lang]
        model.usual = np.array([np.median(own[lang == i]) for i in range(len(languages))])
    return model


def identify(text: Column, model: LanguageCodes) -> Column:
    """A struct of ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``foreign`` for a text column.

    A text that is null or has no letters is ``und`` with score 0.
    """
    @F.arrow_udf(_RESULT)
    def predicted(texts: pa.Array) -> pa.Array:
        lang, score, ambiguous, foreign = zip(*[model.predict(t.as_py()) for t in texts], strict=True) if len(texts) else ((), (), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(ambiguous, pa.bool_()), pa.array(foreign, pa.bool_())],
            ["lang_pred", "score", "ambiguous", "foreign"],
        )

    return predicted(text)


def fit_languages(docs: DataFrame) -> LanguageCodes:
    """Fit on up to ``SAMPLE_PER_LANGUAGE`` labelled documents of each language, without the held-out fold."""
    labels = docs.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & (hash_remainder("doc_id", 4) != 2))
    return fit(labelled_texts(docs, labels.select("doc_id", F.col("lang").alias("label")), SAMPLE_PER_LANGUAGE))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document: ``doc_id``, ``held_out``, ``lang_pred``, ``score``, ``ambiguous``, ``foreign``."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", identify(F.col("text"), fit_languages(docs)).alias("found"))
    return found.select("doc_id", (F.coalesce(hash_remainder("doc_id", 4), F.lit(0)) == 2).alias("held_out"), "found.*")


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents in a language that was learned, with all their columns; foreign ones and those without letters go."""
    found = identify(F.col("text"), fit_languages(docs))
    return docs.withColumn("_found", found).filter((F.col("_found.lang_pred") != UNKNOWN) & ~F.col("_found.foreign")).select(*docs.columns)
