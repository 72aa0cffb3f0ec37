"""Document fingerprints sensitive to edit distance: Order MinHash.

Every k characters of a text in a row, numbered by how often they occurred
before, are ranked by a random order.  The two lowest are put back in text order
and hashed as a tuple; many orders give many tuples, the fingerprint.  Two
fingerprints share the more tuples the less editing leads from one text to the
other; moving passages about changes them, unlike plain MinHash.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.session import fresh_work_path
from lotlens.sources.tables import read_table

K = 6  # characters
TUPLES = 32

_BLOCK = 1 << 14  # k-mers that are ranked at once
_ODD = np.uint64(0x9E3779B97F4A7C15)
_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


@functools.lru_cache(maxsize=1)
def _orders() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20190705)
    return rng.integers(1, 1 << 32, (TUPLES, 1), np.uint32) | np.uint32(1), rng.integers(0, 1 << 32, (TUPLES, 1), np.uint32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def fingerprint(text: str | None) -> np.ndarray:
    """The tuples of a text as 32-bit hashes.  All are 0 for a null or empty text."""
    chars = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(chars):
        return np.zeros(TUPLES, np.uint32)
    n = max(1, len(chars) - K + 1)
    grams = np.zeros(n, np.uint64)
    for i in range(min(K, len(chars))):
        grams = grams * _ODD + chars[i:i + n]
    grams = _mixed(grams)
    # Sorting by gram and then place puts equal grams together in text order, which numbers them.
    bits = np.uint64(n.bit_length())
    place = np.uint64((1 << int(bits)) - 1)
    ranked = np.sort(grams & ~place | np.arange(n, dtype=np.uint64))
    at = np.arange(n)
    first = np.concatenate([[True], (ranked[1:] ^ ranked[:-1]) > place])
    occurrence = at - np.maximum.accumulate(np.where(first, at, 0))
    numbered = np.empty(n, np.uint32)
    numbered[(ranked & place).astype(np.int64)] = _mixed((ranked | place) + occurrence.astype(np.uint64) * _ODD) >> np.uint64(32)
    factor, shift = _orders()
    lowest = np.full((TUPLES, 2), np.iinfo(np.uint32).max)
    places = np.zeros((TUPLES, 2), np.int64)
    rows = np.arange(TUPLES)
    for start in range(0, n, _BLOCK):
        rank = numbered[start:start + _BLOCK] * factor + shift
        for _ in range(2):
            least = rank.argmin(1)
            value = rank[rows, least]
            rank[rows, least] = np.iinfo(np.uint32).max
            # Keep the two lowest so far, the lower first.
            better, second = value < lowest[:, 0], (value >= lowest[:, 0]) & (value < lowest[:, 1])
            for kept, new in ((lowest, value), (places, least + start)):
                kept[better, 1] = kept[better, 0]
                kept[better, 0] = new[better]
                kept[second, 1] = new[second]
    places.sort(1)
    pair = grams[places]
    return (_mixed(pair[:, 0] * _ODD + _mixed(pair[:, 1])) >> np.uint64(32)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal tuples, from 0 to 1."""
    return float((a == b).mean())


def with_end_of_next(text: str, following: str) -> str:
    """The text with its last quarter replaced by the start of the following text."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def _compared(doc_id: int | None, text: str, own: np.ndarray, following: str, its: np.ndarray) -> dict:
    edited = with_end_of_next(text, following)
    changed = fingerprint(edited)
    return {"doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode(errors="replace")).hexdigest(),
            "fingerprint": own.tobytes().hex(), "edited_fingerprint": changed.tobytes().hex(),
            "near_edited": likeness(own, changed), "near_next": likeness(own, its)}


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and the same text edited, in ascending order of ``doc_id``.

    The edit replaces the last quarter by the start of the next document's text; the
    last document takes that of the first.  ``near_edited`` is the likeness of both
    fingerprints, ``near_next`` that of the text's and the next document's.  Null texts
    are empty; null ids come first, and repeated ids are ordered by text.

    Each task compares the documents of its range.  The last one of a range needs the
    first of the next: both are written along and meet in a second, small step.
    """
    spark = docs.sparkSession
    names = [c.split()[0] for c in _RESULT.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    compared = pa.schema(list(zip(names, kinds)))
    ranged = pa.schema([*compared, ("part", pa.int32()), ("first", pa.string()), ("last", pa.string())])

    def compare_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, first = TaskContext.get().partitionId(), None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some, rows = batch.slice(at, 500), []
                for doc_id, text in zip(some["doc_id"].to_pylist(), some["text"].to_pylist(), strict=True):
                    current = doc_id, text or "", fingerprint(text)
                    if before:
                        rows.append(_compared(*before, *current[1:]))
                    else:
                        first = current[1]
                    before = current
                yield pa.RecordBatch.from_pylist(rows, ranged)
        if before:
            yield pa.RecordBatch.from_pylist([{"doc_id": before[0], "part": part, "first": first, "last": before[1]}], ranged)

    path = fresh_work_path(spark, "fingerprints")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id", "text") \
        .mapInArrow(compare_range, _RESULT + ", part int, first string, last string").write.parquet(path)
    stored = spark.read.parquet(path)
    edges = stored.filter(F.col("part").isNotNull())
    parts = [r["part"] for r in edges.select("part").orderBy("part").collect()]  # a number for each task
    follows = spark.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int")
    met = edges.select("doc_id", "part", "last").join(follows, "part") \
        .join(edges.select(F.col("part").alias("next_part"), "first"), "next_part")

    def compare_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([
                _compared(r["doc_id"], r["last"], fingerprint(r["last"]), r["first"], fingerprint(r["first"]))
                for r in batch.to_pylist()], compared)

    return stored.filter(F.col("part").isNull()).select(*names).unionByName(met.mapInArrow(compare_edges, _RESULT))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    return fingerprint_edits(read_table(spark, folder, "documents"))
