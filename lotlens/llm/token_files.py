"""Token ids of all documents as one array, cut at Elias-Fano encoded boundaries.

The documents are dealt out in ascending ``doc_id`` order; each task encodes its
range and writes segments.  A segment holds the ids of consecutive documents one
after another and the boundaries between them as an Elias-Fano sequence: about
two bits and the logarithm of the mean document length for each document
instead of a 64-bit offset.  Reading needs no scan: ``EliasFano.select`` finds
the boundary of any document through a sampled index of the upper bits.

Segments are binary values in a Parquet dataset, so they lie in whatever store
Spark writes to, and a lost task writes only its own segments again.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.byte_bpe import read_vocabulary
from lotlens.llm.chunks import PieceEncoder
from lotlens.session import fresh_work_path
from lotlens.sources.tables import read_table

SEGMENT_IDS = 4_000_000  # a segment is closed once it holds as many ids

_HEADER = struct.Struct("<4sBBIQII")  # magic, bytes an id, low bits, boundaries, last boundary, bytes of low and high bits
_MAGIC = b"TIDS"
_SEGMENTS = "part int, segment int, start long, n_ids long, doc_ids array<long>, data binary"
_BLOCK = 512  # bits between samples of the select index


class EliasFano:
    """An ascending sequence of non-negative integers in near-minimal space."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes):
        self.n, self.low_bits = n, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        ones = np.bitwise_count(self.high)
        self.samples = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), _BLOCK // 8)))])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros(n + (int(values[-1]) >> low_bits) + 1 if n else 1, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(high).tobytes())

    def select(self, i: int) -> int:
        """The value at position i."""
        block = int(np.searchsorted(self.samples, i, "right")) - 1
        bits = np.unpackbits(self.high[block * _BLOCK // 8:(block + 1) * _BLOCK // 8])
        at = block * _BLOCK + int(np.flatnonzero(bits)[i - int(self.samples[block])])
        first = i * self.low_bits
        low = np.unpackbits(self.low[first // 8:(first + self.low_bits + 7) // 8])[first % 8:first % 8 + self.low_bits]
        return (at - i) << self.low_bits | int((low.astype(np.int64) << np.arange(self.low_bits)).sum())

    def values(self) -> np.ndarray:
        """The whole sequence."""
        high = np.flatnonzero(np.unpackbits(self.high))[:self.n] - np.arange(self.n)
        low = np.unpackbits(self.low, count=self.n * self.low_bits).reshape(self.n, self.low_bits)
        return (high << self.low_bits) + low.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))


def pack_segment(documents: list[bytes], width: int) -> bytes:
    """The ids of consecutive documents, ``width`` bytes each, behind their boundaries."""
    ends = EliasFano.encode(np.cumsum([len(d) // width for d in documents], dtype=np.int64))
    total = sum(map(len, documents)) // width
    head = _HEADER.pack(_MAGIC, width, ends.low_bits, ends.n, total, len(ends.low), len(ends.high))
    return b"".join([head, ends.low.tobytes(), ends.high.tobytes(), *documents])


def unpack_segment(data: bytes) -> tuple[EliasFano, np.ndarray]:
    """The ends of a segment's documents and all its ids."""
    magic, width, low_bits, n, total, low, high = _HEADER.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a token segment")
    at = _HEADER.size
    ends = EliasFano(n, low_bits, data[at:at + low], data[at + low:at + low + high])
    return ends, np.frombuffer(data, f"<u{width}", total, at + low + high)


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: bytes) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json.decode())
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    tokenizer.model._resize_cache(0)  # pieces come once each, so the library's own cache only costs time
    code, dtype = ("H", np.dtype("<u2")) if tokenizer.get_vocab_size() <= 1 << 16 else ("I", np.dtype("<u4"))
    return PieceEncoder(
        lambda pieces: [array(code, e.ids).tobytes() for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)],
        dtype.str,
        generation=600_000,
    )


def write_token_segments(docs: DataFrame, path: str, tokenizer_json: bytes, end_id: int = 0) -> None:
    """Encode every text, append ``end_id``, and write the segments to a new path.

    Documents follow each other by ``doc_id``, those without one first, and by text
    where ids repeat.  A null text is an empty one.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_json)
        end, width = np.array([end_id], encode.dtype).tobytes(), encode.dtype.itemsize
        part, segment, start, size = TaskContext.get().partitionId(), 0, 0, 0
        doc_ids: list[int | None] = []
        documents: list[bytes] = []

        def closed() -> pa.RecordBatch:
            row = {"part": part, "segment": segment, "start": start, "n_ids": size, "doc_ids": doc_ids,
                   "data": pack_segment(documents, width)}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                for doc_id, ids in zip(some["doc_id"].to_pylist(), encode(some["text"].to_pylist()), strict=True):
                    doc_ids.append(doc_id)
                    documents.append(ids + end)
                    size += len(ids) // width + 1
                    if size >= SEGMENT_IDS:
                        yield closed()
                        segment, start, size, doc_ids, documents = segment + 1, start + size, 0, [], []
        if documents:
            yield closed()

    schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("data", pa.binary())])
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id", "text").mapInArrow(segments, _SEGMENTS).write.parquet(path)


def read_token_segments(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document in the files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (its
    end id included) and ``ids_crc32`` (of its ids as little-endian 32-bit integers).
    """
    stored = spark.read.parquet(path)
    sizes = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()  # a number for each writing task
    before = dict(zip([r["part"] for r in sizes], np.cumsum([0, *[r["n"] for r in sizes]]).tolist()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, doc_ids, data = (batch[c][row] for c in ("part", "start", "doc_ids", "data"))
                boundaries, ids = unpack_segment(data.as_py())
                ends = boundaries.values()
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays([
                    doc_ids.values,
                    pa.array(starts + start.as_py() + before[part.as_py()]),
                    pa.array(ends - starts),
                    pa.array([zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)], pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return stored.select("part", "start", "doc_ids", "data") \
        .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents and read every document back from them."""
    path = fresh_work_path(spark, "token_files")
    write_token_segments(read_table(spark, folder, "documents"), path, read_vocabulary("byte_bpe_50k.json"))
    return read_token_segments(spark, path)
