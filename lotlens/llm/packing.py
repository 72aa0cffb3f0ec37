"""Best-fit packing of documents into training sequences of several permitted lengths.

Pieces are placed from the longest to the shortest, each into the open sequence
that it fills best.  Where none has room, a new sequence is opened in the length
with the least cost for each token it is likely to hold, which depends on the
pieces still to come.  At the end every sequence shrinks to the least permitted
length that holds its content.

Only ids and lengths are packed.  They are dealt out by hash into groups of
bounded size that tasks pack on their own; with tens of thousands of pieces in
a group, hardly any room is lost at its edges.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.byte_bpe import count_tokens, read_vocabulary
from lotlens.session import fresh_work_path
from lotlens.sources.sinks import stage
from lotlens.sources.tables import read_table

LENGTHS = (2_048, 4_096, 8_192, 16_384, 32_768)
GROUP_PIECES = 20_000
ATTENTION_TOKENS = 65_536  # length at which attention costs as much as everything else

_SEQUENCES = "sequence_id long, capacity int, used int, segments array<struct<doc_id:long,start:long,length:int>>"


def sequence_cost(length: int) -> float:
    """Relative cost of training on a sequence: linear work plus attention."""
    return length * (1 + length / ATTENTION_TOKENS)


def pack(sizes: list[int], lengths: tuple[int, ...] = LENGTHS, cost=sequence_cost) -> list[tuple[int, list[int]]]:
    """Pack sizes, none above the greatest length; returns (length, positions in ``sizes``) of each sequence."""
    lengths = tuple(sorted(lengths))
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    ascending = np.array([sizes[i] for i in reversed(order)], np.int64)
    up_to = np.concatenate([[0], np.cumsum(ascending)])  # total of the shortest pieces
    room: list[tuple[int, int]] = []  # (free, sequence), ascending
    content: list[list[int]] = []
    used: list[int] = []
    for placed, i in enumerate(order):
        size = sizes[i]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, sequence = room.pop(at)
        else:
            to_come = len(order) - placed - 1

            def unit_cost(length: int) -> float:
                fitting = min(to_come, int(np.searchsorted(ascending, length - size, "right")))
                return cost(length) / max(1, size + min(length - size, int(up_to[fitting])))

            free = min((x for x in lengths if x >= size), key=unit_cost)
            sequence = len(content)
            content.append([])
            used.append(0)
        content[sequence].append(i)
        used[sequence] += size
        if free > size or size == 0:
            insort(room, (free - size, sequence))
    return [(next(x for x in lengths if x >= u), items) for u, items in zip(used, content, strict=True)]


def pack_documents(docs: DataFrame, size: str = "size", lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Training sequences of the documents, from their ``doc_id`` and a column of sizes in tokens.

    A document longer than the greatest length is cut into pieces of that length and
    a rest.  Returns one row for each sequence: ``sequence_id``, ``capacity`` (a permitted
    length), ``used`` and ``segments``, the part of each document in it.  Every token of
    every row is in one segment; a document of size 0 or null has one of length 0.
    """
    longest = max(lengths)
    sizes = docs.select("doc_id", F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"))
    pieces = sizes.select("doc_id", "size", F.explode(F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(longest))).alias("start")) \
        .select("doc_id", "start", F.least(F.col("size") - F.col("start"), F.lit(longest)).cast("int").alias("length"))
    n = sizes.agg(F.sum(F.ceil(F.greatest("size", F.lit(1)) / longest))).first()[0] or 0
    groups = max(1, -(-int(n) // GROUP_PIECES))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        group = table["bucket"][0].as_py()
        rows = table.select(["doc_id", "start", "length"]).to_pylist()
        made = [{"sequence_id": group << 32 | k, "capacity": capacity, "used": sum(rows[i]["length"] for i in items),
                 "segments": [rows[i] for i in items]}
                for k, (capacity, items) in enumerate(pack([r["length"] for r in rows], lengths))]
        segment = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32())])
        yield pa.RecordBatch.from_pylist(made, pa.schema([
            ("sequence_id", pa.int64()), ("capacity", pa.int32()), ("used", pa.int32()), ("segments", pa.list_(segment))]))

    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(groups)))
    return dealt.groupBy("bucket").applyInArrow(packed, _SEQUENCES)


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack the texts of documents by their tokens in the multilingual BPE vocabulary.

    Texts are encoded once; the counts are written, and packing reads them.
    """
    n_tokens = count_tokens(F.col("text"), read_vocabulary("byte_bpe_multi_50k.tiktoken"))
    counted = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), n_tokens.alias("n_tokens")),
                    fresh_work_path(docs.sparkSession, "token_counts"))
    return pack_documents(counted, "n_tokens")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into training sequences by its tokens."""
    return pack_texts(read_table(spark, folder, "documents"))
