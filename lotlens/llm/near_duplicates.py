"""Groups of near-equal documents by MinHash.

A document is its set of shingles, runs of a few words.  Universal hash functions give the
minima of each set, and bands of minima are the keys under which similar sets meet.
Documents with the same set are one class from the start, so copies cost nothing
further.

Under a key, members are not paired with each other but with one of them, the one
that shares the most keys with others: in a group of edited copies this is the text
closest to all.  Signatures rule out most false candidates, the full sets decide, and
links grow into components by alternating large-star and small-star steps.  Only where
members of one key are still in different components are they compared again, all
with all members of other components, in blocks of bounded size.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.operators.graph import connected_components
from lotlens.session import fresh_work_path
from lotlens.sources.sinks import stage
from lotlens.sources.tables import read_table

SIMILARITY = 80  # per cent of the union
SHINGLE_WORDS = 5
ROWS, BANDS = 6, 42  # misses a pair at the least similarity once in 300,000
MARGIN = 0.13  # five standard deviations of the similarity that signatures show
BLOCK_MEMBERS = 1000

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_ODD = 0x9E3779B97F4A7C15
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_CHUNK = 4096  # shingles that are hashed at once
_FILTER_BITS = 1 << 26  # 8 MB, however many ids are looked for
_FEATURES = "id long, n_shingles long, class binary, keys array<long>, signature binary"


@functools.lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    base, inverse = np.full(size, _ODD, np.uint64), np.full(size, pow(_ODD, -1, 1 << 64), np.uint64)
    base[0] = inverse[0] = 1
    return np.cumprod(base), np.cumprod(inverse)


@functools.lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(252)
    n = ROWS * BANDS
    return rng.integers(1, 1 << 32, (n, 1), np.uint32) | np.uint32(1), rng.integers(0, 1 << 32, (n, 1), np.uint32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, n_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct runs of ``n_words`` words in a text as sorted 64-bit hashes.

    Words are separated by ASCII white space, and A-Z count as a-z.  A text of fewer
    words has all of them as its only shingle; one without words has none.
    """
    data = np.frombuffer((text or "").encode(errors="replace").lower(), np.uint8)
    space = np.concatenate([[True], _SPACES[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _powers(1 << max(12, len(data).bit_length()))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)])])
    words = _mixed((total[ends] - total[starts]) * inverse[starts])
    n_words = min(n_words, len(words))
    runs = words[n_words - 1:]
    for k in range(n_words - 2, -1, -1):
        runs = _mixed(words[k:k + len(runs)] * np.uint64(3) + _mixed(runs))
    return np.unique(runs)


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    factor, shift = _functions()
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factor), np.iinfo(np.uint32).max)
    for at in range(0, len(low), _CHUNK):
        np.minimum(least, (low[at:at + _CHUNK] * factor + shift).min(1), out=least)
    return least


def _features(docs: DataFrame, n_words: int) -> DataFrame:
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.random.default_rng(6).integers(1, 1 << 62, (1, ROWS), np.int64).astype(np.uint64) | np.uint64(1)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                sets = [shingles(t, n_words) for t in some["text"].to_pylist()]
                least = np.array([minima(s) for s in sets]).reshape(len(sets), BANDS, ROWS)
                keys = _mixed((_mixed(least.astype(np.uint64) + np.uint64(1)) * weights).sum(2) + np.arange(BANDS, dtype=np.uint64) * _MIX)
                yield pa.RecordBatch.from_arrays([
                    some["id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([k if len(s) else [] for k, s in zip(keys.view(np.int64).tolist(), sets)], pa.list_(pa.int64())),
                    pa.array([m.astype(np.uint8).tobytes() for m in least], pa.binary()),
                ], ["id", "n_shingles", "class", "keys", "signature"])

    return docs.mapInArrow(features, _FEATURES)


def _likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with the given ids and few others, found without a shuffle of their texts.

    A bit is set for the hash of each id; the bits are broadcast in pieces of 4 kB.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(_FILTER_BITS))
    bits = ids.groupBy(F.bitmap_bucket_number(place).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.withColumn("piece", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "piece") \
        .filter(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*docs.columns)


def _wanted(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with the given distinct ids; the texts of nearly all others stay out of the shuffle.

    An inner join, because Spark moves a semi-join below the filter, where it shuffles every text.
    """
    return _likely(docs, ids).join(ids, "id")


def _full_sets(docs: DataFrame, ids: DataFrame, n_words: int) -> DataFrame:
    """The shingles of the documents with the given ids, written to the shared folder."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                found = [shingles(t, n_words).view(np.int64) for t in some["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([some["id"], pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    return stage(_wanted(docs, ids).mapInArrow(sets, "id long, shingles array<long>"),
                 fresh_work_path(docs.sparkSession, "shingles"))


def _confirmed(docs: DataFrame, pairs: DataFrame, n_words: int) -> DataFrame:
    """The pairs (a, b) of ids whose full sets are similar enough."""
    full = _full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), n_words)
    both = pairs.select("a", "b").join(full.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a") \
        .join(full.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.filter(100 * shared >= SIMILARITY * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The similarity that signatures show; bytes of different minima agree once in 256."""
    return ((a == b).mean(-1) - 1 / 256) / (1 - 1 / 256)


def _plausible(pairs: DataFrame) -> DataFrame:
    """The pairs (a, b, of signatures x, y) that may be similar enough."""
    @F.arrow_udf("boolean")
    def plausible(x: pa.Array, y: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(v.to_pylist()), np.uint8).reshape(len(v), -1) for v in (x, y))
        return pa.array(_alike(a, b) >= SIMILARITY / 100 - MARGIN)

    return pairs.filter(plausible("x", "y")).select("a", "b")


def _candidates(key: int, side: np.ndarray, component: np.ndarray, size: np.ndarray, signature: np.ndarray,
                keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Members of a key, each with those of other components that may be similar enough, the likeliest first.

    Members of different sides are compared, or all if there is one side.  Two that share
    several keys are compared under the first of them only.
    """
    values, counts = np.unique(component, return_counts=True)
    outside = component != values[counts.argmax()]
    one_side, place = len(np.unique(side)) == 1, np.arange(len(side))
    for i in np.flatnonzero(outside):
        possible = np.flatnonzero(
            (component != component[i]) & (~outside | (place > i)) & (one_side | (side != side[i]))
            & (100 * np.minimum(size, size[i]) >= SIMILARITY * np.maximum(size, size[i])))
        alike = _alike(signature[possible], signature[i])
        possible, alike = possible[alike >= SIMILARITY / 100 - MARGIN], alike[alike >= SIMILARITY / 100 - MARGIN]
        first = keys[i][(keys[possible] == keys[i]).argmax(1)] == key
        if first.any():
            yield int(i), possible[first][np.argsort(-alike[first], kind="stable")]


def _links_across(key: int, side: np.ndarray, ids: np.ndarray, component: np.ndarray, signature: np.ndarray, keys: np.ndarray,
                  sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the components of some members of a key: one for each two that any link joins.

    Pairs are tried from the likeliest on, and no more once their components are joined.
    """
    joined, links = {c: c for c in component.tolist()}, []

    def root(c: int) -> int:
        while joined[c] != c:
            c = joined[c]
        return c

    size = np.array([len(s) for s in sets])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes, own = np.split(codes, np.cumsum(size)[:-1]), np.zeros(len(distinct), bool)
    for i, others in _candidates(key, side, component, size, signature, keys):
        own[codes[i]] = True
        for k in others:
            a, b = root(int(component[i])), root(int(component[k]))
            if a != b:
                shared = np.count_nonzero(own[codes[k]])
                if 100 * shared >= SIMILARITY * (size[i] + size[k] - shared):
                    joined[a] = b
                    links.append((int(ids[i]), int(ids[k])))
        own[codes[i]] = False
    return links


def _compared(table: pa.Table) -> bool:
    """Whether a group has members to compare: a block of its own, or two."""
    return table["x"][0] == table["y"][0] or len(table["own"].unique()) > 1


def _signed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The signatures and the keys of a group's members, a row for each."""
    return (np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(table.num_rows, -1),
            table["keys"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1))


def _across(docs: DataFrame, placed: DataFrame, signatures: DataFrame, n_words: int) -> DataFrame:
    """Links (a, b) between members of one key that are in different components.

    The members of a key are dealt into blocks of bounded size, and every two blocks
    are compared in a group of their own, so no task holds a whole key.  Signatures are
    compared first; full sets go only where one has a likely partner.
    """
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.sum("n") / BLOCK_MEMBERS).cast("int")
    split = parts.groupBy("key").agg(blocks.alias("blocks"), F.count("*").alias("components")).filter("components > 1")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # A block meets itself only where x = y.
    grouped = placed.join(split, "key").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("key", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "id", "component")

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        needed = np.zeros(table.num_rows, bool)
        if _compared(table):
            side, component, size = (table[c].to_numpy() for c in ("own", "component", "n_shingles"))
            for i, others in _candidates(table["key"][0].as_py(), side, component, size, *_signed(table)):
                needed[i] = needed[others] = True
        yield from table.select(columns).filter(pa.array(needed)).to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        links = _links_across(table["key"][0].as_py(), *(table[c].to_numpy() for c in ("own", "id", "component")), *_signed(table),
                              [s.values.to_numpy() for s in table["shingles"]]) if _compared(table) else []
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    columns = grouped.columns
    members = stage(grouped.join(signatures, "id").groupBy("key", "x", "y").applyInArrow(likely, grouped.schema),
                    fresh_work_path(docs.sparkSession, "likely_members"))
    full = _full_sets(docs, members.select("id").distinct(), n_words).join(signatures, "id")
    return members.join(full, "id").groupBy("key", "x", "y").applyInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, n_words: int = SHINGLE_WORDS) -> DataFrame:
    """Link documents whose sets of ``n_words``-word shingles share at least 80% of their union.

    Takes ``doc_id`` and ``text``; returns one row for each row, with ``doc_id``,
    ``n_shingles``, ``component_id`` (the least doc_id that links lead to) and ``kept``,
    true for that document.  A null or empty text is linked with nothing.  Rows with
    one doc_id count as one document where their texts are the same; rows without a
    doc_id are in no group and kept.
    """
    spark = docs.sparkSession
    work = fresh_work_path(spark, "near_duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    features = stage(_features(docs, n_words), f"{work}/features")
    classes = features.filter("n_shingles > 0 and id is not null").groupBy("class").agg(F.min("id").alias("representative"))
    members = stage(features.select("id", "n_shingles", "class").join(classes, "class", "left"), f"{work}/members")
    first = members.filter("id = representative").groupBy("id").agg(F.min("class").alias("class"))

    keyed = features.select("id", "class", "keys").join(first, ["id", "class"], "left_semi").dropDuplicates(["id", "class"]) \
        .select("id", F.explode("keys").alias("key"))
    met = stage(keyed.withColumn("n", F.count("*").over(Window.partitionBy("key"))).filter("n > 1"), f"{work}/met")
    weight = met.groupBy("id").agg(F.sum("n").alias("weight"))
    weighed = met.select("key", "id").join(weight, "id")
    centre = weighed.groupBy("key").agg(F.max(F.struct("weight", "id"))["id"].alias("centre"))
    pairs = met.select("key", "id").join(centre, "key").filter("id != centre") \
        .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
    signatures = stage(_likely(features, weight).join(first.join(weight.select("id"), "id"), ["id", "class"]).dropDuplicates(["id", "class"])
                       .select("id", "n_shingles", "signature", "keys"), f"{work}/signatures")
    signed = pairs.join(signatures.select(F.col("id").alias("a"), F.col("signature").alias("x")), "a") \
        .join(signatures.select(F.col("id").alias("b"), F.col("signature").alias("y")), "b")
    links = stage(_confirmed(docs, stage(_plausible(signed), f"{work}/pairs"), n_words), f"{work}/links")
    component = _components(links)

    # Where only two met, one was the centre, so they have been compared already.
    placed = met.filter("n > 2").select("key", "id").join(component, "id", "left") \
        .select("key", "id", F.coalesce("component", "id").alias("component"))
    across = stage(_across(docs, placed, signatures, n_words), f"{work}/across")
    if not across.isEmpty():
        component = _components(links.unionByName(across))
    grouped = members.join(component.withColumnRenamed("id", "representative"), "representative", "left")
    group = F.coalesce("component", "representative", "id")
    return grouped.select(F.col("id").alias("doc_id"), "n_shingles", group.alias("component_id"),
                          F.coalesce(F.col("id") == group, F.lit(True)).alias("kept"))


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))).withColumnRenamed("node", "id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by its word pairs."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), n_words=2)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without their near duplicates: of each group of rows one stays.

    Rows are told apart by doc_id and text, so a doc_id that stands for two texts counts as two
    documents, and of rows equal in both one stays.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = stage(near_duplicate_groups(keyed.select(F.col("_row").alias("doc_id"), "text")), fresh_work_path(docs.sparkSession, "groups"))
    rows = groups.groupBy(F.col("doc_id").alias("_row")).agg(F.bool_and("kept").alias("kept"), F.count("*").alias("copies"))
    single = keyed.join(rows.filter("not kept or copies > 1").select("_row"), "_row", "left_anti")
    copied = keyed.join(rows.filter("kept and copies > 1").select("_row"), "_row", "left_semi").dropDuplicates(["_row"])
    return single.unionByName(copied).select(*docs.columns)
