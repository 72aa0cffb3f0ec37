"""Scoring texts by a smoothed word-pair model of the corpus.

The probability of a word after another is the share of their pair among all that follow
the first, smoothed towards the word's own frequency by ``PRIOR`` imagined occurrences:

    P(w | u) = (c(u, w) + PRIOR * P(w)) / (c(u) + PRIOR)

Its logarithm splits into one part that depends on w, one on u and one on the pair.  So
every occurrence of a word needs what is known of that word only, and the model never has
to be in one place: occurrences are dealt out by word into shards of bounded size, and a
task builds the trie of its shard, looks all its occurrences up in it and sends back a sum
for each document.  The number of shards grows with the corpus.

These sums travel packed by groups of documents, as many groups as shards, and a task adds
up a group.

Words too frequent for a shard are counted before and dealt out by pair; pairs too
frequent are dealt out by document.  At most a million of each can exist, so their counts
are sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.ngram_trie import PairTrie
from lotlens.llm.sampling import hash_remainder
from lotlens.session import fresh_work_path
from lotlens.sources.sinks import stage
from lotlens.sources.tables import read_table

PRIOR = 300.0  # 1,000 and 100 both fit held-out text less well
SHARD_TOKENS = 4_000_000
FREQUENT_TOKENS = 500_000  # of one word or pair; more go to several shards
MOST_FREQUENT = 1_000_000  # words or pairs that can count as frequent

_SLICE_TOKENS = 1_500_000  # that a task deals out at once
_SLICE_DOCUMENTS = 60_000
_COUNTED = 2_000_000  # distinct words or pairs that a task counts before it hands them on
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHARE = "shard int, words binary, repeats binary, contexts binary, places binary, documents binary, training binary"
_SUMS = "part int, documents binary, n_tokens binary, n_known binary, base binary, score binary"
_SCORES = "document long, n_tokens long, n_known long, base double, score double"


def _hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) >> 1


_END, _START = _hash(b""), _hash(b" ")  # no word is equal to either


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(30))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Documents a bounded number at a time: their keys, whether they train, their token counts and all tokens."""
    keys, training, sizes, tokens, n = [], [], [], [], 0

    def made():
        return np.array(keys, np.int64), np.array(training, bool), np.array(sizes), np.concatenate(tokens)

    for batch in batches:
        for key, trains, text in zip(*(batch[c] for c in ("document", "trains", "text")), strict=True):
            words = (text.as_py() or "").encode(errors="replace").lower().split()  # bytes have no capitals but A-Z
            keys.append(key.as_py())
            training.append(trains.as_py())
            sizes.append(len(words) + 1)
            words.append(b"")
            tokens.append(np.fromiter(map(_hash, words), np.uint64, len(words)))
            n += len(words)
            if n >= _SLICE_TOKENS or len(keys) >= _SLICE_DOCUMENTS:
                yield made()
                keys, training, sizes, tokens, n = [], [], [], [], 0
    if keys:
        yield made()


def _contexts(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The token before each token."""
    before = np.roll(tokens, 1)
    before[np.cumsum(sizes) - sizes] = _START
    return before


def _counts(keyed: DataFrame, frequent: np.ndarray | None = None) -> DataFrame:
    """How often each word occurs in training documents (``n``) and in all (``total``).

    With ``frequent`` words, ascending, only pairs of them (and the start) are counted.
    """
    def merged(parts: list[np.ndarray]) -> np.ndarray:
        rows = np.concatenate(parts)
        rows = rows[np.lexsort((rows["context"], rows["word"]))]
        first = np.flatnonzero(np.concatenate([[True], (rows["word"][1:] != rows["word"][:-1]) | (rows["context"][1:] != rows["context"][:-1])]))
        out = rows[first]
        for column in ("n", "total"):
            out[column] = np.add.reduceat(rows[column], first)
        return out

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def handed_on() -> pa.RecordBatch:
            rows = merged(held)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(rows[c]) for c in rows.dtype.names], list(rows.dtype.names))

        for _, training, sizes, tokens in _slices(batches):
            rows = np.zeros(len(tokens), [("word", np.int64), ("context", np.int64), ("n", np.int64), ("total", np.int64)])
            rows["word"], rows["n"], rows["total"] = tokens, np.repeat(training, sizes), 1
            if frequent is not None:
                rows["context"] = _contexts(tokens, sizes)
                rows = rows[np.isin(rows["word"], frequent) & np.isin(rows["context"], frequent)]
            if len(rows):
                held[:] = [merged([*held, merged([rows])])]
                if len(held[0]) > _COUNTED:
                    yield handed_on()
        if held:
            yield handed_on()

    parts = keyed.mapInArrow(counted, "word long, context long, n long, total long")
    return parts.groupBy("word", "context").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def _frequent(counts: DataFrame, all_tokens: int) -> np.ndarray:
    """Words or pairs above the limit, at most ``MOST_FREQUENT``, ascending, as rows of (word, context, n)."""
    rows = counts.filter(F.col("total") > max(FREQUENT_TOKENS, all_tokens // MOST_FREQUENT)).select("word", "context", "n").collect()
    return np.array(sorted(map(tuple, rows)), np.int64).reshape(-1, 3)


def _pair_key(word: np.ndarray, context: np.ndarray) -> np.ndarray:
    return _mixed(word.astype(np.uint64) + _mixed(context.astype(np.uint64) & np.uint64(0xFFFFFFFF)))


def _dealt(keyed: DataFrame, shards: int, words: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """All occurrences of words, each with its context and document, one row for each shard and slice of documents."""
    pair_keys = _pair_key(pairs[:, 0], pairs[:, 1])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, training, sizes, tokens in _slices(batches):
            context, document = _contexts(tokens, sizes), np.repeat(np.arange(len(sizes)), sizes)
            place = _mixed(tokens)
            spread = np.flatnonzero(np.isin(tokens, words[:, 0].astype(np.uint64)))
            by_pair = _pair_key(tokens[spread], context[spread])
            place[spread] = by_pair + np.isin(by_pair, pair_keys) * _mixed(keys[document[spread]].view(np.uint64))
            order = np.argsort(place)
            shard = (place[order] >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
            edges = np.searchsorted(shard, np.arange(shards + 1, dtype=np.uint64))
            for s in np.flatnonzero(edges[1:] > edges[:-1]).tolist():
                part = order[edges[s]:edges[s + 1]]
                word, owner = tokens[part], document[part]
                first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
                own, at = np.unique(owner, return_inverse=True)
                arrays = (word[first], np.diff(first, append=len(part)).astype(np.uint32), context[part].astype(np.uint32),
                          at.astype(np.uint16), keys[own], training[own])
                yield pa.RecordBatch.from_arrays([pa.array([s], pa.int32()), *[pa.array([a.tobytes()], pa.binary()) for a in arrays]],
                                                 ["shard", "words", "repeats", "contexts", "places", "documents", "training"])

    return keyed.mapInArrow(dealt, _SHARE)


def _sums(documents: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct documents, ascending, and the sum of each column for them."""
    distinct, at = np.unique(documents, return_inverse=True)
    return distinct, [np.bincount(at, c, len(distinct)).astype(c.dtype) for c in columns]


def _packed(documents: np.ndarray, columns: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """Sums by document as one row for each part of the documents, dealt by their keys."""
    place = (_mixed(documents.view(np.uint64)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    order = np.argsort(place, kind="stable")
    edges = np.searchsorted(place[order], np.arange(parts + 1, dtype=np.uint64))
    filled = np.flatnonzero(edges[1:] > edges[:-1])
    return pa.RecordBatch.from_arrays(
        [pa.array(filled, pa.int32()),
         *[pa.array([c[order[edges[k]:edges[k + 1]]].tobytes() for k in filled.tolist()], pa.binary()) for c in (documents, *columns)]],
        ["part", "documents", "n_tokens", "n_known", "base", "score"])


def _shard_sums(table: pa.Table, frequent_words: np.ndarray, frequent_pairs: np.ndarray,
                smoothing: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the trie of a shard from its training documents and sum up what it says of all documents."""
    def joined(column: str, dtype: type) -> list[np.ndarray]:
        return [np.frombuffer(v.as_py(), dtype) for v in table[column]]

    documents, places = joined("documents", np.int64), joined("places", np.uint16)
    offsets = np.cumsum([0, *[len(d) for d in documents]])
    document = np.concatenate([p + offset for p, offset in zip(places, offsets)])
    trains = np.concatenate(joined("training", bool))[document]
    context = np.concatenate(joined("contexts", np.uint32))
    words, node = np.unique(np.concatenate(joined("words", np.uint64)), return_inverse=True)
    node = np.repeat(node, np.concatenate(joined("repeats", np.uint32)))
    pair = node.astype(np.uint64) << np.uint64(32) | context

    count = np.bincount(node[trains], minlength=len(words))
    _, here, given = np.intersect1d(words, frequent_words[:, 0].astype(np.uint64), return_indices=True)
    count[here] = frequent_words[given, 2]
    pairs, pair_count = np.unique(pair[trains], return_counts=True)
    at = np.minimum(np.searchsorted(words, frequent_pairs[:, 0].astype(np.uint64)), max(0, len(words) - 1))
    here = frequent_pairs[words[at] == frequent_pairs[:, 0].astype(np.uint64)]
    given = np.searchsorted(words, here[:, 0].astype(np.uint64)).astype(np.uint64) << np.uint64(32) | here[:, 1].astype(np.uint64) & np.uint64(0xFFFFFFFF)
    counted, pairs = pairs, np.union1d(pairs, given)
    counts = np.zeros(len(pairs), np.int64)
    counts[np.searchsorted(pairs, counted)] = pair_count
    counts[np.searchsorted(pairs, given)] = here[:, 2]

    known = count > 0
    share = (count + 1) / smoothing
    owner = (pairs >> np.uint64(32)).astype(np.int64)
    gain = np.log10(1 + counts / (PRIOR * share[owner]))
    trie = PairTrie(words[known], -np.log10(share[known]), (np.cumsum(known) - 1)[owner], pairs & np.uint64(0xFFFFFFFF), gain)
    found, cost, more = trie.look_up(words, node, context)
    cost = np.where(found >= 0, cost, np.log10(smoothing))
    as_context = np.where(words == _END, 0, np.log10(1 + count / PRIOR))  # the end comes before nothing
    return _sums(np.concatenate(documents)[document], [
        np.ones(len(document), np.uint32), known[node].astype(np.uint32), np.log10(share)[node], more - (cost + as_context)[node]])


def score_texts(docs: DataFrame, trains: Column) -> DataFrame:
    """Score every text by a model learned from the documents for which ``trains`` is true.

    Tokens are the words between ASCII white space, A-Z as a-z, and one end.  Returns for
    each row ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability of the tokens by their frequency alone, one added to
    each count) and ``score`` (by the model).  A null text is an empty one.  Rows of equal
    doc_id and text get equal results.
    """
    spark = docs.sparkSession
    document = F.xxhash64("doc_id", "text")
    keyed = docs.select(document.alias("document"), F.coalesce(trains, F.lit(False)).alias("trains"), "text")
    counts = stage(_counts(keyed), fresh_work_path(spark, "word_counts"))
    totals = counts.agg(F.sum("total").alias("all"), F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("distinct"),
                        F.max(F.when(F.col("word") == _END, F.col("n"))).alias("texts")).first()
    tokens, train_tokens = totals["all"] or 0, totals["n"] or 0
    smoothing = train_tokens + totals["distinct"] + 1
    words, pairs = _frequent(counts, tokens), np.zeros((0, 3), np.int64)
    if len(words):
        pairs = _frequent(_counts(keyed, np.append(words[:, 0], _START)), tokens)
    shards = max(1, -(-tokens // SHARD_TOKENS))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _packed(*_shard_sums(pa.Table.from_batches(batches), words, pairs, smoothing), shards)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        unpacked = [np.frombuffer(b"".join(table[c].to_pylist()), dtype) for c, dtype in (
            ("documents", np.int64), ("n_tokens", np.uint32), ("n_known", np.uint32), ("base", np.float64), ("score", np.float64))]
        documents, sums = _sums(unpacked[0], unpacked[1:])
        yield pa.RecordBatch.from_arrays([pa.array(documents), *[pa.array(c.astype(np.int64) if c.dtype == np.uint32 else c) for c in sums]],
                                         ["document", "n_tokens", "n_known", "base", "score"])

    sums = _dealt(keyed, shards, words, pairs).groupBy("shard").applyInArrow(summed, _SUMS) \
        .groupBy("part").applyInArrow(added, _SCORES)
    rows = docs.select("doc_id", document.alias("document"))
    copies = rows.groupBy("document").agg(F.count("*").alias("copies"))  # equal rows were summed up together
    start = float(np.log10(1 + (totals["texts"] or 0) / PRIOR))  # the start is a context in every text
    return rows.join(sums.join(copies, "document"), "document").select(
        "doc_id", F.expr("n_tokens div copies").alias("n_tokens"), F.expr("n_known div copies").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"), (F.col("base") / F.col("copies")).alias("base_score"),
        (F.col("score") / F.col("copies") - start).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The scores of all documents by a model learned without the held-out fold."""
    held_out = F.coalesce(hash_remainder("doc_id", 7), F.lit(0)) == 2
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
