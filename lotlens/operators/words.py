"""Word occurrence counts and top words per group.

Descriptions become one row per word occurrence with ``explode``; counting per
(group, word) is a hash aggregate with a map-side combine, so a frequent word
in a hot group ships one partial count per task.  The top ``k`` per group is a
``row_number`` filter, which Spark plans as a ``WindowGroupLimit`` that also
trims each group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotlens.functions.text import token_pieces, token_word
from lotlens.session import fresh_work_path
from lotlens.sources.sinks import stage


def word_rows(df: DataFrame, keys: list[str] | tuple[str, ...], text: str = "description",
              tokenizer: str = "nonword") -> DataFrame:
    """One row per word occurrence: the group keys and ``word``.

    Pieces are exploded first and normalised as row expressions, so the per-word
    work runs in generated code.
    """
    pieces = df.select(*keys, F.explode(token_pieces(F.col(text), tokenizer)).alias("_piece"))
    words = pieces.select(*keys, token_word(F.col("_piece"), tokenizer).alias("word"))
    return words.filter(F.col("word").isNotNull())


def word_counts(df: DataFrame, keys: list[str] | tuple[str, ...] = (), text: str = "description",
                tokenizer: str = "nonword") -> DataFrame:
    """Occurrences of each word per group: keys, ``word``, ``n``.

    Dropped pieces are counted under a null word and removed after the
    aggregation (one row per group), so each piece is normalised only once.
    """
    keys = list(keys)
    pieces = df.select(*keys, F.explode(token_pieces(F.col(text), tokenizer)).alias("_piece"))
    words = pieces.select(*keys, token_word(F.col("_piece"), tokenizer).alias("word"))
    counts = words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("word").isNotNull())


def top_words(counts: DataFrame, keys: list[str] | tuple[str, ...], k: int = 3,
              order: str = "rank", out: str = "top3_words") -> DataFrame:
    """The ``k`` most frequent words per group, ties broken by word ascending.

    ``order="rank"`` keeps the array in rank order; ``"alpha"`` sorts it by word.
    Groups without words give no row.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.desc("n"), F.asc("word"))
    best = counts.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k)
    collected = best.groupBy(*keys).agg(F.collect_list(F.struct("_rank", "word")).alias("_ws"))
    if order == "rank":
        arr = F.transform(F.array_sort("_ws"), lambda s: s["word"])
    elif order == "alpha":
        arr = F.array_sort(F.transform("_ws", lambda s: s["word"]))
    else:
        raise ValueError(f"unknown order {order!r}; expected 'rank' or 'alpha'")
    return collected.select(*keys, arr.alias(out))


def top_words_with_counts(counts: DataFrame, keys: list[str] | tuple[str, ...], k: int = 10) -> DataFrame:
    """The ``k`` most frequent (word, n) rows per group, as rows."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.desc("n"), F.asc("word"))
    return counts.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")


def approx_top_words(df: DataFrame, key: str, k: int = 10, text: str = "description", tracked: int = 10_000) -> DataFrame:
    """About the ``k`` most frequent words per group as rows of the key, ``word`` and ``n``.

    Each group is a frequent-items sketch of at most ``tracked`` words, so what a group sends and
    keeps does not grow with its vocabulary.  Counts are off by at most 3.5 / ``tracked`` of the
    group's words.  Where no word is frequent a sketch may name fewer than ``k``; the words
    of these groups, and of those that have no more, are counted one by one.
    """
    top = F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})")
    found = stage(word_rows(df, (key,), text).groupBy(key).agg(top.alias("top")), fresh_work_path(df.sparkSession, "top_words"))
    short = df.join(found.filter(F.size("top") < k).select(key), key, "left_semi")
    return found.filter(F.size("top") >= k).select(key, F.inline("top").alias("word", "n")) \
        .unionByName(top_words_with_counts(word_counts(short, (key,), text), (key,), k))
