"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.session import fresh_work_path
from lotlens.sources.sinks import stage

_PARTS = 16  # of a label's documents


def hash_remainder(doc_id: Column | str, modulus: int) -> Column:
    """crc32 of the id as text, modulo a number: splits documents into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str) else doc_id) % modulus


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Up to ``per_label`` whole documents of each label as ``label`` and ``text``, for fitting only.

    ``labels`` holds ``doc_id`` and ``label``, both non-null.  The documents are
    those whose ids have the lowest hashes, so the sample does not depend on how
    the table is partitioned.  It is written once, as fitting reads it several times.
    """
    chosen = labels.select("doc_id", "label").distinct().withColumn("part", F.pmod(F.hash("doc_id"), F.lit(_PARTS)))
    for group in (["label", "part"], ["label"]):  # parts first, so that no task gets all rows of a label
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_label).drop("place")
    chosen = chosen.select("doc_id", F.col("label").cast("string").alias("label"))
    texts = docs.filter(F.col("text").isNotNull()).select("doc_id", "text")
    return stage(texts.join(F.broadcast(chosen), "doc_id").select("label", "text"),  # per_label rows for each label
                 fresh_work_path(docs.sparkSession, "labelled"))
