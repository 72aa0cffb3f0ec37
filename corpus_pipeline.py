"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns a
DataFrame; all but the last return the columns of ``documents``.  Stages are
written as Parquet and read again, so a lost executor repeats at most one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotlens.llm import language_id, near_duplicates, packing, quality_rules, secret_scan
from lotlens.session import fresh_work_path
from lotlens.sources.sinks import stage
from lotlens.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail the quality rules go."""
    return quality_rules.good_documents(docs)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in no known language go."""
    return language_id.with_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_duplicates.one_of_each_group(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document stays; the secrets in its text are replaced."""
    return secret_scan.without_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences that hold every document once."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("language", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), fresh_work_path(spark, "pipeline"))
    return docs
