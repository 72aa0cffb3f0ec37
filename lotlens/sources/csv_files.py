"""Listing CSV files on disk or in an object store.

Two ways in:

* :func:`read_csv_inferred` is Spark's own CSV reader with a header and type
  inference, for well-formed files.
* :func:`csv_file_lines` reads files as text lines keyed by file and position,
  which :func:`lotlens.sources.raw_csv.parse_drops` turns into records with the
  same quoting rules, malformed-record detection and repeated-header removal
  as the raw drops, without ever holding a whole file in one task.  Positions
  come from ``monotonically_increasing_id``, which increases along each file's
  splits, so line order is kept without numbering lines per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.sources.raw_csv import (
    DEFAULT_BLOCK_LINES,
    field_at,
    field_by_name,
    good_records,
    header_has,
    malformed_records,
    parse_drops,
)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header, column types inferred from the values."""
    return spark.read.csv(path, header=True, inferSchema=True, escape='"')


def csv_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the CSV files under ``path`` as (file_id, line_no, line, file_name).

    ``file_id`` is a 64-bit hash of the file name; ``line_no`` increases along
    each file (it is not dense).
    """
    return spark.read.text(path).select(
        F.xxhash64(F.input_file_name()).alias("file_id"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
        F.input_file_name().alias("file_name"),
    )


def csv_records(spark: SparkSession, path: str, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Parsed records of the CSV files under ``path``, with their headers."""
    lines = csv_file_lines(spark, path)
    names = lines.select("file_id", "file_name").distinct()
    return parse_drops(lines.drop("file_name"), block_lines).join(names, "file_id", "inner")


def read_csv_by_name(spark: SparkSession, path: str, fields: tuple[str, ...],
                     required: tuple[str, ...] = (), block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Good records of files whose header holds ``required``, the named fields as text (empty as null).

    Repeated headers, malformed records and files lacking a required column give
    no rows; see :func:`csv_problems` for what was left out.
    """
    good = good_records(csv_records(spark, path, block_lines))
    if required:
        good = good.filter(header_has(required))
    return good.select("file_name", "record_no", *[field_by_name(f).alias(f) for f in fields])


def read_csv_by_position(spark: SparkSession, path: str, positions: dict[str, int],
                         block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Fields picked by 0-based position from records long enough to hold them, whatever the header says."""
    records = csv_records(spark, path, block_lines)
    need = max(positions.values()) + 1
    rows = records.filter((F.col("record_no") > 0) & ~F.col("is_header_copy") & (F.col("n_fields") >= need))
    return rows.select("file_name", "record_no", *[field_at(i).alias(name) for name, i in positions.items()])


def csv_problems(spark: SparkSession, path: str, required: tuple[str, ...] = (),
                 block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Malformed records (bad_quote, short, long) and files lacking required columns."""
    records = csv_records(spark, path, block_lines)
    bad = malformed_records(records).join(records.select("file_id", "file_name").distinct(), "file_id") \
        .select("file_name", "record_no", "reason")
    if not required:
        return bad
    missing = F.filter(F.array(*[F.lit(n) for n in required]), lambda x: ~F.array_contains(F.col("header"), x))
    refused = records.filter(F.col("record_no") == 0).select(
        "file_name", F.lit(None).cast("int").alias("record_no"),
        F.concat(F.lit("lacks "), F.array_join(missing, ", ")).alias("reason"),
    ).filter(F.col("reason") != "lacks ")
    return bad.unionByName(refused)
