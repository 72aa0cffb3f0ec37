"""Loading the listing tables from a folder of Parquet files.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``.  Reads are
lazy, so later filters and projections reach the scan (``PushedFilters`` and a
pruned ``ReadSchema`` in the physical plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTINGS = "car_listings"
FILES = "listing_files"
FILE_LINES = "listing_file_lines"

# The raw listing columns, all text, in table order.
LISTING_COLUMNS = (
    "listing_id", "vin", "make_name", "model_name", "trim_name", "year", "price", "mileage",
    "city", "dealer_zip", "latitude", "longitude", "daysonmarket", "listed_date", "description",
    "horsepower", "engine_displacement", "engine_type", "fuel_type", "body_type", "owner_count",
    "maximum_seating", "is_new", "sp_id", "sp_name", "seller_rating", "major_options", "source_file",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(table_path(folder, name))


def listings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listing records, every column read as text (a no-op for text columns)."""
    raw = read_table(spark, folder, LISTINGS)
    return raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])


def listing_files(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery manifest."""
    return read_table(spark, folder, FILES)


def listing_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of the raw CSV drops."""
    return read_table(spark, folder, FILE_LINES)
