"""A table of the latest version of every listing, in hash buckets.

A delivery rewrites only the buckets that its listings fall in.  A manifest tells where each
bucket lies and which files are merged.  The newest complete one decides what the table
contains, so a run that stops half-way leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.session import fresh_work_path
from lotlens.sources.sinks import latest_run, new_run, stage, write_table
from lotlens.streaming.incremental import upsert_latest, with_delivery_time

BUCKETS = 256


def _manifest(spark: SparkSession, table: str) -> str | None:
    return latest_run(spark, f"{table}/manifests", table="buckets")


def _bucket_paths(spark: SparkSession, table: str) -> dict[int, str]:
    run = _manifest(spark, table)
    return {r["bucket"]: r["path"] for r in spark.read.parquet(f"{run}/buckets").collect()} if run else {}  # one row a bucket


def latest_listings(spark: SparkSession, table: str) -> DataFrame | None:
    """The table's rows, or None before the first merge."""
    paths = _bucket_paths(spark, table)
    return spark.read.parquet(*paths.values()) if paths else None


def merge_deliveries(listings: DataFrame, files: DataFrame, table: str, buckets: int = BUCKETS) -> DataFrame | None:
    """Merge the listings of files that the table does not hold yet, and return the table.

    A file whose delivery time has changed is merged again.  ``buckets`` must stay the same for
    a table.  Without any listing so far there is no table, and the result is None.
    """
    spark = listings.sparkSession
    rows = with_delivery_time(listings, files)
    run = _manifest(spark, table)
    if run:
        merged = spark.read.parquet(f"{run}/files").select(F.col("source_file").alias("file"), F.col("delivered_at").alias("at"))
        rows = rows.join(merged, F.col("source_file").eqNullSafe(F.col("file")) & F.col("delivered_at").eqNullSafe(F.col("at")), "left_anti")
    arrived = stage(rows, fresh_work_path(spark, "arrived"))
    bucket = F.pmod(F.xxhash64("listing_id"), F.lit(buckets)).cast("int")
    hit = [r["bucket"] for r in arrived.select(bucket.alias("bucket")).distinct().collect()]  # at most ``buckets``
    if hit:
        paths = _bucket_paths(spark, table)
        old = [paths[b] for b in hit if b in paths]
        latest = upsert_latest(spark.read.parquet(*old) if old else None, arrived).withColumn("bucket", bucket)
        load = new_run(f"{table}/loads", "load")
        latest.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(load)
        paths |= {b: f"{load}/bucket={b}" for b in hit}
        new = new_run(f"{table}/manifests")
        merged = arrived.select("source_file", "delivered_at").distinct()
        write_table(merged.unionByName(spark.read.parquet(f"{run}/files")) if run else merged, f"{new}/files")
        write_table(spark.createDataFrame(sorted(paths.items()), "bucket int, path string").coalesce(1), f"{new}/buckets")
    return latest_listings(spark, table)
