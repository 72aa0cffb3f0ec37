"""Streaming and incremental jobs as functions of ``(spark, folder)``.

Each job streams the folder's listing files (or walks its delivery manifest)
to completion with an available-now trigger, keeping its checkpoint and
outputs under the shared work folder, keyed by the input folder.  Run again,
a job resumes from its checkpoint and takes only what it has not yet seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotlens.plans import sql_parts as S
from lotlens.plans.latest_listings import merge_deliveries
from lotlens.session import folder_key, work_path
from lotlens.sources.tables import LISTINGS, listing_file_lines, listing_files, listings
from lotlens.streaming import incremental, reports
from lotlens.streaming.incremental import with_delivery_time


def listing_source(folder: str) -> str:
    """The stream source of a folder's listing records (a glob over its listing files)."""
    return f"{folder.rstrip('/')}/{LISTINGS}*.parquet"


def _out(spark: SparkSession, name: str, folder: str) -> str:
    return work_path(spark, name, folder_key(folder))


def model_stats_streaming(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The model statistics report kept current over streamed listing records."""
    out = _out(spark, "model_stats_streaming", folder)
    reports.start_model_stats(spark, listing_source(folder), out, f"{out}/checkpoint",
                              max_files_per_trigger).awaitTermination()
    return reports.current(spark, out)


def price_band_streaming(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The price band report with top words kept current over streamed listing records."""
    out = _out(spark, "price_band_streaming", folder)
    reports.start_price_band(spark, listing_source(folder), out, f"{out}/checkpoint",
                             max_files_per_trigger).awaitTermination()
    return reports.current(spark, out)


def daily_new_listings_by_make(spark: SparkSession, folder: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows and distinct listings per listing day and make, late rows counted in their own day."""
    out = _out(spark, "daily_new_listings_by_make", folder)
    for q in reports.start_daily_new_listings(spark, listing_source(folder), out, f"{out}/checkpoint",
                                              max_files_per_trigger):
        q.awaitTermination()
    return reports.daily_new_listings_result(spark, out)


def similar_models_incremental(spark: SparkSession, folder: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """The components report kept current as listing records stream in."""
    out = _out(spark, "similar_models_incremental", folder)
    reports.start_similar_models(spark, listing_source(folder), out, f"{out}/checkpoint",
                                 max_files_per_trigger).awaitTermination()
    return reports.current(spark, out)


def delivered_files_incremental_load(spark: SparkSession, folder: str, files_per_step: int = 64) -> DataFrame:
    """Load each delivered file once, in delivery order, with a progress log for restarts."""
    out = _out(spark, "delivered_files_incremental_load", folder)
    return incremental.load_delivered_files(spark, listing_files(spark, folder), listings(spark, folder), out,
                                            files_per_step)


def drop_files_stream_ingest(spark: SparkSession, folder: str, files_per_step: int = 64) -> DataFrame:
    """Parse each raw drop once, in delivery order, with a progress log for restarts."""
    out = _out(spark, "drop_files_stream_ingest", folder)
    return incremental.ingest_drops(spark, listing_files(spark, folder), listing_file_lines(spark, folder), out,
                                    files_per_step)


def listings_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's most recent version by its file's delivery time; a rerun merges only new files into the table."""
    rows = listings(spark, folder)
    table = merge_deliveries(rows, listing_files(spark, folder), _out(spark, "listings_latest_version", folder))
    return with_delivery_time(rows, listing_files(spark, folder)) if table is None else table


_NOT_HEADER = S.not_header()

# Reference SQL: rows and distinct listings per valid listing day and make.
DAILY_NEW_LISTINGS_SQL = f"""
SELECT CAST(listed_date AS DATE) AS listed_day, make_name, count(DISTINCT listing_id) AS listings, count(*) AS rows
FROM car_listings
WHERE regexp_full_match(listed_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(listed_date AS DATE) IS NOT NULL
  AND {_NOT_HEADER}
GROUP BY 1, 2
"""

# Reference SQL: per delivered file name, first delivery, deliveries and loaded rows.
DELIVERED_FILES_SQL = f"""
WITH n AS (SELECT file_name, min(delivered_at) AS first_delivered_at, count(DISTINCT file_id) AS deliveries
           FROM listing_files GROUP BY 1),
r AS (SELECT source_file, count(*) AS loaded_rows FROM car_listings WHERE {_NOT_HEADER} GROUP BY 1)
SELECT n.file_name, n.first_delivered_at, n.deliveries, CAST(COALESCE(r.loaded_rows, 0) AS BIGINT) AS loaded_rows
FROM n LEFT JOIN r ON n.file_name = r.source_file
"""
