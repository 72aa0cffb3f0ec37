"""Model statistics: price range, rounded mean price and model years per make and model.

The report is one cleaning pass fused with the scan and one grouped
aggregation with a map-side combine.  The report's flavours differ only in
their cleaning profile.  Jobs write their outputs under the shared work folder and return the
written result read back, so the caller's action does not recompute the plan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.numeric import format_number
from lotlens.operators import profiles as P
from lotlens.operators.cleaning import CleaningProfile, clean, reason_counts, rejected
from lotlens.operators.stats import (
    approx_percentiles,
    exact_percentiles,
    group_price_stats,
    price_stats_rollup,
)
from lotlens.plans import sql_parts as S
from lotlens.session import job_path
from lotlens.sources.sinks import new_run, stage, write_lines, write_table
from lotlens.sources.tables import listing_files, listings

log = logging.getLogger(__name__)

KEYS = ("make_name", "model_name")


def model_stats_report(raw: DataFrame, profile: CleaningProfile = P.MODEL_STATS) -> DataFrame:
    """The report over raw listing text: one row per (make_name, model_name)."""
    return group_price_stats(clean(raw, profile), KEYS)


def model_stats_lines(report: DataFrame) -> DataFrame:
    """Each report row as ``{make} {model} | count=… | min=… | max=… | avg=… | years=[…]``."""
    years = F.concat(F.lit("["), F.array_join(F.transform("years_available", lambda y: y.cast("string")), ", "),
                     F.lit("]"))
    line = F.concat(
        F.col("make_name"), F.lit(" "), F.col("model_name"),
        F.lit(" | count="), F.col("model_count").cast("string"),
        F.lit(" | min="), format_number("min_price"),
        F.lit(" | max="), format_number("max_price"),
        F.lit(" | avg="), format_number("avg_price"),
        F.lit(" | years="), years,
    )
    return report.select(*KEYS, line.alias("line"))


def model_stats_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the listings, aggregate per make and model, write the report and its text lines.

    Each run writes the report (Parquet) and its text lines sorted by make and
    model into a new run folder under ``out``, superseding earlier runs.
    """
    run = new_run(out or job_path(spark, "model_stats_job", folder))
    report = stage(model_stats_report(listings(spark, folder)), f"{run}/report")
    write_lines(model_stats_lines(report), f"{run}/lines", order_by=KEYS)
    return report


def model_stats_text_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The report rendered as labelled pipe-separated lines, written as text files."""
    run = new_run(out or job_path(spark, "model_stats_text_lines", folder))
    lines = stage(model_stats_lines(model_stats_report(listings(spark, folder))), f"{run}/rows")
    write_lines(lines, f"{run}/lines", order_by=KEYS)
    return lines.select("line")


def model_stats_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` report rows in key order (a top-k: Spark plans it as TakeOrderedAndProject)."""
    return model_stats_report(listings(spark, folder)).orderBy(*KEYS).limit(n)


def model_stats_report_rdd(spark: SparkSession, folder: str) -> DataFrame:
    """The report with blank make or model dropped, no price cap, whole-number years, no shifted-row test."""
    return model_stats_report(listings(spark, folder), P.MODEL_STATS_BLANK_KEYS)


def model_stats_report_mr(spark: SparkSession, folder: str) -> DataFrame:
    """The report where the word NULL also counts as missing and feature signs are not tested."""
    return model_stats_report(listings(spark, folder), P.MODEL_STATS_NULL_WORDS)


def model_stats_report_local(spark: SparkSession, folder: str) -> DataFrame:
    """The report without the positive horsepower and displacement test."""
    return model_stats_report(listings(spark, folder), P.MODEL_STATS_ANY_FEATURES)


def make_model_stats_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-model rows, per-make subtotals and a grand total in one roll-up aggregation."""
    typed = clean(listings(spark, folder), P.MODEL_STATS)
    return price_stats_rollup(typed)


def model_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower nearest-rank 10th, 50th and 90th price percentiles per make and model."""
    typed = clean(listings(spark, folder), P.MODEL_STATS)
    return exact_percentiles(typed, KEYS, "price")


def model_price_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Sketch-based price percentiles per make and model, rank error at most n / accuracy."""
    typed = clean(listings(spark, folder), P.MODEL_STATS)
    return approx_percentiles(typed, KEYS, "price", accuracy=accuracy)


def sample_labels(files: DataFrame) -> DataFrame:
    """Each file name's sample label, from its earliest delivery (ties to the smaller file_id).

    An aggregate with ``min_by`` over a struct key, so re-deliveries and repeated
    manifest rows collapse without a window.
    """
    first = F.min_by(F.struct("sample_label"), F.struct("delivered_at", "file_id"))
    return files.groupBy("file_name").agg(first["sample_label"].alias("sample_label"))


def model_stats_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The report once per delivered sample size, as one grouped aggregation keyed by the label."""
    labels = sample_labels(listing_files(spark, folder)).filter(F.col("sample_label").isNotNull())
    typed = clean(listings(spark, folder), P.MODEL_STATS)
    labelled = typed.join(labels, typed["source_file"] == labels["file_name"], "inner")
    return group_price_stats(labelled, ("sample_label",) + KEYS)


def clean_listings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The cleaning pass of the model report, written as a typed table."""
    run = new_run(out or job_path(spark, "clean_listings", folder))
    return stage(clean(listings(spark, folder), P.MODEL_STATS), f"{run}/table")


def rejected_listings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every row the model report's cleaning drops, with the first rule it broke.

    The quarantine table and the counts per reason are written to a new run
    folder under ``out``.
    """
    run = new_run(out or job_path(spark, "rejected_listings", folder))
    quarantine = stage(rejected(listings(spark, folder), P.MODEL_STATS), f"{run}/rows")
    counts = reason_counts(quarantine)
    write_table(counts, f"{run}/counts")
    for row in spark.read.parquet(f"{run}/counts").collect():
        log.info("rejected %s rows: %s", row["rows"], row["reason"])
    return quarantine


# Reference SQL: the model statistics report over car_listings.
MODEL_STATS_SQL = f"""
SELECT {S.strip('make_name')} AS make_name, {S.strip('model_name')} AS model_name,
       count(*) AS model_count, min({S.money('price')}) AS min_price, max({S.money('price')}) AS max_price,
       {S.mean2(S.money('price'))} AS avg_price,
       list_sort(list_distinct(list({S.trunc_int('year')}))) AS years_available
FROM car_listings
WHERE {S.not_header()} AND {S.MODEL_STATS_WHERE}
GROUP BY 1, 2
"""

# Reference SQL: the first ten report rows in key order.
MODEL_STATS_PREVIEW_SQL = f"SELECT * FROM ({MODEL_STATS_SQL}) ORDER BY make_name, model_name LIMIT 10"

_STATS_OUT = (
    f"count(*) AS model_count, min(p) AS min_price, max(p) AS max_price, {S.mean2('p')} AS avg_price, "
    f"list_sort(list_distinct(list(y))) AS years_available"
)

# Reference SQL: the report with blank keys dropped, no cap, whole-number years.
MODEL_STATS_BLANK_KEYS_SQL = f"""
SELECT mk AS make_name, md AS model_name, {_STATS_OUT}
FROM (SELECT {S.strip('make_name')} AS mk, {S.strip('model_name')} AS md, {S.money('price')} AS p,
             {S.integral_int('year')} AS y
      FROM car_listings
      WHERE make_name IS NOT NULL AND model_name IS NOT NULL
        AND NOT {S.blank('make_name')} AND NOT {S.blank('model_name')})
WHERE p > 0 AND y BETWEEN 1900 AND 2025
GROUP BY 1, 2
"""

_MR_PRESENT = " AND ".join(
    f"{c} IS NOT NULL AND NOT {S.blank(c)} AND NOT {S.null_word(c)}"
    for c in ("make_name", "model_name", "horsepower", "engine_displacement")
)

# Reference SQL: the report where the word NULL counts as missing.
MODEL_STATS_NULL_WORDS_SQL = f"""
SELECT mk AS make_name, md AS model_name, {_STATS_OUT}
FROM (SELECT {S.strip('make_name')} AS mk, {S.strip('model_name')} AS md, {S.money('price')} AS p,
             {S.trunc_int('year')} AS y
      FROM car_listings
      WHERE {_MR_PRESENT} AND NOT {S.nan_or_null('horsepower')} AND NOT {S.nan_or_null('engine_displacement')})
WHERE p > 0 AND p < 1000000 AND y BETWEEN 1900 AND 2025
GROUP BY 1, 2
"""

# Reference SQL: the report without the positive-feature test.
MODEL_STATS_ANY_FEATURES_SQL = f"""
SELECT mk AS make_name, md AS model_name, {_STATS_OUT}
FROM (SELECT {S.strip('make_name')} AS mk, {S.strip('model_name')} AS md, {S.money('price')} AS p,
             {S.trunc_int('year')} AS y
      FROM car_listings
      WHERE make_name IS NOT NULL AND model_name IS NOT NULL
        AND NOT {S.nan_or_null('horsepower')} AND NOT {S.nan_or_null('engine_displacement')})
WHERE p > 0 AND p < 1000000 AND y BETWEEN 1900 AND 2025 AND NOT {S.measurement_make('mk')}
GROUP BY 1, 2
"""

_CLEAN_ROWS = f"""
SELECT {S.strip('make_name')} AS make_name, {S.strip('model_name')} AS model_name,
       {S.money('price')} AS p, {S.trunc_int('year')} AS y, source_file
FROM car_listings WHERE {S.MODEL_STATS_WHERE}
"""

# Reference SQL: per-model rows, per-make subtotals and a grand total.
MAKE_MODEL_ROLLUP_SQL = f"""
SELECT CASE WHEN grouping(make_name, model_name) = 0 THEN 'model'
            WHEN grouping(make_name, model_name) = 1 THEN 'make' ELSE 'all' END AS level,
       make_name, model_name, {_STATS_OUT}
FROM ({_CLEAN_ROWS})
GROUP BY ROLLUP (make_name, model_name)
"""

# Reference SQL: exact lower nearest-rank percentiles per make and model.
MODEL_PRICE_QUANTILES_SQL = f"""
WITH r AS (
  SELECT make_name, model_name, p,
         row_number() OVER (PARTITION BY make_name, model_name ORDER BY p) AS k,
         count(*) OVER (PARTITION BY make_name, model_name) AS n
  FROM ({_CLEAN_ROWS}))
SELECT make_name, model_name, max(n) AS n,
       min(CASE WHEN k >= greatest(1, (n * 10 + 99) // 100) THEN p END) AS p10,
       min(CASE WHEN k >= greatest(1, (n * 50 + 99) // 100) THEN p END) AS p50,
       min(CASE WHEN k >= greatest(1, (n * 90 + 99) // 100) THEN p END) AS p90
FROM r GROUP BY 1, 2
"""

# Reference SQL: the sample label of the earliest delivery of each file name, where it has one.
SAMPLE_LABELS_SQL = """
SELECT file_name, sample_label FROM listing_files
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_at, file_id) = 1 AND sample_label IS NOT NULL
"""

# Reference SQL: the report per sample label.
MODEL_STATS_PER_SAMPLE_SQL = f"""
WITH labels AS ({SAMPLE_LABELS_SQL})
SELECT l.sample_label, c.make_name, c.model_name,
       count(*) AS model_count, min(p) AS min_price, max(p) AS max_price, {S.mean2('p')} AS avg_price,
       list_sort(list_distinct(list(y))) AS years_available
FROM ({_CLEAN_ROWS}) c JOIN labels l ON c.source_file = l.file_name
GROUP BY 1, 2, 3
"""

# Reference SQL: the typed, cleaned listing rows.
CLEAN_LISTINGS_SQL = f"""
SELECT CASE WHEN regexp_full_match(listing_id, '[0-9]+') THEN TRY_CAST(listing_id AS BIGINT) END AS listing_id,
       {S.strip('make_name')} AS make_name, {S.strip('model_name')} AS model_name,
       {S.money('price')} AS price, {S.trunc_int('year')} AS year, city,
       COALESCE(description, '') AS description,
       {S.dec('horsepower')} AS horsepower, {S.dec('engine_displacement')} AS engine_displacement,
       {S.trunc_int('daysonmarket')} AS daysonmarket, {S.trunc_int('dealer_zip')} AS dealer_zip,
       {S.trunc_int('owner_count')} AS owner_count, {S.trunc_int('maximum_seating')} AS maximum_seating,
       source_file
FROM car_listings WHERE {S.MODEL_STATS_WHERE}
"""

# Reference SQL: rows the model report's cleaning drops, with the first failed rule.
REJECTED_LISTINGS_SQL = f"""
SELECT listing_id, source_file, reason FROM (
  SELECT listing_id, source_file, CASE
    WHEN make_name IS NULL OR model_name IS NULL OR {S.nan_or_null('horsepower')}
         OR {S.nan_or_null('engine_displacement')} THEN 'missing'
    WHEN NOT COALESCE({S.dec('horsepower')} > 0 AND {S.dec('engine_displacement')} > 0, false) THEN 'feature'
    WHEN NOT COALESCE({S.money('price')} > 0 AND {S.money('price')} < 1000000, false) THEN 'price'
    WHEN NOT ({S.trunc_int('year')} BETWEEN 1900 AND 2025) THEN 'year'
    WHEN {S.measurement_make(S.strip('make_name'))} THEN 'make'
  END AS reason FROM car_listings)
WHERE reason IS NOT NULL
"""

# Reference SQL: the text lines of the model statistics report.
MODEL_STATS_LINES_SQL = f"""
SELECT make_name || ' ' || model_name || ' | count=' || CAST(model_count AS VARCHAR)
       || ' | min=' || {S.fmt_num('min_price')} || ' | max=' || {S.fmt_num('max_price')}
       || ' | avg=' || {S.fmt_num('avg_price')}
       || ' | years=[' || array_to_string(list_transform(years_available, lambda y: CAST(y AS VARCHAR)), ', ') || ']'
       AS line
FROM ({MODEL_STATS_SQL})
"""

