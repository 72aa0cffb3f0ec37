"""Price percentiles from stored sketches.

Each delivered file leaves one small quantile sketch of its cleaned prices for every make and
model.  Percentiles over any choice of files come from merging their sketches, so the
listings are read once, when they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.operators import profiles as P
from lotlens.operators.cleaning import clean
from lotlens.plans.model_stats import KEYS, sample_labels
from lotlens.session import fresh_work_path, job_path
from lotlens.sources.sinks import finished_runs, new_run, stage, write_table
from lotlens.sources.tables import listing_files, listings

ACCURACY = 1_000  # sketch size: ranks are off by less than 0.5% of the prices, 99 times in 100

_SKETCHES = "source_file string, make_name string, model_name string, n long, prices binary"


def stored_sketches(spark: SparkSession, table: str) -> DataFrame:
    """The sketches of all files seen so far.  A file without clean rows has one row without a sketch."""
    runs = finished_runs(spark, table, table="sketches")
    return spark.read.parquet(*[f"{run}/sketches" for run in runs]) if runs else spark.createDataFrame([], _SKETCHES)


def add_price_sketches(raw: DataFrame, table: str) -> DataFrame:
    """Sketch the prices of files that the table does not know yet, and return all sketches.

    A run's sketches count once all are written, so one that was stopped can be repeated.
    """
    spark = raw.sparkSession
    new = raw.filter(F.col("source_file").isNotNull()).join(stored_sketches(spark, table).select("source_file").distinct(), "source_file", "left_anti")
    files = stage(new.select("source_file").distinct(), fresh_work_path(spark, "new_files"))
    if not files.isEmpty():
        sketches = clean(new, P.MODEL_STATS).groupBy("source_file", *KEYS) \
            .agg(F.count("*").alias("n"), F.kll_sketch_agg_double("price", ACCURACY).alias("prices"))
        write_table(files.join(sketches, "source_file", "left"), f"{new_run(table)}/sketches")
    return stored_sketches(spark, table)


def merged_percentiles(sketches: DataFrame, keys: tuple[str, ...] = KEYS, percents: tuple[int, ...] = (10, 50, 90)) -> DataFrame:
    """Price percentiles of each group of sketches: the keys, ``n`` and one column for each percentile."""
    merged = sketches.filter("n > 0").groupBy(*keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("prices").alias("prices"))
    return merged.select(*keys, "n", *[F.kll_sketch_get_quantile_double("prices", F.lit(p / 100)).alias(f"p{p}") for p in percents])


def price_quantiles_per_sample(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """About the 10th, 50th and 90th price percentile of each make and model for every delivered sample size."""
    sketches = add_price_sketches(listings(spark, folder), table or job_path(spark, "price_sketches", folder))
    labels = sample_labels(listing_files(spark, folder)).filter(F.col("sample_label").isNotNull())
    return merged_percentiles(sketches.join(labels, sketches["source_file"] == labels["file_name"]), ("sample_label", *KEYS))
