"""Estimating asking prices: gradient-boosted trees over encoded make/model and specs.

Training rows are the cleaned listings whose id does not end in 0; those ending
in 0 are held out.  Make and model enter as target encodings learned on the
training rows only (median log price per model and per make, with counts,
from mergeable quantile sketches), so no per-category one-hot vectors grow
with the vocabulary.  The trees learn the residual of the log price over the
model's median from model year, mileage, horsepower, displacement, newness,
body and fuel type.  Everything runs as Spark ML stages and joins; the fitted
pipeline and encodings are saved under the work folder, and the held-out
error of the model and of the per-model median baseline are reported.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.parse import coerce_int, parse_money, read_decimal, strip_outer_space
from lotlens.session import job_path
from lotlens.sources.sinks import new_run, stage, write_table
from lotlens.sources.tables import listings

log = logging.getLogger(__name__)

NUMERIC = ("model_med", "model_n", "make_med", "year", "mileage", "hp", "ed", "is_new")
CATEGORIES = ("body_type", "fuel_type")


def priced_rows(raw: DataFrame) -> DataFrame:
    """Clean rows with a price: make and model present (trimmed), money price in (0, 1,000,000), year 1900-2025."""
    # A repeated header row fails the price test below, so no separate header pass is needed.
    rows = raw.filter(F.col("make_name").isNotNull() & F.col("model_name").isNotNull())
    price = parse_money("price")
    year = coerce_int("year", "truncate")
    typed = rows.select(
        "listing_id",
        strip_outer_space("make_name").alias("make_name"), strip_outer_space("model_name").alias("model_name"),
        price.alias("price"), year.alias("year"),
        F.coalesce(read_decimal("mileage", trim=True), F.lit(-1.0)).alias("mileage"),
        F.coalesce(read_decimal("horsepower"), F.lit(-1.0)).alias("hp"),
        F.coalesce(read_decimal("engine_displacement"), F.lit(-1.0)).alias("ed"),
        F.coalesce((F.col("is_new") == "True").cast("double"), F.lit(-1.0)).alias("is_new"),
        F.coalesce("body_type", F.lit("unknown")).alias("body_type"),
        F.coalesce("fuel_type", F.lit("unknown")).alias("fuel_type"),
    )
    return typed.filter((F.col("price") > 0) & (F.col("price") < 1_000_000) & F.col("year").between(1900, 2025))


def is_held_out(listing_id: str = "listing_id"):
    return F.col(listing_id).rlike("0\\z")


ACCURACY = 10000


def target_encodings(train: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Median log price per (make, model) with counts, per make, and overall, from the training rows.

    Medians come from mergeable quantile sketches, so a model holding a third
    of the rows is summarised without buffering its values in one task.
    """
    lp = F.log("price")
    by_model = train.groupBy("make_name", "model_name").agg(
        F.percentile_approx(lp, 0.5, ACCURACY).alias("model_med"), F.count(F.lit(1)).cast("double").alias("model_n")
    )
    by_make = train.groupBy("make_name").agg(F.percentile_approx(lp, 0.5, ACCURACY).alias("make_med"))
    overall = train.agg(F.percentile_approx(lp, 0.5, ACCURACY)).first()[0]
    return by_model, by_make, overall


def encode(rows: DataFrame, by_model: DataFrame, by_make: DataFrame, overall: float) -> DataFrame:
    """Attach encodings; unseen models fall back to their make, unseen makes to the overall median."""
    j = rows.join(by_model, ["make_name", "model_name"], "left").join(by_make, ["make_name"], "left") \
        .withColumn("global_med", F.lit(overall))
    return j.withColumn("make_med", F.coalesce("make_med", "global_med")) \
        .withColumn("model_med", F.coalesce("model_med", "make_med")) \
        .withColumn("model_n", F.coalesce("model_n", F.lit(0.0))) \
        .withColumn("year", F.col("year").cast("double"))


def pipeline(categories: int, seed: int = 7) -> Pipeline:
    """The regression over all features; ``categories`` is the most values that a category has."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORIES]
    assembler = VectorAssembler(inputCols=list(NUMERIC) + [f"{c}_ix" for c in CATEGORIES], outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="residual", maxIter=80, maxDepth=6, stepSize=0.1,
                       subsamplingRate=0.8, maxBins=max(64, categories + 1), seed=seed)
    return Pipeline(stages=[*indexers, assembler, gbt])


def _median_relative_error(predicted: str) -> "F.Column":
    return F.percentile_approx(F.abs(F.col(predicted) - F.col("price")) / F.col("price"), 0.5, ACCURACY)


def price_estimate_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Train on non-held-out rows, predict held-out listings: one price per held-out listing id."""
    out = new_run(out or job_path(spark, "price_estimate_model", folder))
    rows = priced_rows(listings(spark, folder))
    train = stage(rows.filter(~is_held_out()), f"{out}/train")
    test = rows.filter(is_held_out())
    by_model, by_make, overall = target_encodings(train)
    by_model = stage(by_model, f"{out}/encodings/model")
    by_make = stage(by_make, f"{out}/encodings/make")
    train_x = encode(train, by_model, by_make, overall).withColumn("residual", F.log("price") - F.col("model_med"))
    categories = max(train.agg(*[F.count_distinct(c) for c in CATEGORIES]).first())
    model = pipeline(categories).fit(train_x)
    model.write().save(f"{out}/model")
    scored = PipelineModel.load(f"{out}/model").transform(encode(test, by_model, by_make, overall)) \
        .withColumn("predicted", F.exp(F.col("model_med") + F.col("prediction")))
    scored = stage(scored.select("listing_id", "make_name", "model_name", "price", "predicted"), f"{out}/scored")
    predictions = scored.groupBy("listing_id").agg(F.avg("predicted").alias("predicted_price"))
    _report_error(spark, scored, train, out)
    return stage(predictions, f"{out}/predictions")


def _report_error(spark: SparkSession, scored: DataFrame, train: DataFrame, out: str) -> None:
    """Held-out median relative error of the model and of the per-model median baseline."""
    medians = train.groupBy("make_name", "model_name").agg(
        F.percentile_approx("price", 0.5, ACCURACY).alias("baseline"))
    overall = train.agg(F.percentile_approx("price", 0.5, ACCURACY)).first()[0]
    base = scored.join(medians, ["make_name", "model_name"], "left") \
        .withColumn("baseline", F.coalesce("baseline", F.lit(overall)))
    metrics = base.agg(_median_relative_error("predicted").alias("model_error"),
                       _median_relative_error("baseline").alias("baseline_error"))
    write_table(metrics, f"{out}/metrics")
    row = spark.read.parquet(f"{out}/metrics").first()
    log.info("held-out median relative error: model %.4f, per-model median %.4f",
             row["model_error"], row["baseline_error"])
