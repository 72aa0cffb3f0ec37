"""Reports kept current over listing records arriving as a stream.

Listing records land as Parquet files; a file stream source reads them in any
order and batching.  Each report keeps mergeable partial aggregates as
streaming state (counts, minima, maxima, exact sums, word
counts), checkpointed so that a stopped query resumes without losing or
double-counting rows.  After each micro-batch ``foreachBatch`` turns the state
snapshot (bounded by the number of groups, not rows) into the full current
report and publishes it in a new snapshot folder named after the batch, which
supersedes the previous one (:func:`current`); a replayed batch writes a new
folder with the same content, so nothing is ever overwritten.  When all rows
have arrived the published report equals the batch report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from lotlens.functions.numeric import mean_state, merged_state, state_mean
from lotlens.operators import profiles as P
from lotlens.operators.cleaning import clean
from lotlens.operators.headers import drop_repeated_headers
from lotlens.operators.similarity import feature_sums, features_from_sums, spanning_links
from lotlens.plans.price_band import assemble_report, banded, per_word_counts
from lotlens.plans.similar_models import TOLERANCE, component_groups
from lotlens.sources.sinks import latest_run, new_run, stage
from lotlens.sources.tables import LISTING_COLUMNS

LISTING_SCHEMA = StructType([StructField(c, StringType()) for c in LISTING_COLUMNS])


def listing_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw listing records from Parquet files under ``source`` (a folder or glob), all text."""
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def snapshot_folder(out: str, batch_id: int) -> str:
    """A new folder for the report published after a batch; names sort by batch."""
    stamp = new_run(out).rsplit("=", 1)[1]
    return f"{out.rstrip('/')}/batch={batch_id:012d}-{stamp}"


def current(spark: SparkSession, out: str) -> DataFrame:
    """The newest report under ``out`` that was written to its end."""
    folder = latest_run(spark, out, prefix="batch", table="report")
    if folder is None:
        raise FileNotFoundError(f"no report has been published under {out}")
    return spark.read.parquet(f"{folder}/report")


def _publisher(out: str, finish: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Publish the full report from each state snapshot in a new folder under ``out``."""
    def publish(snapshot: DataFrame, batch_id: int) -> None:
        finish(snapshot).write.parquet(f"{snapshot_folder(out, batch_id)}/report")
    return publish


def _start(state: DataFrame, publish: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool, name: str | None = None) -> StreamingQuery:
    writer = state.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def model_stats_state(stream: DataFrame) -> DataFrame:
    """Partial model statistics per (make, model, year): the streaming state."""
    typed = clean(stream, P.MODEL_STATS)
    return typed.groupBy("make_name", "model_name", "year").agg(
        F.count(F.lit(1)).alias("n"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        mean_state("price").alias("price_state"),
    )


def model_stats_from_state(state: DataFrame) -> DataFrame:
    """The model statistics report from a state snapshot."""
    return state.groupBy("make_name", "model_name").agg(
        F.sum("n").alias("model_count"), F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"),
        state_mean(merged_state("price_state")).alias("avg_price"),
        F.array_sort(F.collect_list("year")).alias("years_available"),
    )


def start_model_stats(spark: SparkSession, source: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the model statistics report current under ``out`` (see :func:`current`)."""
    state = model_stats_state(listing_stream(spark, source, max_files_per_trigger))
    return _start(state, _publisher(out, model_stats_from_state), checkpoint, available_now)


def start_price_band(spark: SparkSession, source: str, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the SQL price band report (with top words) current under ``out``."""
    state = per_word_counts(banded(listing_stream(spark, source, max_files_per_trigger), P.PRICE_BAND))
    return _start(state, _publisher(out, assemble_report), checkpoint, available_now)


LISTED_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _listed(stream: DataFrame) -> DataFrame:
    rows = drop_repeated_headers(stream)
    day = F.when(F.col("listed_date").rlike(LISTED_DAY), F.try_to_date("listed_date", "yyyy-MM-dd"))
    return rows.select(day.alias("listed_day"), "make_name", "listing_id").filter(F.col("listed_day").isNotNull())


def start_daily_new_listings(spark: SparkSession, source: str, out: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Rows and distinct listings per listing day and make, as two restartable queries.

    No watermark: rows listed long before their file arrived still update their
    own day.  Distinct ids are kept by a streaming de-duplication on
    (day, make, id); the published tables are joined by :func:`daily_new_listings_result`.
    """
    rows = _listed(listing_stream(spark, source, max_files_per_trigger))
    per_day = rows.groupBy("listed_day", "make_name").agg(F.count(F.lit(1)).alias("rows"))
    distinct = rows.dropDuplicates(["listed_day", "make_name", "listing_id"]) \
        .groupBy("listed_day", "make_name").agg(F.count(F.lit(1)).alias("listings"))
    q1 = _start(per_day, _publisher(f"{out}/rows", lambda d: d), f"{checkpoint}/rows", available_now)
    q2 = _start(distinct, _publisher(f"{out}/listings", lambda d: d), f"{checkpoint}/listings", available_now)
    return q1, q2


def daily_new_listings_result(spark: SparkSession, out: str) -> DataFrame:
    rows = current(spark, f"{out}/rows")
    listings = current(spark, f"{out}/listings")
    cond = (rows["listed_day"] == listings["listed_day"]) & rows["make_name"].eqNullSafe(listings["make_name"])
    return rows.join(listings, cond, "inner").select(rows["listed_day"], rows["make_name"], "listings", "rows")


def start_similar_models(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the components report current, refreshing the staged features and edges per batch."""
    typed = clean(listing_stream(spark, source, max_files_per_trigger), P.SIMILAR_COMPONENTS)
    state = feature_sums(typed)

    def publish(snapshot: DataFrame, batch_id: int) -> None:
        folder = snapshot_folder(out, batch_id)
        features = stage(features_from_sums(snapshot), f"{folder}/features")
        edges = stage(spanning_links(features, TOLERANCE), f"{folder}/edges")
        component_groups(features, edges).write.parquet(f"{folder}/report")

    return _start(state, publish, checkpoint, available_now)
