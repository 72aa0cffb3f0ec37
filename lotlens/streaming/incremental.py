"""Incremental loads driven by the delivery manifest, resumable after a stop.

Deliveries are taken in ``delivered_at`` order, a bounded number of files per
step.  Each step writes its data into a new step folder, then appends the
step's files, with the step id, to a progress log.  Only steps named in the
log are read, so a stop between the two leaves an unread folder behind and a
restart loads those files again into a new step; files in the log are never
taken again, and nothing is overwritten or deleted.  Only the small manifest
drives the loop; the data itself moves in distributed jobs, selected by
semi-joins with the step's files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.operators.headers import drop_repeated_headers
from lotlens.sources.raw_csv import field_by_name, good_records, header_has, malformed_records, parse_drops
from lotlens.sources.sinks import new_run, path_exists

log = logging.getLogger(__name__)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table, or no rows where nothing has been written yet; a table that exists but cannot be read is an error."""
    return spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _run_steps(spark: SparkSession, pending: DataFrame, key: str, order: list[str], out: str,
               load_step, files_per_step: int) -> None:
    """Load pending keys in order, ``files_per_step`` at a time, logging each step's keys."""
    key_type = pending.schema[key].dataType.simpleString()
    progress = f"{out}/progress"
    while True:
        done = _read_or_empty(spark, progress, f"{key} {key_type}, step string")
        todo = pending.join(done.select(key), key, "left_anti")
        chosen = todo.orderBy(*order).limit(files_per_step).select(key).checkpoint(eager=True)
        if chosen.isEmpty():
            return
        step = new_run(f"{out}/steps", prefix="step").rsplit("=", 1)[1]
        load_step(chosen, step)
        chosen.withColumn("step", F.lit(step)).write.mode("append").parquet(progress)


def _committed(spark: SparkSession, out: str, table: str, schema: str) -> DataFrame:
    """Rows of ``table`` written by steps named in the progress log."""
    steps = _read_or_empty(spark, f"{out}/progress", "step string").select("step").distinct()
    rows = _read_or_empty(spark, f"{out}/{table}", schema + ", step string")
    return rows.join(steps, "step", "left_semi").drop("step")


def load_delivered_files(spark: SparkSession, files: DataFrame, listings: DataFrame, out: str,
                         files_per_step: int = 64) -> DataFrame:
    """Load each delivered file name's listing rows once, in order of first delivery.

    Returns one row per file name: first delivery, distinct deliveries, loaded rows.
    """
    names = files.groupBy("file_name").agg(
        F.min("delivered_at").alias("first_delivered_at"), F.count_distinct("file_id").alias("deliveries")
    )
    rows = drop_repeated_headers(listings)

    def load_step(chosen: DataFrame, step: str) -> None:
        step_rows = rows.join(chosen, rows["source_file"] == chosen["file_name"], "left_semi")
        step_rows.write.parquet(f"{out}/loaded/step={step}")

    _run_steps(spark, names, "file_name", ["first_delivered_at", "file_name"], out, load_step, files_per_step)
    loaded = _committed(spark, out, "loaded", "listing_id string, source_file string")
    counts = loaded.groupBy("source_file").agg(F.count(F.lit(1)).alias("loaded_rows"))
    return names.join(counts, names["file_name"] == counts["source_file"], "left").select(
        "file_name", "first_delivered_at", "deliveries",
        F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint").alias("loaded_rows"),
    )


DROP_FIELDS = ("make_name", "model_name", "price", "year")


def ingest_drops(spark: SparkSession, files: DataFrame, lines: DataFrame, out: str,
                 files_per_step: int = 64) -> DataFrame:
    """Parse each raw drop once, in delivery order, quarantining malformed records.

    Returns the good records of the manifest's drops: file_id, record_no and
    the make, model, price and year fields by header name.
    """
    ids = files.groupBy("file_id").agg(F.min("delivered_at").alias("delivered_at"))

    def load_step(chosen: DataFrame, step: str) -> None:
        records = parse_drops(lines.join(chosen, "file_id", "left_semi")).persist()
        try:
            good = good_records(records).filter(header_has(DROP_FIELDS)).select(
                "file_id", "record_no", *[field_by_name(f).alias(f) for f in DROP_FIELDS]
            )
            good.write.parquet(f"{out}/records/step={step}")
            malformed_records(records).write.parquet(f"{out}/quarantine/step={step}")
        finally:
            records.unpersist()

    _run_steps(spark, ids, "file_id", ["delivered_at", "file_id"], out, load_step, files_per_step)
    table = _committed(spark, out, "records", "file_id bigint, record_no int, make_name string, "
                                              "model_name string, price string, year string")
    return table.join(ids.select("file_id"), "file_id", "left_semi").select(
        "file_id", "record_no", *DROP_FIELDS
    )


def upsert_latest(current: DataFrame | None, incoming: DataFrame, key: str = "listing_id",
                  version: tuple[str, ...] = ("delivered_at", "source_file")) -> DataFrame:
    """Merge incoming rows into a table holding only each key's most recent version.

    The most recent version has the largest ``version`` tuple (rows with no
    delivery time rank lowest); remaining ties go to the larger row, so the
    result does not depend on arrival order.  An aggregate with a map-side
    combine, so a key with many copies costs one partial row per task.
    """
    rows = incoming if current is None else current.unionByName(incoming)
    cols = rows.columns
    order = F.struct(*[F.col(c) for c in version], F.struct(*[F.col(c) for c in cols]))
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def delivery_times(files: DataFrame) -> DataFrame:
    """Each file name's first delivery time."""
    return files.groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at"))


def with_delivery_time(listings: DataFrame, files: DataFrame) -> DataFrame:
    rows = drop_repeated_headers(listings)
    times = delivery_times(files)
    return rows.join(times, rows["source_file"] == times["file_name"], "left").drop("file_name")


def latest_versions(listings: DataFrame, files: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert listing rows, stamped with their file's delivery time, into a latest-version table."""
    return upsert_latest(current, with_delivery_time(listings, files))
