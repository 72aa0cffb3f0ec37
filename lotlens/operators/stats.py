"""Grouped price statistics, roll-ups and percentiles.

All aggregates here are algebraic or have partial forms (count, min, max, exact
decimal sums, ``collect_set`` of a bounded domain, sketches), so Spark combines
them map-side before the shuffle and a hot group costs one small partial row
per task, not a third of the data in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotlens.functions.numeric import half_up_mean

STATS_COLUMNS = ("model_count", "min_price", "max_price", "avg_price", "years_available")


def price_stats_aggregates(value: str = "price", year: str = "year") -> list[Column]:
    """Count, min, max, half-up mean of ``value`` and ascending distinct ``year`` values."""
    return [
        F.count(F.lit(1)).alias("model_count"),
        F.min(value).alias("min_price"),
        F.max(value).alias("max_price"),
        half_up_mean(value).alias("avg_price"),
        F.array_sort(F.collect_set(year)).alias("years_available"),
    ]


def group_price_stats(df: DataFrame, keys: list[str] | tuple[str, ...] = ("make_name", "model_name"),
                      value: str = "price", year: str = "year") -> DataFrame:
    """One row per key: listing count, min / max / rounded mean price, years on offer."""
    return df.groupBy(*keys).agg(*price_stats_aggregates(value, year))


def price_stats_rollup(df: DataFrame, make: str = "make_name", model: str = "model_name",
                       value: str = "price", year: str = "year") -> DataFrame:
    """Statistics per model, subtotals per make and a grand total, in one aggregation.

    Subtotals are computed from the rows, not from the model rows, so the mean is
    over listings rather than a mean of means.
    """
    return (
        df.rollup(make, model)
        .agg(F.grouping_id().alias("_gid"), *price_stats_aggregates(value, year))
        .select(
            F.when(F.col("_gid") == 0, "model").when(F.col("_gid") == 1, "make").otherwise("all").alias("level"),
            make, model, *STATS_COLUMNS,
        )
    )


def exact_percentiles(df: DataFrame, keys: list[str] | tuple[str, ...], value: str,
                      percents: tuple[int, ...] = (10, 50, 90), buckets_per_unit: int = 64) -> DataFrame:
    """Lower nearest-rank percentiles per group, exactly.

    The ``p``-th percentile is the smallest value ``v`` with at least ``p/100 * n`` of
    the group's values at most ``v``; its rank ``ceil(p * n / 100)`` is computed in
    integer arithmetic.  No task orders a whole group: values are counted per
    (group, value) and per (group, bucket) with map-side combines, where buckets
    are narrow log-scale value ranges; a short window over a group's buckets
    finds the bucket holding each rank, and only that bucket's distinct values
    are ordered to find the value.  Group keys are expected to be non-null.
    """
    keys = list(keys)
    v = F.col(value)
    bucket = F.floor(F.signum(v) * F.log1p(F.abs(v)) * F.lit(buckets_per_unit)).cast("long")
    counts = df.filter(v.isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")) \
        .withColumn("_b", bucket)
    per_bucket = counts.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    upto = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_bucket.select(*keys, "_b", "_bc", F.sum("_bc").over(upto).alias("_cum"),
                            F.sum("_bc").over(Window.partitionBy(*keys)).alias("n"))
    ranks = F.array(*[F.struct(F.lit(p).alias("p"),
                               F.greatest(F.call_function("div", F.col("n") * F.lit(p) + F.lit(99), F.lit(100)),
                                          F.lit(1)).alias("rank")) for p in percents])
    wanted = cum.select(*keys, "_b", "_bc", "_cum", "n", F.explode(ranks).alias("_r")) \
        .filter(F.col("_cum") >= F.col("_r.rank"))
    targets = wanted.groupBy(*keys, F.col("_r.p").alias("p"), F.col("_r.rank").alias("rank")).agg(
        F.first("n").alias("n"),
        F.min(F.struct("_b", (F.col("_cum") - F.col("_bc")).alias("_before"))).alias("_t"),
    ).select(*keys, "p", "rank", "n", F.col("_t._b").alias("_b"), F.col("_t._before").alias("_before"))
    inside = targets.join(counts, [*keys, "_b"], "inner")
    running = Window.partitionBy(*keys, "p").orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    located = inside.withColumn("_at", F.col("_before") + F.sum("_c").over(running)) \
        .filter(F.col("_at") >= F.col("rank"))
    return located.groupBy(*keys).agg(
        F.first("n").alias("n"), *[F.min(F.when(F.col("p") == p, v)).alias(f"p{p}") for p in percents]
    )


def approx_percentiles(df: DataFrame, keys: list[str] | tuple[str, ...], value: str,
                       percents: tuple[int, ...] = (10, 50, 90), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per group from mergeable quantile sketches.

    ``percentile_approx`` returns values of the group with a rank error of at most
    ``n / accuracy``; the default bounds it by 0.01 % of the group.
    """
    qs = F.array(*[F.lit(p / 100.0) for p in percents])
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, qs, accuracy).alias("_q")
    )
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(f"p{p}") for i, p in enumerate(percents)])
