"""Asking prices of re-listed cars from delivery to delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.functions.parse import parse_money
from lotlens.plans import sql_parts as S
from lotlens.sources.tables import listing_files, listings


def price_changes(prices: DataFrame) -> DataFrame:
    """How the price of each listing moved, from its ``listing_id``, ``at`` and ``price``.

    Of several prices at one time the lowest counts.  Listings priced at one time only are
    left out.
    """
    lowest = prices.groupBy("listing_id", "at").agg(F.min("price").alias("price"))
    before = F.lag("price").over(Window.partitionBy("listing_id").orderBy("at"))
    moved = lowest.withColumn("before", before).groupBy("listing_id").agg(
        F.min("at").alias("first_at"), F.max("at").alias("last_at"),
        F.min_by("price", "at").alias("first_price"), F.max_by("price", "at").alias("last_price"),
        F.count_if(F.col("price") < F.col("before")).alias("price_cuts"), F.count_if(F.col("price") > F.col("before")).alias("price_rises"))
    return moved.filter("first_at < last_at")


def listing_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """First and latest price of every re-listed car, and how often it was cut or raised between deliveries."""
    delivered = listing_files(spark, folder).groupBy("file_name").agg(F.min("delivered_at").alias("at"))
    priced = listings(spark, folder).select("listing_id", "source_file", parse_money("price").alias("price")).filter("price > 0 and price < 1000000")
    return price_changes(priced.join(delivered, priced["source_file"] == delivered["file_name"]).select("listing_id", "at", "price"))


# Reference SQL: prices at each time, compared with the time before.
LISTING_PRICE_CHANGES_SQL = f"""
WITH f AS (SELECT file_name, min(delivered_at) AS t FROM listing_files GROUP BY 1),
p AS (SELECT listing_id, t, min({S.money('price')}) AS price FROM car_listings JOIN f ON source_file = file_name
      WHERE {S.money('price')} > 0 AND {S.money('price')} < 1000000 GROUP BY 1, 2),
m AS (SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY t) AS before FROM p)
SELECT listing_id, min(t) AS first_at, max(t) AS last_at, arg_min(price, t) AS first_price, arg_max(price, t) AS last_price,
       count(*) FILTER (price < before) AS price_cuts, count(*) FILTER (price > before) AS price_rises
FROM m GROUP BY 1 HAVING count(*) > 1
"""
