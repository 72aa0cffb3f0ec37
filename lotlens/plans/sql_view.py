"""The cleaned listings published as a SQL view named ``cars`` for ad hoc queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotlens.operators import profiles as P
from lotlens.operators.cleaning import CleaningProfile, clean
from lotlens.plans import sql_parts as S
from lotlens.sources.tables import listings

# An ad hoc question over the view: per make, listings, models, price range and model years.
MAKE_OVERVIEW_SQL = """
SELECT make_name, COUNT(*) AS listings, COUNT(DISTINCT model_name) AS models,
       MIN(price) AS min_price, MAX(price) AS max_price, MIN(year) AS first_year, MAX(year) AS last_year
FROM cars
GROUP BY make_name
"""


def register_cars_view(spark: SparkSession, folder: str, name: str = "cars",
                       profile: CleaningProfile = P.MODEL_STATS) -> DataFrame:
    """Clean the folder's listings and publish them as a temporary view; returns the view's frame."""
    typed = clean(listings(spark, folder), profile)
    typed.createOrReplaceTempView(name)
    return typed


def cars_sql_view(spark: SparkSession, folder: str, sql: str = MAKE_OVERVIEW_SQL) -> DataFrame:
    """Answer SQL over the ``cars`` view; Catalyst plans it together with the cleaning."""
    register_cars_view(spark, folder)
    return spark.sql(sql)


# Reference SQL: the make overview over the cleaned rows.
CARS_MAKE_OVERVIEW_SQL = f"""
SELECT make_name, count(*) AS listings, count(DISTINCT model_name) AS models,
       min(price) AS min_price, max(price) AS max_price, min(year) AS first_year, max(year) AS last_year
FROM (SELECT {S.strip('make_name')} AS make_name, {S.strip('model_name')} AS model_name,
             {S.money('price')} AS price, {S.trunc_int('year')} AS year
      FROM car_listings WHERE {S.not_header()} AND {S.MODEL_STATS_WHERE})
GROUP BY make_name
"""
