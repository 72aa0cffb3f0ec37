"""Data-quality views of the raw listing feed: what each cleaning rule keeps, per file.

These jobs explain the reports' row counts: how many rows each missing-value
rule, feature test, price range, year range and shifted-row test keeps in each
delivered file; how every distinct raw text of a field parses; and which ids,
models and headers repeat.  Each is a single scan with a grouped aggregation,
or an unpivot followed by a distinct, so all of them partition by their keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.parse import (
    coerce_int,
    is_blank,
    is_null_word,
    parse_digits,
    parse_money,
    read_decimal,
    strip_outer_space,
)
from lotlens.functions.text import city_ok
from lotlens.operators.cleaning import CORE_FOUR, MEASUREMENT_MAKE, field_missing, keep_condition, price_value
from lotlens.operators.headers import drop_repeated_headers
from lotlens.operators.profiles import PROFILES
from lotlens.plans import sql_parts as S
from lotlens.sources.tables import listings


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def required_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows keeping make, model, horsepower and displacement under each missing-value rule."""
    raw = listings(spark, folder)
    kept = {
        mode: reduce(lambda a, b: a & b, [~field_missing(c, mode) for c in CORE_FOUR])
        for mode in ("null", "blank", "literal")
    }
    agg = raw.agg(*[_count_if(cond).alias(mode) for mode, cond in kept.items()])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(mode).alias("mode"), F.col(mode).alias("kept_rows")) for mode in kept
    ])).alias("r")).select("r.mode", "r.kept_rows")


def _per_file(raw: DataFrame, **counts: Column) -> DataFrame:
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), *[_count_if(c).alias(name) for name, c in counts.items()]
    )


def positive_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: rows, and rows whose horsepower and displacement read as decimals above 0."""
    ok = (read_decimal("horsepower") > 0) & (read_decimal("engine_displacement") > 0)
    return _per_file(listings(spark, folder), kept=ok)


def price_range_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: rows with a money price in (0, 1,000,000), and rows above 0 with no cap."""
    price = parse_money("price")
    return _per_file(listings(spark, folder), kept_capped=(price > 0) & (price < 1_000_000), kept_uncapped=price > 0)


def year_range_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: rows whose truncated model year lies in 1900-2025."""
    return _per_file(listings(spark, folder), kept=coerce_int("year", "truncate").between(1900, 2025))


def measurement_make_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: rows whose make, as written, is a length such as ``35.1 in``."""
    return _per_file(listings(spark, folder), dropped=F.col("make_name").rlike(MEASUREMENT_MAKE))


def _distinct_texts(raw: DataFrame, column: str) -> DataFrame:
    return raw.select(F.col(column).alias("price_text")).filter(F.col("price_text").isNotNull()).distinct()


def price_money_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw price text read as money."""
    texts = _distinct_texts(listings(spark, folder), "price")
    return texts.select("price_text", parse_money("price_text").alias("price"))


def price_digits_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw price text read by keeping its digits and dots."""
    texts = _distinct_texts(listings(spark, folder), "price")
    return texts.select("price_text", parse_digits("price_text").alias("price"))


def _unpivot_texts(raw: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Distinct (column_name, text) pairs over some columns, null text included."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in columns
    ]))
    return raw.select(pairs.alias("p")).select("p.column_name", "p.text").distinct()


INTEGER_FIELDS = ("year", "daysonmarket", "owner_count", "maximum_seating")


def integer_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct text of the integer fields under the three coercion rules."""
    pairs = _unpivot_texts(listings(spark, folder), INTEGER_FIELDS)
    return pairs.select(
        "column_name", "text",
        coerce_int("text", "truncate").alias("truncate"),
        coerce_int("text", "unsigned").alias("unsigned"),
        coerce_int("text", "integral").alias("integral"),
    )


def key_text_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct make, model and description text with its normalised form."""
    pairs = _unpivot_texts(listings(spark, folder), ("make_name", "model_name", "description"))
    normalized = F.when(F.col("column_name") == "description", F.coalesce(F.col("text"), F.lit(""))) \
        .otherwise(strip_outer_space("text"))
    return pairs.select("column_name", "text", normalized.alias("normalized"))


def city_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct non-null city text tested against the strict and permissive patterns."""
    cities = listings(spark, folder).select("city").filter(F.col("city").isNotNull()).distinct()
    return cities.select("city", city_ok("city", "strict").alias("strict"),
                         city_ok("city", "permissive").alias("permissive"))


def raw_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column: rows, nulls, blanks, NULL words, distinct values and longest text.

    The table is unpivoted to (column_name, value) and counted per distinct value
    first, so the per-column pass runs over distinct values with partial counts.
    """
    raw = listings(spark, folder)
    pairs = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in raw.columns
    ])).alias("p")).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(v.isNotNull() & is_blank(v), F.col("n"))), F.lit(0)).alias("blanks"),
        F.coalesce(F.sum(F.when(is_null_word(v), F.col("n"))), F.lit(0)).alias("null_words"),
        F.count(v).alias("distinct_values"),
        F.coalesce(F.max(F.length(v)), F.lit(0)).alias("max_length"),
    )


def shared_model_names(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed model names used by two or more trimmed makes, with the makes and their rows."""
    raw = drop_repeated_headers(listings(spark, folder))
    keys = raw.select(strip_outer_space("make_name").alias("make"), strip_outer_space("model_name").alias("model_name"))
    keys = keys.filter((F.col("make") != "") & (F.col("model_name") != ""))
    per_model = keys.groupBy("model_name").agg(
        F.array_sort(F.collect_set("make")).alias("makes"), F.count(F.lit(1)).alias("rows")
    )
    return per_model.filter(F.size("makes") >= 2)


def repeated_listing_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids in more than one row: copies, distinct versions, files and price texts.

    Whole rows are first collapsed to distinct versions with their counts, so the
    per-id pass sees each version once.
    """
    raw = drop_repeated_headers(listings(spark, folder))
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("listing_id").agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("price").alias("prices"),
    )
    return per_id.filter(F.col("copies") > 1)


def drop_repeated_headers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The listing rows without repeated header rows, unchanged."""
    return drop_repeated_headers(listings(spark, folder))


def cleaning_profile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For each of the fourteen cleaning profiles, how many listings it keeps, in one scan."""
    raw = listings(spark, folder)
    agg = raw.agg(F.count(F.lit(1)).alias("rows"),
                  *[_count_if(keep_condition(p)).alias(f"k{i}") for i, p in enumerate(PROFILES.values())])
    entries = [
        F.struct(F.lit(name).alias("profile"), F.col("rows").alias("rows"), F.col(f"k{i}").alias("kept_rows"))
        for i, name in enumerate(PROFILES)
    ]
    return agg.select(F.explode(F.array(*entries)).alias("r")).select(
        "r.profile", "r.rows", "r.kept_rows", (F.col("r.rows") - F.col("r.kept_rows")).alias("dropped_rows")
    )


def make_distinct_listings_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per make as written: exact rows and a HyperLogLog++ estimate of distinct listing ids."""
    raw = drop_repeated_headers(listings(spark, folder))
    return raw.groupBy("make_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("listing_id", rsd).cast("double").alias("distinct_listings_estimate"),
    )


def price_band(price: Column, low: float = 20_000, high: float = 50_000) -> Column:
    """``high`` above 50,000; ``medium`` from 20,000 to 50,000 inclusive; else ``low``."""
    return F.when(price > high, "high").when(price >= low, "medium").otherwise("low")


def price_band_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Per price band: listings, minimum and maximum money price in (0, 1,000,000)."""
    raw = drop_repeated_headers(listings(spark, folder))
    priced = raw.select(price_value("price", "money").alias("price")).filter(
        (F.col("price") > 0) & (F.col("price") < 1_000_000)
    )
    return priced.groupBy(price_band(F.col("price")).alias("price_band")).agg(
        F.count(F.lit(1)).alias("listings"), F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )


_NOT_HEADER = S.not_header()

# Reference SQL: rows kept under each missing-value rule.
REQUIRED_FIELD_COUNTS_SQL = f"""
SELECT mode, kept_rows FROM (
  SELECT count(*) FILTER (WHERE make_name IS NOT NULL AND model_name IS NOT NULL
                          AND NOT {S.nan_or_null('horsepower')} AND NOT {S.nan_or_null('engine_displacement')}) AS "null",
         count(*) FILTER (WHERE make_name IS NOT NULL AND model_name IS NOT NULL
                          AND NOT {S.nan_or_null('horsepower')} AND NOT {S.nan_or_null('engine_displacement')}
                          AND NOT {S.blank('make_name')} AND NOT {S.blank('model_name')}
                          AND NOT {S.blank('horsepower')} AND NOT {S.blank('engine_displacement')}) AS "blank",
         count(*) FILTER (WHERE make_name IS NOT NULL AND model_name IS NOT NULL
                          AND NOT {S.nan_or_null('horsepower')} AND NOT {S.nan_or_null('engine_displacement')}
                          AND NOT {S.blank('make_name')} AND NOT {S.blank('model_name')}
                          AND NOT {S.blank('horsepower')} AND NOT {S.blank('engine_displacement')}
                          AND NOT {S.null_word('make_name')} AND NOT {S.null_word('model_name')}
                          AND NOT {S.null_word('horsepower')} AND NOT {S.null_word('engine_displacement')}) AS "literal"
  FROM car_listings)
UNPIVOT (kept_rows FOR mode IN ("null", "blank", "literal"))
"""

# Reference SQL: per file, rows with horsepower and displacement above 0.
POSITIVE_FEATURE_ROWS_SQL = f"""
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE {S.dec('horsepower')} > 0 AND {S.dec('engine_displacement')} > 0) AS kept
FROM car_listings GROUP BY source_file
"""

# Reference SQL: per file, rows with a money price in range, capped and uncapped.
PRICE_RANGE_ROWS_SQL = f"""
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE {S.money('price')} > 0 AND {S.money('price')} < 1000000) AS kept_capped,
       count(*) FILTER (WHERE {S.money('price')} > 0) AS kept_uncapped
FROM car_listings GROUP BY source_file
"""

# Reference SQL: per file, rows with a truncated year in 1900-2025.
YEAR_RANGE_ROWS_SQL = f"""
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE {S.trunc_int('year')} BETWEEN 1900 AND 2025) AS kept
FROM car_listings GROUP BY source_file
"""

# Reference SQL: per file, rows whose make is a length.
MEASUREMENT_MAKE_ROWS_SQL = f"""
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE {S.measurement_make('make_name')}) AS dropped
FROM car_listings GROUP BY source_file
"""

# Reference SQL: distinct price texts read as money.
PRICE_MONEY_PARSE_SQL = f"""
SELECT price_text, {S.money('price_text')} AS price
FROM (SELECT DISTINCT price AS price_text FROM car_listings WHERE price IS NOT NULL)
"""

# Reference SQL: distinct price texts read by digits and dots.
PRICE_DIGITS_PARSE_SQL = f"""
SELECT price_text, {S.digits('price_text')} AS price
FROM (SELECT DISTINCT price AS price_text FROM car_listings WHERE price IS NOT NULL)
"""

# Reference SQL: distinct integer-field texts under the three coercion rules.
INTEGER_COERCION_SQL = f"""
SELECT column_name, text, {S.trunc_int('text')} AS "truncate", {S.unsigned_int('text')} AS "unsigned",
       {S.integral_int('text')} AS "integral"
FROM (SELECT DISTINCT column_name, text FROM (
        {" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS text FROM car_listings" for c in INTEGER_FIELDS)}))
"""

# Reference SQL: distinct key and description texts with their normalised forms.
KEY_TEXT_NORMALIZATION_SQL = f"""
SELECT column_name, text,
       CASE WHEN column_name = 'description' THEN COALESCE(text, '') ELSE {S.strip('text')} END AS normalized
FROM (SELECT DISTINCT column_name, text FROM (
        SELECT 'make_name' AS column_name, make_name AS text FROM car_listings UNION ALL
        SELECT 'model_name', model_name FROM car_listings UNION ALL
        SELECT 'description', description FROM car_listings))
"""

# Reference SQL: distinct cities against the two patterns.
CITY_VALIDATION_SQL = f"""
SELECT city, COALESCE(regexp_full_match(city, '{S.CITY_STRICT_RE}'), false) AS strict,
       COALESCE(regexp_full_match(city, '{S.CITY_PERMISSIVE_RE}'), false) AS permissive
FROM (SELECT DISTINCT city FROM car_listings WHERE city IS NOT NULL)
"""

# Reference SQL: model names shared by several makes.
SHARED_MODEL_NAMES_SQL = f"""
SELECT md AS model_name, list_sort(list_distinct(list(mk))) AS makes, count(*) AS rows
FROM (SELECT {S.strip('make_name')} AS mk, {S.strip('model_name')} AS md FROM car_listings WHERE {_NOT_HEADER})
WHERE mk <> '' AND md <> ''
GROUP BY md HAVING count(DISTINCT mk) >= 2
"""

# Reference SQL: repeated listing ids.
REPEATED_LISTING_IDS_SQL = f"""
SELECT listing_id, count(*) AS copies,
       count(DISTINCT (listing_id, vin, make_name, model_name, trim_name, year, price, mileage, city, dealer_zip,
                       latitude, longitude, daysonmarket, listed_date, description, horsepower,
                       engine_displacement, engine_type, fuel_type, body_type, owner_count, maximum_seating,
                       is_new, sp_id, sp_name, seller_rating, major_options, source_file)) AS versions,
       count(DISTINCT source_file) AS files, count(DISTINCT price) AS prices
FROM car_listings WHERE {_NOT_HEADER}
GROUP BY listing_id HAVING count(*) > 1
"""

# Reference SQL: listing rows without repeated headers.
DROP_REPEATED_HEADERS_SQL = f"SELECT * FROM car_listings WHERE {_NOT_HEADER}"

# Reference SQL: per band, listings and price range.
PRICE_BAND_ASSIGNMENT_SQL = f"""
SELECT {S.band('p')} AS price_band, count(*) AS listings, min(p) AS min_price, max(p) AS max_price
FROM (SELECT {S.money('price')} AS p FROM car_listings WHERE {_NOT_HEADER})
WHERE p > 0 AND p < 1000000 GROUP BY 1
"""
