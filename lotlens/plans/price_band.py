"""Price bands: listings, mean days on market and top description words per city, year and band.

Plan shape.  The cleaned rows are exploded once into their words plus one
marker element per row, and a single aggregation keyed by (city, year, band,
word) yields both the row statistics (marker rows) and the word counts.  These
counts are written once, and both branches read them, so rows are cleaned and
split into words a single time.  Top words are a ``row_number`` filter per group,
which Spark trims before and after the shuffle.  The final join is between two
group-level tables.

Flavours differ in cleaning profile, tokeniser, array order, how missing days
enter the mean, and whether groups without words are kept.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.numeric import format_number, mean_from_units, quoted_list
from lotlens.functions.text import token_pieces, token_word
from lotlens.operators import profiles as P
from lotlens.operators.cleaning import CleaningProfile, clean, reason_counts, rejected
from lotlens.operators.headers import drop_repeated_headers
from lotlens.operators.words import approx_top_words, top_words, word_counts
from lotlens.plans import sql_parts as S
from lotlens.plans.model_stats import SAMPLE_LABELS_SQL, sample_labels
from lotlens.plans.quality import price_band
from lotlens.session import fresh_work_path, job_path
from lotlens.sources.sinks import new_run, stage, write_lines, write_table
from lotlens.sources.tables import listing_files, listings

log = logging.getLogger(__name__)

KEYS = ("city", "year", "price_band")


def banded(raw: DataFrame, profile: CleaningProfile, carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean rows with their price band; a table without a city column gets a null city."""
    if "city" not in raw.columns:
        raw = raw.withColumn("city", F.lit(None).cast("string"))
        profile = profile.with_(city_mode=None)
    typed = clean(raw, profile)
    return typed.select("city", "year", price_band(F.col("price")).alias("price_band"),
                        "daysonmarket", "description", *carry)


def per_word_counts(rows: DataFrame, tokenizer: str = "nonword", keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Counts per group (city, year, price_band) and word, with one null-word row per group for row statistics.

    Each row contributes its words plus a marker element at position 0, so a
    single aggregation gives the row count and summed days (marker rows) and
    the word counts.  The result is also the state a streaming version keeps.
    """
    marker = F.array(F.lit(None).cast("string"))
    exploded = rows.select(
        *keys, "daysonmarket",
        F.posexplode(F.concat(marker, token_pieces(F.col("description"), tokenizer))).alias("_pos", "_piece"),
    )
    is_marker = F.col("_pos") == 0
    words = exploded.select(
        *keys, "daysonmarket", is_marker.alias("_marker"),
        F.when(is_marker, F.lit(None).cast("string")).otherwise(token_word(F.col("_piece"), tokenizer)).alias("word"),
    )
    counts = words.groupBy(*keys, "_marker", "word").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("_marker"), F.col("daysonmarket"))).alias("days_total"),
        F.count(F.when(F.col("_marker"), F.col("daysonmarket"))).alias("days_n"),
    )
    # Dropped pieces form one null-word, non-marker row per group; markers keep a null word.
    return counts.filter(F.col("_marker") | F.col("word").isNotNull()).drop("_marker")


def assemble_report(per_word: DataFrame, order: str = "alpha", keep_wordless: bool = False, k: int = 3,
                    keys: tuple[str, ...] = KEYS) -> DataFrame:
    """The report from :func:`per_word_counts`: statistics joined to the top ``k`` words."""
    stats = per_word.filter(F.col("word").isNull()).select(
        *keys, F.col("n").alias("num_auto"),
        mean_from_units(F.col("days_total").cast("decimal(38,0)") * F.lit(100), F.col("days_n"))
        .alias("avg_days_on_market"),
    )
    counts = per_word.filter(F.col("word").isNotNull()).select(*keys, "word", "n")
    top = top_words(counts, keys, k=k, order=order).select(*[F.col(c).alias(f"_t_{c}") for c in keys],
                                                            "top3_words")
    # Null-safe keys: a table without a city column reports a null city.
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in keys])
    joined = stats.join(top, cond, "left" if keep_wordless else "inner")
    words = F.coalesce("top3_words", F.array().cast("array<string>")) if keep_wordless else F.col("top3_words")
    return joined.select(*keys, "num_auto", "avg_days_on_market", words.alias("top3_words"))


def price_band_report(raw: DataFrame, profile: CleaningProfile = P.PRICE_BAND, tokenizer: str = "nonword",
                      order: str = "alpha", keep_wordless: bool = False, k: int = 3) -> DataFrame:
    """One row per (city, year, price_band): num_auto, avg_days_on_market, top words."""
    counts = stage(per_word_counts(banded(raw, profile), tokenizer), fresh_work_path(raw.sparkSession, "word_counts"))
    return assemble_report(counts, order, keep_wordless, k)


def price_band_lines(report: DataFrame) -> DataFrame:
    """Rows as ``{city} | {year} | {band} | num={n} | avg_days={avg} | top3=['w', …]``."""
    line = F.concat_ws(
        " | ", F.coalesce("city", F.lit("")), F.col("year").cast("string"), F.col("price_band"),
        F.concat(F.lit("num="), F.col("num_auto").cast("string")),
        F.concat(F.lit("avg_days="), format_number("avg_days_on_market")),
        F.concat(F.lit("top3="), quoted_list("top3_words")),
    )
    return report.select(*KEYS, line.alias("line"))


def price_band_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The SQL price band report, staged and written as text lines sorted by city, year, band."""
    run = new_run(out or job_path(spark, "price_band_job", folder))
    report = stage(price_band_report(listings(spark, folder)), f"{run}/report")
    write_lines(price_band_lines(report), f"{run}/lines", order_by=KEYS)
    return report


def price_band_report_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Letter-only words, the word NULL as missing, missing days as 0, wordless groups kept, rank order."""
    return price_band_report(listings(spark, folder), P.PRICE_BAND_NULL_WORDS, "letters", "rank", keep_wordless=True)


def price_band_report_stopworded(spark: SparkSession, folder: str) -> DataFrame:
    """Digits-and-dots prices, permissive cities, stop words removed, missing days as 0."""
    return price_band_report(listings(spark, folder), P.PRICE_BAND_DIGIT_PRICES, "stopworded", "rank")


def price_band_report_unbiased(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL report with mean days over known values only."""
    return price_band_report(listings(spark, folder), P.PRICE_BAND_UNBIASED)


def price_band_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL report once for each delivered sample size, in one pass over the listings."""
    labels = sample_labels(listing_files(spark, folder)).filter(F.col("sample_label").isNotNull())
    rows = banded(listings(spark, folder), P.PRICE_BAND, ("source_file",))
    labelled = rows.join(labels, rows["source_file"] == labels["file_name"])
    keys = ("sample_label", *KEYS)
    counts = stage(per_word_counts(labelled, keys=keys), fresh_work_path(spark, "word_counts"))
    return assemble_report(counts, keys=keys)


def price_band_text_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The letter-word report as labelled text lines, written sorted by city, year, band."""
    run = new_run(out or job_path(spark, "price_band_text_lines", folder))
    lines = stage(price_band_lines(price_band_report_letters(spark, folder)), f"{run}/rows")
    write_lines(lines, f"{run}/lines", order_by=KEYS)
    return lines.select("line")


def price_band_word_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Word occurrences per city, year and band, staged for the top-words step."""
    run = new_run(out or job_path(spark, "price_band_word_counts", folder))
    counts = word_counts(banded(listings(spark, folder), P.PRICE_BAND), KEYS, "description", "nonword")
    return stage(counts, f"{run}/table")


def rejected_price_band_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rows the letter-word price band report skips, with the first check each failed."""
    run = new_run(out or job_path(spark, "rejected_price_band_rows", folder))
    quarantine = stage(rejected(listings(spark, folder), P.PRICE_BAND_NULL_WORD_CHECKS), f"{run}/rows")
    write_table(reason_counts(quarantine), f"{run}/counts")
    for row in spark.read.parquet(f"{run}/counts").collect():
        log.info("skipped %s rows: %s", row["rows"], row["reason"])
    return quarantine


def _description_words(spark: SparkSession, folder: str, tokenizer: str) -> DataFrame:
    return word_counts(drop_repeated_headers(listings(spark, folder)), (), "description", tokenizer)


def description_words_nonword(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, split on ASCII non-word characters."""
    return _description_words(spark, folder, "nonword")


def description_words_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of two or more ASCII letters, Unicode word boundaries."""
    return _description_words(spark, folder, "letters")


def description_words_stopworded(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts after white-space split, edge punctuation strip and stop-word removal."""
    return _description_words(spark, folder, "stopworded")


def city_top_words_approx(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """About the ``k`` most frequent description words per city, from one sketch of bounded size for each city.

    Counts are off by at most 0.1% of a city's words.
    """
    raw = drop_repeated_headers(listings(spark, folder))
    rows = raw.filter(F.col("city").isNotNull() & F.col("description").isNotNull())
    return approx_top_words(rows, "city", k).select("city", "word", F.col("n").alias("n_approx"))


_BANDED_SQL = f"""
SELECT city, {S.integral_int('year')} AS year, {S.band(S.money('price'))} AS price_band,
       {S.integral_int('daysonmarket')} AS days, COALESCE(description, '') AS description
FROM car_listings WHERE {S.not_header()} AND {S.PRICE_BAND_WHERE}
"""

# Reference SQL: word counts per city, year and band.
PRICE_BAND_WORD_COUNTS_SQL = f"""
SELECT city, year, price_band, word, count(*) AS n
FROM (SELECT city, year, price_band, unnest({S.nonword_words('description')}) AS word FROM ({_BANDED_SQL}))
GROUP BY 1, 2, 3, 4
"""


def _report_sql(banded_sql: str, words_expr: str, order: str, how: str, days_mean: str = "days") -> str:
    arr = "list_sort(list(word))" if order == "alpha" else "list(word ORDER BY rk)"
    empty = "COALESCE(t.top3_words, [])" if how == "LEFT" else "t.top3_words"
    return f"""
WITH b AS ({banded_sql}),
s AS (SELECT city, year, price_band, count(*) AS num_auto, {S.mean2(days_mean)} AS avg_days_on_market
      FROM b GROUP BY 1, 2, 3),
w AS (SELECT city, year, price_band, word, count(*) AS n
      FROM (SELECT city, year, price_band, unnest({words_expr}) AS word FROM b) GROUP BY 1, 2, 3, 4),
r AS (SELECT *, row_number() OVER (PARTITION BY city, year, price_band ORDER BY n DESC, word) AS rk FROM w),
t AS (SELECT city, year, price_band, {arr} AS top3_words FROM r WHERE rk <= 3 GROUP BY 1, 2, 3)
SELECT s.city, s.year, s.price_band, s.num_auto, s.avg_days_on_market, {empty} AS top3_words
FROM s {how} JOIN t ON s.city = t.city AND s.year = t.year AND s.price_band = t.price_band
"""


# Reference SQL: the SQL price band report.
PRICE_BAND_SQL = _report_sql(_BANDED_SQL, S.nonword_words("description"), "alpha", "INNER")

_LABELLED_SQL = _BANDED_SQL.replace("SELECT city", "SELECT sample_label, city").replace(
    "FROM car_listings", f"FROM car_listings JOIN ({SAMPLE_LABELS_SQL}) ON source_file = file_name")
# Reference SQL: the SQL price band report for each sample label.
PRICE_BAND_PER_SAMPLE_SQL = f"""
WITH b AS ({_LABELLED_SQL}),
s AS (SELECT sample_label, city, year, price_band, count(*) AS num_auto, {S.mean2('days')} AS avg_days_on_market FROM b GROUP BY ALL),
w AS (SELECT sample_label, city, year, price_band, unnest({S.nonword_words('description')}) AS word FROM b),
n AS (SELECT sample_label, city, year, price_band, word, count(*) AS n FROM w GROUP BY ALL),
t AS (SELECT sample_label, city, year, price_band, word FROM n
      QUALIFY row_number() OVER (PARTITION BY sample_label, city, year, price_band ORDER BY n DESC, word) <= 3)
SELECT sample_label, city, year, price_band, any_value(num_auto) AS num_auto, any_value(avg_days_on_market) AS avg_days_on_market,
       list_sort(list(word)) AS top3_words
FROM s JOIN t USING (sample_label, city, year, price_band) GROUP BY 1, 2, 3, 4
"""

# Reference SQL: the report with mean days over whole-number days only.
PRICE_BAND_UNBIASED_SQL = _report_sql(
    _BANDED_SQL.replace(f"{S.integral_int('daysonmarket')} AS days",
                        "CASE WHEN regexp_full_match(daysonmarket, '-?[0-9]+') "
                        "THEN TRY_CAST(daysonmarket AS INTEGER) END AS days"),
    S.nonword_words("description"), "alpha", "INNER",
)

_LETTERS_WORDS = ("list_filter(regexp_split_to_array(lower(description), '[^\\p{L}\\p{N}_]+'), "
                  "lambda w: regexp_full_match(w, '[a-z]{2,}'))")
_MR_PRESENT = " AND ".join(
    f"{c} IS NOT NULL AND NOT {S.blank(c)} AND NOT {S.null_word(c)}"
    for c in ("make_name", "model_name", "horsepower", "engine_displacement", "city", "description")
)
_LETTERS_BANDED_SQL = f"""
SELECT {S.strip('city')} AS city, {S.trunc_int('year')} AS year, {S.band(S.money('price'))} AS price_band,
       {S.unsigned_int('daysonmarket', 0)} AS days, description
FROM car_listings
WHERE {_MR_PRESENT}
  AND {S.money('price')} > 0 AND {S.money('price')} < 1000000
  AND {S.trunc_int('year')} BETWEEN 1900 AND 2025
  AND COALESCE(regexp_full_match({S.strip('city')}, '{S.CITY_STRICT_RE}'), false)
"""

# Reference SQL: the report with letter-only words.
PRICE_BAND_LETTERS_SQL = _report_sql(_LETTERS_BANDED_SQL, _LETTERS_WORDS, "rank", "LEFT")

_STOP = ", ".join(f"'{w}'" for w in ("and", "the", "a", "in", "of", "to", "for", "on", "with", "our", "your"))
_STOP_WORDS = (
    "list_filter(list_transform(regexp_split_to_array(lower(description), '[\\s\\x0b\\x85\\p{Z}]+'), "
    "lambda w: regexp_replace(w, '^[^\\p{L}\\p{N}_]+|[^\\p{L}\\p{N}_]+$', '', 'g')), "
    f"lambda w: regexp_full_match(w, '\\p{{L}}{{3,}}') AND NOT list_contains([{_STOP}], w))"
)
_STOP_BANDED_SQL = f"""
SELECT city, {S.trunc_int('year')} AS year, {S.band(S.digits('price'))} AS price_band,
       {S.trunc_int('daysonmarket', 0)} AS days, COALESCE(description, '') AS description
FROM car_listings
WHERE {S.digits('price')} > 0 AND {S.trunc_int('year')} BETWEEN 1900 AND 2025
  AND COALESCE(regexp_full_match(city, '{S.CITY_PERMISSIVE_RE}'), false)
"""

# Reference SQL: the report with stop words removed.
PRICE_BAND_STOPWORDED_SQL = _report_sql(_STOP_BANDED_SQL, _STOP_WORDS, "rank", "INNER")

# Reference SQL: the letter-word report as text lines.
PRICE_BAND_LINES_SQL = f"""
SELECT city || ' | ' || CAST(year AS VARCHAR) || ' | ' || price_band || ' | num=' || CAST(num_auto AS VARCHAR)
       || ' | avg_days=' || {S.fmt_num('avg_days_on_market')}
       || ' | top3=[' || array_to_string(list_transform(top3_words, lambda w: '''' || w || ''''), ', ') || ']'
       AS line
FROM ({PRICE_BAND_LETTERS_SQL})
"""

_WORDS_SQL = "SELECT word, count(*) AS n FROM (SELECT unnest({w}) AS word FROM car_listings WHERE {h}) GROUP BY 1"

# Reference SQL: description words split on ASCII non-word characters.
DESCRIPTION_WORDS_NONWORD_SQL = _WORDS_SQL.format(w=S.nonword_words("description"), h=S.not_header())
# Reference SQL: description words of two or more ASCII letters.
DESCRIPTION_WORDS_LETTERS_SQL = _WORDS_SQL.format(w=_LETTERS_WORDS, h=S.not_header())
# Reference SQL: description words after stop-word removal.
DESCRIPTION_WORDS_STOPWORDED_SQL = _WORDS_SQL.format(w=_STOP_WORDS, h=S.not_header())

# Reference SQL: rows the letter-word report skips, with the first failed check.
REJECTED_PRICE_BAND_ROWS_SQL = f"""
SELECT listing_id, source_file, reason FROM (
  SELECT listing_id, source_file, CASE
    WHEN NOT COALESCE({_MR_PRESENT}, false)
         OR {" OR ".join(f"{c} IS NULL" for c in ("make_name", "model_name", "horsepower",
                                                   "engine_displacement", "city", "description"))}
         THEN 'missing'
    WHEN NOT COALESCE({S.dec(S.strip("regexp_replace(price, '[$,]', '', 'g')"))} > 0
              AND {S.dec(S.strip("regexp_replace(price, '[$,]', '', 'g')"))} < 1000000, false) THEN 'price'
    WHEN NOT (COALESCE(CASE WHEN regexp_full_match({S.strip('year')}, '([0-9]+\\.?[0-9]*|\\.[0-9]+)')
                       THEN TRY_CAST(trunc(TRY_CAST({S.strip('year')} AS DOUBLE)) AS INTEGER) END, 0)
              BETWEEN 1900 AND 2025) THEN 'year'
    WHEN NOT COALESCE(regexp_full_match({S.strip('city')}, '{S.CITY_STRICT_RE}'), false) THEN 'city'
  END AS reason FROM car_listings)
WHERE reason IS NOT NULL
"""
