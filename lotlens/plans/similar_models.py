"""Similar models: groups of models whose mean horsepower and displacement lie within 10%.

Pipeline: clean listings -> per-model features (one aggregation) -> grid
tolerance join (equi-join on log-scale cells) -> distinct edges -> groups.
Five group definitions exist, differing in the anchor of the test, whether the
features are rounded first, and what a group is:

* components (the default report): connected components of two or more models;
* closed: each model with all its neighbours, identical sets merged;
* forward: each model with its neighbours of a later name;
* open: each model's neighbours without itself, on rounded features;
* open, weighted: as open, with price over all member listings and the top
  model by its single most powerful listing.

Group rows are built by exploding member arrays and joining the feature table
on the model key (an equi-join), then aggregating per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.numeric import format_number, half_up_mean, merged_state, quoted_list, state_mean
from lotlens.operators import profiles as P
from lotlens.operators.cleaning import CleaningProfile, clean
from lotlens.operators.graph import (
    closed_neighbourhoods,
    connected_components,
    distinct_edges,
    forward_neighbourhoods,
    open_neighbourhoods,
)
from lotlens.operators.similarity import cheapest_similar, model_features, similar_pairs, spanning_links
from lotlens.plans import sql_parts as S
from lotlens.plans.model_stats import SAMPLE_LABELS_SQL, sample_labels
from lotlens.session import fresh_work_path, job_path
from lotlens.sources.sinks import new_run, stage, write_lines
from lotlens.sources.tables import listing_files, listings

TOLERANCE = 0.10
GROUP_COLUMNS = ("group_model", "group_members", "group_avg_price", "top_power_model")


def features_of(raw: DataFrame, profile: CleaningProfile, rounded: bool) -> DataFrame:
    """Per-model features of the cleaned rows of a raw listing table."""
    return model_features(clean(raw, profile), "model_name", rounded)


def _staged_features(spark: SparkSession, folder: str, profile: CleaningProfile, rounded: bool) -> DataFrame:
    """The features of all listings, written once: pairs and groups read them several times."""
    return stage(features_of(listings(spark, folder), profile, rounded), fresh_work_path(spark, "features"))


def _nodes(features: DataFrame) -> DataFrame:
    return features.select(F.col("model_name").alias("node"))


def _top_by(value: Column, name: str = "model_name") -> Column:
    """The name with the highest value, ties to the least name; a null value ranks lowest."""
    return F.min_by(F.col(name), F.struct(F.coalesce(-value, F.lit(float("inf"))), F.col(name)))


def group_rows(groups: DataFrame, features: DataFrame, key: str = "group_model",
               price: str = "mean_of_means", top: str = "mean_hp") -> DataFrame:
    """Aggregate member features per group.

    ``groups`` holds (key, member) rows.  ``price``: ``mean_of_means`` averages the
    members' mean prices, ``listings`` averages over all member listings.  ``top``:
    ``mean_hp`` is the member with the highest mean horsepower, ``max_hp`` the
    member owning the most powerful single listing.
    """
    joined = groups.join(features, groups["member"] == features["model_name"], "inner")
    if price == "mean_of_means":
        price_col = half_up_mean("avg_price", places=6, out_places=2)
    else:
        price_col = state_mean(merged_state("price_state"))
    top_col = _top_by(F.col("avg_hp") if top == "mean_hp" else F.col("max_hp"))
    return joined.groupBy(key).agg(
        F.array_sort(F.collect_list("model_name")).alias("group_members"),
        price_col.alias("group_avg_price"),
        top_col.alias("top_power_model"),
    )


def component_groups(features: DataFrame, edges: DataFrame) -> DataFrame:
    """Components of two or more models with members, mean of mean prices and top model."""
    comps = connected_components(edges)
    members = comps.select(F.col("component").alias("group_model"), F.col("node").alias("member"))
    return group_rows(members, features).select(*GROUP_COLUMNS)


def _component_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    features = _staged_features(spark, folder, P.SIMILAR_COMPONENTS, rounded=True)
    return features, spanning_links(features, TOLERANCE)


def similar_models_lines(report: DataFrame) -> DataFrame:
    """``{root} | members=['a', …] | avg_price={p} | top_power_model={m}`` per group."""
    line = F.concat(
        F.col("group_model"), F.lit(" | members="), quoted_list("group_members"),
        F.lit(" | avg_price="), format_number("group_avg_price"),
        F.lit(" | top_power_model="), F.col("top_power_model"),
    )
    return report.select("group_model", line.alias("line"))


def _components_run(spark: SparkSession, folder: str, out: str) -> tuple[str, DataFrame]:
    run = new_run(out)
    features = stage(features_of(listings(spark, folder), P.SIMILAR_COMPONENTS, rounded=True), f"{run}/features")
    edges = stage(spanning_links(features, TOLERANCE), f"{run}/edges")
    report = stage(component_groups(features, edges), f"{run}/report")
    write_lines(similar_models_lines(report), f"{run}/lines", order_by=("group_model",))
    return run, report


def similar_models_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stage features and edges, find components, write the report as sorted text lines.

    All outputs of a run go to a new run folder under ``out``.
    """
    return _components_run(spark, folder, out or job_path(spark, "similar_models_job", folder))[1]


def similar_models_text_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The components report as labelled text lines, written sorted by root."""
    _, report = _components_run(spark, folder, out or job_path(spark, "similar_models_text_lines", folder))
    return similar_models_lines(report).select("line")


def model_features_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The staged per-model feature table: n, rounded means and top horsepower."""
    run = new_run(out or job_path(spark, "model_features", folder))
    features = features_of(listings(spark, folder), P.SIMILAR_COMPONENTS, rounded=True)
    return stage(features.select("model_name", "n", "avg_hp", "avg_ed", "avg_price", "max_hp"), f"{run}/table")


def similar_model_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs within 10% on both unrounded means, measured against the lesser name."""
    features = _staged_features(spark, folder, P.SIMILAR_CLOSED, rounded=False)
    return similar_pairs(features, TOLERANCE, "first_name")


def similar_model_pairs_either(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Pairs within 10% from either side on rounded means, staged as the edge list."""
    run = new_run(out or job_path(spark, "similar_model_pairs_either", folder))
    features = _staged_features(spark, folder, P.SIMILAR_COMPONENTS, rounded=True)
    return stage(distinct_edges(similar_pairs(features, TOLERANCE, "either")), f"{run}/edges")


def model_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every linked model with the least model name of its connected component."""
    _, edges = _component_inputs(spark, folder)
    return connected_components(edges).select(F.col("node").alias("model_name"), "component")


def model_neighbourhoods_closed(spark: SparkSession, folder: str) -> DataFrame:
    """Each model (isolated ones too) with itself and all directly similar models."""
    features = _staged_features(spark, folder, P.SIMILAR_CLOSED, rounded=False)
    edges = similar_pairs(features, TOLERANCE, "first_name")
    return closed_neighbourhoods(edges, _nodes(features)).select(F.col("node").alias("model_name"), "members")


def _explode_groups(groups: DataFrame, key: str) -> DataFrame:
    return groups.select(F.col(key), F.explode("members").alias("member"))


def similar_models_closed(spark: SparkSession, folder: str) -> DataFrame:
    """Closed neighbourhoods, identical sets merged, labelled by their first member."""
    features = _staged_features(spark, folder, P.SIMILAR_CLOSED, rounded=False)
    edges = similar_pairs(features, TOLERANCE, "first_name")
    sets = closed_neighbourhoods(edges, _nodes(features)).select("members").distinct()
    rows = group_rows(_explode_groups(sets.withColumnRenamed("members", "key").withColumn("members", F.col("key")),
                                      "key"), features, key="key")
    return rows.select(F.col("group_members")[0].alias("group_model"), "group_members", "group_avg_price",
                       "top_power_model")


def similar_models_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Each model with its similar models of a later name."""
    features = _staged_features(spark, folder, P.SIMILAR_FORWARD, rounded=False)
    edges = similar_pairs(features, TOLERANCE, "first_name")
    groups = forward_neighbourhoods(edges, _nodes(features)).withColumnRenamed("node", "group_model")
    return group_rows(_explode_groups(groups, "group_model"), features).select(*GROUP_COLUMNS)


def similar_models_open(spark: SparkSession, folder: str) -> DataFrame:
    """Each linked model with its neighbours, not itself, on rounded features."""
    features = _staged_features(spark, folder, P.SIMILAR_COMPONENTS, rounded=True)
    edges = similar_pairs(features, TOLERANCE, "first_name")
    groups = open_neighbourhoods(edges).withColumnRenamed("node", "group_model")
    return group_rows(_explode_groups(groups, "group_model"), features).select(*GROUP_COLUMNS)


def similar_models_open_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Open neighbourhoods with price over all member listings and top model by single listing."""
    features = _staged_features(spark, folder, P.SIMILAR_WEIGHTED, rounded=False)
    edges = similar_pairs(features, TOLERANCE, "first_name")
    groups = open_neighbourhoods(edges).withColumnRenamed("node", "group_model")
    return group_rows(_explode_groups(groups, "group_model"), features, price="listings", top="max_hp") \
        .select(*GROUP_COLUMNS)


def similar_models_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The components report once for each delivered sample size.

    A model of a sample is named by the pair of both, so one search finds the components of all samples.
    """
    labels = sample_labels(listing_files(spark, folder)).filter(F.col("sample_label").isNotNull())
    typed = clean(listings(spark, folder), P.SIMILAR_COMPONENTS)
    named = typed.join(labels, typed["source_file"] == labels["file_name"]) \
        .withColumn("model_name", F.struct("sample_label", "model_name"))
    features = stage(model_features(named), fresh_work_path(spark, "features")).withColumn("sample", F.col("model_name.sample_label"))
    groups = component_groups(features, spanning_links(features, TOLERANCE, within="sample"))
    return groups.select("group_model.sample_label", F.col("group_model.model_name").alias("group_model"),
                         F.col("group_members.model_name").alias("group_members"), "group_avg_price",
                         F.col("top_power_model.model_name").alias("top_power_model"))


def largest_similar_groups(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` components with most members, ties by least member name (a top-k report)."""
    features, edges = _component_inputs(spark, folder)
    groups = component_groups(features, edges)
    ranked = groups.select("group_model", F.size("group_members").cast("bigint").alias("n_members"),
                           "group_members", "group_avg_price")
    return ranked.orderBy(F.desc("n_members"), F.asc("group_model")).limit(k)


def cheaper_similar_models(spark: SparkSession, folder: str) -> DataFrame:
    """Each model that has a cheaper similar one, and the cheapest of these."""
    return cheapest_similar(_staged_features(spark, folder, P.SIMILAR_COMPONENTS, rounded=True), TOLERANCE)


# ---------------------------------------------------------------- reference SQL

def _features_sql(where: str, rounded: bool, price: str) -> str:
    mean = S.mean2 if rounded else (lambda x: f"avg({x})")
    return f"""
SELECT m AS model_name, count(*) AS n, {mean('hp')} AS avg_hp, {mean('ed')} AS avg_ed, {mean('p')} AS avg_price,
       max(hp) AS max_hp, sum(CAST(p AS DECIMAL(27, 8))) AS price_total
FROM (SELECT {S.strip('model_name')} AS m, {S.dec('horsepower')} AS hp, {S.dec('engine_displacement')} AS ed,
             {price} AS p FROM car_listings WHERE {S.not_header()} AND {where})
GROUP BY 1"""


_COMPONENT_WHERE = (f"model_name IS NOT NULL AND NOT {S.blank('model_name')} AND {S.dec('horsepower')} > 0 "
                    f"AND {S.dec('engine_displacement')} > 0 AND {S.money('price')} > 0")
_CLOSED_WHERE = (f"make_name IS NOT NULL AND model_name IS NOT NULL AND {S.dec('horsepower')} > 0 "
                 f"AND {S.dec('engine_displacement')} > 0 AND {S.money('price')} > 0 AND {S.money('price')} < 1000000 "
                 f"AND {S.integral_int('year')} BETWEEN 1900 AND 2025 "
                 f"AND NOT {S.measurement_make(S.strip('make_name'))}")
_FORWARD_WHERE = (f"make_name IS NOT NULL AND model_name IS NOT NULL AND NOT {S.nan_or_null('horsepower')} "
                  f"AND NOT {S.nan_or_null('engine_displacement')} AND {S.money('price')} > 0 "
                  f"AND {S.money('price')} < 1000000 AND {S.trunc_int('year')} BETWEEN 1900 AND 2025 "
                  f"AND NOT {S.measurement_make(S.strip('make_name'))}")
_WEIGHTED_WHERE = (f"model_name IS NOT NULL AND NOT {S.blank('model_name')} AND {S.dec('horsepower')} > 0 "
                   f"AND {S.dec('engine_displacement')} > 0 AND {S.dec('price')} > 0")

COMPONENT_FEATURES_SQL = _features_sql(_COMPONENT_WHERE, True, S.money("price"))
CLOSED_FEATURES_SQL = _features_sql(_CLOSED_WHERE, False, S.money("price"))
FORWARD_FEATURES_SQL = _features_sql(_FORWARD_WHERE, False, S.money("price"))
WEIGHTED_FEATURES_SQL = _features_sql(_WEIGHTED_WHERE, False, S.dec("price"))


def _pairs_sql(features_sql: str, anchor: str) -> str:
    a_side = "abs(a.avg_hp - b.avg_hp) / a.avg_hp <= 0.1 AND abs(a.avg_ed - b.avg_ed) / a.avg_ed <= 0.1"
    b_side = "abs(a.avg_hp - b.avg_hp) / b.avg_hp <= 0.1 AND abs(a.avg_ed - b.avg_ed) / b.avg_ed <= 0.1"
    test = a_side if anchor == "first_name" else f"(({a_side}) OR ({b_side}))"
    return f"""
SELECT a.model_name AS src, b.model_name AS dst
FROM ({features_sql}) a JOIN ({features_sql}) b ON a.model_name < b.model_name
WHERE a.avg_hp > 0 AND a.avg_ed > 0 AND b.avg_hp > 0 AND b.avg_ed > 0 AND {test}"""


# Reference SQL: the staged feature table of the components job.
MODEL_FEATURES_SQL = f"SELECT model_name, n, avg_hp, avg_ed, avg_price, max_hp FROM ({COMPONENT_FEATURES_SQL})"
# Reference SQL: pairs measured against the lesser name, unrounded means.
SIMILAR_MODEL_PAIRS_SQL = _pairs_sql(CLOSED_FEATURES_SQL, "first_name")
# Reference SQL: pairs measured from either side, rounded means.
SIMILAR_MODEL_PAIRS_EITHER_SQL = _pairs_sql(COMPONENT_FEATURES_SQL, "either")

_EDGES_EITHER = SIMILAR_MODEL_PAIRS_EITHER_SQL
# Reference SQL: the cheapest similar model below a model's own mean price.
CHEAPER_SIMILAR_MODELS_SQL = f"""
WITH f AS ({COMPONENT_FEATURES_SQL}), e AS ({_EDGES_EITHER}), both_ways AS (SELECT src, dst FROM e UNION ALL SELECT dst, src FROM e)
SELECT a.model_name, a.avg_price, arg_min(b.model_name, (b.avg_price, b.model_name)) AS alternative, min(b.avg_price) AS alternative_avg_price
FROM both_ways JOIN f a ON a.model_name = src JOIN f b ON b.model_name = dst WHERE b.avg_price < a.avg_price GROUP BY 1, 2
"""
# Reference SQL: connected components by a recursive reachability search.
MODEL_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS ({_EDGES_EITHER}),
sym AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
reach(node, other) AS (SELECT src, src FROM sym UNION SELECT r.node, s.dst FROM reach r JOIN sym s ON r.other = s.src)
SELECT node AS model_name, min(other) AS component FROM reach GROUP BY node
"""


def _mean_of_means_sql(x: str) -> str:
    u = f"CAST(round({x} * 1000000) AS HUGEINT)"
    return (f"(CAST(sign(sum({u})) * ((2 * abs(sum({u})) + count({x}) * 10000) // (2 * count({x}) * 10000)) "
            f"AS DOUBLE) / 100)")


def _groups_sql(members_sql: str, features_sql: str, price: str = "mean_of_means", top: str = "avg_hp") -> str:
    price_col = (_mean_of_means_sql("f.avg_price") if price == "mean_of_means" else
                 "CAST(round(sum(f.price_total) * 1000000 / sum(f.n) / 1000000, 2) AS DOUBLE)")
    return f"""
WITH f AS ({features_sql}), g AS ({members_sql})
SELECT g.group_model, list_sort(list(f.model_name)) AS group_members, {price_col} AS group_avg_price,
       arg_min(f.model_name, (COALESCE(-f.{top}, 'Infinity'::DOUBLE), f.model_name)) AS top_power_model
FROM g JOIN f ON g.member = f.model_name GROUP BY g.group_model"""


# Reference SQL: the components report.
SIMILAR_MODELS_SQL = _groups_sql(
    f"SELECT component AS group_model, model_name AS member FROM ({MODEL_COMPONENTS_SQL})", COMPONENT_FEATURES_SQL
)

# Reference SQL: the components report as text lines.
SIMILAR_MODELS_LINES_SQL = f"""
SELECT group_model || ' | members=[' || array_to_string(list_transform(group_members, lambda w: '''' || w || ''''), ', ')
       || '] | avg_price=' || {S.fmt_num('group_avg_price')} || ' | top_power_model=' || top_power_model AS line
FROM ({SIMILAR_MODELS_SQL})
"""

# Reference SQL: the ten largest components.
LARGEST_SIMILAR_GROUPS_SQL = f"""
SELECT group_model, CAST(len(group_members) AS BIGINT) AS n_members, group_members, group_avg_price
FROM ({SIMILAR_MODELS_SQL}) ORDER BY n_members DESC, group_model LIMIT 10
"""

_CLOSED_PAIRS = _pairs_sql(CLOSED_FEATURES_SQL, "first_name")
_CLOSED_SETS = f"""
SELECT model_name, list_sort(list_distinct(list(other))) AS members FROM (
  SELECT model_name, model_name AS other FROM ({CLOSED_FEATURES_SQL})
  UNION ALL SELECT src, dst FROM ({_CLOSED_PAIRS}) UNION ALL SELECT dst, src FROM ({_CLOSED_PAIRS}))
GROUP BY model_name"""

# Reference SQL: each model with itself and its neighbours.
MODEL_NEIGHBOURHOODS_CLOSED_SQL = _CLOSED_SETS

# Reference SQL: closed neighbourhoods merged by member set.
SIMILAR_MODELS_CLOSED_SQL = f"""
WITH s AS (SELECT DISTINCT members FROM ({_CLOSED_SETS})), f AS ({CLOSED_FEATURES_SQL}),
g AS (SELECT members, unnest(members) AS member FROM s)
SELECT g.members[1] AS group_model, list_sort(list(f.model_name)) AS group_members,
       {_mean_of_means_sql('f.avg_price')} AS group_avg_price,
       arg_min(f.model_name, (COALESCE(-f.avg_hp, 'Infinity'::DOUBLE), f.model_name)) AS top_power_model
FROM g JOIN f ON g.member = f.model_name GROUP BY g.members
"""

_FORWARD_PAIRS = _pairs_sql(FORWARD_FEATURES_SQL, "first_name")
# Reference SQL: each model with its later-named neighbours.
SIMILAR_MODELS_FORWARD_SQL = _groups_sql(
    f"SELECT model_name AS group_model, model_name AS member FROM ({FORWARD_FEATURES_SQL}) "
    f"UNION ALL SELECT src, dst FROM ({_FORWARD_PAIRS})",
    FORWARD_FEATURES_SQL,
)

_OPEN_PAIRS = _pairs_sql(COMPONENT_FEATURES_SQL, "first_name")
# Reference SQL: open neighbourhoods on rounded features.
SIMILAR_MODELS_OPEN_SQL = _groups_sql(
    f"SELECT src AS group_model, dst AS member FROM ({_OPEN_PAIRS}) UNION ALL SELECT dst, src FROM ({_OPEN_PAIRS})",
    COMPONENT_FEATURES_SQL,
)

_WEIGHTED_PAIRS = _pairs_sql(WEIGHTED_FEATURES_SQL, "first_name")
# Reference SQL: open neighbourhoods weighted by listings.
SIMILAR_MODELS_OPEN_WEIGHTED_SQL = _groups_sql(
    f"SELECT src AS group_model, dst AS member FROM ({_WEIGHTED_PAIRS}) "
    f"UNION ALL SELECT dst, src FROM ({_WEIGHTED_PAIRS})",
    WEIGHTED_FEATURES_SQL, price="listings", top="max_hp",
)

_SAMPLE_FEATURES = f"""
SELECT sample_label, m, {S.mean2('hp')} AS hp, {S.mean2('ed')} AS ed, {S.mean2('p')} AS price
FROM (SELECT sample_label, {S.strip('model_name')} AS m, {S.dec('horsepower')} AS hp, {S.dec('engine_displacement')} AS ed, {S.money('price')} AS p
      FROM car_listings JOIN ({SAMPLE_LABELS_SQL}) ON source_file = file_name WHERE {S.not_header()} AND {_COMPONENT_WHERE})
GROUP BY ALL"""
# Reference SQL: the components report for each sample label.
SIMILAR_MODELS_PER_SAMPLE_SQL = f"""
WITH RECURSIVE f AS ({_SAMPLE_FEATURES}),
e AS (SELECT a.sample_label AS s, a.m AS src, b.m AS dst FROM f a JOIN f b ON a.sample_label = b.sample_label AND a.m != b.m
      WHERE (abs(a.hp - b.hp) / a.hp <= 0.1 AND abs(a.ed - b.ed) / a.ed <= 0.1)
         OR (abs(a.hp - b.hp) / b.hp <= 0.1 AND abs(a.ed - b.ed) / b.ed <= 0.1)),
reach(s, node, other) AS (SELECT s, src, src FROM e UNION SELECT r.s, r.node, e.dst FROM reach r JOIN e ON r.s = e.s AND r.other = e.src),
g AS (SELECT s, node, min(other) AS component FROM reach GROUP BY ALL)
SELECT s AS sample_label, component AS group_model, list_sort(list(m)) AS group_members, {_mean_of_means_sql('price')} AS group_avg_price,
       arg_min(m, (-hp, m)) AS top_power_model
FROM g JOIN f ON s = sample_label AND node = m GROUP BY 1, 2
"""
