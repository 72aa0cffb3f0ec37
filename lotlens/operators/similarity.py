"""Per-model features and the tolerance join that links similar models.

Two models are similar when, for both mean horsepower and mean displacement,
``|a - b| / x <= tol`` for a denominator ``x`` chosen by an anchor rule:

* ``first_name``: ``x`` is the model with the lesser name;
* ``either``: the test passes with ``x = a`` for both features, or with ``x = b``
  for both features (never one feature from each side).

Spark plans a non-equi join of this kind as a nested loop over all pairs.
Instead every model is put in a cell of a logarithmic grid: any passing pair
has a ratio of at most ``1 / (1 - tol)`` on each feature, so with cell width
``w = -ln(1 - tol)`` (widened by one part in a billion against rounding) the two
cells differ by at most one on each axis.  One side is exploded to its 3 x 3
neighbouring cells, the join is an equi-join on the cell pair, and the exact
division test runs as the join condition.  The work is proportional to the
pairs in neighbouring cells, and each pair is produced exactly once.  A cell of many
models is dealt into blocks that are compared in tasks of their own.

Two questions need far fewer pairs.  :func:`spanning_links` joins what all pairs join,
with about one link for each model, and :func:`cheapest_similar` finds one partner.
Both use cells so narrow that all models in one are alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.numeric import half_up_mean, mean_state, state_mean

ANCHORS = ("first_name", "either")
BLOCK_MODELS = 1_000  # of one cell that a task compares with each other

_SALTS = 32


def model_features(typed: DataFrame, model: str = "model_name", rounded: bool = True) -> DataFrame:
    """One row per model: listing count, mean horsepower, displacement and price, top horsepower.

    ``rounded`` rounds each mean half up to two places, as the staged feature
    table of the components job does.  ``price_state`` lets group prices over all
    listings be computed exactly later.
    """
    mean = half_up_mean if rounded else (lambda c: F.avg(c))
    return typed.groupBy(model).agg(
        F.count(F.lit(1)).alias("n"),
        mean("horsepower").alias("avg_hp"),
        mean("engine_displacement").alias("avg_ed"),
        mean("price").alias("avg_price"),
        F.max("horsepower").alias("max_hp"),
        mean_state("price").alias("price_state"),
    )


def feature_sums(typed: DataFrame, model: str = "model_name") -> DataFrame:
    """Mergeable per-model sums: counts, states of the means and top horsepower.

    These are the state of an incrementally maintained feature table; the
    means follow from :func:`features_from_sums`.
    """
    return typed.groupBy(model).agg(
        F.count(F.lit(1)).alias("n"), mean_state("horsepower").alias("hp_state"), mean_state("engine_displacement").alias("ed_state"),
        mean_state("price").alias("price_state"), F.max("horsepower").alias("max_hp"),
    )


def features_from_sums(sums: DataFrame, model: str = "model_name") -> DataFrame:
    """Rounded per-model means from :func:`feature_sums`, in the layout of :func:`model_features`."""
    return sums.select(
        model, "n", state_mean(F.col("hp_state")).alias("avg_hp"), state_mean(F.col("ed_state")).alias("avg_ed"),
        state_mean(F.col("price_state")).alias("avg_price"), "max_hp", "price_state",
    )


def _within(delta_hp: Column, delta_ed: Column, hp: Column, ed: Column, tol: float) -> Column:
    return (F.abs(delta_hp) / hp <= F.lit(tol)) & (F.abs(delta_ed) / ed <= F.lit(tol))


def similar_pairs(features: DataFrame, tol: float = 0.10, anchor: str = "first_name",
                  model: str = "model_name", hp: str = "avg_hp", ed: str = "avg_ed") -> DataFrame:
    """Linked model pairs as (src, dst), src the lesser name; no self-pairs, no repeats.

    Models whose mean features are not above 0 get no links.
    """
    if anchor not in ANCHORS:
        raise ValueError(f"unknown anchor {anchor!r}; expected one of {ANCHORS}")
    if not 0 < tol < 1:
        raise ValueError("tolerance must lie strictly between 0 and 1")
    width = -math.log1p(-tol) * (1 + 1e-9)
    points = features.select(
        F.col(model).alias("m"), F.col(hp).alias("hp"), F.col(ed).alias("ed"),
    ).filter((F.col("hp") > 0) & (F.col("ed") > 0)).select(
        "m", "hp", "ed",
        F.floor(F.log(F.col("hp")) / F.lit(width)).alias("ch"),
        F.floor(F.log(F.col("ed")) / F.lit(width)).alias("ce"),
    )
    crowded = points.groupBy(F.col("ch").alias("cell_h"), F.col("ce").alias("cell_e")).count().filter(F.col("count") > BLOCK_MODELS) \
        .select("cell_h", "cell_e", F.ceil(F.col("count") / BLOCK_MODELS).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    a = points.select(
        F.col("m").alias("a_m"), F.col("hp").alias("a_hp"), F.col("ed").alias("a_ed"),
        F.col("ch").alias("cell_h"), F.col("ce").alias("cell_e"),
    ).join(crowded, ["cell_h", "cell_e"], "left").withColumn("block", F.pmod(F.xxhash64("a_m"), blocks).cast("int")).drop("blocks")
    b = points.select("m", "hp", "ed", "ch", "ce", F.explode(_offsets([(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1)])).alias("o")).select(
        F.col("m").alias("b_m"), F.col("hp").alias("b_hp"), F.col("ed").alias("b_ed"),
        (F.col("ch") + F.col("o.dh")).alias("cell_h"), (F.col("ce") + F.col("o.de")).alias("cell_e"),
    ).join(crowded, ["cell_h", "cell_e"], "left").withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))).drop("blocks")
    test = _similar(tol, anchor)
    cond = (a["cell_h"] == b["cell_h"]) & (a["cell_e"] == b["cell_e"]) & (a["block"] == b["block"]) & (F.col("a_m") < F.col("b_m")) & test
    return a.join(b, cond, "inner").select(F.col("a_m").alias("src"), F.col("b_m").alias("dst"))


def _offsets(cells: list[tuple[int, int]]) -> Column:
    return F.array(*[F.struct(F.lit(i).alias("dh"), F.lit(j).alias("de")) for i, j in cells])


def _similar(tol: float, anchor: str) -> Column:
    """The test of a pair with features ``a_hp``, ``a_ed``, ``b_hp`` and ``b_ed``."""
    d_hp, d_ed = F.col("a_hp") - F.col("b_hp"), F.col("a_ed") - F.col("b_ed")
    from_a = _within(d_hp, d_ed, F.col("a_hp"), F.col("a_ed"), tol)
    return from_a if anchor == "first_name" else from_a | _within(d_hp, d_ed, F.col("b_hp"), F.col("b_ed"), tol)


def _narrow_cells(features: DataFrame, tol: float, parts: int = 1, within: str | None = None) -> DataFrame:
    """Models with features above 0 and their cells (``ch``, ``ce``), in which all models are alike, cut in ``parts`` each way."""
    width = math.log1p(tol) * (1 - 1e-9) / parts
    return features.filter("avg_hp > 0 and avg_ed > 0").select(
        F.col("model_name").alias("m"), F.col("avg_hp").alias("hp"), F.col("avg_ed").alias("ed"), F.col("avg_price").alias("price"),
        (F.col(within) if within else F.lit("")).alias("within"), F.floor(F.log("avg_hp") / width).alias("ch"), F.floor(F.log("avg_ed") / width).alias("ce"))


def _foremost(points: DataFrame, hp_sign: int, ed_sign: int) -> DataFrame:
    """The models of each cell that no other one exceeds in both features, towards one corner of the cell."""
    x, y = hp_sign * F.col("hp"), ed_sign * F.col("ed")
    points = points.withColumn("salt", F.pmod(F.xxhash64("m"), F.lit(_SALTS)))
    for keys in (["within", "ch", "ce", "salt"], ["within", "ch", "ce"]):  # parts of a cell first, so that no task gets all of a crowded one
        before = Window.partitionBy(*keys).orderBy(x.desc(), y.desc(), "m").rowsBetween(Window.unboundedPreceding, -1)
        points = points.withColumn("most", F.max(y).over(before)).filter(F.col("most").isNull() | (y > F.col("most"))).drop("most")
    return points


def spanning_links(features: DataFrame, tol: float = 0.10, within: str | None = None) -> DataFrame:
    """Links (src, dst) between similar models, tested from either side, that form the same components as all pairs.

    All models of a narrow cell are linked to the one of the least name.  Two cells need one
    link at most, and if any two of their models are similar, then so are two of those
    that lie foremost towards the other cell.  With ``within``, only models with the same value
    of this column are compared.
    """
    points = _narrow_cells(features, tol, within=within)
    least = points.groupBy("within", "ch", "ce").agg(F.min("m").alias("src"))
    links = points.join(least, ["within", "ch", "ce"]).filter("m != src").select("src", F.col("m").alias("dst"))
    for ed_sign, cells in ((1, [(0, 1), (0, 2), *[(i, j) for i in (1, 2) for j in (0, 1, 2)]]), (-1, [(i, -j) for i in (1, 2) for j in (1, 2)])):
        a = _foremost(points, 1, ed_sign).select(
            F.col("m").alias("a_m"), F.col("hp").alias("a_hp"), F.col("ed").alias("a_ed"), F.col("ch").alias("a_ch"), F.col("ce").alias("a_ce"),
            F.col("within").alias("a_within"), F.explode(_offsets(cells)).alias("o"))
        b = _foremost(points, -1, -ed_sign).select(F.col("m").alias("b_m"), F.col("hp").alias("b_hp"), F.col("ed").alias("b_ed"), "within", "ch", "ce")
        near = (F.col("a_within") == F.col("within")) & (F.col("a_ch") + F.col("o.dh") == F.col("ch")) & (F.col("a_ce") + F.col("o.de") == F.col("ce"))
        across = a.join(b, near & _similar(tol, "either")).groupBy("within", "a_ch", "a_ce", "ch", "ce").agg(F.min(F.struct("a_m", "b_m")).alias("link"))
        links = links.unionByName(across.select(F.least("link.a_m", "link.b_m").alias("src"), F.greatest("link.a_m", "link.b_m").alias("dst")))
    return links


def cheapest_similar(features: DataFrame, tol: float = 0.10, parts: int = 4) -> DataFrame:
    """For each model the similar one, tested from either side, of the lowest mean price, if that is below its own.

    Returns ``model_name``, ``avg_price``, ``alternative`` (ties: the least name) and
    ``alternative_avg_price``.  Models are summed up in small boxes with their cheapest one.
    Boxes without a lower price are skipped, those wholly similar are answered by their
    cheapest, and only models of boxes that are partly similar are looked at one by one.
    """
    points = _narrow_cells(features, tol, parts).filter("price is not null")
    cell = [F.floor(F.col(c) / parts).alias(f"cell_{c[-1]}") for c in ("ch", "ce")]
    boxes = points.groupBy("ch", "ce").agg(
        F.min(F.struct("price", "m")).alias("best"), *[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("hp", "ed")]) \
        .select("*", *cell)
    asking = points.select("m", "hp", "ed", "price", *cell, F.explode(_offsets([(i, j) for i in range(-2, 3) for j in range(-2, 3)])).alias("o")) \
        .select(F.col("m").alias("a_m"), F.col("hp").alias("a_hp"), F.col("ed").alias("a_ed"), F.col("price").alias("a_price"),
                (F.col("cell_h") + F.col("o.dh")).alias("cell_h"), (F.col("cell_e") + F.col("o.de")).alias("cell_e"))

    def within_reach(c: str) -> Column:
        return (F.col(f"max_{c}") >= F.col(f"a_{c}") * (1 - tol) * (1 - 1e-9)) & (F.col(f"min_{c}") <= F.col(f"a_{c}") / (1 - tol) * (1 + 1e-9))

    def all_within(from_a: bool) -> Column:
        ends = [(F.col(f"a_{c}"), F.col(f"{end}_{c}")) for c in ("hp", "ed") for end in ("min", "max")]
        tests = [F.abs(a - b) / (a if from_a else b) <= tol for a, b in ends]
        return tests[0] & tests[1] & tests[2] & tests[3]

    met = asking.join(boxes, ["cell_h", "cell_e"]).filter((F.col("best.price") < F.col("a_price")) & within_reach("hp") & within_reach("ed")) \
        .withColumn("whole", all_within(True) | all_within(False))
    met = met.withColumn("sure", F.min(F.when(F.col("whole"), F.col("best"))).over(Window.partitionBy("a_m")))
    sure = met.filter("whole").select("a_m", "a_price", F.col("best").alias("found"))
    partly = met.filter(~F.col("whole") & (F.col("sure").isNull() | (F.col("best") < F.col("sure")))).select("a_m", "a_hp", "a_ed", "a_price", "ch", "ce")
    single = partly.join(points.select("ch", "ce", F.col("hp").alias("b_hp"), F.col("ed").alias("b_ed"), "price", "m"), ["ch", "ce"]) \
        .filter((F.col("price") < F.col("a_price")) & _similar(tol, "either")).select("a_m", "a_price", F.struct("price", "m").alias("found"))
    return sure.unionByName(single).groupBy(F.col("a_m").alias("model_name"), F.col("a_price").alias("avg_price")).agg(F.min("found").alias("found")) \
        .select("model_name", "avg_price", F.col("found.m").alias("alternative"), F.col("found.price").alias("alternative_avg_price"))
