"""Exact rounded means and report number formatting.

Reports give means rounded half up to two places.  Averaging doubles and then
rounding depends on summation order, which differs between partitionings and
engines, so means are taken over exact decimal sums instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_EXACT_BELOW = 1e18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled_units(c: Column | str, places: int = 2) -> Column:
    """The value in integer units of ``10**-places``, as an exact decimal."""
    return F.round(_col(c) * F.lit(10 ** places)).cast("decimal(38,0)")


def mean_from_units(total: Column, n: Column, places: int = 2, out_places: int | None = None) -> Column:
    """Round ``total / n`` half away from zero to ``out_places`` decimals.

    ``total`` is a sum of :func:`scaled_units` at ``places``; ``n`` the number of
    summed values.  Averaging at more places than are reported (``places=6``,
    ``out_places=2``) serves means of unrounded means.
    """
    out_places = places if out_places is None else out_places
    factor = 10 ** (places - out_places)
    n_dec = n.cast("decimal(20,0)")
    twice_n = n_dec * F.lit(2 * factor)
    magnitude = F.call_function("div", F.abs(total) * F.lit(2) + n_dec * F.lit(factor), twice_n)
    signed = F.when(total < 0, -magnitude).otherwise(magnitude)
    return F.when(n > 0, signed.cast("double") / F.lit(float(10 ** out_places)))


def half_up_mean(c: Column | str, places: int = 2, out_places: int | None = None) -> Column:
    """Aggregate: the mean of a column rounded half up to ``out_places`` (default ``places``) decimals.

    No value is rounded before averaging: values below 1e18 are summed exactly to
    eight decimals.  A group with a greater one gets the mean of its doubles.
    Nulls are skipped and an all-null group gives null.
    """
    value = _col(c).cast("double")
    summable = F.abs(value) < _EXACT_BELOW
    mean = F.sum(F.when(summable, value.cast("decimal(27,8)"))) / F.count(value)
    rounded = F.round(mean, places if out_places is None else out_places).cast("double")
    return F.when(F.count(value) > 0, F.when(F.bool_and(summable), rounded).otherwise(F.avg(value)))


def mean_state(c: Column | str) -> Column:
    """Aggregate: what is needed to give :func:`half_up_mean` later, over several groups put together."""
    value = _col(c).cast("double")
    return F.struct(F.sum(F.when(F.abs(value) < _EXACT_BELOW, value.cast("decimal(27,8)"))).alias("exact"), F.sum(value).alias("plain"),
                    F.count(value).alias("n"), F.max(F.abs(value)).alias("greatest"))


def merged_state(c: Column | str) -> Column:
    """Aggregate: the state of all values behind several :func:`mean_state` values."""
    state = _col(c)
    return F.struct(F.sum(state["exact"]).alias("exact"), F.sum(state["plain"]).alias("plain"), F.sum(state["n"]).alias("n"),
                    F.max(state["greatest"]).alias("greatest"))


def state_mean(state: Column, places: int = 2) -> Column:
    """The mean that a state stands for, rounded as by :func:`half_up_mean`."""
    rounded = F.round(state["exact"] / state["n"], places).cast("double")
    return F.when(state["n"] > 0, F.when(state["greatest"] < _EXACT_BELOW, rounded).otherwise(state["plain"] / state["n"]))


def format_number(c: Column | str) -> Column:
    """Shortest decimal text that reads back to the same double, one fraction digit at least.

    Values with at most two decimals (prices, rounded means) are printed from an
    exact decimal; others fall back to Spark's own double text.
    """
    col = _col(c)
    two_places = col.try_cast("decimal(38,2)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(two_places, r"0+\z", ""), r"\.\z", ".0")
    return F.when(trimmed.isNotNull() & (col == F.round(col, 2)), trimmed).otherwise(col.cast("string"))


def quoted_list(arr: Column | str) -> Column:
    """An array of strings as ``['a', 'b']``; an empty array as ``[]``."""
    a = _col(arr)
    inner = F.array_join(F.transform(a, lambda w: F.concat(F.lit("'"), w, F.lit("'"))), ", ")
    return F.concat(F.lit("["), F.coalesce(inner, F.lit("")), F.lit("]"))
