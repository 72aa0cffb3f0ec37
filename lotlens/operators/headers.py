"""Repeated header rows left by concatenating CSV drops.

A repeated header holds, in every column, that column's own name.  Testing
every column of every row would make the scan read every column, the large
free-text ones included, even for a report that needs four.  So the test is
split on one probe column: rows whose probe is not its own name cannot be
headers and pass straight through (the scan reads only what the caller
selects); rows whose probe equals its name, a pushed-down equality filter
that skips row groups without such rows, get the full test.  The two parts
are a union over the same table, so column pruning applies to each side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def header_row_flag(df: DataFrame, ignore: tuple[str, ...] = ("source_file",)) -> Column:
    """True for a row whose every column (but ``ignore``) holds exactly its own name.

    Null never matches, so the flag is a plain boolean.
    """
    checks = [F.coalesce(F.col(c) == F.lit(c), F.lit(False)) for c in df.columns if c not in ignore]
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def drop_repeated_headers(df: DataFrame, ignore: tuple[str, ...] = ("source_file",),
                          probe: str | None = None) -> DataFrame:
    """All rows except repeated headers, unchanged and with their multiplicity."""
    candidates = [c for c in df.columns if c not in ignore]
    if not candidates:
        return df
    probe = probe or candidates[0]
    maybe = F.col(probe) == F.lit(probe)
    surely_data = df.filter(~F.coalesce(maybe, F.lit(False)))
    checked = df.filter(maybe).filter(~header_row_flag(df, ignore))
    return surely_data.unionByName(checked)
