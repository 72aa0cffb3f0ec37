"""Writing reports, text lines and staged tables, append-only.

Every job run writes into a new run folder under its output folder, named so
that names sort by time (``run=<utc timestamp>-<random>``).  Nothing is ever
overwritten or deleted: a later run supersedes an earlier one, and readers
take the newest run (:func:`latest_run`).  Staged tables are Parquet; reading
them back cuts the lineage, so later stages and retries after a lost
executor start from the written files rather than from the raw scan.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run(base: str, prefix: str = "run") -> str:
    """A fresh folder under ``base`` whose name sorts after every earlier one."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/{prefix}={stamp}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that its path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def _list_dirs(spark: SparkSession, base: str, prefix: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix + "="))


def finished_runs(spark: SparkSession, base: str, prefix: str = "run", table: str | None = None) -> list[str]:
    """All run folders under ``base``, the newest first; with ``table``, those that finished writing this table."""
    runs = [f"{base.rstrip('/')}/{name}" for name in reversed(_list_dirs(spark, base, prefix))]
    return [run for run in runs if table is None or path_exists(spark, f"{run}/{table}/_SUCCESS")]


def latest_run(spark: SparkSession, base: str, prefix: str = "run", table: str | None = None) -> str | None:
    """The newest run folder under ``base``, or None when there is none.

    With ``table``, only runs that finished writing this table count.
    """
    runs = (f"{base.rstrip('/')}/{name}" for name in reversed(_list_dirs(spark, base, prefix)))
    return next((run for run in runs if table is None or path_exists(spark, f"{run}/{table}/_SUCCESS")), None)


def write_table(df: DataFrame, path: str) -> None:
    """Write a table as Parquet to a new path."""
    df.write.parquet(path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a new path and return it read back from the written files."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def write_lines(lines: DataFrame, path: str, order_by: list | tuple = ("line",)) -> None:
    """Write one text line per row, sorted, to a new path.

    The sort is a range-partitioned global sort, so the part files read in
    name order give the lines in order without funnelling them through one task.
    A line break within a line is written as ``\\n`` or ``\\r``.
    """
    one_line = F.replace(F.replace("line", F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    lines.orderBy(*order_by).select(one_line.alias("line")).write.text(path)
