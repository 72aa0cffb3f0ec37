"""Graph operators over an undirected edge list ``(src, dst)``.

Neighbourhoods are grouped aggregations over the edges written in both
directions.  Connected components use the alternating large-star / small-star
rounds of Kiveris et al. (*Connected Components in MapReduce and Beyond*,
SoCC 2014): each round is a few joins and aggregations over the edge list,
the number of rounds grows with the logarithm of the graph size rather than
its diameter, and the result labels every node with the least node of its
component.  Each round's edges are written once as Parquet under the
session's checkpoint folder and read back, which cuts the lineage and lets a
lost executor's work restart from the last round rather than from the first.
A round is compared with the previous one by edge count and an
order-independent 64-bit checksum in one aggregate; only when both agree is
the edge set compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.session import fresh_work_path


class ComponentsDidNotConverge(RuntimeError):
    """Raised when the component search is still changing at its round limit."""


def distinct_edges(pairs: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Each pair ordered by name, self-pairs and repeats removed."""
    return pairs.select(F.least(src, dst).alias("src"), F.greatest(src, dst).alias("dst")) \
        .filter(F.col("src") != F.col("dst")).distinct()


def both_directions(edges: DataFrame) -> DataFrame:
    """Every edge and its reverse, as (src, dst)."""
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def open_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Each node with at least one edge and its sorted neighbours, without itself."""
    return both_directions(edges).groupBy(F.col("src").alias("node")).agg(
        F.array_sort(F.collect_set("dst")).alias("members")
    )


def closed_neighbourhoods(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each node (isolated ones too) with itself and all its neighbours, sorted."""
    own = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"))
    return both_directions(edges).unionByName(own).groupBy(F.col("src").alias("node")).agg(
        F.array_sort(F.collect_set("dst")).alias("members")
    )


def forward_neighbourhoods(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each node with itself and its neighbours of a later name, sorted."""
    own = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"))
    ordered = edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    return ordered.unionByName(own).groupBy(F.col("src").alias("node")).agg(
        F.array_sort(F.collect_set("dst")).alias("members")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the least of the node's closed neighbourhood."""
    d = both_directions(edges)
    least = d.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("m"))
    return d.join(least, "src").filter(F.col("dst") > F.col("src")) \
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its lower neighbours to the least of them."""
    d = both_directions(edges).filter(F.col("dst") < F.col("src"))
    least = d.groupBy("src").agg(F.min("dst").alias("m"))
    lower = d.join(least, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    itself = least.select(F.col("src"), F.col("m").alias("dst"))
    return lower.unionByName(itself)


def _edge_summary(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.coalesce(F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")), F.lit(0)).alias("h")).first()
    return int(row["n"]), int(row["h"])


def _remove(spark, path: str) -> None:
    """Delete a round folder this search wrote earlier in the same call."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label each node that has an edge with the least node of its component.

    Returns (node, component).  Rounds stop when a round leaves the edge set
    unchanged; a search still changing after ``max_rounds`` raises
    :class:`ComponentsDidNotConverge`.
    """
    spark = edges.sparkSession
    base = fresh_work_path(spark, "components")

    def write_round(df: DataFrame, r: int) -> DataFrame:
        path = f"{base}/round={r}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    current = write_round(distinct_edges(edges), 0)
    summary = _edge_summary(current)
    for r in range(1, max_rounds + 1):
        nxt = write_round(distinct_edges(_small_star(distinct_edges(_large_star(current)))), r)
        nxt_summary = _edge_summary(nxt)
        same = nxt_summary == summary and nxt.exceptAll(current).isEmpty()
        _remove(spark, f"{base}/round={r - 1}")
        current, summary = nxt, nxt_summary
        if same:
            break
    else:
        raise ComponentsDidNotConverge(f"component search did not settle within {max_rounds} rounds")
    d = both_directions(current)
    return d.groupBy(F.col("src").alias("node")).agg(F.least(F.col("src"), F.min("dst")).alias("component"))
