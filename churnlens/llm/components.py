"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.sources.working_tables import WorkingTables


def _hang_on_least(tables: WorkingTables, edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the least node around it instead of to the node.

    With ``larger_only``, only neighbours above the node move; otherwise ``edges`` hold just
    the smaller neighbours, and the node itself moves along with them. Minima are combined
    within each task first, so a node with very many neighbours costs one row per task. They
    are stored before the join, so that Spark can split such a node's rows over many tasks.
    """
    least = tables.store(edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")))
    moved = edges.join(least, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
        least.select("a", F.col("m").alias("b"))
    ).where("a <> b").distinct()


def least_of_component(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node with an edge, root being its component's least node.

    ``edges`` has long columns ``a`` and ``b`` in either order. Repeated edges and loops are
    ignored. The rounds needed grow with the logarithm of the longest chain.
    """
    tables = WorkingTables(edges.sparkSession, "components")
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, seen = tables.store(down.where("a <> b").distinct()), None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            members = stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return members.union(stars.select("b", "b").distinct())
        seen, before = state, stars
        both_ways = stars.union(stars.select("b", "a"))
        raised = tables.store(_hang_on_least(tables, both_ways, True))
        stars = tables.store(_hang_on_least(tables, raised, False))
        tables.drop(raised)
        tables.drop(before)
