"""Places in a total order of many rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.sources.working_tables import WorkingTables

# Spark's row numbers hold the task in the upper bits and the row within it in the lower ones.
ROW_BITS = 33


def in_order(rows: DataFrame, *order: str | Column) -> DataFrame:
    """``rows`` with their ``place`` in ``order``, from 1.

    A window over all rows would sort them in one task. Here they are sorted over many, and a task's
    first place follows from how many rows the tasks before it have. ``rows`` must have no columns ``at``,
    ``task`` and ``before``.
    """
    numbered = rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id())
    rows = WorkingTables(rows.sparkSession, "ranking").store(numbered).withColumn("task", F.shiftright("at", ROW_BITS))
    tasks = rows.groupBy("task").count()
    before = F.sum("count").over(Window.orderBy("task")) - F.col("count")
    rows = rows.join(F.broadcast(tasks.select("task", before.alias("before"))), "task")
    place = F.col("before") + F.col("at").bitwiseAND((1 << ROW_BITS) - 1) + 1
    return rows.withColumn("place", place).drop("at", "task", "before")
