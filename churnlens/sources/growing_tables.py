"""Tables kept up to date with a folder of files that keeps growing.

A table is a base and the deltas that later runs added to it. A run looks for input files that no
earlier run has read, whatever times their rows carry, so rows that land late are not missed. It writes only
what those files change, and then the list of the files. A run without new files writes nothing, and
one that stops midway is made good by the next, which reads the same files again.

Folders below the table's root: ``base/v=<run>``, ``delta/run=<run>`` and ``files/run=<run>``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources import sinks, tables

# After so many deltas they are folded into a new base.
COMPACT_EVERY = 10


class GrowingTable:
    """A table whose rows, old and new, ``fold`` into its present content.

    ``fold`` must not depend on the order of rows and must allow a row to be there twice. Its result
    has the columns of its input.
    """

    def __init__(self, spark: SparkSession, root: str, fold: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.fold = spark, root, fold

    def read(self) -> DataFrame | None:
        """The present content, or None before the first run."""
        base = sinks.latest_version(self.spark, f"{self.root}/base")
        if base is None:
            return None
        rows = self.spark.read.parquet(sinks.version_path(f"{self.root}/base", base))
        if not any(run > base for run in self._runs("delta")):
            return rows
        deltas = self.spark.read.parquet(f"{self.root}/delta").where(F.col("run") > base).drop("run")
        return self.fold(rows.unionByName(deltas))

    def _runs(self, kind: str) -> list[int]:
        names = sinks.list_children(self.spark, f"{self.root}/{kind}")
        return [int(n.partition("=")[2]) for n in names if sinks.is_committed(self.spark, f"{self.root}/{kind}/{n}")]

    def update(
        self,
        source: DataFrame,
        first: Callable[[DataFrame], DataFrame],
        delta: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Take in the files of ``source`` that no run has read yet; return the present content.

        ``source`` is a table as read from its files. ``first`` makes the table from the rows of the
        first run, ``delta`` the rows to add from the present content and the rows of new files.
        """
        files = source.select(*tables.FILE_STATE).distinct()
        present = self.read()
        if self._runs("files"):
            seen = self.spark.read.parquet(f"{self.root}/files")
            files = files.join(seen, files.columns, "left_anti")
        # Spark's own list of input files is on the driver too, and this one has only the new ones.
        files = files.toArrow()
        if not files.num_rows:
            return present
        run = 1 + max([*self._runs("base"), *self._runs("delta"), *self._runs("files")], default=-1)
        if present is None:
            sinks.write_version(first(source), f"{self.root}/base", run)
        else:
            arrived = source.where(F.col(tables.FILE_STATE[0]).isin(files.column(0).to_pylist()))
            delta(present, arrived).write.mode("overwrite").parquet(f"{self.root}/delta/run={run}")
            if len(self._runs("delta")) % COMPACT_EVERY == 0:
                sinks.write_version(self.read(), f"{self.root}/base", run)
        self.spark.createDataFrame(files).write.mode("overwrite").parquet(f"{self.root}/files/run={run}")
        return self.read()
