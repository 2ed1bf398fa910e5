"""Intermediate tables of one run, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.session import new_output_dir


class WorkingTables:
    """Writes intermediate results as Parquet and reads them back.

    This cuts long lineages, survives the loss of executors, and gives the optimizer true
    sizes. Every run has a folder of its own, and only tables made by it are ever dropped.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_output_dir(spark, job)
        self.made: list[DataFrame] = []

    def store(self, df: DataFrame) -> DataFrame:
        """``df``, computed once and read from its stored copy from now on."""
        path = f"{self.root}/{len(self.made)}"
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored.stored_at = path
        self.made.append(stored)
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete a table made by :meth:`store` that nothing will read again."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(stored.stored_at)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        files.delete(path, True)

    def clear(self, *kept: DataFrame) -> None:
        """Delete the tables made by :meth:`store`, except for those in ``kept``."""
        for stored in self.made:
            if not any(stored is k for k in kept):
                self.drop(stored)
