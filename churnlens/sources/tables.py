"""Reading the stored tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import schema


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


# What tells the files of a table, and later states of the same file, apart.
FILE_STATE = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]


def snapshot_state(spark: SparkSession, data_dir: str) -> str:
    """A name for the present content of the snapshot's files.

    It follows their paths, sizes and modification times, so what was made from a snapshot is
    not taken for the work of a later one.
    """
    files = read_table(spark, data_dir, "subscribers").select(*FILE_STATE).distinct()
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
    return "_".join(map(str, state))


def subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed snapshot, one row per customer, columns in declared order."""
    return read_table(spark, data_dir, "subscribers").select(*schema.SUBSCRIBER_COLUMNS)


def subscriber_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed as delivered, repeated deliveries included."""
    return read_table(spark, data_dir, "subscriber_changes").select(*schema.CHANGE_COLUMNS)


def subscriber_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of CSV export files: ``source_file, line_no, line``."""
    return read_table(spark, data_dir, "subscriber_csv").select("source_file", "line_no", "line")


def known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "known_values")
