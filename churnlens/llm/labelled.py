"""Labelled rows for fitting classifiers: folds and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At most about this many labelled rows are used to fit a classifier.
MAX_FIT_ROWS = 20_000


def fold(id_column: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``. Null ids fall in fold 0."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds, F.lit(0))


def sample_limit(rows: int, max_rows: int) -> int:
    """Rows whose signed 64-bit hash is at most this make up a share of ``max_rows`` out of ``rows``."""
    return (min(max_rows, rows) << 64) // max(rows, 1) - (1 << 63) - 1 if rows else (1 << 63) - 1


def bounded_sample(rows: DataFrame, id_column: str, max_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """All of ``rows``, or about ``max_rows`` of them picked evenly by a hash of their id."""
    return rows.where(F.xxhash64(F.lit("sample"), F.col(id_column)) <= sample_limit(rows.count(), max_rows))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``doc_id, text, label`` of at most about ``max_rows`` of the ``docs`` that have a label.

    ``labels`` has ``doc_id`` and an integer ``label``; null labels are left out. The sample is
    drawn before the join, so it is small enough to be sent to every task.
    """
    picked = labels.where("label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    picked = bounded_sample(picked, "doc_id", max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
