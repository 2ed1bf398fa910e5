"""Exact de-duplication by radix partitioning on the bytes of the texts.

Texts are split by their leading bytes, the groups that still hold several texts by the bytes
after those, and so on, until a group is a single text or its texts have ended together. Only
bytes are compared, so equality rests on no digest. A digit is a run of bytes and each round's
is :data:`GROWTH` times as long as the last, so a text of n bytes needs about log(n) rounds.

Groups are counted within each task before anything is shuffled, so a text with very many
copies costs one row per task. Most texts stand alone after the first digit and are never
looked at again; only the rest is written down and split further.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.sources.working_tables import WorkingTables

FIRST_DIGIT_BYTES = 128
GROWTH = 8
NO_ID = -(1 << 63)


def mark_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with ``keep_id``, ``group_size`` and ``kept``.

    ``group_size`` counts the rows with exactly this text and ``keep_id`` is their largest id.
    Exactly one row of each text is kept: one with the largest id. Rows whose ids are equal or
    all null tie, and any one of them stays. A null text counts as empty. Texts may have any
    length; an empty table gives an empty result. The struct keeps input columns apart from the
    added ones, whatever their names.
    """
    tables = WorkingTables(docs.sparkSession, "exact-duplicates")
    row_id = F.col(f"row.`{id_column}`").cast("long")
    text = F.encode(F.coalesce(F.col(f"row.`{text_column}`"), F.lit("")), "utf-8")

    def digit(offset: int, width: int) -> Column:
        return F.substring(text, offset + 1, width)

    rows = docs.select(F.struct("*").alias("row")).withColumn("digit", digit(0, FIRST_DIGIT_BYTES))
    shared = tables.store(rows.groupBy("digit").count().where("count > 1").select("digit"))
    single = rows.join(shared, "digit", "left_anti")
    settled = [single.select("row", row_id.alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))]
    active = rows.join(shared, "digit", "left_semi").select(
        "row", F.monotonically_increasing_id().alias("place"), F.lit(0).cast("long").alias("part")
    )
    active, offset, width = tables.store(active), 0, FIRST_DIGIT_BYTES
    while not active.isEmpty():
        split = active.withColumn("digit", digit(offset, width))
        order = F.coalesce(row_id, F.lit(NO_ID))
        parts = tables.store(
            split.groupBy("part", "digit").agg(
                F.count("*").alias("group_size"),
                F.max(row_id).alias("keep_id"),
                F.max_by("place", order).alias("stays"),
                F.min("place").alias("next"),
            )
        )
        ended = (F.col("group_size") == 1) | (F.octet_length("digit") < width)
        found = tables.store(
            split.join(parts, ["part", "digit"]).select(
                "row", "place", F.col("next").alias("part"), "keep_id", "group_size",
                (F.col("place") == F.col("stays")).alias("kept"), ended.alias("ended"),
            )
        )
        tables.drop(parts)
        settled.append(found.where("ended").select("row", "keep_id", "group_size", "kept"))
        active = found.where("not ended").select("row", "place", "part")
        offset, width = offset + width, width * GROWTH
    return reduce(DataFrame.union, settled)


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` with one row for each distinct text, chosen as by :func:`mark_duplicates`."""
    return mark_duplicates(docs, id_column, text_column).where("kept").select("row.*")
