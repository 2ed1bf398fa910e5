"""Structured Streaming jobs over the change feed.

Both jobs read change files as they land in a folder (``readStream`` over Parquet) and
process each micro-batch with ``foreachBatch``. Spark's checkpoint records which files
each batch held, so after a stop the unfinished batch is replayed with the same files. The
batch handlers are written to be replayed: every write is keyed by the batch id and
replaces what an interrupted attempt left, so nothing is lost or applied twice.

``current_state`` keeps the current-state table as a compacted base plus one delta per
batch. A batch writes only its own changes (``delta/batch=<b>``), so its cost follows the
batch, not the table. Every ``compact_every`` batches the deltas are folded into a new base
(``base/v=<n>``, holding everything before batch ``n``). Both hold, per customer, the last
applied change and its time, deletes included as tombstones, so a late change older than
one already applied loses, and a late upsert cannot revive a deleted customer. Readers fold
the deltas newer than the base on the fly with the same per-customer ``max``.

``daily_churn_events`` adds each batch's changes to a stored table by day and counts the days
that the batch touched anew. Repeated deliveries, replayed batches included, count once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens import schema
from churnlens.functions import text, utc
from churnlens.operators import changefeed as cf
from churnlens.session import tasks_for
from churnlens.sources import sinks

STATE_META = ["src", "changed_at", "change_id", "op"]


def read_changes_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The change files in ``landing_dir`` as a stream, oldest file first."""
    return (
        spark.readStream.schema(schema.CHANGE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


# ---------------------------------------------------------------- current state


def initial_state(snapshot: DataFrame) -> DataFrame:
    """The snapshot in state form: every row a version at the snapshot time."""
    return snapshot.select(
        "customerID",
        F.lit(0).alias("src"),
        cf.snapshot_time().alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(cf.UPSERT).alias("op"),
        *schema.RECORD_COLUMNS,
    )


def state_rows(changes: DataFrame) -> DataFrame:
    """Valid changes in state form: key, ``STATE_META`` and a ``rec`` struct."""
    cols = schema.RECORD_COLUMNS
    return changes.where(F.col("op").isin(cf.VALID_OPS)).select(
        "customerID",
        F.lit(1).alias("src"),
        "changed_at",
        "change_id",
        "op",
        F.struct(*[F.col(c) for c in cols]).alias("rec"),
    )


def last_of_days(changes: DataFrame) -> DataFrame:
    """Valid changes in state form, only the last one of each customer and day.

    So no customer, however busy, has many rows left. The changes are dealt out by customer and day,
    in shares that don't grow with the feed.
    """
    rows = state_rows(changes).withColumn("day", utc.day("changed_at"))
    tasks = tasks_for(rows.sparkSession, rows.count())
    last = rows.repartition(tasks, "customerID", "day").groupBy("customerID", "day").agg(cf.latest_struct().alias("last"))
    return last.select("customerID", "last.*")


def decisive(packed: DataFrame) -> DataFrame:
    """Per customer, the decisive row among state rows with a ``rec`` struct, in plain columns.

    Records are wide and have to be sorted, so they are dealt out to as many tasks as their number
    asks for. A customer's rows must be few; see :func:`last_of_days`.
    """
    cols = schema.RECORD_COLUMNS
    tasks = tasks_for(packed.sparkSession, packed.count())
    last = packed.repartition(tasks, "customerID").groupBy("customerID").agg(cf.latest_struct().alias("last"))
    return last.select(
        "customerID",
        *[F.col(f"last.{m}").alias(m) for m in STATE_META],
        *[F.col(f"last.rec.{c}").alias(c) for c in cols],
    )


def packed(state: DataFrame) -> DataFrame:
    """State rows with their record in a ``rec`` struct."""
    return state.select(
        "customerID", *STATE_META, F.struct(*[F.col(c) for c in schema.RECORD_COLUMNS]).alias("rec")
    )


def merge_batch(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a batch of changes to a state table; keeps tombstones and change times."""
    return decisive(packed(state).unionByName(last_of_days(changes)))


def current_view(state: DataFrame) -> DataFrame:
    """The current-state table: customers whose last applied change is not a delete."""
    return state.where(F.col("op") == F.lit(cf.UPSERT)).select(*schema.SUBSCRIBER_COLUMNS)


def _base_root(state_root: str) -> str:
    return os.path.join(state_root, "base")


def _delta_root(state_root: str) -> str:
    return os.path.join(state_root, "delta")


def state_through(
    spark: SparkSession, state_root: str, last_batch: int | None = None, from_older_base: bool = False
) -> DataFrame:
    """The state after every batch up to ``last_batch`` (all batches when None): the newest
    base at or before it, with the deltas after that base folded in. ``from_older_base``
    skips a base made exactly after ``last_batch``, for rebuilding that base itself."""
    bound = None if last_batch is None else last_batch + 1
    limit = None if bound is None else (bound if from_older_base else bound + 1)
    base_version = sinks.latest_version(spark, _base_root(state_root), before=limit)
    if base_version is None:
        raise ValueError(f"no committed state under {state_root}")
    base = spark.read.parquet(sinks.version_path(_base_root(state_root), base_version))
    names = [n for n in sinks.list_children(spark, _delta_root(state_root)) if n.startswith("batch=")]
    batches = [int(n.removeprefix("batch=")) for n in names]
    newer = any(base_version <= b and (bound is None or b < bound) for b in batches)
    deltas = sinks.read_if_present(spark, _delta_root(state_root)) if newer else None
    if deltas is None:
        return base  # a folded base has one row per customer, so nothing is left to merge
    deltas = deltas.where(F.col("batch") >= F.lit(base_version))
    if bound is not None:
        deltas = deltas.where(F.col("batch") < F.lit(bound))
    return decisive(packed(base).unionByName(deltas.drop("batch")))


def read_current_state(spark: SparkSession, state_root: str) -> DataFrame:
    return current_view(state_through(spark, state_root))


def start_current_state_stream(
    spark: SparkSession,
    landing_dir: str,
    snapshot: DataFrame,
    state_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    compact_every: int = 10,
) -> StreamingQuery:
    """Start merging landed change files into the current-state table at ``state_root``.

    Base version 0 is the snapshot, written once. Batch ``b`` writes its customers' last valid changes
    of each day as ``delta/batch=<b>`` (a replay rewrites the same folder); after every ``compact_every``
    batches the base is rebuilt as ``base/v=<b + 1>``. Repeated deliveries collapse in the
    per-customer ``max``, within a batch and across batches.
    """
    if sinks.latest_version(spark, _base_root(state_root)) is None:
        sinks.write_version(initial_state(snapshot), _base_root(state_root), 0)

    def handle(batch: DataFrame, batch_id: int) -> None:
        delta = last_of_days(batch)
        delta.write.mode("overwrite").parquet(os.path.join(_delta_root(state_root), f"batch={batch_id}"))
        if (batch_id + 1) % compact_every == 0:
            folded = state_through(spark, state_root, batch_id, from_older_base=True)
            sinks.write_version(folded, _base_root(state_root), batch_id + 1)

    writer = (
        read_changes_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- daily events


DAILY_COLUMNS = ["changes", "upserts", "deletes", "cancellations", "customers"]
DAILY_SCHEMA = "day date, changes bigint, upserts bigint, deletes bigint, cancellations bigint, customers bigint"
DAY_CHANGES_SCHEMA = "change_id bigint, customerID string, op string, is_cancel boolean, day date"


def day_changes(changes: DataFrame) -> DataFrame:
    """What the daily counts need of each change, with the UTC day it happened."""
    cancel = (F.col("op") == F.lit(cf.UPSERT)) & text.matches("Churn", "Yes", schema.CATEGORY_DOMAINS["Churn"])
    return changes.select(
        "change_id", "customerID", "op", F.coalesce(cancel, F.lit(False)).alias("is_cancel"),
        utc.day("changed_at").alias("day"),
    )


def count_days(changes: DataFrame) -> DataFrame:
    """Daily counts of the rows of :func:`day_changes`, each change counted once."""
    return changes.dropDuplicates(["day", "change_id"]).groupBy("day").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("op") == F.lit(cf.UPSERT)).alias("upserts"),
        F.count_if(F.col("op") == F.lit(cf.DELETE)).alias("deletes"),
        F.count_if("is_cancel").alias("cancellations"),
        F.count_distinct("customerID").alias("customers"),
    )


def start_daily_events_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping per-day change counts (by day of ``changed_at``) as files land.

    Batch ``b`` appends its changes to ``out_dir/changes``, partitioned by day, and writes
    ``out_dir/daily/v=<b + 1>``: the newest version at or before ``b`` with the touched days
    counted anew. So a batch's work follows the days it touches, nothing is kept in the state
    store, and a late change always finds its day.
    """
    daily_root = os.path.join(out_dir, "daily")
    changes_path = os.path.join(out_dir, "changes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = day_changes(batch)
        sinks.clustered(fresh, ["day"]).write.mode("append").partitionBy("day").parquet(changes_path)
        stored = spark.read.schema(DAY_CHANGES_SCHEMA).parquet(changes_path)
        counted = count_days(sinks.in_partitions_of(stored, fresh, ["day"]))
        target = batch_id + 1
        base_version = sinks.latest_version(spark, daily_root, before=target)
        if base_version is not None:
            base = spark.read.schema(DAILY_SCHEMA).parquet(sinks.version_path(daily_root, base_version))
            counted = counted.unionByName(base.join(fresh.select("day").distinct(), "day", "left_anti"))
        sinks.write_version(counted.coalesce(1), daily_root, target)

    writer = (
        read_changes_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest committed daily table."""
    daily_root = os.path.join(out_dir, "daily")
    latest = sinks.latest_version(spark, daily_root)
    if latest is None:
        return spark.createDataFrame([], DAILY_SCHEMA)
    daily = spark.read.parquet(sinks.version_path(daily_root, latest))
    return daily.select(F.col("day").cast("date").alias("day"), *DAILY_COLUMNS)
