"""Alerts while the change feed streams in: a customer enters the group that cancels most.

At risk are active customers with a monthly contract who pay by electronic check. Each micro-batch
compares its changes, in order of arrival, with what was known of their customers before, and writes
the alerts they raise to a folder of its own. It also writes the latest change of every customer it touched, which
is what later batches start from. A batch that is done again after a stop replaces its own folders, so no
alert is lost or raised twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens import schema
from churnlens.functions import text, utc
from churnlens.operators import changefeed as cf
from churnlens.sources import sinks
from churnlens.streaming.change_streams import read_changes_stream

ALERT_COLUMNS = ["change_id", "customerID", "received_at", "tenure", "MonthlyCharges"]
ALERT_SCHEMA = "change_id bigint, customerID string, received_at timestamp, tenure int, MonthlyCharges decimal(7,2)"
# A customer's latest change: changes outrank the snapshot (src 0), then the time and number of the change decide.
STATE_SCHEMA = "customerID string, last struct<src: int, changed_at: timestamp, change_id: bigint, at_risk: boolean>"


def at_risk() -> Column:
    """Whether a record is that of an active customer with a monthly contract and electronic check."""
    def is_(column: str, value: str) -> Column:
        return F.coalesce(text.matches(column, value, schema.CATEGORY_DOMAINS[column]), F.lit(False))
    return is_("Contract", "Month-to-month") & is_("PaymentMethod", "Electronic check") & ~is_("Churn", "Yes")


def _last(src: int, changed_at: Column, change_id: Column, risk: Column) -> Column:
    return F.struct(
        F.lit(src).alias("src"), changed_at.cast("timestamp").alias("changed_at"),
        change_id.cast("bigint").alias("change_id"), risk.alias("at_risk"),
    ).alias("last")


def raised_alerts(known: DataFrame, arrived: DataFrame) -> DataFrame:
    """The rows of ``arrived`` that turn their customer from not at risk, or unknown, to at risk.

    ``known`` has the state of the customers before. A change counts only if it is later than all that
    arrived before it, which also leaves out repeated deliveries. What was known is looked up only for the
    rows that pass this test within ``arrived``.
    """
    hour = F.coalesce(cf.hour_bucket(F.col("received_at")), utc.instant("1970-01-01 00:00:00"))
    rows = cf.with_earlier_max(arrived, "customerID", ["received_at", "change_id"], hour, "last", "earlier")
    latest = F.col("earlier").isNull() | (F.col("last") > F.col("earlier"))
    rows = rows.where(F.col("change_id").isNotNull() & F.col("last.at_risk") & latest)
    rows = rows.join(known.select("customerID", F.col("last").alias("known")), "customerID", "left")
    rows = rows.withColumn("before", F.greatest("earlier", "known"))
    enters = F.col("before").isNull() | ((F.col("last") > F.col("before")) & ~F.col("before.at_risk"))
    return rows.where(enters).select(*ALERT_COLUMNS)


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customerID").agg(F.max("last").alias("last"))


def _state_rows(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """State rows from before batch ``batch_id``: the newest base at or before it and the deltas since."""
    base = sinks.latest_version(spark, f"{root}/base", before=batch_id + 1)
    rows = spark.read.schema(STATE_SCHEMA).parquet(sinks.version_path(f"{root}/base", base))
    if not sinks.exists(spark, f"{root}/delta"):
        return rows
    deltas = spark.read.schema(f"{STATE_SCHEMA}, batch bigint").parquet(f"{root}/delta")
    return rows.unionByName(deltas.where((F.col("batch") >= base) & (F.col("batch") < batch_id)).drop("batch"))


def start_retention_alerts_stream(
    spark: SparkSession,
    landing_dir: str,
    snapshot: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    compact_every: int = 10,
) -> StreamingQuery:
    """Start raising alerts for change files as they land, from the customers of ``snapshot`` on.

    Files have to land in order of arrival: no change may have arrived before those of an earlier
    batch. Within a batch any order will do. :func:`read_alerts` gives the alerts raised so far.
    """
    state = f"{out_dir}/state"
    if sinks.latest_version(spark, f"{state}/base") is None:
        none = F.lit(None)
        sinks.write_version(snapshot.select("customerID", _last(0, none, none, at_risk())), f"{state}/base", 0)

    def handle(batch: DataFrame, batch_id: int) -> None:
        risk = (F.col("op") == F.lit(cf.UPSERT)) & at_risk()
        valid = batch.where(F.col("op").isin(cf.VALID_OPS))
        arrived = valid.select(*ALERT_COLUMNS, _last(1, F.col("changed_at"), F.col("change_id"), risk))
        delta = f"{state}/delta/batch={batch_id}"
        _latest(arrived).write.mode("overwrite").parquet(delta)
        # The stored rows name the batch's customers, so it isn't read again for that.
        touched = spark.read.schema(STATE_SCHEMA).parquet(delta)
        before = _state_rows(spark, state, batch_id)
        known = _latest(before.join(touched.select("customerID"), "customerID", "left_semi"))
        raised_alerts(known, arrived).write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            sinks.write_version(_latest(before.unionByName(touched)), f"{state}/base", batch_id + 1)

    writer = (
        read_changes_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts raised so far, one row per change that raised one."""
    if not sinks.exists(spark, f"{out_dir}/alerts"):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out_dir}/alerts").select(*ALERT_COLUMNS)
