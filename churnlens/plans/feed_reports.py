"""Jobs and reports over the change feed and the current state it produces.

The feed holds repeated deliveries (same ``change_id``), late arrivals and a few very busy
customers. Every job counts a change once; jobs that need a customer's latest record reduce
per customer with a map-side-combined ``max`` (see :mod:`churnlens.operators.changefeed`).
Jobs that keep a table write it under the session's shared folder and return it read back.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import schema
from churnlens.functions import exact, text, utc
from churnlens.operators import changefeed as cf
from churnlens.operators import rates
from churnlens.plans import snapshot_reports as snap
from churnlens.session import new_output_dir, table_dir
from churnlens.sources import sinks, tables
from churnlens.sources.growing_tables import GrowingTable
from churnlens.streaming import change_streams

MICROS = 1_000_000
# The change feed covers the time up to here.
FEED_END = "2026-07-01 00:00:00"


def _delay_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function("div", diff, F.lit(MICROS)).cast("bigint")


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.subscriber_changes(spark, data_dir)


# ---------------------------------------------------------------- delivery quality


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes delivered more than once, with the number of copies that arrived."""
    return (
        _changes(spark, data_dir)
        .groupBy("change_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("customerID").alias("customerID"))
        .where(F.col("copies") >= 2)
        .select("change_id", "customerID", "copies")
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that arrived more than one hour after they happened.

    The lateness filter runs before de-duplication, so only late rows are shuffled.
    """
    late = _changes(spark, data_dir).where(
        F.unix_micros("received_at") - F.unix_micros("changed_at") > F.lit(3600 * MICROS)
    )
    return cf.dedupe(late).select(
        "change_id",
        "customerID",
        "changed_at",
        "received_at",
        _delay_seconds(F.col("changed_at"), F.col("received_at")).alias("delay_seconds"),
    )


def weekly_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the change feed arrived, per week of arrival (Monday start, UTC).

    ``deliveries`` counts rows, ``changes`` the distinct change_ids among them, ``repeats``
    the extra copies (deliveries minus changes), ``late_deliveries`` the rows that arrived
    more than one hour after the change happened, and ``max_delay_seconds`` the longest
    delay in whole seconds. Rows are first combined per (week, change), a shuffle that one
    busy customer cannot skew, then per week; both steps combine map-side.
    """
    delay = _delay_seconds(F.col("changed_at"), F.col("received_at"))
    late = F.unix_micros("received_at") - F.unix_micros("changed_at") > F.lit(3600 * MICROS)
    rows = _changes(spark, data_dir).select(
        utc.week("received_at").alias("week_start"),
        "change_id",
        delay.alias("delay_s"),
        late.alias("is_late"),
    )
    per_change = rows.groupBy("week_start", "change_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if("is_late").alias("late"),
        F.max("delay_s").alias("max_delay"),
    )
    return per_change.groupBy("week_start").agg(
        F.sum("copies").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("changes"),
        F.sum(F.col("copies") - F.lit(1)).cast("bigint").alias("repeats"),
        F.sum("late").cast("bigint").alias("late_deliveries"),
        F.max("max_delay").alias("max_delay_seconds"),
    )


def top_changed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the most changes, to spot test accounts and runaway sources."""
    distinct = cf.dedupe(_changes(spark, data_dir).select("change_id", "customerID", "op", "changed_at"))
    per_customer = distinct.groupBy("customerID").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("op") == F.lit(cf.UPSERT)).alias("upserts"),
        F.count_if(F.col("op") == F.lit(cf.DELETE)).alias("deletes"),
        F.min("changed_at").alias("first_changed_at"),
        F.max("changed_at").alias("last_changed_at"),
    )
    return per_customer.orderBy(F.col("changes").desc(), F.col("customerID").asc()).limit(10)


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per arrival day.

    Every delivery counts, repeats included. The quantile sketch is merged across tasks, so
    a busy day is summarised without gathering its rows.
    """
    df = _changes(spark, data_dir).select(
        utc.day("received_at").alias("day"),
        _delay_seconds(F.col("changed_at"), F.col("received_at")).alias("delay_s"),
    )
    q = F.percentile_approx("delay_s", [0.5, 0.9, 0.99], 10000)
    out = df.groupBy("day").agg(F.count(F.lit(1)).alias("deliveries"), q.alias("q"))
    return out.select(
        "day",
        "deliveries",
        F.col("q")[0].cast("bigint").alias("p50_s"),
        F.col("q")[1].cast("bigint").alias("p90_s"),
        F.col("q")[2].cast("bigint").alias("p99_s"),
    )


def approx_distinct_changed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers changed per week (Monday start), with exact change counts.

    Repeated deliveries are collapsed first, by a shuffle on the change that
    spreads evenly even when one customer owns many changes. The per-week aggregate then
    keeps one HyperLogLog++ sketch (1% relative standard deviation, well within 5%) per task
    and week, so neither aggregate carries a sketch per change.
    """
    df = _changes(spark, data_dir).select(
        utc.week("changed_at").alias("week_start"), "change_id", "customerID"
    )
    # Copies of a change are equal, so the customer is part of the change's key.
    one_per_change = df.dropDuplicates(["week_start", "change_id", "customerID"])
    return one_per_change.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("changes"),
        F.approx_count_distinct("customerID", 0.01).alias("approx_customers"),
    )


def dedupe_change_feed_into(spark: SparkSession, changes: DataFrame, path: str) -> DataFrame:
    """Append the changes not yet in the de-duplicated feed at ``path``; return that table.

    The table is partitioned by the day of ``changed_at``; copies of a change share it, so
    the check for already-written ids only reads the days the input touches, listed from
    the raw input's ``changed_at`` column without waiting for the de-duplication.
    """
    day = utc.day("changed_at").alias("change_day")
    fresh = cf.dedupe(changes).select(*schema.CHANGE_COLUMNS, day)
    days = changes.select(utc.day("changed_at").alias("change_day"))
    sinks.append_new(spark, fresh, path, ["change_id"], partition_by=["change_day"], partitions_from=days)
    return spark.read.schema(schema.CHANGE_SCHEMA).parquet(path).select(*schema.CHANGE_COLUMNS)


def dedupe_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a copy of the feed with repeated deliveries removed, one row per change. A run adds
    the changes that no earlier one has written."""
    out = table_dir(spark, "dedupe_change_feed", data_dir)
    return dedupe_change_feed_into(spark, _changes(spark, data_dir), out)


# ---------------------------------------------------------------- current state


def current_state_of(
    spark: SparkSession, data_dir: str, columns: list[str] | None = None
) -> DataFrame:
    """The current record of every customer after the whole feed (lazy)."""
    columns = columns if columns is not None else schema.RECORD_COLUMNS
    snapshot = tables.subscribers(spark, data_dir).select("customerID", *columns)
    changes = _changes(spark, data_dir).select(*cf_meta(), *columns)
    return cf.current_state(snapshot, changes, columns)


def cf_meta() -> list[str]:
    return ["change_id", "customerID", "op", "changed_at", "received_at"]


def _snapshot_table_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where ``job`` keeps the table that starts from the present snapshot of ``data_dir``."""
    return os.path.join(table_dir(spark, job, data_dir), tables.snapshot_state(spark, data_dir))


def merge_subscriber_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the current-state table: the stored snapshot with all changes merged into it. A run
    merges the feed files that no earlier run has read, in whatever order they land."""

    def first(changes: DataFrame) -> DataFrame:
        return change_streams.merge_batch(change_streams.initial_state(tables.subscribers(spark, data_dir)), changes)

    def delta(present: DataFrame, arrived: DataFrame) -> DataFrame:
        return change_streams.decisive(change_streams.last_of_days(arrived))

    def fold(rows: DataFrame) -> DataFrame:
        return change_streams.decisive(change_streams.packed(rows))

    table = GrowingTable(spark, _snapshot_table_dir(spark, "current_state", data_dir), fold)
    return change_streams.current_view(table.update(tables.read_table(spark, data_dir, "subscriber_changes"), first, delta))


def current_churn_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per contract type over the current state."""
    df = text.normalize(current_state_of(spark, data_dir, ["Contract", "Churn"]), ["Contract", "Churn"])
    out = rates.rate_by(df, ["Contract"], snap.churned()).select(
        "Contract", "customers", "customers_churn", "churn_rate"
    )
    return out.orderBy(F.col("churn_rate").desc(), F.col("Contract").asc())


def current_dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline churn and lost-revenue figures over the current state."""
    df = text.normalize(current_state_of(spark, data_dir, ["MonthlyCharges", "Churn"]), ["Churn"])
    return snap.dashboard_kpis_of(df)


def current_revenue_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and monthly recurring revenue lost to cancellation, current state."""
    df = text.normalize(current_state_of(spark, data_dir, ["MonthlyCharges", "Churn"]), ["Churn"])
    return snap.revenue_loss_of(df)


def retention_campaign_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active month-to-month customers paying by electronic check, the riskiest group."""
    cols = ["tenure", "MonthlyCharges", "Contract", "PaymentMethod", "Churn"]
    df = text.normalize(current_state_of(spark, data_dir, cols), ["Contract", "PaymentMethod", "Churn"])
    active = ~F.coalesce(snap.churned(), F.lit(False))
    target = (
        active
        & (F.col("Contract") == F.lit("Month-to-month"))
        & (F.col("PaymentMethod") == F.lit("Electronic check"))
    )
    return df.where(target).select("customerID", "tenure", "MonthlyCharges")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers added, removed or changed between the snapshot and the current state.

    One aggregate over snapshot rows and changes gives both records of every customer.
    ``changed_columns`` counts the differing columns (null equals null, text exact).
    """
    columns = schema.RECORD_COLUMNS
    snapshot = tables.subscribers(spark, data_dir)
    versions = cf.as_versions(snapshot, _changes(spark, data_dir), columns)
    both = versions.groupBy("customerID").agg(
        F.max(F.when(F.col("src") == 0, F.col("rec"))).alias("before"),
        cf.latest_struct().alias("last"),
    )
    after = F.when(F.col("last.op") == F.lit(cf.UPSERT), F.col("last.rec"))
    both = both.select("customerID", "before", after.alias("after"))
    differing = sum(
        F.when(F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(0)).otherwise(F.lit(1))
        for c in columns
    )
    kind = (
        F.when(F.col("before").isNull() & F.col("after").isNotNull(), F.lit("added"))
        .when(F.col("before").isNotNull() & F.col("after").isNull(), F.lit("removed"))
        .when(F.col("before").isNotNull() & (differing > 0), F.lit("changed"))
    )
    return (
        both.select(
            "customerID",
            kind.alias("change_type"),
            F.when(kind == F.lit("changed"), differing).cast("int").alias("changed_columns"),
        ).where(F.col("change_type").isNotNull())
    )


# ---------------------------------------------------------------- validation


MISSING_CHECK = [
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
    *schema.ADDONS, "Contract", "PaperlessBilling", "PaymentMethod", "MonthlyCharges", "Churn",
]


def flag_invalid_changes(snapshot_keys: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes that break the subscriber table's rules, with the first rule broken, and
    when each arrived (``received_at``).

    A delete is of an unknown customer when the key is neither in the snapshot nor in an
    upsert at or before it. Repeated deliveries are removed last, among the few bad rows: they
    do not alter the first upsert per customer, a map-side-combined ``min``.
    """
    op = F.col("op")
    is_upsert = op == F.lit(cf.UPSERT)
    missing = F.greatest(*[F.col(c).isNull() for c in MISSING_CHECK])
    reason = (
        F.when(~op.isin(cf.VALID_OPS) | op.isNull(), F.lit("bad_op"))
        .when(is_upsert & missing, F.lit("missing_value"))
        .when(is_upsert & (F.col("MonthlyCharges") < 0), F.lit("negative_charge"))
    )
    row_rules = changes.select("change_id", "customerID", "op", reason.alias("reason"), "received_at").where(
        F.col("reason").isNotNull()
    )
    first_upsert = changes.where(is_upsert).groupBy("customerID").agg(
        F.min(F.struct("changed_at", "change_id")).alias("first_upsert")
    )
    unknown = (
        changes.where(op == F.lit(cf.DELETE))
        .select("change_id", "customerID", "op", "changed_at", "received_at")
        .join(snapshot_keys.select("customerID"), "customerID", "left_anti")
        .join(first_upsert, "customerID", "left")
        .where(F.col("first_upsert").isNull() | (F.col("first_upsert") > F.struct("changed_at", "change_id")))
        .select("change_id", "customerID", "op", F.lit("unknown_customer").alias("reason"), "received_at")
    )
    return cf.dedupe(row_rules.unionByName(unknown))


def invalid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the change-feed rows that break the table's rules, with the reason."""
    flagged = flag_invalid_changes(tables.subscribers(spark, data_dir), _changes(spark, data_dir))
    path = os.path.join(new_output_dir(spark, "invalid_changes"), "quarantine")
    sinks.replace_table(flagged.drop("received_at"), path)
    return spark.read.parquet(path)


def weekly_invalid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid changes per week of arrival (Monday start, UTC) and first broken rule, to
    watch rule breaks in the feed next to its delivery health."""
    flagged = flag_invalid_changes(tables.subscribers(spark, data_dir), _changes(spark, data_dir))
    return flagged.groupBy(
        utc.week("received_at").alias("week_start"), "reason"
    ).agg(F.count(F.lit(1)).alias("invalid_changes"))


# ---------------------------------------------------------------- history and trends

TREND_INSTANTS = [f"2026-{m:02d}-01 00:00:00" for m in range(2, 8)]


def monthly_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and churn rate of the state at the first instant of February to July 2026
    (reported against the previous month's last day)."""
    snapshot = tables.subscribers(spark, data_dir).select("customerID", "Churn")
    changes = _changes(spark, data_dir).select(*cf_meta(), "Churn")
    states = cf.state_at_instants(snapshot, changes, TREND_INSTANTS, ["Churn"])
    states = text.normalize(states, ["Churn"])
    out = states.groupBy("instant").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(snap.churned()).alias("churned")
    )
    return out.select(
        F.date_sub(utc.day("instant"), 1).alias("month_end"),
        "customers",
        "churned",
        exact.percent(F.col("churned"), F.col("customers")).alias("churn_rate"),
    ).orderBy("month_end")


MONTH_STARTS = ["2026-01-01 00:00:00", *TREND_INSTANTS]


def monthly_revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why recurring revenue changed each month from January to June 2026: new, returned and
    lost customers, and higher (``expansion``) or lower (``contraction``) bills of those who stayed.

    Opening plus new, returned and expansion, less contraction and lost, is closing revenue. All
    months come from one aggregate per customer and one over the customers.
    """
    columns = ["MonthlyCharges", "Churn"]
    snapshot = tables.subscribers(spark, data_dir).select("customerID", *columns)
    changes = _changes(spark, data_dir).select(*cf_meta(), *columns)
    states = cf.states_of(snapshot, changes, MONTH_STARTS, columns)
    at = []
    for i in range(len(MONTH_STARTS)):
        present = F.coalesce(F.col(f"s{i}.op") == F.lit(cf.UPSERT), F.lit(False))
        cancelled = text.matches(F.col(f"s{i}.rec.Churn"), "Yes", schema.CATEGORY_DOMAINS["Churn"])
        charge = F.coalesce(F.col(f"s{i}.rec.MonthlyCharges"), F.lit(0).cast("decimal(7,2)"))
        at.append(F.struct(
            present.alias("present"),
            (present & ~F.coalesce(cancelled, F.lit(False))).alias("active"),
            charge.alias("charge"),
        ).alias(f"t{i}"))
    states = states.select(*at)
    sums, months = [], []
    for i, start in enumerate(MONTH_STARTS[:-1]):
        was, stays, present = F.col(f"t{i}.active"), F.col(f"t{i + 1}.active"), F.col(f"t{i}.present")
        opening, closing = F.col(f"t{i}.charge"), F.col(f"t{i + 1}.charge")
        parts = {
            "opening_revenue": (was, opening),
            "new_revenue": (stays & ~present, closing),
            "returned_revenue": (stays & present & ~was, closing),
            "expansion": (was & stays & (closing > opening), closing - opening),
            "contraction": (was & stays & (closing < opening), opening - closing),
            "lost_revenue": (was & ~stays, opening),
            "closing_revenue": (stays, closing),
        }
        sums += [F.sum(F.when(cond, value)).alias(f"{name}_{i}") for name, (cond, value) in parts.items()]
        filled = [F.coalesce(F.col(f"{n}_{i}"), F.lit(0)).cast("decimal(38,2)").alias(n) for n in parts]
        months.append(F.struct(F.lit(start[:10]).cast("date").alias("month"), *filled))
    return states.agg(*sums).select(F.inline(F.array(*months)))


def _events_of(snapshot: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """Snapshot versions, upserts and deletes of every customer, repeated deliveries included."""
    versions = cf.as_versions(snapshot, changes, columns)
    return versions.select(
        "customerID", "src", "changed_at", "change_id", "op", *[F.col(f"rec.{c}").alias(c) for c in columns]
    )


def customer_events(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """The events of all customers with the given columns of their records."""
    return _events_of(tables.subscribers(spark, data_dir), _changes(spark, data_dir), columns)


def monthly_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who turned from active to cancelled each month, and the revenue they took.

    A cancellation is an upsert whose Churn matches Yes right after a version that did not;
    a delete ends a customer's sequence.
    """
    ev = text.normalize(customer_events(spark, data_dir, ["MonthlyCharges", "Churn"]), ["Churn"])
    ev = ev.withColumn("churned", F.coalesce(snap.churned(), F.lit(False)))
    ev = cf.with_neighbour(
        ev, "customerID", ["changed_at", "change_id"], cf.hour_bucket(F.col("changed_at")), "previous", "prev"
    )
    cancel = (
        (F.col("src") == 1)
        & (F.col("op") == F.lit(cf.UPSERT))
        & F.col("churned")
        & F.col("prev").isNotNull()
        & (F.col("prev.op") == F.lit(cf.UPSERT))
        & ~F.col("prev.churned")
    )
    return (
        ev.where(cancel)
        .groupBy(utc.month("changed_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("cancellations"),
            F.sum("MonthlyCharges").cast(rates.MONEY).alias("lost_revenue"),
        )
        .orderBy("month")
    )


def contract_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers move between contract types from one version of their record to the next."""
    domains = text.domains_from_table(tables.known_values(spark, data_dir))
    ev = text.normalize(customer_events(spark, data_dir, ["Contract"]), ["Contract"], domains)
    ev = cf.with_neighbour(
        ev, "customerID", ["changed_at", "change_id"], cf.hour_bucket(F.col("changed_at")), "previous", "prev"
    )
    moved = (
        (F.col("op") == F.lit(cf.UPSERT))
        & F.col("prev").isNotNull()
        & (F.col("prev.op") == F.lit(cf.UPSERT))
        & ~F.col("prev.Contract").eqNullSafe(F.col("Contract"))
    )
    return (
        ev.where(moved)
        .groupBy(F.col("prev.Contract").alias("from_contract"), F.col("Contract").alias("to_contract"))
        .agg(
            F.count(F.lit(1)).alias("transitions"),
            F.count_distinct("customerID").alias("customers"),
        )
    )


HISTORY_COLUMNS = ["Contract", "MonthlyCharges", "Churn"]


def with_valid_to(events: DataFrame) -> DataFrame:
    """Each distinct event with ``valid_to``: when the customer's next event happened, null for
    the last one."""
    nxt = cf.with_neighbour(
        events, "customerID", ["changed_at", "change_id"], cf.hour_bucket(F.col("changed_at")), "next", "nxt"
    )
    return nxt.withColumn("valid_to", F.col("nxt.changed_at")).drop("nxt")


def changed_spans(history: DataFrame, arrived: DataFrame) -> DataFrame:
    """The ``arrived`` events with ``valid_to``, and the events of ``history`` whose ``valid_to`` they change.

    Only the events of customers with an arrival are ordered anew.
    """
    touched = arrived.select("customerID").distinct()
    known = history.join(touched, "customerID", "left_semi")
    spans = with_valid_to(known.select(*arrived.columns).unionByName(arrived))
    place = ["customerID", "src", "changed_at", "change_id"]
    same = [spans[c].eqNullSafe(known[c]) for c in [*place, "valid_to"]]
    return spans.join(known, same, "left_anti")


def earliest_ends(rows: DataFrame) -> DataFrame:
    """Each event once, with the earliest of its ends: a version's span only ever gets shorter."""
    return rows.groupBy(*[c for c in rows.columns if c != "valid_to"]).agg(F.min("valid_to").alias("valid_to"))


def change_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the slowly changing history: every version of each customer's record with the span
    it was valid. A run merges the feed files that no earlier run has read, in whatever order they land.

    The stored table also holds the deletes, because a late version may end at one.
    """
    snapshot = tables.subscribers(spark, data_dir)

    def first(changes: DataFrame) -> DataFrame:
        return with_valid_to(_events_of(snapshot, changes, HISTORY_COLUMNS))

    def delta(present: DataFrame, arrived: DataFrame) -> DataFrame:
        return changed_spans(present, _events_of(snapshot.limit(0), arrived, HISTORY_COLUMNS))

    table = GrowingTable(spark, _snapshot_table_dir(spark, "change_history", data_dir), earliest_ends)
    history = table.update(tables.read_table(spark, data_dir, "subscriber_changes"), first, delta)
    return history.where(F.col("op") == F.lit(cf.UPSERT)).select(
        "customerID",
        "change_id",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *HISTORY_COLUMNS,
    )
