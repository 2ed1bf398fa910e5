"""Change-feed operators: de-duplication, current state, versions and neighbours.

The feed is skewed: a test account or a runaway source can own a large share of the rows.
Nothing here partitions a busy customer's raw events by customer alone. Per-customer reductions are a ``max``
of a struct ordered by ``(changed_at, change_id)``. Spark sorts each task's rows by customer
and combines them before the shuffle, so a hot customer costs one partial row per task.
Neighbour lookups (previous or next event of a customer) split a busy customer's events into
time buckets first; see :func:`with_neighbour`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens import schema
from churnlens.functions import utc
from churnlens.session import tasks_for

UPSERT = "upsert"
DELETE = "delete"
VALID_OPS = [UPSERT, DELETE]
# A customer with fewer changes is no burden for one task, however small the feed.
BUSY_FROM = 1000


def dedupe(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``; copies of a change are equal, so any copy serves.

    Repeats are rare, so a map-side combine would shrink the shuffle by little. The rows are
    hash-partitioned on ``change_id`` first (the shuffle the de-duplication needs anyway, and
    one that no customer can skew), and both aggregate steps then run after it, spread over
    all shuffle partitions rather than over the few tasks that read the input.
    """
    return changes.repartition("change_id").dropDuplicates(["change_id"])


def snapshot_time() -> Column:
    return utc.instant(schema.SNAPSHOT_TIME)


def _record(df: DataFrame, columns: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in columns])


def as_versions(snapshot: DataFrame, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Snapshot rows and changes in one shape, ready to be reduced per customer.

    Columns: ``customerID, src`` (0 snapshot, 1 change), ``changed_at``, ``change_id``,
    ``op`` and ``rec`` (a struct of ``columns``). Snapshot rows sit at the snapshot time with
    no change_id and count as upserts. Only ``upsert`` and ``delete`` changes take part.
    """
    snap = snapshot.select(
        "customerID",
        F.lit(0).alias("src"),
        snapshot_time().alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(UPSERT).alias("op"),
        _record(snapshot, columns).alias("rec"),
    )
    chg = changes.where(F.col("op").isin(VALID_OPS)).select(
        "customerID",
        F.lit(1).alias("src"),
        "changed_at",
        "change_id",
        "op",
        _record(changes, columns).alias("rec"),
    )
    return snap.unionByName(chg)


def latest_struct(src: Column | None = None, *, among: Column | None = None, priority_changes: bool = True) -> Column:
    """``max`` over versions, ordered so the decisive version wins.

    Changes outrank the snapshot row (``src`` first), then ``changed_at``, then
    ``change_id``. ``among`` restricts the candidates to the versions for which it holds.
    """
    ordered = F.struct(
        *( [F.col("src")] if priority_changes else [] ),
        F.col("changed_at"),
        F.col("change_id"),
        F.col("op"),
        F.col("rec"),
    )
    return F.max(ordered if among is None else F.when(among, ordered))


def current_state(
    snapshot: DataFrame, changes: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Each customer's current record after the whole feed.

    Per customer the change with the latest ``changed_at`` (ties: larger change_id) decides:
    an upsert gives its record, a delete removes the customer; customers without changes
    keep their snapshot row. Repeated deliveries collapse inside the ``max``. One shuffle of
    the snapshot plus the feed on customerID, after map-side combining.
    """
    columns = list(columns) if columns is not None else schema.RECORD_COLUMNS
    versions = as_versions(snapshot, changes, columns)
    last = versions.groupBy("customerID").agg(latest_struct().alias("last"))
    return last.where(F.col("last.op") == F.lit(UPSERT)).select(
        "customerID", *[F.col(f"last.rec.{c}").alias(c) for c in columns]
    )


def latest_by_span(versions: DataFrame, instants: Sequence[str]) -> DataFrame:
    """Each customer's last version in every span between the ascending ``instants``: ``customerID`` and
    ``v0``, ``v1`` …, where ``v0`` reaches up to the first instant and also holds the snapshot row.

    Versions have to be sorted, so they are dealt out to as many tasks as their number asks for. Changes
    are first reduced within shares of a customer, because one task must not get all those of a busy one.
    """
    at, is_change = F.col("changed_at"), F.col("src") == 1
    span = F.when(~is_change | (at <= utc.instant(instants[0])), 0)
    for i, t in enumerate(instants[1:], 1):
        span = span.when(at <= utc.instant(t), i)
    versions = versions.withColumn("span", span)
    tasks = tasks_for(versions.sparkSession, versions.count())
    share = F.pmod(F.xxhash64("change_id"), F.lit(tasks))
    changes = versions.where(is_change).withColumn("share", share).repartition(tasks, "customerID", "share")
    changes = changes.groupBy("customerID", "share", "span").agg(latest_struct().alias("last"))
    few = versions.where(~is_change).unionByName(changes.select("customerID", "span", "last.*"))
    last = [latest_struct(among=F.col("span") == i).alias(f"v{i}") for i in range(len(instants))]
    return few.repartition(tasks, "customerID").groupBy("customerID").agg(*last)


def states_of(
    snapshot: DataFrame, changes: DataFrame, instants: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Each customer's deciding version at every instant: ``customerID`` and ``s0``, ``s1`` …

    One aggregate serves all instants, which must ascend: the state at an instant is the last version of
    the latest span before it that has any. A state is null before the customer's first version; after a
    delete its ``op`` says so.
    """
    spans = latest_by_span(as_versions(snapshot, changes, columns), instants)
    states = [F.coalesce(*[F.col(f"v{j}") for j in range(i, -1, -1)]).alias(f"s{i}") for i in range(len(instants))]
    return spans.select("customerID", *states)


def state_at_instants(
    snapshot: DataFrame,
    changes: DataFrame,
    instants: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Customers present at each instant, with ``columns`` of their record then.

    Columns: ``instant`` (timestamp), ``customerID`` and ``columns``.
    """
    states = [F.struct(utc.instant(t).alias("instant"), F.col(f"s{i}").alias("last")) for i, t in enumerate(instants)]
    stacked = states_of(snapshot, changes, instants, columns).select("customerID", F.inline(F.array(*states)))
    return stacked.where(F.col("last.op") == F.lit(UPSERT)).select(
        "instant", "customerID", *[F.col(f"last.rec.{c}").alias(c) for c in columns]
    )


def busy_customers(changes: DataFrame) -> list[str]:
    """Up to a thousand customers with the most changes, if those are many.

    Anyone else owns less than a thousandth of the feed, or few changes, so one task can have them all. The
    counts are estimates from a sketch of fixed size: they may only decide how work is dealt out.
    """
    top = changes.agg(F.expr("approx_top_k(customerID, 1000)").alias("top")).first().top
    return [r["item"] for r in top or [] if r["item"] is not None and r["count"] >= BUSY_FROM]


def with_neighbour(
    events: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column | None,
    direction: str = "previous",
    name: str = "nb",
) -> DataFrame:
    """Each distinct event with ``name``: the previous (or next) event of the same ``key`` in
    ``order`` as a struct of all its columns, null for the first (or last) event.

    Events that agree in ``key`` and ``order`` are copies of one event and count once. Events
    without a key or a bucket have no place in an order and are left out.

    A plain window partitioned by ``key`` would send all of a hot key's events to one task.
    Instead events are windowed within ``(key, bucket)`` where ``bucket`` is a coarse,
    order-preserving time slice (for example the hour of the event). The first event of a
    bucket takes the last event of the key's preceding non-empty bucket, found from a
    one-row-per-bucket summary, so the per-key window only ever sees one row per bucket. One
    shuffle on ``(key, bucket)`` serves the removal of copies, the window and the summary; all
    columns travel in the struct so that both uses of the shuffle need the same ones.

    Where no key has many events, most buckets hold a single one and the summary is as large as the
    events. ``bucket=None`` is for such keys: one shuffle on ``key`` and a plain window, with no summary.
    Their events are counted first, so that a task's share does not grow with the table.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction is 'previous' or 'next'")
    item = F.struct(*order, *[c for c in events.columns if c not in (*order, key)])
    shift = F.lag if direction == "previous" else F.lead
    if bucket is None:
        ev = events.where(F.col(key).isNotNull() & F.col(order[0]).isNotNull())
        ev = ev.repartition(tasks_for(ev.sparkSession, ev.count()), key).dropDuplicates([key, *order])
        return ev.withColumn(name, shift(item, 1).over(Window.partitionBy(key).orderBy(*order)))
    ev = events.withColumn("_bucket", bucket).where(F.col(key).isNotNull() & F.col("_bucket").isNotNull())
    ev = ev.repartition(key, "_bucket")
    ev = ev.dropDuplicates([key, "_bucket", *order])
    w_in = Window.partitionBy(key, "_bucket").orderBy(*order)

    edge = F.max(item) if direction == "previous" else F.min(item)
    summary = ev.groupBy(key, "_bucket").agg(edge.alias("_edge"))
    w_b = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.select(key, "_bucket", shift("_edge", 1).over(w_b).alias("_across"))

    joined = ev.withColumn("_in", shift(item, 1).over(w_in)).join(summary, [key, "_bucket"], "left")
    return joined.withColumn(name, F.coalesce("_in", "_across")).drop("_in", "_across", "_bucket")


def with_next_match(
    events: DataFrame, key: str, order: Sequence[str], bucket: Column | None, wanted: Column, name: str
) -> DataFrame:
    """Each event with ``name``: the first later event of the same ``key`` for which ``wanted`` holds, as
    a struct of all its columns, or null if none follows.

    Events must differ in ``key`` and ``order``. As in :func:`with_neighbour`, a window covers one
    ``(key, bucket)`` only, and a summary with one row per bucket leads on to later ones, so that no
    task has to hold all events of a busy key. Going backwards in time, the answer is the last match
    met so far, which takes one pass over a window. For keys with few events, ``bucket=None`` takes a plain
    window, which needs no shuffle if the events already lie by ``key``.
    """
    match = F.when(wanted, F.struct(*order, *[c for c in events.columns if c not in (*order, key)]))
    backwards = [F.desc(c) for c in order]
    if bucket is None:
        later = Window.partitionBy(key).orderBy(*backwards).rowsBetween(Window.unboundedPreceding, -1)
        return events.withColumn(name, F.last(match, True).over(later))
    ev = events.withColumns({"_bucket": bucket, "_match": match}).repartition(key, "_bucket")
    later = Window.partitionBy(key, "_bucket").orderBy(*backwards).rowsBetween(Window.unboundedPreceding, -1)
    later_buckets = Window.partitionBy(key).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    summary = ev.groupBy(key, "_bucket").agg(F.min("_match").alias("_first"))
    summary = summary.select(key, "_bucket", F.last("_first", True).over(later_buckets).alias("_across"))
    joined = ev.withColumn("_in", F.last("_match", True).over(later)).join(summary, [key, "_bucket"])
    return joined.withColumn(name, F.coalesce("_in", "_across")).drop("_in", "_across", "_bucket", "_match")


def with_earlier_max(
    events: DataFrame, key: str, order: Sequence[str], bucket: Column, value: str, name: str
) -> DataFrame:
    """Each event with ``name``: the largest ``value`` among the earlier events of the same ``key``, or
    null for the first one. Work is split as in :func:`with_neighbour`; buckets must not be null.

    The summary also compares whole events, ``value`` first, so that it needs the same columns as the
    window and both use one shuffle."""
    item = F.struct(value, *[c for c in events.columns if c not in (key, value)])
    ev = events.withColumn("_bucket", bucket).repartition(key, "_bucket")
    earlier = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier_buckets = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = ev.groupBy(key, "_bucket").agg(F.max(item)[value].alias("_max"))
    summary = summary.select(key, "_bucket", F.max("_max").over(earlier_buckets).alias("_across"))
    joined = ev.withColumn("_in", F.max(value).over(earlier)).join(summary, [key, "_bucket"])
    return joined.withColumn(name, F.greatest("_in", "_across")).drop("_in", "_across", "_bucket")


def hour_bucket(ts: Column) -> Column:
    """Order-preserving hourly slice of a timestamp, for :func:`with_neighbour`."""
    return F.date_trunc("hour", ts)
