"""Change-feed operators against brute-force Python over small hand-built feeds.

The feeds mix the awkward cases: repeated deliveries, ties on changed_at, a delete followed by
a new upsert, deletes of customers that never existed, rows out of order and one customer
holding most of the rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from churnlens import session
from churnlens.operators import changefeed as cf

T0 = datetime(2026, 1, 1)
SNAP_SCHEMA = "customerID string, Contract string, MonthlyCharges int"
FEED_SCHEMA = "change_id long, customerID string, op string, changed_at timestamp, Contract string, MonthlyCharges int"


def make_feed(seed: int):
    rng = random.Random(seed)
    snapshot = [(f"C{i}", rng.choice(["Month-to-month", "One year"]), rng.randint(10, 90)) for i in range(12)]
    feed = []
    cid = 0
    for _ in range(120):
        cid += 1
        who = "HOT" if rng.random() < 0.4 else f"C{rng.randint(0, 15)}"
        op = "delete" if rng.random() < 0.2 else "upsert"
        at = T0 + timedelta(hours=rng.randint(0, 200))
        rec = (None, None) if op == "delete" else (rng.choice(["Month-to-month", "Two year", "two YEAR"]), rng.randint(10, 90))
        feed.append((cid, who, op, at, *rec))
    feed += rng.sample(feed, 15)  # repeated deliveries
    rng.shuffle(feed)
    return snapshot, feed


def brute_current(snapshot, feed):
    state = {k: (c, m) for k, c, m in snapshot}
    latest = {}
    for row in {r[0]: r for r in feed}.values():
        key = (row[3], row[0])
        if row[1] not in latest or key > latest[row[1]][0]:
            latest[row[1]] = (key, row)
    for who, (_, row) in latest.items():
        if row[2] == "delete":
            state.pop(who, None)
        else:
            state[who] = (row[4], row[5])
    return sorted((k, *v) for k, v in state.items())


def test_current_state_matches_brute_force(spark):
    for seed in range(3):
        snapshot, feed = make_feed(seed)
        snap_df = spark.createDataFrame(snapshot, SNAP_SCHEMA)
        feed_df = spark.createDataFrame(feed, FEED_SCHEMA)
        got = cf.current_state(snap_df, feed_df, ["Contract", "MonthlyCharges"])
        assert sorted(tuple(r) for r in got.collect()) == brute_current(snapshot, feed)


def test_current_state_ignores_arrival_order_and_is_idempotent(spark):
    snapshot, feed = make_feed(7)
    snap_df = spark.createDataFrame(snapshot, SNAP_SCHEMA)
    a = cf.current_state(snap_df, spark.createDataFrame(feed, FEED_SCHEMA), ["Contract", "MonthlyCharges"])
    shuffled = list(feed)
    random.Random(1).shuffle(shuffled)
    b = cf.current_state(
        snap_df, spark.createDataFrame(shuffled, FEED_SCHEMA).repartition(5), ["Contract", "MonthlyCharges"]
    )
    again = cf.current_state(a, spark.createDataFrame(feed, FEED_SCHEMA), ["Contract", "MonthlyCharges"])
    rows = sorted(tuple(r) for r in a.collect())
    assert rows == sorted(tuple(r) for r in b.collect())
    assert rows == sorted(tuple(r) for r in again.collect())


def test_tie_on_changed_at_goes_to_larger_change_id(spark):
    snap = spark.createDataFrame([("A", "One year", 1)], SNAP_SCHEMA)
    feed = spark.createDataFrame(
        [(2, "A", "delete", T0 + timedelta(hours=1), None, None), (1, "A", "upsert", T0 + timedelta(hours=1), "Two year", 5),
         (3, "B", "upsert", T0, "Two year", 7), (4, "B", "delete", T0, None, None)],
        FEED_SCHEMA,
    )
    assert cf.current_state(snap, feed, ["Contract", "MonthlyCharges"]).collect() == []


def test_state_at_instants_matches_brute_force(spark):
    snapshot, feed = make_feed(3)
    instants = ["2026-01-03 00:00:00", "2026-01-06 00:00:00", "2026-02-01 00:00:00"]
    got = cf.state_at_instants(
        spark.createDataFrame(snapshot, SNAP_SCHEMA), spark.createDataFrame(feed, FEED_SCHEMA), instants,
        ["Contract", "MonthlyCharges"],
    ).collect()
    for t in instants:
        cut = datetime.fromisoformat(t)
        want = brute_current(snapshot, [r for r in feed if r[3] <= cut])
        have = sorted((r["customerID"], r["Contract"], r["MonthlyCharges"]) for r in got if r["instant"] == cut)
        assert have == want


def test_a_version_is_kept_for_one_span_only(spark):
    snapshot, feed = make_feed(4)
    instants = ["2026-01-03 00:00:00", "2026-01-06 00:00:00", "2026-02-01 00:00:00"]
    versions = cf.as_versions(
        spark.createDataFrame(snapshot, SNAP_SCHEMA), spark.createDataFrame(feed, FEED_SCHEMA), ["Contract", "MonthlyCharges"]
    )
    rows = cf.latest_by_span(versions, instants).collect()
    assert {r.customerID for r in rows} == {r[0] for r in snapshot} | {r[1] for r in feed}
    bounds = [datetime.min, *map(datetime.fromisoformat, instants)]
    for r in rows:
        for i, last in enumerate((r.v0, r.v1, r.v2)):
            own = [(c[3], c[0]) for c in feed if c[1] == r.customerID and bounds[i] < c[3] <= bounds[i + 1]]
            if own:
                assert (last.changed_at, last.change_id) == max(own)
            else:
                assert last is None or (i == 0 and last.src == 0)


def test_versions_are_reduced_in_shares_by_their_number(spark, monkeypatch):
    snapshot, feed = make_feed(6)
    columns = ["Contract", "MonthlyCharges"]
    versions = cf.as_versions(spark.createDataFrame(snapshot, SNAP_SCHEMA), spark.createDataFrame(feed, FEED_SCHEMA), columns)
    reduced = lambda: cf.latest_by_span(versions, ["2026-01-03 00:00:00", "2026-02-01 00:00:00"])
    whole = sorted(map(repr, reduced().collect()))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)
    assert reduced().rdd.getNumPartitions() == -(-(len(snapshot) + len(feed)) // 2)
    assert sorted(map(repr, reduced().collect())) == whole


def test_a_customer_without_changes_has_one_record_for_all_months(spark):
    snapshot = spark.createDataFrame([("A", "One year", 20)], SNAP_SCHEMA)
    none = spark.createDataFrame([], FEED_SCHEMA)
    months = [f"2026-{m:02d}-01 00:00:00" for m in range(2, 8)]
    spans = cf.latest_by_span(cf.as_versions(snapshot, none, ["Contract"]), months).drop("customerID").first()
    assert [v is not None for v in spans] == [True] + [False] * 5
    assert cf.state_at_instants(snapshot, none, months, ["Contract"]).where("Contract = 'One year'").count() == 6


def test_neighbour_lookup_equals_a_plain_window(spark):
    snapshot, feed = make_feed(5)
    events = spark.createDataFrame(feed, FEED_SCHEMA).select("change_id", "customerID", "changed_at", "op")
    w = Window.partitionBy("customerID").orderBy("changed_at", "change_id")
    item = F.struct("changed_at", "change_id", "op")
    key = lambda df: sorted((r["change_id"], None if r["nb"] is None else tuple(r["nb"])) for r in df.collect())
    for direction, shift in [("previous", F.lag), ("next", F.lead)]:
        want = key(events.dropDuplicates(["change_id"]).withColumn("nb", shift(item).over(w)))
        # A coarse bucket (several days) exercises the bridge between buckets.
        for bucket in (cf.hour_bucket(F.col("changed_at")), F.date_trunc("week", "changed_at")):
            assert key(cf.with_neighbour(events, "customerID", ["changed_at", "change_id"], bucket, direction)) == want


def test_customers_with_few_events_need_one_shuffle_and_give_the_same(spark):
    """The events are made up, with repeated rows, a customer without an id and a change without a time."""
    feed = [*make_feed(7)[1], (901, None, "upsert", datetime(2026, 1, 2), "One year", 5), (902, "C1", "upsert", None, "One year", 5)]
    events = spark.createDataFrame(feed, FEED_SCHEMA).select("change_id", "customerID", "changed_at", "op")
    order, hour = ["changed_at", "change_id"], cf.hour_bucket(F.col("changed_at"))

    def placed(bucket, direction):
        found = cf.with_neighbour(events, "customerID", order, bucket, direction)
        found = cf.with_next_match(found, "customerID", order, bucket, F.col("op") == "delete", "end")
        return found.select("customerID", *order, "nb", "end")

    for direction in ("previous", "next"):
        whole, split = placed(None, direction), placed(hour, direction)
        assert whole._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
        assert sorted(map(repr, whole.collect())) == sorted(map(repr, split.collect()))


def test_only_customers_with_many_changes_are_busy(spark, monkeypatch):
    ids = ["A"] * 50 + ["B"] * 20 + [None] * 40 + [f"C{i}" for i in range(30)]
    changes = spark.createDataFrame([(i,) for i in ids], "customerID string")
    assert cf.busy_customers(changes) == []
    monkeypatch.setattr(cf, "BUSY_FROM", 20)
    assert cf.busy_customers(changes) == ["A", "B"]
    assert cf.busy_customers(changes.limit(0)) == []


def test_the_earlier_maximum_shuffles_events_once(spark):
    events = spark.createDataFrame(make_feed(8)[1], FEED_SCHEMA).dropDuplicates(["change_id"])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows what is used again
    try:
        found = cf.with_earlier_max(events, "customerID", ["changed_at", "change_id"], cf.hour_bucket(F.col("changed_at")), "MonthlyCharges", "most")
        assert found._jdf.queryExecution().executedPlan().toString().count("ReusedExchange") == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    earlier = Window.partitionBy("customerID").orderBy("changed_at", "change_id").rowsBetween(Window.unboundedPreceding, -1)
    want = events.withColumn("most", F.max("MonthlyCharges").over(earlier))
    assert sorted((r.change_id, r.most) for r in found.collect()) == sorted((r.change_id, r.most) for r in want.collect())


def test_plain_windows_get_shares_by_the_number_of_events(spark, monkeypatch):
    events = spark.createDataFrame(make_feed(9)[1], FEED_SCHEMA)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 3)
    placed = cf.with_neighbour(events, "customerID", ["changed_at", "change_id"], None)
    assert placed.rdd.getNumPartitions() == -(-events.count() // 3)
