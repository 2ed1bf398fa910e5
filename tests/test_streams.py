"""Streaming jobs over change files landed by the test itself (made-up customers).

Files land in two rounds with a stop in between, out of event-time order and with repeated
deliveries; the final tables must equal one batch computation over all the rows.
"""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from churnlens import schema, session
from churnlens.operators import changefeed as cf
from churnlens.session import new_output_dir
from churnlens.streaming import change_streams as cs
from churnlens.streaming import retention_alerts as ra

T0 = datetime(2026, 1, 1)


def record(contract, churn="No", charge="50.00"):
    rec = {c: None for c in schema.RECORD_COLUMNS}
    rec.update(gender="Female", Contract=contract, Churn=churn, MonthlyCharges=Decimal(charge))
    return rec


def change(cid, who, op, hours, contract=None, churn="No", received_hours=None):
    rec = record(contract, churn) if op == "upsert" else {c: None for c in schema.RECORD_COLUMNS}
    at = T0 + timedelta(hours=hours)
    got = at + timedelta(hours=received_hours if received_hours is not None else 0)
    return {"change_id": cid, "customerID": who, "op": op, "changed_at": at, "received_at": got, **rec}


FIRST = [
    change(1, "A", "upsert", 5, "One year"),
    change(2, "B", "delete", 6),
    change(3, "HOT", "upsert", 7, "Two year"),
    change(4, "HOT", "upsert", 8, "One year", churn="Yes"),
    change(4, "HOT", "upsert", 8, "One year", churn="Yes"),
]
SECOND = [
    change(5, "A", "upsert", 2, "Two year", received_hours=30),  # late and older than change 1
    change(6, "B", "upsert", 3, "Two year", received_hours=40),  # late upsert before the delete
    change(7, "N", "upsert", 9, "Month-to-month"),
    change(3, "HOT", "upsert", 7, "Two year"),
    change(8, "C", "delete", 10),
]


def snapshot(spark):
    rows = [{"customerID": k, **record("Month-to-month")} for k in ["A", "B", "C", "D"]]
    return spark.createDataFrame(rows, schema.SUBSCRIBER_SCHEMA)


def test_records_are_merged_in_shares_by_their_number(spark, monkeypatch):
    """Most changes are of one customer, who must not fill a task either."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    rows = [change(i, "HOT" if i % 3 else f"C{i}", "upsert", i, "One year") for i in range(900)]
    feed = spark.createDataFrame(rows, schema.CHANGE_SCHEMA)
    kept = cs.last_of_days(feed)
    assert kept.where("customerID = 'HOT'").count() == len({r["changed_at"].date() for r in rows if r["customerID"] == "HOT"})
    assert kept.rdd.getNumPartitions() == 45
    merged = cs.merge_batch(cs.initial_state(snapshot(spark)), feed)
    last = {r["customerID"]: r["change_id"] for r in rows}
    assert {r.customerID: r.change_id for r in merged.collect()} == last | {k: None for k in "ABCD"}
    assert merged.rdd.getNumPartitions() == -(-(kept.count() + 4) // 20)


def land(spark, rows, folder):
    spark.createDataFrame(rows, schema.CHANGE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)


def test_current_state_stream_equals_batch_merge_across_restart(spark):
    work = new_output_dir(spark, "stream_test")
    landing, checkpoint, state = (os.path.join(work, x) for x in ("landing", "checkpoint", "state"))
    snap = snapshot(spark)
    land(spark, FIRST, os.path.join(landing, "f1"))
    cs.start_current_state_stream(spark, landing + "/*", snap, state, checkpoint, compact_every=1).awaitTermination()
    land(spark, SECOND, os.path.join(landing, "f2"))
    cs.start_current_state_stream(spark, landing + "/*", snap, state, checkpoint, compact_every=1).awaitTermination()
    # a rerun with nothing new changes nothing
    cs.start_current_state_stream(spark, landing + "/*", snap, state, checkpoint, compact_every=1).awaitTermination()
    got = {r["customerID"]: r for r in cs.read_current_state(spark, state).collect()}
    want = {
        r["customerID"]: r
        for r in cf.current_state(snap, spark.createDataFrame(FIRST + SECOND, schema.CHANGE_SCHEMA)).collect()
    }
    assert sorted(got) == sorted(want) == ["A", "D", "HOT", "N"]
    assert got["A"]["Contract"] == "One year" and got["HOT"]["Churn"] == "Yes"
    assert {k: tuple(v) for k, v in got.items()} == {k: tuple(v) for k, v in want.items()}


def test_a_folded_state_is_read_without_merging_it_again(spark):
    work = new_output_dir(spark, "folded_test")
    landing, checkpoint, state = (os.path.join(work, x) for x in ("landing", "checkpoint", "state"))
    shuffles = lambda: cs.read_current_state(spark, state)._jdf.queryExecution().executedPlan().toString().count("Exchange ")
    for n, (rows, merges) in enumerate([(FIRST, 1), (SECOND, 0)]):
        land(spark, rows, os.path.join(landing, f"f{n}"))
        cs.start_current_state_stream(spark, landing + "/*", snapshot(spark), state, checkpoint, compact_every=2).awaitTermination()
        assert shuffles() == merges
    assert sorted(r.customerID for r in cs.read_current_state(spark, state).collect()) == ["A", "D", "HOT", "N"]


def test_daily_events_stream_counts_each_change_once(spark):
    work = new_output_dir(spark, "daily_test")
    landing, checkpoint, out = (os.path.join(work, x) for x in ("landing", "checkpoint", "out"))
    land(spark, FIRST, os.path.join(landing, "f1"))
    cs.start_daily_events_stream(spark, landing + "/*", out, checkpoint).awaitTermination()
    land(spark, SECOND, os.path.join(landing, "f2"))
    cs.start_daily_events_stream(spark, landing + "/*", out, checkpoint).awaitTermination()
    got = [tuple(r) for r in cs.read_daily_events(spark, out).collect()]
    assert got == [(T0.date(), 8, 6, 2, 1, 5)]


def plain_alerts(changes, risk):
    """The changes that raise an alert, found one arrival at a time; ``risk`` has who is at risk before."""
    latest, risk, seen, found = {}, dict(risk), set(), []
    for c in sorted(changes, key=lambda c: (c["received_at"], c["change_id"])):
        who, place = c["customerID"], (c["changed_at"], c["change_id"])
        if c["change_id"] in seen or place < latest.get(who, place):
            continue
        seen.add(c["change_id"])
        now = (c["op"], c["Contract"], c["PaymentMethod"]) == ("upsert", "Month-to-month", "Electronic check") and c["Churn"] != "Yes"
        if now and not risk.get(who, False):
            found.append(c["change_id"])
        latest[who], risk[who] = place, now
    return sorted(found)


def test_alerts_do_not_depend_on_batches_and_stops(spark):
    """Made-up changes: a busy customer, late and repeated deliveries, deletes, and customers new to the feed."""
    rng = random.Random(8)
    changes = []
    for i in range(400):
        who = rng.choice(["HOT", "HOT", *"ABCDEFGH"])
        op = rng.choice(["upsert"] * 6 + ["delete"])
        c = change(i, who, op, i / 10, rng.choice(["Month-to-month", "Month-to-month", "One year"]), rng.choice(["No", "No", "Yes"]),
                   received_hours=rng.choice([0, 0, 0, 7]))
        changes.append({**c, "PaymentMethod": rng.choice(["Electronic check", "Electronic check", "Mailed check"]) if op == "upsert" else None})
    changes += rng.sample(changes, 20)
    changes.sort(key=lambda c: c["received_at"])
    rows = [{"customerID": k, **record("Month-to-month"), "PaymentMethod": "Electronic check"} for k in "AB"]
    rows.append({"customerID": "C", **record("Month-to-month", churn="Yes"), "PaymentMethod": "Electronic check"})
    snap = spark.createDataFrame(rows, schema.SUBSCRIBER_SCHEMA)
    want = plain_alerts(changes, {"A": True, "B": True})
    assert len(want) > 20
    for cuts in ([0, 400], [0, 90, 91, 250]):
        work = new_output_dir(spark, "alerts_test")
        landing, checkpoint, out = (os.path.join(work, x) for x in ("landing", "checkpoint", "out"))
        for n, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(changes)])):
            land(spark, changes[a:b], os.path.join(landing, f"f{n}"))
            ra.start_retention_alerts_stream(spark, landing + "/*", snap, out, checkpoint, compact_every=2).awaitTermination()
        assert sorted(r.change_id for r in ra.read_alerts(spark, out).collect()) == want


def test_alerts_of_incomplete_and_repeated_rows(spark):
    """Made-up arrivals: number, customer, hours of arrival and of the change, and whether at risk."""
    at = lambda hours: None if hours is None else T0 + timedelta(hours=hours)
    state = lambda src, changed, number, risk: (src, at(changed), number, risk)
    rows = [
        (1, "A", 1, 1, True),  # was not at risk
        (2, None, 1, 1, True),  # no customer
        (3, "B", None, 2, True), (4, "B", 0, 1, False),  # without a time of arrival it comes first
        (5, "C", 1, 1, True),  # older than what is known
        (6, "D", 1, 1, True),  # was at risk
        (7, "E", 1, 1, True), (7, "E", 1, 1, True), (7, "E", 9, 1, True),  # delivered three times
        (8, "F", 1, 1, True), (9, "F", 2, 5, True),  # only the second is later than what is known
        (None, "G", 1, 1, True),  # no number
    ]
    arrived = [(number, who, at(got), 1, None, state(1, changed, number, risk)) for number, who, got, changed, risk in rows]
    known = [("A", state(0, None, None, False)), ("C", state(1, 3, 90, False)), ("D", state(0, None, None, True)), ("F", state(1, 4, 91, False))]
    last = ra.STATE_SCHEMA.removeprefix("customerID string, ")
    found = ra.raised_alerts(spark.createDataFrame(known, ra.STATE_SCHEMA), spark.createDataFrame(arrived, f"{ra.ALERT_SCHEMA}, {last}"))
    assert sorted(r.change_id for r in found.collect()) == [1, 3, 7, 9]
