"""Reports without one exact answer, checked by the laws they promise, plus rerun laws of
the jobs that keep tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnlens.plans import feed_reports, model_jobs, snapshot_reports
from churnlens.session import new_output_dir
from churnlens.sources import growing_tables, tables

from duck_views import duck_for


def rank_ok(sorted_values, v, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(sorted_values) if x == v]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_charge_quantiles_have_promised_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = snapshot_reports.approx_charge_quantiles(spark, data_dir).collect()
    con = duck_for(data_dir)
    fold = "lower(strip_accents(Contract))"
    groups = con.sql(
        f"SELECT CASE WHEN {fold} = 'month-to-month' THEN 'Month-to-month' WHEN {fold} = 'one year' THEN 'One year' "
        f"WHEN {fold} = 'two year' THEN 'Two year' ELSE Contract END AS c, list(MonthlyCharges ORDER BY MonthlyCharges) "
        "FROM subscribers WHERE MonthlyCharges IS NOT NULL GROUP BY 1"
    ).fetchall()
    values = dict(groups)
    assert {r["Contract"] for r in got} == set(values)
    for r in got:
        vals = values[r["Contract"]]
        assert r["customers"] == len(vals)
        for name, q in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)]:
            assert rank_ok(vals, r[name], q), (r["Contract"], name)


def test_arrival_delay_quantiles_have_promised_rank(spark, sf_small):
    got = feed_reports.approx_arrival_delay_quantiles(spark, sf_small).collect()
    con = duck_for(sf_small)
    rows = con.sql(
        "SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, "
        "list(CAST(floor(epoch_us(received_at - changed_at) / 1000000) AS BIGINT) ORDER BY 1) "
        "FROM subscriber_changes GROUP BY 1"
    ).fetchall()
    values = {d: sorted(v) for d, v in rows}
    assert {r["day"] for r in got} == set(values)
    for r in got:
        vals = values[r["day"]]
        assert r["deliveries"] == len(vals)
        assert r["p50_s"] <= r["p90_s"] <= r["p99_s"]
        for name, q in [("p50_s", 0.5), ("p90_s", 0.9), ("p99_s", 0.99)]:
            assert rank_ok(vals, r[name], q), (r["day"], name)


def test_distinct_customers_per_week_within_five_percent(spark, sf_small):
    got = {r["week_start"]: r for r in feed_reports.approx_distinct_changed_customers(spark, sf_small).collect()}
    con = duck_for(sf_small)
    exact = con.sql(
        "SELECT CAST(date_trunc('week', changed_at AT TIME ZONE 'UTC') AS DATE), COUNT(DISTINCT change_id), "
        "COUNT(DISTINCT customerID) FROM subscriber_changes GROUP BY 1"
    ).fetchall()
    assert set(got) == {w for w, _, _ in exact}
    for w, changes, customers in exact:
        assert got[w]["changes"] == changes
        assert abs(got[w]["approx_customers"] - customers) <= 0.05 * customers


def auc(pairs):
    """Area under the ROC curve from (score, label) pairs, ties counted half."""
    pairs = sorted(pairs)
    pos = sum(1 for _, y in pairs if y == 1)
    neg = len(pairs) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        mid = (i + 1 + j) / 2
        rank_sum += mid * sum(1 for _, y in pairs[i:j] if y == 1)
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_propensity_scores_rank_churners_first(spark, sf_small):
    scores = model_jobs.churn_propensity_model(spark, sf_small)
    assert scores.columns == ["customerID", "churn_score"]
    subs = tables.subscribers(spark, sf_small)
    label = F.when(F.collate(F.col("Churn"), "UNICODE_CI_AI") == F.lit("Yes"), 1).otherwise(0)
    joined = scores.join(subs.select("customerID", label.alias("y")), "customerID").collect()
    assert len(joined) == subs.count() == scores.count()
    assert all(0.0 <= r["churn_score"] <= 1.0 for r in joined)
    assert auc([(r["churn_score"], r["y"]) for r in joined]) >= 0.75


def test_revenue_at_risk_lies_within_charge_bounds(spark, sf_small):
    got = model_jobs.revenue_at_risk(spark, sf_small).collect()
    con = duck_for(sf_small)
    fold = "lower(strip_accents(Contract))"
    bounds = dict(
        (c, (n, lo, hi))
        for c, n, lo, hi in con.sql(
            f"SELECT CASE WHEN {fold} = 'month-to-month' THEN 'Month-to-month' WHEN {fold} = 'one year' THEN 'One year' "
            f"WHEN {fold} = 'two year' THEN 'Two year' ELSE Contract END AS c, COUNT(*), "
            "COALESCE(SUM(MonthlyCharges) FILTER (WHERE MonthlyCharges < 0), 0), "
            "COALESCE(SUM(MonthlyCharges) FILTER (WHERE MonthlyCharges > 0), 0) "
            "FROM subscribers WHERE lower(strip_accents(Churn)) IS DISTINCT FROM 'yes' GROUP BY 1"
        ).fetchall()
    )
    assert {r["Contract"] for r in got} == set(bounds)
    for r in got:
        n, lo, hi = bounds[r["Contract"]]
        assert r["active_customers"] == n
        assert lo <= r["at_risk"] <= hi


def test_dedupe_rerun_and_growth_append_only_new(spark, sf_tiny):
    feed = tables.subscriber_changes(spark, sf_tiny)
    path = new_output_dir(spark, "dedupe_test")
    early = feed.where(F.col("received_at") < F.lit("2026-04-01").cast("timestamp"))
    first = feed_reports.dedupe_change_feed_into(spark, early, path).count()
    assert first == early.select("change_id").distinct().count()
    full = feed_reports.dedupe_change_feed_into(spark, feed, path)
    again = feed_reports.dedupe_change_feed_into(spark, feed, path)
    n = feed.select("change_id").distinct().count()
    assert full.count() == n and again.count() == n
    assert again.select("change_id").distinct().count() == n


def test_register_views_publishes_every_projection(spark, sf_tiny):
    counts = {r["view_name"]: r["row_count"] for r in snapshot_reports.register_views(spark, sf_tiny).collect()}
    n = tables.subscribers(spark, sf_tiny).count()
    assert counts and all(v == n for v in counts.values())
    for name in counts:
        assert spark.table(name).count() == n


def test_all_dimensions_uplift_agrees_with_single_reports(spark, sf_small):
    rows = snapshot_reports.churn_uplift_all_dimensions(spark, sf_small).collect()
    by = {(r["dimension"], r["category"]): r for r in rows}
    contract = {r["Contract"]: r for r in snapshot_reports.churn_by_contract(spark, sf_small).collect()}
    for label, r in contract.items():
        assert by[("Contract", label)]["customers"] == r["customers"]
    per_dim = {}
    for r in rows:
        per_dim[r["dimension"]] = per_dim.get(r["dimension"], 0) + r["customers"]
    assert len(set(per_dim.values())) == 1
    ranks = sorted(r["uplift_rank"] for r in rows)
    assert ranks == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("job", [feed_reports.merge_subscriber_changes, feed_reports.change_history_versions])
def test_tables_merged_in_steps_equal_one_merge(spark, sf_tiny, tmp_path, job):
    """The feed grows between runs of the job; the last run repeats the one before it."""
    tables.subscribers(spark, sf_tiny).write.parquet(str(tmp_path / "subscribers.parquet"))
    feed, path = tables.subscriber_changes(spark, sf_tiny), str(tmp_path / "subscriber_changes.parquet")
    cut = F.col("received_at") < F.lit("2026-04-01").cast("timestamp")
    for part in (feed.where(cut), feed.where(~cut), feed.limit(0)):
        part.write.mode("append").parquet(path)
        got = job(spark, str(tmp_path)).collect()
    assert sorted(map(str, got)) == sorted(map(str, job(spark, sf_tiny).collect()))


@pytest.mark.parametrize("job", [feed_reports.merge_subscriber_changes, feed_reports.change_history_versions])
def test_files_that_land_late_are_merged(spark, sf_tiny, tmp_path, monkeypatch, job):
    """The feed lands in parts that ignore every time in it; deltas are folded on the way."""
    monkeypatch.setattr(growing_tables, "COMPACT_EVERY", 2)
    tables.subscribers(spark, sf_tiny).write.parquet(str(tmp_path / "subscribers.parquet"))
    feed, path = tables.subscriber_changes(spark, sf_tiny), str(tmp_path / "subscriber_changes.parquet")
    part = F.pmod(F.xxhash64("change_id", "customerID"), F.lit(20))
    shares = [part < 10, part == 10, (part > 10) & (part < 13), part == 13, part > 13]
    for share in shares:
        feed.where(share).write.mode("append").parquet(path)
        got = job(spark, str(tmp_path)).collect()
    assert sorted(map(str, got)) == sorted(map(str, job(spark, sf_tiny).collect()))


def test_an_update_writes_only_what_changed(spark, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "table")
    fold = lambda rows: rows.groupBy("k").agg(F.max("v").alias("v"))
    table = growing_tables.GrowingTable(spark, root, fold)

    def update() -> dict:
        found = table.update(spark.read.parquet(source), fold, lambda present, arrived: fold(arrived))
        return {r.k: r.v for r in found.collect()}

    written = lambda: sorted(str(f.relative_to(root)) for f in (tmp_path / "table").rglob("*.parquet"))
    spark.range(100).selectExpr("id AS k", "1 AS v").write.parquet(source)
    assert update() == {k: 1 for k in range(100)}
    before = written()
    assert update() == {k: 1 for k in range(100)} and written() == before
    spark.range(2).selectExpr("id AS k", "5 AS v").write.mode("append").parquet(source)
    assert update() == {k: 5 if k < 2 else 1 for k in range(100)}
    new = [f for f in written() if f not in before]
    assert {f.partition("/")[0] for f in new} == {"delta", "files"}
    assert spark.read.parquet(f"{root}/delta").count() == 2
