"""Plans and rules that must hold whatever the size of the data."""

from __future__ import annotations

import pytest
from churnlens.plans import feed_reports, model_jobs, snapshot_reports


def test_lifetime_value_shuffles_no_customer_on_tenure(spark, sf_tiny):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = snapshot_reports.customer_lifetime_value(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_model_place_follows_the_snapshot(spark, tmp_path):
    places = []
    for n in (3, 3, 4):
        spark.range(n).write.mode("overwrite").parquet(str(tmp_path / "subscribers.parquet"))
        places.append(model_jobs.saved_model_path(spark, str(tmp_path)))
        assert places[-1] == model_jobs.saved_model_path(spark, str(tmp_path))
    assert len(set(places)) == 3


@pytest.mark.parametrize("report", [feed_reports.contract_migrations, feed_reports.monthly_cancellations])
def test_version_reports_shuffle_the_feed_once(spark, sf_tiny, report):
    df = report(spark, sf_tiny)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    shuffles = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line]
    assert len([line for line in shuffles if "ReusedExchange" in line]) == len(shuffles) - 1 == 1


TIMED = [
    "monthly_churn_trend", "monthly_cancellations", "monthly_revenue_movements", "weekly_feed_health",
    "weekly_invalid_changes", "approx_arrival_delay_quantiles", "approx_distinct_changed_customers",
]


@pytest.mark.parametrize("name", TIMED)
def test_time_reports_ignore_the_session_time_zone(spark, sf_tiny, name):
    rows = []
    for zone in ("America/Sao_Paulo", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            rows.append(sorted(map(str, getattr(feed_reports, name)(spark, sf_tiny).collect())))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0] == rows[1]
