"""Retention analyses against separate calculations and the laws they promise. All small tables are made up."""

from __future__ import annotations

import os
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from churnlens import schema, session
from churnlens.operators import changefeed, drivers, segments, shrinkage, tiers
from churnlens.operators.ranking import in_order
from churnlens.operators.uplift import matched_difference
from churnlens.plans import model_jobs, retention_reports
from churnlens.sources import tables

from test_laws import auc


def test_segments_equal_a_search_of_all_sets(spark):
    rng = random.Random(1)
    rows = [(*(rng.choice(["x", "y", "y", None]) for _ in range(5)), rng.random() < 0.4) for _ in range(400)]
    columns = list("abcde")
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns) + ", gone boolean")
    found = segments.above_average_sets(df, columns, F.col("gone"), min_support=15).collect()
    counts = {(): (len(rows), sum(r[5] for r in rows))}
    for size in (1, 2, 3):
        for places in combinations(range(5), size):
            for r in rows:
                key = tuple((i, r[i]) for i in places)
                if None not in [v for _, v in key]:
                    n, k = counts.get(key, (0, 0))
                    counts[key] = n + 1, k + r[5]
    rate = {key: Fraction(k, n) for key, (n, k) in counts.items()}
    want = {
        " + ".join(f"{columns[i]}={v}" for i, v in key): counts[key]
        for key in counts
        if key and counts[key][0] >= 15 and rate[key] > rate[()]
        and all(rate[key] > rate[key[:i] + key[i + 1 :]] for i in range(len(key)))
    }
    assert {r.segment: (r.total_customers, r.churned_customers) for r in found} == want
    assert segments.above_average_sets(df.limit(0), columns, F.col("gone")).count() == 0


def newton(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients of a logistic regression with an intercept in front, and their standard errors."""
    x, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ beta))
        information = (x * (p * (1 - p))[:, None]).T @ x
        beta = beta + np.linalg.solve(information, x.T @ (y - p))
    return beta, np.sqrt(np.diag(np.linalg.inv(information)))


def test_odds_ratios_equal_a_separate_fit(spark):
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.integers(0, 2, 3000), rng.normal(50, 20, 3000)])
    y = (rng.random(3000) < 1 / (1 + np.exp(1 - 0.8 * x[:, 0] - 0.01 * x[:, 1]))).astype(int)
    df = spark.createDataFrame([(int(a), float(b), int(c)) for (a, b), c in zip(x, y)], "a int, b double, y int")
    beta, error = newton(x, y)
    for rows in (df, df.orderBy("b").repartition(5)):
        found = drivers.odds_ratios(rows, F.col("y"), {"a": F.col("a"), "b": F.col("b")}).collect()
        got = np.array([[r.odds_ratio, r.odds_low, r.odds_high] for r in found])
        want = np.exp(np.column_stack([beta, beta - 1.96 * error, beta + 1.96 * error])[1:])
        assert [r.factor for r in found] == ["a", "b"]
        assert np.allclose(got, want, rtol=1e-6)


def test_churn_drivers_of_the_stored_customers(spark, sf_small):
    found = {r.factor: r for r in retention_reports.churn_drivers(spark, sf_small).collect()}
    yes = lambda c: F.when(F.collate(F.col(c), "UNICODE_CI_AI") == F.lit("Yes"), 1).otherwise(0)
    level = lambda c, v: F.when(F.collate(F.col(c), "UNICODE_CI_AI") == F.lit(v), 1).otherwise(0)
    levels = {v: level(c, v) for c, values in retention_reports.LEVEL_FACTORS.items() for v in values}
    factors = {
        **{c: yes(c) for c in retention_reports.YES_FACTORS}, "SeniorCitizen": F.col("SeniorCitizen"), **levels,
        "tenure": F.col("tenure"), "MonthlyCharges": F.col("MonthlyCharges"),
    }
    rows = tables.subscribers(spark, sf_small).dropna(subset=["SeniorCitizen", "tenure", "MonthlyCharges"])
    data = np.array(rows.select(*(c.cast("double") for c in factors.values()), yes("Churn")).collect(), float)
    beta, _ = newton(data[:, :-1], data[:, -1])
    assert set(found) == set(factors) and len(found) == 20
    assert np.allclose([found[f].odds_ratio for f in factors], np.exp(beta[1:]), rtol=1e-6)


def test_matched_difference_removes_a_confounder(spark):
    """Customers on long contracts hold the add-on more often and cancel less; the add-on itself adds 0.1."""
    rows = []
    for contract, with_, without, base in (("long", 800, 200, 0.1), ("short", 200, 800, 0.5)):
        for has, n, rate in ((True, with_, base + 0.1), (False, without, base)):
            rows += [(contract, has, i < round(n * rate)) for i in range(n)]
    rows += [("only", True, True)] * 5  # nobody to compare these with
    df = spark.createDataFrame(rows, "contract string, has boolean, gone boolean")
    found = matched_difference(df, F.col("gone"), {"addon": F.col("has")}, ["contract"]).first()
    plain = df.where("contract <> 'only'").groupBy().pivot("has", [True, False]).agg(F.avg(F.col("gone").cast("int"))).first()
    assert plain["true"] - plain["false"] < 0
    assert found.compared == 2000 and abs(found.adjusted_uplift - 0.1) < 1e-9
    alone = matched_difference(df.where("has"), F.col("gone"), {"addon": F.col("has")}, ["contract"]).first()
    assert (alone.compared, alone.adjusted_uplift) == (0, None)


def test_best_cuts_equal_a_search_of_all_pairs():
    rng = random.Random(3)
    for turn in range(300):
        n = [rng.randint(1, 9) for _ in range(rng.randint(1, 14))]
        k = [rng.randint(0, m) if turn % 3 else m // 2 for m in n]
        score = lambda cut: sum(
            Fraction(sum(k[a:b]) ** 2, sum(n[a:b])) for a, b in ((0, cut[0] + 1), (cut[0] + 1, cut[1] + 1), (cut[1] + 1, len(n)))
        )
        pairs = list(combinations(range(len(n) - 1), 2))
        want = min(pairs, key=lambda cut: (-score(cut), cut)) if pairs else None
        assert tiers.best_cuts(np.array(n, float), np.array(k, float)) == want


def test_the_prior_is_recovered_and_likeliest():
    rng = np.random.default_rng(5)
    n = rng.integers(1, 400, 3000)
    k = rng.binomial(n, rng.beta(3, 7, 3000))
    a, b = shrinkage.beta_prior(n, k)
    assert abs(a - 3) < 0.4 and abs(b - 7) < 0.9
    ones = np.ones(3000)
    best = shrinkage._log_likelihood(a, b, n, k, ones)
    near = [(a * x, b * y) for x in (0.999, 1, 1.001) for y in (0.999, 1, 1.001) if (x, y) != (1, 1)]
    assert all(shrinkage._log_likelihood(*pair, n, k, ones) < best for pair in near)


@pytest.mark.parametrize("n, k", [
    ([10, 10, 20], [3, 3, 6]),  # no more different than by chance
    ([4, 5, 6], [4, 0, 6]),  # all or nothing
    ([4, 5], [0, 0]), ([1, 1, 1], [0, 1, 1]), ([], []),
])
def test_no_prior_without_a_single_likeliest_pair(n, k):
    assert shrinkage.beta_prior(np.array(n), np.array(k)) is None


def test_one_churned_customer_does_not_lead(spark, sf_small, odd_dir):
    for data_dir in (sf_small, odd_dir):
        rows = retention_reports.service_combo_expected_churn(spark, data_dir).collect()
        assert sum(r.total_customers for r in rows) == tables.subscribers(spark, data_dir).count()
        assert [(-r.expected_rate, r.service_combo) for r in rows] == sorted((-r.expected_rate, r.service_combo) for r in rows)
        assert max(r.churn_rate for r in rows) == 1.0 and rows[0].total_customers > 1
        assert len({(r.total_customers, r.churned_customers, r.expected_rate) for r in rows}) == len({(r.total_customers, r.churned_customers) for r in rows})


def test_places_follow_the_order(spark):
    rng = random.Random(4)
    rows = [(rng.randint(0, 9), i) for i in range(500)]
    df = spark.createDataFrame(rows, "x int, i int").repartition(7)
    found = in_order(df, F.desc("x"), "i").collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(r.x, r.i) for r in sorted(found, key=lambda r: r.place)] == want
    assert sorted(r.place for r in found) == list(range(1, 501))
    assert in_order(df.limit(0), "x").count() == 0


@pytest.fixture(scope="module")
def offers(spark, sf_small):
    subs = tables.subscribers(spark, sf_small)
    return model_jobs.next_best_offer(spark, sf_small).join(subs, "customerID").collect()


def test_offers_keep_their_laws(spark, offers, sf_small):
    yes = lambda v: v is not None and v.lower().replace("é", "e") == "yes"
    assert len(offers) == tables.subscribers(spark, sf_small).count()
    assert auc([(r.churn_score, int(yes(r.Churn))) for r in offers]) >= 0.75
    made = [r for r in offers if r.offer]
    assert len({r.offer for r in made}) >= 2
    assert all(r.offer_score < r.churn_score and not yes(r.Churn) for r in made)
    assert all(r.offer_score is None for r in offers if not r.offer)


def test_an_offer_scores_like_the_changed_record(spark, offers, sf_small):
    new = {"annual_contract": ("Contract", "One year"), "automatic_payment": ("PaymentMethod", "Bank transfer (automatic)"),
           "online_security": ("OnlineSecurity", "Yes"), "tech_support": ("TechSupport", "Yes")}
    made = [r for r in offers if r.offer][:200]
    changed = [tuple(new[r.offer][1] if c == new[r.offer][0] else r[c] for c in schema.SUBSCRIBER_COLUMNS) for r in made]
    fitted = model_jobs.load_or_train(spark, sf_small)
    scores = model_jobs.churn_model.score(fitted, spark.createDataFrame(changed, schema.SUBSCRIBER_SCHEMA))
    got = {r.customerID: r.churn_score for r in scores.collect()}
    assert all(got[r.customerID] == r.offer_score for r in made)


def test_training_rows_are_dealt_out_by_their_number(spark, sf_small, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 500)
    subs = tables.subscribers(spark, sf_small)
    shares = model_jobs.churn_model.dealt_features(subs).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in shares) == subs.count()
    assert max(r["count"] for r in shares) < 750


def test_scores_are_those_of_the_fitted_pipeline(spark, sf_small, capsys):
    subs = tables.subscribers(spark, sf_small)
    unseen = subs.limit(50).withColumns({"customerID": F.concat(F.lit("new-"), "customerID"), "Contract": F.lit("Weekly")})
    subs = subs.unionByName(unseen)
    fitted = model_jobs.load_or_train(spark, sf_small)
    want = fitted.transform(model_jobs.churn_model.features(subs)).select("customerID", vector_to_array("probability")[1].alias("want"))
    rows = model_jobs.churn_model.score(fitted, subs).join(want, "customerID").collect()
    assert len(rows) == subs.count()
    assert max(abs(r.churn_score - r.want) for r in rows) < 1e-12
    # Scoring stays in column expressions: a feature vector per row and offer takes many times as long.
    model_jobs.best_offers(fitted, subs).explain()
    assert "UDF" not in capsys.readouterr().out


def test_backtest_counts_later_cancellations(spark, sf_small):
    groups = sorted(model_jobs.churn_model_backtest(spark, sf_small).collect(), key=lambda r: r.risk_group)
    sizes = [r.customers for r in groups]
    assert [r.risk_group for r in groups] == list(range(1, 11))
    assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
    lowest = [r.lowest_score for r in groups]
    assert lowest == sorted(lowest, reverse=True)
    gone = lambda df: df.where(F.collate(F.col("Churn"), "UNICODE_CI_AI") == F.lit("Yes"))
    subs = tables.subscribers(spark, sf_small)
    later = gone(tables.subscriber_changes(spark, sf_small).where("op = 'upsert'")).select("customerID").distinct()
    active = subs.join(gone(subs), "customerID", "left_anti")
    assert sum(r.cancelled for r in groups) == active.join(later, "customerID", "left_semi").count()


def test_alarm_finds_a_planted_shift_and_stays_silent_without_one(spark, tmp_path):
    """Two contracts lose 1% of their customers a week; from May on, one of them loses 4%."""
    record = {c: None for c in schema.RECORD_COLUMNS}
    people = [(f"{contract[0]}{i}", {**record, "Contract": contract, "Churn": "No"}) for contract in ("One year", "Two year") for i in range(5000)]
    mondays = retention_reports.MONDAYS[:-1]
    changes, left = [], {"O": 0, "T": 0}
    for monday in mondays:
        for kind, share in (("O", 0.04 if monday >= "2026-05" else 0.01), ("T", 0.01)):
            for _ in range(round((5000 - left[kind]) * share)):
                own = {**record, "Contract": "One year" if kind == "O" else "Two year", "Churn": "Yes"}
                changes.append((f"{kind}{left[kind]}", monday[:10] + " 12:00:00", own))
                left[kind] += 1
    path = str(tmp_path)
    spark.createDataFrame([(i, *r.values()) for i, r in people], schema.SUBSCRIBER_SCHEMA).write.parquet(os.path.join(path, "subscribers.parquet"))
    plain = spark.createDataFrame([(n, i, at) for n, (i, at, _) in enumerate(changes)], "change_id long, customerID string, at string")
    at = F.col("at").cast("timestamp")
    own = [F.when(F.col("customerID").startswith("O"), "One year").otherwise("Two year").alias("Contract"), F.lit("Yes").alias("Churn")]
    rest = [F.lit(None).cast(t).alias(c) for c, t in schema.SUBSCRIBER_FIELDS[1:] if c not in ("Contract", "Churn")]
    feed = plain.select("change_id", "customerID", F.lit("upsert").alias("op"), at.alias("changed_at"), at.alias("received_at"), *own, *rest)
    feed.write.parquet(os.path.join(path, "subscriber_changes.parquet"))
    known = [("Contract", v, i) for i, v in enumerate(schema.CATEGORY_DOMAINS["Contract"], 1)]
    spark.createDataFrame(known, "column_name string, value string, position int").write.parquet(os.path.join(path, "known_values.parquet"))
    rows = retention_reports.weekly_churn_alarm(spark, path).collect()
    alarms = [(r.Contract, str(r.week)) for r in rows if r.alarm]
    assert len(rows) == 2 * len(mondays)
    assert {c for c, _ in alarms} == {"One year"} and min(w for _, w in alarms) in ("2026-05-04", "2026-05-11")


def test_the_effect_of_a_contract_does_not_depend_on_who_is_busy(spark, sf_tiny, odd_dir, monkeypatch):
    for data_dir in (sf_tiny, odd_dir):
        found = []
        for least in (1, 100, 10**9):
            monkeypatch.setattr(changefeed, "BUSY_FROM", least)
            rows = retention_reports.annual_contract_effect(spark, data_dir).collect()
            found.append({r.new_contract: (r.switchers, r.matched, *(round(r[c], 9) for c in ("cancel_rate", "stayer_rate"))) for r in rows})
        assert found[0] and found[0] == found[1] == found[2]
