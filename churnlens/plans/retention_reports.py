"""Reports that look for the causes of cancellations and for whom to keep.

Each function takes ``(spark, data_dir)`` and returns one row per segment, factor, tier or event
kind. Text is matched ignoring case and accents, as in :mod:`churnlens.plans.snapshot_reports`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens import schema
from churnlens.functions import bands, exact, text, utc
from churnlens.operators import changefeed as cf
from churnlens.operators import drivers, segments, shrinkage, tiers
from churnlens.operators.uplift import Comparison, effect_of_change, matched_difference, versus_rest
from churnlens.plans.feed_reports import FEED_END, customer_events
from churnlens.plans.snapshot_reports import UPLIFT_NAMES, canonical_subscribers, churned, service_tokens
from churnlens.sources import tables

# What a customer is and holds: all columns from gender to PaymentMethod but the tenure.
TRAITS = [c for c in schema.RECORD_COLUMNS[: schema.RECORD_COLUMNS.index("PaymentMethod") + 1] if c != "tenure"]


def above_average_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment of up to three traits that cancels more than average and more than each of its
    broader segments, with the cancellations beyond the average rate."""
    domains = text.domains_from_table(tables.known_values(spark, data_dir))
    df = canonical_subscribers(spark, data_dir, *TRAITS, "Churn", domains=domains)
    df = df.withColumn("SeniorCitizen", F.col("SeniorCitizen").cast("string"))
    return segments.above_average_sets(df, TRAITS, text.matches("Churn", "Yes"))


def service_combo_expected_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every service combination's churn rate, and the rate to expect once its size is taken into
    account, highest first.

    A small combination is drawn towards what all combinations show, so a handful of customers can't lead. There are at most as
    many combinations as the services allow, and only their counts reach the driver.
    """
    df = canonical_subscribers(spark, data_dir, "PhoneService", "InternetService", *schema.ADDONS, "Churn")
    counts = segments.segment_counts(df, churned(), service_tokens()).toArrow()
    n, k = (counts.column(c).to_numpy() for c in ("total_customers", "churned_customers"))
    prior = shrinkage.beta_prior(n, k)
    total, hits = F.col("total_customers"), F.col("churned_customers")
    if prior is None:
        expected = F.lit(float(k.sum() / n.sum()) if len(n) else None)
    else:
        expected = (hits + prior[0]) / (total + sum(prior))
    rows = spark.createDataFrame(counts).select("*", (hits / total).alias("churn_rate"), expected.cast("double").alias("expected_rate"))
    return rows.orderBy(F.desc("expected_rate"), "service_combo")


# Yes-or-no factors of the driver model, and the levels that other columns are compared on. The
# levels left out (no internet, monthly contract, electronic check) are what the others are measured against.
YES_FACTORS = ["Partner", "Dependents", "PhoneService", *schema.ADDONS, "PaperlessBilling"]
LEVEL_FACTORS = {
    "InternetService": ["DSL", "Fiber optic"],
    "Contract": ["One year", "Two year"],
    "PaymentMethod": ["Mailed check", "Bank transfer (automatic)", "Credit card (automatic)"],
}
NUMBER_FACTORS = ["tenure", "MonthlyCharges"]


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each factor changes the odds of cancelling when all others stay equal, with the
    95% interval. Customers without a senior flag, tenure or monthly charge are left out."""
    columns = ["SeniorCitizen", *YES_FACTORS, *LEVEL_FACTORS, *NUMBER_FACTORS]
    df = tables.subscribers(spark, data_dir).select("Churn", *columns)
    df = df.dropna(subset=["SeniorCitizen", *NUMBER_FACTORS])
    known = schema.CATEGORY_DOMAINS
    factors = {c: text.flag(c, "Yes", known[c]) for c in YES_FACTORS}
    factors["SeniorCitizen"] = F.when(F.col("SeniorCitizen") == 1, 1).otherwise(0)
    factors |= {level: text.flag(c, level, known[c]) for c, levels in LEVEL_FACTORS.items() for level in levels}
    factors |= {c: F.col(c) for c in NUMBER_FACTORS}
    return drivers.odds_ratios(df, text.flag("Churn", "Yes", known["Churn"]), factors)


def adjusted_addon_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn with and without each add-on, compared as a whole and only among customers alike in
    contract, internet type, price and tenure."""
    domains = text.domains_from_table(tables.known_values(spark, data_dir))
    alike = ["Contract", "InternetService"]
    numbers = ["MonthlyCharges", "tenure"]
    df = canonical_subscribers(spark, data_dir, *alike, *numbers, *schema.ADDONS, "Churn", domains=domains)
    df = df.withColumns({
        "price_band": bands.PRICE_BANDS.column("MonthlyCharges"),
        "tenure_band": bands.TENURE_BANDS.column("tenure"),
        **{c: F.coalesce(text.matches(c, "Yes", schema.CATEGORY_DOMAINS[c]), F.lit(False)) for c in [*schema.ADDONS, "Churn"]},
    })
    addons = {a: F.col(a) for a in schema.ADDONS}
    plain = versus_rest(df, F.col("Churn"), [Comparison(a, c) for a, c in addons.items()], UPLIFT_NAMES)
    adjusted = matched_difference(df, F.col("Churn"), addons, [*alike, "price_band", "tenure_band"])
    return plain.join(adjusted, "feature").select("feature", "users_with", "uplift", "compared", "adjusted_uplift")


def best_price_tenure_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two limits on monthly charge, and on tenure, that best part customers who cancel from those
    who stay, with the churn of the three tiers they make."""
    df = canonical_subscribers(spark, data_dir, "MonthlyCharges", "tenure", "Churn")
    parts = [tiers.best_tiers(df, c, F.coalesce(churned(), F.lit(False))) for c in ("MonthlyCharges", "tenure")]
    return parts[0].union(parts[1])


# What happens within this time after an update counts as its outcome.
OUTCOME_DAYS = 90
EVENT_ORDER = ["changed_at", "change_id"]


def _with_cancelled(events: DataFrame) -> DataFrame:
    """Customer events with ``cancelled`` in place of Churn."""
    cancelled = text.matches("Churn", "Yes", schema.CATEGORY_DOMAINS["Churn"])
    return events.withColumn("cancelled", F.coalesce(cancelled, F.lit(False))).drop("Churn")


def _stayed_active() -> Column:
    """Whether an event updates a record, active before and after, early enough for its outcome to be known."""
    known = F.col("changed_at") <= utc.instant(FEED_END) - F.expr(f"INTERVAL {OUTCOME_DAYS} DAYS")
    upserts = (F.col("op") == F.lit(cf.UPSERT)) & (F.col("prev.op") == F.lit(cf.UPSERT))
    return upserts & ~F.col("cancelled") & ~F.col("prev.cancelled") & known


def _with_outcome(events: DataFrame, counts: Column, bucket: Column | None) -> DataFrame:
    """The events for which ``counts`` holds, with ``gone``: whether the customer cancelled in time. A
    delete in between ends the sequence of records. ``bucket`` is that of :func:`changefeed.with_next_match`."""
    ends = ((F.col("op") == F.lit(cf.UPSERT)) & F.col("cancelled")) | (F.col("op") == F.lit(cf.DELETE))
    ev = cf.with_next_match(events.where(ends | counts), "customerID", EVENT_ORDER, bucket, ends, "end")
    micros = F.unix_micros("end.changed_at") - F.unix_micros("changed_at")
    gone = F.col("end.cancelled") & (micros <= OUTCOME_DAYS * utc.DAY_MICROS)
    return ev.where(counts).withColumn("gone", F.coalesce(gone, F.lit(False))).drop("end")


def cancellations_after_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers whose monthly bill rose, fell or stayed the same with an update of their
    record, how many cancelled within 90 days.

    A customer counts once for each kind of update. Updates in the last 90 days of the feed are left out, as their outcome is
    not known yet. A delete ends a customer's sequence of records.
    """
    ev = _with_cancelled(customer_events(spark, data_dir, ["MonthlyCharges", "Churn"]))
    hour = cf.hour_bucket(F.col("changed_at"))
    ev = cf.with_neighbour(ev, "customerID", EVENT_ORDER, hour, "previous", "prev")
    before, after = F.col("prev.MonthlyCharges"), F.col("MonthlyCharges")
    updated = _stayed_active() & before.isNotNull() & after.isNotNull()
    kind = F.when(after > before, "rise").when(after < before, "fall").otherwise("same")
    ev = ev.withColumn("direction", F.when(updated, kind)).drop("prev", "MonthlyCharges")
    customers = _with_outcome(ev, F.col("direction").isNotNull(), hour).groupBy("direction", "customerID").agg(
        F.count(F.lit(1)).alias("n"), F.max("gone").alias("gone")
    )
    out = customers.groupBy("direction").agg(
        F.sum("n").alias("bill_updates"), F.count(F.lit(1)).alias("customers"), F.count_if("gone").alias("cancelled")
    )
    return out.withColumn("cancel_rate", exact.percent(F.col("cancelled"), F.col("customers")))


def annual_contract_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether monthly customers who switch to a one- or two-year contract cancel less within 90 days
    than customers who stay monthly and were alike in payment, internet type, price and tenure.

    A customer counts once, with the first update of their record that leaves them active under a known
    contract. Updates in the last 90 days of the feed are left out, as their outcome is not known yet.
    """
    monthly, *longer = schema.CATEGORY_DOMAINS["Contract"]
    alike = ["PaymentMethod", "InternetService", "price_band", "tenure_band"]
    domains = text.domains_from_table(tables.known_values(spark, data_dir))
    ev = customer_events(spark, data_dir, ["Contract", *alike[:2], "MonthlyCharges", "tenure", "Churn"])
    ev = _with_cancelled(text.normalize(ev, ["Contract", *alike[:2]], domains)).withColumns({
        "price_band": bands.DASHBOARD_PRICE.column("MonthlyCharges"),
        "tenure_band": bands.DASHBOARD_TENURE.column("tenure"),
    }).drop("MonthlyCharges", "tenure")
    enters = _stayed_active() & (F.col("prev.Contract") == monthly) & F.col("Contract").isin(monthly, *longer)
    before = F.when(enters, F.struct(*(F.col(f"prev.{c}") for c in alike)))

    def entries(events: DataFrame, bucket: Column | None) -> DataFrame:
        placed = cf.with_neighbour(events, "customerID", EVENT_ORDER, bucket, "previous", "prev")
        placed = placed.select("customerID", *EVENT_ORDER, "op", "cancelled", "Contract", before.alias("before"))
        found = _with_outcome(placed, F.col("before").isNotNull(), bucket)
        return found.groupBy("customerID").agg(F.min(F.struct(*EVENT_ORDER, "Contract", "before", "gone")).alias("entry"))

    # Only busy customers are worth splitting by the hour; all others take a single shuffle.
    busy = F.col("customerID").isin(cf.busy_customers(tables.subscriber_changes(spark, data_dir)))
    first = entries(ev.where(~busy), None).unionByName(entries(ev.where(busy), cf.hour_bucket(F.col("changed_at"))))
    out = effect_of_change(first.select("entry.*"), "Contract", monthly, F.col("gone"), ["before"])
    return out.select(
        F.col("Contract").alias("new_contract"), F.col("changed").alias("switchers"), "matched",
        F.col("rate").alias("cancel_rate"), F.col("expected_rate").alias("stayer_rate"), "effect",
    )


# The Mondays at which weekly states are taken; the last one only closes the week before it.
MONDAYS = [f"{d:%Y-%m-%d} 00:00:00" for d in utc.days("2026-01-05", "2026-06-29", 7)]
# Weekly cancellations may exceed their expectation by this many standard deviations before they count,
# and the excess must add up to this many for an alarm.
SLACK, ALARM_LEVEL = 0.5, 5.0


def weekly_churn_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cancellations per contract type against what earlier weeks lead one to expect, with an
    alarm while their running excess (a one-sided CUSUM) is high.

    Customers count under the contract they had when the week began.
    """
    domains = text.domains_from_table(tables.known_values(spark, data_dir))
    columns = ["Contract", "Churn"]
    snapshot = tables.subscribers(spark, data_dir).select("customerID", *columns)
    changes = tables.subscriber_changes(spark, data_dir).select("change_id", "customerID", "op", "changed_at", *columns)
    states = cf.states_of(snapshot, changes, MONDAYS, columns)
    at = []
    for i in range(len(MONDAYS)):
        present = F.coalesce(F.col(f"s{i}.op") == F.lit(cf.UPSERT), F.lit(False))
        gone = F.coalesce(text.matches(F.col(f"s{i}.rec.Churn"), "Yes", schema.CATEGORY_DOMAINS["Churn"]), F.lit(False))
        at.append(F.struct(present.alias("present"), gone.alias("gone"), F.col(f"s{i}.rec.Contract").alias("Contract")).alias(f"t{i}"))
    weeks = [
        F.when(F.col(f"t{i}.present") & ~F.col(f"t{i}.gone"), F.struct(
            F.lit(MONDAYS[i][:10]).cast("date").alias("week"), F.col(f"t{i}.Contract").alias("Contract"),
            (F.col(f"t{i + 1}.present") & F.col(f"t{i + 1}.gone")).alias("cancelled"),
        ))
        for i in range(len(MONDAYS) - 1)
    ]
    rows = text.normalize(states.select(*at).select(F.inline(F.array_compact(F.array(*weeks)))), ["Contract"], domains)
    counts = rows.groupBy("Contract", "week").agg(F.count(F.lit(1)).alias("active"), F.count_if("cancelled").alias("cancelled"))
    earlier = Window.partitionBy("Contract").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("p", F.sum("cancelled").over(earlier) / F.sum("active").over(earlier))
    expected = F.col("active") * F.col("p")
    spread = F.sqrt(expected * (1 - F.col("p")))
    step = F.when((F.col("p") > 0) & (F.col("p") < 1), (F.col("cancelled") - expected) / spread - SLACK)
    # At most one row per week goes into a contract's list.
    week = F.struct("week", "active", "cancelled", expected.alias("expected"), step.alias("step"))
    so_far = lambda weeks: F.aggregate(weeks, F.lit(0.0), lambda total, w: F.greatest(F.lit(0.0), total + F.coalesce(w["step"], F.lit(0.0))))
    listed = counts.groupBy("Contract").agg(F.sort_array(F.collect_list(week)).alias("weeks"))
    cusums = F.transform("weeks", lambda w, i: F.struct(w.alias("w"), so_far(F.slice("weeks", F.lit(1), i + 1)).alias("cusum")))
    return listed.select("Contract", F.inline(cusums)).select(
        "w.week", "Contract", "w.active", "w.cancelled", "w.expected", "cusum", (F.col("cusum") > ALARM_LEVEL).alias("alarm")
    )
