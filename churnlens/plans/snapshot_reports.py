"""Reports over the subscriber snapshot.

Each function takes ``(spark, data_dir)``, reads the ``subscribers`` table of that folder
and returns a lazy DataFrame. Category values are matched ignoring case and accents: group
labels use the canonical spelling when a value has one, and other values form their own
groups as stored. Rates are exact and rounded half away from zero: percentages to 2
decimals, fractions to 4.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens import schema
from churnlens.functions import bands, exact, text
from churnlens.operators import flags, rates, segments
from churnlens.operators.uplift import Comparison, versus_baseline, versus_rest
from churnlens.sources import tables


def churned() -> Column:
    """True for a cancelled customer; expects canonical Churn values."""
    return F.col("Churn") == F.lit("Yes")


INTERNET = ["DSL", "Fiber optic"]


def canonical_subscribers(
    spark: SparkSession, data_dir: str, *columns: str, domains: dict | None = None
) -> DataFrame:
    """The given subscriber columns with category values in canonical spelling."""
    df = tables.subscribers(spark, data_dir).select(*columns)
    return text.normalize(df, columns, domains)


def _by_rate_then_label(df: DataFrame, rate: str, label: str) -> DataFrame:
    return df.orderBy(F.col(rate).desc(), F.col(label).asc())


# ---------------------------------------------------------------- projections and views


def churn_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscriber row with ``is_churn``: 1 when Churn matches Yes, else 0."""
    return flags.with_churn_flag(tables.subscribers(spark, data_dir))


def price_tenure_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscriber row with the churn flag, a price band and a tenure band."""
    return flags.with_price_tenure_bands(tables.subscribers(spark, data_dir))


def addon_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber: churn flag, internet service and six add-on flags."""
    return flags.addon_flags(tables.subscribers(spark, data_dir))


def demographic_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber: churn flag, senior status and partner and dependents flags."""
    return flags.demographic_flags(tables.subscribers(spark, data_dir))


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber: churn flag, monthly charge and its price tier (cuts 40 and 80)."""
    return flags.price_tiers(tables.subscribers(spark, data_dir))


def tenure_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber: churn flag, tenure and its tier with cuts at 15 and 35 months."""
    return flags.tenure_tiers(tables.subscribers(spark, data_dir), 15, 35)


def tenure_tiers_12_24(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber: churn flag, tenure and its tier with cuts at 12 and 24 months."""
    return flags.tenure_tiers(tables.subscribers(spark, data_dir), 12, 24)


def dashboard_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscriber row with yes-to-one columns for churn and the six add-ons."""
    return flags.dashboard_flags(tables.subscribers(spark, data_dir))


def dashboard_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscriber row with the dashboard's four tenure bands."""
    return flags.dashboard_tenure_band(tables.subscribers(spark, data_dir))


def dashboard_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscriber row with the dashboard's three price bands."""
    return flags.dashboard_price_band(tables.subscribers(spark, data_dir))


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscriber row with categories rewritten to the catalogue's canonical spelling."""
    domains = text.domains_from_table(tables.known_values(spark, data_dir))
    return text.normalize(tables.subscribers(spark, data_dir), schema.CATEGORICAL_COLUMNS, domains)


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers with a missing monthly charge and with a missing total charge."""
    return tables.subscribers(spark, data_dir).agg(
        F.count_if(F.col("MonthlyCharges").isNull()).alias("Total_Null_MonthlyCharges"),
        F.count_if(F.col("TotalCharges").isNull()).alias("Total_Null_TotalCharges"),
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten rows with the smallest customerID, unchanged, for a visual check."""
    return tables.subscribers(spark, data_dir).orderBy("customerID").limit(10)


# ---------------------------------------------------------------- rates and profiles


def churn_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall churn as a percentage of all subscribers; null for an empty table."""
    df = canonical_subscribers(spark, data_dir, "Churn")
    return rates.overall(df, churned()).select(
        exact.percent(F.col("k"), F.col("n")).alias("churn_global_pct")
    )


def churn_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn percentage per four-way price band, in band order."""
    df = canonical_subscribers(spark, data_dir, "MonthlyCharges", "Churn")
    band = bands.PRICE_BANDS.column("MonthlyCharges").alias("price_band")
    out = rates.rate_by(df, [band], churned(), "churn_pct").select("price_band", "churn_pct")
    return out.orderBy(bands.PRICE_BANDS.order(F.col("price_band")))


def churn_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn percentage per six-way tenure band, in band order."""
    df = canonical_subscribers(spark, data_dir, "tenure", "Churn")
    band = bands.TENURE_BANDS.column("tenure").alias("tenure_band")
    out = rates.rate_by(df, [band], churned(), "churn_pct").select("tenure_band", "churn_pct")
    return out.orderBy(bands.TENURE_BANDS.order(F.col("tenure_band")))


def _churn_by(spark: SparkSession, data_dir: str, column: str, keep: list[str]) -> DataFrame:
    df = canonical_subscribers(spark, data_dir, column, "Churn")
    out = rates.rate_by(df, [column], churned()).select(column, *keep)
    return _by_rate_then_label(out, "churn_rate", column)


def churn_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churned customers and churn percentage per contract, highest first."""
    return _churn_by(spark, data_dir, "Contract", ["customers", "customers_churn", "churn_rate"])


def churn_by_internet_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and churn percentage per internet service, highest first."""
    return _churn_by(spark, data_dir, "InternetService", ["customers", "churn_rate"])


def churn_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churned customers and churn percentage per payment method, highest first."""
    return _churn_by(
        spark, data_dir, "PaymentMethod", ["customers", "customers_churn", "churn_rate"]
    )


def churn_by_senior_citizen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churned customers and churn percentage per SeniorCitizen value (1, 0, or
    null for unknown), highest rate first, ties by value."""
    df = canonical_subscribers(spark, data_dir, "SeniorCitizen", "Churn")
    out = rates.rate_by(df, ["SeniorCitizen"], F.coalesce(churned(), F.lit(False)))
    return out.select("SeniorCitizen", "customers", "customers_churn", "churn_rate").orderBy(
        F.col("churn_rate").desc_nulls_last(), F.col("SeniorCitizen").asc_nulls_last()
    )


def churn_by_tenure_and_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churned customers and churn percentage per contract type and six-way
    tenure band, to tell the tenure effect from the contract effect. Ordered by contract
    label, then band order."""
    df = canonical_subscribers(spark, data_dir, "Contract", "tenure", "Churn")
    banded = df.select("Contract", bands.TENURE_BANDS.column("tenure").alias("tenure_band"), "Churn")
    out = rates.rate_by(banded, ["Contract", "tenure_band"], F.coalesce(churned(), F.lit(False)))
    return out.select("Contract", "tenure_band", "customers", "customers_churn", "churn_rate").orderBy(
        "Contract", bands.TENURE_BANDS.order(F.col("tenure_band"))
    )


def churn_by_price_and_internet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churned customers and churn percentage per internet service type and
    four-way price band, to tell price sensitivity from the effect of the service itself.
    Ordered by service label, then band order."""
    df = canonical_subscribers(spark, data_dir, "InternetService", "MonthlyCharges", "Churn")
    banded = df.select(
        "InternetService", bands.PRICE_BANDS.column("MonthlyCharges").alias("price_band"), "Churn"
    )
    out = rates.rate_by(banded, ["InternetService", "price_band"], F.coalesce(churned(), F.lit(False)))
    return out.select("InternetService", "price_band", "customers", "customers_churn", "churn_rate").orderBy(
        "InternetService", bands.PRICE_BANDS.order(F.col("price_band"))
    )


def churn_by_addon_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churned customers and churn percentage by how many of the six add-on
    services a customer holds (0 to 6), to see whether bundling retains. Ordered by count."""
    addons = schema.ADDONS
    held = sum(flags.yes_flag(c) for c in addons)
    df = canonical_subscribers(spark, data_dir, *addons, "Churn").select(held.alias("addons"), "Churn")
    out = rates.rate_by(df, ["addons"], F.coalesce(churned(), F.lit(False)))
    return out.select(F.col("addons").cast("int").alias("addons"), "customers", "customers_churn", "churn_rate").orderBy(
        "addons"
    )


def addon_drilldown(df: DataFrame, addon: str, rate_name: str = "churn_rate") -> DataFrame:
    """Churn per value of an add-on among DSL and fiber customers (canonical ``df``)."""
    internet = F.col("InternetService").isin(INTERNET) & (
        F.col(addon) != F.lit("No internet service")
    )
    return rates.rate_by(df.where(internet), [addon], churned(), rate_name).select(
        addon, "customers", rate_name
    )


def _addon_report(spark: SparkSession, data_dir: str, addon: str, rate_name: str = "churn_rate"):
    df = canonical_subscribers(spark, data_dir, "InternetService", addon, "Churn")
    return addon_drilldown(df, addon, rate_name)


def churn_by_online_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn by OnlineSecurity value among customers with DSL or fiber internet."""
    return _addon_report(spark, data_dir, "OnlineSecurity", "churn_rate_pct")


def churn_by_online_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn by OnlineBackup value among customers with DSL or fiber internet."""
    return _addon_report(spark, data_dir, "OnlineBackup")


def churn_by_device_protection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn by DeviceProtection value among customers with DSL or fiber internet."""
    return _addon_report(spark, data_dir, "DeviceProtection")


def churn_by_tech_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn by TechSupport value among customers with DSL or fiber internet."""
    return _addon_report(spark, data_dir, "TechSupport")


def churn_by_streaming_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn by StreamingMovies value among customers with DSL or fiber internet."""
    return _addon_report(spark, data_dir, "StreamingMovies")


def churn_by_streaming_tv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn by StreamingTV value among customers with DSL or fiber internet."""
    return _addon_report(spark, data_dir, "StreamingTV")


def monthly_charges_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest, smallest and mean monthly charge, to choose price tiers."""
    df = tables.subscribers(spark, data_dir)
    return rates.range_stats(df, "MonthlyCharges", money=True).select(
        F.col("max_v").alias("max_charge"),
        F.col("min_v").alias("min_charge"),
        F.col("mean_v").alias("avg_charge"),
    )


def tenure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest, shortest and mean tenure in months, to choose tenure tiers."""
    df = tables.subscribers(spark, data_dir)
    return rates.range_stats(df, "tenure", money=False).select(
        F.col("max_v").alias("max_tenure"),
        F.col("min_v").alias("min_tenure"),
        F.col("mean_v").alias("avg_tenure"),
    )


def revenue_loss_of(df: DataFrame) -> DataFrame:
    """Customers and monthly revenue lost to cancellation (canonical Churn in ``df``)."""
    s = rates.revenue_summary(df, churned())
    return s.select(
        F.col("n").alias("total_clientes"),
        F.col("k_or_null").alias("clientes_que_cancelaram"),
        exact.percent(F.col("k"), F.col("n")).alias("clientes_cancelaram_pct"),
        F.col("revenue").alias("renda_mensal"),
        F.col("lost").alias("perda_rendamensal"),
        exact.money_percent(F.col("lost"), F.col("revenue")).alias("perda_renda_pct"),
    )


def revenue_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and monthly recurring revenue lost to cancellation."""
    return revenue_loss_of(canonical_subscribers(spark, data_dir, "MonthlyCharges", "Churn"))


# ---------------------------------------------------------------- uplift

UPLIFT_NAMES = {
    "feature": "feature",
    "users_with": "users_with",
    "churn_with": "churn_with",
    "churn_without": "churn_without",
    "uplift": "uplift",
    "churn_global": "churn_global",
}


def addon_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn with and without each add-on and the difference, highest uplift first."""
    df = canonical_subscribers(spark, data_dir, *schema.ADDONS, "Churn")
    comparisons = [Comparison(a, F.col(a) == F.lit("Yes")) for a in schema.ADDONS]
    out = versus_rest(df, churned(), comparisons, UPLIFT_NAMES)
    return out.orderBy(F.col("uplift").desc_nulls_last(), F.col("feature").asc())


def demographic_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn with and without senior age, a partner and dependents, and the difference."""
    df = canonical_subscribers(spark, data_dir, "SeniorCitizen", "Partner", "Dependents", "Churn")
    senior = F.col("SeniorCitizen")
    comparisons = [
        Comparison("SeniorCitizen", senior == F.lit(1), senior == F.lit(0)),
        Comparison("Partner", F.col("Partner") == F.lit("Yes")),
        Comparison("Dependents", F.col("Dependents") == F.lit("Yes")),
    ]
    return versus_rest(df, churned(), comparisons, {**UPLIFT_NAMES, "churn_global": "global_churn"})


def _tier_uplift(df: DataFrame, tiers: bands.Bands, value: str, names, size_name: str):
    tier = tiers.column(value)
    comparisons = [
        Comparison(name, tier == F.lit(label), null_when_empty=True)
        for name, label in zip(names, tiers.labels)
    ]
    return versus_rest(
        df,
        churned(),
        comparisons,
        {**UPLIFT_NAMES, "feature": "tier", "users_with": size_name, "churn_global": "global_churn"},
    )


def price_tier_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn in each price tier (cuts 40 and 80) against all other customers."""
    df = canonical_subscribers(spark, data_dir, "MonthlyCharges", "Churn")
    return _tier_uplift(df, bands.PRICE_TIERS, "MonthlyCharges", bands.PRICE_TIER_NAMES, "sum_tier")


def tenure_tier_uplift_with_cuts(df: DataFrame, low_cut: int, medium_cut: int) -> DataFrame:
    return _tier_uplift(
        df, bands.tenure_tiers(low_cut, medium_cut), "tenure", bands.TENURE_TIER_NAMES, "sum_tenure"
    )


def tenure_tier_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn in each tenure tier (cuts 15 and 35 months) against all other customers."""
    df = canonical_subscribers(spark, data_dir, "tenure", "Churn")
    return tenure_tier_uplift_with_cuts(df, 15, 35)


def tenure_tier_uplift_12_24(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn in each tenure tier (cuts 12 and 24 months) against all other customers."""
    df = canonical_subscribers(spark, data_dir, "tenure", "Churn")
    return tenure_tier_uplift_with_cuts(df, 12, 24)


def _grouped_counts(df: DataFrame, *by: Column | str) -> DataFrame:
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(churned()).alias("k"),
        F.sum(F.when(churned(), F.lit(1))).cast("bigint").alias("k_or_null"),
    )


def monthly_contract_payment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among month-to-month customers, churn per payment method against the overall rate."""
    df = canonical_subscribers(spark, data_dir, "Contract", "PaymentMethod", "Churn")
    monthly = (F.col("Contract") == F.lit("Month-to-month")).alias("monthly")
    grouped = rates.with_totals(_grouped_counts(df, monthly, "PaymentMethod"), "n", "k")
    g, r, diff, ratio = versus_baseline(grouped, "n", "k", "all_n", "all_k")
    out = grouped.where(F.col("monthly")).select(
        "PaymentMethod",
        F.col("k_or_null").alias("churn_sum"),
        r.alias("churn_pct_grupo"),
        g.alias("global_churn"),
        ratio(4).alias("churn_pct_total"),
        diff.alias("uplift"),
    )
    return _by_rate_then_label(out, "churn_pct_grupo", "PaymentMethod")


def paperless_billing_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn for paperless and paper billing against the overall rate."""
    df = canonical_subscribers(spark, data_dir, "PaperlessBilling", "Churn")
    grouped = rates.with_totals(_grouped_counts(df, "PaperlessBilling"), "n", "k")
    g, r, diff, ratio = versus_baseline(grouped, "n", "k", "all_n", "all_k")
    return grouped.select(
        "PaperlessBilling",
        F.col("n").alias("total_clientes"),
        F.col("k").alias("churn_count"),
        r.alias("churn_pct"),
        g.alias("global_churn"),
        diff.alias("uplift"),
        ratio(2).alias("churn_pct_total"),
    )


def churn_uplift_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category of every subscriber column, ranked by churn uplift against the rest.

    All columns are unpivoted in one pass (an ``Expand`` before the partial aggregate), so
    the table is scanned once. Numeric columns enter through their analysis bands. Rates are
    4-decimal fractions; ``uplift_rank`` 1 is the category whose customers churn most above
    everyone else (ties by dimension and category).
    """
    cats = [c for c in schema.CATEGORICAL_COLUMNS if c != "Churn"]
    df = canonical_subscribers(
        spark, data_dir, *cats, "SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges", "Churn"
    )
    wide = df.select(
        churned().alias("churned"),
        *[F.col(c) for c in cats],
        F.col("SeniorCitizen").cast("string").alias("SeniorCitizen"),
        bands.TENURE_BANDS.column("tenure").alias("tenure_band"),
        bands.PRICE_BANDS.column("MonthlyCharges").alias("price_band"),
        F.when(F.col("TotalCharges").isNotNull(), bands.TOTAL_BANDS.column("TotalCharges")).alias("total_band"),
    )
    dims = cats + ["SeniorCitizen", "tenure_band", "price_band", "total_band"]
    long = wide.unpivot(["churned"], dims, "dimension", "category")
    grouped = long.groupBy("dimension", "category").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("churned").alias("customers_churn")
    )
    # Every customer appears once per dimension, so one dimension's sums are the totals.
    first_dim = dims[0]
    totals = grouped.where(F.col("dimension") == F.lit(first_dim)).agg(
        F.sum("customers").alias("all_n"), F.sum("customers_churn").alias("all_k")
    )
    g = grouped.crossJoin(F.broadcast(totals))
    n, k = F.col("customers"), F.col("customers_churn")
    rest_n, rest_k = F.col("all_n") - n, F.col("all_k") - k
    scored = g.select(
        "dimension",
        "category",
        "customers",
        "customers_churn",
        exact.fraction(k, n).alias("churn_rate"),
        exact.fraction(rest_k, rest_n).alias("churn_rest"),
        exact.fraction_difference(k, n, rest_k, rest_n).alias("uplift"),
    )
    rank = F.row_number().over(
        Window.orderBy(F.col("uplift").desc_nulls_last(), "dimension", "category")
    )
    return scored.withColumn("uplift_rank", rank).orderBy("uplift_rank")


# ---------------------------------------------------------------- segments

def service_tokens() -> list[tuple[str, Column]]:
    """Tokens of a service combination, in label order (canonical columns)."""
    return [
        ("Phone", F.col("PhoneService") == "Yes"),
        ("Internet_DSL", F.col("InternetService") == "DSL"),
        ("Internet_FiberOptic", F.col("InternetService") == "Fiber optic"),
        *[(a, F.col(a) == "Yes") for a in schema.ADDONS],
    ]

def profile_tokens() -> list[tuple[str, Column]]:
    """Tokens of a customer profile, in label order (canonical columns)."""
    return [
        ("Senior", F.col("SeniorCitizen") == 1),
        ("Partner", F.col("Partner") == "Yes"),
        ("Dependents", F.col("Dependents") == "Yes"),
        *service_tokens(),
        ("Contr. One Year", F.col("Contract") == "One year"),
        ("Contr. Two years", F.col("Contract") == "Two year"),
        ("Contr. Month-to-month", F.col("Contract") == "Month-to-month"),
        ("Paym. Mailed", F.col("PaymentMethod") == "Mailed check"),
        ("Paym. Electronic", F.col("PaymentMethod") == "Electronic check"),
        ("Paym. Credit card", F.col("PaymentMethod") == "Credit card (automatic)"),
        ("Paym. Bank transfer", F.col("PaymentMethod") == "Bank transfer (automatic)"),
        # Marks paperless customers; the label is kept as the reports have always shown it.
        ("Paper Bill", F.col("PaperlessBilling") == "Yes"),
    ]


def top_service_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five service combinations with the highest churn rate, any size."""
    cols = ["PhoneService", "InternetService", *schema.ADDONS, "Churn"]
    df = canonical_subscribers(spark, data_dir, *cols)
    return segments.top_segments(df, churned(), service_tokens(), k=5, min_support=1)


def top_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customer profiles of at least 15 customers with the highest churn rate."""
    cols = [
        "SeniorCitizen", "Partner", "Dependents", "PhoneService", "InternetService",
        *schema.ADDONS, "Contract", "PaymentMethod", "PaperlessBilling", "Churn",
    ]
    df = canonical_subscribers(spark, data_dir, *cols)
    return segments.top_segments(df, churned(), profile_tokens(), k=10, min_support=15)


# ---------------------------------------------------------------- dashboard tables


def dashboard_kpis_of(df: DataFrame) -> DataFrame:
    s = rates.revenue_summary(df, churned())
    return s.select(
        exact.percent(F.col("k"), F.col("n")).alias("churn_rate"),
        F.col("lost").alias("lost_revenue"),
        exact.money_percent(F.col("lost"), F.col("revenue")).alias("lost_revenue_pct"),
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate, monthly revenue lost and its share of all monthly revenue."""
    return dashboard_kpis_of(canonical_subscribers(spark, data_dir, "MonthlyCharges", "Churn"))


def dashboard_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn by gender, partner, dependents and senior status in one table."""
    df = canonical_subscribers(
        spark, data_dir, "gender", "Partner", "Dependents", "SeniorCitizen", "Churn"
    )
    wide = df.select(
        churned().alias("churned"),
        "gender",
        "Partner",
        "Dependents",
        F.col("SeniorCitizen").cast("string").alias("SeniorCitizen"),
    )
    long = wide.unpivot(
        ["churned"], ["gender", "Partner", "Dependents", "SeniorCitizen"], "dimension", "category"
    )
    return rates.rate_by(long, ["dimension", "category"], F.col("churned"))


def dashboard_churn_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per dashboard price band."""
    df = canonical_subscribers(spark, data_dir, "MonthlyCharges", "Churn")
    band = bands.DASHBOARD_PRICE.column("MonthlyCharges").alias("faixa_price")
    return rates.rate_by(df, [band], churned())


def dashboard_churn_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per dashboard tenure band."""
    df = canonical_subscribers(spark, data_dir, "tenure", "Churn")
    band = bands.DASHBOARD_TENURE.column("tenure").alias("faixa_tenure")
    return rates.rate_by(df, [band], churned())


def dashboard_service_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn of users against non-users of each add-on service."""
    df = canonical_subscribers(spark, data_dir, *schema.ADDONS, "Churn")
    wide = df.select(
        churned().alias("churned"),
        *[flags.as_int_flag(F.col(a) == F.lit("Yes")).alias(a) for a in schema.ADDONS],
    )
    long = wide.unpivot(["churned"], schema.ADDONS, "service", "uses_service")
    return rates.rate_by(long, ["service", "uses_service"], F.col("churned"))


def avg_ticket_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly charge per contract type."""
    df = canonical_subscribers(spark, data_dir, "Contract", "MonthlyCharges")
    return df.groupBy("Contract").agg(
        F.count(F.lit(1)).alias("customers"),
        exact.money_mean(F.sum("MonthlyCharges"), F.count("MonthlyCharges")).alias("avg_ticket"),
    )


def revenue_active_vs_churned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue kept by active customers and lost with cancelled ones."""
    df = canonical_subscribers(spark, data_dir, "Churn", "MonthlyCharges")
    return rates.revenue_by(df, "Churn")


def revenue_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per payment method."""
    df = canonical_subscribers(spark, data_dir, "PaymentMethod", "MonthlyCharges")
    return rates.revenue_by(df, "PaymentMethod")


def churn_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn over every combination of contract, internet service and payment method,
    with all subtotals and the grand total (one ``Expand`` and one aggregate)."""
    domains = text.domains_from_table(tables.known_values(spark, data_dir))
    df = canonical_subscribers(
        spark, data_dir, "Contract", "InternetService", "PaymentMethod", "Churn", domains=domains
    )
    return (
        df.cube("Contract", "InternetService", "PaymentMethod")
        .agg(*rates.counts(churned()))
        .withColumn("churn_rate", exact.percent(F.col("customers_churn"), F.col("customers")))
    )


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of monthly charges per contract type.

    ``percentile_approx`` keeps a mergeable sketch per group, so a dominant contract type is
    summarised inside each task; with accuracy 10000 a returned rank is within n/10000.
    """
    df = canonical_subscribers(spark, data_dir, "Contract", "MonthlyCharges")
    q = F.percentile_approx("MonthlyCharges", [0.25, 0.5, 0.75, 0.9], 10000)
    out = (
        df.where(F.col("MonthlyCharges").isNotNull())
        .groupBy("Contract")
        .agg(F.count(F.lit(1)).alias("customers"), q.alias("q"))
    )
    return out.select(
        "Contract",
        "customers",
        *[F.col("q")[i].cast("decimal(7,2)").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])],
    )


def survival_of(subscribers: DataFrame, by: list[str]) -> DataFrame:
    """Kaplan–Meier survival over tenure months within each group of ``by``: cancellation is the
    event, active customers are censored at their tenure. ``subscribers`` has canonical values.

    The per-month counts are one row per group and month, so the running sums and products over
    them are small whatever the number of customers.
    """
    per_month = subscribers.where(F.col("tenure").isNotNull()).groupBy(*by, "tenure").agg(
        F.count(F.lit(1)).alias("n_t"), F.count_if(churned()).alias("d_t")
    )
    months = per_month.groupBy(*by).agg(F.max("tenure").alias("max_t")).select(
        *by, F.explode(F.sequence(F.lit(0), F.col("max_t"))).alias("tenure"), F.lit(0).alias("n_t"), F.lit(0).alias("d_t")
    )
    full = per_month.unionByName(months).groupBy(*by, "tenure").agg(F.sum("n_t").alias("n_t"), F.sum("d_t").alias("d_t"))
    group = Window.partitionBy(*by)
    later = group.orderBy(F.col("tenure").desc()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = group.orderBy(F.col("tenure").asc()).rowsBetween(Window.unboundedPreceding, 0)
    with_risk = full.withColumn("at_risk", F.sum("n_t").over(later).cast("bigint"))
    hazard = F.when(F.col("at_risk") > 0, F.col("d_t") / F.col("at_risk"))
    return (
        with_risk.withColumn("hazard", hazard)
        .withColumn(
            "survival", F.product(F.lit(1.0) - F.coalesce(F.col("hazard"), F.lit(0.0))).over(earlier)
        )
        .select(
            *by,
            F.col("tenure").cast("int").alias("tenure"),
            "at_risk",
            F.col("d_t").cast("bigint").alias("events"),
            "hazard",
            "survival",
        )
        .orderBy(*by, "tenure")
    )


def tenure_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival curve of all customers over tenure months."""
    return survival_of(canonical_subscribers(spark, data_dir, "tenure", "Churn"), [])


def churn_by_tenure_month_and_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival curve within each contract type, to find each contract's months of greatest risk."""
    domains = text.domains_from_table(tables.known_values(spark, data_dir))
    df = canonical_subscribers(spark, data_dir, "Contract", "tenure", "Churn", domains=domains)
    return survival_of(df, ["Contract"])


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected remaining months and monthly revenue of every active customer, from the
    tenure survival curve.

    A customer active at tenure ``T`` stays to a later month ``t`` with probability
    ``S(t) / S(T)``, so the expected further months within the observed horizon are the sum
    of that ratio over ``t > T`` (a restricted mean: no months beyond the longest tenure).
    ``lifetime_value`` is that times MonthlyCharges, rounded half away from zero to cents.
    The curve has one row per tenure month, so it is sent to every task and no customer is
    shuffled.
    """
    curve = tenure_survival_curve(spark, data_dir).select("tenure", "survival")
    after = Window.orderBy(F.col("tenure").desc()).rowsBetween(Window.unboundedPreceding, -1)
    remaining = curve.select(
        "tenure",
        F.when(
            F.col("survival") > 0,
            F.coalesce(F.sum("survival").over(after), F.lit(0.0)) / F.col("survival"),
        ).alias("expected_remaining_months"),
    )
    active = canonical_subscribers(spark, data_dir, "customerID", "tenure", "MonthlyCharges", "Churn").where(
        F.col("tenure").isNotNull() & ~F.coalesce(churned(), F.lit(False))
    )
    value = F.round(F.col("MonthlyCharges").cast("double") * F.col("expected_remaining_months"), 2)
    return active.join(F.broadcast(remaining), "tenure", "left").select(
        "customerID",
        "tenure",
        "MonthlyCharges",
        "expected_remaining_months",
        value.cast("decimal(38,2)").alias("lifetime_value"),
    )


# ---------------------------------------------------------------- named views

VIEW_BUILDERS = {
    "telco_clean": flags.with_churn_flag,
    "telco_price_tenure": flags.with_price_tenure_bands,
    "telco_features": flags.addon_flags,
    "telco_life": flags.demographic_flags,
    "telco_price": flags.price_tiers,
    "telco_tenure": flags.tenure_tiers,
    "telco_tenure_12_24": lambda df: flags.tenure_tiers(df, 12, 24),
    "telco_dashboard": lambda df: flags.dashboard_price_band(
        flags.dashboard_tenure_band(flags.dashboard_flags(df))
    ),
}


def publish_views(subscribers: DataFrame) -> list[str]:
    """Register the flag, band and tier projections of ``subscribers`` as temporary views
    under fixed names, replacing older definitions. Returns the view names."""
    for name, build in VIEW_BUILDERS.items():
        build(subscribers).createOrReplaceTempView(name)
    return list(VIEW_BUILDERS)


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the named views over the subscriber table and report each view's row count,
    read through the views themselves with SQL."""
    names = publish_views(tables.subscribers(spark, data_dir))
    union = " UNION ALL ".join(
        f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names
    )
    return spark.sql(union)
