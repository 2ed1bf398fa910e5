"""Row-preserving projections: the churn flag, yes/no flags, bands and tiers.

Each function takes a subscriber DataFrame and returns one row per input row. Text matching
ignores case and accents (see :mod:`churnlens.functions.text`); stored values pass through
unchanged unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens import schema
from churnlens.functions import bands, text

YES_NO = ["Yes", "No"]
ADDON_DOMAIN = schema.CATEGORY_DOMAINS["OnlineSecurity"]


def yes_flag(column: str):
    """1 when ``column`` matches Yes, else 0."""
    return text.flag(column, "Yes", schema.CATEGORY_DOMAINS.get(column, YES_NO))


def with_churn_flag(df: DataFrame) -> DataFrame:
    """All columns, plus ``is_churn`` (1 when Churn matches Yes)."""
    return df.withColumn("is_churn", yes_flag("Churn"))


def with_price_tenure_bands(df: DataFrame) -> DataFrame:
    """Churn flag plus a four-way price band and a six-way tenure band."""
    return with_churn_flag(df).withColumns(
        {
            "price_band": bands.PRICE_BANDS.column("MonthlyCharges"),
            "tenure_band": bands.TENURE_BANDS.column("tenure"),
        }
    )


ADDON_FLAG_NAMES = {
    "OnlineSecurity": "f_Security",
    "OnlineBackup": "f_Backup",
    "DeviceProtection": "f_Protection",
    "TechSupport": "f_Support",
    "StreamingTV": "f_TV",
    "StreamingMovies": "f_Movies",
}


def addon_flags(df: DataFrame) -> DataFrame:
    """Key, churn flag, InternetService as stored and six add-on flags."""
    return df.select(
        "customerID",
        yes_flag("Churn").alias("is_churn"),
        "InternetService",
        *[yes_flag(c).alias(name) for c, name in ADDON_FLAG_NAMES.items()],
    )


def demographic_flags(df: DataFrame) -> DataFrame:
    """Key, churn flag, SeniorCitizen as stored, partner and dependents flags."""
    return df.select(
        "customerID",
        yes_flag("Churn").alias("is_churn"),
        "SeniorCitizen",
        yes_flag("Partner").alias("is_partner"),
        yes_flag("Dependents").alias("is_dependents"),
    )


def price_tiers(df: DataFrame) -> DataFrame:
    """Key, churn flag, MonthlyCharges and its low/medium/high tier."""
    return df.select(
        "customerID",
        yes_flag("Churn").alias("is_churn"),
        "MonthlyCharges",
        bands.PRICE_TIERS.column("MonthlyCharges").alias("price_tier"),
    )


def tenure_tiers(df: DataFrame, low_cut: int = 15, medium_cut: int = 35) -> DataFrame:
    """Key, churn flag, tenure and its low/medium/high tier."""
    return df.select(
        "customerID",
        yes_flag("Churn").alias("is_churn"),
        "tenure",
        bands.tenure_tiers(low_cut, medium_cut).column("tenure").alias("tenure_tier"),
    )


DASHBOARD_FLAG_NAMES = {"Churn": "is_churn", **{c: f"is_{c.lower()}" for c in schema.ADDONS}}


def dashboard_flags(df: DataFrame) -> DataFrame:
    """All columns plus yes-to-one flags for churn and the six add-ons."""
    return df.withColumns({name: yes_flag(c) for c, name in DASHBOARD_FLAG_NAMES.items()})


def dashboard_tenure_band(df: DataFrame) -> DataFrame:
    return df.withColumn("faixa_tenure", bands.DASHBOARD_TENURE.column("tenure"))


def dashboard_price_band(df: DataFrame) -> DataFrame:
    return df.withColumn("faixa_price", bands.DASHBOARD_PRICE.column("MonthlyCharges"))


def churned(df_column: str = "Churn"):
    """Boolean: the customer cancelled."""
    return text.matches(df_column, "Yes", YES_NO)


def as_int_flag(cond) -> F.Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
