"""Grouped churn counts and rates, range statistics and revenue sums.

Every aggregate is a hash aggregate with a partial (map-side) step, so a very common group
value is combined inside each task before the shuffle and never concentrates rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import exact

MONEY = "decimal(38,2)"


def counts(churned: Column) -> list[Column]:
    """``customers`` (rows) and ``customers_churn`` (rows where ``churned``)."""
    return [
        F.count(F.lit(1)).alias("customers"),
        F.count_if(churned).alias("customers_churn"),
    ]


def rate_by(
    df: DataFrame,
    by: Sequence[str | Column],
    churned: Column,
    rate_name: str = "churn_rate",
) -> DataFrame:
    """Per group: ``customers``, ``customers_churn`` and the percentage ``rate_name``."""
    return (
        df.groupBy(*by)
        .agg(*counts(churned))
        .withColumn(rate_name, exact.percent(F.col("customers_churn"), F.col("customers")))
    )


def with_totals(grouped: DataFrame, n: str, k: str, prefix: str = "all") -> DataFrame:
    """Attach the sums of ``n`` and ``k`` over all groups as ``{prefix}_n`` / ``{prefix}_k``.

    The totals are one row, so they are broadcast; summing group counts lets Spark reuse the
    grouped exchange instead of scanning the table again.
    """
    totals = grouped.agg(
        F.sum(n).alias(f"{prefix}_n"), F.sum(k).alias(f"{prefix}_k")
    )
    return grouped.crossJoin(F.broadcast(totals))


def overall(df: DataFrame, churned: Column) -> DataFrame:
    """One row: ``n`` (rows) and ``k`` (churned rows) over the whole input."""
    return df.agg(F.count(F.lit(1)).alias("n"), F.count_if(churned).alias("k"))


def range_stats(df: DataFrame, column: str, money: bool) -> DataFrame:
    """One row: max, min and the exact mean (2 decimals) of non-null ``column``."""
    c = F.col(column)
    agg = df.agg(
        F.max(c).alias("max_v"),
        F.min(c).alias("min_v"),
        F.sum(c).alias("sum_v"),
        F.count(c).alias("count_v"),
    )
    mean = (
        exact.money_mean(F.col("sum_v"), F.col("count_v"))
        if money
        else exact.rounded_quotient(F.col("sum_v"), F.col("count_v"), 2)
    )
    return agg.select("max_v", "min_v", mean.alias("mean_v"))


def revenue_summary(df: DataFrame, churned: Column, charge: str = "MonthlyCharges") -> DataFrame:
    """One row of customer and monthly-revenue totals, overall and for churned rows.

    Columns: ``n``, ``k`` (churned, 0 if none), ``k_or_null`` (null if none), ``revenue``,
    ``lost`` (null when no churned row has a charge).
    """
    c = F.col(charge)
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(churned).alias("k"),
        F.sum(F.when(churned, F.lit(1))).cast("bigint").alias("k_or_null"),
        F.sum(c).cast(MONEY).alias("revenue"),
        F.sum(F.when(churned, c)).cast(MONEY).alias("lost"),
    )


def revenue_by(df: DataFrame, by: str, charge: str = "MonthlyCharges") -> DataFrame:
    """Per group: ``customers`` and ``revenue`` (sum of charges, nulls skipped)."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(charge).cast(MONEY).alias("revenue")
    )
