"""Tiers of a number column that separate churned customers best."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import exact

TIERS = ("low", "medium", "high")
COLUMNS = "column_name string, tier string, up_to decimal(12,2), customers bigint, churned bigint"


def _turns(n: np.ndarray, k: np.ndarray, stack: list[int], new: int, side: int) -> None:
    """Add a point to one side of the hull of the points so far."""
    while len(stack) > 1:
        a, b = stack[-2], stack[-1]
        if side * (int(n[b] - n[a]) * int(k[new] - k[a]) - int(k[b] - k[a]) * int(n[new] - n[a])) > 0:
            break
        stack.pop()
    stack.append(new)


def best_cuts(customers: np.ndarray, churned: np.ndarray) -> tuple[int, int] | None:
    """Where to end the first and the second of three tiers of ascending values, or None for fewer than three.

    The best pair has the largest sum of churned² / customers over the tiers; of equal pairs the one with the lower first cut,
    then the lower second. For a given second cut the sum is a convex function of the customers and churned
    ones up to the first cut. It is therefore largest at a corner of the convex hull of those points, and only corners
    are tried. Candidates that are nearly equal are compared exactly.
    """
    n, k = np.cumsum(customers), np.cumsum(churned)
    if len(n) < 3:
        return None
    upper, lower, found = [], [], []
    for second in range(1, len(n) - 1):
        _turns(n, k, upper, second - 1, -1)
        _turns(n, k, lower, second - 1, 1)
        first = np.array(sorted({*upper, *lower}))
        value = k[first] ** 2 / n[first] + (k[second] - k[first]) ** 2 / (n[second] - n[first])
        value = value + (k[-1] - k[second]) ** 2 / (n[-1] - n[second])
        near = first[value >= value.max() * (1 - 1e-12)]
        found.append((float(value.max()), second, near.tolist()))
    bar = max(value for value, _, _ in found) * (1 - 1e-12)

    def exactly(pair: tuple[int, int]) -> Fraction:
        ends = [(0, 0), *((int(n[i]), int(k[i])) for i in (*pair, len(n) - 1))]
        return sum(Fraction((b[1] - a[1]) ** 2, b[0] - a[0]) for a, b in zip(ends, ends[1:]))

    pairs = [(first, second) for value, second, near in found if value >= bar for first in near]
    return min(pairs, key=lambda pair: (-exactly(pair), pair))


def best_tiers(df: DataFrame, column: str, churned: Column) -> DataFrame:
    """The three tiers of ``column`` that leave the least variance of churn within them, one row each with its
    largest value, customers and churn rate; none for fewer than three distinct values.

    Customers are counted per value on the cluster. Only those counts reach the driver; prices and months have as many values as their
    type allows, however many customers there are. Null values are left out.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
    counts = counts.agg(F.count(F.lit(1)).alias("n"), F.count_if(churned).alias("k")).orderBy("value").toArrow()
    n, k = counts.column("n").to_numpy().astype(float), counts.column("k").to_numpy().astype(float)
    cuts = best_cuts(n, k)
    rows = []
    if cuts is not None:
        edges = [0, cuts[0] + 1, cuts[1] + 1, len(n)]
        for tier, a, b in zip(TIERS, edges, edges[1:]):
            top = counts.column("value")[b - 1].as_py()
            rows.append((column, tier, str(top), int(n[a:b].sum()), int(k[a:b].sum())))
    found = df.sparkSession.createDataFrame(rows, COLUMNS.replace("decimal(12,2)", "string"))
    found = found.withColumn("up_to", F.col("up_to").cast("decimal(12,2)"))
    return found.withColumn("churn_rate", exact.percent(F.col("churned"), F.col("customers")))
