"""Churn uplift: a group's churn rate against everyone else, or against the whole table.

``versus_rest`` computes every group of several yes/no or tier definitions in a single
aggregate over the input, then turns the wide row into one row per group with ``inline``.
That is one scan and one tiny shuffle however many groups are compared.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import exact


@dataclass(frozen=True)
class Comparison:
    """A named group: rows where ``with_`` holds, against rows where ``without`` holds.

    ``without=None`` means every row outside the group. ``null_when_empty`` reports an empty
    group with a null size instead of 0.
    """

    name: str
    with_: Column
    without: Column | None = None
    null_when_empty: bool = False


def versus_rest(
    df: DataFrame,
    churned: Column,
    comparisons: Sequence[Comparison],
    names: dict[str, str],
    digits: int = 4,
) -> DataFrame:
    """One row per comparison with size, both rates, uplift and the overall rate.

    ``names`` maps the logical outputs ``feature, users_with, churn_with, churn_without,
    uplift, churn_global`` to the column names to emit. Rates are fractions rounded half
    away from zero; uplift is computed from the unrounded rates, then rounded.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(churned).alias("k")]
    for i, cmp in enumerate(comparisons):
        aggs.append(F.count_if(cmp.with_).alias(f"wn{i}"))
        aggs.append(F.count_if(cmp.with_ & churned).alias(f"wk{i}"))
        if cmp.without is not None:
            aggs.append(F.count_if(cmp.without).alias(f"on{i}"))
            aggs.append(F.count_if(cmp.without & churned).alias(f"ok{i}"))
    wide = df.agg(*aggs)

    rows = []
    n, k = F.col("n"), F.col("k")
    for i, cmp in enumerate(comparisons):
        wn, wk = F.col(f"wn{i}"), F.col(f"wk{i}")
        if cmp.without is not None:
            on, ok = F.col(f"on{i}"), F.col(f"ok{i}")
        else:
            on, ok = n - wn, k - wk
        size = F.when(wn > 0, wn) if cmp.null_when_empty else wn
        rows.append(
            F.struct(
                F.lit(cmp.name).alias(names["feature"]),
                size.cast("bigint").alias(names["users_with"]),
                exact.fraction(wk, wn, digits).alias(names["churn_with"]),
                exact.fraction(ok, on, digits).alias(names["churn_without"]),
                exact.fraction_difference(wk, wn, ok, on, digits).alias(names["uplift"]),
                exact.fraction(k, n, digits).alias(names["churn_global"]),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def versus_baseline(grouped: DataFrame, n: str, k: str, all_n: str, all_k: str, digits: int = 4):
    """Columns comparing a group's unrounded rate ``r = k/n`` with ``g``, the overall rate
    rounded to ``digits`` decimals: returns ``(g, r, r - g, r / g)`` as expressions, each
    rounded half away from zero (``r / g`` to ``digits`` decimals)."""
    f = 10**digits
    g_unscaled = exact.scaled_quotient(F.col(all_k), F.col(all_n), digits)
    g = exact.unscaled_to_decimal(g_unscaled, digits)
    r = exact.fraction(F.col(k), F.col(n), digits)
    nn, kk = exact.as_int(F.col(n)), exact.as_int(F.col(k))
    diff = exact.rounded_quotient(kk * F.lit(f) - exact.as_int(g_unscaled) * nn, nn * F.lit(f), digits)

    def ratio(d: int) -> Column:
        return exact.rounded_quotient(kk * F.lit(f), nn * exact.as_int(g_unscaled), d)

    return g, r, diff, ratio


def matched_difference(df: DataFrame, churned: Column, features: dict[str, Column], alike: Sequence[str]) -> DataFrame:
    """``feature, compared, adjusted_uplift``: churn with less churn without each feature, among
    customers who agree in the ``alike`` columns (null agrees with null).

    This is the Mantel-Haenszel risk difference. Groups that hold both kinds of customer are averaged,
    weighted by w * v / (w + v) for w customers with and v without the feature, and ``compared`` counts their
    customers. The difference is null if there is no such group. ``churned`` and the features must not be null.
    """
    sums = [F.count(F.lit(1)).alias("n"), F.count_if(churned).alias("k")]
    for name, has in features.items():
        sums += [F.count_if(has).alias(f"n_{name}"), F.count_if(has & churned).alias(f"k_{name}")]
    groups = df.groupBy(*alike).agg(*sums)
    each = [
        F.struct(F.lit(name).alias("feature"), F.col(f"n_{name}").alias("w"), F.col(f"k_{name}").alias("kw"))
        for name in features
    ]
    rows = groups.select("n", "k", F.inline(F.array(*each))).withColumn("v", F.col("n") - F.col("w"))
    both = (F.col("w") > 0) & (F.col("v") > 0)
    difference = F.col("kw") / F.col("w") - (F.col("k") - F.col("kw")) / F.col("v")
    weight = F.col("w") * (F.col("v") / F.col("n"))
    return rows.groupBy("feature").agg(
        F.coalesce(F.sum(F.when(both, F.col("n"))), F.lit(0)).alias("compared"),
        (F.sum(F.when(both, difference * weight)) / F.sum(F.when(both, weight))).alias("adjusted_uplift"),
    )


def effect_of_change(df: DataFrame, group: str, unchanged: str, churned: Column, alike: Sequence[str]) -> DataFrame:
    """``group, changed, matched, rate, expected_rate, effect`` for each value of ``group`` but ``unchanged``.

    ``changed`` counts a value's customers and ``matched`` those with an unchanged customer who agrees in the
    ``alike`` columns (null agrees with null). ``rate`` is the churn of the matched, ``expected_rate`` the mean
    over them of the churn among each one's unchanged counterparts, and ``effect`` the difference. Rates
    are null if nobody is matched. ``churned`` must not be null.
    """
    counts = df.groupBy(*alike, group).agg(F.count(F.lit(1)).alias("n"), F.count_if(churned).alias("k"))
    same = Window.partitionBy(*alike)  # one row per value of the group
    stays = F.col(group) == F.lit(unchanged)
    base = F.try_divide(F.sum(F.when(stays, F.col("k"))).over(same), F.sum(F.when(stays, F.col("n"))).over(same))
    matched = F.col("base").isNotNull()
    sums = counts.withColumn("base", base).where(~stays).groupBy(group).agg(
        F.sum("n").alias("changed"),
        F.coalesce(F.sum(F.when(matched, F.col("n"))), F.lit(0)).alias("matched"),
        F.sum(F.when(matched, F.col("k"))).alias("k"),
        F.sum(F.col("n") * F.col("base")).alias("expected"),
    )
    rate, expected = F.try_divide("k", "matched"), F.try_divide("expected", "matched")
    return sums.select(
        group, "changed", "matched", rate.alias("rate"), expected.alias("expected_rate"), (rate - expected).alias("effect")
    )
