"""Customer segments: the top ones by churn rate, and a search for all that exceed the average.

In the top lists a segment is the label a customer gets by joining the tokens whose condition holds, so every
customer is in exactly one segment. The number of segments is bounded by the token list
(2^tokens at most), not by the table, so the grouped result is small; ``orderBy.limit``
becomes a top-k without a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import exact
from churnlens.operators import rates
from churnlens.sources.working_tables import WorkingTables

SEPARATOR = " + "


def segment_label(tokens: Sequence[tuple[str, Column]]) -> Column:
    """Join the names of the tokens whose condition holds with ``' + '``; none gives ''."""
    return F.concat_ws(SEPARATOR, *[F.when(cond, F.lit(name)) for name, cond in tokens])


def segment_counts(df: DataFrame, churned: Column, tokens: Sequence[tuple[str, Column]]) -> DataFrame:
    """``service_combo, total_customers, churned_customers`` of every segment."""
    return df.groupBy(segment_label(tokens).alias("service_combo")).agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(churned).alias("churned_customers"),
    )


def top_segments(
    df: DataFrame,
    churned: Column,
    tokens: Sequence[tuple[str, Column]],
    k: int,
    min_support: int = 1,
    digits: int = 4,
) -> DataFrame:
    """The ``k`` segments of at least ``min_support`` customers with the highest churn rate.

    The overall rate counts every customer, smaller segments included. Ties go to the
    smaller label. Columns: ``service_combo, total_customers, churned_customers,
    churn_rate, global_churn_rate, diff_vs_global``.
    """
    grouped = segment_counts(df, churned, tokens)
    with_all = rates.with_totals(grouped, "total_customers", "churned_customers")
    rate = exact.fraction(F.col("churned_customers"), F.col("total_customers"), digits)
    overall = exact.fraction(F.col("all_k"), F.col("all_n"), digits)
    scored = with_all.where(F.col("total_customers") >= F.lit(min_support)).select(
        "service_combo",
        "total_customers",
        "churned_customers",
        rate.alias("churn_rate"),
        overall.alias("global_churn_rate"),
    )
    return (
        scored.withColumn(
            "diff_vs_global",
            (F.col("churn_rate") - F.col("global_churn_rate")).cast(f"decimal(10,{digits})"),
        )
        .orderBy(F.col("churn_rate").desc(), F.col("service_combo").asc())
        .limit(k)
    )


def _trait_code(place: int, value: Column) -> Column:
    """A number for a column's value; numbers of later columns are larger."""
    return F.shiftleft(F.lit(place).cast("bigint"), 56) + F.xxhash64(value).bitwiseAND((1 << 56) - 1)


def _count_sets(profiles: DataFrame, size: int) -> DataFrame:
    """Customers and churned ones for all sets of ``size`` traits, each set in ascending order."""
    places = [f"trait_{i}" for i in range(size)]
    rows = profiles.withColumn(places[0], F.explode("traits"))
    for last, place in zip(places, places[1:]):
        rows = rows.withColumn(place, F.explode(F.filter("traits", lambda t: t > F.col(last))))
    found = rows.groupBy(*places).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    return found.select(F.array(*places).alias("traits"), "n", "k")


def above_average_sets(
    df: DataFrame, columns: Sequence[str], churned: Column, most_traits: int = 3, min_support: int = 15
) -> DataFrame:
    """Every set of traits whose customers churn more than all customers, and more than those of
    each set made by dropping one of its traits.

    A trait is a column with one of its values; null is no value. Customers with the same traits are
    combined first, so later steps depend on how many profiles there are, not on how many customers.
    The search goes level by level, from single traits up: a trait without a set of ``min_support`` customers on
    one level is in none on the next, and is dropped. Columns: ``segment, total_customers,
    churned_customers, churn_rate, global_churn_rate, excess_churned``.
    """
    tables = WorkingTables(df.sparkSession, "segments")
    # Few profiles make many sets, so they are spread more widely than their size alone would ask for.
    tasks = 2 * df.sparkSession.sparkContext.defaultParallelism
    own = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"), F.count_if(churned).alias("k"))
    named = [
        F.when(F.col(c).isNotNull(), F.struct(_trait_code(i, F.col(c)).alias("trait"), F.concat(F.lit(f"{c}="), c).alias("name")))
        for i, c in enumerate(columns)
    ]
    profiles = tables.store(own.select(F.array_compact(F.array(*named)).alias("named"), "n", "k").repartition(tasks))
    names = profiles.select(F.explode("named")).select("col.*").distinct()
    everyone = profiles.agg(F.sum("n").alias("all_n"), F.sum("k").alias("all_k"))
    profiles = profiles.select(F.col("named.trait").alias("traits"), "n", "k", F.monotonically_increasing_id().alias("profile"))

    levels = []
    for size in range(1, most_traits + 1):
        levels.append(tables.store(_count_sets(profiles, size).where(F.col("n") >= min_support)))
        if size < most_traits:
            alive = levels[-1].select(F.explode("traits").alias("trait")).distinct()
            left = profiles.select("profile", "n", "k", F.explode("traits").alias("trait")).join(alive, "trait")
            profiles = tables.store(left.groupBy("profile", "n", "k").agg(F.sort_array(F.collect_list("trait")).alias("traits")).repartition(tasks))

    sets = reduce(DataFrame.union, levels)
    broader = F.explode(F.transform("traits", lambda t: F.array_remove("traits", t))).alias("broader")
    parents = sets.select(F.col("traits").alias("broader"), F.col("n").alias("bn"), F.col("k").alias("bk"))
    times = lambda a, b: exact.as_int(F.col(a)) * exact.as_int(F.col(b))
    # A single trait has no broader set but all customers, which every set is compared with.
    beaten = sets.select("traits", "n", "k", broader).join(parents, "broader").where(times("k", "bn") <= times("bk", "n"))
    best = sets.join(beaten, "traits", "left_anti").crossJoin(F.broadcast(everyone)).where(times("k", "all_n") > times("all_k", "n"))
    worded = best.select("*", F.explode("traits").alias("trait")).join(names, "trait")
    worded = worded.groupBy("traits", "n", "k", "all_n", "all_k").agg(F.sort_array(F.collect_list(F.struct("trait", "name"))).alias("named"))
    excess = exact.rounded_quotient(times("k", "all_n") - times("n", "all_k"), F.col("all_n"), 2, 20)
    return worded.select(
        F.array_join("named.name", SEPARATOR).alias("segment"),
        F.col("n").alias("total_customers"),
        F.col("k").alias("churned_customers"),
        exact.fraction(F.col("k"), F.col("n")).alias("churn_rate"),
        exact.fraction(F.col("all_k"), F.col("all_n")).alias("global_churn_rate"),
        excess.alias("excess_churned"),
    )
