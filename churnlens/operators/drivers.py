"""What drives cancellations: a logistic regression read as odds ratios."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Half the width of a 95% interval, in standard errors.
WIDTH = 1.96


def odds_ratios(df: DataFrame, outcome: Column, factors: Mapping[str, Column]) -> DataFrame:
    """``factor, odds_ratio, odds_low, odds_high`` for every factor, from the unpenalised
    maximum-likelihood fit of the 0-or-1 ``outcome`` with an intercept.

    Newton's method (iteratively reweighted least squares) takes one pass over the rows a step. Tasks pass on sums over
    their rows, whose size depends on the number of factors alone. The rows are kept in memory, then on disk, for the
    fit. They must not hold nulls.
    """
    columns = [f"x{i}" for i in range(len(factors))]
    rows = df.select(
        outcome.cast("double").alias("label"), *[f.cast("double").alias(c) for c, f in zip(columns, factors.values())]
    )
    rows = VectorAssembler(inputCols=columns, outputCol="features").transform(rows).select("label", "features")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = GeneralizedLinearRegression(family="binomial", link="logit", maxIter=50, tol=1e-10).fit(rows)
        errors = fitted.summary.coefficientStandardErrors
    finally:
        rows.unpersist()
    found = [
        (name, math.exp(c), math.exp(c - WIDTH * e), math.exp(c + WIDTH * e))
        for name, c, e in zip(factors, fitted.coefficients.toArray().tolist(), errors)
    ]
    return df.sparkSession.createDataFrame(found, "factor string, odds_ratio double, odds_low double, odds_high double")
