"""Churn propensity: a logistic-regression classifier trained on the labelled snapshot.

The features are every subscriber column but the key and the label: categories (in
canonical spelling, so variant spellings share a level) are one-hot encoded with a slot for
unseen values, and the numbers enter with a missing-value indicator. Training and scoring
are Spark ML stages, distributed over the rows; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens import schema
from churnlens.functions import text
from churnlens.session import tasks_for

CATEGORY_FEATURES = [c for c in schema.CATEGORICAL_COLUMNS if c != "Churn"] + ["SeniorCitizen"]
NUMERIC_FEATURES = ["tenure", "MonthlyCharges", "TotalCharges"]


def features(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Model inputs: canonical categories as text (null as its own level) and numbers with
    missing-value indicators. Keeps ``customerID`` and the ``keep`` columns (categories canonical),
    and adds ``label`` when Churn is there."""
    canon = text.normalize(df, [c for c in CATEGORY_FEATURES if c != "SeniorCitizen"])
    cols = [F.col("customerID"), *[F.col(c) for c in keep]]
    for c in CATEGORY_FEATURES:
        cols.append(F.coalesce(F.col(c).cast("string"), F.lit("<null>")).alias(f"cat_{c}"))
    for c in NUMERIC_FEATURES:
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"num_{c}"))
        cols.append(F.col(c).isNull().cast("double").alias(f"nul_{c}"))
    if "Churn" in df.columns:
        cols.append(text.flag("Churn", "Yes", schema.CATEGORY_DOMAINS["Churn"]).cast("double").alias("label"))
    return canon.select(*cols)


def pipeline() -> Pipeline:
    cats = [f"cat_{c}" for c in CATEGORY_FEATURES]
    idx = [f"idx_{c}" for c in CATEGORY_FEATURES]
    ohe = [f"ohe_{c}" for c in CATEGORY_FEATURES]
    nums = [f"{p}_{c}" for c in NUMERIC_FEATURES for p in ("num", "nul")]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=cats, outputCols=idx, handleInvalid="keep"),
            OneHotEncoder(inputCols=idx, outputCols=ohe, handleInvalid="keep"),
            VectorAssembler(inputCols=ohe + nums, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.001),
        ]
    )


def dealt_features(subscribers: DataFrame) -> DataFrame:
    """The features, dealt out in even shares that don't grow with the table.

    What the fit keeps of a customer is far larger than the stored columns, so a task per stored file
    would have to read too much in every pass.
    """
    tasks = tasks_for(subscribers.sparkSession, subscribers.count())
    return features(subscribers.repartition(tasks, "customerID"))


def train(subscribers: DataFrame) -> PipelineModel:
    """Fit the classifier on subscribers labelled by Churn.

    The indexers and the regression each pass over the features, so they are kept (memory,
    then disk) for the fit instead of being rebuilt from the table every pass; a lost block
    is rebuilt from its lineage.
    """
    feats = dealt_features(subscribers).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline().fit(feats)
    finally:
        feats.unpersist()


@dataclass(frozen=True)
class Weights:
    """What a fitted model adds to a record's log-odds of cancelling."""

    levels: dict[str, dict[str, float]]  # for each level of a category
    unseen: dict[str, float]  # for any other level
    numbers: dict[str, float]  # for each unit of a number
    intercept: float


def weights(model: PipelineModel) -> Weights:
    """The weights of a fitted :func:`pipeline`, by name."""
    indexer, encoder, _, regression = model.stages
    left = regression.coefficients.toArray().tolist()
    levels, unseen = {}, {}
    for c, labels, size in zip(CATEGORY_FEATURES, indexer.labelsArray, encoder.categorySizes):
        own, left = left[:size], left[size:]
        levels[c] = dict(zip(labels, own))
        unseen[c] = own[len(labels)]
    numbers = dict(zip([f"{p}_{c}" for c in NUMERIC_FEATURES for p in ("num", "nul")], left, strict=True))
    return Weights(levels, unseen, numbers, regression.intercept)


def with_parts(fitted: Weights, subscribers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``customerID``, the ``keep`` columns and ``part_<feature>``: what each feature adds to the log-odds."""
    parts = []
    for c, levels in fitted.levels.items():
        known = F.create_map(*[F.lit(x) for pair in levels.items() for x in pair])
        parts.append(F.coalesce(known[F.col(f"cat_{c}")], F.lit(fitted.unseen[c])).alias(f"part_{c}"))
    parts += [(F.col(c) * F.lit(w)).alias(f"part_{c}") for c, w in fitted.numbers.items()]
    return features(subscribers, keep).select("customerID", *keep, *parts)


def probability(fitted: Weights, changed: Mapping[str, str] | None = None) -> Column:
    """The probability of cancelling from the columns of :func:`with_parts`, or what it would be if the
    categories in ``changed`` had the levels given there."""
    changed = changed or {}
    parts = [
        F.lit(levels.get(changed[c], fitted.unseen[c])) if c in changed else F.col(f"part_{c}")
        for c, levels in fitted.levels.items()
    ]
    parts += [F.col(f"part_{c}") for c in fitted.numbers]
    log_odds = reduce(lambda a, b: a + b, parts) + F.lit(fitted.intercept)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-log_odds))


def score(model: PipelineModel, subscribers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``customerID, churn_score`` (probability of cancelling) and the ``keep`` columns,
    one row per input row; scoring is a row-wise projection, so it does not shuffle.

    The model's weights are looked up and added in plain column expressions, which takes a fraction of
    the time of building a feature vector for every row.
    """
    fitted = weights(model)
    return with_parts(fitted, subscribers, keep).select("customerID", probability(fitted).alias("churn_score"), *keep)
