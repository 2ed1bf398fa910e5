"""Churn propensity jobs: train and score, and the revenue at risk it implies."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import schema
from churnlens.functions import text
from churnlens.operators import changefeed as cf
from churnlens.operators import model as churn_model
from churnlens.operators import rates
from churnlens.operators.ranking import in_order
from churnlens.session import new_output_dir, shared_dir
from churnlens.sources import sinks, tables


# Written into a model's folder last, so an interrupted save is told from a finished one.
COMPLETE = "complete"


def train_and_save(spark: SparkSession, data_dir: str, model_path: str) -> PipelineModel:
    """Train the churn classifier on the labelled snapshot and save it to ``model_path``."""
    fitted = churn_model.train(tables.subscribers(spark, data_dir))
    fitted.write().overwrite().save(model_path)
    spark.range(1).write.parquet(os.path.join(model_path, COMPLETE))
    return fitted


def saved_model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the model trained on ``data_dir``'s snapshot is kept in the shared folder.

    A changed snapshot gets a model of its own instead of a stale one.
    """
    return os.path.join(shared_dir(spark), "churn_model", tables.snapshot_state(spark, data_dir))


def load_or_train(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved model for ``data_dir``'s snapshot, trained and saved first if there is none."""
    path = saved_model_path(spark, data_dir)
    if sinks.is_committed(spark, os.path.join(path, COMPLETE)):
        return PipelineModel.load(path)
    return train_and_save(spark, data_dir, path)


def churn_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier, save it, write every subscriber's churn score and return them."""
    fitted = train_and_save(spark, data_dir, saved_model_path(spark, data_dir))
    scores = churn_model.score(fitted, tables.subscribers(spark, data_dir))
    path = os.path.join(new_output_dir(spark, "churn_propensity_model"), "scores")
    sinks.replace_table(scores, path)
    return spark.read.parquet(path)


def revenue_at_risk_of(scored: DataFrame) -> DataFrame:
    """Per contract: active customers, their monthly revenue and the score-weighted revenue
    at risk. ``scored`` has canonical Contract and Churn, MonthlyCharges and churn_score."""
    active = scored.where(~F.coalesce(F.col("Churn") == F.lit("Yes"), F.lit(False)))
    weighted = F.col("churn_score") * F.col("MonthlyCharges").cast("double")
    return active.groupBy("Contract").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("MonthlyCharges").cast(rates.MONEY).alias("revenue"),
        F.round(F.sum(weighted), 2).cast(rates.MONEY).alias("at_risk"),
    )


def revenue_at_risk(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Expected monthly revenue at risk per contract type, scored with the model at
    ``model_path``, or with the model saved for this snapshot (trained now if none is)."""
    subscribers = tables.subscribers(spark, data_dir)
    fitted = PipelineModel.load(model_path) if model_path is not None else load_or_train(spark, data_dir)
    domains = text.domains_from_table(tables.known_values(spark, data_dir))
    canon = text.normalize(subscribers, ["Contract", "Churn"], domains)
    scored = churn_model.score(fitted, canon, keep=["Contract", "Churn", "MonthlyCharges"])
    return revenue_at_risk_of(scored)


def _replaced(column: str, old: list[str], new: str) -> tuple[str, Column, str]:
    """The column that an offer changes, whether a record qualifies, and the new value."""
    matches = [text.matches(column, value, schema.CATEGORY_DOMAINS[column]) for value in old]
    qualifies = F.coalesce(matches[0] if len(matches) == 1 else matches[0] | matches[1], F.lit(False))
    return column, qualifies, new


def offers() -> dict[str, tuple[str, Column, str]]:
    """The retention offers by name, and what each changes in a customer's record."""
    return {
        "annual_contract": _replaced("Contract", ["Month-to-month"], "One year"),
        "automatic_payment": _replaced("PaymentMethod", ["Electronic check", "Mailed check"], "Bank transfer (automatic)"),
        "online_security": _replaced("OnlineSecurity", ["No"], "Yes"),
        "tech_support": _replaced("TechSupport", ["No"], "Yes"),
    }


def best_offers(fitted: PipelineModel, subscribers: DataFrame) -> DataFrame:
    """``customerID, churn_score, offer, offer_score``, one row per subscriber.

    A record is scored as it is and once more as each offer would change it. The scores share what the
    unchanged columns add, so each column is looked up once, and nothing is shuffled. The offer with the
    lowest score is chosen, ties by name, if it is below the present score and the customer has not cancelled.
    """
    weights = churn_model.weights(fitted)
    changes = offers()
    parts = churn_model.with_parts(weights, subscribers, keep=["Churn", *[column for column, _, _ in changes.values()]])
    scores = {name: churn_model.probability(weights, {column: new}) for name, (column, _, new) in changes.items()}
    scored = parts.withColumns({"now": churn_model.probability(weights), **scores})
    active = ~F.coalesce(text.matches("Churn", "Yes", schema.CATEGORY_DOMAINS["Churn"]), F.lit(False))
    options = F.array_compact(F.array(*(
        F.when(active & qualifies & (F.col(name) < F.col("now")), F.struct(F.col(name).alias("score"), F.lit(name).alias("name")))
        for name, (_, qualifies, _) in changes.items()
    )))
    best = F.array_min(options)
    return scored.select(
        "customerID", F.col("now").alias("churn_score"), best["name"].alias("offer"), best["score"].alias("offer_score")
    )


def next_best_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each active customer the retention offer that most lowers their churn score, by the saved
    model (trained first if there is none for this snapshot)."""
    return best_offers(load_or_train(spark, data_dir), tables.subscribers(spark, data_dir))


RISK_GROUPS = 10


def churn_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each risk group, ten of equal size by churn score, cancelled after the
    snapshot that the model learned from.

    Customers are sorted by score over many tasks, and each task numbers its own; see
    :func:`churnlens.operators.ranking.in_order`.
    """
    fitted = load_or_train(spark, data_dir)
    active = ~F.coalesce(text.matches("Churn", "Yes", schema.CATEGORY_DOMAINS["Churn"]), F.lit(False))
    scores = churn_model.score(fitted, tables.subscribers(spark, data_dir).where(active))
    placed = in_order(scores, F.desc("churn_score"), "customerID")
    cancelled = tables.subscriber_changes(spark, data_dir).where(
        (F.col("op") == F.lit(cf.UPSERT)) & text.matches("Churn", "Yes", schema.CATEGORY_DOMAINS["Churn"])
    )
    later = cancelled.select("customerID").distinct().withColumn("later", F.lit(True))
    n = placed.count()
    # The first groups are one larger when the customers don't divide evenly.
    size, extra = divmod(n, RISK_GROUPS)
    place = F.col("place") - 1
    wide = (size + 1) * extra
    group = F.when(place < wide, place / (size + 1)).otherwise(extra + (place - wide) / max(size, 1)).cast("int") + 1
    rows = placed.join(later, "customerID", "left").withColumn("risk_group", group)
    groups = rows.groupBy("risk_group").agg(
        F.count(F.lit(1)).alias("customers"), F.min("churn_score").alias("lowest_score"), F.count_if("later").alias("cancelled")
    )
    everyone = groups.agg(F.sum("cancelled").alias("all_cancelled"), F.sum("customers").alias("everyone"))
    rate = F.col("cancelled") / F.col("customers")
    overall = F.nullif(F.col("all_cancelled") / F.col("everyone"), F.lit(0.0))
    return groups.crossJoin(F.broadcast(everyone)).select(
        "risk_group", "customers", "lowest_score", "cancelled", rate.alias("cancel_rate"), (rate / overall).alias("lift")
    )
