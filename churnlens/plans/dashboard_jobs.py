"""The figures behind the dashboards, from export files to published tables in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import schema
from churnlens.functions import bands, exact, text
from churnlens.plans.ingest_jobs import load_csv_lines
from churnlens.session import table_dir
from churnlens.sources import sinks, tables

# Panels that show a column's values as they are.
VALUE_PANELS = ["gender", "Partner", "Dependents", "SeniorCitizen", "Contract", "PaymentMethod", "Churn"]


def _yes(column: str):
    return F.coalesce(text.matches(column, "Yes", schema.CATEGORY_DOMAINS[column]), F.lit(False))


def dashboard_panels(subscribers: DataFrame) -> DataFrame:
    """Customers, churn and revenue for every category of every dashboard panel.

    Each customer falls into one category of each panel, so a panel's figures add up to those of the panel
    ``total``. One scan serves all panels.
    """
    panels = {
        "total": F.lit("all"),
        **{c: F.col(c).cast("string") for c in VALUE_PANELS},
        **{a: F.when(_yes(a), "Yes").otherwise("No") for a in schema.ADDONS},
        "faixa_price": bands.DASHBOARD_PRICE.column("MonthlyCharges"),
        "faixa_tenure": bands.DASHBOARD_TENURE.column("tenure"),
    }
    wide = subscribers.select(
        _yes("Churn").alias("gone"), F.col("MonthlyCharges").alias("charge"), *(c.alias(name) for name, c in panels.items())
    )
    sums = wide.unpivot(["gone", "charge"], [*panels], "panel", "category").groupBy("panel", "category").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("gone").alias("customers_churn"),
        F.coalesce(F.sum("charge"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("gone"), F.col("charge"))), F.lit(0)).cast("decimal(38,2)").alias("lost_revenue"),
    )
    lost_share = exact.rounded_quotient(exact.cents(F.col("lost_revenue")) * F.lit(100), exact.cents(F.col("revenue")), 2, 20)
    return sums.select(
        "panel", "category", "customers", "customers_churn",
        exact.percent(F.col("customers_churn"), F.col("customers")).alias("churn_rate"),
        "revenue", "lost_revenue", lost_share.alias("lost_revenue_pct"),
        exact.money_mean(F.col("revenue"), F.col("customers")).alias("avg_ticket"),
    )


def publish_panels(spark: SparkSession, panels: DataFrame, path: str, database: str) -> None:
    """Make the stored ``panels`` at ``path`` what readers of ``database`` see from now on.

    The table ``panels`` holds all of them, and a view named after each panel shows that one. A later
    publication only points the table to another folder, one change in the catalog, so readers see the old figures or the new
    ones and never some of both.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = f"{database}.panels"
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in panels.schema)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{path}'")
    figures = ", ".join(panels.columns[1:])
    for name in ("total", *VALUE_PANELS, *schema.ADDONS, "faixa_price", "faixa_tenure"):
        spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.`{name}` AS SELECT {figures} FROM {table} WHERE panel = '{name}'")


def refresh_dashboards(spark: SparkSession, data_dir: str, database: str = "dashboards") -> DataFrame:
    """Load the export lines, store the typed customers and the rejected lines with their reason, and
    publish the figures of all dashboard panels in ``database``; return them.

    Every run stores new versions of its tables, and a run that stops midway publishes nothing.
    """
    out = table_dir(spark, "refresh_dashboards", data_dir)
    domains = text.domains_from_table(tables.known_values(spark, data_dir))
    loaded = load_csv_lines(spark, tables.subscriber_csv(spark, data_dir), domains, out)["subscribers"]
    panels = dashboard_panels(loaded)
    path = sinks.write_version(panels, f"{out}/panels", sinks.next_version(spark, f"{out}/panels"))
    publish_panels(spark, panels, path, database)
    return spark.read.schema(panels.schema).parquet(path)
