"""Dashboard panels from export lines to published tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from churnlens import schema
from churnlens.plans import dashboard_jobs

CENT = Decimal("0.01")


def folded(value):
    return (value or "").lower().replace("é", "e").replace("ó", "o")


def band(value, cuts, labels):
    return next((label for cut, label in zip(cuts, labels) if value is not None and value <= cut), labels[-1])


def panels_of(customer):
    yield "total", "all"
    for c in ("gender", "Partner", "Dependents", "SeniorCitizen", "Contract", "PaymentMethod", "Churn"):
        yield c, None if customer[c] is None else str(customer[c])
    for c in schema.ADDONS:
        yield c, "Yes" if folded(customer[c]) == "yes" else "No"
    yield "faixa_price", band(customer.MonthlyCharges, (40, 80), ("Low Price", "Medium Price", "High Price"))
    yield "faixa_tenure", band(
        customer.tenure, (12, 24, 48), ("Até 12 meses", "13 a 24 meses", "25 a 48 meses", "Acima de 48 meses")
    )


def test_no_customers_give_no_panels(spark):
    assert dashboard_jobs.dashboard_panels(spark.createDataFrame([], schema.SUBSCRIBER_SCHEMA)).count() == 0
