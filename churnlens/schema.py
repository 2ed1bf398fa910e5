"""Subscriber table layout: column order, types, declared limits and category domains.

The subscriber snapshot is one row per customer with 21 columns. These constants are the
single place that names them; every job reads its column lists from here.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "customerID"

# The 21 subscriber columns in file order, with their Spark types.
SUBSCRIBER_FIELDS: list[tuple[str, T.DataType]] = [
    ("customerID", T.StringType()),
    ("gender", T.StringType()),
    ("SeniorCitizen", T.IntegerType()),
    ("Partner", T.StringType()),
    ("Dependents", T.StringType()),
    ("tenure", T.IntegerType()),
    ("PhoneService", T.StringType()),
    ("MultipleLines", T.StringType()),
    ("InternetService", T.StringType()),
    ("OnlineSecurity", T.StringType()),
    ("OnlineBackup", T.StringType()),
    ("DeviceProtection", T.StringType()),
    ("TechSupport", T.StringType()),
    ("StreamingTV", T.StringType()),
    ("StreamingMovies", T.StringType()),
    ("Contract", T.StringType()),
    ("PaperlessBilling", T.StringType()),
    ("PaymentMethod", T.StringType()),
    ("MonthlyCharges", T.DecimalType(7, 2)),
    ("TotalCharges", T.DecimalType(10, 2)),
    ("Churn", T.StringType()),
]
SUBSCRIBER_COLUMNS = [name for name, _ in SUBSCRIBER_FIELDS]
SUBSCRIBER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SUBSCRIBER_FIELDS])
RECORD_COLUMNS = SUBSCRIBER_COLUMNS[1:]  # everything but the key

# The change feed: identity, operation and times, then the full new record.
CHANGE_META_FIELDS: list[tuple[str, T.DataType]] = [
    ("change_id", T.LongType()),
    ("customerID", T.StringType()),
    ("op", T.StringType()),
    ("changed_at", T.TimestampType()),
    ("received_at", T.TimestampType()),
]
CHANGE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in CHANGE_META_FIELDS]
    + [T.StructField(n, t, True) for n, t in SUBSCRIBER_FIELDS[1:]]
)
CHANGE_COLUMNS = [f.name for f in CHANGE_SCHEMA.fields]

# Time of the snapshot; the change feed starts here.
SNAPSHOT_TIME = "2026-01-01 00:00:00"

ADDONS = [
    "OnlineSecurity",
    "OnlineBackup",
    "DeviceProtection",
    "TechSupport",
    "StreamingTV",
    "StreamingMovies",
]

# Canonical spellings of every categorical column, in display order. SeniorCitizen is an
# integer column; its text form is listed for completeness of the value catalogue.
CATEGORY_DOMAINS: dict[str, list[str]] = {
    "gender": ["Female", "Male"],
    "SeniorCitizen": ["0", "1"],
    "Partner": ["Yes", "No"],
    "Dependents": ["Yes", "No"],
    "PhoneService": ["Yes", "No"],
    "MultipleLines": ["Yes", "No", "No phone service"],
    "InternetService": ["DSL", "Fiber optic", "No"],
    "OnlineSecurity": ["Yes", "No", "No internet service"],
    "OnlineBackup": ["Yes", "No", "No internet service"],
    "DeviceProtection": ["Yes", "No", "No internet service"],
    "TechSupport": ["Yes", "No", "No internet service"],
    "StreamingTV": ["Yes", "No", "No internet service"],
    "StreamingMovies": ["Yes", "No", "No internet service"],
    "Contract": ["Month-to-month", "One year", "Two year"],
    "PaperlessBilling": ["Yes", "No"],
    "PaymentMethod": [
        "Electronic check",
        "Mailed check",
        "Bank transfer (automatic)",
        "Credit card (automatic)",
    ],
    "Churn": ["Yes", "No"],
}

# String columns whose values are categories (all text columns but the key).
CATEGORICAL_COLUMNS = [
    n for n, t in SUBSCRIBER_FIELDS if isinstance(t, T.StringType) and n != KEY
]

# Declared maximum text lengths of the stored table (characters).
MAX_LENGTH: dict[str, int] = {
    "customerID": 10,
    "gender": 6,
    "Partner": 4,
    "Dependents": 4,
    "PhoneService": 4,
    "MultipleLines": 20,
    "InternetService": 12,
    "OnlineSecurity": 20,
    "OnlineBackup": 20,
    "DeviceProtection": 20,
    "TechSupport": 20,
    "StreamingTV": 20,
    "StreamingMovies": 20,
    "Contract": 20,
    "PaperlessBilling": 4,
    "PaymentMethod": 30,
    "Churn": 4,
}

# Columns the stored table allows to be null.
NULLABLE = {"SeniorCitizen", "tenure", "TotalCharges"}
INTEGER_COLUMNS = ["SeniorCitizen", "tenure"]
MONEY_COLUMNS = {"MonthlyCharges": (7, 2), "TotalCharges": (10, 2)}
