"""Declared schemas of the raw and published tables.

Schemas are always declared, never inferred: reading with a fixed schema keeps types
stable when a delivery is malformed and avoids an extra pass over the input.
Every field is nullable; the fields a delivery is *required* to fill are listed in
``REQUIRED_FIELDS`` and checked by the quality job instead of rejecting rows.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(12, 2)

POLICYHOLDERS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("customer_age", IntegerType()),
        StructField("customer_region", StringType()),
        StructField("customer_tenure_days", IntegerType()),
    ]
)

POLICIES = StructType(
    [
        StructField("policy_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("policy_start_date", DateType()),
        StructField("policy_type", StringType()),
        StructField("policy_region", StringType()),
    ]
)

CLAIMS = StructType(
    [
        StructField("claim_id", StringType()),
        StructField("policy_id", StringType()),
        StructField("claim_date", DateType()),
        StructField("decision_date", DateType()),
        StructField("claim_amount", AMOUNT),
        StructField("claim_status", StringType()),
        StructField("claim_type", StringType()),
    ]
)

CLAIM_EVENTS = StructType(
    [
        StructField("event_id", LongType()),
        StructField("claim_id", StringType()),
        StructField("policy_id", StringType()),
        StructField("event_type", StringType()),
        StructField("claim_status", StringType()),
        StructField("claim_amount", AMOUNT),
        StructField("event_time", TimestampType()),
        StructField("ingest_time", TimestampType()),
        StructField("channel", StringType()),
        StructField("note", StringType()),
    ]
)

LANDING_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("source", StringType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

FRAUD_REVIEWS = StructType(
    [
        StructField("review_id", LongType()),
        StructField("claim_id", StringType()),
        StructField("review_date", DateType()),
        StructField("reviewer_team", StringType()),
        StructField("is_fraud", IntegerType()),
    ]
)

RISK_RULES = StructType(
    [
        StructField("rule_id", LongType()),
        StructField("feature", StringType()),
        StructField("comparator", StringType()),
        StructField("threshold", DoubleType()),
        StructField("points", IntegerType()),
        StructField("active", BooleanType()),
    ]
)

RISK_BANDS = StructType(
    [
        StructField("band_id", LongType()),
        StructField("max_score", IntegerType()),
        StructField("risk_category", StringType()),
    ]
)

# Schema of each raw table by its table name.
RAW = {"policyholders": POLICYHOLDERS, "policies": POLICIES, "claims": CLAIMS}

# Fields the raw delivery schemas declare as required (not nullable). They are reported
# by the quality job, never enforced by rejecting rows.
REQUIRED_FIELDS = {
    "policyholders": ["customer_id", "customer_tenure_days"],
    "policies": ["policy_id", "customer_id", "policy_type"],
    "claims": ["claim_id", "policy_id", "claim_type"],
}

# Identifying column of each raw table.
ID_COLUMN = {"policyholders": "customer_id", "policies": "policy_id", "claims": "claim_id"}

FACT_CLAIMS_COLUMNS = [
    "claim_id",
    "policy_id",
    "customer_id",
    "claim_type_id",
    "claim_date",
    "decision_date",
    "claim_amount",
    "claim_status",
    "policy_age_days",
    "processing_time_days",
    "claims_last_12m",
    "risk_score",
    "risk_category",
    "is_amount_missing",
]
