"""Declared column types of the raw tables, in stored order."""

from __future__ import annotations

from pyspark.sql import types as T

MEMBERS_SCHEMA = T.StructType(
    [
        T.StructField("member_id", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("plan_type", T.StringType()),
        T.StructField("chronic_conditions_count", T.IntegerType()),
        T.StructField("risk_score_baseline", T.DecimalType(5, 4)),
        T.StructField("enrollment_date", T.DateType()),
    ]
)

# Raw claims keep their dates as delivered text; typed claims turn them into dates.
CLAIMS_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("member_id", T.StringType()),
        T.StructField("service_date", T.StringType()),
        T.StructField("discharge_date", T.StringType()),
        T.StructField("provider_id", T.StringType()),
        T.StructField("provider_name", T.StringType()),
        T.StructField("provider_specialty", T.StringType()),
        T.StructField("diagnosis_group", T.StringType()),
        T.StructField("procedure_group", T.StringType()),
        T.StructField("admission_type", T.StringType()),
        T.StructField("length_of_stay", T.IntegerType()),
        T.StructField("prior_ed_visits_6m", T.IntegerType()),
        T.StructField("medication_adherence", T.DecimalType(4, 3)),
        T.StructField("followup_within_7d", T.IntegerType()),
        T.StructField("allowed_amount", T.DecimalType(12, 2)),
        T.StructField("paid_amount", T.DecimalType(12, 2)),
        T.StructField("readmitted_30d", T.IntegerType()),
    ]
)

TYPED_CLAIMS_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.DateType() if f.name in ("service_date", "discharge_date") else f.dataType)
        for f in CLAIMS_SCHEMA.fields
    ]
)

SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# Text length limits of the warehouse tables, in characters.
MEMBERS_LENGTH_LIMITS = (("member_id", 20), ("gender", 20), ("region", 50), ("plan_type", 20))
CLAIMS_LENGTH_LIMITS = (
    ("claim_id", 20),
    ("member_id", 20),
    ("provider_id", 20),
    ("provider_name", 120),
    ("provider_specialty", 80),
    ("diagnosis_group", 80),
    ("procedure_group", 80),
    ("admission_type", 20),
)
CLAIMS_DATE_COLUMNS = ("service_date", "discharge_date")
