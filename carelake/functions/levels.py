"""Category levels of the claims domain and names of the model features."""

from __future__ import annotations

# Category levels, in the order the source system lists them.
DIAGNOSIS_GROUPS = ("Cardiology", "Pulmonology", "Orthopedics", "Oncology", "Endocrinology", "Nephrology")
PROCEDURE_GROUPS = ("Medication Management", "Lab and Diagnostics", "Surgery", "Imaging", "Rehabilitation")
ADMISSION_TYPES = ("Emergency", "Urgent", "Elective")
PLAN_TYPES = ("Bronze", "Silver", "Gold", "Platinum")
SPECIALTIES = ("Internal Medicine", "Cardiology", "Pulmonology", "Orthopedics", "Hospitalist", "Family Medicine")
REGIONS = ("Northeast", "Midwest", "South", "West")
GENDERS = ("F", "M", "Other")

# Model features, in frame order: nine numeric, then four categorical.
NUMERIC_FEATURES = (
    "age",
    "chronic_conditions_count",
    "risk_score_baseline",
    "length_of_stay",
    "prior_ed_visits_6m",
    "medication_adherence",
    "allowed_amount",
    "paid_amount",
    "followup_within_7d",
)
CATEGORICAL_FEATURES = ("admission_type", "diagnosis_group", "provider_specialty", "plan_type")
FEATURE_COLUMNS = NUMERIC_FEATURES + CATEGORICAL_FEATURES
INTEGER_FEATURES = ("age", "chronic_conditions_count", "length_of_stay", "prior_ed_visits_6m", "followup_within_7d")
LABEL = "readmitted_30d"

# Levels allowed for each categorical scoring field.
CATEGORICAL_LEVELS = {
    "admission_type": ADMISSION_TYPES,
    "diagnosis_group": DIAGNOSIS_GROUPS,
    "provider_specialty": SPECIALTIES,
    "plan_type": PLAN_TYPES,
}

MODEL_VERSION = "1.0.0"
