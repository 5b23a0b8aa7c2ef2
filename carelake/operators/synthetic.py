"""Distributed generation of synthetic member rosters and claims.

Every value is a column expression over ``spark.range`` row numbers and
keyed hash draws, so any number of executors produce the same rows for the
same seed.  Distributions: normal ages, Poisson
chronic counts, stays and ED visits, categorical levels with fixed shares,
costs driven by stay, visits and diagnosis, and a logistic readmission label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.hashing import categorical, clip, normal, poisson, sigmoid, uniform
from carelake.functions.levels import (
    ADMISSION_TYPES,
    DIAGNOSIS_GROUPS,
    GENDERS,
    PLAN_TYPES,
    PROCEDURE_GROUPS,
    REGIONS,
    SPECIALTIES,
)

# Shares of the categorical draws, in level order.
GENDER_SHARES = (0.5, 0.48, 0.02)
PLAN_SHARES = (0.28, 0.37, 0.24, 0.11)
ADMISSION_SHARES = (0.53, 0.2, 0.27)
DIAGNOSIS_SHARES = (0.2, 0.17, 0.22, 0.12, 0.19, 0.1)
# Base cost added to the allowed amount per diagnosis group.
DIAGNOSIS_COST = {"Cardiology": 2400, "Pulmonology": 1750, "Orthopedics": 2300, "Oncology": 3000,
                  "Endocrinology": 1600, "Nephrology": 2100}
# Readmission logit: intercept and per-feature weights.
READMISSION_LOGIT = {"intercept": -3.0, "age": 0.018, "chronic": 0.34, "ed": 0.24, "stay": 0.16,
                     "emergency": 0.95, "cardiology": 0.38, "bronze": 0.22, "followup": -1.05,
                     "adherence": -1.25, "noise_sd": 0.55}


def _u(seed: int, tag: str) -> F.Column:
    return uniform(seed, tag, F.col("id"))


def _n(seed: int, tag: str, mean: float, sd: float) -> F.Column:
    return normal(seed, tag, F.col("id"), mean=mean, sd=sd)


def generate_members(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """``n`` members with ids M000001.. and the roster's eight columns, plus ``member_index``."""
    base = spark.range(1, int(n) + 1)
    age = clip(F.round(_n(seed, "age", 57, 16)), 18, 95).cast("int")
    chronic = clip(poisson(_u(seed, "chronic"), 2.2, 8), 0, 8).cast("int")
    risk = clip(0.12 + age * 0.004 + chronic * 0.08 + _n(seed, "risk", 0, 0.07), 0.05, 0.98)
    return base.select(
        F.col("id").alias("member_index"),
        F.format_string("M%06d", F.col("id")).alias("member_id"),
        age.alias("age"),
        categorical(_u(seed, "gender"), GENDERS, GENDER_SHARES).alias("gender"),
        categorical(_u(seed, "region"), REGIONS).alias("region"),
        categorical(_u(seed, "plan"), PLAN_TYPES, PLAN_SHARES).alias("plan_type"),
        chronic.alias("chronic_conditions_count"),
        F.round(risk, 4).cast("decimal(5,4)").alias("risk_score_baseline"),
        F.date_add(F.lit("2021-01-01").cast("date"), F.floor(_u(seed, "enrol") * 1200).cast("int"))
        .alias("enrollment_date"),
    )


def generate_providers(spark: SparkSession, n: int = 80, seed: int = 42) -> DataFrame:
    """``n`` providers with ids P0001.., names and a uniform specialty."""
    return spark.range(1, int(n) + 1).select(
        F.col("id").alias("provider_index"),
        F.format_string("P%04d", F.col("id")).alias("provider_id"),
        F.format_string("Provider %03d", F.col("id")).alias("provider_name"),
        categorical(_u(seed, "specialty"), SPECIALTIES).alias("provider_specialty"),
    )


def generate_claims(members: DataFrame, n: int, seed: int = 42, providers: int = 80,
                    sort_by_date: bool = True) -> DataFrame:
    """``n`` claims for a generated roster (needs ``member_index`` 1..m), in raw claims layout.

    Members and providers are drawn uniformly with replacement and attached
    by an equi-join on the drawn index; the provider table is 80 rows by
    construction and is broadcast, the roster is joined by key.
    """
    spark = members.sparkSession
    m = members.agg(F.max("member_index")).first()[0] or 0
    if m == 0:
        raise ValueError("the member roster is empty")
    prov = generate_providers(spark, providers, seed)
    base = spark.range(1, int(n) + 1).select(
        F.col("id"),
        (F.floor(_u(seed, "member") * m) + 1).cast("bigint").alias("member_index"),
        (F.floor(_u(seed, "provider") * providers) + 1).cast("bigint").alias("provider_index"),
    )
    roster = members.select("member_index", "member_id", "age", "chronic_conditions_count", "plan_type")
    df = base.join(roster, "member_index").join(F.broadcast(prov), "provider_index")

    stay = clip(poisson(_u(seed, "stay"), 3.2, 20) + 1, 1, 21).cast("int")
    ed = clip(poisson(_u(seed, "ed"), 1.4, 12), 0, 12).cast("int")
    df = df.select(
        "*",
        stay.alias("length_of_stay"),
        ed.alias("prior_ed_visits_6m"),
        F.date_add(F.lit("2023-01-01").cast("date"), F.floor(_u(seed, "service") * 730).cast("int"))
        .alias("_service"),
        categorical(_u(seed, "admission"), ADMISSION_TYPES, ADMISSION_SHARES).alias("admission_type"),
        categorical(_u(seed, "diagnosis"), DIAGNOSIS_GROUPS, DIAGNOSIS_SHARES).alias("diagnosis_group"),
        categorical(_u(seed, "procedure"), PROCEDURE_GROUPS).alias("procedure_group"),
        clip(_n(seed, "adherence", 0.76, 0.15), 0.2, 1.0).alias("_adherence"),
    )
    followup_p = clip(0.85 - F.col("prior_ed_visits_6m") * 0.04 - F.col("chronic_conditions_count") * 0.03,
                      0.25, 0.93)
    cost = F.create_map(*[x for k, v in DIAGNOSIS_COST.items() for x in (F.lit(k), F.lit(float(v)))])
    df = df.withColumn("followup_within_7d", (_u(seed, "followup") < followup_p).cast("int"))
    allowed = clip(850 + F.col("length_of_stay") * 520 + F.col("prior_ed_visits_6m") * 115
                   + cost[F.col("diagnosis_group")] + _n(seed, "allowed", 0, 500), 300, 50000)
    df = df.withColumn("_allowed", allowed)
    df = df.withColumn("_paid", F.col("_allowed") * clip(_n(seed, "paid_ratio", 0.79, 0.09), 0.48, 0.98))
    w = READMISSION_LOGIT
    logit = (F.lit(w["intercept"]) + F.col("age") * w["age"] + F.col("chronic_conditions_count") * w["chronic"]
             + F.col("prior_ed_visits_6m") * w["ed"] + F.col("length_of_stay") * w["stay"]
             + (F.col("admission_type") == "Emergency").cast("int") * w["emergency"]
             + (F.col("diagnosis_group") == "Cardiology").cast("int") * w["cardiology"]
             + (F.col("plan_type") == "Bronze").cast("int") * w["bronze"]
             + F.col("followup_within_7d") * w["followup"] + F.col("_adherence") * w["adherence"]
             + _n(seed, "readmit_noise", 0, w["noise_sd"]))
    p = clip(sigmoid(logit), 0.01, 0.98)
    df = df.withColumn("readmitted_30d", (_u(seed, "readmit") < p).cast("int"))
    out = df.select(
        F.format_string("C%07d", F.col("id")).alias("claim_id"),
        "member_id",
        F.date_format("_service", "yyyy-MM-dd").alias("service_date"),
        F.date_format(F.date_add("_service", F.col("length_of_stay")), "yyyy-MM-dd").alias("discharge_date"),
        "provider_id", "provider_name", "provider_specialty", "diagnosis_group", "procedure_group",
        "admission_type", "length_of_stay", "prior_ed_visits_6m",
        F.round("_adherence", 3).cast("decimal(4,3)").alias("medication_adherence"),
        "followup_within_7d",
        F.round("_allowed", 2).cast("decimal(12,2)").alias("allowed_amount"),
        F.round("_paid", 2).cast("decimal(12,2)").alias("paid_amount"),
        "readmitted_30d",
    )
    return out.orderBy("service_date", "claim_id") if sort_by_date else out
