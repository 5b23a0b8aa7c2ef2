"""Sketch-based summaries: approximate distinct members and paid percentiles.

HyperLogLog++ and Greenwald-Khanna summaries merge partial sketches across
tasks, so each group costs a fixed amount of memory whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.marts import service_month

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% miss is a 5-sigma event.
DISTINCT_RSD = 0.01
# Percentile accuracy: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000


def approx_monthly_unique_members(claims: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per service month: exact claim count and a HyperLogLog estimate of distinct members."""
    return (
        claims.select(service_month(claims).alias("service_month"), "claim_id", "member_id")
        .where(F.col("service_month").isNotNull())
        .groupBy("service_month")
        .agg(F.count("claim_id").alias("claims"),
             F.approx_count_distinct("member_id", rsd).alias("approx_unique_members"))
        .orderBy("service_month")
    )


def approx_paid_percentiles_by_diagnosis(claims: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per diagnosis group: paid values at ranks near 50%, 90% and 99% of the group."""
    q = F.percentile_approx(F.col("paid_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        claims.where(F.col("diagnosis_group").isNotNull())
        .groupBy("diagnosis_group")
        .agg(F.count("paid_amount").alias("claims_with_paid"), q.alias("_q"))
        .select("diagnosis_group", "claims_with_paid",
                F.col("_q")[0].alias("p50_paid"), F.col("_q")[1].alias("p90_paid"), F.col("_q")[2].alias("p99_paid"))
        .orderBy("diagnosis_group")
    )
