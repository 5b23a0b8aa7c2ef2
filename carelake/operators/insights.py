"""Views behind the executive dashboard, computed from the marts.

All inputs are small marts (months, diagnosis groups, providers, cohorts),
except the member rollup, which is only aggregated globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.rounding import exact_ratio, money
from carelake.operators.marts import (
    COHORT_ANALYSIS_SQL,
    COHORT_KEYS,
    COST_DRIVERS_SQL,
    MEMBER_ROLLUP_SQL,
    PROVIDER_KEYS,
    PROVIDER_PERFORMANCE_SQL,
    UTILIZATION_MONTHLY_SQL,
)


def executive_kpis(utilization: DataFrame, rollup: DataFrame) -> DataFrame:
    """One row: paid and claims over all months, latest month, mean member readmission rate."""
    months = utilization.agg(
        F.coalesce(F.sum(money(F.col("total_paid"))), F.lit(0)).cast("double").alias("total_paid"),
        F.coalesce(F.sum("total_claims"), F.lit(0)).cast("bigint").alias("total_claims"),
        F.max("service_month").alias("latest_month"),
        F.lit(1).alias("_k"),
    )
    members = rollup.agg(
        exact_ratio(F.sum(money(F.col("readmission_rate"))), F.count("readmission_rate"))
        .cast("double").alias("avg_readmission_rate"),
        F.lit(1).alias("_k"),
    )
    # Both sides are single global aggregates; the join pairs their one row each.
    return months.join(members, "_k").select("total_paid", "total_claims", "latest_month", "avg_readmission_rate")


def monthly_trends(utilization: DataFrame) -> DataFrame:
    """Monthly paid and readmission series."""
    return utilization.select("service_month", "total_paid", "readmission_rate").orderBy("service_month")


def top_cost_drivers(cost_drivers: DataFrame, k: int = 10) -> DataFrame:
    """The k diagnosis groups with the highest paid total."""
    return (
        cost_drivers.orderBy(F.col("total_paid").desc(), F.col("diagnosis_group").asc())
        .limit(k)
        .select("diagnosis_group", "claim_count", "avg_paid_per_claim", "readmission_rate", "total_paid")
    )


def provider_cost_vs_readmission(providers: DataFrame) -> DataFrame:
    """Provider points: mean paid against readmission rate, sized by volume."""
    return providers.select(*PROVIDER_KEYS, "avg_paid_per_claim", "readmission_rate", "claim_count")


def best_providers(providers_with_order: DataFrame, k: int = 20) -> DataFrame:
    """The k providers with the lowest rounded readmission rate.

    Expects the provider mart with its unrounded order keys
    (``provider_performance(..., keep_order_keys=True)``); ties follow the
    mart's own order, then the provider keys.
    """
    return (
        providers_with_order.orderBy(
            F.col("readmission_rate").asc_nulls_last(),
            F.col("_rate_exact").asc_nulls_last(),
            F.col("_paid_exact").desc_nulls_last(),
            *[F.col(c).asc() for c in PROVIDER_KEYS],
        )
        .limit(k)
        .drop("_rate_exact", "_paid_exact")
    )


def cohort_matrix(cohorts: DataFrame) -> DataFrame:
    """Plan by chronic band: unweighted mean cohort readmission rate and member total."""
    return (
        cohorts.groupBy("plan_type", "chronic_band")
        .agg(
            exact_ratio(F.sum(money(F.col("avg_readmission_rate"))), F.count("avg_readmission_rate"))
            .cast("double").alias("avg_readmission_rate"),
            F.sum("members").cast("bigint").alias("members"),
        )
        .orderBy("plan_type", "chronic_band")
    )


def highest_risk_cohorts(cohorts: DataFrame, k: int = 20) -> DataFrame:
    """The k cohorts with the highest mean member readmission rate, any size."""
    return cohorts.orderBy(
        F.col("avg_readmission_rate").desc_nulls_last(),
        F.col("total_cost").desc(),
        *[F.col(c).asc() for c in COHORT_KEYS],
    ).limit(k)


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results over the raw tables, used by the tests.

EXECUTIVE_KPIS_SQL = f"""
WITH u AS ({UTILIZATION_MONTHLY_SQL}), r AS ({MEMBER_ROLLUP_SQL})
SELECT (SELECT CAST(coalesce(sum(CAST(round(total_paid * 100) AS HUGEINT)), 0) AS DOUBLE) / 100 FROM u) AS total_paid,
       (SELECT CAST(coalesce(sum(total_claims), 0) AS BIGINT) FROM u) AS total_claims,
       (SELECT max(service_month) FROM u) AS latest_month,
       (SELECT avg(readmission_rate) FROM r) AS avg_readmission_rate
"""

MONTHLY_TRENDS_SQL = f"""
SELECT service_month, total_paid, readmission_rate FROM ({UTILIZATION_MONTHLY_SQL}) ORDER BY service_month
"""

TOP_COST_DRIVERS_SQL = f"""
SELECT diagnosis_group, claim_count, avg_paid_per_claim, readmission_rate, total_paid
FROM ({COST_DRIVERS_SQL}) ORDER BY total_paid DESC, diagnosis_group LIMIT 10
"""

PROVIDER_COST_VS_READMISSION_SQL = f"""
SELECT provider_id, provider_name, provider_specialty, avg_paid_per_claim, readmission_rate, claim_count
FROM ({PROVIDER_PERFORMANCE_SQL})
"""

BEST_PROVIDERS_SQL = f"""
WITH p AS ({PROVIDER_PERFORMANCE_SQL}),
exact AS (
    SELECT provider_id, provider_name, provider_specialty,
           sum(readmitted_30d) / count(readmitted_30d) AS rate_exact,
           sum(paid_amount) / count(paid_amount) AS paid_exact
    FROM claims GROUP BY provider_id, provider_name, provider_specialty
)
SELECT p.* FROM p JOIN exact USING (provider_id, provider_name, provider_specialty)
ORDER BY p.readmission_rate ASC NULLS LAST, exact.rate_exact ASC NULLS LAST, exact.paid_exact DESC NULLS LAST,
         p.provider_id, p.provider_name, p.provider_specialty
LIMIT 20
"""

COHORT_MATRIX_SQL = f"""
SELECT plan_type, chronic_band, avg(avg_readmission_rate) AS avg_readmission_rate,
       CAST(sum(members) AS BIGINT) AS members
FROM ({COHORT_ANALYSIS_SQL}) GROUP BY plan_type, chronic_band ORDER BY plan_type, chronic_band
"""

HIGHEST_RISK_COHORTS_SQL = f"""
SELECT * FROM ({COHORT_ANALYSIS_SQL})
ORDER BY avg_readmission_rate DESC NULLS LAST, total_cost DESC, plan_type, region, age_band, chronic_band
LIMIT 20
"""


CHRONIC_BAND_COLUMNS = (("0-1", "band_0_1"), ("2-3", "band_2_3"), ("4+", "band_4_plus"), ("Unknown", "band_unknown"))


def cohort_matrix_grid(cohorts: DataFrame) -> DataFrame:
    """The heat-map grid: one row per plan, one column per chronic band (mean cohort readmission rate)."""
    long = cohort_matrix(cohorts)
    grid = long.groupBy("plan_type").pivot("chronic_band", [b for b, _ in CHRONIC_BAND_COLUMNS]) \
               .agg(F.first("avg_readmission_rate"))
    return grid.select("plan_type", *[F.col(b).alias(name) for b, name in CHRONIC_BAND_COLUMNS]).orderBy("plan_type")


COHORT_MATRIX_GRID_SQL = f"""
WITH m AS ({COHORT_MATRIX_SQL})
SELECT plan_type,
       max(CASE WHEN chronic_band = '0-1' THEN avg_readmission_rate END) AS band_0_1,
       max(CASE WHEN chronic_band = '2-3' THEN avg_readmission_rate END) AS band_2_3,
       max(CASE WHEN chronic_band = '4+' THEN avg_readmission_rate END) AS band_4_plus,
       max(CASE WHEN chronic_band = 'Unknown' THEN avg_readmission_rate END) AS band_unknown
FROM m GROUP BY plan_type ORDER BY plan_type
"""
