"""The five SQL reports, run by Spark SQL over typed claims and members.

They differ from the marts on purpose: null groups are kept, rows (not ids)
are counted, and values are rounded half away from zero on the exact
decimal quotient.  Claims are aggregated per member before the member join
(``sql_cohorts``) and per (month, member) before the distinct count
(``sql_monthly_trend``), so skewed members are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from carelake.functions import sqltext as S
from carelake.operators.marts import claims_per_member
from carelake.sources.tables import typed_claims


def _hu(num: str, den: str, num_scale: int = 0) -> str:
    """Spark SQL text: num / den rounded half away from zero to 2 places, as DOUBLE."""
    return (
        f"CAST(round(try_divide(CAST({num} AS DECIMAL({22 + num_scale},{num_scale})), "
        f"CAST({den} AS DECIMAL(20,0))), 2) AS DOUBLE)"
    )


MONTHLY_TREND_SPARK_SQL = f"""
WITH per_member AS (
    SELECT trunc(service_date, 'MM') AS service_month, member_id,
           count(*) AS n,
           sum(length_of_stay) AS los_sum, count(length_of_stay) AS los_n,
           sum(readmitted_30d) AS readm_sum, count(readmitted_30d) AS readm_n,
           sum(paid_amount) AS paid_sum
    FROM {{claims}}
    GROUP BY 1, 2
)
SELECT service_month,
       CAST(sum(n) AS BIGINT) AS total_claims,
       count(member_id) AS unique_members,
       {_hu('sum(los_sum)', 'sum(los_n)')} AS avg_length_of_stay,
       {_hu('sum(readm_sum) * 100', 'sum(readm_n)')} AS readmission_rate_pct,
       CAST(round(sum(paid_sum), 2) AS DOUBLE) AS total_paid_amount
FROM per_member
GROUP BY service_month
ORDER BY service_month ASC NULLS LAST
"""

COST_DRIVERS_SPARK_SQL = f"""
SELECT diagnosis_group,
       count(*) AS claim_count,
       CAST(round(sum(paid_amount), 2) AS DOUBLE) AS total_paid_amount,
       {_hu('sum(paid_amount)', 'count(paid_amount)', 2)} AS avg_paid_amount,
       {_hu('sum(readmitted_30d) * 100', 'count(readmitted_30d)')} AS readmission_rate_pct
FROM {{claims}}
GROUP BY diagnosis_group
ORDER BY total_paid_amount DESC NULLS FIRST, diagnosis_group ASC NULLS FIRST
"""

PROVIDER_SCORECARD_SPARK_SQL = f"""
SELECT provider_id, provider_name, provider_specialty,
       count(*) AS claim_count,
       {_hu('sum(paid_amount)', 'count(paid_amount)', 2)} AS avg_paid_amount,
       {_hu('sum(length_of_stay)', 'count(length_of_stay)')} AS avg_length_of_stay,
       {_hu('sum(followup_within_7d) * 100', 'count(followup_within_7d)')} AS followup_rate_pct,
       {_hu('sum(readmitted_30d) * 100', 'count(readmitted_30d)')} AS readmission_rate_pct
FROM {{claims}}
GROUP BY provider_id, provider_name, provider_specialty
HAVING count(*) >= {{min_claims}}
ORDER BY readmission_rate_pct ASC NULLS LAST, avg_paid_amount DESC NULLS FIRST,
         provider_id ASC NULLS FIRST, provider_name ASC NULLS FIRST, provider_specialty ASC NULLS FIRST
"""

# Roster rows that agree in id, plan, region and band are one member whose claims count once per row.
COHORTS_SPARK_SQL = f"""
WITH roster AS (
    SELECT member_id, plan_type, region,
           CASE WHEN chronic_conditions_count <= 1 THEN '0-1' WHEN chronic_conditions_count <= 3 THEN '2-3'
                ELSE '4+' END AS chronic_band,
           CAST(count(*) AS DECIMAL(10,0)) AS copies
    FROM {{members}}
    GROUP BY ALL
),
claiming AS (
    SELECT plan_type, region, chronic_band, copies * _paid AS paid,
           try_divide(CAST(_readm * 100 AS DECIMAL(22,0)), CAST(_readm_n AS DECIMAL(20,0))) AS rate
    FROM roster JOIN {{per_member}} USING (member_id)
)
SELECT plan_type, region, chronic_band,
       count(*) AS members,
       CAST(sum(paid) AS DOUBLE) AS cohort_total_paid,
       {_hu('sum(paid)', 'count(paid)', 2)} AS avg_paid_per_member,
       CAST(round(try_divide(sum(rate), CAST(count(rate) AS DECIMAL(20,0))), 2) AS DOUBLE) AS avg_readmission_rate_pct
FROM claiming
GROUP BY plan_type, region, chronic_band
ORDER BY cohort_total_paid DESC NULLS FIRST,
         plan_type ASC NULLS FIRST, region ASC NULLS FIRST, chronic_band ASC NULLS FIRST
"""

FOLLOWUP_IMPACT_SPARK_SQL = f"""
SELECT followup_within_7d,
       count(*) AS claims,
       {_hu('sum(readmitted_30d) * 100', 'count(readmitted_30d)')} AS readmission_rate_pct,
       {_hu('sum(length_of_stay)', 'count(length_of_stay)')} AS avg_length_of_stay
FROM {{claims}}
GROUP BY followup_within_7d
ORDER BY followup_within_7d DESC NULLS FIRST
"""


def sql_monthly_trend(claims: DataFrame) -> DataFrame:
    """Per calendar month of service (a date; invalid dates form a null month)."""
    return claims.sparkSession.sql(MONTHLY_TREND_SPARK_SQL, claims=typed_claims(claims))


def sql_cost_drivers(claims: DataFrame) -> DataFrame:
    """Per diagnosis group, the null group kept."""
    return claims.sparkSession.sql(COST_DRIVERS_SPARK_SQL, claims=typed_claims(claims))


def sql_provider_scorecard(claims: DataFrame, min_claims: int = 30) -> DataFrame:
    """Per (provider id, name, specialty) with at least ``min_claims`` rows."""
    return claims.sparkSession.sql(PROVIDER_SCORECARD_SPARK_SQL, claims=typed_claims(claims), min_claims=int(min_claims))


def sql_cohorts(members: DataFrame, claims: DataFrame) -> DataFrame:
    """Per (plan, region, chronic band) over members inner-joined to their claims."""
    return claims.sparkSession.sql(COHORTS_SPARK_SQL, per_member=claims_per_member(claims), members=members)


def sql_followup_impact(claims: DataFrame) -> DataFrame:
    """Per 7-day follow-up flag, null and stray values as their own groups."""
    return claims.sparkSession.sql(FOLLOWUP_IMPACT_SPARK_SQL, claims=typed_claims(claims))


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results over the raw tables, used by the tests.

_PAID_C = f"sum({S.cents('paid_amount')})"

SQL_MONTHLY_TREND_DUCKDB = f"""
SELECT CAST(date_trunc('month', {S.iso_date('service_date')}) AS DATE) AS service_month,
       count(*) AS total_claims,
       count(DISTINCT member_id) AS unique_members,
       {S.half_up('sum(length_of_stay)', 'count(length_of_stay)')} AS avg_length_of_stay,
       {S.half_up('sum(readmitted_30d) * 100', 'count(readmitted_30d)')} AS readmission_rate_pct,
       CAST(sum(paid_amount) AS DOUBLE) AS total_paid_amount
FROM claims
GROUP BY 1
ORDER BY 1 ASC NULLS LAST
"""

SQL_COST_DRIVERS_DUCKDB = f"""
SELECT diagnosis_group,
       count(*) AS claim_count,
       CAST(sum(paid_amount) AS DOUBLE) AS total_paid_amount,
       {S.half_up(_PAID_C, 'count(paid_amount)', num_decimals=2)} AS avg_paid_amount,
       {S.half_up('sum(readmitted_30d) * 100', 'count(readmitted_30d)')} AS readmission_rate_pct
FROM claims
GROUP BY diagnosis_group
ORDER BY total_paid_amount DESC NULLS FIRST, diagnosis_group ASC NULLS FIRST
"""

SQL_PROVIDER_SCORECARD_DUCKDB = f"""
SELECT provider_id, provider_name, provider_specialty,
       count(*) AS claim_count,
       {S.half_up(_PAID_C, 'count(paid_amount)', num_decimals=2)} AS avg_paid_amount,
       {S.half_up('sum(length_of_stay)', 'count(length_of_stay)')} AS avg_length_of_stay,
       {S.half_up('sum(followup_within_7d) * 100', 'count(followup_within_7d)')} AS followup_rate_pct,
       {S.half_up('sum(readmitted_30d) * 100', 'count(readmitted_30d)')} AS readmission_rate_pct
FROM claims
GROUP BY provider_id, provider_name, provider_specialty
HAVING count(*) >= 30
ORDER BY readmission_rate_pct ASC NULLS LAST, avg_paid_amount DESC NULLS FIRST,
         provider_id ASC NULLS FIRST, provider_name ASC NULLS FIRST, provider_specialty ASC NULLS FIRST
"""

SQL_FOLLOWUP_IMPACT_DUCKDB = f"""
SELECT followup_within_7d,
       count(*) AS claims,
       {S.half_up('sum(readmitted_30d) * 100', 'count(readmitted_30d)')} AS readmission_rate_pct,
       {S.half_up('sum(length_of_stay)', 'count(length_of_stay)')} AS avg_length_of_stay
FROM claims
GROUP BY followup_within_7d
ORDER BY followup_within_7d DESC NULLS FIRST
"""
