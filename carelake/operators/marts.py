"""The five dashboard marts and two drill-down views over raw claims.

Every mart groups values as stored (case and white space matter) and drops
null group keys.  Means are exact decimal quotients rounded once, halves to
even; money totals are exact decimal sums.

Scale notes: the monthly mart pre-aggregates per (month, member) so that
the exact distinct-member count needs no Expand of the input and a member
holding many claims is combined map-side before the shuffle.  The member
rollup aggregates claims before joining members, so the join sees one row
per member whatever the claim skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import sqltext as S
from carelake.functions.bands import age_band, chronic_band
from carelake.functions.dates import as_date, month_label
from carelake.functions.rounding import exact_ratio, money, ratio_half_even

PROVIDER_KEYS = ("provider_id", "provider_name", "provider_specialty")
COHORT_KEYS = ("plan_type", "region", "age_band", "chronic_band")


def service_month(claims: DataFrame) -> Column:
    """yyyy-MM of a valid service date, else null."""
    return month_label(as_date(F.col("service_date"), claims.schema["service_date"].dataType))


def _partials(*extra: Column) -> list[Column]:
    """Sums and counts that later combine into the mart measures."""
    return [
        F.count("claim_id").alias("_claims"),
        F.sum("length_of_stay").alias("_los_sum"),
        F.count("length_of_stay").alias("_los_n"),
        F.sum("readmitted_30d").alias("_readm_sum"),
        F.count("readmitted_30d").alias("_readm_n"),
        F.sum("paid_amount").alias("_paid_sum"),
        *extra,
    ]


def utilization_monthly(claims: DataFrame) -> DataFrame:
    """Per service month: claims, distinct members, mean stay, readmission %, paid total."""
    rows = claims.select(
        service_month(claims).alias("service_month"),
        "claim_id",
        "member_id",
        "length_of_stay",
        "readmitted_30d",
        "paid_amount",
    ).where(F.col("service_month").isNotNull())
    pairs = rows.groupBy("service_month", "member_id").agg(*_partials())
    return monthly_from_partials(pairs.groupBy("service_month").agg(
        F.sum("_claims").alias("_claims"),
        F.count("member_id").alias("_members"),
        F.sum("_los_sum").alias("_los_sum"),
        F.sum("_los_n").alias("_los_n"),
        F.sum("_readm_sum").alias("_readm_sum"),
        F.sum("_readm_n").alias("_readm_n"),
        F.sum("_paid_sum").alias("_paid_sum"),
    ))


def monthly_from_partials(parts: DataFrame) -> DataFrame:
    """Finish the monthly mart from per-month sums and counts."""
    return parts.select(
        "service_month",
        F.col("_claims").cast("bigint").alias("total_claims"),
        F.col("_members").cast("bigint").alias("unique_members"),
        ratio_half_even(F.col("_los_sum"), F.col("_los_n"), num_scale=0).alias("avg_length_of_stay"),
        ratio_half_even(F.col("_readm_sum") * 100, F.col("_readm_n"), num_scale=0).alias("readmission_rate"),
        F.coalesce(F.col("_paid_sum"), F.lit(0)).cast("double").alias("total_paid"),
    ).orderBy("service_month")


def _cost_aggs() -> list[Column]:
    return [
        F.count("claim_id").alias("_claims"),
        F.sum("allowed_amount").alias("_allowed"),
        F.sum("paid_amount").alias("_paid"),
        F.count("paid_amount").alias("_paid_n"),
        F.sum("readmitted_30d").alias("_readm"),
        F.count("readmitted_30d").alias("_readm_n"),
    ]


def costs_from_partials(parts: DataFrame, key: str) -> DataFrame:
    """Finish a cost-driver mart from per-group sums and counts."""
    return (
        parts.where(F.col(key).isNotNull())
        .select(
            key,
            F.col("_claims").cast("bigint").alias("claim_count"),
            F.coalesce(F.col("_allowed"), F.lit(0)).cast("double").alias("total_allowed"),
            F.coalesce(F.col("_paid"), F.lit(0)).cast("double").alias("total_paid"),
            ratio_half_even(F.col("_paid"), F.col("_paid_n")).alias("avg_paid_per_claim"),
            ratio_half_even(F.col("_readm") * 100, F.col("_readm_n"), num_scale=0).alias("readmission_rate"),
        )
        .orderBy(F.col("total_paid").desc(), F.col(key).asc())
    )


def _group_costs(claims: DataFrame, key: str) -> DataFrame:
    return costs_from_partials(claims.where(F.col(key).isNotNull()).groupBy(key).agg(*_cost_aggs()), key)


def cost_drivers(claims: DataFrame) -> DataFrame:
    """Per diagnosis group: claims, allowed and paid totals, mean paid, readmission %."""
    return _group_costs(claims, "diagnosis_group")


def procedure_cost_drivers(claims: DataFrame) -> DataFrame:
    """Per procedure group: claims, allowed and paid totals, mean paid, readmission %."""
    return _group_costs(claims, "procedure_group")


def _provider_aggs() -> list[Column]:
    return [
        F.count("claim_id").alias("_claims"),
        F.sum("paid_amount").alias("_paid"),
        F.count("paid_amount").alias("_paid_n"),
        F.sum("length_of_stay").alias("_los"),
        F.count("length_of_stay").alias("_los_n"),
        F.sum("readmitted_30d").alias("_readm"),
        F.count("readmitted_30d").alias("_readm_n"),
        F.sum("followup_within_7d").alias("_fu"),
        F.count("followup_within_7d").alias("_fu_n"),
    ]


def providers_from_partials(parts: DataFrame, min_claims: int = 30, keep_order_keys: bool = False) -> DataFrame:
    """Finish the provider mart from per-(id, name, specialty) sums and counts."""
    keys = list(PROVIDER_KEYS)
    complete = F.col("provider_id").isNotNull() & F.col("provider_name").isNotNull() \
        & F.col("provider_specialty").isNotNull()
    out = parts.where(complete & (F.col("_claims") >= min_claims)).select(
        *keys,
        F.col("_claims").cast("bigint").alias("claim_count"),
        ratio_half_even(F.col("_paid"), F.col("_paid_n")).alias("avg_paid_per_claim"),
        ratio_half_even(F.col("_los"), F.col("_los_n"), num_scale=0).alias("avg_length_of_stay"),
        ratio_half_even(F.col("_readm") * 100, F.col("_readm_n"), num_scale=0).alias("readmission_rate"),
        ratio_half_even(F.col("_fu") * 100, F.col("_fu_n"), num_scale=0).alias("followup_rate"),
        exact_ratio(F.col("_readm"), F.col("_readm_n"), num_scale=0).alias("_rate_exact"),
        exact_ratio(F.col("_paid"), F.col("_paid_n")).alias("_paid_exact"),
    ).orderBy(
        F.col("_rate_exact").asc_nulls_last(),
        F.col("_paid_exact").desc_nulls_last(),
        *[F.col(k).asc() for k in keys],
    )
    return out if keep_order_keys else out.drop("_rate_exact", "_paid_exact")


def provider_performance(claims: DataFrame, min_claims: int = 30, keep_order_keys: bool = False) -> DataFrame:
    """Per (provider id, name, specialty) with at least ``min_claims`` claims.

    Sorted by the unrounded readmission rate ascending, then the unrounded
    mean paid descending.  ``keep_order_keys`` keeps those two unrounded
    values as ``_rate_exact`` and ``_paid_exact`` for top-k views.
    """
    complete = F.col("provider_id").isNotNull() & F.col("provider_name").isNotNull() \
        & F.col("provider_specialty").isNotNull()
    parts = claims.where(complete).groupBy(*PROVIDER_KEYS).agg(*_provider_aggs())
    return providers_from_partials(parts, min_claims, keep_order_keys)


def claims_per_member(claims: DataFrame) -> DataFrame:
    """Per non-null member_id: sums and counts of the rollup measures."""
    return (
        claims.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.count("claim_id").alias("_claims"),
            F.sum("paid_amount").alias("_paid"),
            F.sum("length_of_stay").alias("_los"),
            F.count("length_of_stay").alias("_los_n"),
            F.sum("readmitted_30d").alias("_readm"),
            F.count("readmitted_30d").alias("_readm_n"),
            F.sum("prior_ed_visits_6m").alias("_ed"),
            F.count("prior_ed_visits_6m").alias("_ed_n"),
        )
    )


def rollup_measures(parts: DataFrame, keep=()) -> DataFrame:
    """Finish per-member measures from their sums and counts; ``keep`` names columns of ``parts`` to carry along."""
    return parts.select(
        "member_id",
        F.col("_claims").cast("bigint").alias("total_claims"),
        F.coalesce(F.col("_paid"), F.lit(0)).cast("double").alias("total_paid"),
        ratio_half_even(F.col("_los"), F.col("_los_n"), num_scale=0).alias("avg_length_of_stay"),
        ratio_half_even(F.col("_readm") * 100, F.col("_readm_n"), num_scale=0).alias("readmission_rate"),
        ratio_half_even(F.col("_ed"), F.col("_ed_n"), num_scale=0).alias("avg_prior_ed_visits"),
        *keep,
    )


def member_rollup(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Per claiming member: claim measures joined to every members row with that id, plus bands."""
    return rollup_with_members(rollup_measures(claims_per_member(claims)), members)


def rollup_with_members(per_member: DataFrame, members: DataFrame) -> DataFrame:
    """Attach member attributes and bands to per-member claim measures."""
    attrs = members.where(F.col("member_id").isNotNull()).select(
        "member_id",
        "region",
        "plan_type",
        "age",
        "chronic_conditions_count",
        F.col("risk_score_baseline").cast("double").alias("risk_score_baseline"),
    )
    # Left join written as inner join plus the unmatched members: AQE may split a hot
    # member_id on either side of an inner join, but only the left side of a left join.
    matched = per_member.join(attrs, "member_id", "inner")
    unmatched = per_member.join(attrs.select("member_id"), "member_id", "left_anti")
    joined = matched.unionByName(unmatched, allowMissingColumns=True)
    return joined.select(
        "member_id",
        "total_claims",
        "total_paid",
        "avg_length_of_stay",
        "readmission_rate",
        "avg_prior_ed_visits",
        "region",
        "plan_type",
        "age",
        "chronic_conditions_count",
        "risk_score_baseline",
        age_band(F.col("age")).alias("age_band"),
        chronic_band(F.col("chronic_conditions_count")).alias("chronic_band"),
    )


def cohort_analysis(rollup: DataFrame) -> DataFrame:
    """Per (plan, region, age band, chronic band) of the member rollup.

    Members, total and mean cost, and the unweighted mean of the members'
    already rounded readmission rates.  Rollup rows without plan or region
    are left out.
    """
    keys = list(COHORT_KEYS)
    return (
        rollup.where(F.col("plan_type").isNotNull() & F.col("region").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.sum(money(F.col("total_paid"))).alias("_cost"),
            F.count("total_paid").alias("_cost_n"),
            F.sum(money(F.col("readmission_rate"))).alias("_rate"),
            F.count("readmission_rate").alias("_rate_n"),
        )
        .select(
            *keys,
            "members",
            F.coalesce(F.col("_cost"), F.lit(0)).cast("double").alias("total_cost"),
            ratio_half_even(F.col("_cost"), F.col("_cost_n")).alias("avg_cost_per_member"),
            ratio_half_even(F.col("_rate"), F.col("_rate_n")).alias("avg_readmission_rate"),
        )
        .orderBy(F.col("total_cost").desc(), *[F.col(k).asc() for k in keys])
    )


CLAIM_MART_SETS = ("monthly", "diagnosis", "provider", "member")


def claim_mart_partials(claims: DataFrame) -> DataFrame:
    """Partial sums and counts for the four claim marts from one scan and one shuffle.

    GROUPING SETS over (service month, member), (diagnosis group), (provider
    id, name, specialty) and (member) computes every mart's per-group sums in
    a single aggregation; ``_set`` names the grouping of each row.  Rows are
    expanded per set before the map-side partial aggregation, so the shuffle
    carries no more than four separate aggregations would, and the table is
    read once instead of four times.
    """
    base = claims.select(
        service_month(claims).alias("service_month"), "member_id", "diagnosis_group", *PROVIDER_KEYS,
        "claim_id", "length_of_stay", "readmitted_30d", "paid_amount", "allowed_amount",
        "followup_within_7d", "prior_ed_visits_6m",
    )
    return claims.sparkSession.sql(CLAIM_MART_PARTIALS_SPARK_SQL, base=base)


def marts_from_partials(parts: DataFrame, members: DataFrame, min_claims: int = 30) -> dict[str, DataFrame]:
    """The monthly, cost-driver, provider and member-rollup marts from ``claim_mart_partials``."""
    def of(name: str) -> DataFrame:
        return parts.where(F.col("_set") == name)

    monthly = of("monthly").where(F.col("service_month").isNotNull()).groupBy("service_month").agg(
        F.sum("_claims").alias("_claims"), F.count("member_id").alias("_members"),
        F.sum("_los").alias("_los_sum"), F.sum("_los_n").alias("_los_n"),
        F.sum("_readm").alias("_readm_sum"), F.sum("_readm_n").alias("_readm_n"),
        F.sum("_paid").alias("_paid_sum"))
    per_member = of("member").where(F.col("member_id").isNotNull())
    return {
        "utilization_monthly": monthly_from_partials(monthly),
        "cost_drivers": costs_from_partials(of("diagnosis"), "diagnosis_group"),
        "provider_performance": providers_from_partials(of("provider"), min_claims),
        "member_rollup": rollup_with_members(rollup_measures(per_member), members),
    }


def monthly_cost_by_diagnosis(claims: DataFrame) -> DataFrame:
    """Per (service month, diagnosis group): claims, paid total, readmission %."""
    return (
        claims.select(service_month(claims).alias("service_month"), "diagnosis_group", "claim_id",
                      "paid_amount", "readmitted_30d")
        .where(F.col("service_month").isNotNull() & F.col("diagnosis_group").isNotNull())
        .groupBy("service_month", "diagnosis_group")
        .agg(
            F.count("claim_id").alias("claim_count"),
            F.sum("paid_amount").alias("_paid"),
            F.sum("readmitted_30d").alias("_readm"),
            F.count("readmitted_30d").alias("_readm_n"),
        )
        .select(
            "service_month",
            "diagnosis_group",
            "claim_count",
            F.coalesce(F.col("_paid"), F.lit(0)).cast("double").alias("total_paid"),
            ratio_half_even(F.col("_readm") * 100, F.col("_readm_n"), num_scale=0).alias("readmission_rate"),
        )
        .orderBy("service_month", "diagnosis_group")
    )


CLAIM_MART_PARTIALS_SPARK_SQL = """
SELECT CASE WHEN grouping(service_month) = 0 THEN 'monthly'
            WHEN grouping(diagnosis_group) = 0 THEN 'diagnosis'
            WHEN grouping(provider_id) = 0 THEN 'provider'
            ELSE 'member' END AS _set,
       service_month, member_id, diagnosis_group, provider_id, provider_name, provider_specialty,
       count(claim_id) AS _claims,
       sum(length_of_stay) AS _los, count(length_of_stay) AS _los_n,
       sum(readmitted_30d) AS _readm, count(readmitted_30d) AS _readm_n,
       sum(paid_amount) AS _paid, count(paid_amount) AS _paid_n,
       sum(allowed_amount) AS _allowed,
       sum(followup_within_7d) AS _fu, count(followup_within_7d) AS _fu_n,
       sum(prior_ed_visits_6m) AS _ed, count(prior_ed_visits_6m) AS _ed_n
FROM {base}
GROUP BY GROUPING SETS ((service_month, member_id), (diagnosis_group),
                        (provider_id, provider_name, provider_specialty), (member_id))
"""


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results over the raw tables, used by the tests.

_MONTH = f"strftime({S.iso_date('service_date')}, '%Y-%m')"

UTILIZATION_MONTHLY_SQL = f"""
SELECT service_month,
       count(claim_id) AS total_claims,
       count(DISTINCT member_id) AS unique_members,
       {S.half_even('sum(length_of_stay)', 'count(length_of_stay)')} AS avg_length_of_stay,
       {S.half_even('sum(readmitted_30d) * 100', 'count(readmitted_30d)')} AS readmission_rate,
       CAST(coalesce(sum(paid_amount), 0) AS DOUBLE) AS total_paid
FROM (SELECT {_MONTH} AS service_month, * FROM claims)
WHERE service_month IS NOT NULL
GROUP BY service_month
ORDER BY service_month
"""


def _cost_sql(key: str) -> str:
    return f"""
SELECT {key},
       count(claim_id) AS claim_count,
       CAST(coalesce(sum(allowed_amount), 0) AS DOUBLE) AS total_allowed,
       CAST(coalesce(sum(paid_amount), 0) AS DOUBLE) AS total_paid,
       {S.half_even(f"sum({S.cents('paid_amount')})", 'count(paid_amount)', num_decimals=2)} AS avg_paid_per_claim,
       {S.half_even('sum(readmitted_30d) * 100', 'count(readmitted_30d)')} AS readmission_rate
FROM claims
WHERE {key} IS NOT NULL
GROUP BY {key}
ORDER BY total_paid DESC, {key}
"""


COST_DRIVERS_SQL = _cost_sql("diagnosis_group")
PROCEDURE_COST_DRIVERS_SQL = _cost_sql("procedure_group")

PROVIDER_PERFORMANCE_SQL = f"""
SELECT provider_id, provider_name, provider_specialty,
       count(claim_id) AS claim_count,
       {S.half_even(f"sum({S.cents('paid_amount')})", 'count(paid_amount)', num_decimals=2)} AS avg_paid_per_claim,
       {S.half_even('sum(length_of_stay)', 'count(length_of_stay)')} AS avg_length_of_stay,
       {S.half_even('sum(readmitted_30d) * 100', 'count(readmitted_30d)')} AS readmission_rate,
       {S.half_even('sum(followup_within_7d) * 100', 'count(followup_within_7d)')} AS followup_rate
FROM claims
WHERE provider_id IS NOT NULL AND provider_name IS NOT NULL AND provider_specialty IS NOT NULL
GROUP BY provider_id, provider_name, provider_specialty
HAVING count(claim_id) >= 30
ORDER BY sum(readmitted_30d) / count(readmitted_30d) ASC NULLS LAST,
         sum(paid_amount) / count(paid_amount) DESC NULLS LAST,
         provider_id, provider_name, provider_specialty
"""

MEMBER_TOTALS_SQL = f"""
SELECT member_id,
       count(claim_id) AS total_claims,
       CAST(coalesce(sum(paid_amount), 0) AS DOUBLE) AS total_paid,
       {S.half_even('sum(length_of_stay)', 'count(length_of_stay)')} AS avg_length_of_stay,
       {S.half_even('sum(readmitted_30d) * 100', 'count(readmitted_30d)')} AS readmission_rate,
       {S.half_even('sum(prior_ed_visits_6m)', 'count(prior_ed_visits_6m)')} AS avg_prior_ed_visits
FROM claims WHERE member_id IS NOT NULL GROUP BY member_id
"""

MEMBER_ROLLUP_SQL = f"""
WITH per_member AS ({MEMBER_TOTALS_SQL})
SELECT p.*, m.region, m.plan_type, m.age, m.chronic_conditions_count,
       CAST(m.risk_score_baseline AS DOUBLE) AS risk_score_baseline,
       CASE WHEN m.age BETWEEN 17 AND 34 THEN '18-34' WHEN m.age BETWEEN 35 AND 49 THEN '35-49'
            WHEN m.age BETWEEN 50 AND 64 THEN '50-64' WHEN m.age BETWEEN 65 AND 120 THEN '65+'
            ELSE 'Unknown' END AS age_band,
       CASE WHEN m.chronic_conditions_count BETWEEN -1 AND 1 THEN '0-1'
            WHEN m.chronic_conditions_count BETWEEN 2 AND 3 THEN '2-3'
            WHEN m.chronic_conditions_count BETWEEN 4 AND 99 THEN '4+' ELSE 'Unknown' END AS chronic_band
FROM per_member p LEFT JOIN members m ON p.member_id = m.member_id
"""

COHORT_ANALYSIS_SQL = f"""
WITH rollup AS ({MEMBER_ROLLUP_SQL})
SELECT plan_type, region, age_band, chronic_band,
       count(*) AS members,
       CAST(sum(CAST(round(total_paid * 100) AS HUGEINT)) AS DOUBLE) / 100 AS total_cost,
       {S.half_even('sum(CAST(round(total_paid * 100) AS HUGEINT))', 'count(total_paid)', num_decimals=2)}
           AS avg_cost_per_member,
       {S.half_even('sum(CAST(round(readmission_rate * 100) AS HUGEINT))', 'count(readmission_rate)', num_decimals=2)}
           AS avg_readmission_rate
FROM rollup
WHERE plan_type IS NOT NULL AND region IS NOT NULL
GROUP BY plan_type, region, age_band, chronic_band
ORDER BY total_cost DESC, plan_type, region, age_band, chronic_band
"""

MONTHLY_COST_BY_DIAGNOSIS_SQL = f"""
SELECT service_month, diagnosis_group,
       count(claim_id) AS claim_count,
       CAST(coalesce(sum(paid_amount), 0) AS DOUBLE) AS total_paid,
       {S.half_even('sum(readmitted_30d) * 100', 'count(readmitted_30d)')} AS readmission_rate
FROM (SELECT {_MONTH} AS service_month, * FROM claims)
WHERE service_month IS NOT NULL AND diagnosis_group IS NOT NULL
GROUP BY service_month, diagnosis_group
ORDER BY service_month, diagnosis_group
"""


# ---------------------------------------------------------------------------
# Trend and tenure views.

TENURE_BANDS = ("before enrolment", "0-5", "6-11", "12-23", "24-35", "36+")


def readmission_by_provider_month(claims: DataFrame) -> DataFrame:
    """Per (provider_id, service month): claims, paid total, mean paid and readmission %.

    Grouped by provider id alone, so name and specialty variants of one
    provider stay together; rows need a provider id and a valid service date.
    """
    return (
        claims.select(service_month(claims).alias("service_month"), "provider_id", "claim_id",
                      "paid_amount", "readmitted_30d")
        .where(F.col("service_month").isNotNull() & F.col("provider_id").isNotNull())
        .groupBy("provider_id", "service_month")
        .agg(
            F.count("claim_id").alias("claim_count"),
            F.sum("paid_amount").alias("_paid"),
            F.count("paid_amount").alias("_paid_n"),
            F.sum("readmitted_30d").alias("_readm"),
            F.count("readmitted_30d").alias("_readm_n"),
        )
        .select(
            "provider_id", "service_month", "claim_count",
            F.coalesce(F.col("_paid"), F.lit(0)).cast("double").alias("total_paid"),
            ratio_half_even(F.col("_paid"), F.col("_paid_n")).alias("avg_paid_per_claim"),
            ratio_half_even(F.col("_readm") * 100, F.col("_readm_n"), num_scale=0).alias("readmission_rate"),
        )
        .orderBy("provider_id", "service_month")
    )


def whole_months(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (negative when later is earlier)."""
    months = (F.year(later) * 12 + F.month(later)) - (F.year(earlier) * 12 + F.month(earlier))
    return months - F.when(F.dayofmonth(later) < F.dayofmonth(earlier), 1).otherwise(0)


def tenure_band(months: Column) -> Column:
    return (F.when(months < 0, TENURE_BANDS[0]).when(months < 6, TENURE_BANDS[1]).when(months < 12, TENURE_BANDS[2])
            .when(months < 24, TENURE_BANDS[3]).when(months < 36, TENURE_BANDS[4]).otherwise(TENURE_BANDS[5]))


def member_enrollment_tenure(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Claims by whole months enrolled at service: claims, members, readmission %, mean paid.

    Each claim is paired with every members row of the same id (as in the
    training frame); pairs need a valid service date and an enrolment date.
    Claims are aggregated per (member, service date) before the join, so a
    member with many claims reaches the join as few rows.
    """
    per_day = (claims.select("member_id", as_date(F.col("service_date"), claims.schema["service_date"].dataType)
                             .alias("_sd"), "claim_id", "paid_amount", "readmitted_30d")
               .where(F.col("member_id").isNotNull() & F.col("_sd").isNotNull())
               .groupBy("member_id", "_sd")
               .agg(F.count("claim_id").alias("_claims"), F.sum("paid_amount").alias("_paid"),
                    F.count("paid_amount").alias("_paid_n"), F.sum("readmitted_30d").alias("_readm"),
                    F.count("readmitted_30d").alias("_readm_n")))
    roster = members.where(F.col("member_id").isNotNull() & F.col("enrollment_date").isNotNull()) \
                    .select("member_id", "enrollment_date")
    joined = per_day.join(roster, "member_id")
    banded = joined.withColumn("tenure_band", tenure_band(whole_months(F.col("_sd"), F.col("enrollment_date"))))
    order = F.create_map(*[x for i, b in enumerate(TENURE_BANDS) for x in (F.lit(b), F.lit(i))])
    sums = ("_claims", "_readm", "_readm_n", "_paid", "_paid_n")
    per_member = banded.groupBy("tenure_band", "member_id").agg(*[F.sum(c).alias(c) for c in sums])
    return (per_member.groupBy("tenure_band")
            .agg(F.sum("_claims").cast("bigint").alias("claims"),
                 F.count(F.lit(1)).alias("members"),
                 *[F.sum(c).alias(c) for c in sums[1:]])
            .select("tenure_band", "claims", "members",
                    ratio_half_even(F.col("_readm") * 100, F.col("_readm_n"), num_scale=0).alias("readmission_rate"),
                    ratio_half_even(F.col("_paid"), F.col("_paid_n")).alias("avg_paid_per_claim"))
            .orderBy(order[F.col("tenure_band")]))


READMISSION_BY_PROVIDER_MONTH_SQL = f"""
SELECT provider_id, service_month,
       count(claim_id) AS claim_count,
       CAST(coalesce(sum(paid_amount), 0) AS DOUBLE) AS total_paid,
       {S.half_even(f"sum({S.cents('paid_amount')})", 'count(paid_amount)', num_decimals=2)} AS avg_paid_per_claim,
       {S.half_even('sum(readmitted_30d) * 100', 'count(readmitted_30d)')} AS readmission_rate
FROM (SELECT {_MONTH} AS service_month, * FROM claims)
WHERE service_month IS NOT NULL AND provider_id IS NOT NULL
GROUP BY provider_id, service_month
ORDER BY provider_id, service_month
"""

MEMBER_ENROLLMENT_TENURE_SQL = f"""
WITH pairs AS (
    SELECT c.*, m.enrollment_date, {S.iso_date('c.service_date')} AS sd
    FROM claims c JOIN members m ON c.member_id = m.member_id
    WHERE m.enrollment_date IS NOT NULL
), banded AS (
    SELECT *, (year(sd) * 12 + month(sd)) - (year(enrollment_date) * 12 + month(enrollment_date))
              - CASE WHEN day(sd) < day(enrollment_date) THEN 1 ELSE 0 END AS months
    FROM pairs WHERE sd IS NOT NULL
)
SELECT CASE WHEN months < 0 THEN 'before enrolment' WHEN months < 6 THEN '0-5' WHEN months < 12 THEN '6-11'
            WHEN months < 24 THEN '12-23' WHEN months < 36 THEN '24-35' ELSE '36+' END AS tenure_band,
       count(claim_id) AS claims,
       count(DISTINCT member_id) AS members,
       {S.half_even('sum(readmitted_30d) * 100', 'count(readmitted_30d)')} AS readmission_rate,
       {S.half_even(f"sum({S.cents('paid_amount')})", 'count(paid_amount)', num_decimals=2)} AS avg_paid_per_claim
FROM banded
GROUP BY 1
ORDER BY min(CASE WHEN months < 0 THEN 0 WHEN months < 6 THEN 1 WHEN months < 12 THEN 2 WHEN months < 24 THEN 3
                  WHEN months < 36 THEN 4 ELSE 5 END)
"""
