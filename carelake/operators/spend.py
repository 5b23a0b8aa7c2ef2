"""Paid amounts over time: growth by segment, and cost for each enrolled member and month."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import sqltext
from carelake.functions.dates import iso_date

#: Claim attributes whose values, alone and in pairs, are the segments.
SEGMENT_ATTRIBUTES = ("provider_id", "provider_specialty", "diagnosis_group", "procedure_group", "admission_type")


def _month_number(day: Column) -> Column:
    """Calendar months as consecutive whole numbers."""
    return F.year(day) * 12 + F.month(day) - 1


def spend_growth_segments(claims: DataFrame) -> DataFrame:
    """Claims and paid amounts of the last twelve months and the twelve before them, by segment.

    ``volume_effect`` is the growth that the change in the number of claims
    explains at the earlier year's mean amount.  Claims are summed once by all
    attributes together; the segments are sums of these sums.
    """
    dated = claims.select(*SEGMENT_ATTRIBUTES, "paid_amount", _month_number(iso_date(F.col("service_date"))).alias("_month"))
    dated = dated.where(F.col("_month").isNotNull() & F.col("paid_amount").isNotNull())
    latest = dated.agg(F.max("_month")).first()[0] or 0
    after = F.col("_month") > latest - 12
    paid = lambda chosen: F.sum(F.when(chosen, F.col("paid_amount")).otherwise(0))
    cells = dated.where(F.col("_month") > latest - 24).groupBy(*SEGMENT_ATTRIBUTES).agg(
        F.count_if(~after).alias("_n_before"), F.count_if(after).alias("_n_after"), paid(~after).alias("_before"), paid(after).alias("_after"))
    sets = [list(s) for n in (1, 2) for s in combinations(SEGMENT_ATTRIBUTES, n)]
    named = [F.when(F.grouping(c) == 0, F.struct(F.lit(c).alias("name"), F.col(c).alias("value"))) for c in SEGMENT_ATTRIBUTES]
    segments = cells.groupingSets(sets, *SEGMENT_ATTRIBUTES).agg(
        F.array_compact(F.array(*named)).alias("_of"), F.sum("_n_before").alias("claims_before"), F.sum("_n_after").alias("claims_after"),
        F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    growth = (F.col("_after") - F.col("_before")).cast("double")
    more = F.col("claims_after") - F.col("claims_before")
    part = lambda i, field: F.get(F.col("_of"), F.lit(i))[field].alias(f"{'attribute' if field == 'name' else 'value'}_{i + 1}")
    return segments.select(
        part(0, "name"), part(0, "value"), part(1, "name"), part(1, "value"), "claims_before", "claims_after",
        F.col("_before").cast("double").alias("paid_before"), F.col("_after").cast("double").alias("paid_after"), growth.alias("growth"),
        F.coalesce(F.try_divide(more * F.col("_before").cast("double"), F.col("claims_before")), growth).alias("volume_effect"))


def _enrolled(members: DataFrame) -> DataFrame:
    """Each member's plan over time: ``_start`` is its first month, ``_end`` the month after its last, null while it lasts.

    Of a member's records that begin in one month the latest counts, then that with the lowest plan.
    """
    latest_first = F.struct(-F.unix_date("enrollment_date"), F.col("plan_type").isNull(), F.col("plan_type").alias("plan_type"))
    records = (members.where(F.col("member_id").isNotNull() & F.col("enrollment_date").isNotNull())
               .groupBy("member_id", _month_number(F.col("enrollment_date")).alias("_start")).agg(F.min(latest_first).alias("_record")))
    following = F.lead("_start").over(Window.partitionBy("member_id").orderBy("_start"))
    return records.select("member_id", F.col("_record.plan_type").alias("plan_type"), "_start", following.alias("_end"))


def member_month_costs(members: DataFrame, claims: DataFrame) -> DataFrame:
    """Enrolled members, claims and paid cost per plan and month that claims cover.

    Members are never multiplied by months: they are counted by plan, first and
    last month, and these counts are spread over the months.  Claims are summed
    by member and month before they meet the member's plan.
    """
    dated = claims.withColumn("_month", _month_number(iso_date(F.col("service_date")))).where(F.col("_month").isNotNull())
    months = [r["_month"] for r in dated.select("_month").distinct().collect()]  # one row for each calendar month
    enrolled = _enrolled(members)
    lasts = lambda month: (month >= F.col("_start")) & (F.col("_end").isNull() | (month < F.col("_end")))
    covered = F.filter(F.array(*map(F.lit, months)).cast("array<int>"), lasts)
    present = enrolled.groupBy("plan_type", "_start", "_end").count().select(
        "plan_type", F.explode(covered).alias("_month"), F.col("count").alias("member_months"), F.lit(0).alias("claims"), F.lit(0).alias("_paid"))
    billed = dated.where(F.col("member_id").isNotNull()).groupBy("member_id", "_month").agg(
        F.count("claim_id").alias("claims"), F.coalesce(F.sum("paid_amount"), F.lit(0)).alias("_paid"))
    billed = billed.join(enrolled, "member_id").where(lasts(F.col("_month"))).select("plan_type", "_month", F.lit(0).alias("member_months"), "claims", "_paid")
    totals = present.unionByName(billed).groupBy("_month", "plan_type").agg(
        F.sum("member_months").alias("member_months"), F.sum("claims").alias("claims"), F.sum("_paid").cast("double").alias("total_paid"))
    return totals.select(
        F.format_string("%04d-%02d", F.floor(F.col("_month") / 12), F.col("_month") % 12 + 1).alias("service_month"),
        "plan_type", "member_months", "claims", "total_paid", (F.col("total_paid") / F.col("member_months")).alias("paid_per_member_month"),
        (F.col("claims") * 1000 / F.col("member_months")).alias("claims_per_1000"))


# DuckDB SQL for the same results over the raw tables.
def _segment_sql(names: tuple[str, ...]) -> str:
    keys = [f"'{c}', {c}" for c in names] + ["CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)"] * (2 - len(names))
    return f"""SELECT {', '.join(keys)}, count(*) FILTER (NOT late) AS n, count(*) FILTER (late) AS m,
    coalesce(sum(paid_amount) FILTER (NOT late), 0) AS p, coalesce(sum(paid_amount) FILTER (late), 0) AS q FROM recent GROUP BY {', '.join(names)}"""


SPEND_GROWTH_SEGMENTS_SQL = f"""
WITH dated AS (SELECT *, date_trunc('month', {sqltext.iso_date("service_date")}) AS month FROM claims WHERE paid_amount IS NOT NULL),
recent AS (
    SELECT *, month > (SELECT max(month) FROM dated) - INTERVAL 12 MONTH AS late FROM dated
    WHERE month > (SELECT max(month) FROM dated) - INTERVAL 24 MONTH),
segments(attribute_1, value_1, attribute_2, value_2, n, m, p, q) AS (
{" UNION ALL ".join(_segment_sql(s) for n in (1, 2) for s in combinations(SEGMENT_ATTRIBUTES, n))})
SELECT attribute_1, value_1, attribute_2, value_2, n AS claims_before, m AS claims_after, CAST(p AS DOUBLE) AS paid_before,
       CAST(q AS DOUBLE) AS paid_after, CAST(q - p AS DOUBLE) AS growth,
       CASE WHEN n = 0 THEN CAST(q - p AS DOUBLE) ELSE (m - n) * CAST(p AS DOUBLE) / n END AS volume_effect
FROM segments
"""

MEMBER_MONTH_COSTS_SQL = f"""
WITH dated AS (SELECT *, date_trunc('month', {sqltext.iso_date("service_date")}) AS month FROM claims),
months AS (SELECT DISTINCT month FROM dated WHERE month IS NOT NULL),
held AS (
    SELECT month, member_id, plan_type FROM months JOIN members ON enrollment_date < month + INTERVAL 1 MONTH
    WHERE member_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month, member_id ORDER BY enrollment_date DESC, plan_type ASC NULLS LAST) = 1),
billed AS (SELECT month, member_id, count(claim_id) AS n, sum(paid_amount) AS paid FROM dated GROUP BY ALL)
SELECT strftime(month, '%Y-%m') AS service_month, plan_type, count(*) AS member_months, CAST(coalesce(sum(n), 0) AS BIGINT) AS claims,
       CAST(coalesce(sum(paid), 0) AS DOUBLE) AS total_paid, CAST(coalesce(sum(paid), 0) AS DOUBLE) / count(*) AS paid_per_member_month,
       coalesce(sum(n), 0) * 1000 / count(*) AS claims_per_1000
FROM held LEFT JOIN billed USING (month, member_id) GROUP BY month, plan_type
"""
