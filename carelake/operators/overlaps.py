"""Claims that bill one member for the same nights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import sqltext
from carelake.functions.dates import iso_date

#: Nights in a span of the calendar; stays are compared only with those that begin in a span they touch.
_SPAN = 16


def overlapping_stay_review(claims: DataFrame) -> DataFrame:
    """Pairs of a member's claims that share a night, with the nights shared and the lowest amount paid for them.

    Of two stays that overlap, one begins during the other (or both begin
    together).  So each stay is sent to the spans of nights that it covers and
    meets there only those that begin in the span: the stays of a member who
    holds many claims are spread over the calendar.  Copies and versions of a
    claim with equal dates are one stay.
    """
    stays = (claims.select("member_id", "claim_id", iso_date(F.col("service_date")).alias("_from"),
                           iso_date(F.col("discharge_date")).alias("_to"), "paid_amount")
             .where(F.col("member_id").isNotNull() & F.col("claim_id").isNotNull() & (F.col("_to") > F.col("_from")))
             .groupBy("member_id", "claim_id", "_from", "_to").agg(F.min("paid_amount").alias("_paid")))
    span = lambda day: F.floor(F.unix_date(day) / _SPAN)
    covering = stays.withColumn("_span", F.explode(F.sequence(span(F.col("_from")), span(F.date_sub("_to", 1)))))
    beginning = stays.select("member_id", span(F.col("_from")).alias("_span"), F.col("claim_id").alias("_other"),
                             F.col("_from").alias("_start"), F.col("_to").alias("_end"), F.col("_paid").alias("_other_paid"))
    during = (F.col("_start") > F.col("_from")) | ((F.col("_start") == F.col("_from")) & (F.col("_other") > F.col("claim_id")))
    pairs = covering.join(beginning, ["member_id", "_span"]).where(
        during & (F.col("_start") < F.col("_to")) & (F.col("_other") != F.col("claim_id")))
    return pairs.groupBy("member_id", F.least("claim_id", "_other").alias("claim_id_a"), F.greatest("claim_id", "_other").alias("claim_id_b")).agg(
        F.max(F.date_diff(F.least("_to", "_end"), F.col("_start"))).alias("shared_nights"),
        F.min(F.least("_paid", "_other_paid")).alias("amount_at_risk"))


# DuckDB SQL for the same result, by comparing all stays of a member.
OVERLAPPING_STAY_REVIEW_SQL = f"""
WITH stays AS (
    SELECT DISTINCT member_id, claim_id, {sqltext.iso_date("service_date")} AS a, {sqltext.iso_date("discharge_date")} AS b, paid_amount
    FROM claims WHERE member_id IS NOT NULL AND claim_id IS NOT NULL)
SELECT x.member_id, x.claim_id AS claim_id_a, y.claim_id AS claim_id_b,
       CAST(max(least(x.b, y.b) - greatest(x.a, y.a)) AS INTEGER) AS shared_nights, min(least(x.paid_amount, y.paid_amount)) AS amount_at_risk
FROM stays x JOIN stays y ON x.member_id = y.member_id AND x.claim_id < y.claim_id
WHERE x.b > x.a AND y.b > y.a AND greatest(x.a, y.a) < least(x.b, y.b)
GROUP BY ALL
"""
