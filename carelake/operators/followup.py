"""Members to call first: no follow-up visit since the latest discharge, by predicted readmission risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import iso_date
from carelake.functions.risk import risk_bucket
from carelake.operators.ordered import with_rank


def member_followup_priority(scored: DataFrame, scratch: str) -> DataFrame:
    """One row per member whose latest discharge had no follow-up visit, ranked by predicted risk.

    ``scored`` holds member_id, claim_id, discharge_date (text),
    followup_within_7d and the unrounded probability ``_p``.  Of several rows on
    the latest date all must lack the visit, and the riskiest one speaks for
    the member.  ``scratch`` is where the members are stored in rank order.
    """
    dated = scored.withColumn("discharge_date", iso_date(F.col("discharge_date"))).where(F.col("discharge_date").isNotNull())
    # The least of these structs is the highest probability, then the lowest claim id, null last.
    riskiest = F.min(F.struct((-F.col("_p")).alias("risk"), F.col("claim_id").isNull().alias("unnamed"), "claim_id"))
    per_date = dated.groupBy("member_id", "discharge_date").agg(F.count_if(F.col("followup_within_7d") != 0).alias("seen"), riskiest.alias("row"))
    latest = per_date.groupBy("member_id").agg(F.max_by(F.struct("seen", "row", "discharge_date"), "discharge_date").alias("last"))
    waiting = latest.where("last.seen = 0").select(
        "member_id", F.col("last.row.claim_id").alias("claim_id"), "last.discharge_date", (-F.col("last.row.risk")).alias("_p"))
    ranked = with_rank(waiting, [F.col("_p").desc(), F.col("member_id").asc()], scratch, "priority")
    return ranked.select("priority", "member_id", "claim_id", "discharge_date", F.bround("_p", 4).alias("risk_probability"),
                         risk_bucket(F.col("_p")).alias("risk_bucket")).orderBy("priority")
