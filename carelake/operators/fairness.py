"""How often the readmission model flags members of different groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.bands import age_band
from carelake.functions.levels import LABEL

ATTRIBUTES = ("gender", "region", "plan_type", "age_band")
#: Least probability that flags a claim.
THRESHOLD = 0.5


def model_fairness_audit(scored: DataFrame) -> DataFrame:
    """Claims, readmissions and flags per attribute and level, with the share flagged of those readmitted and of the others.

    ``scored`` holds gender, region, plan_type, age, the label and the
    probability ``_p``.  Rows are counted once by all attributes together; each
    attribute then sums these counts.  Levels are taken as stored, null too.
    """
    flagged, readmitted = F.col("_p") >= THRESHOLD, F.col(LABEL) == 1
    counts = scored.withColumn("age_band", age_band(F.col("age"))).groupBy(*ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(readmitted).alias("_ones"),
        F.count_if(flagged & readmitted).alias("_hits"), F.count_if(flagged & ~readmitted).alias("_alarms"))
    levels = F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("level")) for a in ATTRIBUTES]))
    totals = counts.select(levels, "_n", "_ones", "_hits", "_alarms").groupBy("attribute", "level").agg(
        *[F.sum(c).alias(c) for c in ("_n", "_ones", "_hits", "_alarms")])
    return totals.select(
        "attribute", "level", F.col("_n").alias("claims"), F.col("_ones").alias("readmitted"), (F.col("_hits") + F.col("_alarms")).alias("flagged"),
        F.try_divide("_hits", "_ones").alias("true_positive_rate"), F.try_divide(F.col("_alarms"), F.col("_n") - F.col("_ones")).alias("false_positive_rate"))
