"""Which readmission rate a risk score stands for, learned from reported outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.monitoring import latest_outcomes


def pooled(counts: list[tuple[float, int, int]]) -> list[tuple[float, float, int, int]]:
    """Steps (lowest score, highest score, records, readmitted) of the non-decreasing rate with the least squared error.

    ``counts`` holds (score, records, readmitted) in order of the score.  A
    step whose rate isn't above that of the one before joins it.
    """
    steps: list[tuple[float, float, int, int]] = []
    for score, records, readmitted in counts:
        step = (score, score, records, readmitted)
        # Rates are compared as whole numbers, so equal ones are always one step.
        while steps and step[3] * steps[-1][2] <= steps[-1][3] * step[2]:
            low, _, n, ones = steps.pop()
            step = (low, step[1], n + step[2], ones + step[3])
        steps.append(step)
    return steps


def risk_score_recalibration(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The steps of scores with one readmission rate each, from records whose outcome was reported.

    ``scored`` holds request_id, record_index and ``risk_probability``.  Scores
    have four places, so 10,001 counts at most leave the executors.
    """
    known = scored.join(latest_outcomes(outcomes), ["request_id", "record_index"])
    counts = known.groupBy("risk_probability").agg(F.count(F.lit(1)).alias("n"), F.sum("readmitted_30d").alias("ones")).orderBy("risk_probability")
    steps = [(*s, s[3] / s[2]) for s in pooled([tuple(r) for r in counts.collect()])]
    return scored.sparkSession.createDataFrame(steps, "score_from double, score_to double, records bigint, readmitted bigint, calibrated_probability double")


def calibrated(scored: DataFrame, steps: DataFrame) -> DataFrame:
    """Adds ``calibrated_probability`` to scored rows: the rate of the last step that begins at or below the score, else of the first."""
    table = steps.orderBy("score_from").select("score_from", "calibrated_probability").collect()  # 10,001 steps at most
    if not table:
        return scored.withColumn("calibrated_probability", F.lit(None).cast("double"))
    reached = F.filter(F.array(*[F.struct(F.lit(a).alias("from"), F.lit(p).alias("rate")) for a, p in table]), lambda s: s["from"] <= F.col("risk_probability"))
    rate = F.when(F.col("risk_probability").isNotNull(), F.coalesce(F.get(reached, F.size(reached) - 1)["rate"], F.lit(table[0][1])))
    return scored.withColumn("calibrated_probability", rate)
