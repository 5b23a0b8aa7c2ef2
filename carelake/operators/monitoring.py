"""Follow-up over time: providers against their own history, and the live model against reported outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.dates import iso_date, month_label
from carelake.operators import metrics

#: Earlier rows a provider needs before a month is judged.
LEAST_HISTORY = 30


def provider_outlier_flags(claims: DataFrame, width: float = 3.0) -> DataFrame:
    """Provider months whose readmission rate lies outside a control band around all earlier months.

    The band is the earlier rate plus or minus ``width`` standard errors at
    the month's size.  Claims are counted per month first, so the window over
    a provider's history holds one row a month.
    """
    monthly = (
        claims.select("provider_id", month_label(iso_date(F.col("service_date"))).alias("service_month"), "readmitted_30d")
        .where(F.col("provider_id").isNotNull() & F.col("service_month").isNotNull() & F.col("readmitted_30d").isin(0, 1))
        .groupBy("provider_id", "service_month")
        .agg(F.count(F.lit(1)).alias("claims"), F.sum("readmitted_30d").alias("_readmitted"))
    )
    earlier = Window.partitionBy("provider_id").orderBy("service_month").rowsBetween(Window.unboundedPreceding, -1)
    rate, history = F.col("_rate"), F.col("_history")
    band = F.lit(width) * F.sqrt(history * (1 - history) / F.col("claims"))
    return (
        monthly.withColumn("_rows", F.sum("claims").over(earlier))
        .withColumn("_ones", F.sum("_readmitted").over(earlier))
        .where(F.col("_rows") >= LEAST_HISTORY)
        .withColumn("_rate", F.col("_readmitted") / F.col("claims"))
        .withColumn("_history", F.col("_ones") / F.col("_rows"))
        .where(F.abs(rate - history) > band + 1e-9)
        .select("provider_id", "service_month", "claims", (rate * 100).alias("readmission_rate"),
                (history * 100).alias("history_rate"), F.when(rate > history, "high").otherwise("low").alias("direction"))
    )


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """The outcome reported last for each scored record; reports without a 0/1 value don't count."""
    return (outcomes.where(F.col("readmitted_30d").isin(0, 1))
            .groupBy("request_id", "record_index")
            .agg(F.max_by("readmitted_30d", F.struct("reported_at", "outcome_id")).alias("readmitted_30d")))


def live_model_monitoring(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Predicted against observed readmission per month.

    ``scored`` holds request_id, record_index, month and the unrounded
    probability ``_p``; records whose outcome is still open count in
    ``scored`` alone.
    """
    joined = scored.join(latest_outcomes(outcomes), ["request_id", "record_index"], "left")
    volume = joined.groupBy("month").agg(F.count(F.lit(1)).alias("scored"))
    known = metrics.score_summary(joined.where(F.col("readmitted_30d").isNotNull()), ["month"])
    return volume.join(known, "month", "left").select(
        "month", "scored", F.coalesce("rows", F.lit(0)).cast("bigint").alias("with_outcome"),
        (F.col("positives") / F.col("rows")).alias("observed_rate"),
        (F.col("probability_sum") / F.col("rows")).alias("mean_probability"), "roc_auc",
    ).orderBy("month")
