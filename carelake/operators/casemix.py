"""Readmissions against those that the case mix lets expect: by provider, and of stays without a follow-up visit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.bands import age_band, chronic_band
from carelake.functions.levels import LABEL
from carelake.operators.features import READMISSION_TRAINING_FRAME_SQL

#: Rows a provider needs to be reported.
LEAST_CLAIMS = 30

_CELL = ["diagnosis_group", "admission_type", "age_band", "chronic_band"]


def provider_risk_adjusted_readmission(frame: DataFrame) -> DataFrame:
    """Observed and expected readmissions per provider with at least 30 rows of the training frame.

    ``frame`` carries ``provider_id`` beside the features.  A row's expected
    value is the mean label of its case-mix cell over all providers.  Rows are
    counted per provider and cell first; everything after works on these counts.
    """
    banded = frame.select("provider_id", "diagnosis_group", "admission_type", age_band(F.col("age")).alias("age_band"),
                          chronic_band(F.col("chronic_conditions_count")).alias("chronic_band"), LABEL)
    counts = banded.groupBy("provider_id", *_CELL).agg(F.count(F.lit(1)).alias("_n"), F.sum(LABEL).alias("_ones"))
    cells = counts.groupBy(*_CELL).agg(F.sum("_n").alias("_cell_n"), F.sum("_ones").alias("_cell_ones"))
    overall = cells.agg((F.sum("_cell_ones") / F.sum("_cell_n")).alias("_overall"))
    expected = F.sum(F.col("_n") * F.col("_cell_ones") / F.col("_cell_n"))
    providers = (counts.where(F.col("provider_id").isNotNull()).join(cells, _CELL)
                 .groupBy("provider_id")
                 .agg(F.sum("_n").alias("claims"), F.sum("_ones").alias("observed"), expected.alias("expected"))
                 .where(F.col("claims") >= LEAST_CLAIMS))
    ratio = F.try_divide(F.col("observed").cast("double"), F.col("expected"))
    # ``overall`` is a single row, paired with every provider through a constant.
    return (providers.withColumn("_k", F.lit(1)).join(F.broadcast(overall.withColumn("_k", F.lit(1))), "_k")
            .select("provider_id", "claims", "observed", "expected", ratio.alias("ratio"),
                    (ratio * F.col("_overall") * 100).alias("adjusted_rate")))


def avoidable_readmissions(frame: DataFrame) -> DataFrame:
    """Per diagnosis, readmissions after stays without a follow-up visit, observed and as expected with one.

    A stay without a visit is matched when others of its kind had one: the same
    diagnosis, admission, earlier emergency visits, age band and chronic band.
    Their mean label is what a visit lets expect.  Stays are counted by kind
    first; everything after works on these counts.
    """
    kind = ["diagnosis_group", "admission_type", "prior_ed_visits_6m", "age_band", "chronic_band"]
    visited, missed = F.col("followup_within_7d") == 1, F.col("followup_within_7d") == 0
    readmitted = F.col(LABEL) == 1
    kinds = (frame.where(visited | missed)
             .withColumns({"age_band": age_band(F.col("age")), "chronic_band": chronic_band(F.col("chronic_conditions_count"))})
             .groupBy(*kind).agg(F.count_if(missed).alias("_n"), F.count_if(missed & readmitted).alias("_ones"),
                                 F.count_if(visited).alias("_with"), F.count_if(visited & readmitted).alias("_with_ones")))
    matched = lambda value: F.coalesce(F.sum(F.when(F.col("_with") > 0, value)), F.lit(0))
    return kinds.where("_n > 0").groupBy("diagnosis_group").agg(
        F.sum("_n").alias("without_followup"), matched(F.col("_n")).alias("matched"), matched(F.col("_ones")).alias("observed"),
        matched(F.try_divide(F.col("_n") * F.col("_with_ones"), F.col("_with"))).cast("double").alias("expected"))


# DuckDB SQL for the same result; the frame's text gains the provider.
PROVIDER_RISK_ADJUSTED_READMISSION_SQL = f"""
WITH frame AS ({READMISSION_TRAINING_FRAME_SQL.replace("SELECT c.claim_id,", "SELECT c.claim_id, c.provider_id,")}),
banded AS (
    SELECT provider_id, readmitted_30d AS y, avg(readmitted_30d) OVER () AS overall,
           avg(readmitted_30d) OVER (PARTITION BY diagnosis_group, admission_type,
               CASE WHEN age BETWEEN 17 AND 34 THEN 1 WHEN age BETWEEN 35 AND 49 THEN 2 WHEN age BETWEEN 50 AND 64 THEN 3
                    WHEN age BETWEEN 65 AND 120 THEN 4 ELSE 5 END,
               CASE WHEN chronic_conditions_count BETWEEN -1 AND 1 THEN 1 WHEN chronic_conditions_count BETWEEN 2 AND 3 THEN 2
                    WHEN chronic_conditions_count BETWEEN 4 AND 99 THEN 3 ELSE 4 END) AS e
    FROM frame)
SELECT provider_id, count(*) AS claims, sum(y) AS observed, sum(e) AS expected,
       CASE WHEN sum(e) > 0 THEN sum(y) / sum(e) END AS ratio,
       CASE WHEN sum(e) > 0 THEN sum(y) / sum(e) * any_value(overall) * 100 END AS adjusted_rate
FROM banded WHERE provider_id IS NOT NULL GROUP BY provider_id HAVING count(*) >= {LEAST_CLAIMS}
"""

# DuckDB SQL for the same result, row by row.
AVOIDABLE_READMISSIONS_SQL = f"""
WITH frame AS ({READMISSION_TRAINING_FRAME_SQL}),
banded AS (
    SELECT *, CASE WHEN age BETWEEN 17 AND 34 THEN 1 WHEN age BETWEEN 35 AND 49 THEN 2 WHEN age BETWEEN 50 AND 64 THEN 3
                   WHEN age BETWEEN 65 AND 120 THEN 4 ELSE 5 END AS a,
           CASE WHEN chronic_conditions_count BETWEEN -1 AND 1 THEN 1 WHEN chronic_conditions_count BETWEEN 2 AND 3 THEN 2
                WHEN chronic_conditions_count BETWEEN 4 AND 99 THEN 3 ELSE 4 END AS c
    FROM frame),
judged AS (
    SELECT *, avg(readmitted_30d) FILTER (followup_within_7d = 1) OVER (PARTITION BY diagnosis_group, admission_type, prior_ed_visits_6m, a, c) AS e
    FROM banded)
SELECT diagnosis_group, count(*) AS without_followup, count(e) AS matched, coalesce(sum(readmitted_30d) FILTER (e IS NOT NULL), 0) AS observed,
       coalesce(sum(e), 0) AS expected
FROM judged WHERE followup_within_7d = 0 GROUP BY diagnosis_group
"""
