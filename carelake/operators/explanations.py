"""What each feature adds to a predicted readmission risk."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.levels import CATEGORICAL_FEATURES, FEATURE_COLUMNS, NUMERIC_FEATURES


def feature_places(model: PipelineModel) -> dict[str, range]:
    """Where each feature stands in the vector that the pipeline's regression sees."""
    places = {c: range(i, i + 1) for i, c in enumerate(NUMERIC_FEATURES)}
    at = len(NUMERIC_FEATURES)
    for c, levels in zip(CATEGORICAL_FEATURES, model.stages[1].labelsArray):
        places[c] = range(at, at + len(levels))
        at += len(levels)
    return places


def risk_score_explanations(model: PipelineModel, records: DataFrame, training: DataFrame) -> DataFrame:
    """Thirteen rows per record: each feature's contribution in log-odds against the average ``training`` row.

    The regression is linear in its vector, so a feature's contribution is its
    coefficients times the record's distance from the mean vector.  With
    ``base_log_odds``, the mean log-odds over the training rows, the
    contributions add up to the record's log-odds.  ``impact_rank`` orders a
    record's features by absolute contribution, equal ones in feature order.
    """
    regression, vectors = model.stages[-1], lambda df: PipelineModel(model.stages[:-1]).transform(df)
    coefficients = regression.coefficients.toArray().tolist()
    mean = vectors(training.select(*FEATURE_COLUMNS)).select(Summarizer.mean(F.col("features")).alias("m")).first()["m"].toArray().tolist()
    base = float(regression.intercept) + sum(w * m for w, m in zip(coefficients, mean))
    places = feature_places(model)

    def contribution(feature: str) -> F.Column:
        terms = [F.lit(coefficients[i]) * (F.get("_vector", F.lit(i)) - F.lit(mean[i])) for i in places[feature]]
        return reduce(lambda a, b: a + b, terms, F.lit(0.0))

    parts = vectors(records).select("request_id", "record_index", vector_to_array("features").alias("_vector"))
    entries = F.array_sort(F.array(*[
        F.struct((-F.abs(contribution(c))).alias("size"), F.lit(i).alias("place"), F.lit(c).alias("feature"), contribution(c).alias("contribution"))
        for i, c in enumerate(FEATURE_COLUMNS)
    ]))
    ranked = parts.select("request_id", "record_index", F.posexplode(entries).alias("_rank", "_entry"))
    return ranked.select("request_id", "record_index", "_entry.feature", "_entry.contribution", F.lit(base).alias("base_log_odds"),
                         (F.col("_rank") + 1).cast("int").alias("impact_rank"))
