"""The balanced logistic readmission model as an MLlib pipeline.

Stages: a SQL standardiser with the training means and population
deviations baked in (MLlib's StandardScaler divides by the sample
deviation), one-hot indicators for every training level (unseen levels are
all zeros), a vector assembler and a weighted logistic regression.

The objective is the weighted sum of logistic losses plus half the squared
norm of the coefficients (C = 1).  Spark averages the loss by total weight,
so the equivalent ``regParam`` is 1 / (total weight); with balanced weights
n / (2 n_c) the total weight is n.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.levels import CATEGORICAL_FEATURES, FEATURE_COLUMNS, LABEL, MODEL_VERSION, NUMERIC_FEATURES
from carelake.functions.risk import risk_bucket

WEIGHT = "_class_weight"


def class_weights(train: DataFrame, label: str = LABEL) -> tuple[dict[int, float], int]:
    """Balanced weight n / (k * n_c) per label value (k label values), and n."""
    counts = {r[0]: r[1] for r in train.groupBy(label).count().collect()}  # one row per label value
    n, k = sum(counts.values()), len(counts)
    return {c: n / (k * m) for c, m in counts.items()}, n


def with_weights(train: DataFrame, weights: dict[int, float], label: str = LABEL) -> DataFrame:
    expr = None
    for c, w in weights.items():
        expr = F.when(F.col(label) == c, F.lit(w)) if expr is None else expr.when(F.col(label) == c, F.lit(w))
    return train.withColumn(WEIGHT, expr.otherwise(F.lit(0.0)))


def standardiser(train: DataFrame, names=NUMERIC_FEATURES) -> SQLTransformer:
    """Centre each numeric feature and divide by its population deviation (0 counts as 1)."""
    aggs = []
    for c in names:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    stats = train.agg(*aggs).first()  # two numbers for each feature
    terms = []
    for c in names:
        mean = stats[f"m_{c}"] or 0.0
        sd = stats[f"s_{c}"] or 0.0
        sd = sd if sd > 0 else 1.0
        terms.append(f"(CAST({c} AS DOUBLE) - {mean!r}) / {sd!r} AS {c}__z")
    return SQLTransformer(statement=f"SELECT *, {', '.join(terms)} FROM __THIS__")


def build_pipeline(train: DataFrame, reg_param: float, max_iter: int = 2000, tol: float = 1e-10, extra=()) -> Pipeline:
    cats, numbers = list(CATEGORICAL_FEATURES), (*NUMERIC_FEATURES, *extra)
    indexer = StringIndexer(inputCols=cats, outputCols=[f"{c}__idx" for c in cats],
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    # handleInvalid="keep" gives unseen levels the last index, which dropLast removes: all zeros.
    encoder = OneHotEncoder(inputCols=[f"{c}__idx" for c in cats], outputCols=[f"{c}__vec" for c in cats],
                            dropLast=True)
    assembler = VectorAssembler(inputCols=[f"{c}__z" for c in numbers] + [f"{c}__vec" for c in cats],
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, weightCol=WEIGHT, family="binomial",
                            regParam=reg_param, elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol)
    return Pipeline(stages=[standardiser(train, numbers), indexer, encoder, assembler, lr])


def fit_readmission_model(train: DataFrame, max_iter: int = 2000, tol: float = 1e-10, extra=()) -> PipelineModel:
    """Fit the pipeline on training rows (13 features and the label; ``extra`` names further numeric features).

    ``tol`` is the optimiser's convergence tolerance; 1e-10 brings every
    coefficient within about 1e-5 of the exact minimiser.
    """
    weights, n = class_weights(train)
    if n == 0:
        raise ValueError("no training rows")
    weighted = with_weights(train.select(*FEATURE_COLUMNS, *extra, LABEL), weights)
    # Balanced weights sum to n, so the sum-of-losses objective maps to regParam = 1 / n.
    return build_pipeline(weighted, reg_param=1.0 / n, max_iter=max_iter, tol=tol, extra=extra).fit(weighted)


def coefficient_terms(model: PipelineModel) -> list[tuple[str, float]]:
    """(term, coefficient): intercept, standardized numerics, then feature=value indicators.

    Every training row sets exactly one indicator of each categorical
    feature, so adding a constant to one feature's indicator coefficients
    and subtracting it from the intercept changes no prediction; only the
    L2 term decides that direction, and at the minimiser each feature's
    indicator coefficients sum to zero.  The optimiser resolves that flat
    direction last and least precisely, so the block means are moved into
    the intercept here, which leaves every score unchanged.
    """
    indexer = model.stages[1]
    lr = model.stages[-1]
    coefs = [float(x) for x in lr.coefficients.toArray().tolist()]
    intercept = float(lr.intercept)
    names = list(NUMERIC_FEATURES)
    pos = len(NUMERIC_FEATURES)
    for c, labels in zip(CATEGORICAL_FEATURES, indexer.labelsArray):
        block = coefs[pos:pos + len(labels)]
        if block:
            shift = sum(block) / len(block)
            coefs[pos:pos + len(labels)] = [b - shift for b in block]
            intercept += shift
        names += [f"{c}={v}" for v in labels]
        pos += len(labels)
    if len(coefs) != len(names):
        raise RuntimeError(f"expected {len(names)} coefficients, model has {len(coefs)}")
    return [("intercept", intercept)] + list(zip(names, coefs))


def probability(scored: DataFrame) -> F.Column:
    return vector_to_array(scored["probability"])[1]


def score(model: PipelineModel, df: DataFrame, keep=()) -> DataFrame:
    """Class-1 probability (``_p``, unrounded), ``risk_probability`` (4 places), bucket, version.

    ``df`` must hold the 13 feature columns; absent ones raise an error naming them.
    """
    missing = [c for c in FEATURE_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"the rows to score lack the columns {missing}")
    out = model.transform(df)
    p = probability(out)
    return out.select(
        *keep,
        p.alias("_p"),
        F.bround(p, 4).alias("risk_probability"),
        risk_bucket(p).alias("risk_bucket"),
        F.lit(MODEL_VERSION).alias("model_version"),
    )


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def _exists(path: str) -> bool:
    """Whether a saved pipeline's folder is there; a damaged one counts."""
    try:
        SparkSession.active().read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return False
        raise
    return True


def load_model(path: str | None = None) -> PipelineModel:
    """Load a saved pipeline from ``path`` (or the MODEL_PATH environment variable).

    A missing model is an error that names the path.
    """
    path = path or os.environ.get("MODEL_PATH")
    if not path:
        raise FileNotFoundError("no model path given and MODEL_PATH is not set")
    if not _exists(path):
        raise FileNotFoundError(f"Model not found at {path}; run the training job first")
    return PipelineModel.load(path)
