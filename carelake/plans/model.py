"""Readmission model jobs: frame, split, training, coefficients and model-based views."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import iso_date, month_label, utc
from carelake.functions.levels import FEATURE_COLUMNS, LABEL
from carelake.operators import features, metrics
from carelake.operators import model as M
from carelake.plans.workspace import workspace
from carelake.sources.files import read_table, write_json_document, write_table, write_text_document
from carelake.sources.tables import load_claims, load_members


def model_path(spark: SparkSession, data_dir: str) -> str:
    return workspace(spark, data_dir, "models", "readmission_model")


# Convergence tolerance of the scoring model; predictions settle long before the
# coefficients' loss-invariant direction does (see coefficient_terms).
SCORING_MODEL_TOL = 1e-6


def stored_frame(claims: DataFrame, members: DataFrame, path: str, keep=()) -> DataFrame:
    """The training frame written to ``path``, so that claims meet members once for all steps that read it."""
    write_table(features.readmission_training_frame(claims, members, keep=keep), path)
    return read_table(claims.sparkSession, path)


def split_path(model_dir: str) -> str:
    """Where the training job leaves the rows that the model in ``model_dir`` was fitted and tested on."""
    return f"{model_dir.rstrip('/')}_split"


def train_readmission_model(claims: DataFrame, members: DataFrame, model_dir: str, metrics_path: str,
                            sample_request_path: str, seed: int = 42, test_size: float = 0.2) -> DataFrame:
    """Build the frame, split it, fit on training rows, evaluate on test rows, save everything.

    The split rows stay beside the model (see ``split_path``).
    Returns one row of metrics: row counts, prevalence, ROC-AUC, accuracy,
    precision, recall, F1 and the feature names.
    """
    frame = stored_frame(claims, members, f"{model_dir.rstrip('/')}_frame")
    write_table(features.stratified_split(frame, test_size=test_size, seed=seed), split_path(model_dir))
    split = read_table(claims.sparkSession, split_path(model_dir))
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    model = M.fit_readmission_model(train, tol=SCORING_MODEL_TOL)
    M.save_model(model, model_dir)
    scored = M.score(model, test, keep=[LABEL]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = split.agg(
            F.count_if(~F.col("is_test")).alias("rows_used_for_training"),
            F.count_if(F.col("is_test")).alias("rows_used_for_testing"),
            F.avg(F.col(LABEL).cast("double")).alias("target_prevalence"),
            F.lit(1).alias("_k"),
        )
        summary = metrics.score_summary(scored).withColumn("_k", F.lit(1))
        # Two single-row aggregates joined on a constant: one row of metrics.
        row = (counts.join(summary, "_k").select(
            "rows_used_for_training", "rows_used_for_testing", "target_prevalence", "roc_auc",
            *metrics.threshold_scores(summary),
            F.array(*[F.lit(c) for c in FEATURE_COLUMNS]).alias("feature_columns"),
        )).collect()[0]
    finally:
        scored.unpersist()
    spark = claims.sparkSession
    result = spark.createDataFrame(
        [row],
        "rows_used_for_training bigint, rows_used_for_testing bigint, target_prevalence double, "
        "roc_auc double, accuracy double, precision double, recall double, f1_score double, "
        "feature_columns array<string>",
    )
    stamped = result.select(
        F.date_format(utc(F.current_timestamp()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("generated_at_utc"), "*")
    write_json_document(stamped, metrics_path)
    first_test = (split.where(F.col("is_test"))
                  .withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in split.columns]))
                  .orderBy("_h").limit(1))
    write_text_document(first_test.select(F.to_json(F.struct(*FEATURE_COLUMNS)).alias("value")),
                        sample_request_path)
    return result


def readmission_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_readmission_model(
        load_claims(spark, data_dir), load_members(spark, data_dir), model_path(spark, data_dir),
        workspace(spark, data_dir, "models", "model_metrics.json"),
        workspace(spark, data_dir, "models", "sample_prediction_payload.json"),
    )


def trained_model(spark: SparkSession, data_dir: str):
    """The saved model for this data folder, training it first if it was never saved."""
    path = model_path(spark, data_dir)
    try:
        return M.load_model(path)
    except FileNotFoundError:
        readmission_model_training(spark, data_dir)
        return M.load_model(path)


def readmission_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.readmission_training_frame(load_claims(spark, data_dir), load_members(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = stored_frame(load_claims(spark, data_dir), load_members(spark, data_dir), workspace(spark, data_dir, "frames", "split"))
    return features.stratified_split_view(features.stratified_split(frame, test_size=0.2, seed=42))


def readmission_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = readmission_training_frame(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        terms = M.coefficient_terms(M.fit_readmission_model(frame))
    finally:
        frame.unpersist()
    return spark.createDataFrame(terms, "term string, coefficient double")


def _scored_frame(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    model = trained_model(spark, data_dir)
    frame = features.readmission_training_frame(load_claims(spark, data_dir), load_members(spark, data_dir),
                                                keep=keep)
    return M.score(model, frame, keep=["claim_id", LABEL, "plan_type", "diagnosis_group", *keep])


def claims_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored_frame(spark, data_dir).select("claim_id", "risk_probability", "risk_bucket", "model_version")


def model_backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored_frame(spark, data_dir, keep=("service_date",))
    monthly = scored.withColumn("service_month", month_label(iso_date(F.col("service_date")))) \
                    .where(F.col("service_month").isNotNull())
    s = metrics.score_summary(monthly, ["service_month"])
    return s.select(
        "service_month",
        F.col("rows").alias("claims"),
        (F.col("positives") / F.col("rows")).alias("observed_rate"),
        (F.col("probability_sum") / F.col("rows")).alias("mean_probability"),
        (F.col("tp") + F.col("fp")).alias("flagged"),
        "roc_auc",
    ).orderBy("service_month")


def risk_bucket_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored_frame(spark, data_dir)
    return scored.groupBy("risk_bucket").agg(
        F.count(F.lit(1)).alias("claims"),
        F.avg("_p").alias("mean_probability"),
        F.avg(F.col(LABEL).cast("double")).alias("observed_rate"),
    ).orderBy("mean_probability")


def cohort_predicted_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored_frame(spark, data_dir)
    return scored.groupBy("plan_type", "diagnosis_group").agg(
        F.count(F.lit(1)).alias("claims"),
        (F.avg(F.col(LABEL).cast("double")) * 100).alias("observed_rate"),
        (F.avg("_p") * 100).alias("mean_probability"),
        F.count_if(F.col("_p") >= 0.6).alias("high_risk"),
    ).orderBy("plan_type", "diagnosis_group")
