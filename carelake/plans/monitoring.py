"""Follow-up jobs over a data folder: episodes, provider outliers and the live model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import utc
from carelake.functions.levels import LABEL
from carelake.operators import arrivals, calibration, casemix, drift, episodes, explanations, fairness, features, followup, monitoring, scoring
from carelake.operators import model as M
from carelake.plans.model import model_path, readmission_training_frame, split_path, trained_model
from carelake.plans.scoring import validated_requests
from carelake.plans.workspace import workspace
from carelake.sources.files import read_table, write_table
from carelake.sources.tables import load_claims, load_members, load_score_requests, table_path


def inpatient_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.inpatient_episodes(load_claims(spark, data_dir))


def provider_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.provider_outlier_flags(load_claims(spark, data_dir))


def scored_records(requests: DataFrame) -> DataFrame:
    """Records of accepted requests with their features and the UTC month of their request."""
    months = requests.groupBy("request_id").agg(F.date_format(utc(F.min("received_at")), "yyyy-MM").alias("month"))
    return scoring.accepted_records(validated_requests(requests)).join(months, "request_id")


def live_model_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the accepted requests with the saved model and compares them with the outcomes reported since."""
    scored = M.score(trained_model(spark, data_dir), scored_records(load_score_requests(spark, data_dir)),
                     keep=["request_id", "record_index", "month"])
    path = workspace(spark, data_dir, "monitoring", "scored_records")
    write_table(scored, path)  # several figures come from these rows; bodies are parsed and scored once
    return monitoring.live_model_monitoring(read_table(spark, path), spark.read.parquet(table_path(data_dir, "score_outcomes")))


def score_request_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.score_request_lateness(spark.read.parquet(table_path(data_dir, "score_arrivals")), load_score_requests(spark, data_dir),
                                           workspace(spark, data_dir, "monitoring", "arrivals"))


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.request_feature_drift(scored_records(load_score_requests(spark, data_dir)), readmission_training_frame(spark, data_dir),
                                       workspace(spark, data_dir, "monitoring", "feature_values"))


def provider_risk_adjusted_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = features.readmission_training_frame(load_claims(spark, data_dir), load_members(spark, data_dir), keep=("provider_id",))
    return casemix.provider_risk_adjusted_readmission(frame)


def member_followup_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks by the saved model; a missing one is an error."""
    model = M.load_model(model_path(spark, data_dir))
    frame = features.readmission_training_frame(load_claims(spark, data_dir), load_members(spark, data_dir), keep=("member_id", "discharge_date"))
    scored = M.score(model, frame, keep=["claim_id", "member_id", "discharge_date", "followup_within_7d"])
    return followup.member_followup_priority(scored, workspace(spark, data_dir, "monitoring", "followup"))


def risk_score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explains the saved model's scores against the rows it was fitted on; a missing model is an error."""
    model = M.load_model(model_path(spark, data_dir))
    training = read_table(spark, split_path(model_path(spark, data_dir))).where("not is_test")
    return explanations.risk_score_explanations(model, scoring.accepted_records(validated_requests(load_score_requests(spark, data_dir))), training)


def avoidable_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return casemix.avoidable_readmissions(readmission_training_frame(spark, data_dir))


def model_fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audits the saved model on all complete claims; a missing model is an error."""
    model = M.load_model(model_path(spark, data_dir))
    frame = features.readmission_training_frame(load_claims(spark, data_dir), load_members(spark, data_dir), keep_members=("gender", "region"))
    return fairness.model_fairness_audit(M.score(model, frame, keep=["gender", "region", "plan_type", "age", LABEL]))


def risk_score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learns the steps from the saved model's scores and stores them for scoring jobs; a missing model is an error."""
    model = M.load_model(model_path(spark, data_dir))
    records = scoring.accepted_records(validated_requests(load_score_requests(spark, data_dir)))
    steps = calibration.risk_score_recalibration(M.score(model, records, keep=["request_id", "record_index"]),
                                                 spark.read.parquet(table_path(data_dir, "score_outcomes")))
    path = workspace(spark, data_dir, "models", "calibration")
    write_table(steps.coalesce(1), path)
    return read_table(spark, path)
