"""Streaming and incremental jobs over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.plans.model import trained_model
from carelake.plans.workspace import workspace
from carelake.sources.tables import load_members
from carelake.streaming import alerts, quality, rollup, scoring, utilization


def streaming_utilization_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.streaming_utilization_monthly(
        spark, data_dir, "claims.parquet", workspace(spark, data_dir, "streams", "utilization_monthly"))


def streaming_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.streaming_quality_counts(
        spark, data_dir, "claims.parquet", load_members(spark, data_dir),
        workspace(spark, data_dir, "streams", "quality_counts"))


def incremental_member_rollup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.incremental_member_rollup_merge(
        spark, data_dir, "claims.parquet", workspace(spark, data_dir, "streams", "member_rollup"))


def streaming_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    model = trained_model(spark, data_dir)  # trains once if this data folder has no saved model yet
    return scoring.streaming_risk_scoring(
        spark, data_dir, "score_requests.parquet", model,
        workspace(spark, data_dir, "streams", "risk_scoring"))


def streaming_readmission_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.streaming_readmission_alerts(
        spark, data_dir, "claims.parquet", workspace(spark, data_dir, "streams", "readmission_alerts"))
