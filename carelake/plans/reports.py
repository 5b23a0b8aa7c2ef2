"""The SQL reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import reports
from carelake.sources.tables import load_claims, load_members


def sql_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sql_monthly_trend(load_claims(spark, data_dir))


def sql_cost_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sql_cost_drivers(load_claims(spark, data_dir))


def sql_provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sql_provider_scorecard(load_claims(spark, data_dir))


def sql_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sql_cohorts(load_members(spark, data_dir), load_claims(spark, data_dir))


def sql_followup_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sql_followup_impact(load_claims(spark, data_dir))
