"""Payment and cost jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import overlaps, spend
from carelake.sources.tables import load_claims, load_members


def overlapping_stay_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlaps.overlapping_stay_review(load_claims(spark, data_dir))


def spend_growth_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.spend_growth_segments(load_claims(spark, data_dir))


def member_month_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.member_month_costs(load_members(spark, data_dir), load_claims(spark, data_dir))
