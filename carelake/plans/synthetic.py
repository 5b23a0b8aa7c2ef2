"""Synthetic tables sized like the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import synthetic
from carelake.sources.tables import load_claims, load_members


def synthetic_members_generation(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A generated roster with as many members as the folder's members table has rows."""
    n = load_members(spark, data_dir).count()
    return synthetic.generate_members(spark, n, seed).drop("member_index")


def synthetic_claims_generation(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generated claims, as many as the folder's claims table, for a roster sized like its members."""
    n_members = load_members(spark, data_dir).count()
    n_claims = load_claims(spark, data_dir).count()
    roster = synthetic.generate_members(spark, n_members, seed)
    return synthetic.generate_claims(roster, n_claims, seed)
