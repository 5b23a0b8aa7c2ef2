"""Curation job: tables that pass the quality gate, and what was kept out of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.curation import REASONS, flagged_claims, flagged_members
from carelake.plans.quality import run_quality_report
from carelake.plans.workspace import workspace
from carelake.sources.files import read_table, write_table
from carelake.sources.tables import load_claims, load_members, table_path


def build_curated_tables(members: DataFrame, claims: DataFrame, out_dir: str) -> DataFrame:
    """Write curated members and claims under ``out_dir``, and the rest to quarantine with every reason.

    ``out_dir`` is then a data folder that all jobs can read.  The ten quality
    checks run on the written tables; a failed one is an error.  Returns the
    curated claims.
    """
    spark, out = claims.sparkSession, out_dir.rstrip("/")

    def store(flagged: DataFrame, name: str) -> DataFrame:
        write_table(flagged, f"{out}/_flagged/{name}")
        stored = read_table(spark, f"{out}/_flagged/{name}")
        write_table(stored.where(F.size(REASONS) > 0), f"{out}/quarantine/{name}")
        write_table(stored.where(F.size(REASONS) == 0).drop(REASONS), table_path(out, name))
        return read_table(spark, table_path(out, name))

    curated_members = store(flagged_members(members, f"{out}/_ids"), "members")
    curated_claims = store(flagged_claims(claims, curated_members, f"{out}/_ids"), "claims")
    run_quality_report(curated_members, curated_claims, f"{out}/validation/validation_report.json", fail_on_error=True)
    return curated_claims


def curated_tables_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_curated_tables(load_members(spark, data_dir), load_claims(spark, data_dir), workspace(spark, data_dir, "curated"))

