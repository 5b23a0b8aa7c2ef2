"""Quality jobs: the ten-check report, schema limits, null profile, violation rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import quality
from carelake.plans.workspace import workspace
from carelake.sources.files import read_table, stored_keys, write_json_document, write_table
from carelake.sources.tables import load_claims, load_members


class QualityGateError(RuntimeError):
    """Raised after the report is written when a run must stop on a failed check."""

    def __init__(self, message: str, checks: DataFrame):
        super().__init__(message)
        self.checks = checks


def run_quality_report(members: DataFrame, claims: DataFrame, report_path: str,
                       fail_on_error: bool = False) -> DataFrame:
    """Run the ten checks, write the JSON report, then fail if asked and any check failed.

    Returns the ten rows (check_order, name, passed, violations).
    """
    spark = claims.sparkSession
    results = quality.check_results(members, claims).persist()
    try:
        write_json_document(quality.quality_report(results), report_path)
        checks = results.select("check_order", "name", "passed", "violations").orderBy("check_order")
        rows = checks.collect()  # ten rows
    finally:
        results.unpersist()
    out = spark.createDataFrame(rows, "check_order int, name string, passed boolean, violations bigint")
    failed = [r["name"] for r in rows if not r["passed"]]
    if fail_on_error and failed:
        raise QualityGateError(f"Validation failed ({len(failed)} checks): {', '.join(failed)}; "
                               f"see {report_path}", out)
    return out


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report = workspace(spark, data_dir, "validation", "validation_report.json")
    return run_quality_report(load_members(spark, data_dir), load_claims(spark, data_dir), report)


def schema_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.schema_constraints(load_members(spark, data_dir), load_claims(spark, data_dir))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_null_profile(load_members(spark, data_dir), load_claims(spark, data_dir))


def quarantine_claims(claims: DataFrame, members: DataFrame, folder: str) -> str:
    """Write failing rows (all columns plus check_name) and passing rows to ``folder``; returns the path of the failing ones.

    Repeated claim ids and unknown member ids are stored first, so that neither write shuffles full rows for them.
    """
    repeated = stored_keys(quality.duplicated_ids(claims, "claim_id"), f"{folder}/repeated_claim_ids")
    unknown = stored_keys(quality.unknown_members(claims, members), f"{folder}/unknown_member_ids")
    flagged = quality.flag_claims(claims, repeated, unknown)
    write_table(quality.claims_violation_rows(flagged), f"{folder}/claims_quarantine")
    write_table(flagged.where(F.size("failed_checks") == 0).drop("failed_checks"), f"{folder}/claims_clean")
    return f"{folder}/claims_quarantine"


def claims_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = workspace(spark, data_dir, "quality")
    quarantine = quarantine_claims(load_claims(spark, data_dir), load_members(spark, data_dir), folder)
    return read_table(spark, quarantine).select("claim_id", "member_id", "check_name")


def members_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.members_violation_rows(load_members(spark, data_dir))


def duplicate_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_claim_ids(load_claims(spark, data_dir))


def provider_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.provider_identity_conflicts(load_claims(spark, data_dir))
