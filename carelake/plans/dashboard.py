"""Marts, dashboard views, drill-downs and reconciliation over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import approx, insights, marts, reconciliation, reports
from carelake.plans.workspace import workspace
from carelake.sources.files import read_table, write_table
from carelake.sources.tables import load_claims, load_members


def utilization_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.utilization_monthly(load_claims(spark, data_dir))


def cost_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.cost_drivers(load_claims(spark, data_dir))


def provider_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.provider_performance(load_claims(spark, data_dir))


def member_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.member_rollup(load_claims(spark, data_dir), load_members(spark, data_dir))


def cohort_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.cohort_analysis(member_rollup(spark, data_dir))


def procedure_cost_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.procedure_cost_drivers(load_claims(spark, data_dir))


def monthly_cost_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.monthly_cost_by_diagnosis(load_claims(spark, data_dir))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.executive_kpis(utilization_monthly(spark, data_dir), member_rollup(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.monthly_trends(utilization_monthly(spark, data_dir))


def top_cost_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.top_cost_drivers(cost_drivers(spark, data_dir), k=10)


def provider_cost_vs_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.provider_cost_vs_readmission(provider_performance(spark, data_dir))


def best_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = marts.provider_performance(load_claims(spark, data_dir), keep_order_keys=True)
    return insights.best_providers(ranked, k=20)


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.cohort_matrix(cohort_analysis(spark, data_dir))


def highest_risk_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.highest_risk_cohorts(cohort_analysis(spark, data_dir), k=20)


def approx_monthly_unique_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_unique_members(load_claims(spark, data_dir))


def approx_paid_percentiles_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_paid_percentiles_by_diagnosis(load_claims(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid totals of raw claims, the marts and the SQL trend, side by side.

    The raw total and the claim marts come from one grouping-sets pass over
    the claims (every row falls in exactly one diagnosis group, null
    included), kept as a working table; the SQL trend reads the typed claims
    as the report does.
    """
    claims = load_claims(spark, data_dir)
    members = load_members(spark, data_dir)
    # Written once: each total below prunes the partials differently, which would
    # otherwise plan one grouping-sets aggregation (and claims scan) per total.
    partials_path = workspace(spark, data_dir, "reconciliation", "claim_partials")
    write_table(marts.claim_mart_partials(claims), partials_path, partition_by=("_set",))
    parts = read_table(spark, partials_path)
    built = marts.marts_from_partials(parts, members)
    all_rows = parts.where(F.col("_set") == "diagnosis")
    totals = [
        reconciliation.paid_total(all_rows, "_paid", "claims", 0),
        reconciliation.paid_total(built["utilization_monthly"], "total_paid", "utilization_monthly", 1),
        reconciliation.paid_total(built["cost_drivers"], "total_paid", "cost_drivers", 2),
        reconciliation.paid_total(built["member_rollup"], "total_paid", "member_rollup", 3),
        reconciliation.paid_total(marts.cohort_analysis(built["member_rollup"]), "total_cost", "cohort_analysis", 4),
        reconciliation.paid_total(reports.sql_monthly_trend(claims), "total_paid_amount", "sql_monthly_trend", 5),
    ]
    return reconciliation.mart_reconciliation(totals)


def readmission_by_provider_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.readmission_by_provider_month(load_claims(spark, data_dir))


def member_enrollment_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.member_enrollment_tenure(load_claims(spark, data_dir), load_members(spark, data_dir))


def cohort_matrix_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.cohort_matrix_grid(cohort_analysis(spark, data_dir))
