"""Whole runs: the mart build and the validate -> train -> marts run."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from carelake.operators import insights, marts, synthetic
from carelake.plans.model import train_readmission_model
from carelake.operators.quality import DATA_QUALITY_REPORT_SQL
from carelake.plans.quality import QualityGateError, run_quality_report
from carelake.plans.workspace import workspace
from carelake.sources.files import MART_NAMES, read_marts, read_table, write_csv, write_table
from carelake.sources.tables import conform, load_claims, load_members
from carelake.sources.schemas import CLAIMS_SCHEMA, MEMBERS_SCHEMA

#: The provider mart with the unrounded values that order it, stored beside the marts.
PROVIDER_RANKING = "_provider_ranking"


def build_dashboard_marts(claims: DataFrame, members: DataFrame, out_dir: str) -> DataFrame:
    """Build and write the five marts (Parquet table and header CSV each); one row per mart with its row count.

    Claims are read once: one grouping-sets aggregation produces the partial
    sums of the four claim marts, written as a working table; each mart is
    finished from it, and the cohort mart from the written member rollup.
    """
    spark = claims.sparkSession
    claims = conform(claims, CLAIMS_SCHEMA)
    members = conform(members, MEMBERS_SCHEMA)
    out = out_dir.rstrip("/")
    write_table(marts.claim_mart_partials(claims), f"{out}/_claim_partials", partition_by=("_set",))
    built = marts.marts_from_partials(read_table(spark, f"{out}/_claim_partials"), members)

    def write(name: str, df: DataFrame) -> DataFrame:
        # Computed once, kept for both writes; the CSV keeps the mart's row order.
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_table(df, f"{out}/{name}")
            write_csv(df, f"{out}/csv/{name}", single_file=name != "member_rollup")
        finally:
            df.unpersist()
        return read_table(spark, f"{out}/{name}")

    ranking = marts.providers_from_partials(
        read_table(spark, f"{out}/_claim_partials").where("_set = 'provider'"), keep_order_keys=True)
    write_table(ranking, f"{out}/{PROVIDER_RANKING}")
    counts = []
    written = {}
    for name in MART_NAMES:
        df = marts.cohort_analysis(written["member_rollup"]) if name == "cohort_analysis" else built[name]
        written[name] = write(name, df)
        counts.append((name, written[name].count()))
    return spark.createDataFrame(counts, "mart string, row_count bigint")


def dashboard_marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dashboard_marts(load_claims(spark, data_dir), load_members(spark, data_dir),
                                 workspace(spark, data_dir, "marts"))


def refresh_dashboard(spark: SparkSession, mart_dir: str, out_dir: str) -> DataFrame:
    """Write the seven dashboard views from stored marts; one row per view with its row count.

    Claims and members aren't read.  A missing mart is an error that names it, raised before anything is written.
    """
    stored = read_marts(spark, mart_dir, extra=(PROVIDER_RANKING,))
    views = {
        "executive_kpis": insights.executive_kpis(stored["utilization_monthly"], stored["member_rollup"]),
        "monthly_trends": insights.monthly_trends(stored["utilization_monthly"]),
        "top_cost_drivers": insights.top_cost_drivers(stored["cost_drivers"]),
        "provider_cost_vs_readmission": insights.provider_cost_vs_readmission(stored["provider_performance"]),
        "best_providers": insights.best_providers(stored[PROVIDER_RANKING]),
        "cohort_matrix": insights.cohort_matrix(stored["cohort_analysis"]),
        "highest_risk_cohorts": insights.highest_risk_cohorts(stored["cohort_analysis"]),
    }
    counts = []
    for name, view in views.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_table(view, path)
        counts.append((name, read_table(spark, path).count()))
    return spark.createDataFrame(counts, "view string, row_count bigint")


def run_claims_analytics(members: DataFrame, claims: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """Validate, stop on a failed gate, else train the model and build the marts.

    Returns one row per stage that ran (stage_order, stage, status).  When
    validation fails the report is written first and ``QualityGateError`` is
    raised; its ``stages`` attribute holds the stage rows up to the failure.
    """
    spark = claims.sparkSession
    out = out_dir.rstrip("/")
    stages = []
    checks = run_quality_report(members, claims, f"{out}/validation/validation_report.json")
    status = "PASS" if all(r["passed"] for r in checks.collect()) else "FAIL"
    stages.append((1, "validate", status))
    schema = "stage_order int, stage string, status string"
    if status == "FAIL":
        err = QualityGateError(f"Validation failed; see {out}/validation/validation_report.json", checks)
        err.stages = spark.createDataFrame(stages, schema)
        raise err
    train_readmission_model(claims, members, f"{out}/models/readmission_model",
                            f"{out}/models/model_metrics.json", f"{out}/models/sample_prediction_payload.json",
                            seed=seed)
    stages.append((2, "train", "done"))
    build_dashboard_marts(claims, members, f"{out}/marts")
    stages.append((3, "marts", "done"))
    return spark.createDataFrame(stages, schema)


def claims_analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run over the folder's tables; a failed gate ends the run and its stage rows are returned."""
    try:
        return run_claims_analytics(load_members(spark, data_dir), load_claims(spark, data_dir),
                                    workspace(spark, data_dir, "analytics_run"))
    except QualityGateError as err:
        return err.stages


# DuckDB SQL for the same result: each mart's row count.
DASHBOARD_MARTS_BUILD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS mart, count(*) AS row_count FROM ({sql})"
    for name, sql in (
        ("utilization_monthly", marts.UTILIZATION_MONTHLY_SQL),
        ("cost_drivers", marts.COST_DRIVERS_SQL),
        ("provider_performance", marts.PROVIDER_PERFORMANCE_SQL),
        ("member_rollup", marts.MEMBER_ROLLUP_SQL),
        ("cohort_analysis", marts.COHORT_ANALYSIS_SQL),
    )
)

# DuckDB SQL for the same result: the stages a run goes through, from the quality checks' outcome.
CLAIMS_ANALYTICS_RUN_SQL = f"""
WITH q AS ({DATA_QUALITY_REPORT_SQL}), gate AS (SELECT bool_and(passed) AS ok FROM q)
SELECT 1 AS stage_order, 'validate' AS stage, CASE WHEN ok THEN 'PASS' ELSE 'FAIL' END AS status FROM gate
UNION ALL SELECT 2, 'train', 'done' FROM gate WHERE ok
UNION ALL SELECT 3, 'marts', 'done' FROM gate WHERE ok
ORDER BY stage_order
"""


def generate_and_run(spark: SparkSession, out_dir: str, members: int = 3000, claims: int = 18000,
                     seed: int = 42) -> DataFrame:
    """Generate members and claims, write them, then validate, train and build the marts from them.

    One seed drives generation and the split.  Returns the stage rows of the run.
    """
    out = out_dir.rstrip("/")
    roster = synthetic.generate_members(spark, members, seed)
    write_table(roster.drop("member_index"), f"{out}/raw/members")
    write_table(synthetic.generate_claims(roster, claims, seed), f"{out}/raw/claims")
    return run_claims_analytics(read_table(spark, f"{out}/raw/members"), read_table(spark, f"{out}/raw/claims"),
                                out, seed=seed)
