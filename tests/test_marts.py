"""Marts, dashboard views and reconciliation against DuckDB SQL and hand-built cases."""

import pytest
from pyspark.sql import functions as F

from carelake.operators import insights, marts, reconciliation
from carelake.plans import dashboard
from carelake.sources.tables import load_claims, load_members
from tests.helpers import assert_same_rows, claim_row, claims_df, duck, member_row, members_df

CASES = [
    ("utilization_monthly", lambda c, m: marts.utilization_monthly(c), marts.UTILIZATION_MONTHLY_SQL),
    ("cost_drivers", lambda c, m: marts.cost_drivers(c), marts.COST_DRIVERS_SQL),
    ("procedure_cost_drivers", lambda c, m: marts.procedure_cost_drivers(c), marts.PROCEDURE_COST_DRIVERS_SQL),
    ("provider_performance", lambda c, m: marts.provider_performance(c), marts.PROVIDER_PERFORMANCE_SQL),
    ("member_rollup", lambda c, m: marts.member_rollup(c, m), marts.MEMBER_ROLLUP_SQL),
    ("cohort_analysis", lambda c, m: marts.cohort_analysis(marts.member_rollup(c, m)), marts.COHORT_ANALYSIS_SQL),
    ("monthly_cost_by_diagnosis", lambda c, m: marts.monthly_cost_by_diagnosis(c), marts.MONTHLY_COST_BY_DIAGNOSIS_SQL),
]
ORDERED = {"utilization_monthly", "cost_drivers", "procedure_cost_drivers", "provider_performance",
           "cohort_analysis", "monthly_cost_by_diagnosis"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_mart_matches_duckdb(spark, data_root, folder, name, build, sql):
    d = f"{data_root}/{folder}"
    got = build(load_claims(spark, d), load_members(spark, d)).collect()
    assert_same_rows(got, duck(d).sql(sql).fetchall(), ordered=name in ORDERED)


@pytest.mark.parametrize("name", ["executive_kpis", "monthly_trends", "top_cost_drivers", "best_providers",
                                  "provider_cost_vs_readmission", "cohort_matrix", "highest_risk_cohorts"])
def test_dashboard_view_matches_duckdb(spark, odd_dir, name):
    got = getattr(dashboard, name)(spark, odd_dir).collect()
    sql = getattr(insights, f"{name.upper()}_SQL")
    assert_same_rows(got, duck(odd_dir).sql(sql).fetchall(), ordered=name != "provider_cost_vs_readmission")


def test_reconciliation_matches_duckdb(spark, odd_dir):
    got = dashboard.mart_reconciliation(spark, odd_dir).collect()
    assert_same_rows(got, duck(odd_dir).sql(reconciliation.MART_RECONCILIATION_SQL).fetchall(), ordered=True)
    assert got[0]["source"] == "claims" and got[0]["difference"] == 0.0


def test_provider_needs_thirty_claims(spark):
    # Made-up claims: provider P0029 has 29 claims, P0030 has 30.
    rows = [claim_row(claim_id=f"C{i:07d}", provider="P0029") for i in range(29)]
    rows += [claim_row(claim_id=f"D{i:07d}", provider="P0030") for i in range(30)]
    out = marts.provider_performance(claims_df(spark, rows)).collect()
    assert [r["provider_id"] for r in out] == ["P0030"]
    assert out[0]["claim_count"] == 30


def test_orphans_and_members_without_claims(spark):
    # Made-up rows: an orphan claim and a member without claims.
    members = members_df(spark, [member_row("M1"), member_row("M2")])
    claims = claims_df(spark, [claim_row("C1", "M1"), claim_row("C2", "ORPHAN")])
    rollup = marts.member_rollup(claims, members)
    ids = sorted(r["member_id"] for r in rollup.collect())
    assert ids == ["M1", "ORPHAN"]  # M2 has no claims
    orphan = rollup.where("member_id = 'ORPHAN'").first()
    assert orphan["age_band"] == "Unknown" and orphan["plan_type"] is None
    cohorts = marts.cohort_analysis(rollup).collect()
    assert sum(r["members"] for r in cohorts) == 1  # the orphan has no plan or region


def test_cohort_rate_is_mean_of_member_rates(spark):
    # Made-up rows: one member readmitted on 1 of 1 claims, another on 0 of 3.
    members = members_df(spark, [member_row("M1"), member_row("M2")])
    claims = claims_df(spark, [claim_row("C1", "M1", readmitted=1)]
                       + [claim_row(f"C{i}", "M2", readmitted=0) for i in range(2, 5)])
    cohort = marts.cohort_analysis(marts.member_rollup(claims, members)).first()
    assert cohort["avg_readmission_rate"] == 50.0


def test_paid_totals_agree_across_marts(spark, small_dir):
    claims, members = load_claims(spark, small_dir), load_members(spark, small_dir)
    monthly = marts.utilization_monthly(claims).agg(F.sum("total_paid")).first()[0]
    valid = claims.where(marts.service_month(claims).isNotNull()).agg(F.sum("paid_amount")).first()[0]
    assert round(monthly, 2) == float(valid)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,module", [("readmission_by_provider_month", marts), ("member_enrollment_tenure", marts),
                                         ("cohort_matrix_grid", insights)])
def test_added_views_match_duckdb(spark, data_root, folder, name, module):
    d = f"{data_root}/{folder}"
    got = getattr(dashboard, name)(spark, d).collect()
    assert_same_rows(got, duck(d).sql(getattr(module, f"{name.upper()}_SQL")).fetchall(), ordered=True)


def test_tenure_uses_whole_months(spark):
    # Made-up member and claims around month ends.
    members = members_df(spark, [member_row("M1", enrolled=__import__("datetime").date(2023, 1, 31))])
    claims = claims_df(spark, [claim_row("C1", "M1", service="2023-02-28"), claim_row("C2", "M1", service="2023-07-31"),
                               claim_row("C3", "M1", service="2022-12-31")])
    rows = {r["tenure_band"]: r["claims"] for r in marts.member_enrollment_tenure(claims, members).collect()}
    assert rows == {"before enrolment": 1, "0-5": 1, "6-11": 1}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_grouping_set_partials_give_the_same_marts(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    claims, members = load_claims(spark, d), load_members(spark, d)
    built = marts.marts_from_partials(marts.claim_mart_partials(claims), members)
    direct = {
        "utilization_monthly": marts.utilization_monthly(claims),
        "cost_drivers": marts.cost_drivers(claims),
        "provider_performance": marts.provider_performance(claims),
        "member_rollup": marts.member_rollup(claims, members),
    }
    for name, df in direct.items():
        ordered = name != "member_rollup"
        assert_same_rows(built[name].collect(), df.collect(), ordered=ordered)
        assert built[name].columns == df.columns
