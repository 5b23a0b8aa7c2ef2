import pytest

from carelake.operators import reports
from carelake.sources.tables import load_claims, load_members
from tests.helpers import assert_same_rows, claim_row, claims_df, duck, member_row, members_df

CASES = [
    ("sql_monthly_trend", lambda c, m: reports.sql_monthly_trend(c), reports.SQL_MONTHLY_TREND_DUCKDB, 1e-6),
    ("sql_cost_drivers", lambda c, m: reports.sql_cost_drivers(c), reports.SQL_COST_DRIVERS_DUCKDB, 1e-6),
    ("sql_provider_scorecard", lambda c, m: reports.sql_provider_scorecard(c),
     reports.SQL_PROVIDER_SCORECARD_DUCKDB, 1e-6),
    ("sql_followup_impact", lambda c, m: reports.sql_followup_impact(c), reports.SQL_FOLLOWUP_IMPACT_DUCKDB, 1e-6),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,build,sql,tol", CASES, ids=[c[0] for c in CASES])
def test_report_matches_duckdb(spark, data_root, folder, name, build, sql, tol):
    d = f"{data_root}/{folder}"
    got = build(load_claims(spark, d), load_members(spark, d)).collect()
    assert_same_rows(got, duck(d).sql(sql).fetchall(), tol=tol, ordered=True)


def test_null_groups_are_kept(spark, odd_dir):
    rows = reports.sql_cost_drivers(load_claims(spark, odd_dir)).collect()
    assert rows[0]["diagnosis_group"] is None or any(r["diagnosis_group"] is None for r in rows)
    total = sum(r["claim_count"] for r in rows)
    assert total == load_claims(spark, odd_dir).count()


def test_cohorts_of_hand_worked_rows(spark):
    # Made-up roster: M1 is listed twice, M3's rate of 12.5 makes a mean of exactly 3.125, M7 has nothing but an id.
    roster = [member_row(m, plan="Gold", region="West", chronic=1) for m in ("M1", "M1", "M2")]
    roster += [member_row(m, plan="Silver", region="South", chronic=3) for m in ("M3", "M4", "M5", "M6")]
    roster += [member_row("M7", plan=None, region=None, chronic=None), member_row("M8")]
    claims = [claim_row(member_id="M1", paid="100.00", readmitted=1), claim_row(member_id="M1", paid="200.01"),
              claim_row(member_id="M2", paid="50.00"), claim_row(member_id="M7", paid=None, readmitted=None),
              claim_row(member_id=None, paid="9.00"), claim_row(member_id="M9", paid="9.00")]
    claims += [claim_row(member_id="M3", paid="1.00", readmitted=int(i == 0)) for i in range(8)]
    claims += [claim_row(member_id=m, paid="1.00") for m in ("M4", "M5", "M6")]
    rows = reports.sql_cohorts(members_df(spark, roster), claims_df(spark, claims)).collect()
    assert [tuple(r) for r in rows] == [
        (None, None, "4+", 1, None, None, None),
        ("Gold", "West", "0-1", 2, 650.02, 325.01, 25.0),
        ("Silver", "South", "2-3", 4, 11.0, 2.75, 3.13),
    ]
