"""Quality checks: a clean pair of tables, an unknown member, each defect on its own, and DuckDB SQL."""

import json
import os

import pytest

from carelake.operators import quality
from carelake.plans import quality as quality_jobs
from carelake.plans.quality import QualityGateError, run_quality_report
from carelake.sources import files
from carelake.sources.tables import load_claims, load_members
from tests.helpers import assert_same_rows, claim_row, claims_df, duck, member_row, members_df


def clean_tables(spark):
    # Two made-up tables that pass every check; the second member has two claims, one of them unpaid.
    members = members_df(spark, [member_row("M000001", age=18), member_row("M000002", age=100, plan="Bronze", chronic=0)])
    claims = claims_df(spark, [
        claim_row("C0000001", "M000001", service="2023-06-30", discharge="2023-06-30", stay=0),
        claim_row("C0000002", "M000002", diagnosis="Oncology", admission="Elective", allowed="75.10", paid="75.10"),
        claim_row("C0000003", "M000002", admission="Urgent", paid="0", readmitted=1),
    ])
    return members, claims


def violations(members, claims):
    return {r["name"]: r["violations"] for r in quality.data_quality_checks(members, claims).collect()}


def test_clean_fixture_passes(spark):
    members, claims = clean_tables(spark)
    rows = quality.data_quality_checks(members, claims).collect()
    assert [r["check_order"] for r in rows] == list(range(1, 11))
    assert all(r["passed"] for r in rows)


def test_unknown_member_fails_fk(spark):
    members, claims = clean_tables(spark)
    claims = claims.replace("M000001", "UNKNOWN_MEMBER", subset=["member_id"])
    v = violations(members, claims)
    assert v["claims_member_fk_integrity"] == 1
    assert sum(1 for x in v.values() if x) == 1


def test_empty_tables_pass(spark):
    members, claims = clean_tables(spark)
    assert all(x == 0 for x in violations(members.limit(0), claims.limit(0)).values())


@pytest.mark.parametrize("change,check,count", [
    ({"member_id": "M000001"}, "members_unique_member_id", 1),
    ({"member_id": None}, "members_unique_member_id", 1),
    ({"age": 17}, "member_age_in_range", 1),
    ({"age": 101}, "member_age_in_range", 1),
    ({"age": None}, "member_age_in_range", 1),
    ({"age": 18}, None, 0),
    ({"age": 100}, None, 0),
])
def test_member_defects(spark, change, check, count):
    members, claims = clean_tables(spark)
    base = dict(zip(["member_id", "age", "gender", "region", "plan", "chronic", "risk"],
                    ["M000003", 50, "F", "West", "Gold", 1, "0.3"]))
    base.update({"member_id": change.get("member_id", base["member_id"]), "age": change.get("age", base["age"])})
    extra = members_df(spark, [member_row(**base)])
    claim = claims_df(spark, [claim_row("C9", "M000001")])
    v = violations(members.unionByName(extra), claims.unionByName(claim))
    if check:
        assert v[check] == count
    expected_nulls = 1 if base["member_id"] is None or base["age"] is None else 0
    assert v["no_missing_values"] == expected_nulls


@pytest.mark.parametrize("kw,check", [
    ({"paid": "4200"}, None),                      # paid equal to allowed
    ({"paid": "0"}, None),
    ({"paid": "-1"}, "financial_amount_logic"),
    ({"paid": "4300"}, "financial_amount_logic"),
    ({"discharge": "2024-01-10"}, None),           # same day
    ({"discharge": "2024-01-09"}, "date_order_valid"),
    ({"discharge": "13/01/2024"}, "date_order_valid"),
    ({"service": "2024-02-30"}, "date_order_valid"),
    ({"admission": "emergency"}, "admission_type_valid"),
    ({"diagnosis": "Neurology"}, "diagnosis_group_valid"),
    ({"readmitted": 2}, "readmitted_30d_binary"),
])
def test_claim_defects(spark, kw, check):
    members, claims = clean_tables(spark)
    extra = claims_df(spark, [claim_row("C0000009", "M000001", **kw)])
    v = violations(members, claims.unionByName(extra))
    failing = {k for k, x in v.items() if x}
    assert failing == ({check} if check else set())


def test_duplicate_and_null_claim_ids(spark):
    members, claims = clean_tables(spark)
    extra = claims_df(spark, [claim_row("C0000001"), claim_row(None)])
    v = violations(members, claims.unionByName(extra))
    assert v["claims_unique_claim_id"] == 2
    assert v["no_missing_values"] == 1


def test_two_nulls_in_one_row(spark):
    members, claims = clean_tables(spark)
    extra = members_df(spark, [member_row("M000003", None, None)])
    assert violations(members.unionByName(extra), claims)["no_missing_values"] == 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_checks_match_duckdb(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    m, c = load_members(spark, d), load_claims(spark, d)
    con = duck(d)
    assert_same_rows(quality.data_quality_checks(m, c).collect(), con.sql(quality.DATA_QUALITY_REPORT_SQL).fetchall(),
                     ordered=True)
    assert_same_rows(quality.column_null_profile(m, c).collect(), con.sql(quality.COLUMN_NULL_PROFILE_SQL).fetchall())
    assert_same_rows(quality.schema_constraints(m, c).collect(), con.sql(quality.SCHEMA_CONSTRAINTS_SQL).fetchall())
    rows = quality.claims_violation_rows(quality.flag_claims(c, quality.duplicated_ids(c, "claim_id"), quality.unknown_members(c, m))).select("claim_id", "member_id", "check_name")
    assert_same_rows(rows.collect(), con.sql(quality.CLAIMS_VIOLATION_ROWS_SQL).fetchall())
    assert_same_rows(quality.members_violation_rows(m).collect(), con.sql(quality.MEMBERS_VIOLATION_ROWS_SQL).fetchall())
    assert_same_rows(quality.duplicate_claim_ids(c).collect(), con.sql(quality.DUPLICATE_CLAIM_IDS_SQL).fetchall())
    assert_same_rows(quality.provider_identity_conflicts(c).collect(),
                     con.sql(quality.PROVIDER_IDENTITY_CONFLICTS_SQL).fetchall())


@pytest.mark.parametrize("most", [500_000, 0])
def test_quarantine_and_clean_claims_make_up_the_table(spark, odd_dir, scratch, monkeypatch, most):
    monkeypatch.setattr(files, "SHORT_TABLE_ROWS", most)
    m, c = load_members(spark, odd_dir), load_claims(spark, odd_dir)
    bad = spark.read.parquet(quality_jobs.quarantine_claims(c, m, scratch))
    assert_same_rows(bad.select("claim_id", "member_id", "check_name").collect(), duck(odd_dir).sql(quality.CLAIMS_VIOLATION_ROWS_SQL).fetchall())
    clean = spark.read.parquet(f"{scratch}/claims_clean")
    assert clean.count() > 0 and clean.exceptAll(c).isEmpty()
    assert c.exceptAll(clean).join(bad, "claim_id", "left_anti").where("claim_id is not null").isEmpty()


def test_only_claim_ids_are_shuffled_for_the_report(spark, small_dir):
    plan = quality.claims_summary(load_claims(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    by_id = [line for line in plan.splitlines() if "HashAggregate(keys=[claim_id" in line]
    assert by_id and not any("sum(" in line for line in by_id)


def test_null_profile_sums_to_missing_values(spark, odd_dir):
    m, c = load_members(spark, odd_dir), load_claims(spark, odd_dir)
    total = sum(r["null_count"] for r in quality.column_null_profile(m, c).collect())
    assert total == violations(m, c)["no_missing_values"]


def test_report_written_before_failing(spark, odd_dir, scratch):
    path = os.path.join(scratch, "report.json")
    with pytest.raises(QualityGateError):
        run_quality_report(load_members(spark, odd_dir), load_claims(spark, odd_dir), path, fail_on_error=True)
    part = [f for f in os.listdir(path) if f.endswith(".json")][0]
    report = json.loads(open(os.path.join(path, part)).read())
    assert report["summary"]["status"] == "FAIL"
    assert report["summary"]["passed_checks"] + report["summary"]["failed_checks"] == 10
    assert [c["name"] for c in report["checks"]][0] == "members_unique_member_id"
    assert set(report["row_counts"]) == {"members", "claims"}


def test_report_passes_on_clean_tables(spark, scratch):
    members, claims = clean_tables(spark)
    rows = run_quality_report(members, claims, os.path.join(scratch, "r.json"), fail_on_error=True).collect()
    assert len(rows) == 10 and all(r["passed"] for r in rows)


def test_schema_constraints_count_characters_and_strict_dates(spark):
    members, claims = clean_tables(spark)
    # Made-up rows: a 120-character non-ASCII name (fits), 121 characters with a trailing space (too long),
    # and date text that is not a valid yyyy-MM-dd date.
    extra = claims_df(spark, [
        claim_row("C1", name="é" * 120),
        claim_row("C2", name="P" * 120 + " "),
        claim_row("C3", service="2024-1-5", discharge="2024-02-30"),
        claim_row("C4", service=None, discharge="13/01/2024"),
    ])
    rows = {(r["table_name"], r["column_name"]): r for r in
            quality.schema_constraints(members, claims.unionByName(extra)).collect()}
    assert len(rows) == 14
    assert rows[("claims", "provider_name")]["violations"] == 1
    assert rows[("claims", "service_date")]["violations"] == 1  # the null is not counted here
    assert rows[("claims", "discharge_date")]["violations"] == 2
    assert rows[("claims", "discharge_date")]["max_length"] is None
    assert not rows[("claims", "provider_name")]["passed"] and rows[("members", "region")]["passed"]
