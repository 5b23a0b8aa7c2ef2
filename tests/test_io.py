"""Round trips through CSV, typed tables and an embedded JDBC database."""

import os

from pyspark.sql import functions as F

from carelake.operators import marts
from carelake.plans.runs import build_dashboard_marts
from carelake.sources.tables import load_claims, load_members, read_claims, read_members, typed_claims
from tests.helpers import assert_same_rows, duck


def test_typed_claims_match_duckdb(spark, odd_dir):
    from carelake.sources.tables import TYPED_CLAIMS_SQL
    got = typed_claims(load_claims(spark, odd_dir)).collect()
    assert_same_rows(got, duck(odd_dir).sql(TYPED_CLAIMS_SQL).fetchall())


def test_csv_round_trip_binds_by_name(spark, odd_dir, scratch):
    claims = load_claims(spark, odd_dir)
    # Columns written in another order; reading binds them by header name.
    claims.select(*reversed(claims.columns)).write.option("header", True).csv(f"{scratch}/claims_csv")
    back = read_claims(spark, f"{scratch}/claims_csv", fmt="csv")
    assert back.columns == claims.columns
    key = ["claim_id", "paid_amount", "length_of_stay"]
    a = claims.where(F.col("claim_id").isNotNull() & (F.col("service_date") != "")).select(*key)
    b = back.where(F.col("claim_id").isNotNull()).select(*key)
    assert a.exceptAll(b).count() == 0


def test_mart_build_writes_tables_and_csv(spark, small_dir, scratch):
    counts = {r["mart"]: r["row_count"] for r in
              build_dashboard_marts(load_claims(spark, small_dir), load_members(spark, small_dir),
                                    f"{scratch}/marts").collect()}
    assert list(counts) == ["utilization_monthly", "cost_drivers", "provider_performance", "member_rollup",
                            "cohort_analysis"]
    monthly = spark.read.option("header", True).csv(f"{scratch}/marts/csv/utilization_monthly")
    assert monthly.columns == marts.utilization_monthly(load_claims(spark, small_dir)).columns
    assert monthly.count() == counts["utilization_monthly"]
    again = {r["mart"]: r["row_count"] for r in
             build_dashboard_marts(load_claims(spark, small_dir), load_members(spark, small_dir),
                                   f"{scratch}/marts").collect()}
    assert again == counts


def test_read_marts_after_build_and_missing_mart(spark, small_dir, scratch):
    import pytest
    from carelake.sources.files import read_marts
    build_dashboard_marts(load_claims(spark, small_dir), load_members(spark, small_dir), f"{scratch}/marts")
    loaded = read_marts(spark, f"{scratch}/marts")
    assert list(loaded) == ["utilization_monthly", "cost_drivers", "provider_performance", "member_rollup",
                            "cohort_analysis"]
    with pytest.raises(FileNotFoundError, match="utilization_monthly"):
        read_marts(spark, f"{scratch}/nothing_here")


def test_request_files_feed_the_validator(spark, scratch):
    import json
    from carelake.operators import scoring
    from carelake.sources.files import read_request_files
    # Made-up payload files: one valid record, one with an out-of-range age.
    record = {"plan_type": "Bronze", "provider_specialty": "Pulmonology", "diagnosis_group": "Orthopedics",
              "admission_type": "Elective", "age": 33, "chronic_conditions_count": 0, "risk_score_baseline": 0.08,
              "length_of_stay": 2, "prior_ed_visits_6m": 0, "medication_adherence": 0.97, "followup_within_7d": 0,
              "allowed_amount": 1250, "paid_amount": 1000.5}
    os.makedirs(f"{scratch}/payloads")
    with open(f"{scratch}/payloads/a.json", "w") as f:
        json.dump(record, f, indent=2)
    with open(f"{scratch}/payloads/b.json", "w") as f:
        json.dump({**record, "age": 12}, f, indent=2)
    requests = read_request_files(spark, f"{scratch}/payloads")
    validated = scoring.validate_requests(scoring.parse_requests(requests))
    errors = sorted(tuple(r["errors"]) for r in scoring.request_validation(validated).collect())
    assert errors == [(), ("age",)]


def test_model_path_from_environment(spark, scratch, monkeypatch):
    import pytest
    from carelake.operators import model as M
    monkeypatch.delenv("MODEL_PATH", raising=False)
    with pytest.raises(FileNotFoundError, match="MODEL_PATH"):
        M.load_model()
    monkeypatch.setenv("MODEL_PATH", f"{scratch}/absent_model")
    with pytest.raises(FileNotFoundError, match="absent_model"):
        M.load_model()


def test_job_runner_writes_a_result(spark, small_dir, scratch):
    from carelake.__main__ import main
    main(["dashboard.cost_drivers", small_dir, f"{scratch}/out", "--format", "csv"])
    back = spark.read.option("header", True).csv(f"{scratch}/out")
    assert back.columns[0] == "diagnosis_group"
    assert back.count() == marts.cost_drivers(load_claims(spark, small_dir)).count()


def test_csv_missing_tokens_become_nulls(spark, scratch):
    # Made-up CSV export with the usual missing-value spellings and an unreadable number.
    path = f"{scratch}/members.csv"
    with open(path, "w") as f:
        f.write("member_id,age,gender,region,plan_type,chronic_conditions_count,risk_score_baseline,enrollment_date\n")
        f.write("M1,45,F,West,Gold,1,0.2,2022-01-01\n")
        f.write("M2,NA,N/A,NULL,,abc,0.3,not a date\n")
    rows = {r["member_id"]: r for r in read_members(spark, path, fmt="csv").collect()}
    assert rows["M1"]["age"] == 45 and str(rows["M1"]["enrollment_date"]) == "2022-01-01"
    m2 = rows["M2"]
    assert (m2["age"], m2["gender"], m2["region"], m2["plan_type"]) == (None, None, None, None)
    assert m2["chronic_conditions_count"] is None and m2["enrollment_date"] is None
    assert float(m2["risk_score_baseline"]) == 0.3


def test_job_runner_fails_when_a_stage_or_check_fails(spark, odd_dir, scratch):
    import pytest
    from carelake.__main__ import main
    with pytest.raises(SystemExit) as stopped:
        main(["runs.claims_analytics_run", odd_dir, f"{scratch}/run"])
    assert stopped.value.code == 1
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/run").collect()] == [(1, "validate", "FAIL")]
    main(["quality.data_quality_report", odd_dir, f"{scratch}/checks"])
    with pytest.raises(SystemExit):
        main(["quality.data_quality_report", odd_dir, f"{scratch}/checks", "--fail-on-checks"])


def test_views_come_from_the_stored_marts(spark, small_dir, scratch):
    import pytest
    from carelake.plans import dashboard
    from carelake.plans.runs import refresh_dashboard
    with pytest.raises(FileNotFoundError, match="utilization_monthly"):
        refresh_dashboard(spark, f"{scratch}/marts", f"{scratch}/views")
    assert not os.path.exists(f"{scratch}/views")
    build_dashboard_marts(load_claims(spark, small_dir), load_members(spark, small_dir), f"{scratch}/marts")
    counts = refresh_dashboard(spark, f"{scratch}/marts", f"{scratch}/views").collect()
    assert len(counts) == 7
    for view, rows in counts:
        expected = getattr(dashboard, view)(spark, small_dir).collect()
        assert rows == len(expected)
        assert_same_rows(spark.read.parquet(f"{scratch}/views/{view}").collect(), expected)
