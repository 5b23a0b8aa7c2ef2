"""The validate -> train -> marts run: stops on a failed gate, completes on clean tables."""

import os

import pytest

from carelake.operators import synthetic
from carelake.plans.quality import QualityGateError
from carelake.plans.runs import run_claims_analytics
from carelake.sources.tables import load_claims, load_members


def test_run_stops_after_writing_the_report(spark, small_dir, scratch):
    with pytest.raises(QualityGateError) as err:
        run_claims_analytics(load_members(spark, small_dir), load_claims(spark, small_dir), scratch)
    assert [tuple(r) for r in err.value.stages.collect()] == [(1, "validate", "FAIL")]
    assert os.path.isdir(f"{scratch}/validation/validation_report.json")
    assert not os.path.exists(f"{scratch}/models") and not os.path.exists(f"{scratch}/marts")


def test_run_completes_on_clean_tables(spark, scratch):
    members = synthetic.generate_members(spark, 600, seed=5)
    claims = synthetic.generate_claims(members, 3600, seed=5)
    stages = run_claims_analytics(members.drop("member_index"), claims, scratch, seed=42)
    assert [tuple(r) for r in stages.collect()] == [(1, "validate", "PASS"), (2, "train", "done"), (3, "marts", "done")]
    assert os.path.isdir(f"{scratch}/models/readmission_model/stages")
    for mart in ("utilization_monthly", "cost_drivers", "provider_performance", "member_rollup", "cohort_analysis"):
        assert os.path.isdir(f"{scratch}/marts/{mart}") and os.path.isdir(f"{scratch}/marts/csv/{mart}")
    metrics = spark.read.json(f"{scratch}/models/model_metrics.json").first()
    assert metrics["rows_used_for_testing"] == 720 and metrics["rows_used_for_training"] == 2880
    sample = spark.read.json(f"{scratch}/models/sample_prediction_payload.json").first()
    assert len(sample) == 13


def test_default_generated_run_meets_target_figures(spark, scratch):
    from pyspark.sql import functions as F
    from carelake.plans.runs import generate_and_run
    stages = generate_and_run(spark, scratch, members=3000, claims=18000, seed=42)
    assert [r["status"] for r in stages.collect()] == ["PASS", "done", "done"]
    m = spark.read.json(f"{scratch}/models/model_metrics.json").first()
    assert (m["rows_used_for_training"], m["rows_used_for_testing"]) == (14400, 3600)
    assert abs(m["target_prevalence"] - 0.261) <= 0.02
    assert abs(m["roc_auc"] - 0.743) <= 0.04
    rows = {n: spark.read.parquet(f"{scratch}/marts/{n}").count()
            for n in ("utilization_monthly", "cost_drivers", "provider_performance")}
    assert rows == {"utilization_monthly": 24, "cost_drivers": 6, "provider_performance": 80}

    def paid(name, col="total_paid"):
        return spark.read.parquet(f"{scratch}/marts/{name}").agg(F.sum(F.col(col).cast("decimal(20,2)"))).first()[0]

    total = paid("utilization_monthly")
    assert abs(float(total) - 76_196_704.16) <= 0.01 * 76_196_704.16
    assert paid("cost_drivers") == total == paid("cohort_analysis", "total_cost")
