"""Views built on the saved model: laws that hold whatever the fitted coefficients are."""

import pytest
from pyspark.sql import functions as F

from carelake.functions.dates import iso_date, month_label
from carelake.operators import features
from carelake.plans import model as PM
from carelake.sources.tables import load_claims, load_members


@pytest.fixture(scope="module")
def small_model_dir(spark, small_dir):
    PM.trained_model(spark, small_dir)  # trains and saves once for this folder
    return small_dir


def test_claim_scores_cover_the_frame_and_repeat(spark, small_model_dir):
    d = small_model_dir
    frame_n = PM.readmission_training_frame(spark, d).count()
    a = PM.claims_risk_scoring(spark, d)
    rows = a.collect()
    assert len(rows) == frame_n
    for r in rows:
        p = r["risk_probability"]
        assert 0.0 <= p <= 1.0 and r["model_version"] == "1.0.0"
        assert r["risk_bucket"] in ("low", "medium", "high")
    again = PM.claims_risk_scoring(spark, d).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, again), key=repr)


def test_calibration_buckets(spark, small_model_dir):
    d = small_model_dir
    rows = PM.risk_bucket_calibration(spark, d).collect()
    assert sum(r["claims"] for r in rows) == PM.readmission_training_frame(spark, d).count()
    ranges = {"low": (0.0, 0.3), "medium": (0.3, 0.6), "high": (0.6, 1.0)}
    for r in rows:
        lo, hi = ranges[r["risk_bucket"]]
        assert lo <= r["mean_probability"] <= hi


def test_backtest_matches_direct_computation(spark, small_model_dir):
    d = small_model_dir
    got = {r["service_month"]: r for r in PM.model_backtest_by_month(spark, d).collect()}
    model = PM.trained_model(spark, d)
    frame = features.readmission_training_frame(load_claims(spark, d), load_members(spark, d), keep=("service_date",))
    scored = (PM.M.score(model, frame, keep=["readmitted_30d", "service_date"])
              .withColumn("m", month_label(iso_date(F.col("service_date")))).where("m IS NOT NULL").collect())
    months = {}
    for r in scored:
        months.setdefault(r["m"], []).append((r["_p"], r["readmitted_30d"]))
    assert set(got) == set(months)
    for m, pairs in months.items():
        g = got[m]
        assert g["claims"] == len(pairs)
        assert g["observed_rate"] == pytest.approx(sum(y for _, y in pairs) / len(pairs))
        assert g["mean_probability"] == pytest.approx(sum(p for p, _ in pairs) / len(pairs))
        assert g["flagged"] == sum(1 for p, _ in pairs if p >= 0.5) <= g["claims"]
        pos = [p for p, y in pairs if y == 1]
        neg = [p for p, y in pairs if y == 0]
        if pos and neg:
            wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
            assert g["roc_auc"] == pytest.approx(wins / (len(pos) * len(neg)))
        else:
            assert g["roc_auc"] is None


def test_cohort_predicted_risk_laws(spark, small_model_dir):
    d = small_model_dir
    rows = PM.cohort_predicted_risk(spark, d).collect()
    frame = PM.readmission_training_frame(spark, d)
    assert sum(r["claims"] for r in rows) == frame.count()
    observed = {(r[0], r[1]): r[2] for r in frame.groupBy("plan_type", "diagnosis_group")
                .agg(F.avg("readmitted_30d") * 100).collect()}
    for r in rows:
        assert r["high_risk"] <= r["claims"]
        assert r["observed_rate"] == pytest.approx(observed[(r["plan_type"], r["diagnosis_group"])])


def test_training_metrics_row(spark, small_model_dir):
    d = small_model_dir
    m = PM.readmission_model_training(spark, d).first()
    n = PM.readmission_training_frame(spark, d).count()
    assert m["rows_used_for_testing"] == -(-n // 5)
    assert m["rows_used_for_training"] + m["rows_used_for_testing"] == n
    assert 0.5 < m["roc_auc"] <= 1.0
    assert list(m["feature_columns"])[0] == "age" and len(m["feature_columns"]) == 13


def test_split_joins_claims_with_members_once(spark, small_dir):
    split = PM.stratified_split(spark, small_dir)
    assert not [f for f in split.inputFiles() if "claims.parquet" in f]  # the joined frame is stored, and read in its place
