"""Avoidable readmissions, fairness by group and calibrated scores against plain readings of their rules."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carelake.functions.levels import LABEL
from carelake.operators import calibration, casemix, fairness, features
from carelake.plans import monitoring
from carelake.plans.model import trained_model
from carelake.sources.tables import load_claims, load_members
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_avoidable_readmissions_match_their_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = monitoring.avoidable_readmissions(spark, path).collect()
    assert any(r["matched"] for r in rows) and all(r["matched"] <= r["without_followup"] for r in rows)
    assert_same_rows(rows, duck(path).sql(casemix.AVOIDABLE_READMISSIONS_SQL).fetchall())


def test_unmatched_stays_expect_nothing(spark):
    # Made-up stays: two kinds of heart stays, one of them never followed up, and lung stays without any visit.
    row = lambda diagnosis, ed, visit, label: (diagnosis, "Urgent", ed, 70, 2, visit, label)
    frame = spark.createDataFrame([row("Heart", 1, 0, 1), row("Heart", 1, 0, 1), row("Heart", 1, 1, 0), row("Heart", 1, 1, 1), row("Heart", 2, 0, 1), row("Lung", 1, 0, 1)],
                                  f"diagnosis_group string, admission_type string, prior_ed_visits_6m int, age int, chronic_conditions_count int, followup_within_7d int, {LABEL} int")
    assert_same_rows(casemix.avoidable_readmissions(frame).collect(), [("Heart", 3, 2, 2, 1.0), ("Lung", 1, 0, 0, 0.0)])


def test_fairness_by_level(spark):
    # Made-up scores of members with stored levels that differ by case, and a missing one.
    rows = [("F", "West", "Gold", 40, 0.5, 1), ("F", "west", "Gold", 40, 0.4, 1), ("M", None, "Gold", 70, 0.9, 0), ("M", "West", "Gold", 70, 0.1, 0)]
    scored = spark.createDataFrame(rows, f"gender string, region string, plan_type string, age int, _p double, {LABEL} int")
    found = {(r[0], r[1]): tuple(r)[2:] for r in fairness.model_fairness_audit(scored).collect()}
    assert found == {
        ("gender", "F"): (2, 2, 1, 0.5, None), ("gender", "M"): (2, 0, 1, None, 0.5), ("region", "West"): (2, 1, 1, 1.0, 0.0), ("region", "west"): (1, 1, 0, 0.0, None),
        ("region", None): (1, 0, 1, None, 1.0), ("plan_type", "Gold"): (4, 2, 2, 0.5, 0.5), ("age_band", "35-49"): (2, 2, 1, 0.5, None), ("age_band", "65+"): (2, 0, 1, None, 0.5)}


def test_fairness_of_the_saved_model_covers_every_claim(spark, small_dir):
    trained_model(spark, small_dir)
    totals = defaultdict(lambda: [0, 0, 0])
    for r in monitoring.model_fairness_audit(spark, small_dir).collect():
        for i, c in enumerate(("claims", "readmitted", "flagged")):
            totals[r["attribute"]][i] += r[c]
    rows = features.readmission_training_frame(load_claims(spark, small_dir), load_members(spark, small_dir)).count()
    assert len(totals) == 4 and len({tuple(t) for t in totals.values()}) == 1 and totals["gender"][0] == rows


def test_steps_are_the_best_rising_rates():
    # The least-squares rising fit at i is the greatest, over starts up to i, of the least mean to any end from i on.
    draw = random.Random(3)
    for _ in range(60):
        counts = [(i / 10, n := draw.randint(1, 5), draw.randint(0, n)) for i in range(draw.randint(1, 9))]
        steps = calibration.pooled(counts)
        mean = lambda a, b: sum(c[2] for c in counts[a : b + 1]) / sum(c[1] for c in counts[a : b + 1])
        for i, (score, _, _) in enumerate(counts):
            best = max(min(mean(a, b) for b in range(i, len(counts))) for a in range(i + 1))
            assert [abs(ones / n - best) < 1e-12 for low, high, n, ones in steps if low <= score <= high] == [True]
        assert all(a[3] * b[2] < b[3] * a[2] for a, b in zip(steps, steps[1:]))


def test_recalibration_of_reported_records(spark):
    # Made-up scores and reports; the third record is still open.
    scored = spark.createDataFrame([(1, 0, 0.2), (1, 1, 0.4), (2, 0, 0.5), (3, 0, 0.9), (4, 0, 0.9)], "request_id long, record_index int, risk_probability double")
    at = dt.datetime(2025, 3, 1)
    outcomes = spark.createDataFrame([(1, 1, 0, at, 1), (2, 1, 1, at, 0), (3, 3, 0, at, 1), (4, 4, 0, at, 1)],
                                     "outcome_id long, request_id long, record_index int, reported_at timestamp, readmitted_30d int")
    steps = calibration.risk_score_recalibration(scored, outcomes)
    assert [tuple(r) for r in steps.collect()] == [(0.2, 0.4, 2, 1, 0.5), (0.9, 0.9, 2, 2, 1.0)]
    rates = calibration.calibrated(spark.createDataFrame([(0.1,), (0.5,), (0.95,), (None,)], "risk_probability double"), steps)
    assert [r[1] for r in rates.collect()] == [0.5, 0.5, 1.0, None]
    assert not calibration.risk_score_recalibration(scored, outcomes.limit(0)).collect()


def test_recalibration_covers_all_records_with_an_outcome(spark, small_dir):
    trained_model(spark, small_dir)
    steps = monitoring.risk_score_recalibration(spark, small_dir).orderBy("score_from").collect()
    known = monitoring.live_model_monitoring(spark, small_dir).agg(F.sum("with_outcome")).first()[0]
    assert sum(r["records"] for r in steps) == known > 0
    assert all(a["score_to"] < b["score_from"] and a["calibrated_probability"] < b["calibrated_probability"] for a, b in zip(steps, steps[1:]))
