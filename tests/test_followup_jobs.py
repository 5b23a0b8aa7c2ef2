"""Curation, lateness, drift, rankings, explanations and retraining against plain readings of their rules."""

import datetime as dt
import decimal
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carelake.functions.levels import CATEGORICAL_FEATURES, FEATURE_COLUMNS, LABEL, NUMERIC_FEATURES
from carelake.operators import arrivals, casemix, drift, explanations, features, followup
from carelake.operators import model as M
from carelake.operators.curation import LEVELS, flagged_claims
from carelake.operators.folds import member_folds
from carelake.operators.ordered import in_ranges, with_earlier, with_rank
from carelake.plans import curation, monitoring, retraining, runs
from carelake.plans.model import trained_model
from carelake.plans.workspace import workspace
from carelake.sources.tables import load_claims, load_members
from tests.helpers import assert_same_rows, claim_row, claims_df, duck, member_row, members_df


@pytest.fixture(scope="module")
def frame(spark, data_root):
    folder = f"{data_root}/sf0.001"
    return features.readmission_training_frame(load_claims(spark, folder), load_members(spark, folder), keep=("member_id",)).cache()


@pytest.fixture(scope="module")
def model(frame):
    return M.fit_readmission_model(frame, tol=1e-6)


def test_running_values_over_all_ranges(spark, scratch):
    draw = random.Random(1)
    rows = [(draw.randrange(40), i, draw.choice([None, *range(50)])) for i in range(500)]
    order = [F.col("day"), F.col("id")]
    df = spark.createDataFrame(rows, "day int, id int, value int").repartition(6)
    found = with_earlier(in_ranges(df, order, f"{scratch}/max"), order, F.col("value"), F.max, F.greatest, "before")
    ranks = {r["id"]: r["rank"] for r in with_rank(df, order, f"{scratch}/rank", "rank").collect()}
    got, highest = {r["id"]: r["before"] for r in found.collect()}, None
    for place, (_, key, value) in enumerate(sorted(rows, key=lambda r: r[:2]), 1):
        assert got[key] == highest and ranks[key] == place
        highest = max((v for v in (highest, value) if v is not None), default=None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lateness_and_case_mix_match_their_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same_rows(monitoring.score_request_lateness(spark, path).collect(), duck(path).sql(arrivals.SCORE_REQUEST_LATENESS_SQL).fetchall())
    rows = monitoring.provider_risk_adjusted_readmission(spark, path).collect()
    assert_same_rows(rows, duck(path).sql(casemix.PROVIDER_RISK_ADJUSTED_READMISSION_SQL).fetchall())


def test_lateness_carries_over_midnight(spark, scratch):
    # Made-up calls: the second lands after midnight with an older stamp, and is delivered twice; call 9 is unknown.
    at = lambda day, hour, second=0: dt.datetime(2025, 3, day, hour, 0, second)
    requests = spark.createDataFrame([(1, at(1, 23)), (2, at(1, 22)), (2, at(1, 22)), (3, at(2, 5))], "request_id long, received_at timestamp")
    landed = spark.createDataFrame([(5, at(2, 1), 2), (4, at(1, 23, 1), 1), (6, at(2, 2), 2), (7, at(2, 5), 3), (8, at(3, 1), 9), (9, at(3, 1), None)],
                                   "arrival_id long, landed_at timestamp, request_id long")
    rows = arrivals.score_request_lateness(landed, requests, scratch).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2025, 3, 1), 1, 0, 0.0), (dt.date(2025, 3, 2), 3, 2, 3600.0)]


def test_followup_priority(spark, scratch):
    # Made-up claims: (member, claim, discharge, visit, risk).
    rows = [
        ("B", "1", "2024-01-05", 0, 0.5), ("B", "0", "2024-01-01", 1, 0.9),  # only the latest date counts
        ("A", "3", "2024-01-05", 0, 0.5), ("A", "2", "2024-01-05", 0, 0.5), ("A", None, "2024-01-05", 0, 0.5),  # the lowest id of equal risks
        ("C", "4", "2024-01-05", 0, 0.9), ("C", "5", "2024-01-05", 1, 0.1),  # one of the latest rows had a visit
        ("D", "6", "2024-02-30", 0, 0.9), ("E", None, "2024-03-01", 0, 0.61),
    ]
    scored = spark.createDataFrame(rows, "member_id string, claim_id string, discharge_date string, followup_within_7d int, _p double")
    found = followup.member_followup_priority(scored, scratch).collect()
    assert [tuple(r) for r in found] == [
        (1, "E", None, dt.date(2024, 3, 1), 0.61, "high"), (2, "A", "2", dt.date(2024, 1, 5), 0.5, "medium"), (3, "B", "1", dt.date(2024, 1, 5), 0.5, "medium")]


def test_feature_drift(spark, frame, scratch):
    known = frame.limit(400).cache()
    # Scored records of made-up months: part of the frame, and one row repeated with a level and an amount it doesn't hold.
    part = known.where(F.col("age") > 60).withColumn("month", F.lit("2025-01"))
    odd = known.limit(1).withColumns({"month": F.lit("2025-02"), "plan_type": F.lit("new"), "paid_amount": F.lit(1e9)})
    records = part.unionByName(odd).unionByName(odd).unionByName(known.withColumn("month", F.lit("2025-03")))
    found = {(r["month"], r["feature"]): (r["records"], r["distance"]) for r in drift.request_feature_drift(records, known, scratch).collect()}
    rows, months = known.collect(), defaultdict(list)
    for r in records.collect():
        months[r["month"]].append(r)
    for month, mine in months.items():
        for c in FEATURE_COLUMNS:
            a, b = Counter(r[c] for r in mine), Counter(r[c] for r in rows)
            gaps = {v: a[v] / len(mine) - b[v] / len(rows) for v in {*a, *b}}
            if c in NUMERIC_FEATURES:
                total, most = 0.0, 0.0
                for v in sorted(gaps):
                    total += gaps[v]
                    most = max(most, abs(total))
            else:
                most = sum(map(abs, gaps.values())) / 2
            assert found[month, c][0] == len(mine) and math.isclose(found[month, c][1], most, abs_tol=1e-9)
    assert found["2025-02", "plan_type"][1] == 1 and len(found) == 3 * len(FEATURE_COLUMNS)
    none = drift.request_feature_drift(odd, known.limit(0), f"{scratch}/none").collect()
    assert len(none) == 13 and {r["distance"] for r in none} == {None}


def test_explanations_add_up(spark, frame, model):
    records = frame.limit(40).withColumns({"request_id": F.monotonically_increasing_id(), "record_index": F.lit(0)})
    records = records.unionByName(records.limit(1).withColumns({"request_id": F.lit(-1).cast("long"), "plan_type": F.lit("never seen")})).cache()
    risk = {r["request_id"]: r["_p"] for r in M.score(model, records, keep=["request_id"]).collect()}
    parts = defaultdict(list)
    for r in explanations.risk_score_explanations(model, records, frame).collect():
        parts[r["request_id"]].append(r)
    assert parts.keys() == risk.keys()
    for key, rows in parts.items():
        rows.sort(key=lambda r: r["impact_rank"])
        assert [r["impact_rank"] for r in rows] == list(range(1, 14)) and {r["feature"] for r in rows} == set(FEATURE_COLUMNS)
        assert rows == sorted(rows, key=lambda r: (-abs(r["contribution"]), FEATURE_COLUMNS.index(r["feature"])))
        assert math.isclose(rows[0]["base_log_odds"] + sum(r["contribution"] for r in rows), math.log(risk[key] / (1 - risk[key])), abs_tol=1e-6)
    # An unseen level loses what the training rows' levels add on average.
    places, weights = explanations.feature_places(model)["plan_type"], model.stages[-1].coefficients
    shares = {r["plan_type"]: r["count"] / frame.count() for r in frame.groupBy("plan_type").count().collect()}
    mean = sum(weights[i] * shares[level] for i, level in zip(places, model.stages[1].labelsArray[CATEGORICAL_FEATURES.index("plan_type")]))
    assert math.isclose(next(r["contribution"] for r in parts[-1] if r["feature"] == "plan_type"), -mean, abs_tol=1e-9)


def test_members_share_a_fold(frame, scratch):
    dealt = member_folds(frame, 5, scratch)
    members = defaultdict(set)
    for r in dealt.select("member_id", "fold").collect():
        members[r["member_id"]].add(r["fold"])
    sizes = Counter(next(iter(folds)) for folds in members.values())
    assert dealt.count() == frame.count() and all(len(folds) == 1 for folds in members.values())
    assert set(sizes) == {1, 2, 3, 4, 5} and max(sizes.values()) - min(sizes.values()) <= 1


def test_cross_validation(frame, scratch):
    rows = retraining.cross_validate(frame, 2, scratch).collect()
    total = frame.count()
    assert [r["fold"] for r in rows] == [1, 2] and sum(r["test_rows"] for r in rows) == total
    assert all(r["test_rows"] + r["training_rows"] == total and 0.6 < r["roc_auc"] < 0.9 for r in rows)
    assert sum(r["test_members"] for r in rows) == frame.select("member_id").distinct().count()


def test_retraining_keeps_the_better_model(spark, frame, model, scratch):
    # Made-up outcomes that are the reverse of what the saved model learned, so only the candidate can follow them.
    reverse = frame.drop("claim_id", "member_id").withColumn(LABEL, 1 - F.col(LABEL))
    months = reverse.withColumn("month", F.lit("2025-01")).unionByName(reverse.withColumn("month", F.lit("2025-02")))
    rows = {r["model"]: r for r in retraining.retrain(model, 7, frame.limit(50), months, f"{scratch}/new").collect()}
    n = frame.count()
    assert (rows["saved"]["training_rows"], rows["candidate"]["training_rows"], rows["saved"]["test_rows"]) == (7, n + 50, n)
    assert rows["candidate"]["is_current"] and not rows["saved"]["is_current"] and rows["candidate"]["roc_auc"] > 0.6 > rows["saved"]["roc_auc"]
    assert M.load_model(f"{scratch}/new")
    none = retraining.retrain(model, 7, frame, months.limit(0), f"{scratch}/other").collect()
    assert [(r["test_rows"], r["roc_auc"], r["is_current"]) for r in none] == [(0, None, True), (0, None, False)]


def test_jobs_need_a_saved_model(spark, scratch):
    for job in (retraining.scheduled_retraining, monitoring.member_followup_priority, monitoring.risk_score_explanations):
        with pytest.raises(FileNotFoundError, match="Model not found"):
            job(spark, scratch)
    assert retraining.current_model_path(spark, scratch).endswith("readmission_model")
    retraining.record_current_model(spark, "elsewhere", workspace(spark, scratch, "models", "current"))
    assert retraining.current_model_path(spark, scratch) == "elsewhere"


def _repair(row):
    fixed = {}
    for name, value in row.asDict().items():
        if isinstance(value, str):
            value = value.strip(" ")
            value = value.upper() if name in ("member_id", "claim_id") else value
            value = next((level for level in LEVELS.get(name, ()) if level.lower() == value.lower()), value)
        fixed[name] = value
    return tuple(fixed.items())


def _valid(text):
    try:
        return len(text) == 10 and dt.date.fromisoformat(text)
    except ValueError:
        return None


def _curated(members, claims):
    def unique(rows, key):
        rows = [dict(r) for r in {_repair(r) for r in rows}]
        ids = Counter(r[key] for r in rows)
        return [r for r in rows if None not in r.values() and ids[r[key]] == 1]

    known = {r["member_id"] for r in unique(members, "member_id") if 18 <= r["age"] <= 100}
    for r in unique(claims, "claim_id"):
        start, end = _valid(r["service_date"]), _valid(r["discharge_date"])
        if (start and end and start <= end and 0 <= r["paid_amount"] <= r["allowed_amount"] and r["admission_type"] in LEVELS["admission_type"]
                and r["diagnosis_group"] in LEVELS["diagnosis_group"] and r["readmitted_30d"] in (0, 1) and r["member_id"] in known):
            yield tuple(r.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_curated_tables(spark, data_root, scratch, folder):
    members, claims = load_members(spark, f"{data_root}/{folder}"), load_claims(spark, f"{data_root}/{folder}")
    found = curation.build_curated_tables(members, claims, f"{scratch}/first")
    assert_same_rows(found.collect(), list(_curated(members.collect(), claims.collect())))
    again = curation.build_curated_tables(load_members(spark, f"{scratch}/first"), load_claims(spark, f"{scratch}/first"), f"{scratch}/second")
    assert_same_rows(again.collect(), found.collect())
    assert_same_rows(load_members(spark, f"{scratch}/second").collect(), load_members(spark, f"{scratch}/first").collect())
    assert spark.read.parquet(f"{scratch}/second/quarantine/claims").count() == 0


def test_quarantine_names_every_reason(spark, scratch):
    members = members_df(spark, [member_row("m1 "), member_row("M1", gender="f "), member_row("M2", age=17), member_row("M3"), member_row("M3", plan="Silver")])
    claims = claims_df(spark, [
        claim_row("c1", "m1", admission=" urgent"), claim_row("C1 ", "M1", admission="Urgent"), claim_row("C2", "M2", paid="-1", admission="ER"),
        claim_row("C3", "M3"), claim_row("C4", "M1", paid="1"), claim_row("C4", "M1", paid="2"), claim_row(None, "M1", specialty=None)])
    found = curation.build_curated_tables(members, claims, scratch).collect()
    assert [(r["claim_id"], r["member_id"], r["admission_type"]) for r in found] == [("C1", "M1", "Urgent")]
    reasons = sorted((r["claim_id"] or "", r["reasons"]) for r in spark.read.parquet(f"{scratch}/quarantine/claims").collect())
    assert reasons == [
        ("", ["claims_unique_claim_id", "no_missing_values"]),
        ("C2", ["financial_amount_logic", "admission_type_valid", "claims_member_fk_integrity"]),
        ("C3", ["claims_member_fk_integrity"]), ("C4", ["claims_unique_claim_id"]), ("C4", ["claims_unique_claim_id"])]
    assert found[0]["paid_amount"] == decimal.Decimal("3300.00")


def test_an_analytics_run_takes_the_curated_tables(spark, data_root, scratch):
    curation.build_curated_tables(load_members(spark, f"{data_root}/sf0.001"), load_claims(spark, f"{data_root}/sf0.001"), f"{scratch}/curated")
    stages = runs.run_claims_analytics(load_members(spark, f"{scratch}/curated"), load_claims(spark, f"{scratch}/curated"), f"{scratch}/run")
    assert [tuple(r) for r in stages.collect()] == [(1, "validate", "PASS"), (2, "train", "done"), (3, "marts", "done")]


def test_explanations_use_the_rows_that_training_left(spark, small_dir, monkeypatch):
    trained_model(spark, small_dir)
    monkeypatch.delattr(features, "stratified_split")
    assert monitoring.risk_score_explanations(spark, small_dir).count() % 13 == 0


def test_monitoring_parses_requests_once(spark, small_dir):
    report = monitoring.live_model_monitoring(spark, small_dir)
    assert not [f for f in report.inputFiles() if "score_requests.parquet" in f]  # scored records are stored, and read in their place


def test_curation_does_not_shuffle_full_claims(spark, data_root, scratch):
    folder, setting = f"{data_root}/sf0.001", "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)
    try:
        flagged = flagged_claims(load_claims(spark, folder), load_members(spark, folder), scratch)
        plan = flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert plan.count("SortMergeJoin") == 1  # only rows that share an id are compared with each other
