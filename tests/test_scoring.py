"""Request parsing and validation against a per-row Python reading of the request rules."""

import json
import math

import pytest
from pyspark.sql import functions as F

from carelake.functions.levels import CATEGORICAL_LEVELS, FEATURE_COLUMNS
from carelake.operators import model as M
from carelake.operators import scoring
from carelake.operators.features import readmission_training_frame
from carelake.plans.scoring import batch_score_requests, validated_requests
from carelake.sources.tables import load_claims, load_members, load_score_requests


def _bad(field, value):
    if value is None:
        return True
    if field in CATEGORICAL_LEVELS:
        return not (isinstance(value, str) and value in CATEGORICAL_LEVELS[field])
    if isinstance(value, bool) or not isinstance(value, (int, float, str)):
        return True
    try:
        x = float(value)
    except ValueError:
        return True
    if math.isnan(x):
        return True
    lo, hi = scoring.INTEGER_BOUNDS.get(field) or scoring.NUMBER_BOUNDS[field]
    if field in scoring.INTEGER_BOUNDS and x != math.floor(x):
        return True
    return (lo is not None and x < lo) or (hi is not None and x > hi)


def brute_force(rows):
    """(records, request-level reasons) from (request_id, route, body) rows, one per request id."""
    records, reasons = {}, {}
    for rid, route, body in rows:
        try:
            obj = json.loads(body)
        except ValueError:
            reasons[rid] = "malformed_body"
            continue
        if route == "predict" and isinstance(obj, dict):
            recs = [obj]
        elif route == "predict_batch" and isinstance(obj, dict) and isinstance(obj.get("records"), list) \
                and all(isinstance(r, dict) for r in obj["records"]):
            recs = obj["records"]
        else:
            reasons[rid] = "malformed_body"
            continue
        if not recs:
            reasons[rid] = "empty_batch"
        elif len(recs) > scoring.MAX_BATCH:
            reasons[rid] = "batch_too_large"
        else:
            for i, r in enumerate(recs):
                records[(rid, i)] = [f for f in FEATURE_COLUMNS if _bad(f, r.get(f))]
    return records, reasons


def spark_validation(requests):
    rows = scoring.request_validation(validated_requests(requests)).collect()
    return {(r["request_id"], r["record_index"]): list(r["errors"]) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_validation_matches_brute_force(spark, data_root, folder):
    requests = load_score_requests(spark, f"{data_root}/{folder}")
    distinct = {r["request_id"]: (r["request_id"], r["route"], r["body"]) for r in requests.collect()}
    expected, reasons = brute_force(distinct.values())
    assert spark_validation(requests) == expected
    summary = {r["reason"]: (r["requests"], r["records"])
               for r in scoring.request_rejection_summary(validated_requests(requests)).collect()}
    for reason in set(reasons.values()):
        assert summary[reason] == (sum(1 for v in reasons.values() if v == reason), 0)
    for field in FEATURE_COLUMNS:
        recs = [k for k, errs in expected.items() if field in errs]
        if recs:
            assert summary[field] == (len({k[0] for k in recs}), len(recs))


GOOD = {"plan_type": "Platinum", "provider_specialty": "Internal Medicine", "diagnosis_group": "Endocrinology",
        "admission_type": "Urgent", "age": 52, "chronic_conditions_count": 2, "risk_score_baseline": 0.35,
        "length_of_stay": 4, "prior_ed_visits_6m": 1, "medication_adherence": 0.88, "followup_within_7d": 1,
        "allowed_amount": 3100, "paid_amount": 2900}


def with_(**kw):
    r = dict(GOOD)
    for k, v in kw.items():
        if v is ...:
            r.pop(k)
        else:
            r[k] = v
    return r


def test_edge_bodies(spark):
    # Made-up request bodies exercising each rule once.
    bodies = [
        ("predict", json.dumps(GOOD)),
        ("predict", json.dumps(with_(age=68.0))),
        ("predict", json.dumps(with_(age="68"))),
        ("predict", json.dumps(with_(age=68.5))),
        ("predict", json.dumps(with_(plan_type=...))),
        ("predict", json.dumps(with_(extra_field=1))),
        ("predict", json.dumps(with_(paid_amount=99999))),
        ("predict", json.dumps(with_(admission_type=" Emergency"))),
        ("predict", json.dumps(GOOD)[:-7]),
        ("predict_batch", json.dumps({"records": []})),
        ("predict_batch", json.dumps({"records": [GOOD] * 501})),
        ("predict_batch", json.dumps({"records": [GOOD, with_(followup_within_7d=2)]})),
        ("predict", json.dumps([GOOD])),
        ("predict", "\n\t" + json.dumps(GOOD) + "\n"),
        ("predict_batch", json.dumps({"records": [GOOD, None]})),
    ]
    df = spark.createDataFrame([(i, None, route, b) for i, (route, b) in enumerate(bodies)],
                               "request_id bigint, received_at timestamp, route string, body string")
    got = spark_validation(df)
    expected, reasons = brute_force([(i, route, b) for i, (route, b) in enumerate(bodies)])
    assert got == expected
    assert got[(0, 0)] == [] and got[(1, 0)] == [] and got[(2, 0)] == [] and got[(5, 0)] == [] and got[(6, 0)] == []
    assert got[(3, 0)] == ["age"] and got[(4, 0)] == ["plan_type"] and got[(7, 0)] == ["admission_type"]
    assert got[(11, 1)] == ["followup_within_7d"]
    assert reasons == {8: "malformed_body", 9: "empty_batch", 10: "batch_too_large", 12: "malformed_body",
                       14: "malformed_body"}
    accepted = {r["request_id"] for r in validated_requests(df).where("accepted").collect()}
    assert accepted == {0, 1, 2, 5, 6, 13}


def test_batch_scoring_scores_accepted_requests_once(spark, small_dir, scratch):
    frame = readmission_training_frame(load_claims(spark, small_dir), load_members(spark, small_dir))
    M.save_model(M.fit_readmission_model(frame), f"{scratch}/model")
    requests = load_score_requests(spark, small_dir)
    doubled = requests.unionByName(requests)
    out = batch_score_requests(doubled, f"{scratch}/model", f"{scratch}/pred", f"{scratch}/quarantine")
    rows = out.collect()
    validated = validated_requests(requests)
    n_accepted_records = scoring.accepted_records(validated).count()
    assert len(rows) == n_accepted_records == len({(r["request_id"], r["record_index"]) for r in rows})
    for r in rows:
        p = r["risk_probability"]
        assert 0 <= p <= 1 and r["model_version"] == "1.0.0"
        assert r["risk_bucket"] == ("low" if p < 0.3 else "medium" if p < 0.6 else "high") or abs(p - 0.3) < 1e-4 \
            or abs(p - 0.6) < 1e-4
    rejected = spark.read.parquet(f"{scratch}/quarantine")
    assert rejected.count() == validated.where("not accepted").count()
    again = batch_score_requests(requests, f"{scratch}/model", f"{scratch}/pred2", f"{scratch}/q2")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_request_volume_counts(spark, odd_dir):
    requests = load_score_requests(spark, odd_dir)
    rows = scoring.score_request_volume(validated_requests(requests)).collect()
    distinct = {r["request_id"]: r for r in requests.collect()}
    assert sum(r["requests"] for r in rows) == len(distinct)
    expected_records, reasons = brute_force((r["request_id"], r["route"], r["body"]) for r in distinct.values())
    assert sum(r["records"] for r in rows) == len(expected_records)
    bad = set(reasons) | {rid for (rid, _), errs in expected_records.items() if errs}
    assert sum(r["rejected"] for r in rows) == len(bad)


def test_fail_mode_stops_before_predictions(spark, small_dir, scratch):
    frame = readmission_training_frame(load_claims(spark, small_dir), load_members(spark, small_dir))
    M.save_model(M.fit_readmission_model(frame), f"{scratch}/model")
    requests = load_score_requests(spark, small_dir)
    with pytest.raises(ValueError, match="rejected"):
        batch_score_requests(requests, f"{scratch}/model", f"{scratch}/pred", f"{scratch}/q", on_invalid="fail")
    assert not __import__("os").path.exists(f"{scratch}/pred")
    accepted_only = validated_requests(requests).where("accepted").select("request_id", "received_at", "route", "body")
    out = batch_score_requests(accepted_only, f"{scratch}/model", f"{scratch}/pred", f"{scratch}/q2", on_invalid="fail")
    assert out.count() == scoring.accepted_records(validated_requests(requests)).count()


def test_bodies_must_hold_one_json_document_with_numbers(spark):
    # A made-up record; each variant breaks one rule.
    record = ('{"age": 70, "chronic_conditions_count": 1, "risk_score_baseline": 0.2, "length_of_stay": 3, "prior_ed_visits_6m": 0, '
              '"medication_adherence": 0.9, "allowed_amount": 10, "paid_amount": 5, "followup_within_7d": 1, "admission_type": "Urgent", '
              '"diagnosis_group": "Oncology", "provider_specialty": "Oncology", "plan_type": "Gold"}')
    bodies = [record, record.replace('"', "'"), record + record, record + " junk}", record.replace("70", '"68d"'), record.replace("70", '"68"')]
    requests = spark.createDataFrame([(i, "predict", b) for i, b in enumerate(bodies)], "request_id long, route string, body string")
    parsed = scoring.parse_requests(requests)
    assert {r["request_id"] for r in parsed.where("request_error = 'malformed_body'").collect()} == {1, 2, 3}
    wrong = {r["request_id"]: r["e"] for r in parsed.where("request_error is null").select(
        "request_id", scoring.record_errors(F.col("records")[0]).alias("e")).collect()}
    assert "age" not in wrong[0] and "age" in wrong[4] and "age" not in wrong[5]
