"""Claims without identities, and stays described by the member's earlier ones."""

import datetime as dt
import hashlib
import hmac
from collections import Counter, defaultdict

import pytest

from carelake.functions.bands import age_band
from carelake.functions.dates import iso_date
from carelake.operators import episodes, features
from carelake.operators.release import deidentified_claims
from carelake.plans import retraining
from carelake.sources.files import read_table
from carelake.sources.tables import load_claims, load_members, typed_claims
from tests.helpers import assert_same_rows, claim_row, claims_df, member_row, members_df

SECRET = "made up for the test"


def keyed(purpose, value):
    return None if value is None else hmac.new(SECRET.encode(), f"{purpose}:{value}".encode(), hashlib.sha256).hexdigest()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_release_matches_a_plain_reading(spark, data_root, folder):
    claims, members = load_claims(spark, f"{data_root}/{folder}"), load_members(spark, f"{data_root}/{folder}")
    typed = typed_claims(claims).collect()
    records = defaultdict(set)
    for r in members.withColumn("band", age_band(members["age"])).collect():
        records[r["member_id"]].add(r)
    present = {r["member_id"] for r in typed} - {None}
    shown = {m: tuple(next(iter(records[m]))[c] for c in ("band", "gender", "region", "plan_type")) for m in present if len(records[m]) == 1}
    common = Counter(shown.values())
    expected = []
    for r in typed:
        m = r["member_id"]
        days = None if m is None else dt.timedelta(int(keyed("shift", m)[:12], 16) % 365 + 1)
        moved = [None if days is None or r[c] is None else r[c] - days for c in ("service_date", "discharge_date")]
        attributes = shown.get(m) if common[shown.get(m)] >= 11 else None
        expected.append((keyed("claim", r["claim_id"]), keyed("member", m), keyed("provider", r["provider_id"]), *moved, *(attributes or [None] * 4),
                         *[r[c] for c in ("provider_specialty", "diagnosis_group", "procedure_group", "admission_type", "length_of_stay",
                                          "followup_within_7d", "allowed_amount", "paid_amount", "readmitted_30d")]))
    assert_same_rows(deidentified_claims(claims, members, SECRET).collect(), expected)


def test_rare_attributes_are_hidden(spark):
    # Ten made-up members share all four attributes; the eleventh, whose gender is missing, has a copied record.
    members = [member_row(f"M{i}", gender=None) for i in range(10)]
    claims = [claim_row(f"C{i}", f"M{i}") for i in range(11)]
    shown = lambda rows: {r["plan_type"] for r in deidentified_claims(claims_df(spark, claims), members_df(spark, rows), SECRET).collect()}
    assert shown(members) == {None}
    assert shown([*members, member_row("M10", gender=None), member_row("M10", gender=None)]) == {"Gold"}
    assert shown([*members, member_row("M10", gender=None), member_row("M10", gender=None, chronic=2)]) == {None}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_a_plain_reading(spark, data_root, folder):
    claims = load_claims(spark, f"{data_root}/{folder}")
    held = defaultdict(list)
    for r in episodes.inpatient_episodes(claims).orderBy("member_id", "admitted_on").collect():
        before = held[r["member_id"]]
        again = bool(before) and (r["admitted_on"] - before[-1][1]).days <= 30
        before.append((r["admitted_on"], r["discharged_on"], again))
    expected = []
    for member, day in {(r["member_id"], r["service_date"]) for r in typed_claims(claims).collect()
                        if r["member_id"] is not None and r["service_date"] and r["discharge_date"] and r["discharge_date"] >= r["service_date"]}:
        earlier = [e for e in held[member] if e[1] < day]
        expected.append((member, day, len(earlier), sum((day - e[1]).days <= 180 for e in earlier), sum(e[2] for e in earlier),
                         sum((e[1] - e[0]).days for e in earlier), min(((day - e[1]).days for e in earlier), default=None)))
    assert any(r[4] for r in expected)
    assert_same_rows(episodes.stay_history_features(claims).collect(), expected)


def test_history_that_tells_the_label_improves_the_model(spark, small_dir):
    claims = load_claims(spark, small_dir)
    frame = features.readmission_training_frame(claims, load_members(spark, small_dir), keep=("member_id", "service_date")).cache()
    # A made-up history that gives away how the stays of a day ended.
    told = frame.groupBy("member_id", iso_date(frame["service_date"]).alias("service_date")).agg({"readmitted_30d": "avg"}).toDF("member_id", "service_date", "told")
    history = episodes.stay_history_features(claims).join(told, ["member_id", "service_date"]).withColumn("prior_readmissions", told["told"]).drop("told")
    found = {r["features"]: r["roc_auc"] for r in retraining.compare_with_history(frame, history).collect()}
    assert found["with_history"] > 0.95 > found["base"] > 0.6


def test_history_goes_through_claims_once(spark, small_dir):
    assert episodes.stay_history_features(load_claims(spark, small_dir))._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
