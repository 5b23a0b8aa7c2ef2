"""Sketch-based views against exact brute-force values and their stated error bounds."""

import math

import pytest

from carelake.operators import approx, marts
from carelake.sources.tables import load_claims


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_members_within_five_percent(spark, data_root, folder):
    claims = load_claims(spark, f"{data_root}/{folder}")
    exact = {r["service_month"]: (r["total_claims"], r["unique_members"])
             for r in marts.utilization_monthly(claims).collect()}
    got = approx.approx_monthly_unique_members(claims).collect()
    assert {r["service_month"] for r in got} == set(exact)
    for r in got:
        claims_n, members_n = exact[r["service_month"]]
        assert r["claims"] == claims_n
        assert abs(r["approx_unique_members"] - members_n) <= 0.05 * members_n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_paid_percentiles_within_one_percent_of_rank(spark, data_root, folder):
    claims = load_claims(spark, f"{data_root}/{folder}")
    values = {}
    for r in claims.select("diagnosis_group", "paid_amount").collect():
        if r[0] is not None and r[1] is not None:
            values.setdefault(r[0], []).append(float(r[1]))
    got = approx.approx_paid_percentiles_by_diagnosis(claims).collect()
    assert {r["diagnosis_group"] for r in got} >= set(values)
    for r in got:
        vals = sorted(values.get(r["diagnosis_group"], []))
        n = len(vals)
        assert r["claims_with_paid"] == n
        if n == 0:
            assert r["p50_paid"] is None
            continue
        assert r["p50_paid"] <= r["p90_paid"] <= r["p99_paid"]
        for q, v in ((0.5, r["p50_paid"]), (0.9, r["p90_paid"]), (0.99, r["p99_paid"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
