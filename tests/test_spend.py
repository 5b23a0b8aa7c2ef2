"""Overlapping stays, spend growth and cost per member and month against their SQL, and on hand-worked rows."""

import datetime as dt
from decimal import Decimal

import pytest

from carelake.operators import overlaps, spend
from carelake.plans import spend as jobs
from tests.helpers import assert_same_rows, claim_row, claims_df, duck, member_row, members_df


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.overlapping_stay_review, overlaps.OVERLAPPING_STAY_REVIEW_SQL),
    (jobs.spend_growth_segments, spend.SPEND_GROWTH_SEGMENTS_SQL),
    (jobs.member_month_costs, spend.MEMBER_MONTH_COSTS_SQL),
])
def test_jobs_match_their_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    rows = job(spark, path).collect()
    assert rows
    assert_same_rows(rows, duck(path).sql(sql).fetchall())


def test_pairs_of_claims_that_share_nights(spark):
    # Made-up stays: B lies within the long A, C begins on the day A ends, D has no night, E begins with A.
    rows = [
        claim_row("A", service="2024-01-01", discharge="2024-03-01", paid="900"),
        claim_row("B", service="2024-02-10", discharge="2024-02-12", paid="-5"),
        claim_row("B", service="2024-02-10", discharge="2024-02-13", paid=None),  # another version of B
        claim_row("C", service="2024-03-01", discharge="2024-03-04"),
        claim_row("D", service="2024-02-11", discharge="2024-02-11"),
        claim_row("E", service="2024-01-01", discharge="2024-01-02", paid=None),
        claim_row("F", member_id="M2", service="2024-01-01", discharge="2024-03-01"),
        claim_row("G", member_id=None), claim_row(None), claim_row("H", discharge="2024-02-30"),
    ]
    found = sorted(tuple(r) for r in overlaps.overlapping_stay_review(claims_df(spark, rows * 2)).collect())
    assert found == [("M000001", "A", "B", 3, Decimal("-5.00")), ("M000001", "A", "E", 1, Decimal("900.00"))]


def test_growth_is_the_same_over_each_attribute(spark, small_dir):
    totals = {}
    for r in jobs.spend_growth_segments(spark, small_dir).collect():
        key = (r["attribute_1"], r["attribute_2"])
        totals[key] = totals.get(key, 0) + r["growth"]
    assert len(totals) == 15 and max(totals.values()) - min(totals.values()) < 1e-3


def test_member_months_follow_the_latest_record(spark):
    # A made-up member who changes plan in March, with a second record of the same day, and one who joins after the claims.
    members = members_df(spark, [
        member_row("A", plan="Gold", enrolled=dt.date(2024, 1, 31)), member_row("A", plan="Silver", enrolled=dt.date(2024, 3, 2)),
        member_row("A", plan=None, enrolled=dt.date(2024, 3, 2)), member_row("B", plan="Gold", enrolled=dt.date(2024, 5, 1)), member_row("C", enrolled=None)])
    claims = claims_df(spark, [
        claim_row("1", "A", service="2024-01-02", paid="10"), claim_row("2", "A", service="2024-03-01", paid="20"), claim_row(None, "A", service="2024-03-01", paid="1"),
        claim_row("3", "B", service="2024-02-01", paid="40"), claim_row("4", "C", service="2023-12-01")])
    rows = spend.member_month_costs(members, claims).collect()
    assert_same_rows(rows, [("2024-01", "Gold", 1, 1, 10.0, 10.0, 1000.0), ("2024-02", "Gold", 1, 0, 0.0, 0.0, 0.0), ("2024-03", "Silver", 1, 1, 21.0, 21.0, 1000.0)])


def test_empty_tables(spark):
    none = claims_df(spark, [])
    assert not overlaps.overlapping_stay_review(none).collect()
    assert not spend.spend_growth_segments(none).collect()
    assert not spend.member_month_costs(members_df(spark, [member_row()]), none).collect()
