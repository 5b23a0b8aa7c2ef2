"""Episodes and provider flags against a plain Python reading; live monitoring on hand-worked rows."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from carelake.operators import monitoring
from carelake.operators.episodes import inpatient_episodes
from carelake.sources.tables import load_claims, typed_claims
from tests.helpers import assert_same_rows, claim_row, claims_df


def merged(rows):
    stays = defaultdict(list)
    for r in rows:
        if r.member_id is not None and r.service_date and r.discharge_date and r.discharge_date >= r.service_date:
            stays[r.member_id].append(r)
    for member, mine in stays.items():
        found = []
        for r in sorted(mine, key=lambda r: r.service_date):
            if found and r.service_date <= found[-1][1]:
                found[-1][1] = max(found[-1][1], r.discharge_date)
                found[-1][2].append(r)
            else:
                found.append([r.service_date, r.discharge_date, [r]])
        for i, (start, end, held) in enumerate(found):
            gap = (found[i + 1][0] - end).days if i + 1 < len(found) else None
            labels = [r.readmitted_30d for r in held if r.discharge_date == end and r.readmitted_30d in (0, 1)]
            yield (member, start, end, len({r.claim_id for r in held} - {None}), gap,
                   int(gap is not None and gap <= 30), max(labels, default=None))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_episodes_match_a_plain_reading(spark, data_root, folder):
    claims = load_claims(spark, f"{data_root}/{folder}")
    assert_same_rows(inpatient_episodes(claims).collect(), list(merged(typed_claims(claims).collect())))


def test_episodes_link_through_a_longer_stay(spark):
    # Made-up stays: the second lies within the first, the third starts on the first's last day.
    days = [("2024-01-01", "2024-01-10"), ("2024-01-02", "2024-01-03"), ("2024-01-10", "2024-01-12"), ("2024-02-11", "2024-02-11")]
    claims = claims_df(spark, [claim_row(f"C{i}", service=a, discharge=b) for i, (a, b) in enumerate(days * 2)])
    rows = sorted(inpatient_episodes(claims).collect())
    assert [(r.claims, r.days_to_next, r.readmitted_30d) for r in rows] == [(6, 30, 1), (2, None, 0)]
    assert rows[0].discharged_on == dt.date(2024, 1, 12)


def test_provider_flags_match_a_plain_reading(spark, data_root):
    claims = load_claims(spark, f"{data_root}/sf0.01")
    months = defaultdict(lambda: defaultdict(list))
    for r in typed_claims(claims).collect():
        if r.provider_id is not None and r.service_date and r.readmitted_30d in (0, 1):
            months[r.provider_id][f"{r.service_date:%Y-%m}"].append(r.readmitted_30d)
    expected = []
    for provider, by_month in months.items():
        earlier = []
        for month, labels in sorted(by_month.items()):
            if len(earlier) >= 30:
                p, rate = sum(earlier) / len(earlier), sum(labels) / len(labels)
                if abs(rate - p) > 3 * math.sqrt(p * (1 - p) / len(labels)) + 1e-9:
                    expected.append((provider, month, len(labels), rate * 100, p * 100, "high" if rate > p else "low"))
            earlier += labels
    assert expected
    assert_same_rows(monitoring.provider_outlier_flags(claims).collect(), expected)


def test_live_monitoring_takes_the_last_outcome(spark):
    # Made-up scores and reports: record (1, 0) is corrected later, (2, 0) has no usable report, call 9 is unknown.
    at = dt.datetime(2025, 3, 1)
    scored = spark.createDataFrame([(1, 0, "2025-01", 0.8), (1, 1, "2025-01", 0.4), (3, 0, "2025-01", 0.4), (2, 0, "2025-02", 0.5)],
                                   "request_id long, record_index int, month string, _p double")
    outcomes = spark.createDataFrame(
        [(1, 1, 0, at, 0), (2, 1, 0, at + dt.timedelta(1), 1), (3, 1, 1, at, 0), (4, 3, 0, at, 0), (5, 3, 0, at, 1),
         (6, 2, 0, at, 2), (7, 2, 0, at, None), (8, 9, 0, at, 1)],
        "outcome_id long, request_id long, record_index int, reported_at timestamp, readmitted_30d int")
    rows = monitoring.live_model_monitoring(scored, outcomes).collect()
    assert_same_rows(rows, [("2025-01", 3, 3, 2 / 3, 1.6 / 3, 0.75), ("2025-02", 1, 0, None, None, None)])
