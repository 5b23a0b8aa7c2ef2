"""Readmission alerts from a stream of claims equal those from the whole table, whatever the order of arrival."""

import datetime as dt
import os

import pytest

from carelake.plans import streaming
from carelake.streaming import alerts
from tests.helpers import assert_same_rows, claim_row, claims_df, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_match_their_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = streaming.streaming_readmission_alerts(spark, path).collect()
    assert rows
    assert_same_rows(rows, duck(path).sql(alerts.STREAMING_READMISSION_ALERTS_SQL).fetchall())


def test_late_rows_raise_and_move_alerts(spark, scratch):
    # Made-up stays in three deliveries: the last ones carry earlier dates, and one row comes again.
    source = f"{scratch}/in"

    def arrive(*days):
        rows = [claim_row(f"C{a}", service=a, discharge=b) for a, b in days]
        claims_df(spark, rows).coalesce(1).write.mode("append").parquet(source)
        found = alerts.streaming_readmission_alerts(spark, source, None, f"{scratch}/work", max_files_per_trigger=1)
        return sorted((r["admitted_on"].isoformat(), r["previous_discharge"].isoformat(), r["days_since_discharge"]) for r in found.collect())

    assert arrive(("2024-03-01", "2024-03-05"), ("2024-03-05", "2024-03-06")) == []  # a transfer raises none
    assert arrive(("2024-02-01", "2024-02-02")) == [("2024-03-01", "2024-02-02", 28)]
    expected = [("2024-02-20", "2024-02-02", 18), ("2024-03-01", "2024-02-25", 5), ("2024-03-05", "2024-02-25", 9)]
    assert arrive(("2024-02-20", "2024-02-25"), ("2024-02-01", "2024-02-02"), ("2024-01-01", "2024-01-01")) == expected
    assert dt.date(2024, 2, 1) - dt.date(2024, 1, 1) == dt.timedelta(31)  # one day too many for an alert
    assert arrive() == expected
    stored = spark.read.parquet(f"{scratch}/work/generation-0/alerts").drop("batch_id")
    assert stored.count() == stored.distinct().count() == 4  # each alert once, and again only when it moves
    assert not os.path.exists(f"{scratch}/work/generation-0/checkpoint/state")  # stays are in a table, not in the stream's memory
