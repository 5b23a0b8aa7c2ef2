"""Helpers shared by the tests: DuckDB over the raw tables and row-set comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("members", "claims", "score_requests", "score_arrivals")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.hour == v.minute == v.second == 0:
        return v.date()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (1, str(v)) for v in row)


def assert_same_rows(spark_rows, ref_rows, tol=1e-6, ordered=False):
    """Equal rows (as multisets unless ``ordered``), floats within ``tol``."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in ref_rows]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y), f"width {len(x)} != {len(y)}"
        for u, w in zip(x, y):
            if isinstance(u, float) or isinstance(w, float):
                if u is None or w is None:
                    assert u is w, f"{x} != {y}"
                else:
                    assert math.isclose(float(u), float(w), rel_tol=1e-9, abs_tol=tol), f"{x} != {y}"
            else:
                assert u == w, f"{x} != {y}"


MEMBER_COLS = ("member_id string, age int, gender string, region string, plan_type string, "
               "chronic_conditions_count int, risk_score_baseline decimal(5,4), enrollment_date date")
CLAIM_COLS = ("claim_id string, member_id string, service_date string, discharge_date string, provider_id string, "
              "provider_name string, provider_specialty string, diagnosis_group string, procedure_group string, "
              "admission_type string, length_of_stay int, prior_ed_visits_6m int, medication_adherence decimal(4,3), "
              "followup_within_7d int, allowed_amount decimal(12,2), paid_amount decimal(12,2), readmitted_30d int")


# Builders of made-up rows for hand-built test cases.
def member_row(member_id="M000001", age=45, gender="F", region="West", plan="Gold", chronic=1, risk="0.2",
               enrolled=dt.date(2022, 1, 1)):
    return (member_id, age, gender, region, plan, chronic, None if risk is None else decimal.Decimal(risk), enrolled)


def claim_row(claim_id="C0000001", member_id="M000001", service="2024-01-10", discharge="2024-01-13",
              provider="P0001", name="Provider 001", specialty="Cardiology", diagnosis="Cardiology",
              procedure="Imaging", admission="Emergency", stay=3, ed=1, adherence="0.8", followup=1,
              allowed="4200", paid="3300", readmitted=0):
    d = decimal.Decimal
    return (claim_id, member_id, service, discharge, provider, name, specialty, diagnosis, procedure, admission,
            stay, ed, None if adherence is None else d(adherence), followup,
            None if allowed is None else d(allowed), None if paid is None else d(paid), readmitted)


def members_df(spark, rows):
    return spark.createDataFrame(rows, MEMBER_COLS)


def claims_df(spark, rows):
    return spark.createDataFrame(rows, CLAIM_COLS)
