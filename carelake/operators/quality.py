"""Data-quality checks on the raw member and claim tables.

The ten report checks run as three aggregations: one pass over members
grouped by member_id, one over claims grouped by claim_id (duplicates and
row-level violations together) and one anti-join of the claims' member ids
against the roster for referential integrity.  Grouping by the id first
lets Spark combine map-side, so a repeated id never piles up in one task.

A null fails a check, an empty table passes, and nothing raises on bad
values (dates are parsed with ``try_to_date``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import sqltext as S
from carelake.functions.dates import iso_date, utc
from carelake.functions.levels import ADMISSION_TYPES, DIAGNOSIS_GROUPS
from carelake.sources.schemas import (
    CLAIMS_DATE_COLUMNS,
    CLAIMS_LENGTH_LIMITS,
    CLAIMS_SCHEMA,
    MEMBERS_LENGTH_LIMITS,
    MEMBERS_SCHEMA,
)

# The ten report checks, in report order, with what each one's violations count.
CHECKS = (
    (1, "members_unique_member_id", "roster rows lack an id or repeat one"),
    (2, "claims_unique_claim_id", "claim rows lack an id or repeat one"),
    (3, "no_missing_values", "cells are empty in the two tables"),
    (4, "claims_member_fk_integrity", "claim rows name nobody on the roster"),
    (5, "member_age_in_range", "roster rows have no age from 18 to 100"),
    (6, "financial_amount_logic", "claim rows lack an amount, or pay less than nothing or more than allowed"),
    (7, "date_order_valid", "claim rows lack a valid date or end before they start"),
    (8, "admission_type_valid", f"claim rows have an admission type other than {', '.join(ADMISSION_TYPES)}"),
    (9, "diagnosis_group_valid", f"claim rows have a diagnosis group other than {', '.join(DIAGNOSIS_GROUPS)}"),
    (10, "readmitted_30d_binary", "claim rows have a label other than 0 or 1"),
)
CHECK_NAMES = {order: name for order, name, _ in CHECKS}
CLAIMS_CHECK_ORDERS = (2, 4, 6, 7, 8, 9, 10)


# -- row-level violation predicates (true means the row fails) ---------------

def age_out_of_range() -> Column:
    return ~F.coalesce(F.col("age").between(18, 100), F.lit(False))


def amount_logic_broken() -> Column:
    paid, allowed = F.col("paid_amount"), F.col("allowed_amount")
    return paid.isNull() | allowed.isNull() | (paid < 0) | (paid > allowed)


def date_order_broken() -> Column:
    sd, dd = iso_date(F.col("service_date")), iso_date(F.col("discharge_date"))
    return sd.isNull() | dd.isNull() | (dd < sd)


def admission_type_invalid() -> Column:
    return ~F.coalesce(F.col("admission_type").isin(*ADMISSION_TYPES), F.lit(False))


def diagnosis_group_invalid() -> Column:
    return ~F.coalesce(F.col("diagnosis_group").isin(*DIAGNOSIS_GROUPS), F.lit(False))


def label_not_binary() -> Column:
    return ~F.coalesce(F.col("readmitted_30d").isin(0, 1), F.lit(False))


CLAIM_ROW_CHECKS = {
    6: amount_logic_broken,
    7: date_order_broken,
    8: admission_type_invalid,
    9: diagnosis_group_invalid,
    10: label_not_binary,
}


def _null_cells(columns) -> Column:
    return sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))


def _flag_sum(pred: Column, alias: str) -> Column:
    return F.sum(pred.cast("int")).alias(alias)


# -- aggregated summaries ----------------------------------------------------

def _summary(df: DataFrame, key: str, rows: str, ids: str, nulls: str, checks: dict[str, Column]) -> DataFrame:
    """One row: rows, distinct non-null ids, null cells, and the rows that fail each check.

    Row checks are summed in place; only the ids are shuffled, to count the distinct ones.
    """
    total = lambda x: F.coalesce(F.sum(x), F.lit(0)).cast("bigint")
    counted = df.agg(
        F.count(F.lit(1)).alias(rows), total(_null_cells(df.columns)).alias(nulls),
        *[total(bad.cast("int")).alias(name) for name, bad in checks.items()],
    )
    return _one_row_join(counted, df.agg(F.count_distinct(key).alias(ids)))


def members_summary(members: DataFrame) -> DataFrame:
    """One row: rows, distinct non-null ids, null cells, ages out of range."""
    return _summary(members.select(MEMBERS_SCHEMA.fieldNames()), "member_id", "m_rows", "m_ids", "m_nulls", {"m_age_bad": age_out_of_range()})


def claims_summary(claims: DataFrame) -> DataFrame:
    """One row: rows, distinct non-null ids, null cells, and each row-level check's failures."""
    checks = {f"c_bad{order}": pred() for order, pred in CLAIM_ROW_CHECKS.items()}
    return _summary(claims.select(CLAIMS_SCHEMA.fieldNames()), "claim_id", "c_rows", "c_ids", "c_nulls", checks)


def member_keys(members: DataFrame) -> DataFrame:
    """Distinct member ids of the roster, null included when present."""
    return members.select(F.col("member_id").alias("_mk")).distinct()


def orphan_claims(claims: DataFrame, members: DataFrame) -> DataFrame:
    """One row: claims whose member_id equals no roster id (null matches only null)."""
    per_member = claims.groupBy("member_id").agg(F.count(F.lit(1)).alias("_n"))
    keys = member_keys(members)
    orphans = per_member.join(keys, per_member["member_id"].eqNullSafe(keys["_mk"]), "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphans"))


def _one_row_join(*frames: DataFrame) -> DataFrame:
    # Each frame is a single global aggregate; joining on a constant pairs their rows.
    out = frames[0].withColumn("_k", F.lit(1))
    for f in frames[1:]:
        out = out.join(f.withColumn("_k", F.lit(1)), "_k")
    return out.drop("_k")


def check_results(members: DataFrame, claims: DataFrame) -> DataFrame:
    """Ten rows: check_order, name, passed, violations, details, plus both row counts."""
    s = _one_row_join(members_summary(members), claims_summary(claims), orphan_claims(claims, members))
    violations = {
        1: F.col("m_rows") - F.col("m_ids"),
        2: F.col("c_rows") - F.col("c_ids"),
        3: F.col("m_nulls") + F.col("c_nulls"),
        4: F.col("orphans"),
        5: F.col("m_age_bad"),
        **{o: F.col(f"c_bad{o}") for o in CLAIM_ROW_CHECKS},
    }
    rows = []
    for order, name, details in CHECKS:
        v = violations[order].cast("bigint")
        text = F.concat(v.cast("string"), F.lit(f" {details}"))
        rows.append(
            F.struct(
                F.lit(order).alias("check_order"),
                F.lit(name).alias("name"),
                (v == 0).alias("passed"),
                v.alias("violations"),
                text.alias("details"),
                F.col("m_rows").alias("members_rows"),
                F.col("c_rows").alias("claims_rows"),
            )
        )
    return s.select(F.inline(F.array(*rows)))


def data_quality_checks(members: DataFrame, claims: DataFrame) -> DataFrame:
    """The ten checks: check_order, name, passed, violations."""
    return check_results(members, claims).select("check_order", "name", "passed", "violations").orderBy("check_order")


def quality_report(checks: DataFrame) -> DataFrame:
    """One nested row shaped like the JSON quality report, from ``check_results``."""
    entry = F.struct("check_order", "name", "passed", "details")
    agg = checks.agg(
        utc(F.current_timestamp()).alias("_now"),
        F.max("members_rows").alias("_mr"),
        F.max("claims_rows").alias("_cr"),
        F.sort_array(F.collect_list(entry)).alias("_checks"),
        F.sum((~F.col("passed")).cast("int")).alias("_failed"),
        F.count(F.lit(1)).alias("_total"),
    )
    return agg.select(
        F.date_format("_now", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("generated_at_utc"),
        F.struct(F.col("_mr").alias("members"), F.col("_cr").alias("claims")).alias("row_counts"),
        F.transform("_checks", lambda c: F.struct(c["name"].alias("name"), c["passed"].alias("passed"),
                                                  c["details"].alias("details"))).alias("checks"),
        F.struct(
            F.when(F.col("_failed") == 0, "PASS").otherwise("FAIL").alias("status"),
            (F.col("_total") - F.col("_failed")).cast("int").alias("passed_checks"),
            F.col("_failed").cast("int").alias("failed_checks"),
        ).alias("summary"),
    )


# -- detail views -------------------------------------------------------------

def column_null_profile(members: DataFrame, claims: DataFrame) -> DataFrame:
    """Null count per column of both raw tables (25 rows), with each table's row count."""

    def profile(df: DataFrame, table: str, columns) -> DataFrame:
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
        rows = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                         F.col(f"_n{i}").cast("bigint").alias("null_count"),
                         F.col("_rows").cast("bigint").alias("row_count"))
                for i, c in enumerate(columns)]
        return agg.select(F.inline(F.array(*rows)))

    return profile(members, "members", MEMBERS_SCHEMA.fieldNames()).unionByName(
        profile(claims, "claims", CLAIMS_SCHEMA.fieldNames())
    )


def schema_constraints(members: DataFrame, claims: DataFrame) -> DataFrame:
    """Values against the declared limits: 12 text lengths and 2 date columns (14 rows)."""

    def lengths(df: DataFrame, table: str, limits, dates=()) -> DataFrame:
        aggs = [F.count_if(F.length(F.col(c)) > n).alias(f"_l{i}") for i, (c, n) in enumerate(limits)]
        aggs += [F.count_if(F.col(c).isNotNull() & iso_date(F.col(c)).isNull()).alias(f"_d{i}")
                 for i, c in enumerate(dates)]
        agg = df.agg(*aggs)
        rows = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                         F.lit(n).cast("int").alias("max_length"), F.col(f"_l{i}").cast("bigint").alias("violations"))
                for i, (c, n) in enumerate(limits)]
        rows += [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                          F.lit(None).cast("int").alias("max_length"), F.col(f"_d{i}").cast("bigint").alias("violations"))
                 for i, c in enumerate(dates)]
        return agg.select(F.inline(F.array(*rows)))

    out = lengths(members, "members", MEMBERS_LENGTH_LIMITS).unionByName(
        lengths(claims, "claims", CLAIMS_LENGTH_LIMITS, CLAIMS_DATE_COLUMNS)
    )
    return out.withColumn("passed", F.col("violations") == 0)


def duplicated_ids(df: DataFrame, key: str) -> DataFrame:
    """Ids that occur in more than one row."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
            .where(F.col("_copies") > 1).select(key, F.lit(True).alias("_repeated")))


def unknown_members(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct member ids of claims that the roster lacks (null matches only null)."""
    used = claims.select(F.col("member_id").alias("_unknown")).distinct()
    keys = member_keys(members)
    return used.join(keys, used["_unknown"].eqNullSafe(keys["_mk"]), "left_anti").withColumn("_orphan", F.lit(True))


def flag_claims(claims: DataFrame, repeated: DataFrame, unknown: DataFrame) -> DataFrame:
    """Claims rows with ``failed_checks``: names of the row-level checks each row fails.

    ``repeated`` has the claim ids of several rows (`duplicated_ids`) and
    ``unknown`` the ids of `unknown_members`.  Both are found from ids alone and
    are few on sound data, so the full rows are joined to short tables.
    """
    flagged = (claims.join(repeated, "claim_id", "left")
               .join(unknown, F.col("member_id").eqNullSafe(F.col("_unknown")), "left"))
    preds = {
        2: F.col("claim_id").isNull() | F.coalesce(F.col("_repeated"), F.lit(False)),
        4: F.coalesce(F.col("_orphan"), F.lit(False)),
        **{o: p() for o, p in CLAIM_ROW_CHECKS.items()},
    }
    names = F.array_compact(F.array(*[F.when(preds[o], F.lit(CHECK_NAMES[o])) for o in CLAIMS_CHECK_ORDERS]))
    return flagged.select(*CLAIMS_SCHEMA.fieldNames(), names.alias("failed_checks"))


def claims_violation_rows(flagged: DataFrame) -> DataFrame:
    """One row per (claims row, failed check): claim_id, member_id, check_name, other columns."""
    return flagged.select(*CLAIMS_SCHEMA.fieldNames(), F.explode("failed_checks").alias("check_name"))


def members_violation_rows(members: DataFrame) -> DataFrame:
    """One row per (members row, failed member check): member_id, age, check_name."""
    dup = duplicated_ids(members, "member_id")
    flagged = members.join(dup, "member_id", "left")
    unique_bad = F.col("member_id").isNull() | F.coalesce(F.col("_repeated"), F.lit(False))
    names = F.array_compact(F.array(
        F.when(unique_bad, F.lit(CHECK_NAMES[1])),
        F.when(age_out_of_range(), F.lit(CHECK_NAMES[5])),
    ))
    return flagged.select("member_id", "age", F.explode(names).alias("check_name"))


def duplicate_claim_ids(claims: DataFrame) -> DataFrame:
    """Claim ids on two or more rows: copies, and versions (distinct whole rows, null = null).

    Repeated ids are found from the ids alone; only their rows are then
    grouped by all columns, so the full rows of unique claims never shuffle.
    """
    repeated = duplicated_ids(claims, "claim_id").select("claim_id")
    rows = claims.join(repeated, "claim_id", "left_semi")
    versions = rows.groupBy(*CLAIMS_SCHEMA.fieldNames()).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("claim_id")
            .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") >= 2)
            .orderBy("claim_id"))


def provider_identity_conflicts(claims: DataFrame) -> DataFrame:
    """Providers whose claims carry more than one name or specialty."""
    combos = (claims.where(F.col("provider_id").isNotNull())
              .groupBy("provider_id", "provider_name", "provider_specialty")
              .agg(F.count(F.lit(1)).alias("_n")))
    return (combos.groupBy("provider_id")
            .agg(F.count_distinct("provider_name").alias("names"),
                 F.count_distinct("provider_specialty").alias("specialties"),
                 F.sum("_n").cast("bigint").alias("claims"))
            .where((F.col("names") > 1) | (F.col("specialties") > 1))
            .orderBy("provider_id"))


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results over the raw tables, used by the tests.

_SD, _DD = S.iso_date("service_date"), S.iso_date("discharge_date")
_ADM = "('Emergency', 'Urgent', 'Elective')"
_DX = "('Cardiology', 'Pulmonology', 'Orthopedics', 'Oncology', 'Endocrinology', 'Nephrology')"
_MEMBER_NULLS = " + ".join(f"CAST({c} IS NULL AS INT)" for c in MEMBERS_SCHEMA.fieldNames())
_CLAIM_NULLS = " + ".join(f"CAST({c} IS NULL AS INT)" for c in CLAIMS_SCHEMA.fieldNames())
_CLAIM_PREDS = {
    6: "(paid_amount IS NULL OR allowed_amount IS NULL OR paid_amount < 0 OR paid_amount > allowed_amount)",
    7: f"({_SD} IS NULL OR {_DD} IS NULL OR {_DD} < {_SD})",
    8: f"NOT coalesce(admission_type IN {_ADM}, false)",
    9: f"NOT coalesce(diagnosis_group IN {_DX}, false)",
    10: "NOT coalesce(readmitted_30d IN (0, 1), false)",
}

DATA_QUALITY_REPORT_SQL = f"""
WITH v AS (
    SELECT 1 AS check_order, 'members_unique_member_id' AS name,
           (SELECT count(*) - count(DISTINCT member_id) FROM members) AS violations
    UNION ALL SELECT 2, 'claims_unique_claim_id', (SELECT count(*) - count(DISTINCT claim_id) FROM claims)
    UNION ALL SELECT 3, 'no_missing_values',
           (SELECT coalesce(sum({_MEMBER_NULLS}), 0) FROM members) + (SELECT coalesce(sum({_CLAIM_NULLS}), 0) FROM claims)
    UNION ALL SELECT 4, 'claims_member_fk_integrity',
           (SELECT count(*) FROM claims c WHERE NOT EXISTS
               (SELECT 1 FROM members m WHERE m.member_id IS NOT DISTINCT FROM c.member_id))
    UNION ALL SELECT 5, 'member_age_in_range',
           (SELECT count(*) FROM members WHERE NOT coalesce(age BETWEEN 18 AND 100, false))
    UNION ALL SELECT 6, 'financial_amount_logic', (SELECT count(*) FROM claims WHERE {_CLAIM_PREDS[6]})
    UNION ALL SELECT 7, 'date_order_valid', (SELECT count(*) FROM claims WHERE {_CLAIM_PREDS[7]})
    UNION ALL SELECT 8, 'admission_type_valid', (SELECT count(*) FROM claims WHERE {_CLAIM_PREDS[8]})
    UNION ALL SELECT 9, 'diagnosis_group_valid', (SELECT count(*) FROM claims WHERE {_CLAIM_PREDS[9]})
    UNION ALL SELECT 10, 'readmitted_30d_binary', (SELECT count(*) FROM claims WHERE {_CLAIM_PREDS[10]})
)
SELECT check_order, name, violations = 0 AS passed, CAST(violations AS BIGINT) AS violations
FROM v ORDER BY check_order
"""

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    [f"SELECT 'members' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS null_count, "
     f"count(*) AS row_count FROM members" for c in MEMBERS_SCHEMA.fieldNames()]
    + [f"SELECT 'claims', '{c}', count(*) - count({c}), count(*) FROM claims" for c in CLAIMS_SCHEMA.fieldNames()]
)

SCHEMA_CONSTRAINTS_SQL = " UNION ALL ".join(
    [f"SELECT 'members' AS table_name, '{c}' AS column_name, {n} AS max_length, "
     f"count(*) FILTER (WHERE length({c}) > {n}) AS violations, "
     f"count(*) FILTER (WHERE length({c}) > {n}) = 0 AS passed FROM members" for c, n in MEMBERS_LENGTH_LIMITS]
    + [f"SELECT 'claims', '{c}', {n}, count(*) FILTER (WHERE length({c}) > {n}), "
       f"count(*) FILTER (WHERE length({c}) > {n}) = 0 FROM claims" for c, n in CLAIMS_LENGTH_LIMITS]
    + [f"SELECT 'claims', '{c}', NULL, count(*) FILTER (WHERE {c} IS NOT NULL AND {S.iso_date(c)} IS NULL), "
       f"count(*) FILTER (WHERE {c} IS NOT NULL AND {S.iso_date(c)} IS NULL) = 0 FROM claims"
       for c in CLAIMS_DATE_COLUMNS]
)

CLAIMS_VIOLATION_ROWS_SQL = f"""
WITH c AS (
    SELECT c.*,
           c.claim_id IS NULL OR count(*) OVER (PARTITION BY c.claim_id) > 1 AS bad2,
           NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id IS NOT DISTINCT FROM c.member_id) AS bad4
    FROM claims c
)
SELECT claim_id, member_id, 'claims_unique_claim_id' AS check_name FROM c WHERE bad2
UNION ALL SELECT claim_id, member_id, 'claims_member_fk_integrity' FROM c WHERE bad4
UNION ALL SELECT claim_id, member_id, 'financial_amount_logic' FROM c WHERE {_CLAIM_PREDS[6]}
UNION ALL SELECT claim_id, member_id, 'date_order_valid' FROM c WHERE {_CLAIM_PREDS[7]}
UNION ALL SELECT claim_id, member_id, 'admission_type_valid' FROM c WHERE {_CLAIM_PREDS[8]}
UNION ALL SELECT claim_id, member_id, 'diagnosis_group_valid' FROM c WHERE {_CLAIM_PREDS[9]}
UNION ALL SELECT claim_id, member_id, 'readmitted_30d_binary' FROM c WHERE {_CLAIM_PREDS[10]}
"""

MEMBERS_VIOLATION_ROWS_SQL = """
WITH m AS (
    SELECT member_id, age,
           member_id IS NULL OR count(*) OVER (PARTITION BY member_id) > 1 AS bad1
    FROM members
)
SELECT member_id, age, 'members_unique_member_id' AS check_name FROM m WHERE bad1
UNION ALL SELECT member_id, age, 'member_age_in_range' FROM m WHERE NOT coalesce(age BETWEEN 18 AND 100, false)
"""

DUPLICATE_CLAIM_IDS_SQL = """
SELECT claim_id, count(*) AS copies,
       count(DISTINCT (claim_id, member_id, service_date, discharge_date, provider_id, provider_name,
             provider_specialty, diagnosis_group, procedure_group, admission_type, length_of_stay,
             prior_ed_visits_6m, medication_adherence, followup_within_7d, allowed_amount, paid_amount,
             readmitted_30d)) AS versions
FROM claims
WHERE claim_id IS NOT NULL
GROUP BY claim_id
HAVING count(*) >= 2
ORDER BY claim_id
"""

PROVIDER_IDENTITY_CONFLICTS_SQL = """
SELECT provider_id, count(DISTINCT provider_name) AS names, count(DISTINCT provider_specialty) AS specialties,
       count(*) AS claims
FROM claims
WHERE provider_id IS NOT NULL
GROUP BY provider_id
HAVING count(DISTINCT provider_name) > 1 OR count(DISTINCT provider_specialty) > 1
ORDER BY provider_id
"""
