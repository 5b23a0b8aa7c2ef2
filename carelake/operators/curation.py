"""Repair of raw members and claims, and the reasons that keep a row out of the curated tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carelake.functions.levels import (
    ADMISSION_TYPES,
    DIAGNOSIS_GROUPS,
    GENDERS,
    PLAN_TYPES,
    PROCEDURE_GROUPS,
    REGIONS,
    SPECIALTIES,
)
from carelake.operators.quality import CHECK_NAMES, CLAIM_ROW_CHECKS, age_out_of_range, duplicated_ids
from carelake.sources.files import stored_keys

#: Columns whose values come from a list.
LEVELS = {
    "gender": GENDERS, "region": REGIONS, "plan_type": PLAN_TYPES, "provider_specialty": SPECIALTIES,
    "diagnosis_group": DIAGNOSIS_GROUPS, "procedure_group": PROCEDURE_GROUPS, "admission_type": ADMISSION_TYPES,
}
REASONS = "reasons"
#: Ids that a check finds and that are sent to every executor at most, some 200 MB; beyond that the full rows are shuffled.
MOST_SENT_IDS = 2_000_000


def repaired(df: DataFrame) -> DataFrame:
    """Text without leading and trailing spaces, ids in upper case, levels in the spelling of their list."""

    def column(name: str) -> Column:
        value = F.trim(F.col(name))
        if name in ("member_id", "claim_id"):
            return F.upper(value)
        for level in LEVELS.get(name, ()):
            value = F.when(F.lower(F.trim(F.col(name))) == level.lower(), level).otherwise(value)
        return value

    return df.select(*[column(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema])


def _flagged(df: DataFrame, key: str, unique_check: str, checks: dict[int, Column], scratch: str) -> DataFrame:
    """Distinct rows of ``df`` with ``reasons``, the names of all checks that keep them out.

    Only rows that lack an id or share it are compared as a whole; the others
    can have no copies.  The shared ids are found from ids alone and stored under
    ``scratch``, so full rows meet a short table.
    """
    repeated = stored_keys(duplicated_ids(df, key), f"{scratch}/repeated_{key}", MOST_SENT_IDS)
    joined = df.join(repeated, key, "left")
    alone = joined.where(F.col(key).isNotNull() & F.col("_repeated").isNull())
    shared = joined.where(F.col(key).isNull() | F.col("_repeated").isNotNull()).select(df.columns).distinct()
    several = shared.join(duplicated_ids(shared, key), key, "left")
    missing = F.exists(F.array(*[F.col(c).isNull() for c in df.columns]), lambda absent: absent)
    names = [F.when(F.col(key).isNull() | F.col("_repeated").isNotNull(), unique_check), F.when(missing, CHECK_NAMES[3])]
    names += [F.when(broken, CHECK_NAMES[order]) for order, broken in checks.items()]
    rows = alone.select(*df.columns, "_repeated").unionByName(several.select(*df.columns, "_repeated"))
    return rows.select(*df.columns, F.array_compact(F.array(*names)).alias(REASONS))


def flagged_members(members: DataFrame, scratch: str) -> DataFrame:
    """Repaired members, each distinct row once, with the reasons against it."""
    return _flagged(repaired(members), "member_id", CHECK_NAMES[1], {5: age_out_of_range()}, scratch)


def flagged_claims(claims: DataFrame, curated_members: DataFrame, scratch: str) -> DataFrame:
    """Repaired claims, each distinct row once, with the reasons against it; one is a member who isn't curated."""
    flagged = _flagged(repaired(claims), "claim_id", CHECK_NAMES[2], {o: broken() for o, broken in CLAIM_ROW_CHECKS.items()}, scratch)
    used = repaired(claims.select("member_id")).where(F.col("member_id").isNotNull()).distinct()
    unknown = used.join(curated_members.select("member_id"), "member_id", "left_anti").withColumn("_unknown", F.lit(True))
    orphan = F.when(F.col("member_id").isNull() | F.col("_unknown").isNotNull(), F.array(F.lit(CHECK_NAMES[4]))).otherwise(F.array().cast("array<string>"))
    joined = flagged.join(stored_keys(unknown, f"{scratch}/unknown_member_id", MOST_SENT_IDS), "member_id", "left")
    return joined.select(*claims.columns, F.concat(REASONS, orphan).alias(REASONS))
