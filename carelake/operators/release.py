"""Claims without identities, for analysts who may not see health records."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.bands import age_band
from carelake.functions.dates import iso_date

#: Members of the release who must share age band, gender, region and plan for these to be shown.
MIN_MEMBERS = 11
#: Days by which a member's dates move at most.
LONGEST_SHIFT = 365

_SHOWN = ["age_band", "gender", "region", "plan_type"]
_AS_STORED = ["provider_specialty", "diagnosis_group", "procedure_group", "admission_type", "length_of_stay", "followup_within_7d",
              "allowed_amount", "paid_amount", "readmitted_30d"]


def keyed_hash(secret: str, purpose: str, value: Column) -> Column:
    """HMAC-SHA-256 of a text under the secret, in hexadecimal; null stays null.

    Hashes of the same text for different purposes have nothing in common.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.encode(F.concat(F.lit(f"{purpose}:"), value), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def _common_attributes(claims: DataFrame, members: DataFrame, min_members: int) -> DataFrame:
    """Attributes of the members in the release, where enough others share all four."""
    record = F.struct(*members.columns)
    # Copies of a record are equal; of an id with different records nothing is shown.
    single = (members.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(F.min(record).alias("_one"), F.max(record).alias("_last"))
              .where(F.col("_one") == F.col("_last")).select("member_id", age_band(F.col("_one.age")).alias("age_band"), "_one.gender", "_one.region", "_one.plan_type"))
    released = single.join(claims.select("member_id"), "member_id", "left_semi")
    common = released.groupBy(*[F.col(c).alias(f"_{c}") for c in _SHOWN]).count().where(F.col("count") >= min_members)
    alike = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _SHOWN]
    return released.join(common, alike, "left_semi")


def deidentified_claims(claims: DataFrame, members: DataFrame, secret: str, min_members: int = MIN_MEMBERS) -> DataFrame:
    """One row per claims row: keys in place of ids, dates moved by member, and no rare combination of attributes.

    The same secret gives the same keys and shifts again.  Values made from it
    are part of the query plan, so event logs need the same protection as the
    secret itself.  A date without a member, or not written yyyy-MM-dd, is null.
    """
    if not secret:
        raise ValueError("a release needs a secret")
    shift = F.conv(F.substring(keyed_hash(secret, "shift", F.col("member_id")), 1, 12), 16, 10).cast("long") % LONGEST_SHIFT + 1
    moved = lambda name: F.date_sub(iso_date(F.col(name)), shift.cast("int")).alias(name)
    key = lambda name: keyed_hash(secret, name, F.col(f"{name}_id")).alias(f"{name}_key")
    return claims.join(_common_attributes(claims, members, min_members), "member_id", "left").select(
        key("claim"), key("member"), key("provider"), moved("service_date"), moved("discharge_date"), *_SHOWN, *_AS_STORED)
