"""Inpatient episodes: overlapping stays merged, readmission derived from the dates, and each stay's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.dates import iso_date


def dated_stays(claims: DataFrame) -> DataFrame:
    """Claims rows with a member and two valid dates in order, ``_from`` and ``_to``."""
    dated = claims.withColumns({"_from": iso_date(F.col("service_date")), "_to": iso_date(F.col("discharge_date"))})
    return dated.where(F.col("member_id").isNotNull() & (F.col("_to") >= F.col("_from")))


def merged_days(stays: DataFrame) -> DataFrame:
    """A member's distinct admission days, each with its episode's ``admitted_on`` and ``discharged_on``.

    ``_before`` is the last day of all earlier stays; on the first day of an
    episode that is when the preceding one ended.
    """
    by_day = Window.partitionBy("member_id").orderBy("_from")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, -1)
    return (stays.groupBy("member_id", "_from").agg(F.max("_to").alias("_last"))
            .withColumn("_before", F.max("_last").over(so_far))
            .withColumn("_opens", F.when(F.col("_before").isNull() | (F.col("_from") > F.col("_before")), F.col("_from")))
            .withColumn("admitted_on", F.max("_opens").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("discharged_on", F.max("_last").over(Window.partitionBy("member_id", "admitted_on")))
            .select("member_id", "_from", "_before", "admitted_on", "discharged_on"))


def inpatient_episodes(claims: DataFrame) -> DataFrame:
    """One row per episode: a member's stays that share days, directly or through further stays.

    Stays without a member or without two valid dates in order are left out.
    The windows run over a member's distinct admission days, so a member who
    holds a large share of the claims adds at most one row a day to them.
    ``labelled_30d`` is the label that the episode's last stays carry.
    """
    stays = dated_stays(claims).select(
        "member_id", "claim_id", "_from", "_to", F.when(F.col("readmitted_30d").isin(0, 1), F.col("readmitted_30d")).alias("_label"))
    days = merged_days(stays).drop("_before")
    episode = ["member_id", "admitted_on", "discharged_on"]
    last_label = F.when(F.col("_to") == F.col("discharged_on"), F.col("_label"))
    episodes = (stays.join(days, ["member_id", "_from"])
                .groupBy(*episode, "claim_id").agg(F.max(last_label).alias("_label"))
                .groupBy(*episode).agg(F.count("claim_id").alias("claims"), F.max("_label").alias("labelled_30d")))
    following = F.lead("admitted_on").over(Window.partitionBy("member_id").orderBy("admitted_on"))
    gap = F.date_diff(following, F.col("discharged_on"))
    return episodes.withColumn("days_to_next", gap).select(
        *episode, "claims", "days_to_next",
        F.when(F.col("days_to_next") <= 30, 1).otherwise(0).alias("readmitted_30d"), "labelled_30d")


#: Columns of `stay_history_features` beside its key.
HISTORY = ("prior_episodes", "prior_episodes_6m", "prior_readmissions", "prior_hospital_days", "days_since_discharge")
#: Days that count as the last six months.
HALF_YEAR = 180


def stay_history_features(claims: DataFrame) -> DataFrame:
    """What a member's earlier episodes say at each admission day: one row per member_id and service_date.

    Only episodes that ended before the day count, so later claims never change
    a row.  The windows hold a member's distinct admission days and episodes,
    however many claims there are, and share one shuffle.
    """
    nothing = F.lit(0)
    again = F.when(F.date_diff("_from", "_before") <= 30, 1).otherwise(0)
    entry = lambda day, n, again, length, service_date: F.struct(
        F.unix_date(day).alias("_day"), n.alias("_n"), again.alias("_again"), length.alias("_length"), service_date.alias("service_date"))
    admission = entry(F.col("_from"), nothing, nothing, nothing, F.col("_from"))
    episode = entry(F.col("discharged_on"), F.lit(1), again, F.date_diff("discharged_on", "admitted_on"), F.lit(None).cast("date"))
    # An episode is entered with its first day.
    entries = F.when(F.col("_from") == F.col("admitted_on"), F.array(admission, episode)).otherwise(F.array(admission))
    history = merged_days(dated_stays(claims)).select("member_id", F.explode(entries).alias("_e")).select("member_id", "_e.*")
    by_day = Window.partitionBy("member_id").orderBy("_day")
    earlier, recent = by_day.rangeBetween(Window.unboundedPreceding, -1), by_day.rangeBetween(-HALF_YEAR, -1)
    total = lambda name, window: F.coalesce(F.sum(name).over(window), nothing).cast("bigint")
    discharged = F.max(F.when(F.col("_n") == 1, F.col("_day"))).over(earlier)
    found = dict(zip(HISTORY, (total("_n", earlier), total("_n", recent), total("_again", earlier), total("_length", earlier), F.col("_day") - discharged)))
    return history.withColumns(found).where(F.col("service_date").isNotNull()).select("member_id", "service_date", *HISTORY)
