"""How far the features of scored records have moved from the training population."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.levels import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from carelake.operators.ordered import in_ranges, with_earlier_sum


def _value_counts(rows: DataFrame, groups: list[str]) -> DataFrame:
    """How often each value of each feature occurs per group: numbers in ``number``, text in ``level``."""
    pair = lambda c, number, level: F.struct(F.lit(c).alias("feature"), number.alias("number"), level.alias("level"))
    values = [pair(c, F.col(c).cast("double"), F.lit(None).cast("string")) for c in NUMERIC_FEATURES]
    values += [pair(c, F.lit(None).cast("double"), F.col(c)) for c in CATEGORICAL_FEATURES]
    return (rows.select(*groups, F.inline(F.array(*values)))
            .groupBy(*groups, "feature", "number", "level").agg(F.count(F.lit(1)).alias("_n")))


def request_feature_drift(records: DataFrame, frame: DataFrame, scratch: str) -> DataFrame:
    """Per month and feature: records, and the distance of their values from those of the training ``frame``.

    Numbers: the largest gap between the two cumulative shares.  Text: half the
    summed differences between the levels' shares.  Null when the frame is
    empty.  All features go through one running sum over distinct values;
    ``scratch`` is where these are stored in order.

    Between two values of a month its cumulative share stays level and the
    frame's only rises, so the largest gap lies at or just before a value of
    the month, and the frame's other values needn't be looked at.
    """
    root = scratch.rstrip("/")
    months = _value_counts(records, ["month"])
    known = _value_counts(frame, []).withColumnRenamed("_n", "_known")
    key = ["feature", "number", "level"]
    # Values of the months alone count 0 in the frame.
    merged = known.unionByName(months.select(*key, F.lit(0).cast("bigint").alias("_known"))).groupBy(*key).agg(F.sum("_known").alias("_known"))
    order = [F.col(c) for c in key]
    frame_sums = with_earlier_sum(in_ranges(merged, order, f"{root}/frame"), order, F.col("_known"), "_known_before").drop("_range")
    order = [F.col("month"), *order]
    month_sums = with_earlier_sum(in_ranges(months, order, f"{root}/months"), order, F.col("_n"), "_before").drop("_range")
    same = F.lit(True)
    for c in key:
        same = same & F.col(f"m.{c}").eqNullSafe(F.col(f"f.{c}"))
    joined = month_sums.alias("m").join(frame_sums.alias("f"), same).select("m.*", "_known", "_known_before")
    # What lies before a group's first value: sums run on from one feature and month to the next.
    starts = month_sums.groupBy("month", "feature").agg(F.min("_before").alias("_start"), F.sum("_n").alias("records"))
    frame_starts = frame_sums.groupBy("feature").agg(F.min("_known_before").alias("_known_start"), F.sum("_known").alias("_rows"))
    placed = joined.join(F.broadcast(starts), ["month", "feature"]).join(F.broadcast(frame_starts), "feature")
    share = lambda count: F.try_divide(count.cast("double"), F.col("records").cast("double"))
    known_share = lambda count: F.try_divide(count.cast("double"), F.col("_rows").cast("double"))
    below, known_below = F.col("_before") - F.col("_start"), F.col("_known_before") - F.col("_known_start")
    gap = F.greatest(F.abs(share(below) - known_share(known_below)),
                     F.abs(share(below + F.col("_n")) - known_share(known_below + F.col("_known"))))
    apart = F.abs(share(F.col("_n")) - known_share(F.col("_known")))
    # Levels that the month lacks differ by their whole share in the frame.
    text = (F.sum(apart) + F.greatest(1 - F.sum(known_share(F.col("_known"))), F.lit(0.0))) / 2
    distance = F.when(F.col("feature").isin(*CATEGORICAL_FEATURES), text).otherwise(F.max(gap))
    return (placed.groupBy("month", "feature", "records").agg(distance.alias("distance"))
            .select("month", "feature", "records", F.when(F.col("distance").isNotNull(), F.least("distance", F.lit(1.0))).alias("distance"))
            .orderBy("month", "feature"))

