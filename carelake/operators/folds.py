"""Folds that keep each member's rows together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.ordered import with_rank


def member_folds(frame: DataFrame, folds: int, scratch: str, seed: int = 42) -> DataFrame:
    """``frame`` with ``fold``, 1 to ``folds``: all rows of a member share one.

    Members are ranked by a hash of their id and dealt out in turn, so folds
    differ by one member at most and are the same on any cluster.
    """
    members = frame.select("member_id").distinct().withColumn("_hash", F.xxhash64(F.lit(int(seed)), F.col("member_id")))
    ranked = with_rank(members, [F.col("_hash"), F.col("member_id")], scratch, "_rank")
    fold = ((F.col("_rank") - 1) % folds + 1).cast("int").alias("fold")
    return frame.join(ranked.select("member_id", fold), "member_id")
