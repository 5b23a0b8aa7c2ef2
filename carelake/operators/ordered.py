"""Running values over one order of a whole table, without a task that sees all of it.

Rows are dealt into ranges of the order, about as many as there are shuffle
partitions, and stored with the number of their range.  A running value is then
what all earlier ranges come to, one number for each, joined with a window
inside the range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.sources.files import read_table, write_table

RANGE = "_range"


def in_ranges(df: DataFrame, order: list[Column], path: str) -> DataFrame:
    """``df`` stored at ``path`` in ranges of ``order``, numbered by the column ``_range``.

    Equal values of the first columns are split by the later ones, so end
    ``order`` with a column that tells rows apart.  Storing the rows fixes their
    ranges; a task that runs again finds the same ones.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    write_table(df.repartitionByRange(parts, *order).withColumn(RANGE, F.spark_partition_id()), path)
    return read_table(df.sparkSession, path)


def with_earlier(ranged: DataFrame, order: list[Column], value: Column, fold: Callable[[Column], Column],
                 join: Callable[[Column, Column], Column], name: str) -> DataFrame:
    """Adds ``name``: ``fold`` of ``value`` over all rows before each one, null for the first.

    ``fold`` is an aggregate such as max or sum, and ``join`` puts two of its
    results together; either may be null.
    """
    totals = ranged.groupBy(RANGE).agg(fold(value).alias("_total"))
    # One row for each range, so this window is as small as the number of partitions.
    earlier = totals.select(RANGE, fold(F.col("_total")).over(Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    inside = Window.partitionBy(RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = ranged.withColumn("_inside", fold(value).over(inside)).join(F.broadcast(earlier), RANGE)
    return rows.withColumn(name, join(F.col("_carried"), F.col("_inside"))).drop("_inside", "_carried")


def _sum(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def with_earlier_sum(ranged: DataFrame, order: list[Column], value: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over all rows before each one, 0 for the first."""
    return with_earlier(ranged, order, value, F.sum, _sum, name)


def with_rank(df: DataFrame, order: list[Column], path: str, name: str) -> DataFrame:
    """Adds ``name``: 1 for the first row of ``order``, then 2, 3 and so on without gaps."""
    ranked = with_earlier_sum(in_ranges(df, order, path), order, F.lit(1).cast("bigint"), name)
    return ranked.withColumn(name, F.col(name) + 1).drop(RANGE)
