"""Paid totals reconciled across raw claims, the marts and the SQL trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.rounding import money
from carelake.operators.marts import (
    COHORT_ANALYSIS_SQL,
    COST_DRIVERS_SQL,
    MEMBER_ROLLUP_SQL,
    UTILIZATION_MONTHLY_SQL,
)
from carelake.operators.reports import SQL_MONTHLY_TREND_DUCKDB


def paid_total(df: DataFrame, column: str, source: str, order: int) -> DataFrame:
    """One row: the exact sum of a two-place amount column, labelled with its source."""
    return df.agg(F.sum(money(F.col(column))).alias("_total")).select(
        F.lit(source).alias("source"), F.lit(order).alias("_order"), "_total")


def mart_reconciliation(totals: list[DataFrame]) -> DataFrame:
    """Stack per-source totals; ``difference`` is each total minus the first source's."""
    stacked = totals[0]
    for t in totals[1:]:
        stacked = stacked.unionByName(t)
    # The stacked frame holds one row per source (six), so a global window is cheap.
    base = F.max(F.when(F.col("_order") == 0, F.col("_total"))).over(Window.partitionBy())
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(38,2)")
    return (stacked.withColumn("_base", F.coalesce(base, F.lit(0)).cast("decimal(38,2)"))
            .select("source", F.bround(total, 2).cast("double").alias("total_paid"),
                    F.bround(total - F.col("_base"), 2).cast("double").alias("difference"), "_order")
            .orderBy("_order").drop("_order"))


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results over the raw tables, used by the tests.


def _cents_sum(query: str, column: str) -> str:
    return f"(SELECT coalesce(sum(CAST(round({column} * 100) AS HUGEINT)), 0) FROM ({query}))"


MART_RECONCILIATION_SQL = f"""
WITH t AS (
    SELECT 0 AS o, 'claims' AS source, {_cents_sum('SELECT * FROM claims', 'paid_amount')} AS cents
    UNION ALL SELECT 1, 'utilization_monthly', {_cents_sum(UTILIZATION_MONTHLY_SQL, 'total_paid')}
    UNION ALL SELECT 2, 'cost_drivers', {_cents_sum(COST_DRIVERS_SQL, 'total_paid')}
    UNION ALL SELECT 3, 'member_rollup', {_cents_sum(MEMBER_ROLLUP_SQL, 'total_paid')}
    UNION ALL SELECT 4, 'cohort_analysis', {_cents_sum(COHORT_ANALYSIS_SQL, 'total_cost')}
    UNION ALL SELECT 5, 'sql_monthly_trend', {_cents_sum(SQL_MONTHLY_TREND_DUCKDB, 'total_paid_amount')}
)
SELECT source, CAST(cents AS DOUBLE) / 100 AS total_paid,
       CAST(cents - (SELECT cents FROM t WHERE o = 0) AS DOUBLE) / 100 AS difference
FROM t ORDER BY o
"""
