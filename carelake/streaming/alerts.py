"""Members admitted again soon after a discharge, reported while claims arrive.

Every stay seen so far is kept in a table.  A batch of claims adds its stays and
looks again at its own members, so a row that comes late still finds the stays
before and after it, and memory doesn't grow with what has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions import sqltext
from carelake.operators.episodes import dated_stays
from carelake.sources.files import read_if_present
from carelake.sources.schemas import CLAIMS_SCHEMA
from carelake.streaming.common import all_batches, file_stream, run_until_caught_up, state_folder, write_batch

#: Days after a discharge within which an admission raises an alert.
ALERT_DAYS = 30


def close_admissions(stays: DataFrame) -> DataFrame:
    """Admission days with a discharge of the same member 1 to 30 days before, and the latest such discharge.

    ``stays`` holds member_id, ``_from`` and ``_to``.  Both days of a stay are put
    in one order, so each member's days are gone through once.
    """
    events = F.array(F.struct(F.col("_from").alias("day"), F.lit(True).alias("admits")), F.struct(F.col("_to").alias("day"), F.lit(False).alias("admits")))
    days = stays.select("member_id", F.explode(events).alias("_e")).select("member_id", "_e.*").distinct()
    recent = Window.partitionBy("member_id").orderBy(F.unix_date("day")).rangeBetween(-ALERT_DAYS, -1)
    found = days.withColumn("previous_discharge", F.max(F.when(~F.col("admits"), F.col("day"))).over(recent))
    return found.where(F.col("admits") & F.col("previous_discharge").isNotNull()).select("member_id", F.col("day").alias("admitted_on"), "previous_discharge")


def _apply_batch(batch: DataFrame, batch_id: int, work_dir: str) -> None:
    """Store the batch's stays, then the alerts that they raise or move; a batch that runs again replaces its own rows."""
    spark = batch.sparkSession
    write_batch(dated_stays(batch).select("member_id", "_from", "_to").distinct(), f"{work_dir}/stays", batch_id)
    stays = spark.read.parquet(f"{work_dir}/stays").where(F.col("batch_id") <= batch_id)
    told = read_if_present(spark, f"{work_dir}/alerts") if batch_id else None
    if told is None:
        found = close_admissions(stays)
    else:
        touched = stays.where(F.col("batch_id") == batch_id).select("member_id").distinct()
        told = told.where(F.col("batch_id") < batch_id).drop("batch_id")
        found = close_admissions(stays.join(touched, "member_id", "left_semi")).join(told, told.columns, "left_anti")
    write_batch(found, f"{work_dir}/alerts", batch_id)


def streaming_readmission_alerts(spark: SparkSession, source: str, pattern: str | None, work_dir: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every claims file present in ``source`` and return the alerts so far: one row per member and admission day.

    The output table only grows: a late discharge adds a row, and the latest
    discharge of each alert counts.  A restart goes on where the last run ended.
    """
    work_dir = state_folder(spark, source, pattern, work_dir)
    stream = file_stream(spark, source, CLAIMS_SCHEMA, max_files_per_trigger, pattern)
    run_until_caught_up(stream.writeStream.foreachBatch(lambda df, bid: _apply_batch(df, bid, work_dir)), f"{work_dir}/checkpoint")
    alerts = all_batches(spark, f"{work_dir}/alerts")
    if alerts is None:
        alerts = spark.createDataFrame([], "member_id string, admitted_on date, previous_discharge date")
    latest = alerts.groupBy("member_id", "admitted_on").agg(F.max("previous_discharge").alias("previous_discharge"))
    return latest.withColumn("days_since_discharge", F.date_diff("admitted_on", "previous_discharge"))


# DuckDB SQL for the same result over the whole table.
STREAMING_READMISSION_ALERTS_SQL = f"""
WITH stays AS (
    SELECT DISTINCT member_id, {sqltext.iso_date("service_date")} AS a, {sqltext.iso_date("discharge_date")} AS b FROM claims WHERE member_id IS NOT NULL)
SELECT x.member_id, x.a AS admitted_on, max(y.b) AS previous_discharge, CAST(x.a - max(y.b) AS INTEGER) AS days_since_discharge
FROM stays x JOIN stays y ON x.member_id = y.member_id AND x.a - y.b BETWEEN 1 AND {ALERT_DAYS}
WHERE x.b >= x.a AND y.b >= y.a GROUP BY x.member_id, x.a
"""
