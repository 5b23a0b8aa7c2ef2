"""The monthly utilization mart kept current while claims stream in.

Two checkpointed queries run one after the other:

- per-month sums and counts of every row, written per micro-batch with the
  batch's (month, member) pairs;
- first sightings among the pairs that the first query wrote, found by Structured
  Streaming's keyed de-duplication state, counted per month per batch.

The distinct-member count is the number of first sightings, so it stays
exact across batches without re-reading earlier claims, and each batch
costs work in proportion to its own size.  The mart is rebuilt from
the small per-month deltas once both have caught up.  Late claims simply update
their month: there is no watermark and no row is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.marts import UTILIZATION_MONTHLY_SQL, monthly_from_partials, service_month
from carelake.sources.files import read_if_present, write_table
from carelake.sources.schemas import CLAIMS_SCHEMA
from carelake.streaming.common import all_batches, file_stream, run_until_caught_up, state_folder, write_batch

_PAIR = T.StructType([T.StructField("service_month", T.StringType()), T.StructField("member_id", T.StringType())])
_SUMS = ("_claims", "_los_sum", "_los_n", "_readm_sum", "_readm_n", "_paid_sum")


def _publish(spark: SparkSession, state_dir: str, output_path: str) -> None:
    sums = all_batches(spark, f"{state_dir}/sums")
    if sums is None:
        return
    totals = sums.groupBy("service_month").agg(*[F.sum(c).alias(c) for c in _SUMS])
    members = all_batches(spark, f"{state_dir}/members")
    if members is None:
        totals = totals.withColumn("_members", F.lit(0).cast("bigint"))
    else:
        per_month = members.groupBy("service_month").agg(F.sum("_members").alias("_members"))
        totals = totals.join(per_month, "service_month", "left").fillna(0, subset=["_members"])
    write_table(monthly_from_partials(totals), output_path)


def streaming_utilization_monthly(spark: SparkSession, source: str, pattern: str | None, work_dir: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every claims file present in folder ``source`` (names matching ``pattern``); return the mart."""
    work_dir = state_folder(spark, source, pattern, work_dir)
    state, output = f"{work_dir}/state", f"{work_dir}/utilization_monthly"
    claims = file_stream(spark, source, CLAIMS_SCHEMA, max_files_per_trigger, pattern)
    rows = claims.select(service_month(claims).alias("service_month"), "claim_id", "member_id", "length_of_stay",
                         "readmitted_30d", "paid_amount").where(F.col("service_month").isNotNull())

    def apply_sums(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("service_month").agg(
            F.count("claim_id").alias("_claims"),
            F.sum("length_of_stay").alias("_los_sum"), F.count("length_of_stay").alias("_los_n"),
            F.sum("readmitted_30d").alias("_readm_sum"), F.count("readmitted_30d").alias("_readm_n"),
            F.sum("paid_amount").cast("decimal(32,2)").alias("_paid_sum"),
        )
        pairs = batch.where(F.col("member_id").isNotNull()).select("service_month", "member_id").distinct()
        write_batch(pairs, f"{state}/keys", batch_id)
        write_batch(sums, f"{state}/sums", batch_id)

    def apply_first_seen(batch: DataFrame, batch_id: int) -> None:
        new_pairs = batch.groupBy("service_month").agg(F.count(F.lit(1)).alias("_members"))
        write_batch(new_pairs, f"{state}/members", batch_id)

    run_until_caught_up(rows.writeStream.foreachBatch(apply_sums), f"{work_dir}/checkpoint_sums")
    if read_if_present(spark, f"{state}/keys") is not None:
        first_seen = file_stream(spark, f"{state}/keys/*", _PAIR).dropDuplicates(["service_month", "member_id"])
        run_until_caught_up(first_seen.writeStream.foreachBatch(apply_first_seen), f"{work_dir}/checkpoint_members")
    _publish(spark, state, output)
    current = read_if_present(spark, output)
    if current is None:
        return spark.createDataFrame([], "service_month string, total_claims bigint, unique_members bigint, "
                                         "avg_length_of_stay double, readmission_rate double, total_paid double")
    return current.orderBy("service_month")


# DuckDB SQL for the same result: the streamed mart must equal the batch mart over the whole table.
STREAMING_UTILIZATION_MONTHLY_SQL = UTILIZATION_MONTHLY_SQL
