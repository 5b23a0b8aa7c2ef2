"""Running violation counts of the claims checks over a claims stream.

One checkpointed query counts, per micro-batch, the rows, each row-level
check's failures and the orphans against the fixed member roster; a second
finds first sightings of each claim id with Structured Streaming's keyed
de-duplication state.  The duplicate check is rows minus distinct ids, so a
claim id repeated across batches counts as repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators import quality
from carelake.sources.files import read_if_present, write_table
from carelake.sources.schemas import CLAIMS_SCHEMA
from carelake.streaming.common import all_batches, file_stream, run_until_caught_up, state_folder, write_batch

_COUNTS = ("_rows", "_orphans", "_c6", "_c7", "_c8", "_c9", "_c10")


def _publish(spark: SparkSession, state_dir: str, output_path: str) -> None:
    counts = all_batches(spark, f"{state_dir}/counts")
    if counts is None:
        return
    ids = all_batches(spark, f"{state_dir}/ids")
    t = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _COUNTS])
    new_ids = (ids.agg(F.coalesce(F.sum("_new_ids"), F.lit(0)).alias("_new_ids")) if ids is not None
               else counts.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("_new_ids")))
    # Two single-row totals joined on a constant.
    t = t.withColumn("_k", F.lit(1)).join(new_ids.withColumn("_k", F.lit(1)), "_k")
    rows_out = [F.struct(F.lit(quality.CHECK_NAMES[2]).alias("name"), (F.col("_rows") - F.col("_new_ids")).alias("v")),
                F.struct(F.lit(quality.CHECK_NAMES[4]).alias("name"), F.col("_orphans").alias("v"))]
    rows_out += [F.struct(F.lit(quality.CHECK_NAMES[o]).alias("name"), F.col(f"_c{o}").alias("v"))
                 for o in quality.CLAIM_ROW_CHECKS]
    write_table(t.select(F.inline(F.array(*rows_out))).select("name", F.col("v").cast("bigint").alias("violations")),
                output_path)


def streaming_quality_counts(spark: SparkSession, source: str, pattern: str | None, members: DataFrame,
                             work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every claims file present in folder ``source`` (names matching ``pattern``); return the counts."""
    work_dir = state_folder(spark, source, pattern, work_dir)
    state, output = f"{work_dir}/state", f"{work_dir}/quality_counts"
    keys = quality.member_keys(members)
    claims = file_stream(spark, source, CLAIMS_SCHEMA, max_files_per_trigger, pattern)

    def apply_counts(batch: DataFrame, batch_id: int) -> None:
        per_member = batch.groupBy("member_id").agg(F.count(F.lit(1)).alias("_n"))
        orphans = (per_member.join(keys, per_member["member_id"].eqNullSafe(keys["_mk"]), "left_anti")
                   .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_orphans")))
        rows = batch.agg(F.count(F.lit(1)).alias("_rows"),
                         *[F.count_if(pred()).alias(f"_c{o}") for o, pred in quality.CLAIM_ROW_CHECKS.items()])
        # Two single-row aggregates of the batch joined on a constant.
        delta = rows.withColumn("_k", F.lit(1)).join(orphans.withColumn("_k", F.lit(1)), "_k").drop("_k")
        write_batch(batch.where(F.col("claim_id").isNotNull()).select("claim_id"), f"{state}/keys", batch_id)
        write_batch(delta, f"{state}/counts", batch_id)

    def apply_first_seen(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.agg(F.count(F.lit(1)).alias("_new_ids")), f"{state}/ids", batch_id)

    run_until_caught_up(claims.writeStream.foreachBatch(apply_counts), f"{work_dir}/checkpoint_counts")
    # The second query reads the ids that the first one wrote, so both cover the same files.
    if read_if_present(spark, f"{state}/keys") is not None:
        first_seen = file_stream(spark, f"{state}/keys/*", T.StructType([CLAIMS_SCHEMA["claim_id"]])).dropDuplicates(["claim_id"])
        run_until_caught_up(first_seen.writeStream.foreachBatch(apply_first_seen), f"{work_dir}/checkpoint_ids")
    _publish(spark, state, output)
    current = read_if_present(spark, output)
    if current is None:
        names = [quality.CHECK_NAMES[o] for o in quality.CLAIMS_CHECK_ORDERS]
        return spark.createDataFrame([(n, 0) for n in names], "name string, violations bigint")
    return current


# DuckDB SQL for the same result: the running counts equal the batch checks over the whole table.
STREAMING_QUALITY_COUNTS_SQL = f"""
SELECT name, violations FROM ({quality.DATA_QUALITY_REPORT_SQL})
WHERE check_order IN (2, 4, 6, 7, 8, 9, 10) ORDER BY check_order
"""
