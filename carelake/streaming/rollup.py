"""Per-member rollup kept current by merging arriving claim batches.

The stored table holds per-member sums and counts (exact, so means stay exact
after any number of merges) beside the rounded measures.  Members are dealt
into buckets by a hash of their id.  A batch reads and rewrites only the
buckets that its members fall into.  Each bucket has two slots: a batch writes
the one that isn't current and then records it, so storage stays at two copies,
and a replayed batch finds the state from before it untouched.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.marts import MEMBER_TOTALS_SQL, claims_per_member, rollup_measures
from carelake.sources.files import read_if_present
from carelake.sources.schemas import CLAIMS_SCHEMA
from carelake.streaming.common import batch_path, file_stream, run_until_caught_up, state_folder

_PARTS = ("_claims", "_paid", "_los", "_los_n", "_readm", "_readm_n", "_ed", "_ed_n")
MEASURES = ("member_id", "total_claims", "total_paid", "avg_length_of_stay", "readmission_rate", "avg_prior_ed_visits")


#: Buckets of members; part of the stored layout.
BUCKETS = 64


def _bucket() -> Column:
    return F.pmod(F.xxhash64("member_id"), F.lit(BUCKETS)).cast("int")


def _current_slots(spark: SparkSession, state_dir: str, before: int | None = None) -> dict[int, int]:
    """The slot that each bucket's newest committed version is in, of batches before ``before``."""
    versions = read_if_present(spark, f"{state_dir}/versions")
    if versions is None:
        return {}
    if before is not None:
        versions = versions.where(F.col("version") < before)
    return dict(map(tuple, versions.groupBy("bucket").agg(F.max_by("slot", "version")).collect()))  # one row for each bucket


def _stored(spark: SparkSession, state_dir: str, slots: dict[int, int]) -> DataFrame | None:
    """The members of some buckets, each read from its slot."""
    data = read_if_present(spark, f"{state_dir}/data") if slots else None
    # Both columns are folders, so only those asked for are read.
    return None if data is None else data.where((F.col("bucket") * 2 + F.col("slot")).isin([2 * b + s for b, s in slots.items()]))


def merge_member_partials(state: DataFrame | None, batch_parts: DataFrame) -> DataFrame:
    """Upsert per-member partial sums: members in both add up, others pass through."""
    if state is None:
        return batch_parts
    s = state.select("member_id", *[F.col(c).alias(f"s{c}") for c in _PARTS])
    b = batch_parts.select("member_id", *[F.col(c).alias(f"b{c}") for c in _PARTS])
    merged = s.join(b, "member_id", "full_outer")
    cols = []
    for c in _PARTS:
        x, y = F.col(f"s{c}"), F.col(f"b{c}")
        # A sum of decimals is one digit wider; the stored type stays the same.
        total = F.when(x.isNull(), y).when(y.isNull(), x).otherwise(x + y)
        cols.append(total.cast(batch_parts.schema[c].dataType).alias(c))
    return merged.select("member_id", *cols)


def _apply_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    spark = batch.sparkSession
    parts = claims_per_member(batch).select(
        "member_id", F.col("_claims").cast("bigint").alias("_claims"), F.col("_paid").cast("decimal(32,2)").alias("_paid"),
        *[F.col(c).cast("bigint").alias(c) for c in _PARTS[2:]])
    slots = _current_slots(spark, state_dir, before=batch_id)
    parts = parts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = [r["bucket"] for r in parts.select(_bucket().alias("bucket")).distinct().collect()]  # BUCKETS rows at most
        state = _stored(spark, state_dir, {b: slots[b] for b in touched if b in slots})
        merged = merge_member_partials(state, parts)
        new = {b: 1 - slots.get(b, 1) for b in touched}
        slot = F.get(F.array(*[F.lit(new.get(b, 0)) for b in range(BUCKETS)]), F.col("bucket"))
        rows = rollup_measures(merged, keep=_PARTS).withColumn("bucket", _bucket()).withColumn("slot", slot)
        (rows.repartition("bucket").write.partitionBy("bucket", "slot").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(f"{state_dir}/data"))
    finally:
        parts.unpersist()
    committed = [(b, s, int(batch_id)) for b, s in new.items()]
    spark.createDataFrame(committed, "bucket int, slot int, version bigint").coalesce(1).write.mode("overwrite").parquet(
        batch_path(f"{state_dir}/versions", batch_id))


def current_rollup(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The stored rollup as the last committed batch left it, None before the first."""
    rows = _stored(spark, state_dir, _current_slots(spark, state_dir))
    return None if rows is None else rows.select(*MEASURES)


def incremental_member_rollup_merge(spark: SparkSession, source: str, pattern: str | None, work_dir: str,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every claims file present in folder ``source`` (names matching ``pattern``) into the stored rollup; return the rollup table."""
    work_dir = state_folder(spark, source, pattern, work_dir)
    state = f"{work_dir}/state"
    stream = file_stream(spark, source, CLAIMS_SCHEMA, max_files_per_trigger, pattern)
    writer = stream.writeStream.foreachBatch(lambda df, bid: _apply_batch(df, bid, state))
    run_until_caught_up(writer, f"{work_dir}/checkpoint")
    current = current_rollup(spark, state)
    if current is None:
        return spark.createDataFrame([], "member_id string, total_claims bigint, total_paid double, "
                                         "avg_length_of_stay double, readmission_rate double, avg_prior_ed_visits double")
    return current


# DuckDB SQL for the same result: after all batches, the per-member measures over the whole table.
INCREMENTAL_MEMBER_ROLLUP_MERGE_SQL = MEMBER_TOTALS_SQL
