"""Streams over several arriving files, stopped and restarted, equal the batch results."""

import os

from pyspark.sql import functions as F

from carelake.operators import marts, quality
from carelake.operators import model as M
from carelake.operators.features import readmission_training_frame
from carelake.plans.scoring import batch_score_requests
from carelake.sources.tables import load_claims, load_members, load_score_requests
from carelake.streaming.quality import streaming_quality_counts
from carelake.streaming.rollup import incremental_member_rollup_merge
from carelake.streaming.scoring import streaming_risk_scoring
from carelake.streaming.utilization import streaming_utilization_monthly
from tests.helpers import claim_row, claims_df


def land_in_parts(df, folder, parts, start=0):
    """Write ``df`` as ``parts`` files, one arrival each, in row order."""
    indexed = df.withColumn("_i", F.monotonically_increasing_id())
    n = indexed.count()
    bounds = indexed.select("_i").orderBy("_i").collect()
    for p in range(parts):
        lo = bounds[p * n // parts][0]
        hi = bounds[(p + 1) * n // parts - 1][0]
        piece = indexed.where((F.col("_i") >= lo) & (F.col("_i") <= hi)).drop("_i")
        tmp = f"{folder}/_tmp{start + p}"
        piece.coalesce(1).write.parquet(tmp)
        name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(f"{tmp}/{name}", f"{folder}/part-{start + p:04d}.parquet")


def test_monthly_mart_stream_equals_batch_across_restart(spark, odd_dir, scratch):
    claims = load_claims(spark, odd_dir)
    first, second = claims.randomSplit([0.5, 0.5], seed=3)
    land = f"{scratch}/landing"
    os.makedirs(land)
    land_in_parts(first, land, 2)
    streaming_utilization_monthly(spark, land, None, f"{scratch}/work", max_files_per_trigger=1)
    land_in_parts(second, land, 2, start=2)  # more files arrive; the job restarts from its checkpoint
    got = streaming_utilization_monthly(spark, land, None, f"{scratch}/work", max_files_per_trigger=1)
    whole = first.unionByName(second)
    assert got.collect() == marts.utilization_monthly(whole).collect()
    again = streaming_utilization_monthly(spark, land, None, f"{scratch}/work", max_files_per_trigger=1)
    assert again.collect() == got.collect()


def test_quality_counts_stream_equals_batch(spark, odd_dir, scratch):
    claims, members = load_claims(spark, odd_dir), load_members(spark, odd_dir)
    land = f"{scratch}/landing"
    os.makedirs(land)
    land_in_parts(claims, land, 3)
    got = {r["name"]: r["violations"] for r in
           streaming_quality_counts(spark, land, None, members, f"{scratch}/work", max_files_per_trigger=1).collect()}
    batch = {r["name"]: r["violations"] for r in quality.data_quality_checks(members, claims).collect()}
    assert got == {quality.CHECK_NAMES[o]: batch[quality.CHECK_NAMES[o]] for o in quality.CLAIMS_CHECK_ORDERS}


def test_rollup_merge_equals_batch_rollup(spark, odd_dir, scratch):
    claims = load_claims(spark, odd_dir)
    land = f"{scratch}/landing"
    os.makedirs(land)
    land_in_parts(claims, land, 3)
    got = incremental_member_rollup_merge(spark, land, None, f"{scratch}/work", max_files_per_trigger=1)
    expected = marts.rollup_measures(marts.claims_per_member(claims))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_scoring_stream_equals_batch(spark, small_dir, scratch):
    frame = readmission_training_frame(load_claims(spark, small_dir), load_members(spark, small_dir))
    M.save_model(M.fit_readmission_model(frame), f"{scratch}/model")
    requests = load_score_requests(spark, small_dir)
    land = f"{scratch}/landing"
    os.makedirs(land)
    land_in_parts(requests.unionByName(requests.limit(10)), land, 3)  # ten requests delivered twice
    got = streaming_risk_scoring(spark, land, None, f"{scratch}/model", f"{scratch}/work", max_files_per_trigger=1)
    batch = batch_score_requests(requests, f"{scratch}/model", f"{scratch}/p", f"{scratch}/q")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_rollup_merge_across_restart(spark, small_dir, scratch):
    claims = load_claims(spark, small_dir)
    first, second = claims.randomSplit([0.6, 0.4], seed=5)
    land = f"{scratch}/landing"
    os.makedirs(land)
    land_in_parts(first, land, 2)
    incremental_member_rollup_merge(spark, land, None, f"{scratch}/work", max_files_per_trigger=1)
    land_in_parts(second, land, 3, start=2)
    got = incremental_member_rollup_merge(spark, land, None, f"{scratch}/work", max_files_per_trigger=1)
    expected = marts.rollup_measures(marts.claims_per_member(first.unionByName(second)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_table_stored_as_a_folder_and_then_replaced(spark, odd_dir, scratch):
    claims, members = load_claims(spark, odd_dir), load_members(spark, odd_dir)

    def counts():
        found = streaming_quality_counts(spark, scratch, "claims.parquet", members, f"{scratch}/work")
        return {r["name"]: r["violations"] for r in found.collect()}

    def expected(table):
        batch = {r["name"]: r["violations"] for r in quality.data_quality_checks(members, table).collect()}
        return {quality.CHECK_NAMES[o]: batch[quality.CHECK_NAMES[o]] for o in quality.CLAIMS_CHECK_ORDERS}

    claims.repartition(3).write.parquet(f"{scratch}/claims.parquet")
    assert counts() == expected(claims)
    some = spark.createDataFrame(claims.limit(500).collect(), claims.schema)
    some.write.mode("overwrite").parquet(f"{scratch}/claims.parquet")
    assert counts() == expected(some)


def test_empty_landing_folder_gives_empty_results(spark, odd_dir, scratch):
    land = f"{scratch}/landing"
    os.makedirs(land)
    members = load_members(spark, odd_dir)
    assert streaming_utilization_monthly(spark, land, None, f"{scratch}/u").count() == 0
    assert incremental_member_rollup_merge(spark, land, None, f"{scratch}/r").count() == 0
    counts = streaming_quality_counts(spark, land, None, members, f"{scratch}/q").collect()
    assert len(counts) == 7 and all(r["violations"] == 0 for r in counts)


def test_a_batch_rewrites_only_its_members_buckets(spark, scratch):
    import os

    land, work = f"{scratch}/land", f"{scratch}/work"
    many = claims_df(spark, [claim_row(f"C{i}", f"M{i}") for i in range(300)])
    many.coalesce(1).write.mode("append").parquet(land)
    incremental_member_rollup_merge(spark, land, None, work)
    files = lambda: {f"{d}/{x}" for d, _, names in os.walk(f"{work}/generation-0/state/data") for x in names if x.endswith(".parquet")}
    before = files()
    claims_df(spark, [claim_row("C7", "M7"), claim_row("C8", "M7", stay=9)]).coalesce(1).write.mode("append").parquet(land)
    rows = {r["member_id"]: r for r in incremental_member_rollup_merge(spark, land, None, work).collect()}
    assert len(files() - before) == 1 and before <= files()
    assert len(rows) == 300 and (rows["M7"]["total_claims"], rows["M7"]["avg_length_of_stay"], rows["M8"]["total_claims"]) == (3, 5.0, 1)
