"""Generated tables: shapes, distributions, determinism and passing quality checks."""

from pyspark.sql import functions as F

from carelake.operators import quality, synthetic


def test_generated_tables_pass_every_check(spark):
    members = synthetic.generate_members(spark, 3000, seed=42)
    claims = synthetic.generate_claims(members, 18000, seed=42)
    rows = quality.data_quality_checks(members.drop("member_index"), claims).collect()
    assert all(r["passed"] for r in rows), [r for r in rows if not r["passed"]]
    stats = claims.agg(F.count(F.lit(1)).alias("n"), F.avg("readmitted_30d").alias("prev"),
                       F.countDistinct("provider_id").alias("providers"),
                       F.min("service_date").alias("first"), F.max("service_date").alias("last")).first()
    assert stats["n"] == 18000 and stats["providers"] == 80
    assert 0.18 < stats["prev"] < 0.35
    assert stats["first"] >= "2023-01-01" and stats["last"] <= "2024-12-30"
    ages = members.agg(F.min("age"), F.max("age"), F.avg("age")).first()
    assert ages[0] >= 18 and ages[1] <= 95 and 52 < ages[2] < 62


def test_generation_ignores_partitioning(spark):
    members = synthetic.generate_members(spark, 500, seed=7)
    a = synthetic.generate_claims(members, 2000, seed=7).collect()
    b = synthetic.generate_claims(members.repartition(5), 2000, seed=7, sort_by_date=True).collect()
    assert a == b


def test_category_shares(spark):
    members = synthetic.generate_members(spark, 20000, seed=1)
    shares = {r["plan_type"]: r["count"] / 20000 for r in members.groupBy("plan_type").count().collect()}
    for level, share in zip(("Bronze", "Silver", "Gold", "Platinum"), synthetic.PLAN_SHARES):
        assert abs(shares[level] - share) < 0.02
