"""Training frame and exact stratified split for the readmission model."""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.levels import FEATURE_COLUMNS, LABEL

FRAME_TYPES = {
    "age": "int",
    "chronic_conditions_count": "int",
    "risk_score_baseline": "double",
    "length_of_stay": "int",
    "prior_ed_visits_6m": "int",
    "medication_adherence": "double",
    "allowed_amount": "double",
    "paid_amount": "double",
    "followup_within_7d": "int",
    "admission_type": "string",
    "diagnosis_group": "string",
    "provider_specialty": "string",
    "plan_type": "string",
}

# The split ranks rows only inside one hash bucket per label, of this many (as a power of two).
_BUCKET_BITS = 14


def readmission_training_frame(claims: DataFrame, members: DataFrame, keep=(), keep_members=()) -> DataFrame:
    """Each claim with its member's features; complete rows with a 0/1 label only.

    A member_id present k times in the roster gives k rows; orphans drop out
    because their member features are missing.  ``keep`` adds claims columns
    (for example ``service_date``) after the label, ``keep_members`` members columns.
    """
    attrs = members.where(F.col("member_id").isNotNull()).select(
        "member_id", "age", "plan_type", "chronic_conditions_count", "risk_score_baseline", *keep_members)
    joined = claims.join(attrs, "member_id", "inner")
    cols = [F.col("claim_id")] + [F.col(c).cast(t).alias(c) for c, t in FRAME_TYPES.items()]
    cols += [F.col(LABEL).cast("int").alias(LABEL)] + [F.col(c) for c in (*keep, *keep_members)]
    complete = F.col(LABEL).isin(0, 1)
    for c in FEATURE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return joined.select(*cols).where(complete)


def _row_hash(seed: int) -> F.Column:
    return F.xxhash64(F.lit(int(seed)), F.col("claim_id"), *[F.col(c) for c in FEATURE_COLUMNS], F.col(LABEL))


def test_quotas(frame: DataFrame, test_size: float = 0.2, label: str = LABEL) -> DataFrame:
    """Per label: rows n_c and test quota (floor of t*n_c/n plus largest-remainder top-up)."""
    return quotas_from_counts(frame.groupBy(label).agg(F.count(F.lit(1)).alias("n_c")), test_size, label)


def quotas_from_counts(counts: DataFrame, test_size: float = 0.2, label: str = LABEL) -> DataFrame:
    """The quotas for labels that have ``n_c`` rows each."""
    everything = Window.partitionBy()
    # ``counts`` has one row per label value, so these windows see a handful of rows.
    with_n = counts.withColumn("n", F.sum("n_c").over(everything)).withColumn(
        "t", F.ceil(F.col("n").cast("decimal(20,0)") * F.lit(test_size).cast("decimal(10,6)")).cast("bigint"))
    # The product passes 64 bits from a few billion rows on.
    with_n = with_n.withColumn("_product", F.expr("cast(t as decimal(19,0)) * cast(n_c as decimal(19,0))"))
    base = with_n.withColumn("q", F.expr("_product div n")).withColumn("rem", F.expr("_product % n"))
    short = F.col("t") - F.sum("q").over(everything)
    ranked = base.withColumn("_r", F.row_number().over(Window.orderBy(F.col("rem").desc(), F.col(label).asc())))
    return ranked.select(label, "n_c", (F.col("q") + (F.col("_r") <= short).cast("bigint")).alias("quota"))


# Copies of one row are regenerated in chunks of this many rows, each chunk in its own task.
_COPY_CHUNK = 1_000_000


def stratified_split(frame: DataFrame, test_size: float = 0.2, seed: int = 42, label: str = LABEL) -> DataFrame:
    """Adds ``is_test``: exactly ceil(test_size*n) test rows, shared among labels by quota.

    Rows are ordered within a label by a hash of their content, so the same
    input and seed give the same split on any cluster.  The order is found
    without a per-label window over all rows: counts per (label, hash bucket)
    locate the one boundary bucket per label.  Inside that bucket, identical
    rows are first collapsed with their count, the distinct rows are ranked,
    and each distinct row's copies are regenerated in chunks spread over
    tasks, so even a group of copies holding a large share of the table never
    lands in one task.

    ``frame`` is read several times; store it first if it is costly to build.
    """
    cols = frame.columns
    hashed = frame.withColumn("_h", _row_hash(seed)).withColumn("_b", F.shiftright("_h", 64 - _BUCKET_BITS))
    per_bucket = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    quotas = quotas_from_counts(per_bucket.groupBy(label).agg(F.sum("_bn").alias("n_c")), test_size, label)
    w = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_bucket.withColumn("_after", F.sum("_bn").over(w)).withColumn("_before", F.col("_after") - F.col("_bn"))
    bounds = (cum.join(quotas, label)
              .where((F.col("_before") < F.col("quota")) & (F.col("_after") >= F.col("quota")))
              .select(label, F.col("_b").alias("_bb"), (F.col("quota") - F.col("_before")).alias("_need")))
    # One row per label value at most: a bounded broadcast.
    j = hashed.join(F.broadcast(bounds), label, "left")
    outside = j.where(F.col("_bb").isNull() | (F.col("_b") != F.col("_bb"))).select(
        *cols, F.coalesce(F.col("_b") < F.col("_bb"), F.lit(False)).alias("is_test"))

    others = [c for c in cols if c != label]
    distinct = (j.where(F.col("_b") == F.col("_bb"))
                .groupBy(label, "_h", *others).agg(F.count(F.lit(1)).alias("_cnt"), F.first("_need").alias("_need")))
    earlier = Window.partitionBy(label).orderBy("_h", *others).rowsBetween(Window.unboundedPreceding, -1)
    distinct = distinct.withColumn("_before", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    distinct = distinct.withColumn("_k", F.least(F.greatest(F.col("_need") - F.col("_before"), F.lit(0)), F.col("_cnt")))
    chunks = distinct.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_cnt") - 1) / _COPY_CHUNK))))
    chunks = chunks.repartition("_h", "_chunk")
    first = F.col("_chunk") * _COPY_CHUNK
    last = F.least(first + _COPY_CHUNK, F.col("_cnt")) - 1
    copies = chunks.withColumn("_i", F.explode(F.sequence(first, last)))
    inside = copies.select(*cols, (F.col("_i") < F.col("_k")).alias("is_test"))
    return outside.unionByName(inside)


def stratified_split_view(split: DataFrame) -> DataFrame:
    """claim_id, readmitted_30d, is_test."""
    return split.select("claim_id", LABEL, "is_test")


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results over the raw tables, used by the tests.

READMISSION_TRAINING_FRAME_SQL = """
SELECT c.claim_id, CAST(m.age AS INTEGER) AS age, CAST(m.chronic_conditions_count AS INTEGER) AS chronic_conditions_count,
       CAST(m.risk_score_baseline AS DOUBLE) AS risk_score_baseline, c.length_of_stay, c.prior_ed_visits_6m,
       CAST(c.medication_adherence AS DOUBLE) AS medication_adherence,
       CAST(c.allowed_amount AS DOUBLE) AS allowed_amount, CAST(c.paid_amount AS DOUBLE) AS paid_amount,
       c.followup_within_7d, c.admission_type, c.diagnosis_group, c.provider_specialty, m.plan_type, c.readmitted_30d
FROM claims c JOIN members m ON c.member_id = m.member_id
WHERE c.readmitted_30d IN (0, 1)
  AND m.age IS NOT NULL AND m.chronic_conditions_count IS NOT NULL AND m.risk_score_baseline IS NOT NULL
  AND c.length_of_stay IS NOT NULL AND c.prior_ed_visits_6m IS NOT NULL AND c.medication_adherence IS NOT NULL
  AND c.allowed_amount IS NOT NULL AND c.paid_amount IS NOT NULL AND c.followup_within_7d IS NOT NULL
  AND c.admission_type IS NOT NULL AND c.diagnosis_group IS NOT NULL AND c.provider_specialty IS NOT NULL
  AND m.plan_type IS NOT NULL
"""
