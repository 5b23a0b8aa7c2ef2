"""Training frame, exact split, model objective, metrics and ROC-AUC."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.functions.levels import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from carelake.operators import features, metrics
from carelake.operators import model as M
from carelake.sources.tables import load_claims, load_members
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_training_frame_matches_duckdb(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    frame = features.readmission_training_frame(load_claims(spark, d), load_members(spark, d))
    assert_same_rows(frame.collect(), duck(d).sql(features.READMISSION_TRAINING_FRAME_SQL).fetchall())


def synthetic_frame(spark, n, positives):
    # Made-up frame: n rows, the first `positives` labelled 1, features varied by row number.
    df = spark.range(n).select(
        F.format_string("C%07d", "id").alias("claim_id"),
        *[(F.col("id") % (7 + i)).cast("int" if c in ("age", "chronic_conditions_count", "length_of_stay",
                                                       "prior_ed_visits_6m", "followup_within_7d") else "double")
          .alias(c) for i, c in enumerate(NUMERIC_FEATURES)],
        *[F.concat(F.lit("L"), (F.col("id") % 3).cast("string")).alias(c) for c in CATEGORICAL_FEATURES],
        (F.col("id") < positives).cast("int").alias("readmitted_30d"),
    )
    return df


def test_split_counts_are_exact(spark):
    split = features.stratified_split(synthetic_frame(spark, 18000, 4700))
    counts = {(r[0], r[1]): r[2] for r in split.groupBy("readmitted_30d", "is_test").count().collect()}
    assert counts[(1, True)] + counts[(0, True)] == 3600
    assert counts[(1, True)] == 940
    assert split.count() == 18000


def test_split_quota_largest_remainder(spark):
    q = {r["readmitted_30d"]: r["quota"] for r in features.test_quotas(synthetic_frame(spark, 10, 3)).collect()}
    assert q == {1: 1, 0: 1}


def test_split_ignores_partitioning(spark):
    frame = synthetic_frame(spark, 5000, 1300)
    a = features.stratified_split(frame.repartition(3)).where("is_test").select("claim_id").collect()
    b = features.stratified_split(frame.repartition(11)).where("is_test").select("claim_id").collect()
    assert sorted(r[0] for r in a) == sorted(r[0] for r in b)


def newton_solution(pdf):
    cols, names = [], []
    for c in NUMERIC_FEATURES:
        x = pdf[c].astype(float).to_numpy()
        s = x.std() or 1.0
        cols.append((x - x.mean()) / s)
        names.append(c)
    for c in CATEGORICAL_FEATURES:
        for v in sorted(pdf[c].unique()):
            cols.append((pdf[c] == v).astype(float).to_numpy())
            names.append(f"{c}={v}")
    X = np.column_stack([np.ones(len(pdf))] + cols)
    y = pdf["readmitted_30d"].to_numpy().astype(float)
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    pen = np.ones(X.shape[1])
    pen[0] = 0
    beta = np.zeros(X.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-X @ beta))
        step = np.linalg.solve((X * (w * p * (1 - p))[:, None]).T @ X + np.diag(pen),
                               X.T @ (w * (p - y)) + pen * beta)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return dict(zip(["intercept"] + names, beta))


def test_coefficients_match_newton_solution(spark, small_dir):
    frame = features.readmission_training_frame(load_claims(spark, small_dir), load_members(spark, small_dir))
    terms = dict(M.coefficient_terms(M.fit_readmission_model(frame)))
    expected = newton_solution(frame.toPandas())
    assert set(terms) == set(expected)
    assert max(abs(terms[k] - expected[k]) for k in expected) < 1e-4


def test_save_load_and_unseen_levels(spark, small_dir, scratch):
    frame = features.readmission_training_frame(load_claims(spark, small_dir), load_members(spark, small_dir))
    model = M.fit_readmission_model(frame)
    M.save_model(model, f"{scratch}/model")
    again = M.load_model(f"{scratch}/model")
    a = M.score(model, frame, keep=["claim_id"]).orderBy("claim_id", "_p").select("_p").collect()
    b = M.score(again, frame, keep=["claim_id"]).orderBy("claim_id", "_p").select("_p").collect()
    assert a == b
    unseen = frame.limit(1).withColumn("admission_type", F.lit("never seen"))
    vec = again.transform(unseen).select("admission_type__vec").first()[0]
    assert vec.numNonzeros() == 0


def test_missing_model_is_a_clear_error(spark, scratch):
    with pytest.raises(FileNotFoundError, match="not found"):
        M.load_model(f"{scratch}/absent")


def test_missing_feature_is_named(spark, small_dir, scratch):
    frame = features.readmission_training_frame(load_claims(spark, small_dir), load_members(spark, small_dir))
    model = M.fit_readmission_model(frame)
    with pytest.raises(ValueError, match="plan_type"):
        M.score(model, frame.drop("plan_type"))


def test_threshold_metrics(spark):
    # Counts chosen so the scores come out as accuracy .6808, precision .4284, recall .6649, F1 .5211.
    rows = [(0.9, 1)] * 625 + [(0.7, 0)] * 834 + [(0.2, 1)] * 315 + [(0.1, 0)] * 1826 + [(0.5, 1)] * 0
    m = metrics.classification_metrics(spark.createDataFrame(rows, "_p double, readmitted_30d int")).first()
    assert (round(m["accuracy"], 4), round(m["precision"], 4), round(m["recall"], 4), round(m["f1_score"], 4)) == \
        (0.6808, 0.4284, 0.6649, 0.5211)
    edge = metrics.classification_metrics(spark.createDataFrame([(0.5, 1), (0.49, 0)], "_p double, readmitted_30d int"))
    assert edge.first()["tp"] == 1  # exactly 0.5 predicts 1
    none = metrics.classification_metrics(spark.createDataFrame([(0.1, 1), (0.2, 0)], "_p double, readmitted_30d int"))
    assert none.first()["precision"] == 0.0 and none.first()["f1_score"] == 0.0


def test_grouped_auc_matches_pairwise_count(spark):
    # Made-up scores with ties, in two groups.
    rng = np.random.default_rng(7)
    rows = [(int(g), float(np.round(rng.random(), 2)), int(rng.random() < 0.3)) for g in (0, 1) for _ in range(400)]
    df = spark.createDataFrame(rows, "g int, _p double, readmitted_30d int")
    got = {r["g"]: r["roc_auc"] for r in metrics.grouped_roc_auc(df, ["g"]).collect()}
    for g in (0, 1):
        pos = [p for gg, p, y in rows if gg == g and y == 1]
        neg = [p for gg, p, y in rows if gg == g and y == 0]
        wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
        assert got[g] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
    single = spark.createDataFrame([(0.3, 1), (0.4, 1)], "_p double, readmitted_30d int")
    assert metrics.grouped_roc_auc(single).first()["roc_auc"] is None


def test_score_summary_matches_direct_counts(spark):
    # Made-up scores in three groups.
    rng = np.random.default_rng(11)
    rows = [(int(g), float(np.round(rng.random(), 3)), int(rng.random() < 0.4)) for g in (0, 1, 2) for _ in range(300)]
    df = spark.createDataFrame(rows, "g int, _p double, readmitted_30d int")
    got = {r["g"]: r for r in metrics.score_summary(df, ["g"]).collect()}
    for g in (0, 1, 2):
        mine = [(p, y) for gg, p, y in rows if gg == g]
        r = got[g]
        assert r["rows"] == len(mine) and r["positives"] == sum(y for _, y in mine)
        assert r["tp"] + r["fp"] == sum(1 for p, _ in mine if p >= 0.5)
        assert r["probability_sum"] == pytest.approx(sum(p for p, _ in mine))


def test_split_with_a_hot_group_of_copies(spark):
    # Made-up frame where one repeated row is a third of all rows.
    base = synthetic_frame(spark, 2000, 500)
    one = base.where("claim_id = 'C0000007'")
    copies = one.withColumn("_x", F.explode(F.sequence(F.lit(1), F.lit(1000)))).drop("_x")
    frame = base.unionByName(copies)
    n = frame.count()
    split = features.stratified_split(frame, test_size=0.2, seed=3)
    assert split.count() == n
    t = split.where("is_test").groupBy("readmitted_30d").count().collect()
    quotas = {r["readmitted_30d"]: r["quota"] for r in features.test_quotas(frame).collect()}
    assert {r[0]: r[1] for r in t} == {k: v for k, v in quotas.items() if v}
    a = sorted(map(tuple, split.collect()), key=repr)
    b = sorted(map(tuple, features.stratified_split(frame.repartition(7), test_size=0.2, seed=3).collect()), key=repr)
    assert a == b


def test_split_boundary_inside_a_group_of_copies(spark, monkeypatch):
    # Made-up frame: 1,000 copies of one label-0 row and ten distinct label-1 rows.
    monkeypatch.setattr(features, "_COPY_CHUNK", 64)
    base = synthetic_frame(spark, 2000, 1000)
    copies = (base.where("claim_id = 'C0001500'")
              .withColumn("_x", F.explode(F.sequence(F.lit(1), F.lit(1000)))).drop("_x"))
    frame = copies.unionByName(base.where("readmitted_30d = 1").limit(10))
    split = features.stratified_split(frame, test_size=0.2, seed=1)
    counts = {(r[0], r[1]): r[2] for r in split.groupBy("readmitted_30d", "is_test").count().collect()}
    assert counts == {(0, True): 200, (0, False): 800, (1, True): 2, (1, False): 8}


def test_quotas_of_very_large_labels(spark):
    from carelake.operators import features

    counts = spark.createDataFrame([(0, 10**12), (1, 3 * 10**11 + 1)], "readmitted_30d int, n_c bigint")
    quotas = features.quotas_from_counts(counts)
    # Shares are 200000000000.6 and 60000000000.4; the larger remainder gets the row left over.
    assert {r["readmitted_30d"]: r["quota"] for r in quotas.collect()} == {0: 2 * 10**11 + 1, 1: 6 * 10**10}


def test_a_damaged_model_is_an_error_and_a_missing_one_another(spark, scratch):
    import os

    import pytest

    from carelake.operators import model as M

    with pytest.raises(FileNotFoundError):
        M.load_model(f"{scratch}/none")
    os.makedirs(f"{scratch}/damaged/metadata")
    with pytest.raises(Exception) as found:
        M.load_model(f"{scratch}/damaged")
    assert not isinstance(found.value, FileNotFoundError)


def test_scored_rows_are_read_once(spark, scratch):
    spark.createDataFrame([("a", 0.2, 0), ("a", 0.7, 1), ("b", 0.4, 1)], "g string, _p double, readmitted_30d int").write.parquet(f"{scratch}/scored")
    summary = metrics.score_summary(spark.read.parquet(f"{scratch}/scored"), ["g"])
    assert summary._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert {r["g"]: r["roc_auc"] for r in summary.collect()} == {"a": 1.0, "b": None}
