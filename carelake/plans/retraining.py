"""Retraining and validation jobs of the readmission model."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import iso_date, utc
from carelake.functions.levels import FEATURE_COLUMNS, LABEL
from carelake.operators import episodes, features, metrics, monitoring
from carelake.operators import model as M
from carelake.operators.folds import member_folds
from carelake.plans.model import SCORING_MODEL_TOL, model_path, readmission_training_frame, stored_frame
from carelake.plans.monitoring import scored_records
from carelake.plans.workspace import workspace
from carelake.sources.files import read_if_present, read_table, write_table
from carelake.sources.tables import load_claims, load_members, load_score_requests, table_path

FOLDS = 5


def record_current_model(spark: SparkSession, path: str, registry: str) -> None:
    """Note at ``registry`` that scoring jobs should use the model saved at ``path``."""
    now = F.date_format(utc(F.current_timestamp()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    write_table(spark.range(1).select(F.lit(path).alias("model_path"), now.alias("recorded_at_utc")).coalesce(1), registry)


def current_model_path(spark: SparkSession, data_dir: str) -> str:
    """The model that the last retraining left current, else the one that the training job saved."""
    record = read_if_present(spark, workspace(spark, data_dir, "models", "current"))
    return record.first()["model_path"] if record is not None else model_path(spark, data_dir)


def retrain(saved: PipelineModel, saved_rows: int, frame: DataFrame, labelled: DataFrame, candidate_path: str) -> DataFrame:
    """Fit a candidate with the outcomes reported so far, and test both models on the latest month.

    ``labelled`` holds the features, ``month`` and the reported outcome of
    scored records.  Its latest month is the test, all earlier ones join
    ``frame`` for the fit.  The candidate is saved at ``candidate_path`` and
    becomes current only if its ROC-AUC is higher.
    """
    spark = frame.sparkSession
    latest = labelled.agg(F.max("month")).first()[0]
    columns = [*FEATURE_COLUMNS, LABEL]
    test = labelled.where(F.col("month") == latest).select(*columns)
    train = frame.select(*columns).unionByName(labelled.where(F.col("month") < latest).select(*columns)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = train.count()
        candidate = M.fit_readmission_model(train, tol=SCORING_MODEL_TOL)
    finally:
        train.unpersist()
    M.save_model(candidate, candidate_path)
    scored = [M.score(model, test, keep=[LABEL]).withColumn("model", F.lit(name)) for name, model in (("saved", saved), ("candidate", candidate))]
    # Two rows at most: one for each model.
    found = {r["model"]: r for r in metrics.score_summary(scored[0].unionByName(scored[1]), ["model"]).collect()}
    auc = {name: found[name]["roc_auc"] if name in found else None for name in ("saved", "candidate")}
    better = auc["candidate"] is not None and auc["candidate"] > auc["saved"]
    tested = found["saved"]["rows"] if found else 0
    return spark.createDataFrame(
        [("saved", saved_rows, tested, auc["saved"], not better), ("candidate", rows, tested, auc["candidate"], better)],
        "model string, training_rows bigint, test_rows bigint, roc_auc double, is_current boolean",
    )


def scheduled_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on claims and reported outcomes; a missing saved model is an error naming its path.

    Each run saves its candidate under a version of its own and records which
    model is current (see ``current_model_path``).
    """
    path = model_path(spark, data_dir)
    saved = M.load_model(path)
    saved_rows = spark.read.json(workspace(spark, data_dir, "models", "model_metrics.json")).first()["rows_used_for_training"]
    outcomes = monitoring.latest_outcomes(spark.read.parquet(table_path(data_dir, "score_outcomes")))
    known = scored_records(load_score_requests(spark, data_dir)).join(outcomes, ["request_id", "record_index"])
    store = workspace(spark, data_dir, "models", "labelled_records")
    write_table(known, store)
    version = workspace(spark, data_dir, "models", "versions", uuid.uuid4().hex)
    result = retrain(saved, saved_rows, readmission_training_frame(spark, data_dir), read_table(spark, store), version)
    current = version if result.where("is_current").first()["model"] == "candidate" else path
    record_current_model(spark, current, workspace(spark, data_dir, "models", "current"))
    return result


def cross_validate(frame: DataFrame, folds: int, scratch: str) -> DataFrame:
    """Per fold: members and rows tested, rows trained on, and the ROC-AUC of a model that never saw its members.

    ``frame`` carries ``member_id`` beside the features and the label.
    """
    write_table(member_folds(frame, folds, f"{scratch}/ranked"), f"{scratch}/folds")
    dealt = read_table(frame.sparkSession, f"{scratch}/folds").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = dealt.groupBy("fold").agg(F.count_distinct("member_id").alias("test_members"), F.count(F.lit(1)).alias("test_rows")).collect()
        total = sum(r["test_rows"] for r in sizes)
        scored = []
        for r in sizes:
            model = M.fit_readmission_model(dealt.where(F.col("fold") != r["fold"]), tol=SCORING_MODEL_TOL)
            scored.append(M.score(model, dealt.where(F.col("fold") == r["fold"]), keep=["fold", LABEL]))
        auc = {r["fold"]: r["roc_auc"] for r in metrics.grouped_roc_auc(reduce(DataFrame.unionByName, scored), ["fold"]).collect()} if scored else {}
    finally:
        dealt.unpersist()
    rows = [(r["fold"], r["test_members"], r["test_rows"], total - r["test_rows"], auc[r["fold"]]) for r in sorted(sizes)]
    return frame.sparkSession.createDataFrame(
        rows, "fold int, test_members bigint, test_rows bigint, training_rows bigint, roc_auc double")


def readmission_model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = features.readmission_training_frame(load_claims(spark, data_dir), load_members(spark, data_dir), keep=("member_id",))
    return cross_validate(frame, FOLDS, workspace(spark, data_dir, "models", "cross_validation"))


def compare_with_history(frame: DataFrame, history: DataFrame) -> DataFrame:
    """ROC-AUC of the readmission model with and without a stay's history: rows (features, roc_auc), on the same test rows.

    ``frame`` carries member_id and service_date.  The time since the last
    discharge enters as its inverse, so that none before counts as long ago.
    """
    known = [F.coalesce(c, F.lit(0)).alias(c) for c in episodes.HISTORY[:-1]] + [F.coalesce(F.try_divide(F.lit(1), episodes.HISTORY[-1]), F.lit(0)).alias("recency")]
    extra = (*episodes.HISTORY[:-1], "recency")
    split = features.stratified_split(frame, test_size=0.2, seed=42).withColumn("service_date", iso_date(F.col("service_date")))
    rows = split.join(history, ["member_id", "service_date"], "left").select(*FEATURE_COLUMNS, LABEL, "is_test", *known).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = []
        for name, more in (("base", ()), ("with_history", extra)):
            model = M.fit_readmission_model(rows.where("not is_test"), tol=SCORING_MODEL_TOL, extra=more)
            score = metrics.grouped_roc_auc(M.score(model, rows.where("is_test"), keep=[LABEL])).first()["roc_auc"]
            found.append((name, score))
    finally:
        rows.unpersist()
    return frame.sparkSession.createDataFrame(found, "features string, roc_auc double")


def stay_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores every stay's history, and beside it what the history adds to the readmission model."""
    claims = load_claims(spark, data_dir)
    path = workspace(spark, data_dir, "features", "stay_history")
    write_table(episodes.stay_history_features(claims), path)
    history = read_table(spark, path)
    frame = stored_frame(claims, load_members(spark, data_dir), workspace(spark, data_dir, "frames", "history"), keep=("member_id", "service_date"))
    write_table(compare_with_history(frame, history).coalesce(1), workspace(spark, data_dir, "features", "stay_history_auc"))
    return history
