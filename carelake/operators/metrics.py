"""Evaluation of scored rows: threshold metrics and exact, distributed ROC-AUC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Score buckets for the prefix sums behind ROC-AUC; scores are probabilities in [0, 1].
# Only non-empty buckets exist, so a fine grid costs nothing on small inputs and keeps
# each within-bucket window small on large ones (at most 2**20 bucket rows per group).
_AUC_BUCKETS = 1 << 20


def classification_metrics(scored: DataFrame, prob: str = "_p", label: str = "readmitted_30d",
                           threshold: float = 0.5) -> DataFrame:
    """One row: accuracy, and precision, recall and F1 of class 1 (0 on an empty denominator)."""
    pred = F.col(prob) >= threshold
    y = F.col(label) == 1
    agg = scored.agg(
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"),
    )

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    return agg.select(
        "tp", "fp", "fn", "tn",
        ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
    )


def score_summary(scored: DataFrame, group_cols=(), prob: str = "_p", label: str = "readmitted_30d",
                  threshold: float = 0.5) -> DataFrame:
    """Per group: rows, positives, probability sum, confusion counts at ``threshold`` and exact ROC-AUC.

    Everything comes from one aggregation of the scored rows into distinct
    (group, score) counts, so the rows are scored once.  AUC = sum over
    positives of (negatives scored lower + half the negatives scored equal)
    / (positives * negatives), null when a group has one label only.  The
    negatives scored lower are counted within each score bucket first; a
    bucket's totals then meet those of the buckets below it, so no window
    spans a whole group's scores.  Rows with a null group are left out.
    """
    g = list(group_cols)
    per_score = scored.groupBy(*g, F.col(prob).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    for c in g:
        per_score = per_score.where(F.col(c).isNotNull())
    per_score = per_score.withColumn(
        "_bk", F.least(F.greatest(F.floor(F.col("_s") * _AUC_BUCKETS), F.lit(0)), F.lit(_AUC_BUCKETS - 1)))
    inside = Window.partitionBy(*g, "_bk").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("_below", F.coalesce(F.sum("_neg").over(inside), F.lit(0)))
    rows = F.col("_pos") + F.col("_neg")
    flagged = F.col("_s") >= threshold
    totals = {
        "rows": rows, "positives": F.col("_pos"), "negatives": F.col("_neg"), "probability_sum": F.col("_s") * rows,
        "tp": F.when(flagged, F.col("_pos")).otherwise(0), "fp": F.when(flagged, F.col("_neg")).otherwise(0),
        "fn": F.when(~flagged, F.col("_pos")).otherwise(0), "tn": F.when(~flagged, F.col("_neg")).otherwise(0),
    }
    buckets = ranked.groupBy(*g, "_bk").agg(
        F.sum(F.col("_pos") * (F.col("_below") + 0.5 * F.col("_neg"))).alias("_within"), *[F.sum(c).alias(name) for name, c in totals.items()])
    running = Window.partitionBy(*g).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_lower", F.coalesce(F.sum("negatives").over(running), F.lit(0)).cast("double"))
    out = buckets.groupBy(*g).agg(
        F.sum(F.col("_within") + F.col("positives") * F.col("_lower")).alias("_num"), *[F.sum(name).alias(name) for name in totals])
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_num") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return out.select(*g, auc.alias("roc_auc"), "rows", "positives", "negatives", "probability_sum",
                      "tp", "fp", "fn", "tn")


def threshold_scores(summary: DataFrame) -> list:
    """Accuracy, precision, recall and F1 columns from a ``score_summary`` (0 on an empty denominator)."""
    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return [
        ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
    ]


def grouped_roc_auc(scored: DataFrame, group_cols=(), prob: str = "_p", label: str = "readmitted_30d") -> DataFrame:
    """Exact ROC-AUC per group (ties earn half); null when a group has one label only."""
    return score_summary(scored, group_cols, prob, label).select(*group_cols, "roc_auc")
