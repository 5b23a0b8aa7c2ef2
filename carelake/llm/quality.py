"""Text quality: a linear classifier on Naive Bayes features.

Indicators of short character sequences are scaled by how much more often they
occur in good texts than in bad ones (log-count ratios); a linear model with
hinge loss is then fitted by dual coordinate descent.  Margins become
probabilities by a logistic curve fitted to texts left out of the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.words import slices, text_bytes

#: Bytes in a feature, and the number of features as a power of two.
GRAM, BITS = 3, 17
#: Labelled texts used for the fit, the share of them kept for the logistic curve, and passes over the rest.
SAMPLE, SPARE, PASSES = 6000, 0.2, 12
COST = 1.0


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text, a few at a time: `text << BITS | feature`, sorted, for each slice of texts."""
    for a, b in slices(texts):
        data, edges = text_bytes(texts.slice(a, b - a))
        if len(data) < GRAM:
            yield np.empty(0, np.uint64)
            continue
        code = np.zeros(len(data) - GRAM + 1, np.uint32)
        for i in range(GRAM):
            code = (code + data[i : len(data) - GRAM + 1 + i] + np.uint32(1)) * np.uint32(0x9E3779B1)
        text = np.repeat(np.arange(b - a, dtype=np.uint64), np.diff(edges))
        inside = text[: len(code)] == text[GRAM - 1 :]
        keys = np.sort((text[: len(code)] << np.uint64(BITS) | (code >> np.uint32(32 - BITS)).astype(np.uint64))[inside])
        yield keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def _margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    found = []
    for (a, b), keys in zip(slices(texts), features(texts)):
        feature = (keys & np.uint64((1 << BITS) - 1)).astype(np.int64)
        text = (keys >> np.uint64(BITS)).astype(np.int64)
        total = np.bincount(text, weights[feature], b - a)
        found.append(total / np.sqrt(np.maximum(np.bincount(text, minlength=b - a), 1)))
    return np.concatenate(found) if found else np.empty(0)


@dataclass(frozen=True)
class Model:
    """Weight of each feature, and slope and intercept of the logistic curve."""

    weights: np.ndarray
    slope: float
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good."""
        return 1 / (1 + np.exp(-np.clip(self.slope * _margins(texts, self.weights) + self.intercept, -500, 500)))


def fit(texts: pa.Array, good: np.ndarray) -> Model:
    """Fits the model to texts and their labels (1 good, 0 bad).

    Both classes weigh the same in the fit.  Without one of the classes every
    score is that of the other, smoothed.
    """
    rows = [np.split(k & np.uint64((1 << BITS) - 1), np.searchsorted(k >> np.uint64(BITS), np.arange(1, b - a))) for (a, b), k in zip(slices(texts), features(texts))]
    rows = [r.astype(np.int64) for part in rows for r in part]
    good = np.asarray(good, np.int64)
    order = np.random.default_rng(1).permutation(len(good))
    spare, used = np.split(order, [int(len(order) * SPARE)])
    if min(good[used].sum(), len(used) - good[used].sum()) < 1:
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(1 << BITS), 0.0, float(np.log(share / (1 - share))))
    counts = [np.bincount(np.concatenate([rows[i] for i in used if good[i] == c]), minlength=1 << BITS) + 1.0 for c in (0, 1)]
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights = _coordinate_descent([rows[i] for i in used], good[used], ratio) * ratio
    spare = spare if 0 < good[spare].sum() < len(spare) else order
    margins = np.array([weights[rows[i]].sum() / np.sqrt(max(len(rows[i]), 1)) for i in spare])
    return Model(weights, *_logistic(margins, good[spare]))


def _coordinate_descent(rows: list[np.ndarray], good: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Weights of the scaled indicators that minimise hinge loss with an L2 penalty."""
    values = [ratio[r] / np.sqrt(max(len(r), 1)) for r in rows]
    squares = np.array([max(float(v @ v), 1e-12) for v in values])
    bound = COST * len(good) / (2 * np.where(good == 1, good.sum(), len(good) - good.sum()))
    sign, dual, weights = 2 * good - 1, np.zeros(len(rows)), np.zeros(len(ratio))
    draw = np.random.default_rng(2)
    for _ in range(PASSES):
        for i in draw.permutation(len(rows)):
            gradient = sign[i] * float(weights[rows[i]] @ values[i]) - 1
            new = min(max(dual[i] - gradient / squares[i], 0.0), bound[i])
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * sign[i] * values[i]
                dual[i] = new
    return weights


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with targets a little inside 0 and 1."""
    target = np.where(good == 1, (good.sum() + 1) / (good.sum() + 2), 1 / (len(good) - good.sum() + 2))
    scale = max(float(np.abs(margins).max()), 1e-9)
    design = np.column_stack([margins / scale, np.ones(len(margins))])
    point = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ point, -500, 500)))
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (target - p) - 1e-3 * point)
        point += np.clip(step, -5, 5)
    return float(point[0] / scale), float(point[1])


def held_out(key: Column) -> Column:
    """Whether a document is kept out of all fits: a fifth, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample: int = SAMPLE) -> Model:
    """Fits a model to at most `sample` labelled documents that are not held out.

    The sample is the same for the same labels, wherever they are stored.
    Labels other than 0 and 1 don't count; an id with several labels takes the
    smallest.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col(key))).groupBy(F.col(key).alias("_key")).agg(F.min(label).alias("_good"))
    chosen = known.orderBy(F.xxhash64("_key"), "_key").limit(sample)
    joined = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")
    # An id that repeats gives its smallest text alone, so no more than the sample reaches Spark's driver.
    joined = joined.groupBy("_key", "_good").agg(F.min("_text").alias("_text"))
    table = joined.select("_key", "_text", "_good").toArrow().sort_by([("_key", "ascending"), ("_text", "ascending")])
    return fit(pa.concat_arrays(table["_text"].chunks) if table.num_rows else pa.array([], pa.string()), table["_good"].to_numpy())


def probability(model: Model, text: Column) -> Column:
    """Probability that a text is good; empty and null texts get that of no evidence.  Only the texts go to Python."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return F.arrow_udf(score, "double", F.ArrowUDFType.SCALAR)(text)


def scored(documents: DataFrame, model: Model, text: str = "text", name: str = "score") -> DataFrame:
    """Adds the probability that a text is good."""
    return documents.withColumn(name, probability(model, F.col(f"`{text}`")))
