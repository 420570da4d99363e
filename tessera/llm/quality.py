"""A quality classifier with naive Bayes support vectors.

Features are indicators of byte and word-shape n-grams. Each is scaled by the log ratio
of its frequencies in the two classes, counted over all texts learned from; a linear hinge
loss is then minimised by dual coordinate descent on a bounded sample of these, and a
logistic curve turns margins into probabilities.

Empty and null texts have no features and get the score of the model's intercept. With
labels of one class only, or none, every text gets the share of label 1 (one half
without labels). Rows without a label are not learned from. Repeated rows score alike;
other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.grams import indicators
from tessera.llm.tables import held_out, labelled_texts, read
from tessera.llm.words import chunks

DIMENSIONS = 1 << 14


@dataclass
class QualityModel:
    """Weights and squared lengths of features, and the curve from margin to probability."""

    weights: np.ndarray
    lengths: np.ndarray
    slope: float
    intercept: float


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class with each feature; the last feature counts all texts."""
    found = np.zeros((2, DIMENSIONS + 1), np.int64)
    for batch in batches:
        labels = batch.column("label").to_numpy()
        low = 0
        for part in chunks(batch.column("text")):
            own = labels[low : low + len(part)]
            texts, features = indicators(part, DIMENSIONS)
            for label in (0, 1):
                found[label, :-1] += np.bincount(features[own[texts] == label], minlength=DIMENSIONS)
                found[label, -1] += np.count_nonzero(own == label)
            low += len(part)
    labels, features = np.nonzero(found)
    yield pa.record_batch({"label": labels, "feature": features, "n": found[labels, features]})


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        low = 0
        for part in chunks(batch.column("text")):
            texts, features = indicators(part, DIMENSIONS)
            cuts = np.searchsorted(texts, np.arange(len(part) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(features.astype(np.int32)))
            labels = batch.column("label").slice(low, len(part))
            yield pa.record_batch([labels, lists], names=["label", "features"])
            low += len(part)


def dual_coordinate_descent(
    rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, cost: float, epochs: int
) -> np.ndarray:
    """Weights of a linear hinge-loss model over scaled indicator rows of unit length."""
    weights, alphas = np.zeros(len(scale)), np.zeros(len(rows))
    lengths = np.array([max(1e-9, float((scale[row] ** 2).sum())) for row in rows])
    ahead = max(1, np.count_nonzero(signs > 0)), max(1, np.count_nonzero(signs < 0))
    bounds = cost * len(rows) / 2 / np.where(signs > 0, *ahead)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            row = rows[i]
            values = scale[row] / np.sqrt(lengths[i])
            step = 1 - signs[i] * float(weights[row] @ values)
            alpha = min(max(alphas[i] + step, 0.0), bounds[i])
            weights[row] += (alpha - alphas[i]) * signs[i] * values
            alphas[i] = alpha
    return weights


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through margins, by Newton's method."""
    slope, intercept = 1.0, 0.0
    targets = np.where(labels > 0, 1 - 1 / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    x = np.stack([margins, np.ones(len(margins))])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(slope * margins + intercept, -30, 30)))
        weight = chance * (1 - chance) + 1e-6
        change = np.linalg.solve((x * weight) @ x.T + 1e-6 * np.eye(2), x @ (targets - chance))
        slope, intercept = slope + np.clip(change[0], -5, 5), intercept + np.clip(change[1], -5, 5)
    return float(slope), float(intercept)


def fit_quality(
    labelled: DataFrame, sample: int = 6000, cost: float = 1.0, epochs: int = 12, odds: float | None = None
) -> QualityModel:
    """Learn from rows of text and label (0 or 1). ``odds`` is the log odds of label 1 in
    general, for rows drawn with other shares.

    Log-count ratios cover all rows; the hinge-loss model sees about ``sample`` of them,
    half from each class where there are as many, drawn by a hash of the text. Copies of a
    text count once there.
    """
    label = F.col("label").cast("int").alias("label")
    labelled = labelled.where("label in (0, 1)").select("text", label)
    counted = labelled.mapInArrow(_class_counts, "label long, feature long, n long")
    counts = np.zeros((2, DIMENSIONS + 1))
    for row in counted.groupBy("label", "feature").agg(F.sum("n").alias("n")).collect():
        counts[row["label"], row["feature"]] = row["n"]
    texts = counts[:, -1]
    odds = float(np.log((texts[1] + 1) / (texts[0] + 1))) if odds is None else odds
    constant = QualityModel(np.zeros(DIMENSIONS), np.ones(DIMENSIONS), 0.0, odds)
    if not texts.all():
        return constant
    chances = (counts[:, :-1] + 1) / (texts[:, None] + 2)
    ratios = np.log(chances[1] / chances[0])

    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    distinct = labelled.select("label", F.xxhash64("text")).distinct().groupBy("label").count()
    distinct = {row["label"]: row["count"] for row in distinct.collect()}
    share = F.when(F.col("label") == 1, sample / 2 / distinct[1]).otherwise(sample / 2 / distinct[0])
    drawn = labelled.where(draw < share).distinct().mapInArrow(_features, "label int, features array<int>")
    rows = sorted(drawn.collect(), key=lambda row: (row["label"], row["features"]))
    labels = np.array([row["label"] for row in rows])
    if len(set(labels)) < 2:
        return constant
    found = [np.array(row["features"], np.int64) for row in rows]
    tested = np.arange(len(rows)) % 5 == 0

    def margins(weights: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.array([_margin(weights, ratios, found[i]) for i in np.flatnonzero(at)])

    kept = [found[i] for i in np.flatnonzero(~tested)]
    trial = dual_coordinate_descent(kept, 2 * labels[~tested] - 1, ratios, cost, epochs)
    slope, intercept = calibrate(margins(trial, tested), labels[tested])
    weights = dual_coordinate_descent(found, 2 * labels - 1, ratios, cost, epochs)
    drawn_odds = float(np.log((labels == 1).sum() / (labels == 0).sum()))
    return QualityModel(weights * ratios, ratios**2, slope, intercept + odds - drawn_odds)


def _margin(weights: np.ndarray, ratios: np.ndarray, row: np.ndarray) -> float:
    return float((weights[row] * ratios[row]).sum() / np.sqrt(max(1e-9, (ratios[row] ** 2).sum())))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add (or replace) ``quality``, the probability of label 1, in documents with a text."""

    def score(part: pa.Array) -> pa.Array:
        texts, features = indicators(part, DIMENSIONS)
        total = np.bincount(texts, model.weights[features], len(part))
        length = np.bincount(texts, model.lengths[features], len(part))
        margins = model.slope * total / np.sqrt(np.maximum(length, 1e-9)) + model.intercept
        return pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))))

    @F.arrow_udf("double")
    def probability(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [score(part) for part in chunks(column)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.float64())

    return documents.withColumn("quality", probability("text"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from labels of four fifths of them."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    labels = labels.where(~held_out(F.col("doc_id")) & F.col("label").isNotNull())
    counts = labels.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    odds = float(np.log((counts[0] + 1) / (counts[1] + 1)))
    scored = score_quality(documents, fit_quality(labelled_texts(documents, labels), odds=odds))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"),
    )
