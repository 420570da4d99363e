"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed byte trigrams of its letters.
Each language is a few centroids, found by spherical k-means on a bounded sample of its
labelled texts; a text gets the language of the centroid with the highest cosine. A
text is rejected when it has no letter, or when it is long enough to judge and much
farther from every centroid than the sampled texts of the language it is nearest to.

Defined cases: a null text or one without letters is ``und`` with score 0 and rejected;
a text too short for a trigram gets the most frequent language with score 0 and is
kept; without any labelled text everything is ``und`` and rejected. Ties go to the
language that sorts first. Repeated rows are scored alike; other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.grams import trigram_counts
from tessera.llm.tables import held_out, keeping_columns, read
from tessera.llm.words import chunks

DIMENSIONS = 4096
UNKNOWN = "und"
#: Texts with fewer distinct trigrams lie far from any centroid whatever their language.
ENOUGH = 60


def _letters() -> np.ndarray:
    """Letters count without case and non-ASCII bytes as they are; the rest is a gap."""
    table = np.zeros(256, np.uint32)
    table[0x61:0x7B] = table[0x41:0x5B] = np.arange(1, 27)
    table[0x80:] = np.arange(0x80, 0x100)
    return table


_LETTERS = _letters()


@dataclass
class LanguageModel:
    """Unit centroids with their languages and the lowest cosine each accepts."""

    weights: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    accepts: np.ndarray
    usual: str


def _vectors(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    vectors = np.log1p(trigram_counts(column, _LETTERS, DIMENSIONS)) * weights
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, lengths, out=vectors, where=lengths > 0)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, texts = np.zeros(DIMENSIONS + 1, np.int64), 0
    for batch in batches:
        for part in chunks(batch.column(0)):
            found[:-1] += (trigram_counts(part, _LETTERS, DIMENSIONS) > 0).sum(0)
            texts += len(part)
    found[-1] = texts
    yield pa.record_batch({"feature": np.arange(DIMENSIONS + 1), "n": found})


def _cluster(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Unit centroids by spherical k-means, started from vectors far from each other."""
    picked = [0]
    for _ in range(1, min(clusters, len(vectors))):
        picked.append(int(np.argmin((vectors @ vectors[picked].T).max(1))))
    centroids = vectors[picked]
    for _ in range(10):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[nearest == i].sum(0) for i in range(len(centroids))])
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(lengths > 0, sums / np.maximum(lengths, 1e-9), centroids)
    return centroids.astype(np.float32)


def fit_languages(
    labelled: DataFrame, clusters: int = 3, sample: int = 400, tolerance: float = 0.5
) -> LanguageModel:
    """Learn from (text, lang) rows; rows without text or language are ignored.

    Document frequencies come from all rows; centroids from about ``sample`` distinct texts
    of each language, drawn by a hash of the text. A text is accepted down to
    ``tolerance`` times the first percentile of the sample's cosines.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    copies = labelled.groupBy("lang", F.xxhash64("text").alias("text")).agg(F.count("*").alias("rows"))
    counted = copies.groupBy("lang").agg(F.sum("rows").alias("rows"), F.count("*").alias("texts")).collect()
    sizes = {row["lang"]: row["rows"] for row in counted}
    texts = {row["lang"]: row["texts"] for row in counted}
    if not sizes:
        nothing = np.zeros((0, DIMENSIONS), np.float32)
        return LanguageModel(np.ones(DIMENSIONS), [], nothing, np.zeros(0), UNKNOWN)
    counted = labelled.select("text").mapInArrow(_document_counts, "feature long, n long")
    counts = np.zeros(DIMENSIONS + 1)
    for row in counted.groupBy("feature").agg(F.sum("n").alias("n")).collect():
        counts[row["feature"]] = row["n"]
    weights = (np.log((1 + counts[-1]) / (1 + counts[:-1])) + 0.1).astype(np.float32)

    shares = F.create_map(*(F.lit(x) for k, n in texts.items() for x in (k, sample / n)))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        texts = pa.array(rows["text"], pa.string())
        vectors = np.concatenate([_vectors(part, weights) for part in chunks(texts)])
        vectors = vectors[vectors.any(1)]
        centroids = _cluster(vectors, clusters) if len(vectors) else vectors
        lowest = np.percentile((vectors @ centroids.T).max(1), 1) if len(vectors) else 0.0
        found = {"lang": rows["lang"].iloc[0], "accepts": tolerance * lowest}
        return pd.DataFrame([found | {"centroid": x.tobytes()} for x in centroids])

    drawn = labelled.where(draw < shares[F.col("lang")]).distinct().groupBy("lang")
    rows = drawn.applyInPandas(fit, "lang string, accepts double, centroid binary").collect()
    rows = sorted(rows, key=lambda row: (row["lang"], bytes(row["centroid"])))
    centroids = np.frombuffer(b"".join(row["centroid"] for row in rows), np.float32)
    return LanguageModel(
        weights,
        [row["lang"] for row in rows],
        centroids.reshape(-1, DIMENSIONS),
        np.array([row["accepts"] for row in rows]),
        min(sizes, key=lambda lang: (-sizes[lang], lang)),
    )


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language``: a struct of lang, score (cosine, 0 to 1) and accepted. It replaces
    a column of that name."""
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])

    def predict(part: pa.Array) -> pa.Array:
        vectors = _vectors(part, model.weights)
        cosines = vectors @ model.centroids.T
        nearest = np.argmax(cosines, axis=1)
        score = np.clip(cosines[np.arange(len(part)), nearest].astype(float), 0, 1)
        short = ~vectors.any(1)
        langs = np.where(short, model.usual, np.array(model.languages, object)[nearest])
        brief = np.count_nonzero(vectors, axis=1) < ENOUGH
        accepted = brief | (score >= model.accepts[nearest])
        columns = [pa.array(langs, pa.string()), pa.array(score), pa.array(accepted)]
        return pa.StructArray.from_arrays(columns, fields=list(kind))

    @F.arrow_udf("lang string, score double, accepted boolean")
    def nearest(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [predict(part) for part in chunks(column)]
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    unknown = F.struct(
        F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted")
    )
    if not model.languages:
        return documents.withColumn("language", unknown)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.withColumn("language", nearest("text")).withColumn(
        "language", F.when(lettered, F.col("language")).otherwise(unknown)
    )


def learn_from(documents: DataFrame) -> LanguageModel:
    """A model of the labelled documents that are not held out."""
    return fit_languages(documents.where(~held_out(F.col("doc_id"))))


def keep_identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language is recognised, unchanged."""
    return keeping_columns(lambda own: identify(own, model).where("language.accepted"), documents, ("language",))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them."""
    documents = read(spark, folder, "documents")
    return identify(documents.select("doc_id", "text"), learn_from(documents)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.accepted").alias("accepted"),
    )
