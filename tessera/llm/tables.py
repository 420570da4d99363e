"""Intermediate tables and shared column rules of the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.storage.workspace import checkpoint_dir


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder of the shared checkpoint location and read it back.

    Later steps then start from files that outlive any executor, and read only the
    columns they need. The folder stays until the checkpoint location is cleaned up.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tessera-{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keeping_columns(
    step: Callable[[DataFrame], DataFrame], documents: DataFrame, added: tuple[str, ...]
) -> DataFrame:
    """``step(documents)`` with just the documents' columns, also those that have the name
    of a column that the step adds."""
    aside = {name: f"_own_{name}" for name in documents.columns if name.lower() in added}
    done = step(documents.withColumnsRenamed(aside))
    return done.select(*(F.col(f"`{aside.get(name, name)}`").alias(name) for name in documents.columns))


def labelled_texts(documents: DataFrame, labels: DataFrame, most: int = 20000) -> DataFrame:
    """(text, label) of up to ``most`` documents of either label (0 or 1), each text once.

    The ids are drawn by hash from ``labels`` (doc_id, label) and broadcast, at most twice
    ``most`` of them, so the texts of other documents are neither moved nor kept.
    """
    draw = F.xxhash64("doc_id"), "doc_id"
    drawn = [labels.where(F.col("label") == label).orderBy(*draw).limit(most) for label in (0, 1)]
    ids = F.broadcast(drawn[0].union(drawn[1]).select("doc_id", F.col("label").cast("int").alias("label")))
    texts = documents.select("doc_id", "text").where("text is not null").join(ids, "doc_id")
    return written(texts.select("text", "label").distinct(), "labelled-texts")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
