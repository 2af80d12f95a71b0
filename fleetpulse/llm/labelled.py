"""Labelled documents: which of them a classifier may learn from, and which test it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that tests a classifier; also for documents without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(True))


def training_texts(documents: DataFrame, labels: DataFrame, label: str, max_documents: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``max_documents`` labelled documents.

    The choice follows a hash of the id, so it is the same on every run and
    independent of how the tables are stored. Null labels and held-out
    documents are left out; an id labelled or stored twice counts once, with
    its largest label and text. Only the chosen ids, at most
    ``max_documents`` of them, are broadcast.
    """
    chosen = (labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.max("text").alias("text"), F.max("label").alias("label")))
