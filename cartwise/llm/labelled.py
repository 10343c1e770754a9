"""Labelled training rows, held-out folds, and calibrated scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ``training_rows`` takes at most this many labelled documents.
TRAINING_ROWS = 20_000


def fold(doc_id: Column | str, folds: int) -> Column:
    """Stable fold of a document; a null id is in none (null)."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % folds


def training_rows(documents: DataFrame, labels: DataFrame, label: str, folds: int,
                  held_out: int, limit: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of up to ``limit`` labelled documents
    outside the held-out fold, chosen by a hash of their ids.  A document with
    several labels counts as 1 if any of them is."""
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .filter(fold("doc_id", folds) != held_out)
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    # At most ``limit`` ids, hence small enough to send to every task
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
