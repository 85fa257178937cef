"""Joining documents with their labels without shuffling texts where that can be avoided."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled ids that are sent to every executor at most, at about 20 bytes each; more are joined by a shuffle.
BROADCAST_ROWS = 4_000_000


def join_labels(docs: DataFrame, labels: DataFrame, label: str, how: str = "left") -> DataFrame:
    """Add column ``label`` of ``labels`` to ``docs`` by ``doc_id``.

    Repeated labels of one document count as their largest value, so rows
    are never multiplied. Null ids and null labels match nothing. A column
    ``label`` that ``docs`` has itself is replaced.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).alias(label))
    if known.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)
    return docs.drop(label).join(known, "doc_id", how)
