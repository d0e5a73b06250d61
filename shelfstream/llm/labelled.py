"""Bounded samples of labelled documents, and the folds that keep some documents out of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_texts(documents: DataFrame, labels: DataFrame, per_class: int) -> tuple[DataFrame, dict[int, int]]:
    """``doc_id``, ``text`` and ``label`` of up to ``per_class`` documents of label 0 and of label 1, and both totals.

    The sample is the lowest ids by hash.  Null labels and ids are left out; a document with
    both labels counts as 1.
    """
    clean = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    totals = {0: 0, 1: 0} | {r["label"]: r["count"] for r in clean.groupBy("label").count().collect()}
    low = [clean.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    picked = low[0].union(low[1])
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), totals
