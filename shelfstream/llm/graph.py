"""Connected components of link tables, and helpers for tasks that work on one group after another."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.session import checkpoint_root


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every node of the links ``a``, ``b``.

    Alternates the large-star and small-star steps until every node points to the smallest
    node of its component.  Each step is one join against per-node minima, which Spark
    combines before shuffling, so a node with very many links is no bottleneck.  Every step
    is checkpointed to the shared folder.  Links with a null end are ignored.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("a is not null and b is not null and v > u")
    e = e.distinct().checkpoint()
    seen = _fingerprint(e)
    while seen[0]:
        both = e.union(e.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy(F.col("v").alias("at")).agg(F.least(F.min("u"), F.first("v")).alias("m"))
        e = both.where("u > v").join(least, F.col("v") == F.col("at")).select(F.col("u").alias("v"), F.col("m").alias("u")).distinct().checkpoint()
        least = e.groupBy(F.col("v").alias("at")).agg(F.min("u").alias("m"))
        moved = e.join(least, F.col("v") == F.col("at")).where("u > m").select(F.col("u").alias("v"), F.col("m").alias("u"))
        e = moved.union(least.select(F.col("at").alias("v"), F.col("m").alias("u"))).distinct().checkpoint()
        now = _fingerprint(e)
        if now == seen:
            break
        seen = now
    roots = e.select(F.col("u").alias("node")).distinct().withColumn("component", F.col("node"))
    return e.select(F.col("v").alias("node"), F.col("u").alias("component")).union(roots)


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the smallest row it is connected to."""
    at = np.arange(len(linked))
    while True:
        low = np.minimum(at, np.where(linked, at[None, :], len(at)).min(axis=1, initial=len(at)))
        low = low[low]
        if (low == at).all():
            return at
        at = low


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table for each run of rows with equal keys; the input is sorted by the keys (64-bit integers, no nulls)."""
    held: list[pa.RecordBatch] = []
    last: tuple | None = None
    for b in batches:
        if not b.num_rows:
            continue
        values = [np.asarray(b.column(k)) for k in keys]
        changed = np.zeros(b.num_rows, bool)
        for v in values:
            changed[1:] |= v[1:] != v[:-1]
        changed[0] = last is not None and last != tuple(v[0] for v in values)
        cuts = np.flatnonzero(changed)
        at = 0
        for c in cuts:
            if c > at:
                held.append(b.slice(at, c - at))
            yield pa.Table.from_batches(held)
            held, at = [], c
        held.append(b.slice(at))
        last = tuple(v[-1] for v in values)
    if held:
        yield pa.Table.from_batches(held)
