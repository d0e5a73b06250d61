"""Near-duplicate embeddings: an inverted multi-index with verified links.

Two codebooks, one for each half of the vectors, span a grid of cells.  A vector lives in the
cell of its nearest centroids and visits further cells in the order of their summed excess
distance, as far as the target recall needs.  Every pair is compared in one cell, the one with
the higher number, by its exact cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.graph import connected_components, whole_groups
from shelfstream.session import new_workspace

SIMILARITY = 0.95
TARGET_RECALL = 0.995
CELL_VECTORS = 1024
MOST_CENTROIDS = 512
SAMPLE = 16384  # vectors that the codebooks and the visiting distance are fitted on
BLOCK, OTHERS, MOST_SPREAD = 512, 2048, 16


def _unit(vectors: np.ndarray) -> np.ndarray:
    v = vectors.astype(np.float64)
    return v / np.linalg.norm(v, axis=-1, keepdims=True)


def _excess(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance to every centroid beyond that to the nearest one."""
    d = (centroids**2).sum(1) - 2 * points @ centroids.T
    return d - d.min(axis=1, keepdims=True)


def _codebook(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    c = points[rng.choice(len(points), k, replace=len(points) < k)].copy()
    for _ in range(rounds):
        at = _excess(points, c).argmin(1)
        n = np.bincount(at, minlength=k)
        for d in range(points.shape[1]):
            total = np.bincount(at, points[:, d], k)
            c[n > 0, d] = total[n > 0] / n[n > 0]
    return c


def fit_index(sample: np.ndarray, centroids: int, similarity: float, recall: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Two codebooks and the excess distance to visit.

    The distance is the ``recall`` quantile of the excess at which sample vectors reach the
    cells of random neighbours that are exactly as far away as the similarity allows.
    """
    rng = np.random.default_rng(5)
    x = _unit(sample)
    half = x.shape[1] // 2
    books = _codebook(x[:, :half], centroids, rng), _codebook(x[:, half:], centroids, rng)
    noise = rng.standard_normal((4, *x.shape))
    noise -= (noise * x).sum(-1, keepdims=True) * x
    near = (similarity * x + np.sqrt(1 - similarity**2) * _unit(noise)).reshape(-1, x.shape[1])
    cost = np.zeros(len(near))
    for points, towards, book in ((x[:, :half], near[:, :half], books[0]), (x[:, half:], near[:, half:], books[1])):
        home = _excess(towards, book).argmin(1)
        cost += np.tile(_excess(points, book), (4, 1))[np.arange(len(near)), home]
    return *books, float(np.quantile(cost, recall))


def _place(first: np.ndarray, second: np.ndarray, reach: float, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = width // 2
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                b = whole.slice(at, 2048)
                x = _unit(np.asarray(b.column("embedding").flatten()).reshape(-1, width))
                one, two = _excess(x[:, :half], first), _excess(x[:, half:], second)
                home = one.argmin(1) * len(second) + two.argmin(1)
                cost = (one[:, :, None] + two[:, None, :]).reshape(len(x), -1)
                row, cell = np.nonzero((cost <= reach) & (np.arange(cost.shape[1]) > home[:, None]))
                row, cell = np.concatenate([np.arange(len(x)), row]), np.concatenate([home, cell])
                order = np.argsort(row, kind="stable")
                starts = np.searchsorted(row[order], np.arange(len(x) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {"vec_id": b.column("vec_id"), "home": home, "cells": pa.ListArray.from_arrays(starts, cell[order]), "embedding": b.column("embedding")}
                )

    return run


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    at = np.arange(n)
    while True:
        low = at.copy()
        np.minimum.at(low, a, at[b])
        np.minimum.at(low, b, at[a])
        low = low[low]
        if (low == at).all():
            return at
        at = low


def _compare(similarity: float, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches, ["cell", "i", "j"]):
            ids, kind = np.asarray(t["vec_id"]), np.asarray(t["role"])
            x = _unit(np.asarray(t["embedding"].combine_chunks().flatten()).reshape(-1, width))
            mine, other = np.flatnonzero(kind == 0), np.flatnonzero(kind > 0)
            if not len(mine) or not len(other):
                continue
            close = x[mine] @ x[other].T >= similarity
            close &= (kind[other] == 2) | (ids[mine][:, None] < ids[other])  # two residents meet twice
            a, b = np.nonzero(close)
            if not len(a):
                continue
            names, at = np.unique(ids, return_inverse=True)
            a, b = at[mine[a]], at[other[b]]
            links = np.bincount(a, minlength=len(names)) + np.bincount(b, minlength=len(names))
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_pydict({"a": names[some], "b": names[_roots(len(names), a, b)[some]], "links": links[some]})

    return run


def _link(sound: DataFrame, width: int, n: int, work: str, similarity: float, recall: float) -> None:
    """Writes the links among ``n`` vectors of one length to ``work``/links."""
    sample = sound.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toPandas()["embedding"]
    centroids = min(MOST_CENTROIDS, max(1, round((n / CELL_VECTORS) ** 0.5)))
    first, second, reach = fit_index(np.stack(sample.to_numpy()), centroids, similarity, recall)

    kind = sound.schema["embedding"].dataType.simpleString()
    sound.mapInArrow(_place(first, second, reach, width), f"vec_id long, home long, cells array<long>, embedding {kind}").write.parquet(f"{work}/placed")
    placed = sound.sparkSession.read.parquet(f"{work}/placed")
    visits = placed.select("home", F.explode("cells").alias("cell"))
    size = visits.groupBy("cell").agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col("home") == F.col("cell")).alias("own")).where("own > 0")

    def pieces(count: str, most: int, least: int):
        return F.greatest(F.ceil(F.col(count) / most), F.least(F.lit(MOST_SPREAD), F.ceil(F.col(count) / least))).cast("long")

    parts = size.select("cell", pieces("own", BLOCK, BLOCK // 8).alias("blocks"), pieces("all", OTHERS, OTHERS // 4).alias("slices"))
    rows = placed.select("vec_id", "home", "embedding", F.explode("cells").alias("cell")).join(parts, "cell")
    spot = F.xxhash64("vec_id")
    def upto(c: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(c) - 1))

    residents = rows.where("home = cell").select("cell", F.pmod(spot, F.col("blocks")).alias("i"), upto("slices").alias("j"), F.lit(0).alias("role"), "vec_id", "embedding")
    others = rows.select(
        "cell", upto("blocks").alias("i"), F.pmod(spot, F.col("slices")).alias("j"), F.when(F.col("home") == F.col("cell"), 1).otherwise(2).alias("role"), "vec_id", "embedding"
    )
    units = residents.union(others).repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j")
    units.mapInArrow(_compare(similarity, width), "a long, b long, links long").write.parquet(f"{work}/links")


def near_vectors(embeddings: DataFrame, similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> DataFrame:
    """One row per row of ``embeddings`` (``vec_id``, ``embedding``; other columns are ignored).

    ``n_links`` is the number of other vectors with a cosine of at least ``similarity``,
    ``component_id`` the smallest id reachable by links, and ``kept`` true where that is the
    vector's own id.  Vectors that are null, zero or not finite link with nothing, and vectors of
    different lengths not with each other.  Rows that share an id count as one vector, the largest of them.
    """
    spark = embeddings.sparkSession
    work = new_workspace(spark, "near-vectors")
    everything = embeddings.select("vec_id", "embedding")
    fine = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))) & F.exists("embedding", lambda v: v != 0)
    sound = everything.where(F.col("vec_id").isNotNull() & fine).groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    sound.write.parquet(f"{work}/vectors")
    sound = spark.read.parquet(f"{work}/vectors")
    widths = sound.groupBy(F.size("embedding").alias("width")).count().where("count > 1").orderBy("width").collect()
    none = everything.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not widths:
        return none
    for width, n in widths:
        _link(sound.where(F.size("embedding") == width), width, n, f"{work}/{width}", similarity, recall)
    links = spark.read.parquet(*(f"{work}/{width}/links" for width, _ in widths))
    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("n"))
    found = counts.join(connected_components(links.select("a", "b")).withColumnRenamed("node", "vec_id"), "vec_id")
    return everything.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
