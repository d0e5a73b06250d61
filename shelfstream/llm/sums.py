"""Sums of long vectors that every task of a job contributes to."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.text import gives_back

SLICES = 48
_SCHEMA = "slice int, lane int, part binary"


def _rows(slices: dict[int, np.ndarray], lane: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {"slice": pa.array(list(slices), pa.int32()), "lane": pa.array([lane] * len(slices), pa.int32()),
         "part": pa.array([v.tobytes() for v in slices.values()], pa.binary())}
    )


def sum_vectors(df: DataFrame, partial: Callable[[Iterable[pa.RecordBatch]], np.ndarray], length: int) -> np.ndarray:
    """The sum over all partitions of the float64 vector that ``partial`` makes of a partition.

    Vectors are cut into slices that are added up in parallel, first within lanes of tasks
    and then across them, so that neither a task nor the driver receives whole vectors of
    all tasks.  Only the total, of the given length, reaches the driver.
    """
    step = -(-length // SLICES)

    @gives_back
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total = np.asarray(partial(batches), np.float64)
        yield _rows({i: total[i * step : (i + 1) * step] for i in range(SLICES)}, TaskContext.get().partitionId() % 16)

    @gives_back
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for b in batches:
            for i, part in zip(b.column("slice").to_pylist(), b.column("part"), strict=True):
                v = np.frombuffer(part.as_buffer(), np.float64)
                totals[i] = totals[i] + v if i in totals else v
        if totals:
            yield _rows(totals, 0)

    parts = df.mapInArrow(first, _SCHEMA).repartition("slice", "lane").mapInArrow(add, _SCHEMA)
    rows = parts.repartition("slice").mapInArrow(add, _SCHEMA).select("slice", F.col("part")).collect()
    out = np.zeros(length)
    for r in rows:
        v = np.frombuffer(bytes(r["part"]), np.float64)
        out[r["slice"] * step : r["slice"] * step + len(v)] += v
    return out
