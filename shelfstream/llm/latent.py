"""A latent semantic space: distributed randomised SVD of a TF-IDF matrix in one pass.

Every task multiplies its part of the term matrix by a random matrix and adds the result up
by term, next to the document frequencies.  Since inverse document frequencies only scale the
terms, they are applied to the sum afterwards, and the documents are read once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfstream.llm.sums import sum_vectors
from shelfstream.llm.text import row_blocks, short_batches

OVERSAMPLE = 8
CELLS = 1 << 21  # of a dense term matrix that exist at once


def term_blocks(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose term matrices have about ``CELLS`` cells at most, however short the texts are."""
    return row_blocks(batch, "text", 1 << 20, max(1, CELLS // width))


def fit_latent(documents: DataFrame, terms: Callable[[pa.Array], np.ndarray], width: int, rank: int, folded: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Term vectors (``width`` x ``rank``) that map a term-frequency row to latent coordinates, and the
    inverse document frequencies, which are part of them.

    ``terms`` turns texts into a dense float32 matrix of damped term frequencies, one row for
    each text or passage.  With ``folded``, coordinates are divided by their singular values, so that directions which
    most texts share do not drown the others.
    """
    short_batches(documents.sparkSession)
    size = rank + OVERSAMPLE
    test = np.random.default_rng(11).standard_normal((width, size)).astype(np.float32)

    def partial(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        seen, total, rows = np.zeros(width), np.zeros((width, size)), 0
        for batch in batches:
            for b in term_blocks(batch, width):
                t = terms(b.column("text"))
                rows += len(t)
                seen += (t > 0).sum(axis=0)
                total += t.T @ (t @ test)
        return np.concatenate([[rows], seen, total.reshape(-1)])

    out = sum_vectors(documents.select("text"), partial, 1 + width + width * size)
    idf = np.log((1 + out[0]) / (1 + out[1 : width + 1])) + 0.01
    image = idf[:, None] * out[width + 1 :].reshape(width, size)  # (A'A) applied to the test matrix
    q, _ = np.linalg.qr(image)
    inner = np.linalg.lstsq((q.T @ (test / idf[:, None])).T, (q.T @ image).T, rcond=None)[0]
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    top = np.argsort(-values)[:rank]
    axes = q @ vectors[:, top]
    if folded:
        axes /= np.sqrt(np.maximum(values[top], values[top[0]] * 1e-9))
    return (idf[:, None] * axes).astype(np.float32), idf


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay zero."""
    n = np.linalg.norm(x, axis=1, keepdims=True)
    return x / np.where(n > 0, n, 1)
