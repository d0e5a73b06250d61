"""Document quality by nearest-neighbour voting in a latent semantic space.

Documents become TF-IDF vectors over hashed words, token shapes and immediate repetitions, and
are mapped into a latent space that is fitted on the whole corpus.  A bounded number of
labelled vectors is broadcast.  Every document is compared with all of them by exact cosines,
in blocks, and its closest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfstream.llm.labelled import labelled_texts
from shelfstream.llm.latent import fit_latent, term_blocks, unit_rows
from shelfstream.llm.text import gives_back, mix, run_hashes, text_bytes

WIDTH = 4096
RANK = 48
SAMPLE_PER_CLASS = 2048  # labelled vectors that are broadcast, at most
NEIGHBOURS = 25
THRESHOLD = 0.3
_TOKEN = np.arange(256) > 32
#: Bytes by kind: lower-case and non-ASCII letters, capitals and digits fold into one each, the rest stand for themselves.
_KIND = np.array([ord("a") if chr(b).islower() or b > 127 else ord("A") if chr(b).isupper() else ord("0") if chr(b).isdigit() else b for b in range(256)], np.uint8)


def _slots(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Term slots of all tokens with their texts: the words in one half, shapes and repetitions in the other."""
    words, at = run_hashes(raw, offsets, _TOKEN)
    kind = _KIND[raw]
    new = np.ones(len(kind), bool)
    new[1:] = (kind[1:] != kind[:-1]) | ~_TOKEN[kind[1:]]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    shapes, shape_at = run_hashes(kind[new], np.concatenate([[0], np.cumsum(new)])[offsets], _TOKEN)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
    again = np.flatnonzero((words[1:] == words[:-1]) & (text[1:] == text[:-1]))
    half = np.uint64(WIDTH // 2)
    slots = [words % half, half + mix(shapes) % half, np.full(len(again), WIDTH - 1, np.uint64)]
    return np.concatenate(slots).astype(np.int64), np.concatenate([text, np.repeat(np.arange(len(offsets) - 1), np.diff(shape_at)), text[again]])


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares that each term slot has in a text; a text without tokens has a zero row."""
    raw, offsets = text_bytes(texts)
    slots, text = _slots(raw, offsets)
    n = len(offsets) - 1
    counts = np.bincount(text * WIDTH + slots, minlength=n * WIDTH).reshape(n, WIDTH).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def vote(vectors: np.ndarray, known: np.ndarray, labels: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Share of label 1 among the closest ``known`` vectors, weighted by similarity."""
    if not len(known):
        return np.ones(len(vectors))
    k = min(neighbours, len(known))
    out = np.empty(len(vectors))
    for a in range(0, len(vectors), 512):
        near = vectors[a : a + 512] @ known.T
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6) ** 4
        out[a : a + 512] = (weight * labels[best]).sum(axis=1) / weight.sum(axis=1)
    return np.clip(out, 0, 1)


def score_quality(documents: DataFrame, labels: DataFrame, carried: tuple[str, ...] = ("doc_id",), name: str = "score") -> DataFrame:
    """The ``carried`` columns and a score (0 to 1, higher is better) of every document, learned from ``labels`` (``doc_id``, ``label``).

    Texts without tokens, empty and null ones are equally far from every neighbour and get the
    plain share of the neighbours that come first.  Without any labelled document all scores are 1.
    """
    texts, _ = labelled_texts(documents, labels, SAMPLE_PER_CLASS)
    sc = documents.sparkSession.sparkContext
    space = sc.broadcast(fit_latent(documents, term_frequencies, WIDTH, RANK)[0])

    @gives_back
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in term_blocks(batch, WIDTH):
                v = unit_rows(term_frequencies(b.column("text")) @ space.value)
                yield pa.RecordBatch.from_pydict({"doc_id": b.column("doc_id"), "label": b.column("label"), "vector": list(v)})

    rows = texts.mapInArrow(place, "doc_id long, label int, vector array<float>").toPandas().sort_values("doc_id")
    known = np.stack(rows["vector"].to_numpy()).astype(np.float32) if len(rows) else np.empty((0, RANK), np.float32)
    sent = sc.broadcast((known, rows["label"].to_numpy(np.float64)))

    @gives_back
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in term_blocks(batch, WIDTH):
                v = unit_rows(term_frequencies(b.column("text")) @ space.value)
                yield pa.RecordBatch.from_arrays([*(b.column(c) for c in carried), pa.array(vote(v, *sent.value))], [*carried, name])

    schema = T.StructType([*(documents.schema[c] for c in carried), T.StructField(name, T.DoubleType())])
    return documents.select(*dict.fromkeys([*carried, "text"])).mapInArrow(score, schema)
