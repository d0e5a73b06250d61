"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams, trained by FTRL-proximal.

Every coordinate has its own learning rate, and an L1 penalty keeps most weights at zero, so
the model that is broadcast is a short list of hashes and weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.labelled import labelled_texts
from shelfstream.llm.text import distinct, mix, row_blocks, word_hashes

BITS = 22
SAMPLE_PER_CLASS = 6000  # labelled documents that the weights are learned from, at most
EPOCHS = 6
RATE, SMOOTH, L1, L2 = 0.5, 1.0, 8.0, 1.0
THRESHOLD = 0.3


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of words, word pairs and pairs around one word, with the text each belongs to."""
    words, at = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(at))
    slots, owner = [words], [text]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        slots.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[same])
        owner.append(text[gap:][same])
    return (np.concatenate(slots) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owner)


def train_ftrl(examples: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, epochs: int = EPOCHS) -> tuple[np.ndarray, float]:
    """Weights by slot and a bias; ``examples`` hold the distinct slots of each text, ``weights`` their importance."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    bias = 1 << BITS

    def current(slots: np.ndarray) -> np.ndarray:
        zs = z[slots]
        w = -(zs - np.sign(zs) * L1) / ((SMOOTH + np.sqrt(n[slots])) / RATE + L2)
        w[np.abs(zs) <= L1] = 0
        return w

    rng = np.random.default_rng(3)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            slots = np.append(examples[i], bias)
            w = current(slots)
            g = weights[i] * (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i])
            before = n[slots]
            n[slots] = before + g * g
            z[slots] += g - (np.sqrt(before + g * g) - np.sqrt(before)) / RATE * w
    out = current(np.arange(bias + 1))
    return out[:-1], float(out[-1])


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples, labels = [], []
    for batch in batches:
        for b in row_blocks(batch, "text"):
            slots, text = features(b.column("text"))
            pairs = distinct(text << BITS | slots)
            examples += np.split(pairs & ((1 << BITS) - 1), np.searchsorted(pairs >> BITS, np.arange(1, b.num_rows)))
            labels += b.column("label").to_pylist()
    if not examples:
        return
    y = np.array(labels, np.float64)
    w, bias = train_ftrl(examples, y, np.ones(len(y)))
    used = np.flatnonzero(w)
    yield pa.RecordBatch.from_pydict({"slot": np.append(used, -1), "weight": np.append(w[used], bias)})


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Slots, weights and bias learned from a bounded sample of ``labels`` (``doc_id``, ``label``).

    Both classes are sampled up to ``SAMPLE_PER_CLASS``; the bias is then moved back to their
    true shares.  Without labels of both classes every score is the share of label 1, or 0.
    """
    texts, shares = labelled_texts(documents, labels, SAMPLE_PER_CLASS)
    if min(shares.values()) == 0:
        return np.empty(0, np.int64), np.empty(0), 30.0 if shares[1] else -30.0
    rows = texts.repartition(1).sortWithinPartitions("doc_id").mapInArrow(_train, "slot long, weight double").toPandas()
    slot, weight = rows["slot"].to_numpy(), rows["weight"].to_numpy()
    sampled = {c: min(n, SAMPLE_PER_CLASS) for c, n in shares.items()}
    shift = np.log(shares[1] / shares[0]) - np.log(sampled[1] / sampled[0])
    return slot[slot >= 0], weight[slot >= 0], float(weight[slot < 0].sum() + shift)


def score_toxicity(documents: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; texts without words, empty and null ones get the bias alone."""
    slot, weight, bias = model
    sent = documents.sparkSession.sparkContext.broadcast((slot, weight.astype(np.float64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, value = sent.value
        table = np.zeros(1 << BITS)
        table[used] = value
        known = table != 0
        for batch in batches:
            for b in row_blocks(batch, "text"):
                slots, text = features(b.column("text"))
                hit = known[slots]
                pairs = distinct(text[hit] << BITS | slots[hit])
                total = np.bincount(pairs >> BITS, table[pairs & ((1 << BITS) - 1)], b.num_rows) + bias
                yield pa.RecordBatch.from_pydict({"doc_id": b.column("doc_id"), "score": 1 / (1 + np.exp(-np.clip(total, -30, 30)))})

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
