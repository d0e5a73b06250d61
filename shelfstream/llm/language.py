"""Language of texts by a linear-chain conditional random field over words.

Every word has a state for its language.  Features are its affixes, letter trigrams and the word
itself, hashed into one weight table; learned transitions keep neighbouring words together, so
that code-switched text falls into runs.  Forward-backward gives each word's distribution, and
a text takes the language with the largest expected share of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.llm.text import mix, prefix_sums, row_blocks, text_bytes

BITS = 17
SAMPLE_PER_LANGUAGE = 400  # whole texts of each language that the model is fitted on, at most
EPOCHS, BATCH, RATE, DECAY = 4, 40, 0.3, 1e-6
SEGMENT = 128
UNKNOWN = "und"
_IS_LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of every word, one row for each feature, and the text each word is in."""
    raw, offsets = text_bytes(pc.utf8_lower(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts))
    if not len(raw):
        return np.empty((11, 0), np.int64), np.empty(0, np.int64)
    letter = _IS_LETTER[raw]
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1]
    last[:-1] &= ~letter[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(raw))]
    first[cuts], last[cuts - 1] = letter[cuts], letter[cuts - 1]
    a, b = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums, factor = prefix_sums(raw)

    def slot(start: np.ndarray, stop: np.ndarray, kind: int) -> np.ndarray:
        h = (sums[stop] - sums[start]) * factor[start]
        return (mix(h + np.uint64(kind * 0x9E3779B97F4A7C1)) >> np.uint64(64 - BITS)).astype(np.int64)

    heads = [slot(a, np.minimum(a + k, b), k) for k in (1, 2, 3, 4)]
    tails = [slot(np.maximum(b - k, a), b, 4 + k) for k in (1, 2, 3)]
    grams = [slot(np.minimum(a + k, b), np.minimum(a + k + 3, b), 9) for k in (1, 2, 3)]
    return np.stack([*heads, *tails, *grams, slot(a, b, 10)]), np.searchsorted(offsets, a, "right") - 1


def _scan(scores: np.ndarray, moves: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Scaled forward messages over all words; a word that is ``fresh`` does not depend on the one before.

    Words are cut into segments.  The products of each segment are formed side by side, their
    boundary messages one after the other, and the messages inside side by side again.
    """
    n, k = scores.shape
    rows = -(-n // SEGMENT)
    e = np.ones((rows * SEGMENT, k))
    e[:n] = scores
    new = np.zeros(rows * SEGMENT, bool)
    new[:n] = fresh
    e, new = e.reshape(rows, SEGMENT, k), new.reshape(rows, SEGMENT)
    product = np.broadcast_to(np.eye(k), (rows, k, k)).copy()
    for t in range(SEGMENT):
        step = product @ moves
        apart = new[:, t]
        step[apart] = product[apart].sum(axis=2, keepdims=True)
        product = step * e[:, t, None, :]
        product /= product.max(axis=(1, 2), keepdims=True)
    border = np.empty((rows, k))
    message = np.full(k, 1 / k)
    for r in range(rows):
        border[r] = message
        message = message @ product[r]
        message /= message.sum()
    out = np.empty_like(e)
    for t in range(SEGMENT):
        step = border @ moves
        step[new[:, t]] = 1 / k
        border = step * e[:, t]
        border /= border.sum(axis=1, keepdims=True)
        out[:, t] = border
    return out.reshape(-1, k)[:n]


def forward_backward(scores: np.ndarray, moves: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word marginals, and the expected number of moves between states within texts."""
    fresh = np.ones(len(text), bool)
    fresh[1:] = text[1:] != text[:-1]
    ends = np.append(fresh[1:], True)
    ahead = _scan(scores, moves, fresh)
    back = _scan(scores[::-1], moves.T, ends[::-1])[::-1]
    both = ahead * back / scores
    inner = np.flatnonzero(~fresh)
    pairs = ahead[inner - 1][:, :, None] * moves * back[inner][:, None, :]
    return both / both.sum(axis=1, keepdims=True), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def _potentials(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    total = np.zeros((slots.shape[1], table.shape[1]), np.float32)
    for row in slots:
        total += table[row]
    return np.exp(np.clip(total - total.max(axis=1, keepdims=True), -30, 0)).astype(np.float64)


def train_crf(texts: pa.Array, labels: np.ndarray, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Weight table and transition weights that maximise the likelihood of the texts' languages.

    Texts are strung together in random order, three at a time, so that moves from one
    language to another are seen as well.
    """
    table, moves = np.zeros((1 << BITS, languages), np.float32), np.zeros((languages, languages))
    grown, grown_moves = np.full(table.shape, 1e-3, np.float32), np.full(moves.shape, 1e-3)
    rng = np.random.default_rng(7)
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            some = order[at : at + BATCH]
            slots, text = word_features(texts.take(pa.array(some)))
            if not len(text):
                continue
            truth = labels[some][text]
            chain = text // 3
            marginals, pairs = forward_backward(_potentials(table, slots), np.exp(moves), chain)
            gap = marginals
            gap[np.arange(len(truth)), truth] -= 1
            flat = slots.reshape(-1)
            for k in range(languages):
                g = np.bincount(flat, np.tile(gap[:, k], len(slots)), 1 << BITS) / len(text) ** 0.5 + DECAY * table[:, k]
                grown[:, k] += g * g
                table[:, k] -= RATE * g / np.sqrt(grown[:, k])
            inner = np.flatnonzero(chain[1:] == chain[:-1])
            seen = np.zeros_like(moves)
            np.add.at(seen, (truth[inner], truth[inner + 1]), 1)
            g = (pairs - seen) / len(text) ** 0.5
            grown_moves += g * g
            moves -= RATE * g / np.sqrt(grown_moves)
    return table, moves


def fit_languages(documents: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, weight table and transitions learned from ``text`` and ``lang`` of ``documents``.

    The model is trained by one task on a bounded sample: of each language, the texts with the
    lowest ids by hash.  Null ids, texts and languages are left out.
    """
    known = documents.select("doc_id", "lang").where("doc_id is not null and lang is not null and text is not null")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = known.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_PER_LANGUAGE).select("doc_id", "lang")
    languages = sorted(r["lang"] for r in picked.select("lang").distinct().collect())
    if not languages:
        return [], np.zeros((1, 1), np.float32), np.zeros((1, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = pa.Table.from_batches(list(batches))
        lang = np.searchsorted(languages, t["lang"].to_pylist())
        table, moves = train_crf(t["text"].combine_chunks(), lang, len(languages))
        yield pa.RecordBatch.from_pydict({"weights": pa.array([table.tobytes()], pa.binary()), "moves": pa.array([moves.tobytes()], pa.binary())})

    sample = documents.select("doc_id", "text", "lang").join(F.broadcast(picked), ["doc_id", "lang"]).where("text is not null")
    row = sample.repartition(1).sortWithinPartitions("doc_id", "text").mapInArrow(run, "weights binary, moves binary").first()
    k = len(languages)
    return languages, np.frombuffer(row["weights"], np.float32).reshape(-1, k), np.frombuffer(row["moves"], np.float64).reshape(k, k)


def detect_languages(documents: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred``, its expected share of words as ``score``, and ``n_switches`` for every document.

    ``n_switches`` counts neighbouring words whose likeliest languages differ.  Texts without a
    letter, and null ones, are ``und`` with a score of 0, and so is every text if nothing was learned.
    """
    languages, table, moves = model
    sent = documents.sparkSession.sparkContext.broadcast((np.array([*languages, UNKNOWN]), table, np.exp(moves)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights, moved = sent.value
        k = len(names) - 1
        for batch in batches:
            for b in row_blocks(batch, "text", 2 << 20):
                n = b.num_rows
                share, switches = np.zeros((n, max(k, 1))), np.zeros(n, np.int64)
                slots, text = word_features(b.column("text"))
                if len(text) and k:
                    marginals, _ = forward_backward(_potentials(weights, slots), moved, text)
                    for i in range(k):
                        share[:, i] = np.bincount(text, marginals[:, i], n)
                    best = marginals.argmax(axis=1)
                    switches = np.bincount(text[1:][(best[1:] != best[:-1]) & (text[1:] == text[:-1])], minlength=n)
                total = share.sum(axis=1)
                lettered = np.asarray(pc.fill_null(pc.match_substring_regex(b.column("text"), r"\p{L}"), False).cast(pa.int8())) > 0
                sure = (total > 0) & lettered
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": b.column("doc_id"), "lang_pred": names[np.where(sure, share.argmax(axis=1), k)].tolist(),
                     "score": np.where(sure, np.clip(share.max(axis=1) / np.maximum(total, 1e-300), 0, 1), 0.0), "n_switches": switches}
                )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, n_switches long")
