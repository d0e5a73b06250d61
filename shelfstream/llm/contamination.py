"""Benchmark passages in training documents, found by latent semantic retrieval.

The benchmark's words span a TF-IDF space whose latent directions are fitted on all documents.
Documents are read in overlapping passages, and a passage whose cosine with a benchmark item is
high enough becomes a candidate.  Long items are searched as overlapping parts of a passage's
length, and short ones in passages of their own length.  Candidates are confirmed on the text around them: most of the
item must appear in order, as a longest common subsequence of words, and so must most of its
rarest words, which stand for its answer.  Light paraphrases pass both checks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.latent import fit_latent
from shelfstream.llm.text import distinct, gives_back, row_blocks, word_hashes

RANK = 64
STRIDE = 16  # passages are two strides long
COSINE = 0.45
REACH = 0.3  # least length of a passage along an item or part, as a share of it
SHORT = 12  # items of fewer words would drown in a passage
LONG = 4 * STRIDE  # of items up to this many words, half lies in some passage
COSINES_AT_ONCE = 1 << 21
COMMON_SHARE = 0.75
ANSWER_SHARE = 0.6
ANSWER_PART = 0.25  # share of an item's distinct words, the rarest, that count as its answer
ITEMS_AT_ONCE = 2000


def common_subsequence(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, by bit-parallel dynamic programming."""
    places: dict[int, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in words:
        hit = row & places.get(w, 0)
        if hit:
            row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


class Vocabulary:
    """The distinct words of the benchmark, looked up by hash."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = distinct(words)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[(self.words >> np.uint64(42)).astype(np.int64)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words that are in the vocabulary, and their numbers."""
        at = np.flatnonzero(self.maybe[(words >> np.uint64(42)).astype(np.int64)])
        number = np.minimum(np.searchsorted(self.words, words[at]), len(self.words) - 1)
        real = self.words[number] == words[at]
        return at[real], number[real]

    def __getstate__(self) -> dict:
        return {"words": self.words}

    def __setstate__(self, state: dict) -> None:
        self.__init__(state["words"])

    def terms(self, texts: pa.Array) -> np.ndarray:
        """Damped term frequencies of whole texts."""
        words, offsets = word_hashes(texts)
        at, number = self.find(words)
        text = np.searchsorted(offsets, at, "right") - 1
        n = len(offsets) - 1
        counts = np.bincount(text * len(self.words) + number, minlength=n * len(self.words)).reshape(n, -1).astype(np.float32)
        return np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None])


def _close(passages: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Passage, vector and cosine of all close pairs, in parts of bounded size."""
    full = np.linalg.norm(vectors, axis=1)
    step = max(1, COSINES_AT_ONCE // len(vectors))
    for k in range(0, len(passages), step):
        some = passages[k : k + step]
        along, size = some @ vectors.T, np.linalg.norm(some, axis=1)
        row, item = np.nonzero((along >= COSINE * size[:, None] * full) & (along >= REACH * full**2) & (along > 0))
        yield row + k, item, along[row, item] / size[row] / full[item]


def _candidates(words: np.ndarray, offsets: np.ndarray, known: Vocabulary, space: np.ndarray, wanted: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple]:
    """Text, first word and length of the passage, item and cosine of all passages close to an item.

    ``wanted`` has vectors and their items by the length of the passages to compare them with.
    """
    at, number = known.find(words)
    if not len(at):
        return
    text = np.searchsorted(offsets, at, "right") - 1
    for length, (vectors, of_item) in wanted.items():
        if length < 2 * STRIDE:
            ends = np.searchsorted(at, np.minimum(at + length, offsets[text + 1]))
            for k in range(0, len(at), 1 << 15):  # a passage begins at every known word
                end = ends[k : k + (1 << 15)]
                sums = np.zeros((end[-1] - k + 1, space.shape[1]))
                np.cumsum(space[number[k : end[-1]]], axis=0, dtype=np.float64, out=sums[1:])
                for row, vector, cosine in _close((sums[end - k] - sums[: len(end)]).astype(np.float32), vectors):
                    yield from zip(text[row + k], at[row + k], [length] * len(row), of_item[vector], cosine, strict=True)
            continue
        cells = -(-np.diff(offsets) // STRIDE)
        first_cell = np.concatenate([[0], np.cumsum(cells)])
        cell = first_cell[text] + (at - offsets[text]) // STRIDE
        begin = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        part = np.zeros((first_cell[-1] + 1, space.shape[1]), np.float32)
        part[cell[begin]] = np.add.reduceat(space[number], begin, axis=0)
        of = np.repeat(np.arange(len(cells)), cells)
        inside = np.append(of[1:] == of[:-1], False)
        part[:-1][inside] += part[1:][inside]  # each row is only read after it: the next cell is still a single one
        for row, vector, cosine in _close(part[:-1], vectors):
            yield from zip(of[row], offsets[of[row]] + (row - first_cell[of[row]]) * STRIDE, [length] * len(row), of_item[vector], cosine, strict=True)


def _search(sent):
    @gives_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, space, wanted, items, answers, item_ids = sent.value
        for batch in batches:
            for b in row_blocks(batch, "text", 1 << 20):
                words, offsets = word_hashes(b.column("text"))
                best: dict[tuple[int, int], tuple[float, float, float]] = {}
                for text, start, length, item, cosine in _candidates(words, offsets, known, space, wanted):
                    size = len(items[item])
                    low, high = max(offsets[text], start - size), min(offsets[text + 1], start + length + size)
                    near = words[low:high].tolist()
                    there = set(near)
                    answer = sum(w in there for w in answers[item]) / len(answers[item])
                    if answer < ANSWER_SHARE:
                        continue
                    common = common_subsequence(items[item], near) / size
                    if common >= COMMON_SHARE:
                        key = (int(text), int(item))
                        best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (common, answer, float(cosine)))
                if best:
                    ids = b.column("doc_id").take(pa.array([t for t, _ in best]))
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array([item_ids[i] for _, i in best], pa.int64()), *(pa.array([v[k] for v in best.values()]) for k in range(3))],
                        ["doc_id", "item_id", "common_share", "answer_share", "cosine"],
                    )

    return run


def _one_part(documents: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    rows = benchmark.toPandas().sort_values("item_id")
    words, offsets = word_hashes(pa.array(rows["text"], pa.string()))
    full = np.flatnonzero(np.diff(offsets))
    if not len(full):
        return None
    known = Vocabulary(words)
    space, idf = fit_latent(documents, known.terms, len(known.words), min(RANK, len(known.words)), folded=True)
    parts: dict[int, list[tuple[np.ndarray, int]]] = {}
    items, answers = [], []
    for i in full:
        own = words[offsets[i] : offsets[i + 1]]
        _, number = known.find(own)
        size, passage = len(own), 2 * STRIDE
        begins = [*range(0, size - passage, STRIDE), size - passage] if size > LONG else [0]
        for begin in begins:
            part = number[begin : begin + passage] if size > LONG else number
            parts.setdefault(size if size < SHORT else passage, []).append((space[part].sum(axis=0), len(items)))
        single = distinct(number)
        rarest = single[np.argsort(-idf[single], kind="stable")][: max(1, round(ANSWER_PART * len(single)))]
        items.append(own.tolist())
        answers.append(known.words[rarest].tolist())
    wanted = {length: (np.stack([v for v, _ in some]), np.array([i for _, i in some])) for length, some in parts.items()}
    sent = documents.sparkSession.sparkContext.broadcast((known, space, wanted, items, answers, rows["item_id"].to_numpy()[full].tolist()))
    schema = "doc_id long, item_id long, common_share double, answer_share double, cosine double"
    return documents.select("doc_id", "text").mapInArrow(_search(sent), schema)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item whose passage it holds, with the shares of the item found.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.  Null and
    empty texts match nothing.  ``cosine`` is that of the closest passage, for a long item with a part of it.  A benchmark of many items is searched in parts of bounded size.
    Rows that share an id are searched each, so a repeated row gives repeated results.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    parts = -(-items.count() // ITEMS_AT_ONCE)
    found = documents.sparkSession.createDataFrame([], "doc_id long, item_id long, common_share double, answer_share double, cosine double")
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        got = _one_part(documents, some)
        found = found if got is None else found.union(got)
    return found
