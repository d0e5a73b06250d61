"""Vectorised word features of text columns, for use inside Arrow tasks.

A word is a maximal run of ASCII letters, digits and non-ASCII characters in the
lower-cased text.  Every function works on whole texts; the working memory beyond the
word hashes themselves is that of one block of a few megabytes, however long a text is.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BLOCK_BYTES = 1 << 18
BATCH_BYTES = 4 << 20
_ODD = 0x9E3779B97F4A7C15
_IS_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_IS_TOKEN = np.array([b > 32 for b in range(256)])
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64, at least ``n`` of each."""
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, BLOCK_BYTES + 4096)
        inverse = pow(_ODD, -1, 1 << 64)
        for name, base in (("_powers", _ODD), ("_inverses", inverse)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            globals()[name] = np.multiply.accumulate(table)
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def prefix_sums(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums ``s`` and factors ``f``: the bytes from a to b hash to ``(s[b] - s[a]) * f[a]``."""
    powers, inverses = power_tables(len(block) + 1)
    sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum((block.astype(np.uint64) + np.uint64(1)) * powers[: len(block)], out=sums[1:])
    return sums, inverses


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array end to end, and the n + 1 offsets of its texts (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def run_hashes(raw: np.ndarray, offsets: np.ndarray, inside: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every maximal run of bytes for which ``inside`` holds, and the n + 1 run offsets of the texts."""
    hashes, starts = [], []
    n, at = len(raw), 0
    while at < n:
        end = min(n, at + BLOCK_BYTES)
        while end < n and inside[raw[end - 1]]:  # a block ends behind a separator
            gap = np.flatnonzero(~inside[raw[end : end + BLOCK_BYTES]])
            end = end + int(gap[0]) + 1 if len(gap) else min(n, end + BLOCK_BYTES)
        block = raw[at:end]
        word = inside[block]
        first = word.copy()
        first[1:] &= ~word[:-1]
        last = word.copy()
        last[:-1] &= ~word[1:]
        cuts = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end, "left")] - at
        first[cuts] = word[cuts]
        last[cuts - 1] = word[cuts - 1]
        begin, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums, inverses = prefix_sums(block)
        hashes.append(mix((sums[stop] - sums[begin]) * inverses[begin]))
        starts.append(begin + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 word offsets of the texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return run_hashes(*text_bytes(pc.utf8_lower(texts)))


def ngram_hashes(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and their offsets; a text of fewer words has one run of all of them."""
    sizes = np.diff(offsets)
    padded = np.concatenate([words, np.zeros(n - 1, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    left = np.repeat(offsets[1:], sizes) - np.arange(len(words)) if len(words) else np.empty(0, np.int64)
    for k in range(n):
        part = padded[k : k + len(words)] * np.uint64(pow(_ODD, 2 * k + 1, 1 << 64))
        total += part if k == 0 else np.where(left > k, part, np.uint64(0))
    short = np.repeat(sizes < n, sizes)
    keep = (left >= n) | (short & (left == np.repeat(sizes, sizes)))
    counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(counts)])


def row_blocks(batch: pa.RecordBatch, column: str, most: int = 4 << 20, rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch whose texts hold about ``most`` bytes, or one longer text, and of ``rows`` rows at most."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0))
    cells = np.cumsum(sizes, dtype=np.int64) // most + np.arange(len(sizes)) // rows
    cuts = np.flatnonzero(np.diff(cells)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if b > a:
            yield batch.slice(a, b - a)


def short_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to Python in batches of ``BATCH_BYTES`` from now on.

    By default a batch may hold 64 MB, and each task keeps several copies of it on both sides.  The setting has no influence on results.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; faster than numpy's hash-based ``unique`` on large arrays."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def gives_back(run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function of an Arrow task, which hands freed memory back to the system at its end.

    Spark keeps Python workers for later tasks, and both Arrow and the C library keep what was freed, so that
    the workers of a long job would hold more and more of an executor's memory.
    """

    @wraps(run)
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in glibc
        if trim:
            trim(0)

    return task
