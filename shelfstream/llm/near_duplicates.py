"""Near-duplicate documents: an n-gram Jaccard join by MinHash banding.

Texts with the same words are folded into one.  Each remaining text gets MinHash bands,
and texts meet where a band agrees.  The smallest text of a band bucket is its leader;
texts are shuffled once to each of their leaders, where all pairs are verified on their
full n-gram sets.  Large groups are cut into blocks, and each pair of blocks is a unit of
work of its own.  No pair is written out: a unit returns one row per text with its number of
links and the smallest text it is connected to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.filters import mark_members
from shelfstream.llm.graph import connected_components, local_roots, whole_groups
from shelfstream.llm.text import distinct, gives_back, mix, ngram_hashes, row_blocks, short_batches, word_hashes
from shelfstream.session import new_workspace

NGRAM = 5
SIMILARITY = 0.8
TARGET_RECALL = 0.995
MOST_HASHES = 128
SMALL_BLOCK, LARGE_BLOCK, MOST_SPREAD, BLOCK_WORDS = 64, 1024, 32, 1 << 21


def choose_bands(similarity: float, recall: float = TARGET_RECALL, hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most selective choice that finds a pair at ``similarity`` with ``recall``."""
    for rows in range(hashes, 1, -1):
        bands = hashes // rows
        if 1 - (1 - similarity**rows) ** bands >= recall:
            return bands, rows
    return hashes, 1


def _signatures(bands: int, rows: int, n: int):
    rng = np.random.default_rng(17)
    factors = rng.integers(0, 1 << 32, bands * rows, np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, bands * rows, np.uint32)

    @gives_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in row_blocks(batch, "text"):
                words, at = word_hashes(b.column("text"))
                full = np.flatnonzero(np.diff(at))
                if not len(full):
                    continue
                place = np.arange(len(words), dtype=np.uint64) - np.repeat(at[:-1], np.diff(at)).astype(np.uint64)
                spot = mix(words + mix(place + np.uint64(1)))
                grams, starts = ngram_hashes(words, at, n)
                low = (grams >> np.uint64(32)).astype(np.uint32)
                begin = starts[:-1][full]
                keys = np.empty((len(full), bands), np.uint64)
                for band in range(bands):
                    h = np.full(len(full), band + 1, np.uint64)
                    for k in range(band * rows, band * rows + rows):
                        h = mix(h * np.uint64(0x100000001B3) + np.minimum.reduceat((low ^ shifts[k]) * factors[k], begin))
                    keys[:, band] = h
                first = at[:-1][full]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": b.column("doc_id").take(pa.array(full)),
                        "k1": np.add.reduceat(spot, first).view(np.int64),
                        "k2": np.add.reduceat(mix(spot ^ np.uint64(0x5851F42D4C957F2D)), first).view(np.int64),
                        "n_words": np.diff(at)[full],
                        "bands": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.reshape(-1).view(np.int64)),
                    }
                )

    return run


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, as a matrix."""
    n = len(sets)
    out = np.zeros((n, n), np.float64)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    common = counts[column] > 1
    rank = np.cumsum(counts > 1) - 1
    row, column = row[common], rank[column[common]]
    width, step = int((counts > 1).sum()), max(1, (16 << 20) // n)
    for a in range(0, width, step):
        m = np.zeros((n, min(step, width - a)), np.float32)
        here = (column >= a) & (column < a + step)
        m[row[here], column[here] - a] = 1
        out += m @ m.T
    return out


def _verify(similarity: float, n: int):
    @gives_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches, ["leader", "i", "j"]):
            if t.num_rows < 2:
                continue
            t = t.take(pa.array(np.argsort(np.asarray(t["doc_id"]), kind="stable")))
            words, at = word_hashes(t["text"])
            grams, starts = ngram_hashes(words, at, n)
            sets = [distinct(grams[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
            size = np.array([len(s) for s in sets], np.float64)
            both = _shared(sets)
            linked = both * (1 + similarity) >= similarity * (size[:, None] + size[None, :]) - 1e-9
            np.fill_diagonal(linked, False)
            block = np.asarray(t["block"])
            if t["i"][0] != t["j"][0]:
                linked &= block[:, None] != block[None, :]
            others = t["leaders"].combine_chunks()
            flat, owner = np.asarray(others.flatten()), np.repeat(np.arange(len(sets)), np.asarray(pa.compute.list_value_length(others)))
            before = flat < t["leader"][0].as_py()
            if before.any():  # a pair that also meets at a smaller leader counts there
                _, column = np.unique(flat[before], return_inverse=True)
                m = np.zeros((len(sets), column.max() + 1), np.float32)
                m[owner[before], column] = 1
                linked &= m @ m.T == 0
            some = np.flatnonzero(linked.any(axis=1))
            if len(some):
                ids = np.asarray(t["doc_id"])
                links = linked @ np.asarray(t["copies"], np.float64)
                yield pa.RecordBatch.from_pydict({"a": ids[some], "b": ids[local_roots(linked)[some]], "links": links[some].astype(np.int64)})

    return run


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, ngram: int = NGRAM) -> DataFrame:
    """One row per row of ``documents`` (``doc_id``, ``text``; other columns are ignored).

    ``class_id`` is the smallest id connected to the document by links, ``n_links`` the number
    of other documents whose n-gram sets have a Jaccard similarity of at least ``similarity``,
    and ``kept`` is true for one id of each class.  Texts without words link with nothing.
    Rows that share an id belong to one class.  A null id is never linked and is kept.
    """
    spark = documents.sparkSession
    short_batches(spark)
    work = new_workspace(spark, "near-duplicates")
    docs = documents.select("doc_id", "text")
    bands, rows = choose_bands(similarity)
    schema = "doc_id long, k1 long, k2 long, n_words long, bands array<long>"
    docs.where("doc_id is not null").mapInArrow(_signatures(bands, rows, ngram), schema).write.parquet(f"{work}/signatures")
    signed = spark.read.parquet(f"{work}/signatures")

    same = signed.groupBy("k1", "k2").agg(F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("copies"))
    same.write.parquet(f"{work}/texts")
    texts = spark.read.parquet(f"{work}/texts")
    shared = texts.where("copies > 1")
    copies = signed.select("doc_id", "k1", "k2").join(shared, ["k1", "k2"]).select("doc_id", "text_id", "copies")

    first = signed.join(texts, (signed.doc_id == texts.text_id) & (signed.k1 == texts.k1) & (signed.k2 == texts.k2))
    banded = first.select("doc_id", "copies", "n_words", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    members = banded.join(buckets, "band").groupBy("doc_id").agg(
        F.first("copies").alias("copies"), F.first("n_words").alias("n_words"), F.collect_set("leader").alias("leaders")
    )
    members.write.parquet(f"{work}/members")
    members = spark.read.parquet(f"{work}/members")

    each = members.select("n_words", F.explode("leaders").alias("leader"))
    size = each.groupBy("leader").agg(F.count(F.lit(1)).alias("n"), F.sum("n_words").alias("words"))
    spread = F.greatest(F.ceil(F.col("n") / LARGE_BLOCK), F.ceil(F.col("words") / BLOCK_WORDS), F.least(F.lit(MOST_SPREAD), F.ceil(F.col("n") / SMALL_BLOCK)))
    blocks = size.select("leader", spread.cast("long").alias("blocks"))
    candidates = mark_members(docs, members.select("doc_id"), "doc_id", "candidate").where("candidate").drop("candidate")
    placed = (
        members.join(candidates, "doc_id")
        .select("doc_id", "copies", "leaders", "text", F.explode("leaders").alias("leader"))
        .join(blocks, "leader")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("leader", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "doc_id", "copies", "leaders", "text")
    )
    units = placed.repartition("leader", "i", "j").sortWithinPartitions("leader", "i", "j")
    units.mapInArrow(_verify(similarity, ngram), "a long, b long, links long").write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")

    classes = connected_components(links.select("a", "b").union(copies.select("doc_id", "text_id")))
    counts = links.groupBy(F.col("a").alias("text_id")).agg(F.sum("links").alias("n"))
    named = texts.join(counts, "text_id", "left").select("k1", "k2", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")).where("n_links > 0")
    linked = signed.select("doc_id", "k1", "k2").join(named, ["k1", "k2"]).groupBy("doc_id").agg(F.max("n_links").alias("n_links"))
    found = linked.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return (
        docs.select("doc_id")
        .join(found, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("component", "doc_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )
