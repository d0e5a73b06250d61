"""Removal of byte strings that occur earlier in the corpus.

Sorting every suffix of a large corpus moves many times its size, so only sampled suffixes are
sorted and the others are induced from them.  Each window of ``LENGTH`` bytes is assigned to the
``GRAM``-byte string inside it with the smallest hash, its anchor.  Equal windows have equal
anchors at equal places, so it is enough to sort the anchors, together with the stretch of text
that all windows of an anchor span.  Where the whole stretch occurred before, all its windows did.
Where only the anchor did, the windows of the few stretches in question are sorted themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.llm.filters import mark_members
from shelfstream.llm.text import mix, prefix_sums, row_blocks, text_bytes
from shelfstream.session import new_workspace

LENGTH = 100
GRAM = 40
_CHUNK = 1 << 18
_TAG = 1 << 22  # places carry a tag of the text, which tells apart texts that share an id


def _anchors(raw: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, first window, number of windows, anchor hash and stretch hash for the anchors of concatenated texts."""
    width = length - gram + 1
    for at in range(0, max(0, len(raw) - length + 1), _CHUNK):
        block = raw[at : at + _CHUNK + length - 1]
        sums, inverses = prefix_sums(block)
        n = len(block) - gram + 1
        grams = mix((sums[gram:] - sums[:-gram]) * inverses[:n])
        least = (grams & ~np.uint64(_CHUNK * 2 - 1)) | np.arange(n, dtype=np.uint64)
        step = 1
        while step * 2 <= width:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        if step < width:
            least = np.minimum(least[: len(least) - (width - step)], least[width - step :])
        anchor = (least & np.uint64(_CHUNK * 2 - 1)).astype(np.int64)
        start = np.arange(at, at + len(anchor))
        text = np.searchsorted(offsets, start, "right") - 1
        valid = start + length <= offsets[text + 1]
        start, anchor, text = start[valid], anchor[valid], text[valid]
        if not len(start):
            continue
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
        last = np.concatenate([new[1:], [len(start)]]) - 1
        a, b = start[new] - at, start[last] - at + length
        stretch = mix((sums[b] - sums[a]) * inverses[a] + (anchor[new] - a).astype(np.uint64))
        yield text[new], start[new], last - new + 1, grams[anchor[new]], stretch


def _sample(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in row_blocks(batch, "text"):
                raw, offsets = text_bytes(b.column("text"))
                ids, tags = np.asarray(b.column("doc_id")), np.asarray(b.column("tag"))
                for text, start, count, anchor, stretch in _anchors(raw, offsets, length, gram):
                    yield pa.RecordBatch.from_pydict(
                        {"anchor": anchor.view(np.int64), "stretch": stretch.view(np.int64), "doc_id": ids[text],
                         "place": (start - offsets[text]) * _TAG + tags[text], "windows": count.astype(np.int32)}
                    )

    return run


def _windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in row_blocks(batch, "text"):
                raw, offsets = text_bytes(b.column("text"))
                asked = b.column("asked")
                text = np.repeat(np.arange(b.num_rows), np.asarray(pa.compute.list_value_length(asked)))
                start, count, anchor = (np.asarray(asked.flatten().field(i)) for i in range(3))
                count = count.astype(np.int64)
                row = np.repeat(np.arange(len(start)), count)
                at = (start // _TAG + offsets[text])[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                sums, inverses = prefix_sums(raw)
                window = mix((sums[at + length] - sums[at]) * inverses[at])
                ids, tags = np.asarray(b.column("doc_id")), np.asarray(b.column("tag"))
                of = text[row]
                for k in range(0, len(row), 1 << 17):
                    s = slice(k, k + (1 << 17))
                    yield pa.RecordBatch.from_pydict(
                        {"anchor": anchor[row[s]], "stretch": window[s].view(np.int64), "doc_id": ids[of[s]],
                         "place": (at[s] - offsets[of[s]]) * _TAG + tags[of[s]], "windows": np.ones(len(of[s]), np.int32)}
                    )

    return run


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                raw = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                start, count = (np.asarray(spans.values.field(i)) for i in range(2))
                edges = np.zeros(len(raw) + 1, np.int32)
                np.add.at(edges, start // _TAG, 1)
                np.add.at(edges, start // _TAG + count + length - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                begins = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()) if len(gone) else 0
                out.append((len(raw), int(gone.sum()), begins, raw[~gone].tobytes()))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "n_bytes": [o[0] for o in out], "n_removed": [o[1] for o in out],
                 "n_spans": [o[2] for o in out], "kept": pa.array([o[3] for o in out], pa.binary())}
            )

    return run


def _occurred(rows: DataFrame) -> DataFrame:
    """Marks the rows whose stretch occurred before."""
    return rows.withColumn("repeated", F.rank().over(Window.partitionBy("anchor", "stretch").orderBy("doc_id", "place")) > 1)


def _in_question(rows: DataFrame) -> DataFrame:
    """Keeps the rows whose stretch occurred before, and those whose anchor has several stretches."""
    same = Window.partitionBy("anchor")
    mixed = F.min("stretch").over(same) != F.max("stretch").over(same)
    return _occurred(rows.withColumn("mixed", mixed)).where("mixed or repeated")


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per row of ``documents`` (``doc_id``, ``text``): ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    Every byte goes that lies in a string of ``length`` bytes that also starts earlier: in a
    text with a smaller id, or further ahead in the same text.  Strings are judged on the whole
    input and do not cross texts.  A null text counts as empty.  Rows equal in id and text are
    one text; different texts that share an id are ordered by place; a null id comes last.
    """
    spark = documents.sparkSession
    work = new_workspace(spark, "repeats")
    last = (1 << 63) - 1
    docs = documents.select(F.coalesce("doc_id", F.lit(last)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("tag", F.pmod(F.xxhash64("text"), F.lit(_TAG)))
    schema = "anchor long, stretch long, doc_id long, place long, windows int"
    found = _in_question(docs.mapInArrow(_sample(length, min(GRAM, length)), schema))
    found.write.parquet(f"{work}/stretches")
    found = spark.read.parquet(f"{work}/stretches")

    tag = F.pmod("place", F.lit(_TAG)).alias("tag")
    asked = found.where("not repeated").groupBy("doc_id", tag).agg(F.collect_set(F.struct("place", "windows", "anchor")).alias("asked"))
    some = mark_members(docs, found.where("not repeated").select("doc_id"), "doc_id", "some").where("some").drop("some")
    single = _occurred(some.join(asked, ["doc_id", "tag"]).mapInArrow(_windows(length), schema)).where("repeated")
    single.select("doc_id", "place", "windows").write.parquet(f"{work}/windows")
    spans = found.where("repeated").select("doc_id", "place", "windows").union(spark.read.parquet(f"{work}/windows"))
    spans.groupBy("doc_id", tag).agg(F.collect_set(F.struct("place", "windows")).alias("spans")).write.parquet(f"{work}/spans")
    spans = spark.read.parquet(f"{work}/spans")

    marked = mark_members(docs, spans.select("doc_id"), "doc_id", "some")
    touched = marked.where("some").join(spans, ["doc_id", "tag"], "left").withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<place:bigint,windows:int>>")))
    cut = touched.select("doc_id", "text", "spans").mapInArrow(_remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    zero = F.lit(0).cast("long")
    whole = marked.where("not some").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"), F.encode("text", "UTF-8").alias("kept")
    )
    return cut.union(whole).withColumn("doc_id", F.nullif("doc_id", F.lit(last)))
