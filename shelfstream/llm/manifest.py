"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves of one tree per group, and the groups' roots are leaves of the tree above.
A tree is cut into aligned blocks of ``LEVELS`` levels.  Each block is one row of a table and
stores its nodes in van Emde Boas order: the tree is split at half its height, the upper part
comes first and the lower parts follow, each laid out the same way.  Nodes that are visited
together thus lie together, whatever the size of a cache line or page, and are found by
arithmetic alone.  The roots of the blocks are the leaves of the next layer of blocks.

A digest is the SHA-256 of its inputs' text one behind the other, digests as lower-case hex.
Every ``FANOUT`` consecutive nodes have a common parent, the last of a level perhaps fewer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstream.session import new_workspace

FANOUT = 3
LEVELS = 7  # of parents in a block, which has up to FANOUT ** LEVELS leaves
DIGEST = 32


def row_digest(*columns: Column) -> Column:
    """Hex digest of a row: each value as its length in UTF-8 bytes, a colon and its text; a null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _nodes(levels: int) -> int:
    """Nodes of a complete tree with so many levels."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


def _address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places of the nodes ``index`` of a depth in the van Emde Boas order of a complete tree."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return _address(upper, depth, index)
    tree, rest = np.divmod(index, FANOUT ** (depth - upper))
    return _nodes(upper) + tree * _nodes(levels - upper) + _address(levels - upper, depth - upper, rest)


@lru_cache(maxsize=64)
def layout(leaves: int, parents: int) -> list[np.ndarray]:
    """Slots of a block's nodes by level, leaves first, with ``parents`` levels above them.

    A block at the end of a tree lacks some nodes; the others keep their order without gaps.
    """
    counts = [leaves]
    for _ in range(parents):
        counts.append(-(-counts[-1] // FANOUT))
    places = [_address(parents + 1, parents - level, np.arange(n)) for level, n in enumerate(counts)]
    slot = np.argsort(np.argsort(np.concatenate(places)))
    return np.split(slot, np.cumsum(counts)[:-1])


def _parent(digests: bytes) -> bytes:
    return sha256(digests.hex().encode()).digest()


def build_block(leaves: list[bytes], parents: int) -> bytes:
    """The nodes of a block in their slots."""
    slots = layout(len(leaves), parents)
    out: list[bytes] = [b""] * sum(map(len, slots))
    for level, slot in enumerate(slots):
        for at, node in zip(slot.tolist(), leaves, strict=True):
            out[at] = node
        if level < parents:
            leaves = [_parent(b"".join(leaves[i : i + FANOUT])) for i in range(0, len(leaves), FANOUT)]
    return b"".join(out)


def siblings(block: bytes, leaves: int, parents: int, index: int) -> Iterator[tuple[bytes, bytes]]:
    """For every level of a block from a leaf upwards, the digests before and behind the node in its run."""
    for slot in layout(leaves, parents)[:parents]:
        begin = index - index % FANOUT
        run = [block[s * DIGEST : (s + 1) * DIGEST] for s in slot[begin : begin + FANOUT].tolist()]
        yield b"".join(run[: index - begin]), b"".join(run[index - begin + 1 :])
        index //= FANOUT


def pack(steps: Iterator[tuple[bytes, bytes]]) -> bytes:
    """Siblings as bytes: for each level how many digests come before and behind, then these."""
    return b"".join(bytes([len(a) // DIGEST, len(b) // DIGEST]) + a + b for a, b in steps)


def fold(path: bytes, node: bytes) -> tuple[bytes, bytes]:
    """The root that follows from a node and its packed siblings, and the siblings alone."""
    at, beside = 0, []
    while at < len(path):
        middle = at + 2 + path[at] * DIGEST
        end = middle + path[at + 1] * DIGEST
        beside += path[at + 2 : middle], path[middle:end]
        node = _parent(path[at + 2 : middle] + node + path[middle:end])
        at = end
    return node, b"".join(beside)


def _count_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``part`` and ``place``, the number of rows of the same tree before a row in this task; rows are sorted by tree."""
    part, last, seen = TaskContext.get().partitionId(), None, 0
    for b in batches:
        if not b.num_rows:
            continue
        tree = b.column("tree").to_numpy(zero_copy_only=False)
        new = np.append(tree[0] != last, tree[1:] != tree[:-1])
        begin = np.where(new, np.arange(len(tree)), 0)
        place = np.arange(len(tree)) - np.maximum.accumulate(begin)
        if not new[0]:
            place[: int(np.argmax(new)) or len(tree)] += seen
        last, seen = tree[-1], int(place[-1]) + 1
        yield pa.RecordBatch.from_arrays([*b.columns, pa.array(np.full(len(tree), part, np.int32)), pa.array(place)], [*b.schema.names, "part", "place"])


def _placed(nodes: DataFrame, order: list[Column], path: str) -> DataFrame:
    """``nodes`` with their ``place`` in the tree, counted in ``order`` without gathering a tree in one task."""
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    schema = T.StructType([*nodes.schema, T.StructField("part", T.IntegerType()), T.StructField("place", T.LongType())])
    ordered.mapInArrow(_count_in_order, schema).write.parquet(path)
    counted = nodes.sparkSession.read.parquet(path)
    # Only the first tree of a part can have begun in an earlier one, so at most one offset for each part is broadcast.
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = counted.groupBy("tree", "part").agg((F.max("place") + 1).alias("n"))
    offsets = ends.select("tree", "part", F.sum("n").over(earlier).alias("before")).where("before is not null")
    placed = counted.join(F.broadcast(offsets), ["tree", "part"], "left")
    return placed.withColumn("place", F.col("place") + F.coalesce("before", F.lit(0))).drop("part", "before")


def _built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        parents = b.column("parents").to_pylist()
        members = b.column("members")
        leaves = [members[i].values.field("node").to_pylist() for i in range(b.num_rows)]
        nodes = [build_block(own, p) for own, p in zip(leaves, parents, strict=True)]
        tops = [int(layout(len(own), p)[-1][0]) * DIGEST for own, p in zip(leaves, parents, strict=True)]
        roots = [block[top : top + DIGEST] for block, top in zip(nodes, tops, strict=True)]
        yield pa.RecordBatch.from_arrays([*b.columns, pa.array(nodes, pa.binary()), pa.array(roots, pa.binary())], [*b.schema.names, "nodes", "root"])


def _store_forest(nodes: DataFrame, work: str) -> list[DataFrame]:
    """The stored blocks of all trees, layer by layer.

    ``nodes`` has ``tree``, ``place``, ``node`` and other columns, which layer 0 keeps beside the leaves.
    """
    spark, width, layers = nodes.sparkSession, FANOUT**LEVELS, []
    nodes = nodes.join(nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("size")), "tree")
    while True:
        members = F.array_sort(F.collect_list(F.struct("place", *(c for c in nodes.columns if c not in ("tree", "place", "size")))))
        # The only block of a tree ends at its root; all others have their full height.
        needed = F.ceil(F.log(F.first("size").cast("double")) / math.log(FANOUT) - 1e-6)
        parents = F.when(F.first("size") > width, LEVELS).otherwise(needed).cast("int")
        blocks = nodes.groupBy("tree", F.floor(F.col("place") / width).alias("block")).agg(
            F.first("size").alias("size"), parents.alias("parents"), members.alias("members")
        )
        schema = T.StructType([*blocks.schema, T.StructField("nodes", T.BinaryType()), T.StructField("root", T.BinaryType())])
        path = f"{work}/{len(layers)}"
        blocks.mapInArrow(_built, schema).write.parquet(path)
        layers.append(spark.read.parquet(path))
        up = layers[-1].where(F.col("size") > width)
        if up.isEmpty():
            return layers
        nodes = up.select("tree", F.col("block").alias("place"), F.col("root").alias("node"), F.ceil(F.col("size") / width).alias("size"))


def _roots(layers: list[DataFrame]) -> DataFrame:
    """``tree`` and ``root`` of every tree."""
    return reduce(DataFrame.union, (x.where(F.col("size") <= FANOUT**LEVELS).select("tree", "root") for x in layers))


def _with_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        members = b.column("members")
        for i in range(b.num_rows):
            own = members[i].values
            parents, nodes, above = (b.column(c)[i].as_py() for c in ("parents", "nodes", "above"))
            paths = [pack(siblings(nodes, len(own), parents, k)) + above for k in range(len(own))]
            same = [pa.repeat(b.column(c)[i], len(own)) for c in ("tree", "top")]
            yield pa.RecordBatch.from_arrays([*same, own, pa.array(paths, pa.binary())], ["tree", "top", "member", "path"])


def _descend(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf (``member``) with the packed siblings up to the root (``path``), found block by block from above.

    ``tops`` has for each ``tree`` the path ``above`` its own root, and a value ``top`` that its leaves inherit.
    """
    below = None
    for layer in reversed(layers):
        ends = layer.where(F.col("size") <= FANOUT**LEVELS).join(tops, "tree")
        blocks = ends if below is None else ends.unionByName(layer.join(below, ["tree", "block"]))
        schema = T.StructType(
            [blocks.schema["tree"], blocks.schema["top"], T.StructField("member", blocks.schema["members"].dataType.elementType), T.StructField("path", T.BinaryType())]
        )
        leaves = blocks.mapInArrow(_with_paths, schema)
        below = leaves.select("tree", F.col("member.place").alias("block"), F.col("path").alias("above"), "top")
    return leaves


def build_manifest(rows: DataFrame, group: str, order: str, digest: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (of their group), ``root`` (of all) and ``path``, the packed siblings from the row to the root.

    ``rows`` holds a hex ``digest`` for each row and only small columns, since all of them are kept
    in the blocks.  Leaves ascend by ``order`` within a group and groups by name, nulls first; rows
    with equal keys ascend by digest, so repeated rows are leaves of their own.  No row gives no row.
    """
    work = new_workspace(rows.sparkSession, "manifest")
    # A null group is the empty text, any other begins with a sign.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = F.struct(*(F.col(f"`{c}`") for c in rows.columns))
    leaves = rows.select(tree.alias("tree"), F.unhex(digest).alias("node"), kept.alias("row"))
    inner = _store_forest(_placed(leaves, [F.col(f"row.`{order}`"), F.col("node"), F.xxhash64("row")], f"{work}/rows"), f"{work}/groups")

    groups = _roots(inner).select(F.lit("").alias("tree"), F.col("root").alias("node"), F.col("tree").alias("group"))
    outer = _store_forest(_placed(groups, [F.col("group")], f"{work}/subroots"), f"{work}/whole")
    top = _roots(outer).select("tree", F.lit(b"").alias("above"), F.struct("root").alias("top"))
    tops = _descend(outer, top).select(
        F.col("member.group").alias("tree"), F.col("path").alias("above"), F.struct(F.col("member.node").alias("subroot"), F.col("top.root").alias("root")).alias("top")
    )
    found = _descend(inner, tops)
    return found.select("member.row.*", F.lower(F.hex("top.subroot")).alias("subroot"), F.lower(F.hex("top.root")).alias("root"), "path")


def check_rows(manifest: DataFrame, digest: str) -> DataFrame:
    """``manifest`` with ``folded_root``, the root that follows from the hex ``digest`` and the siblings in ``path``, and
    ``proof_sha256``, the digest of these siblings, instead of ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            nodes = map(bytes.fromhex, b.column(digest).to_pylist())
            folded = [fold(path, node) for path, node in zip(b.column("path").to_pylist(), nodes, strict=True)]
            kept = [b.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array([r.hex() for r, _ in folded]), pa.array([_parent(s).hex() for _, s in folded])], [*names, "folded_root", "proof_sha256"])

    names = [c for c in manifest.columns if c != "path"]
    return manifest.mapInArrow(run, T.StructType([*manifest.select(*names).schema, T.StructField("folded_root", T.StringType()), T.StructField("proof_sha256", T.StringType())]))
