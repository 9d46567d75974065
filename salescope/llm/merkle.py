"""A Merkle manifest of a dataset: one hash tree per source, and one over the sources.

Every node hashes up to sixteen nodes below it. Trees are cut into aligned
blocks of 4,096 leaves. Each block is one table row that holds its nodes in
van Emde Boas order: the levels are split at half height, the upper part comes
first, then the lower subtrees from left to right, each laid out in the same
way. A node's address follows from its level and number alone, so no pointers
are stored, and a path from leaf to root touches few memory pages whatever
their size. The roots of blocks are the leaves of the next row of blocks.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.tables import Workspace, few_rows_per_batch

FAN_OUT = 16
BLOCK_LEVELS = 3  # above the leaves: a block has up to 4,096 of them
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_BLOCK = ("tree long, block long, source string, root binary, full_root binary, nodes binary, "
          "members array<struct<place:int,digest:binary,item:long,received:binary>>")
_PATH = "tree long, block long, item long, source string, digest binary, received binary, path binary, subroot binary, root binary"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields' lengths and values, as 32 bytes. A null field differs from an empty one."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _join(digests: list[bytes]) -> bytes:
    """The hash of a node from those below it, which enter as hexadecimal text."""
    return hashlib.sha256(b"".join(digests).hex().encode()).digest()


def levels_of(leaves: int) -> int:
    """Levels of a tree, that of its leaves included."""
    levels = 1
    while leaves > 1:
        leaves, levels = -(-leaves // FAN_OUT), levels + 1
    return levels


def _nodes(leaves: int, levels: int) -> int:
    return sum(-(-leaves // FAN_OUT**level) for level in range(levels))


@functools.lru_cache(1 << 16)
def address(leaves: int, levels: int, level: int, number: int) -> int:
    """Where node ``number`` of ``level`` (0: leaves) stands in a tree's van Emde Boas layout.

    The last subtrees may be incomplete; they take only the space of their nodes.
    """
    at = 0
    while levels > 1:
        lower = levels // 2
        above = -(-leaves // FAN_OUT**lower)
        if level >= lower:
            leaves, levels, level = above, levels - lower, level - lower
            continue
        width = FAN_OUT ** (lower - 1)
        subtree = number // FAN_OUT ** (lower - 1 - level)
        at += _nodes(above, levels - lower) + subtree * _nodes(width, lower)
        leaves, levels, number = min(width, leaves - subtree * width), lower, number - subtree * FAN_OUT ** (lower - 1 - level)
    return at + number


def build_block(leaves: list[bytes]) -> bytes:
    """All nodes above and including ``leaves``, up to a single one, in van Emde Boas order."""
    n, levels = len(leaves), levels_of(len(leaves))
    out = bytearray(32 * _nodes(n, levels))
    nodes = leaves
    for level in range(levels):
        for number, digest in enumerate(nodes):
            at = 32 * address(n, levels, level, number)
            out[at : at + 32] = digest
        nodes = [_join(nodes[i : i + FAN_OUT]) for i in range(0, len(nodes), FAN_OUT)]
    return bytes(out)


def siblings(block: bytes, leaves: int, number: int) -> list[tuple[bytes, bytes]]:
    """For each level from a leaf to the block's root: the other nodes of its run, left and right of it."""
    levels, out = levels_of(leaves), []
    for level in range(levels - 1):
        first = number - number % FAN_OUT
        end = min(first + FAN_OUT, -(-leaves // FAN_OUT**level))
        left, right = (b"".join(block[32 * at : 32 * at + 32] for at in (address(leaves, levels, level, k) for k in part))
                       for part in (range(first, number), range(number + 1, end)))
        out.append((left, right))
        number //= FAN_OUT
    return out


def fold(leaf: bytes, path: bytes) -> tuple[bytes, bytes]:
    """The root that a leaf leads to, and the digests of all siblings on the way.

    For each level ``path`` holds the number of siblings left and right of the
    node, one byte each, and their digests.
    """
    at, proof = 0, []
    while at < len(path):
        middle = at + 2 + 32 * path[at]
        left, right = path[at + 2 : middle], path[middle : middle + 32 * path[at + 1]]
        leaf = _join([left, leaf, right])
        proof += [left, right]
        at = middle + len(right)
    return leaf, b"".join(proof)


def _build(block_levels: int):
    """Lay out the nodes of each block. ``full_root`` is its node at the level where full blocks end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, roots, full, nodes = batch.column("members"), [], [], []
            for leaves in members:
                digests = [leaf["digest"].as_py() for leaf in leaves]
                nodes.append(build_block(digests))
                levels = levels_of(len(digests))
                top = 32 * address(len(digests), levels, levels - 1, 0)
                roots.append(nodes[-1][top : top + 32])
                full.append(functools.reduce(lambda node, _: _join([node]), range(block_levels + 1 - levels), roots[-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree"), batch.column("block"), batch.column("source"), *(pa.array(c, pa.binary()) for c in (roots, full, nodes)), members],
                ["tree", "block", "source", "root", "full_root", "nodes", "members"])

    return run


def _descend(block_levels: int):
    """Put the siblings inside each block before the path from its root upwards, for every leaf of the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                members, paths = block["members"], []
                for number in range(len(members)):
                    inside = siblings(block["nodes"], len(members), number)
                    if not block["alone"]:
                        inside += [(b"", b"")] * (block_levels - len(inside))
                    paths.append(b"".join(bytes([len(left) // 32, len(right) // 32]) + left + right for left, right in inside) + block["path"])
                n = len(members)
                columns = [[block["tree"]] * n, [block["block"] * FAN_OUT**block_levels + m["place"] for m in members], [m["item"] for m in members],
                           [block["source"]] * n, [m["digest"] for m in members], [m["received"] for m in members], paths,
                           [block["subroot"]] * n, [block["root"]] * n]
                types = [pa.int64(), pa.int64(), pa.int64(), pa.string()] + [pa.binary()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 ["tree", "block", "item", "source", "digest", "received", "path", "subroot", "root"])

    return run


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folded = [fold(leaf, path) for leaf, path in zip(batch.column("received").to_pylist(), batch.column("path").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("item", "source", "digest", "subroot", "root")), *(pa.array([f[k] for f in folded], pa.binary()) for k in (1, 0))],
            ["doc_id", "source", "leaf", "subroot", "root", "proof", "folded_root"])


@dataclass(frozen=True)
class Forest:
    """Trees as tables of blocks, from the leaves upwards, and each tree's root with the table that holds it."""

    stages: list[DataFrame]
    roots: DataFrame
    block_levels: int


@dataclass(frozen=True)
class Manifest:
    """The trees of all sources, and the tree over their roots."""

    sources: Forest
    top: Forest


def _numbered(space: Workspace, rows: DataFrame, *order: str) -> DataFrame:
    """Add ``position``, the number of each row in the order of some columns, without sorting in one task."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id())
    saved = space.save(sorted_rows, "sorted").withColumn("part", F.shiftright("id", 33))
    parts = saved.groupBy("part").agg(F.count("*").alias("rows"))  # a row per task
    before = parts.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"))
    row = F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    return saved.join(F.broadcast(before), "part").withColumn("position", F.col("before") + row).drop("id", "part", "before")


def _grow(space: Workspace, nodes: DataFrame, block_levels: int) -> Forest:
    """Build the trees of ``nodes`` (``tree``, ``at``, ``source``, ``digest``, ``item``, ``received``) block by block."""
    stages, roots, width = [], [], FAN_OUT**block_levels
    while True:
        member = F.struct((F.col("at") % width).cast("int").alias("place"), "digest", "item", "received")
        grouped = nodes.groupBy("tree", F.expr(f"at div {width}").alias("block")).agg(
            F.first("source").alias("source"), F.sort_array(F.collect_list(member)).alias("members"))
        with few_rows_per_batch(space.spark):
            blocks = space.save(grouped.mapInArrow(_build(block_levels), _BLOCK), "blocks")
        larger = blocks.where("block > 0").select("tree").distinct()
        roots.append(blocks.join(larger, "tree", "left_anti").select("tree", "root", F.lit(len(stages)).alias("stage")))
        stages.append(blocks)
        nodes = blocks.join(larger, "tree", "left_semi").select(
            "tree", F.col("block").alias("at"), "source", F.col("full_root").alias("digest"),
            F.lit(None).cast("long").alias("item"), F.lit(None).cast("binary").alias("received"))
        if nodes.isEmpty():
            return Forest(stages, functools.reduce(DataFrame.union, roots), block_levels)


def _paths(space: Workspace, forest: Forest, above: DataFrame) -> DataFrame:
    """The way from every leaf to the root: ``above`` (``tree``, ``path``, ``subroot``, ``root``) continues each tree's own."""
    entries = forest.roots.select("tree", "stage").join(above, "tree").withColumn("block", F.lit(0).cast("long"))
    columns = ["tree", "block", "path", "subroot", "root"]
    inner = None
    for stage in reversed(range(len(forest.stages))):
        ways = entries.where(F.col("stage") == stage).select(*columns, F.lit(True).alias("alone"))
        if inner is not None:
            ways = ways.union(inner.select(*columns, F.lit(False)))
        inner = forest.stages[stage].drop("root", "full_root").join(ways, ["tree", "block"]).mapInArrow(_descend(forest.block_levels), _PATH)
        if stage:
            inner = space.save(inner, "paths")
    return inner


def write_manifest(docs: DataFrame, received: Column | None = None, block_levels: int = BLOCK_LEVELS) -> Manifest:
    """Hash all rows of ``docs`` into a tree per source and a tree over the sources.

    A leaf covers ``FIELDS``; other columns are not read. The leaves of a
    source are in the order of ``doc_id``, sources in the order of their names
    as bytes; nulls come first, and rows that repeat a ``doc_id`` are ordered
    by their digests. ``received`` is the leaf of each row as found in a copy
    that ``prove`` shall check, by default the row's own.
    """
    space = Workspace(docs.sparkSession, "manifest")
    leaf = leaf_digest(*(F.col(name) for name in FIELDS))
    rows = docs.select(F.col("source").cast("string"), F.col("doc_id").cast("long").alias("item"), leaf.alias("digest"),
                       (leaf if received is None else received).alias("received"))
    leaves = _numbered(space, rows, "source", "item", "digest")
    trees = space.save(leaves.groupBy("source").agg(F.min("position").alias("tree")), "trees")
    placed = leaves.join(trees.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    sources = _grow(space, placed.withColumn("at", F.col("position") - F.col("tree")), block_levels)
    subroots = _numbered(space, sources.roots.select(F.col("tree").alias("item"), F.col("root").alias("digest")), "item")
    nothing = F.lit(None)
    top = _grow(space, subroots.select(F.lit(0).cast("long").alias("tree"), F.col("position").alias("at"), nothing.cast("string").alias("source"),
                                       "digest", "item", nothing.cast("binary").alias("received")), block_levels)
    return Manifest(sources, top)


def prove(manifest: Manifest) -> DataFrame:
    """Check every received leaf against the manifest's root.

    Returns one row per leaf: ``doc_id``, ``source``, ``leaf``, ``subroot``
    (root of its source), ``root``, ``proof`` (digests of all siblings from
    the leaf to the root), and ``folded_root``, to which the received leaf
    leads; it differs from ``root`` if the row was changed. No rows give none.
    """
    space = Workspace(manifest.top.roots.sparkSession, "proofs")
    start = manifest.top.roots.select("tree", F.lit(b"").alias("path"), F.lit(None).cast("binary").alias("subroot"), "root")
    with few_rows_per_batch(space.spark):
        above = space.save(_paths(space, manifest.top, start).select(F.col("item").alias("tree"), "path", F.col("digest").alias("subroot"), "root"), "sources")
        found = _paths(space, manifest.sources, above)
        return space.save(found.mapInArrow(_verify, "doc_id long, source string, leaf binary, subroot binary, root binary, proof binary, folded_root binary"), "proofs")
