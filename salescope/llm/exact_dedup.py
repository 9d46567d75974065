"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of fixed size. All blocks are sorted, and equal
blocks get the same integer name. Then pairs of adjacent names are sorted and
named in the same way, again and again, until each text has a single name.
Two texts have the same name at the same level exactly when they are equal:
names come from comparing contents, never from hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.tables import Workspace, unused_name, with_row_number

BLOCK_BYTES = 2048


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in range(0, batch.num_rows, 500):
            rows = batch.slice(part, 500).to_pydict()
            out: list[tuple] = []
            for row, doc_id, text in zip(rows["row"], rows["doc_id"], rows["text"]):
                data = (text or "").encode().lower()  # of bytes: A-Z only
                digest = hashlib.sha256(data).digest()
                blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)] or [b""]
                out += [(row, doc_id, digest if i == 0 else None, i, len(blocks), hashlib.blake2b(b, digest_size=16).digest(), b)
                        for i, b in enumerate(blocks)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                ["row", "doc_id", "digest", "pos", "blocks", "mark", "block"],
            )


def _number(keys: list[str]):
    """Number the runs of equal keys in a sorted partition; a last row tells its first and last key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, first, last = TaskContext.get().partitionId(), -1, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            n = batch.num_rows
            changed = np.zeros(n, bool)
            for key in keys:
                column = batch.column(key)
                same = pc.equal(column[1:], column[:-1])
                both_null = pc.and_(column[1:].is_null(), column[:-1].is_null())
                same = pc.or_kleene(same, both_null).fill_null(False)
                changed[1:] |= ~same.to_numpy(zero_copy_only=False)
            top = [batch.column(k)[0].as_py() for k in keys]
            changed[0] = top != last
            names = number + np.cumsum(changed)
            number = int(names[-1])
            first = top if first is None else first
            last = [batch.column(k)[n - 1].as_py() for k in keys]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("row", "doc_id", "digest", "pos", "blocks")]
                + [pa.array(names), pa.array(np.full(n, part)), pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary())],
                _NAMED,
            )
        if first is not None:
            edge = [repr(first).encode(), repr(last).encode()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([None], t) for t in (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())]
                + [pa.array([number + 1]), pa.array([part]), pa.array([edge[0]]), pa.array([edge[1]])],
                _NAMED,
            )

    return run


_NAMED = ["row", "doc_id", "digest", "pos", "blocks", "name", "part", "first_key", "last_key"]
_NAMED_TYPE = ("row long, doc_id long, digest binary, pos long, blocks long, name long, part long, "
               "first_key binary, last_key binary")


def _name(space: Workspace, df: DataFrame, keys: list[str], spread_by: list[str] | None = None) -> DataFrame:
    """Replace ``keys`` by ``name``: equal for rows with equal keys, different otherwise.

    The rows are range-partitioned by key and position, so a key that very
    many rows share spreads over several partitions. Each partition numbers
    its own keys; one row per partition then tells how many names come before
    it and whether its first key continues the previous partition's last one.
    ``spread_by`` names the keys that choose the partition, if some are long:
    Spark sends a sample of those to the driver.
    """
    order = [*keys, "row", "pos"]
    runs = df.repartitionByRange(*(spread_by or keys), "row", "pos").sortWithinPartitions(*order).mapInArrow(_number(keys), _NAMED_TYPE)
    runs = space.save(runs, "names")
    by_part = Window.orderBy("part")
    joined = F.coalesce(F.col("first_key") == F.lag("last_key").over(by_part), F.lit(False)).cast("long")
    offsets = (
        runs.where(F.col("row").isNull()).select("part", "name", joined.alias("joined"))
        .select("part", (F.sum(F.col("name") - F.col("joined")).over(by_part) - F.col("name")).alias("before"))
    )
    rows = runs.where(F.col("row").isNotNull()).drop("first_key", "last_key")
    return rows.join(F.broadcast(offsets), "part").select(
        "row", "doc_id", "digest", "pos", "blocks", (F.col("name") + F.col("before")).alias("name"))


def label_identical(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Returns one row per row of ``docs``: ``row`` (its number in reading
    order), ``doc_id``, ``keep_id`` (largest ``doc_id`` of the group),
    ``group_size``, ``kept`` (true for one row of each group, that with the
    largest ``doc_id``; of rows that repeat it, the last one read) and
    ``digest`` (SHA-256 of the lower-cased text). A null text counts as
    empty, a null ``doc_id`` as the smallest. No rows give no rows. Other
    columns are not read.
    """
    space = Workspace(docs.sparkSession, "exact-dedup")
    source = with_row_number(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), "row")
    blocks = source.mapInArrow(_cut, "row long, doc_id long, digest binary, pos long, blocks long, mark binary, block binary")
    names = space.save(_name(space, blocks, ["mark", "block"], spread_by=["mark"]), "level")
    finished, level = [], 0
    while True:
        finished.append(names.where("blocks = 1").select("row", "doc_id", "digest", "name", F.lit(level).alias("level")))
        names = names.where("blocks > 1")
        if names.isEmpty():
            break
        pairs = names.groupBy("row", "doc_id", F.expr("pos div 2").alias("pos"), F.expr("(blocks + 1) div 2").alias("blocks")).agg(
            F.max("digest").alias("digest"),
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left_name"),
            F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))).alias("right_name"),
        )
        names = space.save(_name(space, pairs, ["left_name", "right_name"]), "level")
        level += 1
    texts = finished[0]
    for more in finished[1:]:
        texts = texts.unionByName(more)
    groups = space.save(
        texts.groupBy("level", "name")
        .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
        .where("group_size > 1"),
        "groups",
    )
    return texts.join(groups, ["level", "name"], "left").select(
        "row",
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        "digest",
    )


def drop_identical(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group that ``label_identical`` finds, columns unchanged."""
    key = unused_name(docs, "row")
    dropped = label_identical(docs).where(~F.col("kept")).select(F.col("row").alias(key))
    return with_row_number(docs, key).join(dropped, key, "left_anti").drop(key)
