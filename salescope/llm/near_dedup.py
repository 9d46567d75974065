"""Near duplicates by fast similarity sketching, banding and exact verification.

A document's set holds its distinct runs of five words. The sketch has a fixed
number of coordinates. In each round every element is hashed to one coordinate
and a value; the smallest value stays. The first rounds choose the coordinate
at random, the later ones take one coordinate each, so every coordinate is
filled, and a large set needs a single round. Two sets agree in a coordinate
with a probability equal to their Jaccard similarity.

Documents that agree in a whole band of coordinates are candidates. Candidate
pairs are compared on their full sets, and links join documents to components.
Buckets of candidates that first links leave in several components are cut
into blocks of bounded size, and each pair of blocks is searched completely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.graph import connected_components
from salescope.llm.tables import Workspace, few_rows_per_batch, unused_name, with_row_number
from salescope.llm.words import SMALL_SLICE_BYTES, Texts, mix, slices

SHINGLE_WORDS = 5
BANDS = 25
BAND_ROWS = 5
BLOCK_SETS = 512
BLOCK_SHINGLES = 1 << 21
BATCH_ROWS = 256

_LOW = np.uint64(0xFFFFFFFF)


def sketch(hashes: np.ndarray, first: np.ndarray, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """One row of ``size`` coordinates for each set ``hashes[first[i]:first[i + 1]]``."""
    sets = len(first) - 1
    owner = np.repeat(np.arange(sets), np.diff(first))
    filled = np.full(sets * size, 2**64 - 1, np.uint64)
    seeds = mix(np.arange(1, 2 * size + 1, dtype=np.uint64))
    for k in range(2 * size):
        z = mix(hashes ^ seeds[k])
        place = ((z >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if k < size else k - size
        np.minimum.at(filled, owner * size + place, np.uint64(k << 32) | (z & _LOW))
        missing = (filled.reshape(sets, size) == 2**64 - 1).any(axis=1)
        more = missing[owner]
        if not more.any():
            break
        hashes, owner = hashes[more], owner[more]
    return filled.reshape(sets, size)


def _distinct(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, and where each text's begin."""
    hashes, first = texts.windows(SHINGLE_WORDS)
    sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, size=SMALL_SLICE_BYTES)):
        hashes, first = _distinct(Texts(batch.column("text"), lower=True))
        full = np.diff(first) > 0
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
        other = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64)])
        values = sketch(hashes, first)
        keys = values.reshape(len(full), BANDS, BAND_ROWS)
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(full), 1))
        for k in range(BAND_ROWS):
            bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + keys[:, :, k])
        lists, marks = (
            pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(full * size)]).astype(np.int32)), pa.array(flat))
            for size, flat in ((BANDS, bands[full].ravel().view(np.int64)), (BANDS * BAND_ROWS, values[full].ravel().astype(np.uint16).view(np.int16))))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), pa.array(np.diff(first)),
             pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)),
             pa.array((other[first[1:]] - other[first[:-1]]).view(np.int64)), lists, marks],
            ["row", "doc_id", "n_shingles", "set_a", "set_b", "bands", "marks"])


def _compare(percent: int):
    """Keep the pairs whose full sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "left_text", SMALL_SLICE_BYTES):
                left, a = _distinct(Texts(batch.column("left_text"), lower=True))
                right, b = _distinct(Texts(batch.column("right_text").fill_null(""), lower=True))
                both = np.array([len(np.intersect1d(left[a[i]:a[i + 1]], right[b[i]:b[i + 1]], assume_unique=True))
                                 for i in range(batch.num_rows)], np.int64)
                linked = 100 * both >= percent * (np.diff(a) + np.diff(b) - both)
                yield batch.select(["a", "b"]).filter(pa.array(linked))

    return run


def _least_equal(percent: int) -> float:
    """Linked sets agree in fewer coordinates only at five standard deviations."""
    size, share = BANDS * BAND_ROWS, percent / 100
    return size * share - 5 * (size * share * (1 - share)) ** 0.5


def _verify(space: Workspace, pairs: DataFrame, marks: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The linked ones of some pairs. Only pairs whose sketches leave a link possible are compared on full sets."""
    left, right = (marks.select(F.col("id").alias(i), F.col("marks").alias(f"{i}_marks")) for i in "ab")
    equal = F.size(F.filter(F.zip_with("a_marks", "b_marks", lambda x, y: x == y), lambda same: same))
    close = space.save(pairs.join(left, "a").join(right, "b").where(equal >= _least_equal(percent)).select("a", "b"), "pairs")
    left, right = (texts.select(F.col("id").alias(i), F.col("text").alias(name)) for i, name in (("a", "left_text"), ("b", "right_text")))
    rows = close.join(left, "a").join(right, "b").select("a", "b", "left_text", "right_text")
    with few_rows_per_batch(space.spark, BATCH_ROWS, reads=True):
        return space.save(rows.mapInArrow(_compare(percent), "a long, b long"), "links")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, which stand together but may be cut by batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for begin, end in zip(edges[:-1], edges[1:]):
            if held and begin < end and held[0].column("block")[0].as_py() != blocks[begin]:
                yield pa.Table.from_batches(held)
                held = []
            if begin < end:
                held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)


def _close_pairs(block: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs in different components whose sketches leave a link possible, the most alike first.

    A pair that shares several buckets belongs to the first of them. Where two
    parts of a bucket meet, only pairs across them count.
    """
    component, part = block["component"].to_numpy(), block["part"].to_numpy()
    apart = np.triu(component[:, None] != component, 1)
    if (part != part[0]).any():
        apart &= part[:, None] != part
    if not apart.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    marks, bands = (block[c].combine_chunks().flatten().to_numpy().reshape(len(block), -1) for c in ("marks", "bands"))
    if len(block) <= 32:
        equal = (marks[:, None] == marks).sum(axis=2)
    else:
        equal = np.zeros(apart.shape, np.uint8)
        for column in np.ascontiguousarray(marks.T):
            equal += column[:, None] == column
    a, b = np.nonzero(apart & (equal >= least))
    for band in range(int(np.argmax(bands[0] == block["bucket"][0].as_py()))):
        new = bands[a, band] != bands[b, band]
        a, b = a[new], b[new]
    order = np.argsort(-equal[a, b].astype(np.int64), kind="stable")
    return a[order], b[order]


def _with_close_pairs(least: float):
    """Keep the rows of each block that are in one of its close pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            some = np.union1d(*_close_pairs(block, least))
            if len(some):
                yield from block.take(pa.array(some)).combine_chunks().to_batches()

    return run


def _link(percent: int):
    """Links that join the components of each block as far as its close pairs reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            sets = []
            for part in (part for whole in block.select(["text"]).to_batches() for part in slices(whole, size=SMALL_SLICE_BYTES)):
                hashes, first = _distinct(Texts(part.column("text"), lower=True))
                sets += [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
            component, links = block["component"].to_numpy().copy(), []
            for i, j in zip(*(side.tolist() for side in _close_pairs(block, _least_equal(percent)))):
                small, large = sorted((len(sets[i]), len(sets[j])))
                if component[i] == component[j] or 100 * small < percent * large:
                    continue
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (small + large - both):
                    component[component == component[j]] = component[i]
                    links.append((i, j))
            ids, at = block["id"].to_numpy(), np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[at[:, 0]]), pa.array(ids[at[:, 1]])], ["a", "b"])

    return run


def _search(space: Workspace, members: DataFrame, components: DataFrame, marks: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The links still missing between components that share a bucket."""
    placed = space.save(members.join(components, "id", "left").select(
        "bucket", "id", "n_shingles", F.coalesce("component", "id").alias("component")), "placed")
    mixed = placed.groupBy("bucket").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("parts"),
        F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    entries = placed.join(mixed, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    entries = entries.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("block"), "bucket", "id", "component", "part")
    columns = "block long, bucket long, id long, component long, part long, bands array<long>, marks array<short>"
    entries = entries.join(marks, "id").select("block", "bucket", "id", "component", "part", "bands", "marks")
    close = space.save(entries.repartition("block").sortWithinPartitions("block").mapInArrow(
        _with_close_pairs(_least_equal(percent)), columns), "close")
    with few_rows_per_batch(space.spark, BATCH_ROWS, reads=True):
        return space.save(close.join(texts, "id").repartition("block").sortWithinPartitions("block").mapInArrow(
            _link(percent), "a long, b long"), "links")


def label_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Link documents whose sets have a Jaccard similarity of ``percent`` or more.

    Words are compared after lower-casing A-Z; a document with fewer than five
    words has one run, all its words. Returns one row per row of ``docs``:
    ``row`` (its number in reading order), ``doc_id``, ``n_shingles`` (set
    size), ``component_id`` (smallest ``doc_id`` that links lead to, its own
    included) and ``kept`` (true for one row per component). Null and
    wordless texts have empty sets, link with nothing and are kept. Rows that
    repeat a text are linked, also under one ``doc_id``; the first one read
    stays. A null ``doc_id`` counts as the largest. No rows give no rows.

    Equal sets are one candidate. Each candidate is first compared with the
    smallest one that it shares a bucket with, which joins most copies. Then
    all pairs that share a bucket but no component are compared, first by
    their sketches and, where these are close, on their full sets. So no pair
    that could link components is left out. A pair at the limit misses every
    band with probability below 4e-5 for 80 percent and 5e-7 for 85.
    """
    space = Workspace(docs.sparkSession, "near-dedup")
    source = with_row_number(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), "row")
    with few_rows_per_batch(space.spark, BATCH_ROWS, reads=True):
        sets = space.save(source.mapInArrow(
            _sketches, "row long, doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, marks array<short>"), "sets")
    key = ["n_shingles", "set_a", "set_b"]
    classes = space.save(
        sets.where("n_shingles > 0").groupBy(*key)
        .agg(F.min("row").alias("id"),
             F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")), "classes")
    leaders = sets.join(classes.select(F.col("id").alias("row")), "row", "left_semi")
    entries = leaders.select(F.explode("bands").alias("bucket"), F.col("row").alias("id"), "n_shingles")
    shared = entries.groupBy("bucket").agg(F.min("id").alias("center"), F.count("*").alias("n")).where("n > 1")
    members = space.save(entries.join(shared.select("bucket", "center"), "bucket"), "members")
    candidates = members.select("id").distinct()
    marks = space.save(leaders.select(F.col("row").alias("id"), "bands", "marks").join(candidates, "id", "left_semi"), "marks")
    with few_rows_per_batch(space.spark, BATCH_ROWS, reads=True):
        texts = space.save(source.select(F.col("row").alias("id"), "text").join(marks.select("id"), "id", "left_semi"), "texts")
    pairs = members.where("id <> center").groupBy("id").agg(F.min("center").alias("b")).withColumnRenamed("id", "a")
    links = _verify(space, pairs, marks, texts, percent)
    components = connected_components(space, links)
    found = _search(space, members, components, marks, texts, percent)
    if not found.isEmpty():
        components = connected_components(space, links.union(found))
    joined = classes.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    groups = joined.groupBy("component").agg(F.min("first").alias("first"))
    named = space.save(joined.join(groups, "component").select(*key, groups["first"]), "named")
    return sets.join(named, key, "left").select(
        "row", "doc_id", "n_shingles",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component of ``label_near_duplicates``, columns unchanged."""
    key = unused_name(docs, "row")
    dropped = label_near_duplicates(docs, percent).where(~F.col("kept")).select(F.col("row").alias(key))
    return with_row_number(docs, key).join(dropped, key, "left_anti").drop(key)
