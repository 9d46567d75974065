"""Ranked lexical search over an index that is stratified by document length.

A document's score depends on its length only through an integer normaliser,
so documents with the same normaliser form a stratum. Within a stratum, the
postings of a term are grouped by its frequency: all documents of a group get
the same impact, which is computed once. The highest frequency of each query
term in a stratum bounds all scores there. A search visits the stratum with
the highest bound first and then only strata whose bound reaches the score
that the first visit has found for the last place.

Large strata are cut into segments of bounded size. The index holds the terms
that are searched for; its texts are read once, whatever the number of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.exchange import pack, unpack
from salescope.llm.tables import Workspace, few_rows_per_batch
from salescope.llm.words import Texts, slices

SEGMENT_DOCS = 4096
QUERY_BLOCK = 1000
STEP = 1 << 21

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_GAPS = np.ones(256, bool)
for _first, _last in ("09", "AZ", "az", "\x80\xff"):
    _GAPS[ord(_first) : ord(_last) + 1] = False

_POSTINGS = {"doc_id": np.int64, "term": np.int32, "tf": np.int32}
_SEGMENT = {"docs": np.int64, "terms": np.int32, "tfs": np.int32, "sizes": np.int32, "members": np.int32}


@dataclass(frozen=True)
class Queries:
    """A block of queries: ``item[i]`` asks for ``term[i]``, an index into the sorted ``vocabulary``; sorted by term."""

    ids: np.ndarray
    vocabulary: np.ndarray
    item: np.ndarray
    term: np.ndarray


def _terms(column: pa.Array) -> Texts:
    return Texts(column, lower=True, gaps=_GAPS)


def _queries(rows: list) -> Queries:
    """Rows that repeat an id are one query."""
    texts = _terms(pa.array([r["text"] or "" for r in rows], pa.string()))
    hashes = texts.word_hashes()
    vocabulary, term = np.unique(hashes, return_inverse=True)
    ids = sorted({r["item_id"] for r in rows}, key=lambda i: (i is None, i))
    row_item = np.array([ids.index(r["item_id"]) for r in rows], np.int64)
    pairs = np.unique(np.stack([term, np.repeat(row_item, texts.n_words)]), axis=1)
    return Queries(np.array(ids, object), vocabulary, pairs[1], pairs[0])


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        n, docs = np.unique(_terms(batch.column("text")).n_words, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(n), pa.array(docs)], ["n", "docs"])


def _postings(vocabulary: np.ndarray, docs: int, terms: int, parts: dict[int, int]):
    """The searched terms of every document with their frequencies, packed by segment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            texts = _terms(batch.column("text"))
            hashes, doc = texts.word_hashes(), np.repeat(np.arange(len(texts)), texts.n_words)
            term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[term] == hashes
            pair, tf = np.unique(doc[known] * len(vocabulary) + term[known], return_counts=True)
            if not len(pair):
                continue
            doc, term = np.divmod(pair, len(vocabulary))
            stratum = 50 + 50 * texts.n_words * docs // terms
            split = np.array([parts.get(m, 1) for m in stratum.tolist()])
            segment = stratum << 24 | np.arange(len(texts)) % split
            first = np.diff(doc, prepend=-1) > 0
            yield pack(segment[doc], {"doc_id": batch.column("doc_id").to_numpy()[doc], "term": term.astype(np.int32),
                                      "tf": (tf << 1 | first).astype(np.int32)})

    return run


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group the postings of each segment by term and frequency."""
    for segment, found in unpack(batches, _POSTINGS):
        first, tf, term = found["tf"] & 1, found["tf"] >> 1, found["term"]
        doc = np.cumsum(first) - 1
        order = np.lexsort((doc, tf, term))
        term, tf = term[order], tf[order]
        begin = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(tf, prepend=-1) != 0))
        columns = {"docs": found["doc_id"][first == 1], "terms": term[begin], "tfs": tf[begin],
                   "sizes": np.diff(np.append(begin, len(term))), "members": doc[order]}
        yield pa.RecordBatch.from_arrays(
            [pa.array([segment])] + [pa.array([columns[name].astype(kind).tobytes()]) for name, kind in _SEGMENT.items()], ["bucket", *_SEGMENT])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, segment in unpack(batches, {name: _SEGMENT[name] for name in ("terms", "sizes")}):
        yield pa.RecordBatch.from_arrays([pa.array(segment["terms"]), pa.array(segment["sizes"].astype(np.int64))], ["term", "df"])


def _impacts(segment: int, found: dict[str, np.ndarray], weights: np.ndarray) -> np.ndarray:
    """What each group of postings adds to a score."""
    tf = found["tfs"].astype(np.int64)
    return weights[found["terms"]] * (1_000_000_000 * tf // (1000 * tf + 20 * (segment >> 24)))


def _bounds(queries: Queries, found: dict[str, np.ndarray], impacts: np.ndarray) -> np.ndarray:
    """For each query, a limit that no score in the segment exceeds."""
    last = np.flatnonzero(np.diff(found["terms"], append=-1))  # the highest frequency of each term
    best = np.zeros(len(queries.vocabulary))
    best[found["terms"][last]] = impacts[last]
    return np.bincount(queries.item, best[queries.term], len(queries.ids))


def _best_segments(queries: Queries, weights: np.ndarray):
    """For each query, the segment of a task with the highest bound."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most, where = np.zeros(len(queries.ids)), np.zeros(len(queries.ids), np.int64)
        for segment, found in unpack(batches, {name: _SEGMENT[name] for name in ("terms", "tfs")}):
            bounds = _bounds(queries, found, _impacts(segment, found, weights))
            where[bounds > most] = segment
            most = np.maximum(most, bounds)
        some = np.flatnonzero(most)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(most[some]), pa.array(where[some])], ["item", "bound", "bucket"])

    return run


def _visit(queries: Queries, weights: np.ndarray, least: np.ndarray, top: int):
    """The ``top`` documents of each segment for each query, where they can reach the score ``least``."""
    first_item = np.searchsorted(queries.term, np.arange(len(queries.vocabulary) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, found in unpack(batches, _SEGMENT):
            impacts = _impacts(segment, found, weights)
            open_items = _bounds(queries, found, impacts) >= least
            # Pairs of a group of postings and a query that has its term, in the order of queries.
            askers = np.diff(first_item)[found["terms"]]
            group = np.repeat(np.arange(len(askers)), askers)
            item = queries.item[np.arange(len(group)) + np.repeat(first_item[found["terms"]] - np.cumsum(askers) + askers, askers)]
            group, item = group[open_items[item]], item[open_items[item]]
            order = np.argsort(item, kind="stable")
            group, item = group[order], item[order]
            sizes, docs = found["sizes"].astype(np.int64), found["docs"]
            begin = np.cumsum(sizes) - sizes
            edges = np.append(np.flatnonzero(np.diff(item, prepend=-1)), len(item))
            work = np.concatenate([[0], np.cumsum(sizes[group])])[edges] + np.arange(len(edges)) * len(docs)
            at = 0
            while at < len(edges) - 1:
                end = max(at + 1, int(np.searchsorted(work, work[at] + STEP, "right")) - 1)
                some, asked = group[edges[at] : edges[end]], item[edges[at] : edges[end]]
                row = np.cumsum(np.diff(asked, prepend=asked[0]) > 0)
                n = sizes[some]
                member = found["members"][np.arange(n.sum()) + np.repeat(begin[some] - np.cumsum(n) + n, n)]
                scores = np.bincount(np.repeat(row * len(docs), n) + member, np.repeat(impacts[some], n), (end - at) * len(docs))
                ids = item[edges[at:end]]
                row, doc = np.nonzero(scores.reshape(end - at, len(docs)) >= np.maximum(least[ids], 1)[:, None])
                score = scores[row * len(docs) + doc]
                best = np.lexsort((docs[doc], -score, row))
                row, doc, score = row[best], doc[best], score[best]
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                row, doc, score = (values[rank < top] for values in (row, doc, score))
                yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(docs[doc]), pa.array(score.astype(np.int64))], ["item", "doc_id", "score"])
                at = end

    return run


def _first_places(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(docs: DataFrame, queries: DataFrame, top: int = 50) -> DataFrame:
    """Rank all documents for each query and return its ``top`` best.

    ``queries`` has ``item_id`` and ``text``. Terms are compared after
    lower-casing A-Z; a query's terms count once. Returns ``item_id``,
    ``rank`` (from 1), ``doc_id`` and ``score``; documents without a term of
    the query are left out. Equal scores are ordered by ``doc_id``. A null text
    has no terms, a null ``doc_id`` counts as the largest, rows of ``docs``
    that repeat an id are ranked one by one, and rows of ``queries`` that do
    are one query. Queries are handled in blocks of about 1,000, the size that
    is held in memory at once.
    """
    space = Workspace(docs.sparkSession, "search")
    spark = space.spark
    missing = 2**63 - 1
    source = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(missing)).alias("doc_id"), F.col("text").cast("string"))
    lengths = space.save(source.select("text").mapInArrow(_lengths, "n long, docs long").where("n > 0").groupBy("n").agg(F.sum("docs").alias("docs")), "lengths")
    n_docs, n_terms = lengths.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum(F.col("n") * F.col("docs")), F.lit(0))).first()
    asked = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    blocks = 1 + asked.count() // QUERY_BLOCK
    results = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    if not n_docs:
        return results
    # Strata of over 4,096 documents: at most the square root of a fortieth of all documents, as their mean normaliser is 100.
    stratum = F.expr(f"50 + (50 * n * {n_docs}) div {n_terms}")
    large = lengths.groupBy(stratum.alias("m")).agg(F.sum("docs").alias("docs")).where(F.col("docs") > SEGMENT_DOCS).collect()
    parts = {r["m"]: math.ceil(r["docs"] / SEGMENT_DOCS) for r in large}
    for block in range(blocks):
        asked_now = _queries(asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect())
        if not len(asked_now.vocabulary):
            continue
        postings = source.mapInArrow(_postings(asked_now.vocabulary, n_docs, n_terms, parts), "bucket long, doc_id binary, term binary, tf binary")
        with few_rows_per_batch(spark, 64):
            index = space.save(postings.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
                _segments, "bucket long, " + ", ".join(f"{name} binary" for name in _SEGMENT)), "index")
            weights = np.zeros(len(asked_now.vocabulary), np.int64)
            for term, df in index.select("bucket", "terms", "sizes").mapInArrow(_frequencies, "term int, df long").groupBy("term").agg(F.sum("df")).collect():
                weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            best = index.select("bucket", "terms", "tfs").mapInArrow(_best_segments(asked_now, weights), "item long, bound double, bucket long")
            first = [r["bucket"] for r in best.groupBy("item").agg(F.max_by("bucket", "bound").alias("bucket")).select("bucket").distinct().collect()]
            found = "item long, doc_id long, score long"
            least = np.ones(len(asked_now.ids), np.int64)
            seen = _first_places(index.where(F.col("bucket").isin(first)).mapInArrow(_visit(asked_now, weights, least, top), found), top)
            for item, score in seen.where(F.col("rank") == top).select("item", "score").collect():
                least[item] = score
            ranked = space.save(_first_places(index.mapInArrow(_visit(asked_now, weights, least, top), found), top), "ranked")
        names = spark.createDataFrame([(i, item_id) for i, item_id in enumerate(asked_now.ids)], "item long, item_id long")
        results = results.union(ranked.join(names, "item").select("item_id", "rank", F.nullif("doc_id", F.lit(missing)), "score"))
    return results
