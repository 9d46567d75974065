"""Remove passages that repeat across documents, found from fixed-block anchors.

Each text is cut into blocks of ten words that do not overlap; they are the
index. Every run of ten words of every text probes it. Any twenty words hold a
whole block, wherever the blocks of their text begin, so each repeat of twenty
words or more has at least one hit. Around the hits, runs of twenty words are
compared, which extends them to the longest exact repeats. Of equal runs the
earliest stays; the words of all others are removed.

Windows travel between tasks as packed hashes. A task sends each distinct
window of its slice once, so a passage that very many documents share makes
one entry per slice and not one per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.exchange import pack, unpack
from salescope.llm.tables import Workspace, few_rows_per_batch
from salescope.llm.words import Texts, mix, slices

BLOCK_WORDS = 10
REPEAT_WORDS = 2 * BLOCK_WORDS
BUCKET_BYTES = 1 << 23

_FOUND = {"key": np.int64, "at": np.uint16, "at_high": np.uint16}
_PROBES = {**_FOUND, "mark": np.uint32}
_PASSAGES = {**_FOUND, "order": np.int64, "hash": np.uint64}


def _columns(types: dict[str, type]) -> str:
    return ", ".join(["bucket long", *(f"{name} binary" for name in types)])


def _place(key: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    """Word positions in two halves: the upper one is nearly always zero and compresses to nothing."""
    return {"key": key, "at": at.astype(np.uint16), "at_high": (at >> 16).astype(np.uint16)}


def _positions(entries: dict[str, np.ndarray]) -> np.ndarray:
    return entries["at"].astype(np.int64) | entries["at_high"].astype(np.int64) << 16


def _hashes(words: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each position on."""
    hashes = np.zeros(len(at), np.uint64)
    for k in range(width):
        hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + words[at + k]
    return mix(hashes)


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts entries by ``keys``, and which of them begin a run of an equal first key."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    top = keys[0][order]
    return order, np.concatenate([np.ones(min(1, len(top)), bool), top[1:] != top[:-1]])


def _probe(buckets: int):
    """Every run of ten words. Those of one slice that are equal become one entry, and need no further proof."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            texts = Texts(batch.column("text"))
            doc = np.repeat(np.arange(len(texts)), texts.n_words)
            begin, end = texts.first_word[:-1][doc], texts.first_word[1:][doc]
            at = np.flatnonzero((np.arange(len(doc)) + BLOCK_WORDS <= end) & (end - begin >= REPEAT_WORDS))
            if not len(at):
                continue
            hashes, inside, key = _hashes(texts.word_hashes(), at, BLOCK_WORDS), (at - begin[at]), batch.column("key").to_numpy()[doc[at]]
            order, new = _groups(hashes)
            first = np.flatnonzero(new)
            block = np.logical_or.reduceat((inside % BLOCK_WORDS == 0)[order], first)
            known = np.ones(len(order), bool)
            known[first] = np.diff(np.append(first, len(order))) > 1
            mark = np.zeros(len(order), np.uint32)
            mark[first] = (hashes[order[first]] >> np.uint64(34)).astype(np.uint32) << np.uint32(2) | np.uint32(2) | block
            # Known repeats that stand for no hash may go anywhere, so they stay with their document.
            bucket = np.where(new, hashes[order] % np.uint64(buckets), key[order].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
            by_place = np.argsort(order, kind="stable")
            rows = _place(key[order], inside[order]) | {"mark": mark}
            yield pack(bucket[by_place], {name: values[by_place] for name, values in rows.items()})
            # A window that repeats within its slice is a hit, whatever other slices hold.
            again = order[known & new]
            if len(again):
                yield pack((key[again].view(np.uint64) % np.uint64(buckets)).astype(np.int64),
                           _place(key[again], inside[again]) | {"mark": np.zeros(len(again), np.uint32)})

    return run


def _hits(entries: dict[str, np.ndarray]) -> np.ndarray:
    """Entries whose ten words stand in two places, at least one of them an indexed block."""
    mark = entries["mark"]
    sent = np.flatnonzero(mark & 2)
    order, new = _groups(mark[sent] >> 2)
    hit = mark & 2 == 0
    if len(order):
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(order)))
        block = np.logical_or.reduceat((mark[sent][order] & 1).astype(bool), first)
        hit[sent[order]] = np.repeat((size > 1) & block, size)
    return hit


def _extend(buckets: int):
    """Runs of twenty words around the hits, the earliest equal one of each slice; ``mark`` tells the later ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            texts = Texts(batch.column("text"))
            spans = batch.column("spans")
            owner = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy(zero_copy_only=False))
            begin, end = (spans.flatten().field(k).to_numpy() for k in (0, 1))
            low = np.maximum(begin - (REPEAT_WORDS - BLOCK_WORDS), 0)
            high = np.minimum(end, texts.n_words[owner] - REPEAT_WORDS + 1)
            some = high > low
            steps = np.zeros(texts.first_word[-1] + 1, np.int64)
            np.add.at(steps, (texts.first_word[owner] + low)[some], 1)
            np.add.at(steps, (texts.first_word[owner] + high)[some], -1)
            at = np.flatnonzero(np.cumsum(steps))
            if not len(at):
                continue
            doc = np.searchsorted(texts.first_word, at, "right") - 1
            hashes, inside = _hashes(texts.word_hashes(), at, REPEAT_WORDS), at - texts.first_word[doc]
            key, rank = batch.column("key").to_numpy()[doc], batch.column("order").to_numpy()[doc]
            later = _later({"hash": hashes, "order": rank, "key": key, "position": inside})
            bucket = np.where(later, key.view(np.uint64), hashes) % np.uint64(buckets)
            # Hash 0 stands for "known to be later": such entries go to any bucket.
            yield pack(bucket.astype(np.int64), _place(key, inside) | {"order": rank, "hash": np.where(later, np.uint64(0), hashes | np.uint64(1))})

    return run


def _later(entries: dict[str, np.ndarray]) -> np.ndarray:
    """Entries with an equal one in an earlier place."""
    place = (entries["order"], entries["key"], entries["position"])
    order, new = _groups(entries["hash"], *place)
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.zeros(len(order), bool)
    later[order] = np.logical_or.reduce([p[order] != p[first] for p in place])
    return later


def _repeats(entries: dict[str, np.ndarray]) -> np.ndarray:
    return (entries["hash"] == 0) | _later(entries | {"position": _positions(entries)})


def _select(choose: Callable[[dict[str, np.ndarray]], np.ndarray], types: dict[str, type], buckets: int):
    """The places of the chosen entries of each bucket, packed by document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, entries in unpack(batches, types):
            chosen = choose(entries)
            if chosen.any():
                key = entries["key"][chosen]
                yield pack((key.view(np.uint64) % np.uint64(buckets)).astype(np.int64), {name: entries[name][chosen] for name in _FOUND})

    return run


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's runs of successive positions."""
    for _, entries in unpack(batches, _FOUND):
        key, at = entries["key"], _positions(entries)
        order = np.lexsort((at, key))
        key, at = key[order], at[order]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (at[1:] > at[:-1] + 1)])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        docs = np.flatnonzero(np.diff(key[first], prepend=key[first[:1]] ^ 1))
        spans = pa.StructArray.from_arrays([pa.array(at[first]), pa.array(at[last] + 1)], ["begin", "end"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[first][docs]), pa.ListArray.from_arrays(pa.array(np.append(docs, len(first)).astype(np.int32)), spans)], ["key", "spans"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their repeats, the others joined by single spaces."""
    for batch in (part for whole in batches for part in slices(whole)):
        texts, spans = Texts(batch.column("text")), batch.column("spans")
        owner = np.repeat(np.arange(len(texts)), spans.fill_null([]).value_lengths().to_numpy(zero_copy_only=False))
        begin, end = (spans.flatten().field(k).to_numpy() for k in (0, 1))
        steps = np.zeros(texts.first_word[-1] + 1, np.int64)
        np.add.at(steps, texts.first_word[owner] + begin, 1)
        np.add.at(steps, texts.first_word[owner] + end + REPEAT_WORDS - 1, -1)
        kept = np.cumsum(steps)[:-1] == 0
        total = np.concatenate([[0], np.cumsum(kept)])
        n_kept = total[texts.first_word[1:]] - total[texts.first_word[:-1]]
        word_begin, word_end = texts.word_begin[kept], texts.word_end[kept]
        data, edges = texts.data.copy(), np.zeros(len(texts.data) + 1, np.int8)
        edges[word_begin] += 1
        edges[word_end] -= 1
        solid = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
        inner = np.ones(len(word_begin), bool)
        inner[total[texts.first_word[:-1]][n_kept > 0]] = False
        gaps = word_begin[inner] - 1
        data[gaps], solid[gaps] = 32, True
        size = np.concatenate([[0], np.cumsum(solid)])
        offsets = np.append(size[texts.begin], size[-1]).astype(np.int64)
        text = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data[solid])])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), text.cast(pa.string()), pa.array(texts.n_words), pa.array(texts.n_words - n_kept), spans],
            ["doc_id", "text", "n_words", "n_removed", "spans"])


def find_repeats(docs: DataFrame) -> DataFrame:
    """The repeats of twenty words or more that stand elsewhere earlier.

    Returns one row per document that has any: ``key`` (a hash of ``doc_id``
    and ``text``) and ``spans``, an array of ``begin`` and ``end``: a run of
    twenty words that begins at one of these word positions, ``end`` excluded,
    also begins earlier. Earlier means a smaller ``doc_id`` or, in the same
    document, a smaller position. A null ``doc_id`` counts as the largest. Of
    different texts under one ``doc_id``, that with the smaller key is
    earlier; rows equal in both are one document. Words are compared as they
    are. Null, empty and short texts have no repeats.
    """
    space = Workspace(docs.sparkSession, "repeats")
    source = _keyed(docs)
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES

    def exchange(rows: DataFrame, task, columns: str) -> DataFrame:
        return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(task, columns)

    def places(rows: DataFrame, choose, types: dict[str, type], name: str) -> DataFrame:
        with few_rows_per_batch(docs.sparkSession, 64):
            chosen = exchange(rows, _select(choose, types, buckets), _columns(_FOUND))
            return space.save(exchange(chosen, _spans, "key long, spans array<struct<begin:long,end:long>>"), name)

    hits = places(source.select("key", "text").mapInArrow(_probe(buckets), _columns(_PROBES)), _hits, _PROBES, "hits")
    near = source.join(hits, "key").select("key", "order", "text", "spans")
    return places(near.mapInArrow(_extend(buckets), _columns(_PASSAGES)), _repeats, _PASSAGES, "repeats")


def _keyed(docs: DataFrame) -> DataFrame:
    ids, text = F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(ids.alias("doc_id"), text.alias("text"), F.xxhash64(ids, text).alias("key"),
                       F.coalesce(ids, F.lit(2**63 - 1)).alias("order"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the words that ``find_repeats`` covers.

    Returns one row per row of ``docs``: ``doc_id``, ``text`` (the words that
    stay, joined by single spaces; empty for null), ``n_words`` (before),
    ``n_removed`` and ``spans`` (see ``find_repeats``; null without repeats).
    All windows are judged on the texts as given, not on what is left of them.
    """
    joined = _keyed(docs).join(find_repeats(docs), "key", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_cut, "doc_id long, text string, n_words long, n_removed long, spans array<struct<begin:long,end:long>>")
