"""Token ids of a corpus in compact files, ordered by document.

Ids are written with one canonical Huffman code that Spark's counts over the
whole corpus give. A file is a row of blocks, each a run of whole documents
that can be read by itself: a header line of JSON with the sizes of the parts,
then document ids, their null flags, ids per document, bit offsets of every
512th id, and the bits. The code lengths lie in a file of their own. A table
lists all blocks with their position, so any block is one range read.
"""

from __future__ import annotations

import codecs
import functools
import json
import os
import string
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salescope.llm.huffman import Code, code_lengths, decode
from salescope.llm.katz import pack_parts, unpack
from salescope.llm.pieces import ColumnIds, PieceIds, flatten
from salescope.llm.tables import Workspace
from salescope.llm.trie_bpe import byte_of_letter
from salescope.llm.words import slices

BLOCK_IDS = 1 << 19
SLICE_BYTES = 8 << 20  # the more text at once, the fewer distinct pieces to look up

_LETTERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
_PLAIN = f"^[{_LETTERS}]+[[:punct:]]*$"


def _word_tokenizer(spec: dict) -> tuple[Tokenizer, str | None]:
    """A quicker tokenizer for lower-case Latin words between single spaces, which need no normalizing and no cutting by a pattern.

    Where the vocabulary is byte-level, the words are to be decoded with the
    returned letters, one for each byte, in place of UTF-8.
    """
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    letters = None
    if [s["type"] for s in steps] == ["Split", "ByteLevel"] and "[\\p{L}]+" in steps[0]["pattern"].get("Regex", "").split("|"):
        spec = spec | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}}
        of_byte = {byte: letter for letter, byte in byte_of_letter().items()}
        letters = "".join(of_byte[b] if b != ord(" ") else " " for b in range(256))
    return Tokenizer.from_str(json.dumps(spec | {"padding": None, "truncation": None})), letters


class _PieceEncoder:
    """Ids of pieces without white space from a tokenizer that lower-cases and ends words with a suffix.

    Case and closing punctuation are split off first, so fewer distinct words
    are left. Plain Latin words are encoded many at a time, each ending with
    the first token that has the suffix; all else is encoded by itself.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        spec = json.loads(definition)
        self.word_tokenizer, self.letters = _word_tokenizer(spec)
        suffix = spec["model"].get("end_of_word_suffix")
        lowers = "Lowercase" in json.dumps(spec["normalizer"])
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(1 + max(vocabulary.values()), bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and lowers and token.endswith(suffix)]] = True
        self.words = PieceIds(self._encode_words)
        self.others = PieceIds(self._encode_alone, 100_000)
        self.pieces = ColumnIds(self._encode_pieces) if self.ends.any() else PieceIds(self._encode_alone)

    def _encode_alone(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [p.decode() for p in pieces]
        return flatten([e.ids for i in range(0, len(texts), 1000) for e in self.tokenizer.encode_batch_fast(texts[i : i + 1000], add_special_tokens=False)])

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        runs = [codecs.charmap_decode(b" ".join(words[i : i + 200]), "strict", self.letters)[0] if self.letters else b" ".join(words[i : i + 200]).decode()
                for i in range(0, len(words), 200)]
        ids = np.concatenate([np.array(e.ids, np.int32) for e in self.word_tokenizer.encode_batch_fast(runs, add_special_tokens=False)])
        return ids, np.diff(np.flatnonzero(self.ends[ids]), prepend=-1)

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        plain = pc.match_substring_regex(texts, _PLAIN)
        first, sizes = self.words.lookup_column(pc.utf8_lower(pc.utf8_rtrim(texts.filter(plain), string.punctuation)))
        own = np.zeros(len(texts), np.int64)
        own[plain.to_numpy(zero_copy_only=False)] = sizes
        rest, more = self.others.lookup_column(pc.if_else(plain, pc.replace_substring_regex(texts, f"^[{_LETTERS}]+", ""), texts))
        out = np.zeros(len(first) + len(rest), np.int32)
        word_first = np.repeat(np.tile([True, False], len(texts)), np.stack([own, more], 1).ravel())
        out[word_first], out[~word_first] = first, rest
        return out, own + more


@functools.lru_cache(maxsize=1)
def _piece_encoder(definition: str) -> ColumnIds:
    """One encoder per process, kept between tasks. Tasks share the cores already, so it starts no threads unless told to."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _PieceEncoder(definition).pieces


def _encode(definition, end_id: int):
    """Ids of whole texts from a tokenizer that drops white space, each distinct piece encoded once.

    The first row of every slice also says how often each id stands in the slice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _piece_encoder(definition.value)
        for batch in (part for whole in batches for part in slices(whole, size=SLICE_BYTES)):
            pieces = pc.ascii_split_whitespace(batch.column("text"))
            ids, sizes = encoder.lookup_column(pieces.flatten())
            ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(pc.list_value_length(pieces).to_numpy())]
            ids = np.insert(ids, ends, end_id)
            ends = ends + np.arange(1, len(ends) + 1)
            n = np.bincount(ids)
            used = np.flatnonzero(n)
            first = np.full(len(ends) + 1, len(used), np.int32)
            first[0] = 0
            counts = pa.MapArray.from_arrays(pa.array(first), pa.array(used.astype(np.int32)), pa.array(n[used]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(pack_parts(ids.astype(np.uint32), ends), pa.binary()), counts],
                                             ["doc_id", "ids", "counts"])

    return run


def _block(code: Code, doc_ids: list, ids: list[np.ndarray]) -> bytes:
    words, checkpoints = code.encode(np.concatenate(ids))
    parts = [np.array([d or 0 for d in doc_ids], "<i8"), np.array([d is None for d in doc_ids], "u1"),
             np.array([len(i) for i in ids], "<u4"), checkpoints.astype("<i8"), words.astype("<u4")]
    return json.dumps([len(p) for p in parts]).encode() + b"\n" + b"".join(p.tobytes() for p in parts)


_BLOCKS = "file string, position long, size long, before long, ids long"


def _write(folder: str, code):
    """Write one file per task. A repeated task writes a file of its own; only listed files count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, listed, waiting, count, before = Code(code.value), [], ([], []), 0, 0
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/ids-{uuid.uuid4().hex}.bin"
        out = None

        def flush() -> None:
            nonlocal waiting, count, before
            block = _block(own, *waiting)
            listed.append((name, out.tell(), len(block), before, count))
            out.write(block)
            waiting, count, before = ([], []), 0, before + count

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id"), batch.column("ids")):
                out = out or store.open_output_stream(name)
                ids = unpack(ids.as_py(), np.uint32)
                waiting[0].append(doc_id.as_py())
                waiting[1].append(ids)
                count += len(ids)
                if count >= BLOCK_IDS:
                    flush()
        if waiting[0]:
            flush()
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*listed))), ["file", "position", "size", "before", "ids"])

    return run


@dataclass
class TokenFiles:
    """Written files: ``blocks`` lists every block with ``start``, the ids in all blocks before it."""

    folder: str
    blocks: DataFrame
    lengths: np.ndarray


def write_token_files(docs: DataFrame, definition: str, end_id: int) -> TokenFiles:
    """Encode all texts and write their ids in ascending order of ``doc_id``.

    ``definition`` is the JSON text of a tokenizer file whose tokens never
    cross white space; ``end_id`` follows each document. Null and empty texts
    have that one id. Null ``doc_id`` values come first; rows that repeat one
    are ordered by their ids. No rows give no files.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "token-files")
    shared = spark.sparkContext.broadcast(definition)
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    encoded = space.save(source.mapInArrow(_encode(shared, end_id), "doc_id long, ids binary, counts map<int,long>"), "encoded")
    counts = encoded.select(F.explode("counts").alias("id", "n")).groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 + max([0, *counts["id"].to_pylist()]), np.int64)
    total[counts["id"].to_numpy()] = counts["n"].to_numpy()
    lengths = code_lengths(total)
    folder = space.path if "://" in space.path or ":" not in space.path else space.path.replace(":", "://", 1)
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_output_stream(f"{root}/code-lengths.bin") as out:
        out.write(lengths.tobytes())
    ordered = encoded.select("doc_id", "ids").repartitionByRange("doc_id", F.crc32("ids")).sortWithinPartitions("doc_id", "ids")
    blocks = space.save(ordered.mapInArrow(
        _write(folder, spark.sparkContext.broadcast(lengths)), _BLOCKS).withColumn("part", F.spark_partition_id()), "blocks")
    files = blocks.groupBy("part").agg(F.sum("ids").alias("own"))
    starts = files.select("part", (F.sum("own").over(Window.orderBy("part")) - F.col("own")).alias("first"))
    return TokenFiles(folder, blocks.join(F.broadcast(starts), "part").withColumn("start", F.col("first") + F.col("before")), lengths)


def _read(folder: str, code, digest: Callable[[np.ndarray], int] | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        table = None
        for batch in batches:
            table = Code(code.value).table() if table is None else table
            for row in batch.to_pylist():
                with store.open_input_file(row["file"]) as file:
                    file.seek(row["position"])
                    data = file.read(row["size"])
                head, at, parts = data[: data.index(b"\n")], data.index(b"\n") + 1, []
                for size, kind in zip(json.loads(head), ("<i8", "u1", "<u4", "<i8", "<u4")):
                    parts.append(np.frombuffer(data, kind, size, at))
                    at += parts[-1].nbytes
                doc_ids, missing, sizes, checkpoints, words = parts
                ends = np.cumsum(sizes.astype(np.int64))
                ids = np.split(decode(words, checkpoints, int(ends[-1]), table), ends[:-1])
                values = pa.array([digest(i) for i in ids]) if digest else pa.array(ids, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=missing.astype(bool)), pa.array(row["start"] + ends - sizes), pa.array(sizes.astype(np.int64)), values],
                    ["doc_id", "start", "n_tokens", "ids"])

    return run


def _crc32(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def read_token_files(files: TokenFiles, checksums: bool = False) -> DataFrame:
    """Read every document back: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    With ``checksums``, ``ids`` is the CRC-32 of the ids as little-endian
    32-bit integers instead of the ids themselves.
    """
    spark = files.blocks.sparkSession
    code = spark.sparkContext.broadcast(files.lengths)
    blocks = files.blocks.select("file", "position", "size", "start").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file", "position")  # small rows, much work: not to be coalesced
    return blocks.mapInArrow(_read(files.folder, code, _crc32 if checksums else None),
                             f"doc_id long, start long, n_tokens long, ids {'long' if checksums else 'array<int>'}")
