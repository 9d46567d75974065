"""Byte-level BPE encoding by a depth-first walk over a trie of distinct words.

For every prefix of a word, the last token of the prefix's encoding says all:
taking that token away leaves the encoding of a shorter prefix. Sorted words
are the trie's depth-first order, so the last tokens of the path so far are
kept on a stack, and prefixes that words share are worked out once. The last
token of a new prefix is the one vocabulary entry ending there that merging
leaves beside the token before it.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.pieces import PieceIds, flatten
from salescope.llm.words import slices

# How byte-level vocabularies cut a text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WIDE_SPACE = re.compile(r" (?:\s|\Z)|[^\S ] ")


def byte_of_letter() -> dict[str, int]:
    """Vocabulary files write visible bytes as themselves and the others as letters from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TrieEncoder:
    """Encodes and decodes texts with the vocabulary of a tokenizer file's JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        plain = all(not t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized"))
        if (spec["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not plain
                or model.get("end_of_word_suffix") or model.get("continuing_subword_prefix") or model.get("ignore_merges")):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        byte = byte_of_letter()
        as_bytes = {token: bytes(map(byte.__getitem__, token)) for token in model["vocab"]}
        self.ids = {as_bytes[token]: i for token, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in [*self.ids.items(), *((c.encode(), i) for c, i in self.special.items())]:
            self.tokens[i] = token
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(as_bytes[a], as_bytes[b]): rank for rank, (a, b) in enumerate(merges)}
        sizes: dict[bytes, set[int]] = {}
        for token in self.ids:
            if len(token) > 2:
                sizes.setdefault(token[-3:], {1, 2}).add(len(token))
        self.sizes = {tail: sorted(found, reverse=True) for tail, found in sizes.items()}  # of tokens that end so
        self.words = regex.compile(WORD_PATTERN)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._beside: dict[tuple[int, int], bool] = {}
        self._words = PieceIds(lambda words: flatten(self.encode_words(words)), 300_000)
        self._chunks = PieceIds(self._encode_chunks)

    def merge(self, data: bytes) -> list[bytes]:
        """Plain BPE: merge the leftmost pair of lowest rank until none is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens gives these two tokens; ``left`` is -1 at a word's start."""
        if len(self._beside) > 1_000_000:
            self._beside.clear()
        pair = [self.tokens[right]] if left < 0 else [self.tokens[left], self.tokens[right]]
        apart = self._beside[left, right] = self.merge(b"".join(pair)) == pair
        return apart

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word, in the given order."""
        data = [w.encode() for w in words]
        out: list[list[int]] = [[]] * len(words)
        path, before, ids, sizes, beside = [-1], b"", self.ids, self.sizes, self._beside
        for k in sorted(range(len(words)), key=data.__getitem__):
            word, shared = data[k], 0
            for old, new in zip(before, word):
                if old != new:
                    break
                shared += 1
            del path[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for size in sizes.get(word[end - 3 : end] if end > 2 else b"", (2, 1)):
                    if size > end:
                        continue
                    token = ids.get(word[end - size : end])
                    if token is not None:
                        apart = beside.get((path[end - size], token))
                        if apart or apart is None and self._stay_apart(path[end - size], token):
                            path.append(token)
                            break
            end, found = len(word), []
            while end:
                found.append(path[end])
                end -= len(self.tokens[path[end]])
            out[k], before = found[::-1], word
        return out

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = list(map(self.words.findall, chunks))
        ids, sizes = self._words.lookup(list(itertools.chain.from_iterable(words)))
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        return ids, np.diff(np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], ends])])

    def _cut(self, text: str) -> list[str]:
        """Cut a text where no word can cross: before single spaces, or else between all words."""
        if "\0" in text or _WIDE_SPACE.search(text):
            return self.words.findall(text)
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        chunks: list[str] = []
        ends, at, special = [0], [], []
        for text in texts:
            parts = self.specials.split(text) if self.specials else [text]
            chunks += self._cut(parts[0])
            for mark, part in zip(parts[1::2], parts[2::2]):
                at.append(len(chunks))
                special.append(self.special[mark])
                chunks += ["", *self._cut(part)]
            ends.append(len(chunks))
        ids, sizes = self._chunks.lookup(chunks)
        first = np.concatenate([[0], np.cumsum(sizes)])
        if at:
            ids = np.insert(ids, first[at], special)
            sizes[at] = 1
            first = np.concatenate([[0], np.cumsum(sizes)])
        return ids, np.diff(first[ends])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> TrieEncoder:
    """One encoder per process, kept between tasks."""
    return TrieEncoder(definition)


def _encode(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(definition.value)
        for batch in (part for whole in batches for part in slices(whole)):
            ids, sizes = tokenizer.encode(batch.column("text").to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return run


def _decode(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(definition.value)
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                texts = [tokenizer.decode(row.values.to_numpy()) for row in part.column("ids")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return run


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids`` (array of int), one row per row of ``docs``.

    ``definition`` is the JSON text of a byte-level BPE tokenizer file. The ids
    equal those of its usual encoder without added special tokens; strings of
    special tokens in a text become their ids. Null and empty texts give no
    ids, repeated rows equal ids; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_encode(shared), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``; bytes that are not UTF-8 become U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)
    return encoded.select("doc_id", "ids").mapInArrow(_decode(shared), "doc_id long, ids array<int>, decoded string")
