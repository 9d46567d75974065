"""The jobs over whole stored tables against brute force: digests, splits of ids, column order."""

import os
import zlib

import duckdb

from salescope.llm import jobs
from tests.llm.test_lexical import _ranked
from tests.llm.test_merkle import _expected
from tests.llm.test_repeats import _without_repeats, sha


def _stored(folder, table):
    return duckdb.sql(f"select * from '{os.path.join(folder, table)}.parquet'").fetchall()


def test_document_proofs(spark, odd):
    rows = [("", doc_id, source, lang, n_chars, text) for doc_id, text, lang, source, n_chars in _stored(odd, "documents")]
    found = jobs.document_proofs(spark, odd)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    got = found.collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == _expected(rows)
    changed = {r[1] for r in rows if zlib.crc32(str(r[1]).encode()) % 5 == 0 and r[5] and r[5].encode().lower() != r[5].encode()}
    assert {r.doc_id for r in got if not r.verified} == changed and all(r.verified == (r.folded_root == r.root) for r in got)


def test_benchmark_search(spark, odd):
    docs, queries = [r[:2] for r in _stored(odd, "documents")], _stored(odd, "benchmark")
    found = jobs.benchmark_search(spark, odd)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _ranked(docs, queries, 50)


def test_texts_without_repeats(spark, odd):
    rows = [(text, doc_id, "") for doc_id, text, *_ in _stored(odd, "documents")]
    found = jobs.texts_without_repeats(spark, odd)
    assert found.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert sorted(map(tuple, found.collect())) == [(i, n, gone, sha(text)) for i, n, gone, text in _without_repeats(rows)]
