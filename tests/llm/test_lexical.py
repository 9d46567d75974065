"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

from salescope.llm import lexical

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall((text or "").encode().lower().decode())


def _ranked(docs, queries, top):
    counts = [(i, Counter(_terms(text))) for i, text in docs]
    counts = [(i, c, c.total()) for i, c in counts if c]
    total, size = len(counts), sum(n for *_, n in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c, n in counts:
            m = 50 + 50 * n * total // size
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(_terms(text)) & c.keys())
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def test_search_equals_scoring_everything(spark, monkeypatch):
    """Invented texts of very different lengths, with frequent and rare words, ties and odd characters."""
    rng = random.Random(2)
    words = [f"Wörd{i}" for i in range(300)] + ["the", "a", "10", "日本", "THE"]

    def text(n):
        return rng.choice([" ", "-", "\n_ "]).join(words[int(len(words) * rng.random() ** 3)] for _ in range(n))

    docs = [(i, text(rng.choice([1, 5, 5, 5, 30, 31, 200, 2000]))) for i in range(700)]
    docs += [(1000 + i, docs[i][1]) for i in range(60)] + [(9000, None), (9001, ""), (9002, "!!"), (9003, "x" * 50_000)]
    queries = [(i, text(rng.randint(1, 25))) for i in range(40)] + [(100, None), (101, "nothing matches"), (102, "the THE the")]
    frame = spark.createDataFrame([(f"clash{i}", i, t) for i, t in docs], "item_id string, doc_id long, text string").repartition(4)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for segment, block in ((lexical.SEGMENT_DOCS, lexical.QUERY_BLOCK), (20, 15)):
        monkeypatch.setattr(lexical, "SEGMENT_DOCS", segment)
        monkeypatch.setattr(lexical, "QUERY_BLOCK", block)
        assert sorted(map(tuple, lexical.search(frame, asked, top=10).collect())) == _ranked(docs, queries, 10)


def test_rows_that_repeat_an_id(spark):
    docs = spark.createDataFrame([(1, "red green"), (1, "red green"), (None, "red blue")], "doc_id long, text string")
    queries = spark.createDataFrame([(5, "green"), (5, "blue"), (None, "red")], "item_id long, text string")
    got = [(r.item_id, r.rank, r.doc_id) for r in lexical.search(docs, queries).collect()]
    assert sorted(got, key=str) == sorted([(5, 1, None), (5, 2, 1), (5, 3, 1), (None, 1, 1), (None, 2, 1), (None, 3, None)], key=str)


def test_no_documents_or_queries(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], none.schema)
    assert [lexical.search(*pair).count() for pair in ((none, some), (some, none), (none, none))] == [0, 0, 0]
