"""Removal of repeated passages against a brute-force search."""

import hashlib
import random
import re

from salescope.llm import repeats

SCHEMA = "text string, doc_id long, spans string"


def _without_repeats(rows, width=20):
    """Words each document keeps, by comparing every window with all earlier ones."""
    seen, kept = set(), []
    for text, doc_id, _ in sorted(rows, key=lambda r: r[1]):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        gone = set()
        for at in range(len(words) - width + 1):
            window = tuple(words[at : at + width])
            if window in seen:
                gone.update(range(at, at + width))
            seen.add(window)
        kept.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return kept


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _documents(seed):
    """Invented word lists that share passages of 15 to 60 words at any offset, and odd texts."""
    rng = random.Random(seed)
    passages = [[f"w{rng.randrange(900)}é" for _ in range(rng.randint(15, 60))] for _ in range(12)]
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rng.randint(0, 5)):
            passage = rng.choice(passages)
            begin = rng.choice([0, 0, rng.randrange(10)])
            words += passage[begin:] if rng.random() < 0.6 else []
            words += [f"x{rng.randrange(10**6)}" for _ in range(rng.randint(0, 30))]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts += [None, "", " \n ", "one", "same " * 50, "same " * 19, "same " * 20, "up " + "Same " * 20, texts[3], " " + (texts[4] or "")]
    ids = rng.sample(range(10_000), len(texts))
    return [(text, i, "a column with a clashing name") for text, i in zip(texts, ids)]


def test_repeats_equal_brute_force(spark, monkeypatch):
    rows = _documents(3)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for size in (repeats.BUCKET_BYTES, 1000):
        monkeypatch.setattr(repeats, "BUCKET_BYTES", size)
        got = repeats.remove_repeats(docs).collect()
        assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in got) == _without_repeats(rows)


def test_rows_that_repeat_an_id(spark):
    long = " ".join(f"n{i}" for i in range(40))
    rows = [(long, 7, ""), (long, 7, ""), (long + " end", 7, ""), (long, None, ""), (long, None, "")]
    got = sorted((r.doc_id is None, r.n_words, r.n_removed) for r in repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect())
    # Equal rows are one document, so one of the two texts under 7 stays whole, in every row that has it.
    assert got in ([(False, 40, 0), (False, 40, 0), (False, 41, 40), (True, 40, 40), (True, 40, 40)],
                   [(False, 40, 40), (False, 40, 40), (False, 41, 0), (True, 40, 40), (True, 40, 40)])


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
