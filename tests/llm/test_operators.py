"""Corpus operators against brute force, round trips and held-out accuracy, on small odd rows."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from salescope.llm import exact_dedup, huffman, katz, language_id, mixing, near_dedup, secrets_scan, token_files, trie_bpe, warc
from salescope.llm.jobs import tokenizer_definition
from salescope.llm.tables import with_row_number

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, copies int"
SYLLABLES = {"en": ["th", "ing", "er", "ou", "ea", "sh"], "de": ["sch", "ung", "ei", "pf", "tz", "ü"]}


def _prose(rng, lang, words):
    """Invented text of a language's syllables."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [(_prose(rng, lang, rng.randint(30, 400)), lang) for lang in ("en", "de") * 30]
    base = texts[0][0]
    texts += [(base, "en"), (base.upper(), "en"), (base + " ending", "en"), (base.replace(" ", "\n", 3) + " other end", None)]
    texts += [(None, None), ("", "en"), (" \t\n", "de"), ("word", "en"), ("word", "en"), ("é<|endoftext|>ß  x\n", "de"), ("12 34 !!", None)]
    texts += [("long " * 30_000, "en"), ("x" * 100_000, "en")]
    out = [(i, t, lang, f"s{i % 3}" if i % 7 else None, None, "r", 9) for i, (t, lang) in enumerate(texts)]
    return [*out, out[3], out[3], (None, "no id at all", "en", "s1", 1, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return spark.read.schema(SCHEMA).parquet(path)


def _low(text):
    return (text or "").encode().lower()


def test_exact_duplicates(docs, rows):
    groups = {}
    for r in rows:
        groups.setdefault(_low(r[1]), []).append(-1 if r[0] is None else r[0])
    want = sorted((i, max(g), len(g)) for g in groups.values() for i in g)
    got = exact_dedup.label_identical(docs).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, -1 if r.keep_id is None else r.keep_id, r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    kept = exact_dedup.drop_identical(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_near_duplicates(docs, rows):
    sets = []
    for r in rows:
        words = _low(r[1]).split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    top = list(range(len(rows)))

    def find(i):
        return i if top[i] == i else find(top[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                top[find(i)] = find(j)
    least = {}
    for i, r in enumerate(rows):
        least[find(i)] = min(least.get(find(i), math.inf), math.inf if r[0] is None else r[0])
    want = sorted((str(r[0]), len(sets[i]), str(least[find(i)]).replace("inf", "None")) for i, r in enumerate(rows))
    got = near_dedup.label_near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == want
    assert sum(r.kept for r in got) == len(least)


def test_lost_cores_do_not_renumber_rows(spark, tmp_path):
    """Results stay right if Spark has fewer cores for their last scan than when they were planned."""
    rng = random.Random(1)
    # Made-up words that hardly compress, so that the file is large enough to be cut by the number of cores.
    texts = [" ".join(f"{rng.getrandbits(64):x}" for _ in range(2500)) for _ in range(600)]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([(i, t) for i, t in enumerate(texts + texts[:100])], "doc_id long, text string").coalesce(1).write.option(
        "parquet.block.size", 1 << 20).parquet(path)
    before = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
    try:
        for drop in (exact_dedup.drop_identical, near_dedup.drop_near_duplicates):
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", "8")
            kept = drop(spark.read.parquet(path))
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
            assert kept.count() == len(texts) and kept.select("text").distinct().count() == len(texts)
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism") if before is None else spark.conf.set("spark.sql.leafNodeDefaultParallelism", before)


def test_near_copies_behind_a_shared_passage(spark, tmp_path, monkeypatch):
    """Near copies are found although both are nearer in reading order to texts that only share a passage with them."""
    rng = random.Random(8)
    passage = _prose(rng, "en", 300)
    texts = [f"{passage} {_prose(rng, 'en', 70)}" for _ in range(30)]
    texts += [f"{text} {_prose(rng, 'en', 3)}" for text in texts[10:]]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(path)
    want = {i: i if i < 30 else i - 20 for i in range(50)}
    for size in (512, 7):
        monkeypatch.setattr(near_dedup, "BLOCK_SETS", size)
        got = near_dedup.label_near_duplicates(spark.read.parquet(path)).collect()
        assert {r.doc_id: r.component_id for r in got} == want


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(0)
    shared, a, b = (rng.integers(0, 2**63, n, np.uint64) for n in (800, 100, 100))
    values = near_dedup.sketch(np.concatenate([shared, a, shared, b, a[:1]]), np.array([0, 900, 1800, 1801]), size=1000)
    assert abs((values[0] == values[1]).mean() - 0.8) < 0.05
    assert (values != 2**64 - 1).all()


def test_byte_bpe_equals_the_library(docs, rows):
    definition = tokenizer_definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    got = trie_bpe.decode_documents(trie_bpe.encode_documents(docs, definition), definition).collect()
    want = sorted((str(r[0]), library.encode(r[1] or "", add_special_tokens=False).ids, r[1] or "") for r in rows)
    assert sorted((str(r.doc_id), r.ids, r.decoded) for r in got) == want


def test_token_files_round_trip(docs, rows):
    definition = tokenizer_definition("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    got = sorted(token_files.read_token_files(token_files.write_token_files(docs, definition, 1)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == list(np.cumsum([0, *(r.n_tokens for r in got)])[:-1])
    want = sorted((str(r[0]), [*library.encode(r[1] or "", add_special_tokens=False).ids, 1]) for r in rows)
    assert sorted((str(r.doc_id), r.ids) for r in got) == want


@pytest.mark.parametrize("counts", [[5], [1, 1], [0, 3, 0, 1, 9], [2**k for k in range(40)], list(range(1, 3000))])
def test_huffman_codes(counts):
    counts = np.array(counts)
    lengths = huffman.code_lengths(counts)
    assert lengths.max() <= huffman.MAX_BITS and sum(2.0 ** -lengths[counts > 0].astype(float)) <= 1
    code = huffman.Code(lengths)
    ids = np.random.default_rng(1).choice(np.flatnonzero(counts), 5000)
    words, checkpoints = code.encode(ids)
    assert (huffman.decode(words, checkpoints, len(ids), code.table()) == ids).all()


def test_mixing_meets_targets(docs, rows):
    got = mixing.choose_copies(docs).collect()
    taken = Counter()
    for r in got:
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 3
    goal = {r.source: r.target for r in got}
    assert sorted(map(str, goal)) == ["None", "s0", "s1", "s2"]
    # A source can miss its target by half of its smallest document at most per group, or if one document is most of it.
    assert sum(abs(taken[s] - goal[s]) for s in goal) < 0.7 * sum(goal.values())
    assert mixing.cyclic_targets({"a": 100, "b": 10, None: 100}) == {"b": 30.0, "a": 45.0, None: 135.0}
    assert mixing.mix(docs).columns == docs.columns


def test_mixing_with_two_margins(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(1, 60), "ab"[i % 2], "xy"[i % 3 > 0]) for i in range(3000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(str(tmp_path / "d"))
    docs = spark.read.parquet(str(tmp_path / "d"))
    total = sum(len(r[1]) // 2 for r in rows)
    got = mixing.choose_copies(docs, targets={"a": total * 0.3, "b": total * 0.7}, also={"lang": {"x": total * 0.5, "y": total * 0.5}}).toPandas()
    weights = got["size"] * got["rate"]
    langs = got["doc_id"].map({r[0]: r[3] for r in rows})
    assert abs(weights[got.source == "a"].sum() / total - 0.3) < 1e-6 and abs(weights[langs == "x"].sum() / total - 0.5) < 1e-6


def test_language_model(docs, rows):
    training = F.col("doc_id") % 4 != 0
    got = {r.doc_id: r for r in katz.score_documents(docs, training).collect()}
    texts = [(r[0], [*_low(r[1]).split(), None]) for r in rows]
    counts = Counter(w for i, words in texts if i is not None and i % 4 for w in words)
    tokens, words = sum(counts.values()), len(counts)
    for i, text in texts:
        own = got[i]
        assert (own.n_tokens, own.n_known, own.train_tokens, own.held_out) == (len(text), sum(counts[w] > 0 for w in text), tokens, i is None or i % 4 == 0)
        assert math.isclose(own.base_score, sum(math.log10((counts[w] + 1) / (tokens + words + 1)) for w in text), rel_tol=1e-9)
        assert own.score < 0


def test_language_model_keeps_pairs_of_rare_words(docs, monkeypatch):
    """The size of the vocabulary decides where pairs are counted, not what they score."""
    def scores():
        found = katz.score_documents(docs, F.col("doc_id") % 4 != 0).collect()
        return sorted((str(r.doc_id), r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in found)

    want = scores()
    monkeypatch.setattr(katz, "VOCABULARY", 40)
    assert scores() == want


def test_good_turing_discounts():
    factors = katz.discounts({1: 1000, 2: 400, 3: 200, 4: 120, 5: 80, 6: 55})
    assert (factors[1:6] < 1).all() and (factors > 0).all() and factors[6] == 1
    assert (katz.discounts({}) == 1).all()


def test_languages(docs, rows):
    training = F.coalesce(F.col("doc_id") % 5 != 0, F.lit(False))
    got = {r.doc_id: r for r in language_id.predict(docs, language_id.train(docs, training)).collect()}
    held = [r for r in rows[:60] if r[0] % 5 == 0]
    assert np.mean([got[r[0]].lang_pred == r[2] for r in held]) > 0.9
    assert all(got[r[0]].lang_pred == "und" for r in rows if not any(map(str.isalpha, r[1] or "")))
    assert all(0 <= r.score <= 1 for r in got.values())


def test_secrets(spark, docs):
    # Invented credentials.
    texts = ["é password = 'abcdefgh12345' x", "secret: token:abcdefghijklmnop", "AKIA" + "Z9" * 8, "0123456789abcdef0 ab", None, "",
             "key kJ8s2Lq0ZxV7bT4mWn5RpY1c end", "a perfectly-ordinary-identifier-name here"]
    names = "read_user-name ordinary identifiers perfectly plain config-file names here are written with dashes and under_scores"
    known = docs.select("text").union(spark.createDataFrame([(names,)], "text string"))
    ratios = secrets_scan.train(secrets_scan.labelled_samples(known))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets_scan.find_secrets(rows, ratios).collect()}
    assert got == {0: [(2, 0, 27)], 1: [], 2: [(0, 1, 20)], 3: [(0, 2, 17)], 4: [], 5: [], 6: [(4, 3, 28)], 7: []}


def test_random_strings_next_to_covered_parts(spark, docs):
    # Invented credentials.
    key = "kJ8s2Lq0ZxV7bT4mWn5RpY1c"
    texts = [f"0123456789abcdef/{key}", f"{key}/0123456789abcdef", "AKIA" + "Z" * 14 + f"12345678abcdefab/{key}", "config-file-names-" * 6000]
    known = docs.select("text").union(spark.createDataFrame([("config-file names read_user-name ordinary identifiers",)], "text string"))
    ratios = secrets_scan.train(secrets_scan.labelled_samples(known))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets_scan.find_secrets(rows, ratios).collect()}
    assert got == {0: [(0, 2, 16), (16, 3, 41)], 1: [(0, 3, 25), (25, 2, 41)], 2: [(0, 1, 26), (18, 2, 34), (34, 3, 59)], 3: []}


def test_archive_round_trip(spark, tmp_path):
    big = "<p>é" + "page " * 400
    pages = [(1, "http://a.example.com/x?y=1#z", big), (2, "https://user@b.example.com:80", big), (3, None, None), (4, "not a url", ""),
             (5, "http://a.example.com/x?y=1", "small"), (6, "//[odd", "small"), (7, "http://a.example.com/x y", big), (7, None, "again")]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(str(tmp_path / "pages"))
    stored = spark.read.parquet(str(tmp_path / "pages"))
    numbered = with_row_number(stored, "row").cache()
    got = warc.read_archive(warc.write_archive(stored), numbered.select("row", "url")).join(numbered.select("row", "page_id", F.col("html").alias("given")), "row").collect()
    assert len(got) == len(pages)
    ids = {r.row: r.page_id for r in got}
    for r in got:
        assert r.payload_bytes == len((r.given or "").encode())
        if r.record_type == "revisit":
            assert r.page_id in (1, 2) and ids[r.first] == 7
        else:
            assert r.html == (r.given or "")
    assert warc.url_key("http://www.Example.com:80/a b#c") == "com,example,www:80)/a%20b"


def test_pipeline(spark, docs):
    assert "TOKENIZER_DIR" in os.environ
    folder = os.path.dirname(docs.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0])
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "n_tokens", "ids"] and result.count() > 20
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
