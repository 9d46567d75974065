"""Word bigram language model with Katz backoff, trained and applied by Spark.

Frequent words form a vocabulary of bounded size, whose pairs are counted in
hash buckets. Pairs that hold any other word are counted in buckets of that
word and become rows of a table, so every pair keeps its count. Small counts are discounted by
Good-Turing estimates. What the discounts free after a word goes to the unseen
pairs, weighted so that its probabilities sum to exactly one.

The pair table grows with the corpus, so it is never sent to the tasks.
Instead each bucket receives the pairs that texts hold, with the texts they
come from, counts them, scores them where they are, and returns one sum per
text. Pairs of the few hundred most frequent words would make hot buckets;
their counts are a small fixed-size table, and texts score them locally.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.tables import Workspace, few_rows_per_batch, with_row_number
from salescope.llm.words import Texts, mix, slices

VOCABULARY = 1 << 18
HOT_WORDS = 256
BUCKET_BYTES = 12 << 20
LARGEST_DISCOUNTED = 5

_END_HASH = np.uint64(0)
START, END, RARE, FIRST_WORD = 0, 1, 2, 3


def pack(values: np.ndarray) -> bytes:
    """Bytes of an integer array, the lowest bytes of all values first, so that they compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def pack_parts(values: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Consecutive parts of an integer array, each as ``pack`` gives it."""
    lanes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return [lanes[:, begin:end].copy().tobytes() for begin, end in zip([0, *ends[:-1].tolist()], ends.tolist())]


def unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def discounts(counts_of_counts: dict[int, int]) -> np.ndarray:
    """Factors for counts 0 to 6 (the last stands for all larger ones), after Good and Turing.

    Where few distinct counts make an estimate useless, the count stays whole.
    """
    n = [counts_of_counts.get(k, 0) for k in range(LARGEST_DISCOUNTED + 2)]
    out = np.ones(LARGEST_DISCOUNTED + 2)
    common = (LARGEST_DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    for r in range(1, LARGEST_DISCOUNTED + 1):
        if n[r] and n[r + 1] and common < 1:
            factor = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common)
            out[r] = factor if 0 < factor <= 1 else 1.0
    return out


def _discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * factors[np.minimum(counts, len(factors) - 1)]


@dataclass
class Model:
    """The parts of the model whose size does not depend on the corpus."""

    hashes: np.ndarray  # of vocabulary words, sorted
    ids: np.ndarray  # of those words; smaller ids are more frequent
    counts: np.ndarray  # of training tokens by id
    histories: np.ndarray  # training pairs that begin with each id
    tokens: int
    words: int
    buckets: int
    pair_factors: np.ndarray | None = None
    backoff: np.ndarray | None = None
    scale: np.ndarray | None = None
    hot_counts: np.ndarray | None = None

    def classes(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class and text of every token in order, an end after each text; and the hashes of the words."""
        hashes = texts.word_hashes()
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        known = self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
        ends = texts.first_word[1:]
        tokens = np.insert(np.where(known, self.ids[at] if len(self.ids) else RARE, RARE), ends, END)
        return tokens, np.repeat(np.arange(len(texts)), texts.n_words + 1), np.insert(hashes, ends, _END_HASH)

    def previous(self, tokens: np.ndarray) -> np.ndarray:
        before = np.concatenate([[START], tokens[:-1]])
        before[before == END] = START
        return before

    def unigram(self, tokens: np.ndarray) -> np.ndarray:
        return self.counts[tokens] / (self.tokens + 1)

    def pair(self, first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> np.ndarray:
        seen = _discounted(counts, self.pair_factors) / (self.histories[first] + 1) * self.scale[first]
        return np.where(counts > 0, seen, self.backoff[first] * self.unigram(second))


def _weights(mass: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Backoff weights of first words and factors of their seen pairs, from the probabilities of the seen pairs and their second words."""
    full = lower > 1 - 1e-9  # every word was seen: nothing to back off to
    return np.where(full, 0.0, (1 - mass) / np.where(full, 1.0, 1 - lower)), np.where(full, 1 / np.where(full, mass, 1.0), 1.0)


def _is_rare(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first == RARE) | (second == RARE)


def _is_hot(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first < FIRST_WORD + HOT_WORDS) & (second < FIRST_WORD + HOT_WORDS) & ~_is_rare(first, second)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        texts = Texts(batch.column("text"), lower=True)
        hashes, n = np.unique(texts.word_hashes(), return_counts=True)
        size = np.zeros(len(n) + 1, np.int64)
        size[0] = len(texts.data)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(_END_HASH, hashes).view(np.int64)), pa.array(np.append(len(texts), n)), pa.array(size)],
            ["hash", "n", "bytes"])


_REQUEST = "kind string, bucket long, first_row long, keys binary, sizes binary, texts binary, counts binary"


def _request(kind: str, bucket: int, first_row: int, keys, sizes, texts, counts=None) -> pa.RecordBatch:
    blobs = [None if x is None else pack(x) for x in (keys, sizes, texts, counts)]
    return pa.RecordBatch.from_pylist([dict(zip(
        ("kind", "bucket", "first_row", "keys", "sizes", "texts", "counts"), (kind, bucket, first_row, *blobs)))],
        pa.schema([("kind", pa.string()), ("bucket", pa.int64()), ("first_row", pa.int64())]
                  + [(c, pa.binary()) for c in ("keys", "sizes", "texts", "counts")]))


def _runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each distinct value of a sorted array with its places."""
    begin = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    for a, b in zip(begin, np.append(begin[1:], len(values))):
        yield int(values[a]), slice(a, b)


def _ask(model):
    """For each bucket, the distinct keys of some texts and which texts hold them; and all pairs with rare words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        hot = np.zeros((FIRST_WORD + HOT_WORDS) ** 2, np.int64)
        for batch in (part for whole in batches for part in slices(whole)):
            texts = Texts(batch.column("text"), lower=True)
            rows = batch.column("row").to_numpy()
            train = batch.column("train").to_numpy(zero_copy_only=False)
            tokens, owner, hashes = m.classes(texts)
            before = m.previous(tokens)
            near, rare = _is_hot(before, tokens), _is_rare(before, tokens)
            here = near & train[owner]
            hot += np.bincount(before[here] * (FIRST_WORD + HOT_WORDS) + tokens[here], minlength=len(hot))
            pairs = (before.astype(np.uint64) << np.uint64(32)) | tokens.astype(np.uint64)
            codes = ((rows - rows[0]) * 2 + train).astype(np.uint32)[owner]
            first, second = np.concatenate([[_END_HASH], hashes[:-1]])[rare], hashes[rare]
            # The rare word gives the bucket, the second one if both are: a frequent word would make a hot bucket.
            bucket = np.where(tokens[rare] == RARE, second, first) % np.uint64(m.buckets)
            order = np.argsort(bucket, kind="stable")
            columns = [x[order] for x in (first, pairs[rare], codes[rare], second)]
            for b, part in _runs(bucket[order]):
                yield _request("rare", b, int(rows[0]), *(x[part] for x in columns))
            keys, code = pairs[~near & ~rare], codes[~near & ~rare]
            bucket = mix(keys) % np.uint64(m.buckets)
            order = np.lexsort((keys, bucket))
            keys, code = keys[order], code[order]
            for b, part in _runs(bucket[order]):
                own, sizes = np.unique(keys[part], return_counts=True)
                yield _request("pair", b, int(rows[0]), own, sizes.astype(np.uint32), code[part])
        some = np.flatnonzero(hot)
        if len(some):
            yield _request("hot", int(some[0]), 0, some.astype(np.uint64), None, None, hot[some])

    return run


def _tally(rows: dict) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys of a bucket, how often training texts hold them, and each request's keys as positions."""
    keys = [unpack(k, np.uint64) for k in rows["keys"]]
    distinct, back = np.unique(np.concatenate(keys), return_inverse=True)
    total, places, at = np.zeros(len(distinct), np.int64), [], 0
    for own, sizes, texts in zip(keys, rows["sizes"], rows["texts"]):
        place = back[at : at + len(own)]
        at += len(own)
        trained = np.repeat(np.arange(len(own)), unpack(sizes, np.uint32))[(unpack(texts, np.uint32) & 1) == 1]
        total[place] += np.bincount(trained, minlength=len(own))
        places.append(place)
    return distinct, total, places


_RARE_PAIR = "first long, second long, first_class long, n long, rare_second boolean, second_n long, rows array<long>"


def _count_rare_pairs(model):
    """One row per pair of a bucket that holds a rare word, with the texts that hold the pair.

    All pairs that end with a rare word are in its bucket, so they also give that word's count.
    """

    def run(table: pa.Table) -> pa.Table:
        asked = table.select(["keys", "counts", "sizes", "texts"]).to_pydict()
        first, second, classes, code = (
            np.concatenate([unpack(x, kind) for x in asked[c]]) for c, kind in zip(asked, (np.int64, np.int64, np.uint64, np.uint32)))
        first_rows = np.repeat(table["first_row"].to_numpy(), [len(x) // 4 for x in asked["texts"]])
        order = np.lexsort((first, second))
        first, second, classes, code = first[order], second[order], classes[order], code[order]
        rows, train = first_rows[order] + (code >> 1), (code & 1).astype(np.int64)
        word = np.append(True, second[1:] != second[:-1])
        begin = np.flatnonzero(word | np.append(True, first[1:] != first[:-1]))
        word_n = np.add.reduceat(train, np.flatnonzero(word))[np.cumsum(word)[begin] - 1]
        first_class, second_class = (classes[begin] >> np.uint64(32)).astype(np.int64), (classes[begin] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        rare = second_class == RARE
        texts = pa.ListArray.from_arrays(pa.array(np.append(begin, len(rows)).astype(np.int32)), pa.array(rows))
        out = pa.RecordBatch.from_arrays(
            [*map(pa.array, (first[begin], second[begin], first_class, np.add.reduceat(train, begin), rare, np.where(rare, word_n, model.value.counts[second_class]))), texts],
            ["first", "second", "first_class", "n", "rare_second", "second_n", "rows"])
        return pa.Table.from_batches([out.slice(k, 1 << 15) for k in range(0, len(begin), 1 << 15)])

    return run


def _score_rare_pairs(model):
    """What each pair with a rare word adds to the sums of the texts that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for batch in batches:
            kind, n, second_n, histories, mass, lower = (
                batch.column(c).to_numpy() for c in ("first_class", "n", "second_n", "histories", "mass", "lower"))
            rare = batch.column("rare_second").to_numpy(zero_copy_only=False)
            times = pc.list_value_length(batch.column("rows")).to_numpy()
            histories = np.where(kind == RARE, histories, m.histories[kind])
            backoff, scale = (np.where(kind == RARE, own, known[kind]) for own, known in
                              zip(_weights(mass / (histories + 1), lower), (m.backoff, m.scale)))
            seen = _discounted(n, m.pair_factors) / (histories + 1) * scale
            logs = np.log10(np.where(n > 0, seen, backoff * np.maximum(second_n, 1) / (m.tokens + 1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("rows").flatten(), *(pa.array(np.repeat(x, times)) for x in (np.where(rare, np.log10(second_n + 1), 0.0), (rare & (second_n > 0)).astype(float), logs))],
                ["row", "base", "known", "score"])

    return run


def _count_pairs(table: pa.Table) -> pa.Table:
    """Add to each request the total counts of its keys, and one row with all keys of the bucket."""
    rows = table.to_pydict()
    distinct, total, places = _tally(rows)
    counts = [pack(total[p]) for p in places]
    out = table.set_column(table.schema.get_field_index("counts"), "counts", pa.array(counts, pa.binary()))
    seen = total > 0
    own = _request("table", rows["bucket"][0], 0, distinct[seen], None, None, total[seen])
    return pa.concat_tables([out, pa.Table.from_batches([own]).cast(out.schema)])


def _count_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n = np.zeros(LARGEST_DISCOUNTED + 2, np.int64)
    for batch in batches:
        for counts in batch.column("counts").to_pylist():
            n += np.bincount(np.minimum(unpack(counts, np.int64), len(n)), minlength=len(n) + 1)[: len(n)]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n)], ["count", "n"])


def _seen_after(model):
    """Per first word: the discounted counts of its pairs, and the unigram probability of their second words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        mass, lower = np.zeros(len(m.counts)), np.zeros(len(m.counts))
        for batch in batches:
            for keys, counts in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
                keys, counts = unpack(keys, np.uint64), unpack(counts, np.int64)
                first, second = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
                mass += np.bincount(first, _discounted(counts, m.pair_factors), len(mass))
                lower += np.bincount(first, m.unigram(second), len(lower))
        some = np.flatnonzero(mass)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(mass[some]), pa.array(lower[some])], ["first", "mass", "lower"])

    return run


def _answer_pairs(model):
    """For each request, the texts that hold its pairs and what these add to their scores, packed in one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held, sums = batch.to_pydict(), [], []
            for keys, counts, texts, sizes in zip(*(rows[c] for c in ("keys", "counts", "texts", "sizes"))):
                keys, who = unpack(keys, np.uint64), unpack(texts, np.uint32) >> 1
                first, second = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
                logs = np.log10(model.value.pair(first, second, unpack(counts, np.int64)))
                some = np.unique(who)
                held.append(pack(some))
                sums.append(np.bincount(who, np.repeat(logs, unpack(sizes, np.uint32)))[some].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("first_row"), pa.array(held, pa.binary()), pa.array(sums, pa.binary())], ["first_row", "texts", "sums"])

    return run


def _sum_answers(table: pa.Table) -> pa.Table:
    """One row per text from all answers to the same run of texts."""
    who = np.concatenate([unpack(x, np.uint32) for x in table["texts"].to_pylist()])
    sums = np.bincount(who, np.frombuffer(b"".join(table["sums"].to_pylist()), np.float64))
    some = np.unique(who)
    none = pa.array(np.zeros(len(some)))
    return pa.table([pa.array(table["first_row"][0].as_py() + some.astype(np.int64)), none, none, pa.array(sums[some])], ["row", "base", "known", "score"])


def _score_locally(model):
    """The part of each text's sums that the fixed-size tables give."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for batch in (part for whole in batches for part in slices(whole)):
            texts = Texts(batch.column("text"), lower=True)
            tokens, owner, _ = m.classes(texts)
            before = m.previous(tokens)
            near, common = _is_hot(before, tokens), tokens != RARE
            counts = m.counts[tokens[common]]
            first, second = before[near], tokens[near]
            logs = np.log10(m.pair(first, second, m.hot_counts[first * (FIRST_WORD + HOT_WORDS) + second]))
            sums = [np.bincount(owner[common], np.log10(counts + 1), len(texts)),
                    np.bincount(owner[common], counts > 0, len(texts)), np.bincount(owner[near], logs, len(texts))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("train"), pa.array(texts.n_words + 1), *map(pa.array, sums)],
                ["row", "doc_id", "train", "n_tokens", "base", "known", "score"])

    return run


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Train on the rows where ``training`` holds and score every row.

    Texts are lower-cased (A-Z only) and cut into words; an end token follows.
    Returns one row per row of ``docs``: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under add-one unigram counts) and
    ``score`` (log10 probability under the model). A null text is empty: its
    end is scored. Where ``training`` is null, the row is held out. Repeated
    rows count and are scored each. Without training rows every word is
    unknown. No rows give no rows.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "katz")
    source = with_row_number(docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(training, F.lit(False)).alias("train")), "row")
    words = space.save(source.where("train").select("text").mapInArrow(_count_words, "hash long, n long, bytes long")
                       .groupBy("hash").agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes")), "words")
    total = words.agg(F.sum("n"), F.count("*"), F.sum("bytes")).first()
    own_words = words.where(F.col("hash") != 0)
    top = own_words.orderBy(F.desc("n"), "hash").limit(VOCABULARY).toArrow()
    hashes, n = top["hash"].to_numpy().view(np.uint64), top["n"].to_numpy()
    ends = words.where(F.col("hash") == 0).select("n").first()
    tokens, documents = total[0] or 0, ends["n"] if ends else 0
    counts = np.concatenate([[0, documents, tokens - documents - n.sum()], n]).astype(np.int64)
    histories = counts.copy()
    histories[START], histories[END] = documents, 0
    order = np.argsort(hashes)
    size = docs.select(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    model = Model(hashes[order], order + FIRST_WORD, counts, histories, tokens, total[1], 1 + size // BUCKET_BYTES)
    fixed = spark.sparkContext.broadcast(model)

    asked = space.save(source.select("row", "text", "train").mapInArrow(_ask(fixed), _REQUEST), "requests", "kind")
    # No pair with a rare word is more frequent than the last word of the vocabulary, so lists of its texts stay short.
    with few_rows_per_batch(spark, reads=True):
        rare_table = space.save(asked.where("kind = 'rare'").groupBy("bucket").applyInArrow(_count_rare_pairs(fixed), _RARE_PAIR), "rare-table")
        space.drop(asked, "kind=rare")
        pairs = space.save(asked.where("kind = 'pair'").groupBy("bucket").applyInArrow(_count_pairs, _REQUEST), "pairs")
    hot = np.zeros((FIRST_WORD + HOT_WORDS) ** 2, np.int64)
    known = asked.where("kind = 'hot'").select("keys", "counts").mapInArrow(_unpacked, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    hot[known["key"].to_numpy()] = known["n"].to_numpy()
    space.drop(asked)

    table = pairs.where("kind = 'table'").select("keys", "counts")
    with few_rows_per_batch(spark, reads=True):
        found = {r["count"]: r["n"] for r in table.mapInArrow(_count_counts, "count long, n long").groupBy("count").agg(F.sum("n").alias("n")).collect()}
    for c in range(1, LARGEST_DISCOUNTED + 2):
        found[c] = found.get(c, 0) + int((hot == c).sum())
    for r in rare_table.where(F.col("n").between(1, LARGEST_DISCOUNTED + 1)).groupBy("n").agg(F.count("*").alias("pairs")).collect():
        found[r["n"]] += r["pairs"]
    model = replace(model, pair_factors=discounts(found), hot_counts=hot)
    fixed = spark.sparkContext.broadcast(model)
    with few_rows_per_batch(spark, reads=True):
        after = table.mapInArrow(_seen_after(fixed), "first long, mass double, lower double").groupBy("first").agg(
            F.sum("mass").alias("mass"), F.sum("lower").alias("lower")).toArrow()
    mass, lower = np.zeros(len(counts)), np.zeros(len(counts))
    mass[after["first"].to_numpy()], lower[after["first"].to_numpy()] = after["mass"].to_numpy(), after["lower"].to_numpy()
    factor = F.get(F.array(*(F.lit(float(f)) for f in model.pair_factors)), F.least("n", F.lit(LARGEST_DISCOUNTED + 1)).cast("int"))
    firsts = space.save(rare_table.where("n > 0").groupBy("first", "first_class").agg(
        F.sum("n").alias("histories"), F.sum(F.col("n") * factor).alias("mass"), (F.sum("second_n") / (tokens + 1)).alias("lower")), "firsts")
    after = firsts.where(F.col("first_class") != RARE).toArrow()
    mass[after["first_class"].to_numpy()] += after["mass"].to_numpy()
    lower[after["first_class"].to_numpy()] += after["lower"].to_numpy()
    some = np.flatnonzero(hot)
    first, second = some // (FIRST_WORD + HOT_WORDS), some % (FIRST_WORD + HOT_WORDS)
    mass += np.bincount(first, _discounted(hot[some], model.pair_factors), len(mass))
    lower += np.bincount(first, model.unigram(second), len(lower))
    mass /= histories + 1
    backoff, scale = _weights(mass, lower)
    model = replace(model, backoff=backoff, scale=scale)
    fixed = spark.sparkContext.broadcast(model)

    with few_rows_per_batch(spark, reads=True):
        pair_sums = space.save(pairs.where("kind = 'pair'").mapInArrow(
            _answer_pairs(fixed), "first_row long, texts binary, sums binary").groupBy("first_row").applyInArrow(
            _sum_answers, "row long, base double, known double, score double"), "pair-sums")
    space.drop(pairs)
    firsts = firsts.where(F.col("first_class") == RARE).select(F.col("first").alias("hash"), "histories", "mass", "lower")
    after_rare = rare_table.where(F.col("first_class") == RARE).withColumn("hash", F.col("first")).join(firsts, "hash", "left").drop("hash")
    others = rare_table.where(F.col("first_class") != RARE)  # the model has what follows their first words
    rare_sums = after_rare.unionByName(others, allowMissingColumns=True).fillna(0, ["histories", "mass", "lower"]).mapInArrow(
        _score_rare_pairs(fixed), "row long, base double, known double, score double")
    local = source.mapInArrow(_score_locally(fixed), "row long, doc_id long, train boolean, n_tokens long, base double, known double, score double")
    sums = rare_sums.unionByName(pair_sums).groupBy("row").agg(*(F.sum(c).alias(f"more_{c}") for c in ("base", "known", "score")))
    add = {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0.0)) for c in ("base", "known", "score")}
    return local.join(sums, "row", "left").select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", add["known"].cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (add["base"] - F.col("n_tokens") * float(np.log10(tokens + total[1] + 1))).alias("base_score"), add["score"].alias("score"))


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, counts in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array(unpack(keys, np.uint64).view(np.int64)), pa.array(unpack(counts, np.int64))], ["key", "n"])
