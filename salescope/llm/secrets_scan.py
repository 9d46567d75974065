"""Secrets in texts: known patterns, and random strings told from names by Markov models.

Everything runs as built-in DataFrame functions. Two first-order character
models, one of random strings and one of ordinary identifiers, give every long
string a log-likelihood ratio; strings that look random are added to the spans
that the patterns find.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.tables import Workspace, with_row_number

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
LEAST_VALUE = 12

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-="
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# What a pattern covers, with the rest of a hexadecimal string that begins in an access key; or a candidate up to there.
PIECE = (rf"{HEX}|{ACCESS}(?:(?<=(?={HEX})[0-9]{{1,15}})[0-9a-f]+)?"
         rf"|(?:(?!{HEX}|{ACCESS})[A-Za-z0-9+/_=-]){{20,}}+")
PHRASE = r"[A-Za-z]{2,20}(?:[ _-][A-Za-z]{2,20}){1,3}"
SAMPLE_TEXTS = 2000
SAMPLE_STRINGS = 20_000
PRIOR_WEIGHT = 5.0
ANY_CHARACTER = 0.1  # share of an identifier's transitions that go to any character alike, so that no single unseen one decides
LEAST_RATIO = 0.5  # natural log, mean per transition


def _as_identifier(phrase: Column) -> Column:
    """The phrase as a name in one of the usual styles, or a date, path or number with its hash for a value."""
    number = F.xxhash64(phrase)
    spaced = F.translate(phrase, "_-", "  ")
    moment = F.timestamp_seconds(F.pmod(number, F.lit(2_000_000_000)))
    camel = F.regexp_replace(F.initcap(spaced), " ", "")
    path = F.translate(F.lower(spaced), " ", "-")
    uuid = F.regexp_replace(F.substring(F.sha2(phrase, 256), 9, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    styles = [
        F.translate(phrase, " ", "_"), path, F.translate(F.lower(spaced), " ", "/"), camel, F.concat(F.lower(F.substring(camel, 1, 1)), F.substring(camel, 2, 1000)),
        F.translate(F.upper(spaced), " ", "_"), F.concat(F.date_format(moment, "/yyyy/MM/dd/"), path), F.concat(camel, F.date_format(moment, "yyyy")),
        F.date_format(moment, "yyyy-MM-dd'T'HH-mm-ss"), F.date_format(moment, "yyyyMMdd_HHmmss"), F.regexp_replace(F.abs(number).cast("string"), "(.{3})", "$1-"), uuid,
    ]
    return F.get(F.array(*styles), F.pmod(F.crc32(phrase), F.lit(len(styles))).cast("int"))


def labelled_samples(docs: DataFrame) -> DataFrame:
    """``(value, random)`` for training: identifiers made of a bounded number of phrases, and digests as random strings.

    ``SAMPLE_TEXTS`` texts and ``SAMPLE_STRINGS`` distinct phrases of them are
    taken by the order of a hash. Each phrase counts as it stands and written
    as an identifier: a name, path, date, number or UUID. Its digest, written in base 64 or in
    letters of one case and digits, is a random string. Hexadecimal ones have
    a pattern of their own.
    """
    source = with_row_number(docs.select(F.col("text").cast("string").alias("text")), "row")
    chosen = source.select("row").orderBy(F.xxhash64("row"), "row").limit(SAMPLE_TEXTS)
    phrases = source.join(F.broadcast(chosen), "row").select(F.explode(F.regexp_extract_all("text", F.lit(PHRASE), F.lit(0))).alias("value"))
    phrases = phrases.distinct().orderBy(F.xxhash64("value"), "value").limit(SAMPLE_STRINGS)
    base64, kind = F.base64(F.unhex(F.sha2("value", 256))), F.pmod(F.xxhash64("value"), F.lit(4))
    plain = F.regexp_replace(base64, "[^A-Za-z0-9]", "")
    strings = F.when(kind < 2, F.substring(base64, 1, 40)).when(kind == 2, F.upper(plain)).otherwise(F.lower(plain))
    return phrases.select(F.explode(F.array(
        F.struct(F.col("value"), F.lit(False).alias("random")), F.struct(_as_identifier(F.col("value")).alias("value"), F.lit(False).alias("random")),
        F.struct(strings.alias("value"), F.lit(True).alias("random")))).alias("sample")).select("sample.*")


def _characters(value: Column) -> Column:
    return F.split(value, "")


def train(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of every transition between two characters of ``ALPHABET``.

    Rare transitions lean on how often the second character follows any
    other. A transition's place is ``len(ALPHABET)`` times
    that of its first character plus that of its second.
    """
    size = len(ALPHABET)
    letters = samples.where("value is not null and random is not null").select("random", _characters(F.col("value")).alias("c"))
    pairs = letters.select("random", F.explode(F.arrays_zip(
        F.expr("slice(c, 1, greatest(size(c) - 1, 0))").alias("a"), F.expr("slice(c, 2, greatest(size(c) - 1, 0))").alias("b"))).alias("p"))
    places = pairs.select("random", F.instr(F.lit(ALPHABET), F.col("p.a")).alias("a"), F.instr(F.lit(ALPHABET), F.col("p.b")).alias("b"))
    counts = {(r["random"], r["a"] - 1, r["b"] - 1): r["count"] for r in places.where("a > 0 and b > 0").groupBy("random", "a", "b").count().collect()}
    after: dict[bool, list[float]] = {}  # how often each character follows any other
    for label in (True, False):
        ways = [sum(counts.get((label, a, b), 0) for a in range(size)) + 0.5 for b in range(size)]
        after[label] = [n / sum(ways) for n in ways]
    ratios = []
    for a in range(size):
        totals = {label: sum(counts.get((label, a, b), 0) for b in range(size)) for label in (True, False)}
        for b in range(size):
            random, name = ((counts.get((label, a, b), 0) + PRIOR_WEIGHT * after[label][b]) / (totals[label] + PRIOR_WEIGHT) for label in (True, False))
            name = (1 - ANY_CHARACTER) * name + ANY_CHARACTER / size
            ratios.append(round(math.log(random / name), 3))
    return ratios


def _looks_random(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of the string's transitions against ``LEAST_RATIO``."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    places = F.transform(_characters(value), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
    total = F.aggregate(places, start, lambda s, p: F.struct(
        p.alias("last"), (s["sum"] + F.when(s["last"] < 0, F.lit(0.0)).otherwise(F.get(table, s["last"] * len(ALPHABET) + p))).alias("sum")))
    return total["sum"] >= LEAST_RATIO * (F.length(value) - 1)


def _runs(text: Column, pattern: str, keep) -> Column:
    """For each match in order: the characters before it since the last match, its length, and whether it counts."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(
        F.length(gap).cast("long").alias("gap"), F.length(match).cast("long").alias("size"), keep(match).alias("keep")))
    return F.filter(found, lambda run: run["size"].isNotNull())


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``.

    ``spans`` is an array of ``(start, kind, end)`` in code points, the end
    exclusive, ordered by start and then kind: 0 for an assignment of a value
    of 12 characters or more to a secret's name, 1 for an access key, 2 for a
    hexadecimal string, 3 for a string of 20 characters or more that
    ``ratios`` find random, without the parts that a pattern covers. Matches of one kind
    never overlap. A null or empty text has no spans; repeated rows have equal
    spans; no rows give no rows.
    """
    space = Workspace(docs.sparkSession, "secrets")
    source = with_row_number(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), "row")
    text = F.col("text")
    value = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    part = "struct<kind:int,i:int,gap:bigint,size:bigint,keep:boolean,inner:array<struct<gap:bigint,size:bigint,keep:boolean>>>"

    def always(match: Column) -> Column:
        return F.lit(True)

    def random(match: Column) -> Column:
        return ~match.rlike(f"{HEX}|{ACCESS}") & _looks_random(match, ratios)

    def simple(kind: int, pattern: str) -> Column:
        runs = F.transform(_runs(text, pattern, always), lambda r, i: F.struct(
            F.lit(kind), i, r["gap"], r["size"], r["keep"], F.lit(None).cast("array<struct<gap:bigint,size:bigint,keep:boolean>>")))
        return F.when(text.rlike(pattern), runs.cast(f"array<{part}>")).otherwise(F.array().cast(f"array<{part}>"))

    def inner(gap: Column) -> Column:
        runs = F.when(gap.rlike(CANDIDATE), _runs(gap, PIECE, random))
        return F.when(F.exists(runs, lambda r: r["keep"]), runs)

    assigned = F.transform(F.arrays_zip(F.split(text, ASSIGN, -1).alias("gap"), F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(0)).alias("match"), value.alias("value")),
                           lambda r, i: F.struct(F.lit(0), i, F.length(r["gap"]).cast("long"), F.coalesce(F.length(r["match"]), F.lit(0)).cast("long"),
                                                 F.coalesce(F.length(r["value"]) >= LEAST_VALUE, F.lit(False)), inner(r["gap"]))).cast(f"array<{part}>")
    runs = source.select("row", F.explode(F.concat(assigned, simple(1, ACCESS), simple(2, HEX))).alias("r")).select("row", "r.*")
    runs = space.save(runs.where("size > 0 or inner is not null"), "runs")
    before = Window.partitionBy("row", "kind").orderBy("i")
    placed = runs.withColumn("start", F.sum(F.col("gap") + F.col("size")).over(before) - F.col("size"))
    patterns = placed.where("keep").select("row", "kind", "start", (F.col("start") + F.col("size")).alias("end"))
    nested = placed.where("inner is not null").select("row", "i", (F.col("start") - F.col("gap")).alias("base"), F.posexplode("inner").alias("k", "r"))
    start = F.col("base") + F.sum(F.col("r.gap") + F.col("r.size")).over(Window.partitionBy("row", "i").orderBy("k")) - F.col("r.size")
    strings = nested.select("row", F.lit(3).alias("kind"), start.alias("start"), "r.size", "r.keep").where("keep").select(
        "row", "kind", "start", (F.col("start") + F.col("size")).alias("end"))
    spans = patterns.union(strings).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    return source.select("row", "doc_id").join(spans, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")).alias("spans"))
