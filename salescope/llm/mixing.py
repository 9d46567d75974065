"""Mixing documents to token targets by entropy balancing.

Every document gets a rate, the expected number of its copies. Among all
rates that meet the token targets, those closest to one copy of every token
(in relative entropy) are exponentials of one multiplier per target. Newton's
method finds the multipliers: Spark sums tokens and slopes in each iteration,
and the driver solves a system with one row per target. Rates then become
whole copies so that rounding errors cancel within each group.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.tables import Workspace, unused_name, with_row_number
from salescope.llm.words import SMALL_SLICE_BYTES, Texts, slices

MAX_COPIES = 3
ROUNDING_GROUP = 1000
TOLERANCE = 1e-9


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, size=SMALL_SLICE_BYTES)):
        yield batch.drop_columns(["text"]).append_column("size", pa.array(Texts(batch.column("text")).n_words))


def cyclic_targets(sizes: Mapping[str | None, int], weights: tuple[float, ...] = (1, 2, 3), most: float = MAX_COPIES) -> dict[str | None, float]:
    """Share all tokens among sources by weight, the weights repeating in the sources' order (null last).

    No source gets more than ``most`` times its size; what is above goes to
    the others by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    rest, open_sources = float(sum(sizes.values())), list(order)
    while open_sources:
        share = rest / sum(weight[s] for s in open_sources)
        above = [s for s in open_sources if share * weight[s] > most * sizes[s]]
        for s in above or open_sources:
            targets[s] = float(most * sizes[s]) if above else share * weight[s]
            rest -= targets[s]
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def _multipliers(cells: DataFrame, targets: Mapping[str, Mapping[str | None, float]], most: float, rounds: int = 60) -> list[tuple[str, str | None, float]]:
    """Solve the dual: one multiplier for each column's value."""
    names = [(column, value) for column, wanted in targets.items() for value in wanted]
    at = {name: k for k, name in enumerate(names)}
    goal = np.array([targets[c][v] for c, v in names], float)
    solved = np.zeros(len(names))
    for _ in range(rounds):
        rows = with_rates(cells, [(*n, float(x)) for n, x in zip(names, solved)], list(targets), most).select(
            *targets, (F.col("size") * F.col("rate")).alias("tokens"), (F.col("size") * F.col("rate") * (F.col("rate") < most).cast("int")).alias("slope"))
        sums, slopes = np.zeros(len(names)), np.zeros((len(names), len(names)))
        columns = list(targets)
        for i, a in enumerate(columns):
            for b in columns[i:]:
                for row in rows.groupBy(*{a: 0, b: 0}).agg(F.sum("tokens").alias("tokens"), F.sum("slope").alias("slope")).collect():
                    j, k = at[a, row[a]], at[b, row[b]]
                    slopes[j, k] += row["slope"] or 0
                    if a == b:
                        sums[j] += row["tokens"] or 0
                    else:
                        slopes[k, j] += row["slope"] or 0
        error = goal - sums
        if (np.abs(error) <= TOLERANCE * np.maximum(goal, 1)).all():
            break
        solved += np.clip(np.linalg.lstsq(slopes, error, rcond=1e-12)[0], -2, 2)
    return [(*n, float(x)) for n, x in zip(names, solved)]


def with_rates(rows: DataFrame, multipliers: list[tuple[str, str | None, float]], columns: list[str], most: float) -> DataFrame:
    """Add ``rate``: the exponential of the sum of the row's multipliers, ``most`` at the utmost."""
    spark = rows.sparkSession
    for k, column in enumerate(columns):
        own = spark.createDataFrame([(v, x) for c, v, x in multipliers if c == column], f"value_{k} string, part_{k} double")
        rows = rows.join(F.broadcast(own), rows[column].eqNullSafe(own[f"value_{k}"]), "left").drop(f"value_{k}")
    total = sum((F.coalesce(f"part_{k}", F.lit(0.0)) for k in range(len(columns))), F.lit(0.0))
    return rows.withColumn("rate", F.least(F.exp(total), F.lit(float(most)))).drop(*(f"part_{k}" for k in range(len(columns))))


def _round(most: int):
    """Whole copies, each group's documents from long to short; an error is carried to the next document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, owed = None, 0.0
        for batch in batches:
            copies = []
            for own, size, rate in zip(*(batch.column(c).to_pylist() for c in ("group", "size", "rate"))):
                if own != group:
                    group, owed = own, 0.0
                owed += size * rate
                n = min(most, max(0, int(owed / size + 0.5))) if size else 1
                owed -= n * size
                copies.append(n)
            yield batch.select(["row", "doc_id", "source", "size", "rate"]).append_column("copies", pa.array(copies, pa.int64()))

    return run


def choose_copies(docs: DataFrame, targets: Mapping[str | None, float] | None = None, source: str = "source", most: int = MAX_COPIES,
                  also: Mapping[str, Mapping[str | None, float]] | None = None) -> DataFrame:
    """Decide how often each document goes into the mix.

    ``targets`` gives the tokens (words) wanted from each value of the column
    ``source``, by default ``cyclic_targets``; ``also`` may give targets for
    further columns. There must be few enough distinct values for the driver.
    Returns one row per row of ``docs``: ``row`` (its number in reading
    order), ``doc_id``, ``source``, ``size``, ``source_size``, ``target``
    (of its source), ``rate`` and ``copies`` (0 to ``most``).

    A null source is a source of its own. Null, empty and wordless texts have
    size 0, change no total and are kept once. Repeated rows count each. Equal
    input in equal order gives equal copies; no rows give no rows.
    """
    space = Workspace(docs.sparkSession, "mixing")
    extra = list(also or {})
    rows = with_row_number(docs.select(F.col("doc_id").cast("long"), F.col(source).cast("string").alias("source"),
                                       *(F.col(c).cast("string").alias(f"by_{c}") for c in extra), F.col("text").cast("string")), "row")
    kept = ", ".join(f"`by_{c}` string" for c in extra)
    sized = space.save(rows.mapInArrow(_count_words, f"doc_id long, source string, {kept + ', ' if kept else ''}row long, size long"), "sizes")
    totals = {r["source"]: (r["size"], r["n"]) for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    targets = dict(targets) if targets is not None else cyclic_targets({s: size for s, (size, _) in totals.items()}, most=most)
    wanted = {"source": {s: targets.get(s, 0.0) for s, (size, _) in totals.items() if size}} | {f"by_{c}": v for c, v in (also or {}).items()}
    cells = space.save(sized.where("size > 0").groupBy(*wanted).agg(F.sum("size").alias("size")), "cells")
    rated = with_rates(sized, _multipliers(cells, wanted, most) if totals else [], list(wanted), most)
    facts = docs.sparkSession.createDataFrame(
        [(s, size, float(targets.get(s, 0.0)), 1 + n // ROUNDING_GROUP) for s, (size, n) in totals.items()],
        "of string, source_size long, target double, parts long")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    grouped = rated.join(F.broadcast(facts.select("of", "parts")), F.col("source").eqNullSafe(F.col("of")), "left").select(
        "row", "doc_id", "source", "size", "rate", F.xxhash64("source", F.col("source").isNull(), part).alias("group"))
    rounded = grouped.repartition("group").sortWithinPartitions("group", F.desc("size"), "doc_id", "row").mapInArrow(
        _round(most), "row long, doc_id long, source string, size long, rate double, copies long")
    return rounded.join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("of")), "left").select(
        "row", "doc_id", "source", "size", "source_size", "target", "rate", "copies")


def mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row repeated as often as ``choose_copies`` says, columns unchanged."""
    key, copies = unused_name(docs, "row"), unused_name(docs, "copies")
    chosen = choose_copies(docs, **options).where("copies > 0").select(F.col("row").alias(key), F.col("copies").cast("int").alias(copies))
    repeated: Column = F.explode(F.array_repeat(F.lit(0), F.col(copies)))
    return with_row_number(docs, key).join(chosen, key).withColumn(copies, repeated).drop(key, copies)
