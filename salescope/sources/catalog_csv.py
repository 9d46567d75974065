"""Read and write the game catalog as headed CSV with multi-line quoted text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.schemas import CATALOG_SCHEMA
from salescope.session import keep_file_splits

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Whole fields, each with its comma, and then a quoted field without its closing quote.
_OPEN_FIELD = r'^(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+)?+,)*+"[^"]*+(?:""[^"]*+)*+\z'


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines with the part of the file (``block``) that they begin in.

    ``opens`` tells whether a quoted field is open after the line if none was
    before it, and ``stays`` if one was.
    """

    def is_open(line: Column) -> Column:
        return line.rlike(_OPEN_FIELD)

    lines = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("line"), F.concat_ws("#", "_metadata.file_path", "_metadata.file_block_start").alias("block"))
    quoted = F.col("line").contains('"')
    return lines.select("line", "block", (quoted & is_open(F.col("line"))).alias("opens"),
                        (~quoted | is_open(F.concat(F.lit('"'), "line"))).alias("stays"))


def _open_after(opens: np.ndarray, stays: np.ndarray, before: bool) -> np.ndarray:
    """Whether a quoted field is open after each of some consecutive lines."""
    known = np.maximum.accumulate(np.where(opens == stays, np.arange(len(opens)), -1))  # the last line that settles it
    flips = np.cumsum(opens & ~stays)
    return np.where(known < 0, before, opens[known]) ^ ((flips - np.where(known < 0, 0, flips[known])) % 2 == 1)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """Consecutive lines of one block; a block may come in several runs."""
    for batch in batches:
        blocks = pc.run_end_encode(batch.column("block"))
        begin = 0
        for block, end in zip(blocks.values.to_pylist(), blocks.run_ends.to_pylist()):
            part = batch.slice(begin, end - begin)
            yield block, part.column("line"), *(part.column(c).to_numpy(zero_copy_only=False) for c in ("opens", "stays"))
            begin = end


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: whether a field is open after it if none was before, if one was, and whether that one closes within."""
    found: dict[str, tuple[bool, bool, bool]] = {}
    for block, _, opens, stays in _runs(batches):
        outside, inside, closes = found.get(block, (False, True, False))
        after = _open_after(opens, stays, inside)
        found[block] = bool(_open_after(opens, stays, outside)[-1]), bool(after[-1]), closes or not after.all()
    if found:
        yield pa.RecordBatch.from_pylist([dict(zip(("block", "opens", "stays", "closes"), (b, *f))) for b, f in found.items()])


def _begun_before(summaries: list[T.Row]) -> dict[str, str | None]:
    """For each block, the block in which the record began that its first line continues, if it does."""
    out: dict[str, str | None] = {}
    file, began = None, None
    for row in sorted(summaries, key=lambda r: (r["block"].rpartition("#")[0], int(r["block"].rpartition("#")[2]))):
        if row["block"].rpartition("#")[0] != file:
            file, began = row["block"].rpartition("#")[0], None
        out[row["block"]] = began
        is_open = row["opens"] if began is None else row["stays"]
        last = row["block"] if began is None or row["closes"] else began
        began = last if is_open else None
    return out


def _join_lines(begun):
    """Records of each block. Those that cross its bounds come in pieces, with the block they began in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, began, waiting, header = None, None, None, False

        def rows(texts: pa.Array, pieces_of: str | None) -> pa.RecordBatch:
            nonlocal header
            headers = np.zeros(len(texts), bool)
            some = np.flatnonzero(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            if header and len(some):
                headers[some[0]], header = True, False
            return pa.RecordBatch.from_arrays(
                [texts, pa.array([pieces_of] * len(texts), pa.string()), pa.array([int(current.rpartition("#")[2])] * len(texts), pa.int64()), pa.array(headers)],
                ["record", "began", "place", "header"])

        def joined(lines: pa.Array, bounds: np.ndarray) -> pa.Array:
            return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), lines), "\n")

        for block, lines, opens, stays in _runs(batches):
            if block != current:
                if waiting:
                    yield rows(joined(waiting, [0, len(waiting)]), began or current)
                if block not in begun.value:
                    raise RuntimeError("Spark now cuts the CSV file in other places than when it was opened; open it again")
                current, began, waiting, header = block, begun.value[block], lines[:0], block.endswith("#0")
            after = np.append(np.ones(len(waiting), bool), _open_after(opens, stays, len(waiting) > 0 or began is not None))
            lines = pa.concat_arrays([waiting, lines])
            bounds = np.append(0, np.flatnonzero(~after) + 1)
            records = joined(lines, bounds)
            if began and len(records):
                yield rows(records[:1], began)
                records, began = records[1:], None
            if len(records):
                yield rows(records, None)
            waiting = lines[int(bounds[-1]) :]
        if waiting:
            yield rows(joined(waiting, [0, len(waiting)]), began or current)

    return run


def _records(spark: SparkSession, path: str) -> DataFrame:
    """One row per CSV record (``record``), without the files' headers.

    Whether a line break ends a record depends on all quotes before it. So a
    first pass finds, for each part of a file that a task reads, whether a
    quoted field is open at its beginning.
    """
    keep_file_splits(spark)  # for the second pass
    lines = _lines(spark, path)
    begun = _begun_before(lines.mapInArrow(_summarize, "block string, opens boolean, stays boolean, closes boolean").collect())
    pieces = lines.mapInArrow(_join_lines(spark.sparkContext.broadcast(begun)), "record string, began string, place long, header boolean")
    records = pieces.where(F.col("began").isNull() & ~F.col("header")).select("record")
    if any(begun.values()):
        crossing = pieces.where(F.col("began").isNotNull()).groupBy("began").agg(
            F.sort_array(F.collect_list(F.struct("place", "record"))).alias("pieces"), F.max("header").alias("header"))
        records = records.union(crossing.where(~F.col("header")).select(F.array_join("pieces.record", "\n")))
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record != ''")


def read_catalog_csv(spark: SparkSession, path: str, schema: T.StructType | None = CATALOG_SCHEMA) -> DataFrame:
    """Load a headed catalog CSV: quoted fields may hold newlines, commas and doubled quotes.

    With the default schema, integer columns are ``bigint``, prices
    ``double`` and the OS flags ``boolean``; everything else stays text (no
    date inference). ``schema=None`` infers types instead, which reads each
    file in one task first. Empty fields read as null. A missing path raises.
    Lines end with a line feed, with or without a carriage return. Many tasks
    share a large file.
    """
    if schema is None:
        schema = spark.read.options(**CSV_OPTIONS, inferSchema="true").csv(path).schema
    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields)
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "header"} | {"lineSep": "\n"}
    df = _records(spark, path).select(F.from_csv("record", columns, options).alias("fields")).select("fields.*")
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in strings else F.col(c) for c in df.columns])


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write a small report as one headed CSV file, replacing earlier output."""
    df.coalesce(1).write.mode("overwrite").options(
        header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(path)
