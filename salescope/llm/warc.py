"""Web archives (WARC) with a two-level capture index.

Captures are written as compressed WARC records; of equal payloads only one is
stored, and the others are revisit records that name it. The index holds one
line per capture, sorted by a key that begins with the reversed host name, in
compressed blocks. A sparse directory keeps each block's first key. A lookup
searches the directory, reads one block by its range, searches that, and then
reads the record by its range.
"""

from __future__ import annotations

import base64
import bisect
import datetime
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.tables import Workspace, with_row_number

LEAST_SHARED_BYTES = 1000
BLOCK_LINES = 3000
READ_AHEAD_BYTES = 1 << 20

_URL = re.compile(r"(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(:\d+)?([^#]*)")


def url_key(url: str | None) -> str:
    """The URL with its host reversed and first, so that the pages of a domain sort together; ``-`` for null."""
    if url is None:
        return "-"
    match = _URL.match(url)
    key = url if not match else ",".join(reversed(match[1].lower().split("."))) + (match[2] or "") + ")" + (match[3] or "/")
    return re.sub(r"\s", lambda space: f"%{ord(space[0]):02X}", key)


def _entry(url: str | None, row: int) -> str:
    """What an index line begins with: unique for each capture, and sorted like the index."""
    return f"{url_key(url)} {row:019d}"


def _record(row: dict, captured: str) -> bytes:
    """One WARC record as a gzip member of its own."""
    payload = (row["html"] or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = row["first"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http if revisit else http + payload
    head = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:capture:{row['row']}>"), ("WARC-Date", captured)]
    if row["url"] is not None:
        head.append(("WARC-Target-URI", re.sub(r"\s", lambda space: f"%{ord(space[0]):02X}", row["url"])))
    if revisit:
        head += [("WARC-Refers-To", f"<urn:capture:{row['first']}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head += [("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    return gzip.compress(text.encode() + body + b"\r\n\r\n", 4, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC headers, the HTTP headers and the payload of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def _rows(columns: list[str], rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"row": pa.int64(), "position": pa.int64(), "size": pa.int64(), "payload_bytes": pa.int64(), "first": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(v, kinds.get(c, pa.string())) for c, v in zip(columns, zip(*rows))], columns)


def _write_records(folder: str, captured: str):
    """Write one archive per task. A repeated task writes one of its own; only listed records count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, out = f"{root}/pages-{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for begin in range(0, batch.num_rows, 200):
                listed = []
                for row in batch.slice(begin, 200).to_pylist():
                    out = out or store.open_output_stream(name, compression=None)
                    record = _record(row, captured)
                    listed.append((_entry(row["url"], row["row"]), name, out.tell(), len(record)))
                    out.write(record)
                yield _rows(["entry", "file", "position", "size"], listed)
        if out:
            out.close()

    return run


def _write_index(folder: str):
    """Write sorted lines in compressed blocks, and a directory with each block's first entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/index-{uuid.uuid4().hex}"
        out, lines, directory = None, [], []

        def flush() -> None:
            block = gzip.compress("\n".join(lines).encode(), 4, mtime=0)
            directory.append([lines[0][: lines[0].index(" {")], out.tell(), len(block)])
            out.write(block)
            lines.clear()

        for batch in batches:
            for row in batch.to_pylist():
                out = out or store.open_output_stream(f"{name}.gz", compression=None)
                lines.append(row["entry"] + " " + json.dumps({k: row[k] for k in ("file", "position", "size")}))
                if len(lines) == BLOCK_LINES:
                    flush()
        if lines:
            flush()
        if out:
            out.close()
            with store.open_output_stream(f"{name}.directory") as listing:
                listing.write("\n".join(map(json.dumps, directory)).encode())
            yield _rows(["entry", "file"], [(directory[0][0], name)])

    return run


def _lookup(folder: str, parts):
    """Find sorted entries: which part, which block, which line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        firsts, names = parts.value
        part = block = None
        for batch in batches:
            found = []
            for row, entry in zip(batch.column("row").to_pylist(), batch.column("entry").to_pylist()):
                at = bisect.bisect_right(firsts, entry) - 1
                if at < 0:
                    continue
                if part != at:
                    with store.open_input_file(f"{names[at]}.directory") as file:
                        directory = list(map(json.loads, file.read().decode().split("\n")))
                    part, block = at, None
                place = bisect.bisect_right(directory, entry, key=lambda line: line[0]) - 1
                if place < 0:
                    continue
                if block != place:
                    with store.open_input_file(f"{names[at]}.gz") as file:
                        file.seek(directory[place][1])
                        lines = gzip.decompress(file.read(directory[place][2])).decode().split("\n")
                    block = place
                line = bisect.bisect_left(lines, entry + " ")
                if line < len(lines) and lines[line].startswith(entry + " "):
                    target = json.loads(lines[line][len(entry) + 1 :])
                    found.append((row, target["file"], target["position"], target["size"]))
            if found:
                yield _rows(["row", "file", "position", "size"], found)

    return run


def _fetch(folder: str):
    """Read records by range; neighbours in an archive share one read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        name, file, data, begin = None, None, b"", 0
        for batch in batches:
            for some in range(0, batch.num_rows, 200):
                out = []
                for row in batch.slice(some, 200).to_pylist():
                    if name != row["file"]:
                        if file:
                            file.close()
                        name, file, data = row["file"], store.open_input_file(row["file"]), b""
                    at, size = row["position"], row["size"]
                    if not begin <= at <= at + size <= begin + len(data):
                        file.seek(at)
                        begin, data = at, file.read(max(size, READ_AHEAD_BYTES))
                    fields, http, payload = parse_record(data[at - begin : at - begin + size])
                    revisit = fields["WARC-Type"] == "revisit"
                    first = int(fields["WARC-Refers-To"][13:-1]) if revisit else None
                    out.append((row["row"], fields["WARC-Type"], first, int(http["Content-Length"]) if revisit else len(payload),
                                base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex() if revisit else hashlib.sha1(payload).hexdigest(),
                                None if revisit else payload.decode()))
                yield _rows(["row", "record_type", "first", "payload_bytes", "payload_digest", "html"], out)
        if file:
            file.close()

    return run


@dataclass
class Archive:
    """Written archives: ``parts`` has the first entry and the name of each part of the index."""

    folder: str
    parts: list[tuple[str, str]]


def write_archive(pages: DataFrame, captured: datetime.datetime | None = None) -> Archive:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) and index them.

    A null ``html`` is an empty payload, a null ``url`` gives a record without
    a target. Of payloads of 1000 bytes or more that are equal, the one with
    the largest ``page_id`` (of repeated ids, the last one read) is stored.
    No rows give no files. The parts' first entries are collected: one for
    each task that writes the index.
    """
    space = Workspace(pages.sparkSession, "warc")
    folder = space.path if "://" in space.path or ":" not in space.path else space.path.replace(":", "://", 1)
    captured_at = (captured or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    source = with_row_number(pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")), "row")
    large = source.where(F.octet_length("html") >= LEAST_SHARED_BYTES).select("row", "page_id", F.sha2("html", 256).alias("digest"))
    large = space.save(large, "payloads")
    stored = space.save(large.groupBy("digest").agg(F.max(F.struct("page_id", "row"))["row"].alias("first"), F.count("*").alias("n")).where("n > 1"), "stored")
    revisits = large.join(stored, "digest").where("row <> first").select("row", "first")
    records = source.join(revisits, "row", "left").select("row", "url", "html", "first")
    entries = space.save(records.mapInArrow(_write_records(folder, captured_at), "entry string, file string, position long, size long"), "records")
    index = entries.repartitionByRange("entry").sortWithinPartitions("entry").mapInArrow(_write_index(folder), "entry string, file string")
    return Archive(folder, sorted((r["entry"], r["file"]) for r in space.save(index, "index").collect()))


def read_archive(archive: Archive, captures: DataFrame) -> DataFrame:
    """Look captures up and read their records.

    ``captures`` has ``row`` (the row's number in the written table) and
    ``url``. Returns ``row``, ``record_type``, ``first`` (the row whose record
    a revisit names), ``payload_bytes``, ``payload_digest`` (SHA-1) and
    ``html`` (null for revisits). Captures that the archive lacks give no row.
    """
    parts = captures.sparkSession.sparkContext.broadcast(([e for e, _ in archive.parts], [n for _, n in archive.parts]))
    wanted = captures.mapInArrow(_entries, "row long, entry string").repartitionByRange("entry").sortWithinPartitions("entry")
    found = wanted.mapInArrow(_lookup(archive.folder, parts), "row long, file string, position long, size long")
    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # small rows, much work: not to be coalesced
    ordered = found.repartitionByRange(tasks, "file", "position").sortWithinPartitions("file", "position")
    return ordered.mapInArrow(_fetch(archive.folder), "row long, record_type string, first long, payload_bytes long, payload_digest string, html string")


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("row").to_pylist()
        if rows:
            yield _rows(["row", "entry"], [(r, _entry(u, r)) for r, u in zip(rows, batch.column("url").to_pylist())])
