"""Exchange many small entries between tasks as a few packed rows.

Word windows are as many as words, so a table row for each would cost several
times its content. Tasks pack their entries by bucket, one binary value per
column and bucket, Spark shuffles these rows, and the receiving task unpacks a
bucket at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def pack(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per distinct bucket, with the raw values of its entries in each column."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    first = np.flatnonzero(np.diff(bucket, prepend=bucket[:1] - 1))
    bounds = np.append(first, len(bucket))
    arrays = [pa.array(bucket[first].astype(np.int64))]
    for values in columns.values():
        offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
        arrays.append(pa.Array.from_buffers(pa.binary(), len(first), [None, offsets, pa.py_buffer(np.ascontiguousarray(values[order]))]))
    return pa.RecordBatch.from_arrays(arrays, ["bucket", *columns])


def unpack(batches: Iterator[pa.RecordBatch], types: dict[str, type]) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """The entries of each bucket. Rows of a bucket stand together but may be cut by batches."""
    bucket, held = None, []

    def joined() -> dict[str, np.ndarray]:
        return {name: np.frombuffer(b"".join(row[k] for row in held), kind) for k, (name, kind) in enumerate(types.items())}

    for batch in batches:
        for row in zip(*(batch.column(name).to_pylist() for name in ("bucket", *types))):
            if held and row[0] != bucket:
                yield bucket, joined()
                held = []
            bucket = row[0]
            held.append(row[1:])
    if held:
        yield bucket, joined()
