"""Small helpers for functions that run over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

_LEAST_ROWS = 1


def bounded(batches: Iterable[pa.RecordBatch], most_bytes: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most_bytes``, so batches of long texts stay small."""
    for batch in batches:
        step = max(_LEAST_ROWS, batch.num_rows * most_bytes // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text, nulls as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]
