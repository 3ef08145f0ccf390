"""Reading text columns of Arrow batches inside tasks, as UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def texts(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    """The column's strings as UTF-8 bytes; null stays ``None``."""
    return column.cast(pa.large_binary()).to_pylist()


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most_bytes`` of the column's text, one row at least.

    Spark bounds batches by rows only; with long texts that leaves their memory open.
    """
    for batch in batches:
        begin, held = 0, 0
        for row, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            if held and held + (size or 0) > most_bytes:
                yield batch.slice(begin, row - begin)
                begin, held = row, 0
            held += size or 0
        if begin < batch.num_rows:
            yield batch.slice(begin)
