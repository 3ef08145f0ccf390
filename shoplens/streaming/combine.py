"""Adding up and packing rows before they are shuffled to a stream's state.

State is kept in Python one key at a time, where each row and each field costs a conversion of its own.  Streams with many rows
for a key therefore send and receive them packed, as one JSON text for each key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

#: Rows that are packed together.
_PACKED = 1 << 17


def larger(batches: Iterator[pa.RecordBatch], rows: int = _PACKED) -> Iterator[pa.Table]:
    """The batches put together to tables of at least ``rows`` rows, as far as there are that many."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def unpacked(rows: DataFrame, packed: str, schema: StructType) -> DataFrame:
    """The objects of the JSON array in column ``packed``, one row each."""
    objects = F.from_json(packed, ArrayType(schema), {"mode": "FAILFAST"})
    return rows.select(*(c for c in rows.columns if c != packed), F.inline(objects))


def added_up(rows: DataFrame) -> DataFrame:
    """Equal ``rows`` of each batch that a task reads as one row with their number ``n``.

    A very active user then sends few rows to the task that holds their state.  (Spark's own aggregation would keep
    state of its own in a stream.)
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.schema.names
            counts = pa.Table.from_batches([batch]).group_by(keys).aggregate([([], "count_all")])
            yield from counts.select([*keys, "count_all"]).rename_columns([*keys, "n"]).to_batches()

    return rows.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in [*rows.dtypes, ("n", "bigint")]))
