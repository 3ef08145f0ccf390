"""Share a table with all tasks if it is small, and leave it to a shuffle join otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARED_BYTES = 16 << 20


def shared_when_small(table: DataFrame) -> DataFrame:
    """``table``, marked for a broadcast if its values take up to ``SHARED_BYTES`` as text.

    The size is measured, so ``table`` should be one that is cheap to read again.
    """
    held = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(table) if held <= SHARED_BYTES else table
