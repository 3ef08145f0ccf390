"""Character recoding of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode_characters(text: Column, source: str, target: str) -> Column:
    """Replace each character of ``source`` by the one at the same place in ``target``.

    The mapping is literal and simultaneous (no character is mapped twice and
    nothing is a pattern).  Both strings must have the same number of code
    points, because ``translate`` would delete unmatched characters.
    """
    if len(source) != len(target):
        raise ValueError("source and target characters must have equal length")
    if len(set(source)) != len(source):
        raise ValueError("a source character may be mapped only once")
    return F.translate(text, source, target)
