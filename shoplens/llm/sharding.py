"""Assign records to weighted shards by rendezvous hashing of a stable key.

Every shard draws a number for a record from a hash of the record's key and the shard's
name, and the shard with the best draw takes it.  A draw does not depend on the other
shards, so a new shard only takes records, each of the old ones keeps the rest, and a shard
that goes leaves the others' records where they are.  A shard's share of the records follows its
weight.

A null key is a key like any other.  Records with one key share a shard.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that a shard's records are numbered in, so that no task sorts a whole shard.
PARTS = 256


def rendezvous(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a key, given each shard's weight (above zero)."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError("at least one shard is needed, and every weight must be above zero")

    def draw(shard: int, weight: float) -> Column:
        # 53 bits of the hash as a number strictly between 0 and 1.
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / float(1 << 53)
        return F.struct((-F.log(unit) / weight).alias("wait"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*(draw(s, float(w)) for s, w in weights.items()))).getField("shard")


def number_slots(records: DataFrame, shard: str, key: str, slot: str = "slot") -> DataFrame:
    """``records`` with a gapless number from 0 within each shard.

    Records are numbered in ``PARTS`` parts a shard, by the key's hash, each shifted by the
    size of those before it.
    """
    part, first = "_part", "_first"
    while part in records.columns or first in records.columns:
        part, first = part + "_", first + "_"
    spread = records.withColumn(part, F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int"))
    before = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = spread.groupBy(shard, part).agg(F.count("*").alias(first)).select(
        shard, part, F.coalesce(F.sum(first).over(before), F.lit(0)).alias(first))
    within = Window.partitionBy(shard, part).orderBy(key)
    numbered = spread.withColumn(slot, F.row_number().over(within) - 1)
    # At most PARTS rows a shard, whatever the number of records.
    return numbered.join(F.broadcast(starts), [shard, part]).select(
        *records.columns, (F.col(slot) + F.col(first)).alias(slot))
