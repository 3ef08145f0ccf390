"""A key-value serving store kept as a versioned table of hash entries.

Entries are ``(hash_key, field, value)`` like a hash-based key-value store:
``hash_key`` names a hash (or a set, whose members have no value) and
``field`` a slot in it.  Every write appends the entries of one micro-batch
under that batch's id; the current store is the value of the newest batch
for each (hash_key, field).  Writers always send absolute values, so a
replayed batch writes identical rows and changes nothing, and no existing
file is ever rewritten.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplens import schemas
from shoplens.session import path_exists
from shoplens.streaming.tables import BatchTable

_ENTRY = StructType([*schemas.SERVING_ENTRY.fields, StructField("repair", LongType(), True)])


class ServingStore:
    """Upsert-only hash entries under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._batches = BatchTable(spark, f"{self.root}/batches", _ENTRY, ["hash_key", "field"])

    def upsert(self, entries: DataFrame, batch_id: int) -> None:
        """Set every given (hash_key, field) to its value as of ``batch_id``."""
        self._batches.append(entries.withColumn("repair", F.lit(0)), batch_id)

    def repair(self, entries: DataFrame) -> None:
        """Replace values written so far; batches after the newest one then replace these."""
        newest = max((last for _, last, _ in self._batches.segments()), default=-1)
        entries.select(
            "hash_key", "field", "value", F.lit(time.time_ns()).alias("repair"), F.lit(newest).cast("long").alias("batch_id")
        ).write.mode("append").parquet(f"{self.root}/repairs")

    def current(self) -> DataFrame:
        """The store now: the newest value of every (hash_key, field)."""
        history = self._batches.history()
        if path_exists(self.spark, f"{self.root}/repairs"):
            history = history.unionByName(self.spark.read.schema(history.schema).parquet(f"{self.root}/repairs"))
        return history.groupBy("hash_key", "field").agg(F.max_by("value", F.struct("batch_id", "repair")).alias("value"))

    def hash_entries(self, hash_key: str) -> DataFrame:
        """The current fields of one hash (or members of one set)."""
        return self.current().where(F.col("hash_key") == hash_key)


def serving_commands(rows) -> list[tuple]:
    """Key-value commands for serving entries: ``HSET`` for a value, ``SADD`` for a set member.

    ``rows`` are (hash_key, field, value) tuples or rows; values are absolute,
    so sending the same commands twice leaves the store unchanged.
    """
    commands = []
    for hash_key, field, value in rows:
        if value is None:
            commands.append(("SADD", hash_key, field))
        else:
            commands.append(("HSET", hash_key, field, value))
    return commands


class RedisServing:
    """Upserts serving entries into Redis from the executors, one connection per partition.

    Needs the ``redis`` client package on the executors; the batch id is
    not needed since every write is an absolute value.
    """

    def __init__(self, host: str, port: int = 6379, db: int = 0, pipeline_size: int = 500):
        self.host, self.port, self.db, self.pipeline_size = host, port, db, pipeline_size

    def upsert(self, entries: DataFrame, batch_id: int) -> None:
        host, port, db, size = self.host, self.port, self.db, self.pipeline_size

        def send(partition):
            import redis

            client = redis.Redis(host=host, port=port, db=db)
            try:
                pipe = client.pipeline(transaction=False)
                pending = 0
                for command in serving_commands((r.hash_key, r.field, r.value) for r in partition):
                    if command[0] == "SADD":
                        pipe.sadd(command[1], command[2])
                    else:
                        pipe.hset(command[1], command[2], command[3])
                    pending += 1
                    if pending >= size:
                        pipe.execute()
                        pending = 0
                if pending:
                    pipe.execute()
            finally:
                client.close()

        entries.select("hash_key", "field", "value").foreachPartition(send)
