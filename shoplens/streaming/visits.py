"""Visits on the ad-click stream: runs of one user's clicks with no more than 30 idle minutes between them.

Spark's state store holds each user's visits.  A click extends the visit it is near to, joins two into one or starts a new
one, however late it arrives.  A visit is over once the user has a later one, or once the newest click of all
users is past its idle time: then a timer in event time fires.  No click is dropped for being late.  Users who share a slot
share its timers and the list of visits still going on, while each one's visits are read and written on their own.

Each micro-batch writes the visits that it changed to the visit table, and publishes those that are over to the serving
store.  One that a late click changes is published again, and one that has been joined to an earlier visit is set
to no clicks.  A replayed micro-batch writes identical rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from shoplens.operators import ads
from shoplens.session import rocksdb_state, shuffle_partitions, state_partitions
from shoplens.sources.serving import ServingStore
from shoplens.streaming.combine import larger, unpacked
from shoplens.streaming.tables import BatchTable

IDLE_MS = 30 * 60_000
VISITS_HASH = "ad_visits"
#: Users are spread over so many slots.  A call to the state store costs far more than the few visits it reads or writes.
_SLOTS = 1 << 12

VISIT_SCHEMA = StructType([
    StructField("user_id", StringType(), True),
    StructField("started", LongType(), True),
    StructField("ended", LongType(), True),
    StructField("clicks", LongType(), True),
    StructField("ads", LongType(), True),
    StructField("over", BooleanType(), True),
])

#: (started, ended, clicks, ads clicked)
Visit = tuple[int, int, int, frozenset]


def joined(visits: Iterable[Visit], idle_ms: int) -> list[Visit]:
    """Visits in order of time, those made one that are no more than ``idle_ms`` apart."""
    out: list[Visit] = []
    for visit in sorted(visits, key=lambda v: v[:2]):
        if out and visit[0] - out[-1][1] <= idle_ms:
            last = out.pop()
            visit = last[0], max(last[1], visit[1]), last[2] + visit[2], last[3] | visit[3]
        out.append(visit)
    return out


def _packed(visits: Iterable[Visit]) -> str:
    return json.dumps([(*v[:3], list(v[3])) for v in visits])


def _visits(packed: str) -> list[Visit]:
    return [(started, ended, clicks, frozenset(ads)) for started, ended, clicks, ads in json.loads(packed)]


class UserVisits(StatefulProcessor):
    """The visits of a slot's users."""

    def __init__(self, idle_ms: int):
        self.idle_ms = idle_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.visits = handle.getMapState("visits", "user_id string", "visits string")
        # {user: their last visit, as it leaves the state once it is over}, as JSON.
        self.going_on = handle.getValueState("going_on", "visits string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new: dict[str, list[Visit]] = {}
        for r in rows:
            new.setdefault(r.user_id, []).extend(_visits(r.visits))
        last = {}
        for user, visits in new.items():
            stored = self.visits.getValue((user,))
            before = _visits(stored[0]) if stored else []
            now = joined([*before, *visits], self.idle_ms)
            self.visits.updateValue((user,), (_packed(now),))
            if before[-1:] != now[-1:]:
                last[user] = self._change(now[-1], True)
            starts = {v[0] for v in now}
            changes = [self._change(v, v != now[-1]) for v in set(now) - set(before) | set(before[-1:]) & set(now[:-1])]
            changes += [self._change((started, ended, 0, frozenset()), True) for started, ended, *_ in before if started not in starts]
            if changes:
                yield Row(user_id=user, changes=json.dumps(changes))
        if last:
            self._wait_for(self._going_on() | last)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        # The other visits whose time is up end with the one that the timer was set for.
        until = max(expiredTimerInfo.getExpiryTimeInMs(), timerValues.getCurrentWatermarkInMs() - 1) - self.idle_ms
        going_on = self._going_on()
        over = {user: visit for user, visit in going_on.items() if visit["ended"] <= until}
        if over:
            self._wait_for({user: visit for user, visit in going_on.items() if user not in over})
        for user, visit in over.items():
            yield Row(user_id=user, changes=json.dumps([visit]))

    def _going_on(self) -> dict[str, dict]:
        stored = self.going_on.get()
        return json.loads(stored[0]) if stored else {}

    def _wait_for(self, going_on: dict[str, dict]) -> None:
        """Keeps the visits that are going on, and sets a timer for the first that may end."""
        self.going_on.update((json.dumps(going_on),))
        if going_on:
            self.handle.registerTimer(min(visit["ended"] for visit in going_on.values()) + self.idle_ms)

    def close(self) -> None:
        pass

    @staticmethod
    def _change(visit: Visit, over: bool) -> dict:
        return {"started": visit[0], "ended": visit[1], "clicks": visit[2], "ads": len(visit[3]), "over": over}


def _parts_of_visits(idle_ms: int):
    """Clicks made into visits as far as many of them tell, so that a user sends few rows to their task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in larger(batches):
            by_user: dict[str, list[Visit]] = {}
            for user, ts, ad in zip(*(c.to_pylist() for c in table.columns), strict=True):
                by_user.setdefault(user, []).append((ts, ts, 1, frozenset((ad,))))
            packed = [_packed(joined(clicks, idle_ms)) for clicks in by_user.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(by_user), pa.string()), pa.array(packed, pa.string())], names=["user_id", "visits"])

    return run


class LiveVisits:
    """Visit table, serving store and checkpoint of one such stream under ``root``."""

    def __init__(self, spark: SparkSession, root: str, idle_ms: int = IDLE_MS, store=None, slots: int = _SLOTS):
        """``slots`` must stay the same for a checkpoint."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.idle_ms = idle_ms
        self.slots = slots
        self.checkpoint = f"{self.root}/checkpoint"
        self.visits = BatchTable(spark, f"{self.root}/visits", VISIT_SCHEMA, ["user_id", "started"])
        self.store = store if store is not None else ServingStore(spark, f"{self.root}/serving")

    def changes(self, raw: DataFrame) -> DataFrame:
        """The visits that each micro-batch changes."""
        clicks = ads.valid_clicks(raw).where("ts is not null")
        # A click dated after its own arrival moves no clock, or visits still going on would be taken for over.
        clock = F.when(F.col("ts") <= F.unix_millis("arrival_ts"), F.timestamp_millis("ts"))
        parts = clicks.withColumn("clock", clock).withWatermark("clock", "0 seconds").select("user_id", "ts", "ads_id").mapInArrow(
            _parts_of_visits(self.idle_ms), "user_id string, visits string")
        slotted = parts.withColumn("slot", F.pmod(F.xxhash64("user_id"), F.lit(self.slots)))
        changed = slotted.groupBy("slot").transformWithState(UserVisits(self.idle_ms), "user_id string, changes string", "Update", "EventTime")
        return unpacked(changed, "changes", StructType(VISIT_SCHEMA.fields[1:]))

    def publish(self, changed: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's visits, and serve those that are over."""
        # A visit can change and end in one micro-batch.
        changed = changed.groupBy("user_id", "started").agg(F.max_by(F.struct("ended", "clicks", "ads", "over"), "over").alias("v")).select(
            "user_id", "started", "v.*").persist()
        try:
            self.visits.append(changed, batch_id)
            value = F.to_json(F.struct("ended", "clicks", "ads"))
            self.store.upsert(changed.where("over").select(
                F.lit(VISITS_HASH).alias("hash_key"), F.concat_ws(":", "user_id", "started").alias("field"), value.alias("value")), batch_id)
        finally:
            changed.unpersist()

    def start(self, raw: DataFrame, available_now: bool = True, processing_time: str = "5 seconds",
              partitions: int | None = None) -> StreamingQuery:
        """Start the stream; by default read what is available and stop."""
        writer = self.changes(raw).writeStream.outputMode("update").option("checkpointLocation", self.checkpoint).foreachBatch(self.publish)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        with shuffle_partitions(self.spark, state_partitions(self.spark, partitions)), rocksdb_state(self.spark):
            return writer.start()

    def all_visits(self) -> DataFrame:
        """Every visit so far, those still going on with what they hold now: ``user_id, started, ended, clicks, ads``."""
        return self.visits.latest().where("clicks > 0").drop("over")

    def served_visits(self) -> DataFrame:
        """The visits published as over, by ``<user>:<start>``."""
        return self.store.hash_entries(VISITS_HASH)
