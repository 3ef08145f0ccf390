"""The click-fraud stream: filter by the blacklist, count, and grow the blacklist.

Messages fall into 5-second arrival batches (by ``arrival_ts``).  A batch
drops clicks of users listed before it, adds the rest to per (day, user,
ad) counters, then lists every user who has a counter at the threshold.

Spark's state store holds, for each user, the listing and the counted clicks per (day, ad, arrival batch).  More
clicks can only move a listing to an earlier batch, so the listing is the earliest found so far, and clicks that
arrived after it are dropped from the state.  A user's state is therefore bounded by the threshold for each ad and day.
Users who share a slot are read and written together.
Results are exact whatever the micro-batch boundaries and however late a message is read.

Only counters and listings that changed leave the state.  Each micro-batch writes their absolute values to

* per-day counter hashes (field ``<user>_<ad>``) and the ``blacklist`` set in the serving store,
* the counter and ban tables the reports read.

A replayed micro-batch starts from the same state and writes identical rows.

The list of users blocked by hand is a stream of its own, read along with the messages.  A user on it before any click was
counted has none counted; for one added later, clicks that arrive after the newest one counted so far are dropped.

:meth:`ClickFraudStream.start_filter` passes on the messages of users who are not listed.  A slow topic partition may
move a listing to an earlier batch afterwards, so they are checked again when read.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from shoplens.operators import ads, fraud
from shoplens.session import rocksdb_state, shuffle_partitions, state_partitions
from shoplens.sources.serving import ServingStore
from shoplens.streaming.combine import larger, unpacked
from shoplens.streaming.tables import BatchTable

COUNTER_SCHEMA = StructType([
    StructField("day", StringType(), True),
    StructField("user_id", StringType(), True),
    StructField("ads_id", StringType(), True),
    StructField("clicks", LongType(), True),
])
ACCEPTED_SCHEMA = StructType([
    StructField("kafka_partition", IntegerType(), True),
    StructField("kafka_offset", LongType(), True),
    StructField("batch", LongType(), True),
    StructField("day", StringType(), True),
    StructField("user_id", StringType(), True),
    StructField("ads_id", StringType(), True),
])
BAN_SCHEMA = StructType([
    StructField("user_id", StringType(), True),
    StructField("ban_batch", LongType(), True),
    StructField("from_start", BooleanType(), True),
])
#: What leaves the state: a changed counter, or (``from_start`` set) a changed listing.
_CHANGE = StructType([f for f in (*COUNTER_SCHEMA.fields, *BAN_SCHEMA.fields) if f.name != "user_id"])

_NEVER = float("inf")
_FROM_START = -1
#: Users are spread over so many slots, each with one state.  A slot costs some milliseconds in every micro-batch that has clicks for
#: it, mostly for calls to the store, while its users' clicks are read and written in far less.
_SLOTS = 1 << 16


def _as_json(values: pa.Array) -> pa.Array:
    """Each value as JSON; only different ones are converted."""
    coded = values.dictionary_encode("encode")
    return pa.array([json.dumps(v) for v in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)


def _by_user(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each user of many clicks: ``[day, ad, arrival batch, clicks]`` of each different one, as JSON."""
    for table in larger(batches):
        counts = table.group_by(table.column_names).aggregate([([], "count_all")]).sort_by("user_id")
        for part in counts.combine_chunks().to_batches():
            clicks = pc.binary_join_element_wise(
                _as_json(part["day"]), _as_json(part["ads_id"]), part["batch"].cast(pa.string()), part["count_all"].cast(pa.string()), ",")
            users = pc.run_end_encode(part["user_id"].cast(pa.string()))
            of_user = pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), users.run_ends]), clicks)
            packed = pc.binary_join_element_wise("[[", pc.binary_join(of_user, "],["), "]]", "")
            yield pa.RecordBatch.from_arrays([users.values, packed], names=["user_id", "clicks"])


class UserClicks(StatefulProcessor):
    """Counts the clicks of a slot's users, each up to the batch that gets them listed."""

    def __init__(self, threshold: int):
        self.threshold = threshold

    def init(self, handle) -> None:
        # {user: the last arrival batch whose clicks count}, as JSON; -1 for a user listed from the start.
        self.listings = handle.getValueState("listings", "last string")
        # {user: clicks per (day, ad, arrival batch)}, as JSON, a month at a time.
        self.months = handle.getMapState("months", "month string", "clicks string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new: dict[str, dict[str, list]] = {}
        by_hand = set()
        for r in rows:
            months = new.setdefault(r.user_id, {})
            if r.clicks is None:
                by_hand.add(r.user_id)
                continue
            for click in json.loads(r.clicks):
                click[0] = day = click[0] or ""
                months.setdefault(day[:7], []).append(click)
        known = self.listings.get()
        listings = json.loads(known[0]) if known else {}
        before = dict(listings)
        stored = {month: self._stored(month) for month in {m for months in new.values() for m in months}}
        changed: set[str] = set()
        for user, months in new.items():
            if user in by_hand or user in listings or self._may_cross(user, months, stored):
                changes = self._count(user, months, user in by_hand, listings, stored, changed)
            else:
                changes = self._add(user, months, stored)
                changed.update(months)
            if changes:
                yield Row(user_id=user, changes=json.dumps(changes))
        if listings != before:
            self.listings.update((json.dumps(listings),))
        for month in changed:
            self.months.updateValue((month,), (json.dumps(stored[month]),))

    def _stored(self, month: str) -> dict[str, list]:
        value = self.months.getValue((month,))
        return json.loads(value[0]) if value else {}

    def _may_cross(self, user: str, new: dict[str, list], stored: dict[str, dict[str, list]]) -> bool:
        """Whether the user has as many clicks in a month as one counter needs."""
        return any(sum(c[3] for c in clicks) + sum(c[3] for c in stored[month].get(user, ())) >= self.threshold
                   for month, clicks in new.items())

    @staticmethod
    def _add(user: str, new: dict[str, list], stored: dict[str, dict[str, list]]) -> list[dict]:
        """Adds the ``new`` clicks of a user who stays unlisted to ``stored``, and tells the counters that changed."""
        changes = []
        for month, clicks in new.items():
            totals: dict[tuple, int] = {}
            for day, ad, _, n in clicks:
                totals[day, ad] = totals.get((day, ad), 0) + n
            held = stored[month].setdefault(user, [])
            for day, ad, _, n in held:
                if (day, ad) in totals:
                    totals[day, ad] += n
            held += clicks
            changes += [{"day": day or None, "ads_id": ad, "clicks": n} for (day, ad), n in totals.items()]
        return changes

    def _count(self, user: str, new: dict[str, list], by_hand: bool, listings: dict[str, int],
               stored: dict[str, dict[str, list]], changed: set[str]) -> list[dict]:
        """Counts one user's ``new`` clicks into ``listings`` and ``stored``, and tells what changed."""
        before = last = listings.get(user, _NEVER)
        if by_hand and last == _NEVER:
            self._read_all(stored)
            last = max((batch for users in stored.values() for _, _, batch, _ in users.get(user, ())), default=_FROM_START)
        held = {month: self._clicks(stored[month].get(user, ())) for month in new} if last >= 0 else {}
        counts = {month: held[month] + self._until(last, self._clicks(new[month])) for month in held}
        last = min([last, *map(self._crossed, counts.values())])
        changes = []
        if last < before:
            listings[user] = last
            # Clicks of other months after the listing no longer count.
            self._read_all(stored)
            for month, users in stored.items():
                if month not in held and user in users:
                    held[month] = counts[month] = self._clicks(users[user])
            changes.append({"ban_batch": last if last >= 0 else None, "from_start": last < 0})
        for month, clicks in counts.items():
            left = self._until(last, clicks)
            if left != held[month]:
                stored[month][user] = [(*click, n) for click, n in left.items()]
                changed.add(month)
                old, now = self._totals(held[month]), self._totals(left)
                for day, ad in old.keys() | now.keys():
                    if old[day, ad] != now[day, ad]:
                        changes.append({"day": day or None, "ads_id": ad, "clicks": now[day, ad]})
        return changes

    def _read_all(self, stored: dict[str, dict[str, list]]) -> None:
        """Adds the months that are not in ``stored`` yet."""
        for (month,), (clicks,) in list(self.months.iterator()):
            if month not in stored:
                stored[month] = json.loads(clicks)

    def close(self) -> None:
        pass

    @staticmethod
    def _clicks(stored: Iterable) -> Counter:
        """{(day, ad, arrival batch): clicks} of one user and month."""
        clicks: Counter = Counter()
        for day, ad, batch, n in stored:
            clicks[day, ad, batch] += n
        return clicks

    @staticmethod
    def _until(last: float, clicks: Counter) -> Counter:
        return Counter({k: n for k, n in clicks.items() if k[2] <= last})

    @staticmethod
    def _totals(clicks: Counter) -> Counter:
        totals: Counter = Counter()
        for (day, ad, _), n in clicks.items():
            totals[day, ad] += n
        return totals

    def _crossed(self, clicks: Counter) -> float:
        """The first batch with which a counter reaches the threshold."""
        if clicks.total() < self.threshold:
            return _NEVER
        totals: Counter = Counter()
        for day, ad, batch in sorted(clicks, key=lambda k: k[2]):
            totals[day, ad] += clicks[day, ad, batch]
            if totals[day, ad] >= self.threshold:
                return batch
        return _NEVER


class ClickFraudStream:
    """Serving store, result tables and checkpoints of one fraud stream under ``root``."""

    def __init__(self, spark: SparkSession, root: str, blocked: DataFrame | None = None,
                 threshold: int = fraud.DEFAULT_THRESHOLD, store=None, slots: int = _SLOTS):
        """``blocked`` streams the ``user_id`` of users blocked by hand.

        ``store`` receives the serving entries (a :class:`ServingStore` under ``root`` by default).  ``slots`` must stay the
        same for a checkpoint.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.blocked = blocked
        self.threshold = threshold
        self.slots = slots
        self.checkpoint = f"{self.root}/checkpoint"
        self.counters = BatchTable(spark, f"{self.root}/counters", COUNTER_SCHEMA, ["day", "user_id", "ads_id"], by_day=True)
        self.bans = BatchTable(spark, f"{self.root}/bans", BAN_SCHEMA, ["user_id"])
        self.accepted = BatchTable(spark, f"{self.root}/accepted", ACCEPTED_SCHEMA,
                                   ["kafka_partition", "kafka_offset"], merge=lambda rows: rows)
        self.store = store if store is not None else ServingStore(spark, f"{self.root}/serving")

    def changes(self, raw: DataFrame) -> DataFrame:
        """The counters and listings that each micro-batch changes."""
        rows = fraud.with_arrival_batch(ads.valid_clicks(raw)).select(
            "user_id", "day", "ads_id", F.coalesce("batch", F.lit(0)).alias("batch")).mapInArrow(_by_user, "user_id string, clicks string")
        if self.blocked is not None:
            rows = rows.unionByName(self.blocked.select("user_id").where("user_id is not null"), allowMissingColumns=True)
        slotted = rows.withColumn("slot", F.pmod(F.xxhash64("user_id"), F.lit(self.slots)))
        changed = slotted.groupBy("slot").transformWithState(UserClicks(self.threshold), "user_id string, changes string", "Update", "None")
        return unpacked(changed, "changes", _CHANGE)

    def publish(self, changed: DataFrame, batch_id: int) -> None:
        """Write what one micro-batch changed."""
        changed = changed.persist()
        try:
            listed = changed.where("from_start is not null").select(*BAN_SCHEMA.fieldNames())
            counters = changed.where("from_start is null").select(*COUNTER_SCHEMA.fieldNames())
            self.bans.append(listed, batch_id)
            self.counters.append(counters, batch_id)
            self.store.upsert(fraud.fraud_state_entries(counters, listed), batch_id)
        finally:
            changed.unpersist()

    def let_through(self, raw: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's messages without those of users listed before them."""
        clicks = fraud.with_arrival_batch(ads.valid_clicks(raw))
        self.accepted.append(fraud.accepted_clicks(clicks, self.bans.latest()), batch_id)

    def start(self, raw: DataFrame, available_now: bool = True,
              processing_time: str = "5 seconds", query_name: str | None = None,
              partitions: int | None = None) -> StreamingQuery:
        """Start counting and listing; ``partitions`` sizes the state of a new checkpoint (one per core by default)."""
        writer = self.changes(raw).writeStream.outputMode("update").option("checkpointLocation", self.checkpoint).foreachBatch(self.publish)
        return self._start(writer, available_now, processing_time, query_name, partitions)

    def start_filter(self, raw: DataFrame, available_now: bool = True, processing_time: str = "5 seconds") -> StreamingQuery:
        """Start passing on the messages of users who are not listed; the blacklist is read anew for each micro-batch."""
        writer = raw.writeStream.option("checkpointLocation", f"{self.root}/filter-checkpoint").foreachBatch(self.let_through)
        return self._start(writer, available_now, processing_time)

    def _start(self, writer, available_now: bool, processing_time: str, query_name: str | None = None,
               partitions: int | None = None) -> StreamingQuery:
        if query_name:
            writer = writer.queryName(query_name)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        with shuffle_partitions(self.spark, state_partitions(self.spark, partitions)), rocksdb_state(self.spark):
            return writer.start()

    def final_counters(self) -> DataFrame:
        """Counters above zero with ``banned``: ``day, user_id, ads_id, clicks, banned``."""
        banned = self.bans.latest().select("user_id", F.lit(True).alias("banned"))
        return self.counters.latest().where(F.col("clicks") > 0).join(banned, "user_id", "left").select(
            *COUNTER_SCHEMA.fieldNames(), F.coalesce("banned", F.lit(False)).alias("banned"))

    def accepted_messages(self) -> DataFrame:
        """Messages that the blacklist filter lets through, given all listings up to now."""
        return fraud.accepted_clicks(self.accepted.history(), self.bans.latest()).select(*ACCEPTED_SCHEMA.fieldNames())

    def blacklist(self) -> DataFrame:
        """Listed users with the batch of their listing (null for those listed from the start)."""
        return self.bans.latest().select("user_id", "ban_batch")

    def served_blacklist(self) -> DataFrame:
        """The ``blacklist`` set read back from the serving store: ``user_id``."""
        return self.store.hash_entries(fraud.BLACKLIST_KEY).select(F.col("field").alias("user_id"))

    def served_state(self) -> DataFrame:
        """The serving store: nonzero counters and the blacklist set."""
        current = self.store.current()
        return current.where(F.col("value").isNull() | (F.col("value") != "0"))
