"""A dashboard for advertisers: clicks, users reached and leading ad of each advertiser and day.

A user counts once for an advertiser and day, so the state must remember who has clicked.  It is kept by (day, advertiser, share of
the users), which spreads even the largest advertiser over the cluster.  After each micro-batch the changed shares are
written as absolute values, those of the changed (day, advertiser)s are added up, and the serving store gets the sums.
Late clicks change their own day, however old.  A replayed micro-batch writes identical rows.

Ads that are not registered, or have no advertiser, belong to the advertiser with an empty name.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery
from pyspark.sql.types import IntegerType, LongType, MapType, StringType, StructField, StructType

from shoplens.operators import ads
from shoplens.session import rocksdb_state, shuffle_partitions, state_partitions
from shoplens.sources.serving import ServingStore
from shoplens.streaming.combine import added_up
from shoplens.streaming.tables import BatchTable

#: Shares of the users of one advertiser and day.
SHARES = 32
ADVERTISERS_HASH_PREFIX = "advertisers_per_day:"

SHARE_SCHEMA = StructType([
    StructField("day", StringType(), True),
    StructField("advertiser", StringType(), True),
    StructField("share", IntegerType(), True),
    StructField("users", LongType(), True),
    StructField("clicks", MapType(StringType(), LongType()), True),
])


class Audience(StatefulProcessor):
    """The users and clicks of one share."""

    def init(self, handle) -> None:
        # Read and added to in one call each; a call for every user would take longer than reading a share.
        self.known = handle.getListState("known", "user_id string")
        self.totals = handle.getValueState("totals", "users bigint, ads_id array<string>, clicks array<bigint>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        users, names, counts = self.totals.get() or (0, [], [])
        clicks = Counter(dict(zip(names, counts, strict=True)))
        met = set()
        for r in rows:
            clicks[r.ads_id] += r.n
            met.add(r.user_id)
        new = met.difference(user for user, in self.known.get())
        if new:
            self.known.appendList([(user,) for user in sorted(new)])
        users += len(new)
        self.totals.update((users, list(clicks), list(clicks.values())))
        yield Row(day=key[0] or None, advertiser=key[1], share=key[2], users=users, clicks=dict(clicks))

    def close(self) -> None:
        pass


class AdvertiserDashboard:
    """Result table, serving store and checkpoint of one such stream under ``root``."""

    def __init__(self, spark: SparkSession, root: str, registered: DataFrame, store=None):
        """``registered`` lists the ads with their ``ads_id``, ``ad_name`` and ``advertiser``."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.registered = registered.select(F.col("ads_id").cast("string").alias("ads_id"), "ad_name", "advertiser")
        self.checkpoint = f"{self.root}/checkpoint"
        self.shares = BatchTable(spark, f"{self.root}/shares", SHARE_SCHEMA, ["day", "advertiser", "share"], by_day=True)
        self.store = store if store is not None else ServingStore(spark, f"{self.root}/serving")

    def changes(self, raw: DataFrame) -> DataFrame:
        """The shares that each micro-batch changes."""
        clicks = ads.valid_clicks(raw).join(self.registered, "ads_id", "left").select(
            F.coalesce("day", F.lit("")).alias("day"), F.coalesce("advertiser", F.lit("")).alias("advertiser"),
            F.pmod(F.xxhash64("user_id"), F.lit(SHARES)).cast("int").alias("share"), "user_id", "ads_id")
        return added_up(clicks).groupBy("day", "advertiser", "share").transformWithState(Audience(), SHARE_SCHEMA, "Update", "None")

    def _report(self, shares: DataFrame) -> DataFrame:
        """``day, advertiser, clicks, users, top_ads_id, top_ad_name`` from all shares of some advertisers and days."""
        by = ["day", "advertiser"]
        users = shares.groupBy(*by).agg(F.sum("users").alias("users"))
        per_ad = shares.select(*by, F.explode("clicks").alias("ads_id", "n")).groupBy(*by, "ads_id").agg(F.sum("n").alias("n"))
        first = F.min(F.struct((-F.col("n")).alias("n"), "ads_id")).alias("first")
        clicks = per_ad.groupBy(*by).agg(F.sum("n").alias("clicks"), first).select(*by, "clicks", F.col("first.ads_id").alias("top_ads_id"))
        same = clicks["day"].eqNullSafe(users["day"]) & (clicks["advertiser"] == users["advertiser"])
        both = clicks.join(users, same).select(clicks["day"], clicks["advertiser"], "clicks", "users", "top_ads_id")
        names = self.registered.select(F.col("ads_id").alias("top_ads_id"), F.col("ad_name").alias("top_ad_name"))
        return both.join(names, "top_ads_id", "left").select(*by, "clicks", "users", "top_ads_id", "top_ad_name")

    def publish(self, changed: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's shares and serve the advertisers and days they belong to."""
        changed = changed.persist()
        try:
            self.shares.append(changed, batch_id)
            touched = changed.select("day", "advertiser").distinct()
            stored = self.shares.history([r.day for r in touched.select("day").distinct().collect()])
            same = stored["day"].eqNullSafe(touched["day"]) & (stored["advertiser"] == touched["advertiser"])
            report = self._report(self.shares.latest(stored.join(touched, same, "left_semi")))
            self.store.upsert(report.select(
                F.concat(F.lit(ADVERTISERS_HASH_PREFIX), F.coalesce("day", F.lit(""))).alias("hash_key"), F.col("advertiser").alias("field"),
                F.to_json(F.struct("clicks", "users", "top_ads_id", "top_ad_name")).alias("value")), batch_id)
        finally:
            changed.unpersist()

    def start(self, raw: DataFrame, available_now: bool = True, processing_time: str = "5 seconds",
              partitions: int | None = None) -> StreamingQuery:
        """Start the stream; by default read what is available and stop."""
        writer = self.changes(raw).writeStream.outputMode("update").option("checkpointLocation", self.checkpoint).foreachBatch(self.publish)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        with shuffle_partitions(self.spark, state_partitions(self.spark, partitions)), rocksdb_state(self.spark):
            return writer.start()

    def report(self) -> DataFrame:
        """The dashboard now, over all days."""
        return self._report(self.shares.latest())
