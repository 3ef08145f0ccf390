"""Top three ads per day and area from running counts that forget a day once it is over.

A click is too late when, before it arrived, a message had arrived that is dated ``allowance_days``
or more past the end of the click's day.  Messages dated after their own arrival are wrong and make
nothing late.  So all that decides is when the first message of each event day arrived: one row a day.

Counts are kept for the days that can still change and dropped at the next merge after that; what was served
for a day stays in the store.  Results do not depend on how the log is cut into micro-batches, as long as
these follow the order of arrival.  A replayed micro-batch leaves the same state.
"""

from __future__ import annotations

from bisect import bisect_left
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shoplens.operators import ads
from shoplens.session import shuffle_partitions, state_partitions
from shoplens.sources.serving import ServingStore
from shoplens.streaming.tables import BatchTable

DAY_MS = 86_400_000
FIRST_SCHEMA = StructType([StructField("event_day", LongType(), True), StructField("arrived", LongType(), True)])
COUNT_SCHEMA = StructType([
    StructField("day", StringType(), True),
    StructField("area", StringType(), True),
    StructField("ads_id", StringType(), True),
    StructField("clicks", LongType(), True),
])


class ExpiringTopAds:
    """State, serving store and checkpoint of one such stream under ``root``."""

    def __init__(self, spark: SparkSession, root: str, allowance_days: int = 1, top_n: int = 3, store=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.allowance_days = allowance_days
        self.top_n = top_n
        self.checkpoint = f"{self.root}/checkpoint"
        self.firsts = BatchTable(spark, f"{self.root}/firsts", FIRST_SCHEMA, ["event_day"])
        self.counts = BatchTable(spark, f"{self.root}/counts", COUNT_SCHEMA, ["day", "area", "ads_id"], by_day=True, merge=self._live)
        self.store = store if store is not None else ServingStore(spark, f"{self.root}/serving")
        self._over: list[str] = []

    def _live(self, rows: DataFrame) -> DataFrame:
        """The newest count of each key, without the days that can no longer change."""
        return self.counts.newest(rows.where(F.col("day").isNull() | ~F.col("day").isin(self._over)) if self._over else rows)

    def _ends(self, clicks: DataFrame, batch_id: int) -> dict[int, int]:
        """{event day: arrival after which its clicks are too late}, for the days that have one."""
        known = self.firsts.history().where(F.col("batch_id") < batch_id).select("event_day", "arrived", F.col("arrived").alias("before"))
        seen = clicks.where("ts <= arrived div 1000").select("event_day", "arrived").unionByName(known, allowMissingColumns=True)
        found = seen.groupBy("event_day").agg(F.min("arrived").alias("arrived"), F.min("before").alias("before")).persist()
        try:
            self.firsts.append(found, batch_id)
            rows = found.collect()  # one row a day
        finally:
            found.unpersist()
        # A replay of this micro-batch needs the days that end with it, so only those that ended earlier are dropped.
        before = sorted((r.event_day, r.before) for r in rows if r.before is not None)
        self._over = [(date(1970, 1, 1) + timedelta(d)).isoformat() for d in self._too_late_from(before, {d for d, _ in before})]
        days = {r.event_day for r in clicks.where("event_day is not null").select("event_day").distinct().collect()}
        return self._too_late_from(sorted((r.event_day, r.arrived) for r in rows), days)

    def _too_late_from(self, firsts: list[tuple[int, int]], days: set[int]) -> dict[int, int]:
        """Of ``days``, those that are over, with the first arrival of any message dated late enough."""
        earliest = list(accumulate((arrived for _, arrived in reversed(firsts)), min))[::-1]
        places = {d: bisect_left(firsts, (d + 1 + self.allowance_days,)) for d in days}
        return {d: earliest[k] for d, k in places.items() if k < len(firsts)}

    def handle_batch(self, raw: DataFrame, batch_id: int) -> None:
        """Count one micro-batch's clicks that are not too late, and serve the top ads they change."""
        clicks = ads.valid_clicks(raw).withColumns({
            "event_day": F.floor(F.col("ts") / DAY_MS), "arrived": F.unix_micros("arrival_ts")}).persist()
        counts = None
        try:
            ends = self._ends(clicks, batch_id)
            limits = F.broadcast(self.spark.createDataFrame(list(ends.items()), "event_day long, end long"))  # one row a day
            in_time = clicks.join(limits, "event_day", "left").where(F.col("end").isNull() | (F.col("arrived") <= F.col("end")))
            new = ads.daily_area_ad_clicks(in_time)
            touched = new.select("day", "area").distinct().persist()
            days = [r.day for r in touched.select("day").distinct().collect()]
            stored = self.counts.history(days).where(F.col("batch_id") < batch_id)
            same = stored["day"].eqNullSafe(touched["day"]) & stored["area"].eqNullSafe(touched["area"])
            before = self.counts.latest(stored.join(touched, same, "left_semi"))
            counts = new.select(*COUNT_SCHEMA.fieldNames()).unionByName(before).groupBy("day", "area", "ads_id").agg(
                F.sum("clicks").alias("clicks")).persist()
            self.counts.append(counts, batch_id)
            self.store.upsert(ads.top_ads_entries(ads.top_ads_json(ads.top_ads_per_area(counts, self.top_n))), batch_id)
            touched.unpersist()
        finally:
            if counts is not None:
                counts.unpersist()
            clicks.unpersist()

    def start(self, raw: DataFrame, available_now: bool = True, processing_time: str = "5 seconds",
              partitions: int | None = None) -> StreamingQuery:
        """Start the stream; by default drain what is available and stop."""
        writer = raw.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(self.handle_batch)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        with shuffle_partitions(self.spark, state_partitions(self.spark, partitions)):
            return writer.start()

    def top_ads(self) -> DataFrame:
        """What is served: ``day, area, top3``, expired days at their last value."""
        served = self.store.current().where(F.col("hash_key").startswith(ads.TOP_ADS_HASH_PREFIX))
        day = F.expr(f"substring(hash_key, {len(ads.TOP_ADS_HASH_PREFIX) + 1})")
        return served.select(day.alias("day"), F.col("field").alias("area"), F.col("value").alias("top3"))
