"""What users search for in the ten minutes after an ad click, while both logs are still arriving.

The click stream and the visit log are joined as streams: Spark keeps both in its state store until their partner arrives, so it
doesn't matter which log is ahead.  Clicks and searches meet by user and interval of time, which spreads even a very
active user over the cluster.  Matches go to a table through Spark's file sink, which commits each micro-batch once.

State is kept for good unless ``lateness`` says how far behind the newest event of its log a row may come; older rows are then
dropped, and so is state that nothing can meet any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import ads
from shoplens.operators.journeys import search_term
from shoplens.session import rocksdb_state, shuffle_partitions, state_partitions

WITHIN_MS = 600_000
_MATCH = "ads_id string, term string, user_id string, search string"


class AdSearches:
    """Matches and checkpoint of one such stream under ``root``."""

    def __init__(self, spark: SparkSession, root: str, within_ms: int = WITHIN_MS, lateness: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.within_ms = within_ms
        self.lateness = lateness

    def _timed(self, events: DataFrame, ms: str, name: str) -> DataFrame:
        """With the event's time as ``name``, a timestamp."""
        timed = events.withColumn(name, F.timestamp_millis(ms))
        return timed.withWatermark(name, self.lateness) if self.lateness else timed

    def _interval(self, ms: str) -> Column:
        return F.floor(F.col(ms) / self.within_ms)

    def matches(self, raw: DataFrame, actions: DataFrame) -> DataFrame:
        """A row for each search and ad click that it follows; ``actions`` tell their rows apart by ``row_id``."""
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        found = actions.where("action_time is not null").select(
            F.col("user_id").cast("string").alias("user_id"), search_term().alias("term"), F.col("row_id").alias("search"),
            F.timestamp_diff("MILLISECOND", epoch, F.col("action_time").cast("timestamp_ntz")).alias("ms")).where("term != ''")
        # Later times are beyond a timestamp, and no search follows them.
        shown = ads.valid_clicks(raw).where("ts < 9000000000000000").select(F.col("user_id").alias("clicked_by"), "ads_id", "ts")
        interval = self._interval("ts")
        clicks = self._timed(shown, "ts", "clicked").select("clicked_by", "ads_id", "clicked", F.explode(F.array(interval, interval + 1)).alias("near"))
        searches = self._timed(found, "ms", "searched").withColumn("interval", self._interval("ms"))
        after = F.expr(f"searched >= clicked and searched <= clicked + interval {self.within_ms} milliseconds")
        same = (F.col("user_id") == F.col("clicked_by")) & (F.col("interval") == F.col("near"))
        # A restart refuses state whose columns can or can't be null other than before, which depends on whether a log has new
        # rows.  These always can; no click is in the interval before 1970.
        clicks = clicks.withColumn("near", F.nullif("near", F.lit(-1)))
        searches = searches.withColumn("interval", F.nullif("interval", F.lit(-1)))
        return searches.join(clicks, same & after).select("ads_id", "term", "user_id", "search")

    def start(self, raw: DataFrame, actions: DataFrame, available_now: bool = True, processing_time: str = "5 seconds",
              partitions: int | None = None) -> StreamingQuery:
        """Start the stream; by default read what is available and stop."""
        writer = self.matches(raw, actions).writeStream.format("parquet").outputMode("append").option(
            "path", f"{self.root}/matches").option("checkpointLocation", f"{self.root}/checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        with shuffle_partitions(self.spark, state_partitions(self.spark, partitions)), rocksdb_state(self.spark):
            return writer.start()

    def searches(self) -> DataFrame:
        """Per ad and term: the searches that follow a click on the ad, each once, and their users."""
        found = self.spark.read.schema(_MATCH).parquet(f"{self.root}/matches").distinct()
        by_user = found.groupBy("ads_id", "term", "user_id").agg(F.count(F.lit(1)).alias("searches"))
        return by_user.groupBy("ads_id", "term").agg(F.sum("searches").alias("searches"), F.count(F.lit(1)).alias("users"))
