"""Streaming jobs run over a folder's ``ad_log`` table read as a stream.

Each function starts its stream with a fresh state folder under the shared
folder (``spark.checkpoint.dir``), drains every available message, stops,
and returns the job's output as read back from its sinks.  The same
classes run continuously on a Kafka topic in production (see
:class:`shoplens.sources.adlog_stream.KafkaTopic`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens import schemas
from shoplens.session import run_dir
from shoplens.sources import tables
from shoplens.sources.adlog_stream import action_stream, ad_log_stream, table_stream
from shoplens.streaming.ad_searches import AdSearches
from shoplens.streaming.advertisers import AdvertiserDashboard
from shoplens.streaming.dashboard import AdDashboard
from shoplens.streaming.expiring import ExpiringAdCounts
from shoplens.streaming.expiring_top import ExpiringTopAds
from shoplens.streaming.fraud import ClickFraudStream
from shoplens.streaming.ingest import AdLogIngest
from shoplens.streaming.visits import LiveVisits


def _raw(spark: SparkSession, folder: str, max_per_trigger: int | None = None) -> DataFrame:
    return ad_log_stream(spark, tables.table_path(folder, "ad_log"), max_per_trigger)


def run_dashboard(spark: SparkSession, source: str, root: str | None = None,
                  max_per_trigger: int | None = None) -> AdDashboard:
    """Drain ``source`` (ad-log Parquet) through the dashboard stream; state under ``root``."""
    dashboard = AdDashboard(spark, root or run_dir(spark, "ad-dashboard"))
    query = dashboard.start(ad_log_stream(spark, source, max_per_trigger))
    query.awaitTermination()
    return dashboard


def run_fraud(spark: SparkSession, source: str, blocked: str, root: str | None = None,
              max_per_trigger: int | None = None) -> ClickFraudStream:
    """Drain ``source`` (ad-log Parquet) through the fraud stream; ``blocked`` holds the users blocked by hand."""
    job = ClickFraudStream(spark, root or run_dir(spark, "click-fraud"), table_stream(spark, blocked, schemas.BLOCKED_USER))
    query = job.start(ad_log_stream(spark, source, max_per_trigger))
    query.awaitTermination()
    return job


def _dashboard(spark: SparkSession, folder: str) -> AdDashboard:
    return run_dashboard(spark, tables.table_path(folder, "ad_log"))


def _fraud(spark: SparkSession, folder: str) -> ClickFraudStream:
    return run_fraud(spark, tables.table_path(folder, "ad_log"), tables.table_path(folder, "blocked_user"))


def stream_ad_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals per (day, area, city, ads_id) after the whole stream."""
    return _dashboard(spark, folder).totals()


def ad_dashboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard stream with both serving hashes; returns the running totals."""
    return _dashboard(spark, folder).totals()


def stream_top_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Top-three JSON per (day, area) as served after the whole stream."""
    return _dashboard(spark, folder).top_ads()


def serve_ad_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The serving hash ``date:area:city:ads`` after the whole stream."""
    return _dashboard(spark, folder).served_totals()


def serve_top_ads(spark: SparkSession, folder: str) -> DataFrame:
    """The per-day top-ads serving hashes after the whole stream."""
    return _dashboard(spark, folder).served_top_ads()


def click_fraud_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted clicks per (day, user, ad) after the whole stream, with ``banned``."""
    return _fraud(spark, folder).final_counters()


def stream_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed user with the batch after which they were listed."""
    return _fraud(spark, folder).blacklist()


def stream_blacklist_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Every message the fraud stream's blacklist filter let through."""
    job = _fraud(spark, folder)
    job.start_filter(_raw(spark, folder)).awaitTermination()
    return job.accepted_messages()


def serve_fraud_state(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud job's counter hashes and blacklist set after the whole stream."""
    return _fraud(spark, folder).served_state()


def ad_log_stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of the topic once, unchanged, as delivered by the stream source."""
    ingest = AdLogIngest(spark, run_dir(spark, "ad-log-source"))
    ingest.start_messages(_raw(spark, folder)).awaitTermination()
    return ingest.messages()


def ad_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clicks of the stream; malformed messages go to the rejects table."""
    ingest = AdLogIngest(spark, run_dir(spark, "ad-log-ingest"))
    ingest.start_clicks(_raw(spark, folder)).awaitTermination()
    ingest.start_rejects(_raw(spark, folder)).awaitTermination()
    return ingest.clicks()


def stream_ad_counts_expiring(spark: SparkSession, folder: str, lateness: str = "2 days") -> DataFrame:
    """Running counts whose per-day state is evicted ``lateness`` after the day ends."""
    job = ExpiringAdCounts(spark, run_dir(spark, "ad-counts-expiring"), lateness)
    job.start(_raw(spark, folder)).awaitTermination()
    return job.totals()


def ad_dashboard_expiring_top_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Top-three JSON per (day, area) as served from counts that forget a day once it is over."""
    job = ExpiringTopAds(spark, run_dir(spark, "expiring-top-ads"))
    job.start(_raw(spark, folder)).awaitTermination()
    return job.top_ads()


def live_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's visits on the ad-click stream, after the whole stream."""
    job = LiveVisits(spark, run_dir(spark, "live-visits"))
    job.start(_raw(spark, folder)).awaitTermination()
    return job.all_visits()


def searches_after_ads(spark: SparkSession, folder: str) -> DataFrame:
    """What users search for within ten minutes of an ad click, after both streams."""
    job = AdSearches(spark, run_dir(spark, "ad-searches"))
    job.start(_raw(spark, folder), action_stream(spark, tables.table_path(folder, "visit_action"))).awaitTermination()
    return job.searches()


def advertiser_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Each advertiser's clicks, users reached and leading ad per day, after the whole stream."""
    job = AdvertiserDashboard(spark, run_dir(spark, "advertisers"), tables.registered_ads(spark, folder))
    job.start(_raw(spark, folder)).awaitTermination()
    return job.report()
