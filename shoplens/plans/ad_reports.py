"""Batch jobs over the raw ad log: parsing, daily counts, top ads and the blacklist.

The same operators back the streaming jobs; these batch forms seed or
repair serving state and give the streams a whole-log reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import ad_traffic, ads, billing, fraud, journeys, rings
from shoplens.session import run_dir
from shoplens.sources import tables
from shoplens.sources.adlog_stream import publish, published
from shoplens.sources.serving import ServingStore
from shoplens.streaming.dashboard import TOTALS_SCHEMA


def _clicks(spark: SparkSession, folder: str) -> DataFrame:
    return ads.valid_clicks(tables.ad_log(spark, folder))


def parse_ad_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every ad-log message with its validity and typed fields."""
    return ads.parse_ad_logs(tables.ad_log(spark, folder))


def ad_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Ad-log messages that cannot be parsed, with the reason, for quarantine."""
    return ads.ad_log_rejects(tables.ad_log(spark, folder))


def ad_click_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid click's calendar day in UTC and at UTC+08:00."""
    return ads.ad_click_day(_clicks(spark, folder))


def ad_log_publish(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Valid clicks written to ``target`` as topic lines for replay into the streams, and read back from there.

    Without a target the lines go to a new text folder under the shared folder.
    """
    target = target or run_dir(spark, "ad-log-lines")
    publish(ads.publish_lines(tables.ad_log(spark, folder)), target)
    return published(spark, target)


def daily_user_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks per day, user and ad."""
    return ads.daily_user_ad_clicks(_clicks(spark, folder))


def threshold_offenders(spark: SparkSession, folder: str, threshold: int = fraud.DEFAULT_THRESHOLD) -> DataFrame:
    """Users with at least ``threshold`` clicks on one ad on one day."""
    return ads.threshold_offenders(_clicks(spark, folder), threshold)


def daily_area_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks per day, area and ad."""
    return ads.daily_area_ad_clicks(_clicks(spark, folder))


def ad_counts_backfill(spark: SparkSession, folder: str, serving_root: str | None = None) -> DataFrame:
    """Dashboard totals per (day, area, city, ads_id) over the whole log, pushed to serving.

    The totals are written once as a table in a fresh folder under the
    shared folder, then replace what a stream has served so far in the hash
    ``date:area:city:ads``, until its next batches go on from there.  They are
    returned from the written table, so
    the log is read and aggregated only once.  ``serving_root`` defaults to a
    store next to the written totals.
    """
    root = run_dir(spark, "ad-counts-backfill")
    ads.ad_counts(_clicks(spark, folder)).write.parquet(f"{root}/totals")
    counts = spark.read.schema(TOTALS_SCHEMA).parquet(f"{root}/totals")
    ServingStore(spark, serving_root or f"{root}/serving").repair(ads.ad_count_entries(counts))
    return counts


def serving_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard keys packed into serving fields and unpacked again."""
    return ads.serving_keys(_clicks(spark, folder))


def top_ads_per_area(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The three ads with most clicks per day and area, ranked."""
    return ads.top_ads_per_area(ads.daily_area_ad_clicks(_clicks(spark, folder)), n)


def top_ads_json(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Each day and area's top three ads as compact JSON."""
    return ads.top_ads_json(top_ads_per_area(spark, folder, n))


def anti_join_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks of users not on the initial blacklist."""
    clicks = _clicks(spark, folder).select("ts", "day", "area", "city", "user_id", "ads_id")
    kept = fraud.anti_join_blacklist(clicks, tables.blocked_users(spark, folder))
    return kept.select("ts", "day", "area", "city", "user_id", "ads_id")


def merge_blacklist(spark: SparkSession, folder: str, threshold: int = fraud.DEFAULT_THRESHOLD) -> DataFrame:
    """The initial blacklist merged with the threshold offenders, nobody removed."""
    offenders = ads.threshold_offenders(_clicks(spark, folder), threshold)
    return fraud.merge_blacklist(tables.blocked_users(spark, folder), offenders)


def _fraud_inputs(spark: SparkSession, folder: str, threshold: int):
    clicks = fraud.with_arrival_batch(_clicks(spark, folder))
    counts = fraud.batch_counts(clicks)
    bans = fraud.ban_batches(counts, tables.blocked_users(spark, folder), threshold)
    return clicks, counts, bans


def blacklist_backfill(spark: SparkSession, folder: str, threshold: int = fraud.DEFAULT_THRESHOLD) -> DataFrame:
    """The blacklist the fraud stream reaches after the whole log, with each ban's batch and day."""
    _, _, bans = _fraud_inputs(spark, folder, threshold)
    return fraud.blacklist_report(bans)


def fraud_ban_report(spark: SparkSession, folder: str, threshold: int = fraud.DEFAULT_THRESHOLD) -> DataFrame:
    """Users listed by the fraud stream, by UTC day of listing, with the counters that listed them."""
    _, counts, bans = _fraud_inputs(spark, folder, threshold)
    return fraud.ban_causes(counts, bans, threshold)


def accepted_ad_clicks(spark: SparkSession, folder: str, threshold: int = fraud.DEFAULT_THRESHOLD) -> DataFrame:
    """Every message the fraud stream's blacklist filter lets through, with its batch."""
    clicks, _, bans = _fraud_inputs(spark, folder, threshold)
    return fraud.accepted_clicks(clicks, bans).select(
        "kafka_partition", "kafka_offset", "batch", "day", "user_id", "ads_id"
    )


def fraud_counters_backfill(spark: SparkSession, folder: str, threshold: int = fraud.DEFAULT_THRESHOLD) -> DataFrame:
    """The fraud stream's final counters: accepted clicks per (day, user, ad) and ``banned``."""
    _, counts, bans = _fraud_inputs(spark, folder, threshold)
    return fraud.fraud_counters(counts, bans)


def fraud_state_backfill(spark: SparkSession, folder: str, threshold: int = fraud.DEFAULT_THRESHOLD) -> DataFrame:
    """The fraud job's serving entries (counters and blacklist) after the whole log."""
    _, counts, bans = _fraud_inputs(spark, folder, threshold)
    return fraud.fraud_state_entries(fraud.fraud_counters(counts, bans), bans)


def ad_count_entries_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard totals as serving entries, absolute values for an overwrite."""
    return ads.ad_count_entries(ads.ad_counts(_clicks(spark, folder)))


def top_ads_entries_backfill(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Top-ad JSON as serving entries of the per-day hashes, over the whole log."""
    return ads.top_ads_entries(top_ads_json(spark, folder, n))


def ad_billing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Billable clicks per day and ad, without resends and blacklisted users."""
    return billing.ad_billing_report(_clicks(spark, folder), tables.blocked_users(spark, folder))


def ad_payment_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks of every ad, and the payments that followed within a day."""
    return billing.ad_payment_attribution(_clicks(spark, folder), tables.visit_actions(spark, folder))


def visit_depth_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, pages and orders by the ad that brought the user."""
    return journeys.visit_depth_by_source(_clicks(spark, folder), tables.visit_actions(spark, folder))


def unusual_ad_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which an ad got far more or far fewer clicks than usual."""
    return ad_traffic.unusual_ad_hours(_clicks(spark, folder))


def click_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that keep clicking the same ads within seconds of each other."""
    return rings.click_rings(_clicks(spark, folder))
