"""Ad-click work shared by the batch backfills and the streaming jobs.

Raw messages become typed clicks once, at the edge (:func:`valid_clicks`);
resent messages are separate messages and count again.  Every function here
works unchanged on a batch or a streaming DataFrame unless noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.adlog import parsed_fields, publish_line, reject_reason, utc_day, zoned_day

# Serving-store names the dashboard readers look up: the hash of running totals
# (its name is literally "date:area:city:ads") and the prefix of the per-day top-ad hashes.
DASHBOARD_HASH = "date:area:city:ads"
TOP_ADS_HASH_PREFIX = "top3_ads_per_day:"


def parse_ad_logs(raw: DataFrame) -> DataFrame:
    """Every message with ``valid`` and its typed fields (all null when invalid)."""
    f = parsed_fields(F.col("value"))
    valid = reject_reason(F.col("value")).isNull()
    return raw.select(
        "kafka_partition",
        "kafka_offset",
        valid.alias("valid"),
        *[F.when(valid, c).alias(name) for name, c in f.items()],
    )


def ad_log_rejects(raw: DataFrame) -> DataFrame:
    """Messages that cannot be parsed, with the reason, for the quarantine table."""
    return raw.select(
        "kafka_partition", "kafka_offset", "value", reject_reason(F.col("value")).alias("reason")
    ).where(F.col("reason").isNotNull())


def valid_clicks(raw: DataFrame, zone: str = "UTC", strict: bool = False) -> DataFrame:
    """Valid messages as typed clicks with their ``day`` in ``zone`` (UTC by default).

    Malformed messages are left out (see :func:`ad_log_rejects`); with
    ``strict`` the first malformed message fails the job instead.
    """
    f = parsed_fields(F.col("value"))
    reason = reject_reason(F.col("value"))
    if strict:
        failure = F.raise_error(F.concat(
            F.lit("malformed ad-log message at partition "), F.col("kafka_partition").cast("string"),
            F.lit(" offset "), F.col("kafka_offset").cast("string"), F.lit(": "), reason,
        ))
        raw = raw.withColumn("value", F.when(reason.isNull(), F.col("value")).otherwise(failure.cast("string")))
    return raw.where(reject_reason(F.col("value")).isNull()).select(
        "kafka_partition",
        "kafka_offset",
        "arrival_ts",
        f["ts"].alias("ts"),
        zoned_day(f["ts"], zone).alias("day"),
        f["area"].alias("area"),
        f["city"].alias("city"),
        f["user_id"].alias("user_id"),
        f["ads_id"].alias("ads_id"),
    )


def ad_click_day(clicks: DataFrame) -> DataFrame:
    """Each click's calendar day in UTC and at the fixed offset UTC+08:00."""
    return clicks.select(
        "kafka_partition",
        "kafka_offset",
        "ts",
        utc_day(F.col("ts")).alias("day_utc"),
        zoned_day(F.col("ts"), "+08:00").alias("day_plus8"),
    )


def publish_lines(raw: DataFrame) -> DataFrame:
    """The valid messages of ``raw`` as topic lines (``value``) that parse to the same clicks."""
    return raw.where(reject_reason(F.col("value")).isNull()).select(publish_line(F.col("value")).alias("value"))


def ad_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, area, city, ads_id): the dashboard's running totals."""
    return clicks.groupBy("day", "area", "city", "ads_id").agg(F.count(F.lit(1)).alias("clicks"))


def daily_user_ad_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, user_id, ads_id)."""
    return clicks.groupBy("day", "user_id", "ads_id").agg(F.count(F.lit(1)).alias("clicks"))


def threshold_offenders(clicks: DataFrame, threshold: int = 100) -> DataFrame:
    """Users with at least ``threshold`` clicks on one ad on one day, each once."""
    return (
        daily_user_ad_clicks(clicks)
        .where(F.col("clicks") >= threshold)
        .select("user_id")
        .distinct()
    )


def daily_area_ad_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, area, ads_id) over all cities."""
    return clicks.groupBy("day", "area", "ads_id").agg(F.count(F.lit(1)).alias("clicks"))


def top_ads_per_area(area_counts: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` ads per (day, area) by clicks, ties by ``ads_id`` as text, with ``rn``."""
    w = Window.partitionBy("day", "area").orderBy(F.desc("clicks"), F.asc("ads_id"))
    return (
        area_counts.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= n)
        .select("day", "area", F.col("rn").cast("int").alias("rn"), "ads_id", "clicks")
    )


def top_ads_json(top: DataFrame) -> DataFrame:
    """Each (day, area)'s ranked ads as compact JSON ``[{"<ad>":<clicks>},...]``.

    Only the already-limited top rows are collected, so each list is bounded.
    """
    ranked = F.array_sort(F.collect_list(F.struct("rn", "ads_id", "clicks")))
    return top.groupBy("day", "area").agg(
        F.to_json(F.transform(ranked, lambda e: F.create_map(e["ads_id"], e["clicks"]))).alias("top3")
    )


def serving_field(*columns: str) -> F.Column:
    """Grouping columns packed into a colon-joined serving field; a missing value leaves its part empty."""
    return F.concat_ws(":", *[F.coalesce(F.col(c), F.lit("")) for c in columns])


def serving_keys(counts: DataFrame) -> DataFrame:
    """Packs (day, area, city, ads_id) into a field and unpacks it again.

    The unpacked parts equal the originals whenever no value holds ``:``;
    the jobs themselves always group on the columns, never on packed keys.
    """
    packed = counts.select("day", "area", "city", "ads_id").distinct().withColumn(
        "field", serving_field("day", "area", "city", "ads_id")
    )
    parts = F.split(F.col("field"), ":", -1)
    return packed.select(
        "day", "area", "city", "ads_id", "field",
        F.get(parts, 0).alias("day2"), F.get(parts, 1).alias("area2"),
        F.get(parts, 2).alias("city2"), F.get(parts, 3).alias("ads2"),
    )


def ad_count_entries(city_counts: DataFrame) -> DataFrame:
    """Dashboard totals as serving entries of hash ``date:area:city:ads``."""
    return city_counts.select(
        F.lit(DASHBOARD_HASH).alias("hash_key"),
        serving_field("day", "area", "city", "ads_id").alias("field"),
        F.col("clicks").cast("string").alias("value"),
    )


def top_ads_entries(top_json: DataFrame) -> DataFrame:
    """Top-ad JSON as serving entries: hash ``top3_ads_per_day:<day>``, field the area."""
    return top_json.select(
        F.concat(F.lit(TOP_ADS_HASH_PREFIX), F.coalesce("day", F.lit(""))).alias("hash_key"),
        F.col("area").alias("field"),
        F.col("top3").alias("value"),
    )
