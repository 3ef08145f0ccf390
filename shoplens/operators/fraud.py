"""Click-fraud blacklist: ban users who click one ad too often on one day.

The fraud stream works in 5-second arrival batches.  Before each batch it
drops clicks of users already listed, adds the rest to per (day, user, ad)
counters, and then lists every user with a counter at the threshold, for
all ads and for good.

That feedback loop needs no iteration.  Until a user is listed every click
of theirs is accepted, so their counters equal running sums over the
*unfiltered* clicks in arrival-batch order; the user is listed at the first
batch where any running sum reaches the threshold, and their accepted
clicks are exactly those up to and including that batch.  Each user is
independent, so the whole replay is one aggregation and one window per
(user, day, ad), which Spark partitions across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.adlog import ARRIVAL_BATCH_SECONDS, arrival_batch, batch_start_day

# Clicks on one ad in one day that get a user listed.
DEFAULT_THRESHOLD = 100
# Serving-store set holding the listed users.
BLACKLIST_KEY = "blacklist"


def with_arrival_batch(clicks: DataFrame, seconds: int = ARRIVAL_BATCH_SECONDS) -> DataFrame:
    """Adds ``batch``, the number of the arrival interval of each click."""
    return clicks.withColumn("batch", arrival_batch(F.col("arrival_ts"), seconds))


def batch_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (user_id, day, ads_id, batch): the pre-aggregate every step reads."""
    return clicks.groupBy("user_id", "day", "ads_id", "batch").agg(F.count(F.lit(1)).alias("n"))


def crossings(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """``user_id, ban_batch``: the first batch where a running (day, ad) sum of a user's clicks reaches ``threshold``."""
    running = F.sum("n").over(
        Window.partitionBy("user_id", "day", "ads_id")
        .orderBy("batch")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    reached = counts.withColumn("running", running).where(F.col("running") >= threshold)
    return reached.groupBy("user_id").agg(F.min("batch").alias("ban_batch"))


def ban_batches(counts: DataFrame, blocked: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Every listed user: ``user_id, ban_batch, from_start``.

    ``counts`` are :func:`batch_counts`.  Members of ``blocked`` are listed
    from the start (``ban_batch`` null); anyone else at the first batch
    where a running (day, ad) sum of their clicks reaches ``threshold``.
    """
    initial = blocked.select("user_id").distinct()
    crossed = crossings(counts.join(initial, "user_id", "left_anti"), threshold)
    return initial.select(
        "user_id", F.lit(None).cast("long").alias("ban_batch"), F.lit(True).alias("from_start")
    ).unionByName(crossed.select("user_id", "ban_batch", F.lit(False).alias("from_start")))


def ban_causes(counts: DataFrame, bans: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """For each listing during the stream, the (day, ad) counters that reached the threshold.

    Columns: ``ban_day, user_id, ban_batch, day, ads_id, clicks`` where
    ``clicks`` is the counter's value at the end of the listing batch.
    Users listed from the start have no cause and no row.
    """
    listed = bans.where(~F.col("from_start")).select("user_id", "ban_batch")
    upto = counts.join(listed, "user_id", "inner").where(F.col("batch") <= F.col("ban_batch"))
    totals = upto.groupBy("user_id", "ban_batch", "day", "ads_id").agg(F.sum("n").cast("long").alias("clicks"))
    return totals.where(F.col("clicks") >= threshold).select(
        batch_start_day(F.col("ban_batch")).alias("ban_day"), "user_id", "ban_batch", "day", "ads_id", "clicks"
    )


def is_accepted(batch: F.Column) -> F.Column:
    """After a left join with :func:`ban_batches`: the click passes the filter."""
    return F.col("from_start").isNull() | (~F.col("from_start") & (batch <= F.col("ban_batch")))


def accepted_clicks(clicks: DataFrame, bans: DataFrame) -> DataFrame:
    """Clicks (with ``batch``) the stream lets through: none from a listed user after listing."""
    return clicks.join(bans, "user_id", "left").where(is_accepted(F.col("batch"))).drop(
        "ban_batch", "from_start"
    )


def fraud_counters(counts: DataFrame, bans: DataFrame, keep_zero: bool = False) -> DataFrame:
    """Accepted clicks per (day, user_id, ads_id), with ``banned`` for listed users.

    With ``keep_zero`` every (day, user, ad) of ``counts`` is returned, zero
    when none of its clicks were accepted, so a republished counter can
    replace an outdated one.
    """
    joined = counts.join(bans, "user_id", "left")
    accepted = F.when(is_accepted(F.col("batch")), F.col("n")).otherwise(F.lit(0))
    counters = joined.groupBy("day", "user_id", "ads_id").agg(
        F.sum(accepted).cast("long").alias("clicks"),
        F.max(F.col("from_start").isNotNull()).alias("banned"),
    )
    return counters if keep_zero else counters.where(F.col("clicks") > 0)


def blacklist_report(bans: DataFrame, seconds: int = ARRIVAL_BATCH_SECONDS) -> DataFrame:
    """Listed users with the batch and UTC day of their listing (null when listed from the start)."""
    return bans.select(
        "user_id", "ban_batch", batch_start_day(F.col("ban_batch"), seconds).alias("ban_day")
    )


def merge_blacklist(existing: DataFrame, offenders: DataFrame) -> DataFrame:
    """The union of both lists, each user once; nobody is ever removed."""
    return existing.select("user_id").unionByName(offenders.select("user_id")).distinct()


def anti_join_blacklist(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks of users not on ``blacklist`` (exact text match)."""
    return clicks.join(blacklist.select("user_id").distinct(), "user_id", "left_anti")


def fraud_state_entries(counters: DataFrame, bans: DataFrame) -> DataFrame:
    """Counters and blacklist as serving entries.

    A counter is hash ``<day>``, field ``<user_id>_<ads_id>`` and its absolute
    count; a listed user is field ``user_id`` of set ``blacklist`` (no value).
    """
    counter_rows = counters.select(
        F.col("day").alias("hash_key"),
        F.concat_ws("_", "user_id", "ads_id").alias("field"),
        F.col("clicks").cast("string").alias("value"),
    )
    member_rows = bans.select(
        F.lit(BLACKLIST_KEY).alias("hash_key"), F.col("user_id").alias("field"),
        F.lit(None).cast("string").alias("value"),
    )
    return counter_rows.unionByName(member_rows)
