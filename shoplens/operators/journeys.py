"""What visitors do on their way: from searches and ads to orders, and from orders to payments.

Actions without a time have no place in an order of events and are left out.  Times are compared as the log writes
them, ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.ids import id_tokens
from shoplens.operators.categories import CLICK, ORDER, PAY, action_kind
from shoplens.operators.sessions import session_summary

DAY_MS = 86_400_000
SESSION = ["user_id", "session_id"]


def search_term() -> Column:
    """The keyword without blanks at its ends, in lower case."""
    return F.lower(F.trim("search_keyword"))


def search_conversion(actions: DataFrame) -> DataFrame:
    """Per search term: the sessions that searched for it, and how many clicked, ordered or paid later on.

    A session is summed up to its last click, order and payment, and to its first search for each term.
    """
    timed = actions.where("action_time is not null")
    kinds = {"clicked": CLICK, "ordered": ORDER, "paid": PAY}
    last = timed.withColumn("kind", action_kind()).where("kind is not null").groupBy(*SESSION).agg(
        *(F.max(F.when(F.col("kind") == kind, F.col("action_time"))).alias(name) for name, kind in kinds.items()))
    searched = timed.withColumn("term", search_term()).where("term != ''").groupBy(*SESSION, "term").agg(
        F.min("action_time").alias("since"))
    return searched.join(last, SESSION, "left").groupBy("term").agg(
        F.count(F.lit(1)).alias("sessions"), *(F.count_if(F.col(name) > F.col("since")).alias(name) for name in kinds))


def unpaid_orders(actions: DataFrame) -> DataFrame:
    """Products that a user ordered after last paying for them, with the first and last time of these orders."""
    timed = actions.where("action_time is not null")

    def named(ids: str) -> DataFrame:
        return timed.select("user_id", "action_time", F.explode(id_tokens(F.col(ids))).alias("product_id"))

    paid = named("pay_product_ids").groupBy("user_id", "product_id").agg(F.max("action_time").alias("paid"))
    open_orders = named("order_product_ids").join(paid, ["user_id", "product_id"], "left").where("paid is null or action_time > paid")
    return open_orders.groupBy("user_id", "product_id").agg(
        F.min("action_time").alias("first_ordered"), F.max("action_time").alias("last_ordered"))


def purchase_paths(actions: DataFrame, share: float = 0.05, least: int = 2) -> DataFrame:
    """Category paths that at least ``share`` of the paying sessions, and ``least`` of them, take before their last payment.

    A path is a sequence of clicked categories at later and later times; other clicks may lie between.  A session's
    clicks before a payment are held together, which is what the search for frequent sequences works on.
    """
    kinds = actions.where("action_time is not null").select(*SESSION, "action_time", "click_category_id", action_kind().alias("kind"))
    paying = kinds.where(F.col("kind") == PAY).groupBy(*SESSION).agg(F.max("action_time").alias("paid")).persist()
    clicks = kinds.where(F.col("kind") == CLICK).join(paying, SESSION).where("action_time < paid")
    steps = clicks.groupBy(*SESSION, "action_time").agg(F.sort_array(F.collect_set("click_category_id")).alias("categories"))
    visits = steps.groupBy(*SESSION).agg(F.sort_array(F.collect_list(F.struct("action_time", "categories"))).alias("steps")).select(
        F.col("steps.categories").alias("sequence")).persist()
    needed, walked = max(least, ceil(round(share * paying.count(), 6))), visits.count()
    paying.unpersist()
    if needed > walked:
        return actions.sparkSession.createDataFrame([], "path string, length int, sessions bigint")
    # Half a session less than needed, so that rounding never asks for one more.
    miner = PrefixSpan(minSupport=(needed - 0.5) / walked, maxPatternLength=2**31 - 1, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(visits)
    visits.unpersist()
    single = F.forall("sequence", lambda step: F.size(step) == 1)
    return found.where(single & (F.size("sequence") > 1)).select(
        F.array_join(F.flatten("sequence").cast("array<string>"), ">").alias("path"),
        F.size("sequence").alias("length"), F.col("freq").alias("sessions"))


def visit_depth_by_source(clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Sessions by the ad their user clicked last before them, with mean pages and orders; no ad is an empty text.

    Clicks and sessions are put on one time line per user and day, so a very active user's events are sorted a day at a time.
    A day's sessions before its first click are added up and then take the last ad of the days before.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    sessions = session_summary(actions).select(
        F.col("user_id").cast("string").alias("user_id"), F.lit(1).alias("sessions"), "pages", "orders",
        F.timestamp_diff("MILLISECOND", epoch, F.col("started").cast("timestamp_ntz")).alias("ts"))
    events = clicks.where("ts is not null").select("user_id", "ts", "ads_id").unionByName(sessions, allowMissingColumns=True).withColumn(
        "day", F.floor(F.col("ts") / DAY_MS))
    # At one time, sessions come before clicks, which must be earlier; of equal clicks, that on the smallest ad counts.
    line = Window.partitionBy("user_id", "day").orderBy("ts", F.desc_nulls_first("ads_id"))
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    source = F.last("ads_id", ignorenulls=True).over(so_far)
    told = events.select(
        "user_id", "day", "ads_id", source.alias("source"), F.lead("ads_id").over(line).isNotNull().alias("click_next"),
        F.lead(F.lit(1)).over(line).isNull().alias("ends_day"),
        *(F.when(source.isNull(), F.sum(c).over(so_far)).otherwise(F.col(c)).alias(c) for c in ("sessions", "pages", "orders")),
    ).where("ends_day or if(source is null, click_next, ads_id is null)")
    # Sessions that have their ad, and tell later days nothing, stay apart from the user's days.
    apart = F.when(F.col("source").isNotNull() & ~F.col("ends_day"), F.col("day"))
    days = Window.partitionBy("user_id", apart).orderBy("day", "ends_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = F.last("source", ignorenulls=True).over(days)
    return told.withColumn("source", F.coalesce(carried, F.lit(""))).where("sessions is not null").groupBy("source").agg(
        F.sum("sessions").alias("sessions"), (F.sum("pages") / F.sum("sessions")).alias("pages_per_session"),
        (F.sum("orders") / F.sum("sessions")).alias("orders_per_session"))
