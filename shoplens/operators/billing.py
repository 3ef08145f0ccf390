"""What ads earn: billable clicks, and the payments that follow them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators import ads
from shoplens.operators.fraud import DEFAULT_THRESHOLD, merge_blacklist

DAY_MS = 86_400_000


def ad_billing_report(clicks: DataFrame, blocked: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per day and ad: messages, resends among them, clicks of blacklisted users, and the billable rest.

    Messages equal in all their values are one click and its resends.  A user is blacklisted from the
    start or by reaching ``threshold`` messages for one ad on one day, then for all their clicks.
    """
    values = ["ts", "day", "area", "city", "user_id", "ads_id"]
    distinct = clicks.groupBy(*values).agg(F.count(F.lit(1)).alias("messages"))
    listed = merge_blacklist(blocked, ads.threshold_offenders(clicks, threshold)).withColumn("listed", F.lit(True))
    marked = distinct.join(listed, "user_id", "left")
    return marked.groupBy("day", "ads_id").agg(
        F.sum("messages").alias("messages"), F.sum(F.col("messages") - 1).alias("resent"),
        F.count("listed").alias("blocked"), F.count_if(F.col("listed").isNull()).alias("billable"))


def payments(actions: DataFrame) -> DataFrame:
    """(``user_id``, ``ts``): actions that are payments and nothing else, at their UTC time in milliseconds."""
    def blank(ids: str) -> Column:
        return F.coalesce(ids, F.lit("")) == ""

    paid = actions.where(
        (F.coalesce("click_category_id", F.lit(-1)) == -1) & blank("order_category_ids") & ~blank("pay_category_ids")
        & F.col("action_time").isNotNull())
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return paid.select(
        F.col("user_id").cast("string").alias("user_id"),
        F.timestamp_diff("MILLISECOND", epoch, F.col("action_time").cast("timestamp_ntz")).alias("ts"))


def ad_payment_attribution(clicks: DataFrame, actions: DataFrame, within_ms: int = DAY_MS) -> DataFrame:
    """Per ad: its clicks, and the payments and payers credited to it.

    A payment goes to its user's latest click in the ``within_ms`` before it.  Both are put on one time line per user and
    period of that length, each click also on the next period's, so even a very active user's events are
    sorted a period at a time and no click meets every payment.
    """
    period = F.floor(F.col("ts") / within_ms)
    shown = clicks.where(F.col("ts").isNotNull()).select("user_id", "ts", "ads_id").distinct().select(
        "user_id", "ts", "ads_id", F.explode(F.array(period, period + 1)).alias("period"))
    paid = payments(actions).select("user_id", "ts", F.lit(None).cast("string").alias("ads_id"), period.alias("period"))
    # At one time, clicks come before payments, and the click with the smallest ad last.
    line = Window.partitionBy("user_id", "period").orderBy("ts", F.col("ads_id").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    click = F.when(F.col("ads_id").isNotNull(), F.struct("ts", "ads_id"))
    last = shown.unionByName(paid).withColumn("click", F.last(click, ignorenulls=True).over(line)).where(F.col("ads_id").isNull())
    credited = last.where(F.col("ts") - F.col("click.ts") <= within_ms).groupBy(F.col("click.ads_id").alias("ads_id"), "user_id").agg(
        F.count(F.lit(1)).alias("payments")).groupBy("ads_id").agg(F.sum("payments").alias("payments"), F.count(F.lit(1)).alias("payers"))
    shown_times = clicks.groupBy("ads_id").agg(F.count(F.lit(1)).alias("clicks"))
    return shown_times.join(credited, "ads_id", "left").fillna(0, ["payments", "payers"]).select("ads_id", "clicks", "payments", "payers")
