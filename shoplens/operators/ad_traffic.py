"""How many people ads reach, and hours in which an ad's traffic is out of the ordinary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch as a power of two; with 14 the usual error is 0.8%.
SKETCH_SIZE = 14


def daily_reach(clicks: DataFrame) -> DataFrame:
    """One summary per day and ad: its clicks, and a sketch of the users who clicked it.

    Summaries of late clicks can be added as further rows of the same day and ad.
    """
    return clicks.groupBy("day", "ads_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("users"))


def reach_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Per ad: its clicks on these days, exact, and about how many different users they came from."""
    chosen = summaries.where(F.col("day").between(first_day, last_day))
    return chosen.groupBy("ads_id").agg(
        F.sum("clicks").alias("clicks"), F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users"))


def unusual_ad_hours(clicks: DataFrame, times: int = 3) -> DataFrame:
    """Hours in which an ad's clicks lie far outside its usual range.

    The range reaches ``times`` the spread between the ad's quartiles (one click at least) beyond them.  Hours without
    a click don't count.
    """
    hour = F.concat_ws(" ", "day", F.lpad((F.floor(F.col("ts") / 3_600_000) % 24).cast("string"), 2, "0"))
    hours = clicks.where("day is not null").groupBy("ads_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("clicks"))
    q1, q3 = (F.expr(f"percentile_disc({q}) within group (order by clicks)").cast("bigint").alias(n) for q, n in ((0.25, "q1"), (0.75, "q3")))
    spread = times * F.greatest(F.col("q3") - F.col("q1"), F.lit(1))
    usual = hours.groupBy("ads_id").agg(q1, q3).select(
        "ads_id", (F.col("q1") - spread).alias("low"), (F.col("q3") + spread).alias("high"))
    return hours.join(usual, "ads_id").where("clicks < low or clicks > high").select("ads_id", "hour", "clicks", "low", "high")
