"""Reports on visits and users: sessions, retention, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.ids import id_tokens


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per (user, session): its span, pages seen and what was done in it.

    An action counts as a click, else an order, else a payment.  Rows are first summed up per page, which
    gives the number of distinct pages without holding a session together.
    """
    click = F.col("click_category_id").isNotNull() & (F.col("click_category_id") != -1)
    order = ~click & (F.coalesce("order_category_ids", F.lit("")) != "")
    pay = ~click & ~order & (F.coalesce("pay_category_ids", F.lit("")) != "")
    marks = {"searches": F.col("search_keyword").isNotNull(), "clicks": click, "orders": order, "pays": pay}
    pages = actions.groupBy("user_id", "session_id", "page_id").agg(
        F.min("action_time").alias("started"), F.max("action_time").alias("ended"), F.count(F.lit(1)).alias("actions"),
        *(F.count_if(mark).alias(name) for name, mark in marks.items()))
    sessions = pages.groupBy("user_id", "session_id").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("actions").alias("actions"),
        F.count(F.lit(1)).alias("pages"), *(F.sum(name).alias(name) for name in marks))
    # Times without a zone: a change of clocks in the session's zone adds no hour.
    begin, end = (F.col(c).cast("timestamp_ntz") for c in ("started", "ended"))
    return sessions.select(
        "user_id", "session_id", "started", "ended", F.timestamp_diff("SECOND", begin, end).alias("duration_s"),
        "actions", "pages", *marks)


def user_retention(actions: DataFrame) -> DataFrame:
    """Per first day and days since: how many of the users first seen that day are active again."""
    active = actions.select("user_id", "date").distinct()
    first = active.groupBy("user_id").agg(F.min("date").alias("first_day"))
    later = F.datediff(F.col("date").cast("date"), F.col("first_day").cast("date"))
    days = active.join(first, "user_id").groupBy("first_day", later.alias("days_later")).agg(F.count(F.lit(1)).alias("active_users"))
    # Everyone is active on their first day.  These windows hold one row a day.
    users = F.first("active_users").over(Window.partitionBy("first_day").orderBy("days_later"))
    return days.withColumn("users", users).select(
        "first_day", "days_later", "users", "active_users", (F.col("active_users") / F.col("users")).alias("rate"))


def products_ordered_together(actions: DataFrame, n: int = 5) -> DataFrame:
    """For each product, the ``n`` products that most orders hold along with it.

    Orders of the same products are counted first, so a common basket is spread into pairs once.
    """
    products = F.array_sort(F.array_distinct(id_tokens(F.col("order_product_ids"))))
    baskets = actions.where(F.col("order_product_ids").isNotNull()).select(products.alias("products")).where(F.size("products") > 1)
    counted = baskets.groupBy("products").agg(F.count(F.lit(1)).alias("orders"))
    pairs = counted.select("orders", "products", F.explode("products").alias("product_id")).select(
        "orders", "product_id", F.explode(F.array_remove("products", F.col("product_id"))).alias("partner_id"))
    together = pairs.groupBy("product_id", "partner_id").agg(F.sum("orders").alias("orders"))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("orders"), "partner_id"))
    return together.withColumn("rn", rank).where(F.col("rn") <= n).select("product_id", "rn", "partner_id", "orders")
