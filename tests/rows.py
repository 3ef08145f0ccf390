"""Small hand-built tables for edge-case tests; every value in them is made up for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shoplens import schemas


def action(date="2026-10-05", user_id=1, session_id="s1", page_id=1, action_time="2026-10-05 10:00:00",
           search_keyword=None, click_category_id=-1, click_product_id=-1, order_category_ids=None,
           order_product_ids=None, pay_category_ids=None, pay_product_ids=None, city_id=1):
    return (date, user_id, session_id, page_id, action_time, search_keyword, click_category_id,
            click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id)


def actions(spark: SparkSession, rows):
    return spark.createDataFrame(rows, schemas.VISIT_ACTION)


def users(spark: SparkSession, rows):
    """Rows of (user_id, age); the other profile fields are filled in."""
    full = [(u, f"u{u}", f"name{u}", age, "engineer", "female") for u, age in rows]
    return spark.createDataFrame(full, schemas.USER_PROFILE)


def cities(spark: SparkSession, rows):
    return spark.createDataFrame(rows, schemas.CITY_DIM)


def ad_messages(spark: SparkSession, values, arrival_seconds=None):
    """Raw ad-log rows (partition 0, offsets in order); arrival at the given epoch seconds."""
    import datetime as dt

    arrival_seconds = arrival_seconds or [1_790_000_000] * len(values)
    rows = [
        (0, i, dt.datetime.fromtimestamp(sec, dt.timezone.utc), v)
        for i, (v, sec) in enumerate(zip(values, arrival_seconds))
    ]
    return spark.createDataFrame(rows, schemas.AD_LOG)
