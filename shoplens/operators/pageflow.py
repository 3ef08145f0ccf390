"""Page-flow conversion: how many sessions step from each page of a flow to the next.

A session *moves* from page ``a`` to page ``b`` when two of its actions,
consecutive in time, are on ``a`` and then ``b``.  Actions are ordered by
``action_time`` and then ``page_id``; actions without a time cannot be
placed and are left out, and a double-shipped copy of an action (same
session, time and page) counts once.

Ordering a session needs its actions side by side, and a crawler session
can be huge.  So consecutive pairs are found in two levels: within each
(session, minute) bucket by a window, and across buckets by pairing each
bucket's last page with the next bucket's first page over a one-row-per-
bucket summary.  No task ever holds more than one minute of one session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F



def parse_flow(flow: str | list[int]) -> list[int]:
    """``"1,2,3"`` or ``[1, 2, 3]`` as a list of page ids (at least two)."""
    pages = [int(p) for p in (flow.split(",") if isinstance(flow, str) else flow) if str(p).strip() != ""]
    if len(pages) < 2:
        raise ValueError("a page flow needs at least two pages")
    return pages


def page_moves(actions: DataFrame) -> DataFrame:
    """Every consecutive page pair of every session: ``session_id, from_page, to_page``.

    One shuffle on (session, minute) feeds a single window pass that pairs
    each action with the next one of its minute and carries the minute's
    first page.  Copies of an action sort next to each other, so a pair
    whose two sides share time and page is a copy and is skipped.  Only the
    one-row-per-minute ends are shuffled again, by session, to pair a
    minute's last page with the next minute's first page.
    """
    visits = (
        actions.where(F.col("action_time").isNotNull())
        .select("session_id", "action_time", "page_id", F.substring("action_time", 1, 16).alias("minute"))
        .repartition("session_id", "minute")
    )
    within = Window.partitionBy("session_id", "minute").orderBy("action_time", "page_id")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = visits.select(
        "session_id", "minute", "page_id", "action_time",
        F.lead("page_id").over(within).alias("to_page"),
        F.lead("action_time").over(within).alias("to_time"),
        F.first("page_id").over(so_far).alias("first_page"),
    )
    copy = (F.col("to_time") == F.col("action_time")) & (F.col("to_page") == F.col("page_id"))
    inner = marked.where(F.col("to_page").isNotNull() & ~copy).select(
        "session_id", F.col("page_id").alias("from_page"), "to_page"
    )
    minute_ends = marked.where(F.col("to_page").isNull()).select(
        "session_id", "minute", F.col("page_id").alias("last_page"), "first_page"
    )
    next_first = F.lead("first_page").over(Window.partitionBy("session_id").orderBy("minute"))
    across = (
        minute_ends.withColumn("next_first", next_first)
        .where(F.col("next_first").isNotNull())
        .select("session_id", F.col("last_page").alias("from_page"), F.col("next_first").alias("to_page"))
    )
    return inner.unionByName(across)


def page_flow_conversion(actions: DataFrame, flow: str | list[int]) -> DataFrame:
    """Per step of ``flow``: sessions on the step's first page, sessions moving on, and the rate.

    Columns: ``step, from_page, to_page, from_sessions, moved_sessions, conversion``.
    """
    pages = parse_flow(flow)
    spark: SparkSession = actions.sparkSession
    steps = spark.createDataFrame(
        [(i + 1, a, b) for i, (a, b) in enumerate(zip(pages, pages[1:]))],
        "step int, from_page bigint, to_page bigint",
    )
    step_pages = F.broadcast(steps)  # one row a step
    moved = (
        page_moves(actions)
        .join(step_pages, ["from_page", "to_page"], "inner")
        .groupBy("step", "session_id").agg(F.lit(1).alias("one"))
        .groupBy("step").agg(F.count(F.lit(1)).alias("moved_sessions"))
    )
    visited = (
        actions.where(F.col("page_id").isin(pages[:-1]) & F.col("action_time").isNotNull())
        .select(F.col("page_id").alias("from_page"), "session_id")
        .groupBy("from_page", "session_id").agg(F.lit(1).alias("one"))
        .groupBy("from_page").agg(F.count(F.lit(1)).alias("from_sessions"))
    )
    return (
        steps.join(visited, "from_page", "left")
        .join(moved, "step", "left")
        .select(
            "step", "from_page", "to_page",
            F.coalesce("from_sessions", F.lit(0)).alias("from_sessions"),
            F.coalesce("moved_sessions", F.lit(0)).alias("moved_sessions"),
        )
        .withColumn(
            "conversion",
            F.when(F.col("from_sessions") > 0, F.col("moved_sessions") / F.col("from_sessions")),
        )
    )
