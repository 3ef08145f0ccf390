"""Batch reports over the visit log: cohorts, categories, sessions and areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import text
from shoplens.operators import categories as cat
from shoplens.operators import cohort as coh
from shoplens.operators import baskets, journeys, pageflow
from shoplens.operators import regions as reg
from shoplens.operators import sessions as visits
from shoplens.session import ensure_checkpoint_dir
from shoplens.sources import jdbc, tables

# The reporting cohort: actions logged 2026-10-03 to 2026-10-28 by users aged 20 to 50.
DEFAULT_COHORT = coh.CohortCondition(
    start_date="2026-10-03", end_date="2026-10-28", start_age=20, end_age=50
)


def scan_visit_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The visit log bound to the 13 action columns, failing on a missing column."""
    return tables.scan_typed_table(spark, tables.table_path(folder, "visit_action"), schemas.VISIT_ACTION)


def filter_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Visit actions of the reporting date range (log date as text, both ends included)."""
    c = DEFAULT_COHORT
    return coh.filter_date_range(tables.visit_actions(spark, folder), c.start_date, c.end_date)


def filter_age_range(spark: SparkSession, folder: str) -> DataFrame:
    """User profiles of the reporting age range; a null age never qualifies."""
    c = DEFAULT_COHORT
    return coh.filter_age_range(tables.user_profiles(spark, folder), c.start_age, c.end_age)


def join_actions_users(spark: SparkSession, folder: str) -> DataFrame:
    """Visit actions of known users, once per matching profile row."""
    return coh.join_actions_users(tables.visit_actions(spark, folder), tables.user_profiles(spark, folder))


def cohort_actions(spark: SparkSession, folder: str, condition=DEFAULT_COHORT) -> DataFrame:
    """Visit actions of the reporting cohort: date range joined to profiles in the age range."""
    return coh.cohort_actions(tables.visit_actions(spark, folder), tables.user_profiles(spark, folder), condition)


# The reporting cohort narrowed to female engineers and teachers; other conditions open.
DEFAULT_PROFILE_CONDITION = {
    "startDate": "2026-10-03", "endDate": "2026-10-28", "startAge": "20", "endAge": "50",
    "professionals": "engineer,teacher", "city": "", "gender": "female",
    "keywords": "", "categoryIds": "",
}


def cohort_profile_filter(spark: SparkSession, folder: str, condition=None) -> DataFrame:
    """Cohort actions narrowed by profession, city, gender, search keywords and categories.

    ``condition`` is a mapping or JSON text with the cohort keys plus
    ``professionals``, ``city``, ``gender``, ``keywords`` and ``categoryIds``
    as comma-separated values; an empty value leaves that condition open.
    """
    condition = DEFAULT_PROFILE_CONDITION if condition is None else condition
    filters = coh.ProfileFilters.parse(condition)
    return coh.cohort_profile_filter(
        tables.visit_actions(spark, folder),
        tables.user_profiles(spark, folder),
        tables.city_dim(spark, folder),
        condition,
        professionals=filters.professionals,
        city_names=filters.city_names,
        genders=filters.genders,
        keywords=filters.keywords,
        category_ids=filters.category_ids,
    )


def filter_product_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Visit actions that clicked a real product (id above 0)."""
    return reg.filter_product_clicks(tables.visit_actions(spark, folder))


def classify_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Each click, order or payment with the category ids of its one kind."""
    return cat.classify_actions(tables.visit_actions(spark, folder))


def explode_category_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order and payment list tokens, one row each with their list position."""
    return cat.explode_category_ids(tables.visit_actions(spark, folder))


def category_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per category and kind over the whole log."""
    return cat.category_kind_counts(tables.visit_actions(spark, folder))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Click, order and payment counts per category over the whole log."""
    return cat.category_counts(tables.visit_actions(spark, folder))


def _cohort_for_categories(spark: SparkSession, folder: str, condition) -> DataFrame:
    # Both the category ranking and the session ranking read the same narrow
    # projection of the cohort, so Spark reuses one shuffle of the join inputs.
    return coh.cohort_actions(
        tables.visit_actions(spark, folder), tables.user_profiles(spark, folder), condition
    ).select("session_id", "click_category_id", "order_category_ids", "pay_category_ids")


def top_categories(spark: SparkSession, folder: str, condition=DEFAULT_COHORT, n: int = 10) -> DataFrame:
    """The cohort's ten categories leading on clicks, then orders, then payments."""
    return cat.top_categories(_cohort_for_categories(spark, folder, condition), n)


def semi_join_top_categories(spark: SparkSession, folder: str, condition=DEFAULT_COHORT, n: int = 10) -> DataFrame:
    """The cohort's clicks on its ten leading categories."""
    cohort = _cohort_for_categories(spark, folder, condition)
    return cat.semi_join_top_categories(cohort, cat.top_categories(cohort, n))


def category_session_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per category and session over the whole log."""
    return cat.category_session_clicks(cat.category_clicks(tables.visit_actions(spark, folder)))


def top_sessions_per_category(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ten sessions with most clicks in every clicked category."""
    return cat.top_sessions_per_category(category_session_clicks(spark, folder), n)


def category_session_reports(
    actions: DataFrame, users: DataFrame, condition=DEFAULT_COHORT, n_categories: int = 10, n_sessions: int = 10
) -> tuple[DataFrame, DataFrame]:
    """The two cohort reports: top categories (task "01") and their top sessions (task "02").

    Both come from one (category, kind, click session) summary of the cohort,
    checkpointed to the shared folder, so the visit log is scanned and joined
    to the profiles once; left lazy, Catalyst would push each report's own
    filters into the summary and scan the log twice.
    """
    ensure_checkpoint_dir(actions.sparkSession)
    summary = cat.category_session_summary(coh.cohort_actions(actions, users, condition)).checkpoint(eager=True)
    top = cat.top_categories_from_summary(summary, n_categories)
    clicks = cat.top_category_session_clicks(summary, top)
    sessions = cat.top_sessions_per_category(clicks, n_sessions).select(
        F.lit(cat.SESSION_TASK_ID).alias("task_id"), "category_id", "session_id", "click_count"
    )
    return top, sessions


def category_session_report(
    spark: SparkSession,
    folder: str,
    condition=DEFAULT_COHORT,
    jdbc_url: str | None = None,
    jdbc_properties: dict | None = None,
) -> DataFrame:
    """Top sessions of the cohort's top categories.

    Inputs are read with their fixed schemas (a missing column fails the
    scan).  With ``jdbc_url`` the session rows are inserted into
    ``sessiontop10bycid`` and the category rows into ``category_top10``,
    both by column position and raising on any error.
    """
    actions = scan_visit_actions(spark, folder)
    users = tables.scan_typed_table(spark, tables.table_path(folder, "user_profile"), schemas.USER_PROFILE)
    top, sessions = category_session_reports(actions, users, condition)
    if jdbc_url is not None:
        jdbc.insert_positional(sessions, jdbc_url, "sessiontop10bycid", jdbc_properties)
        jdbc.insert_positional(top, jdbc_url, "category_top10", jdbc_properties)
    return sessions


def _city_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reg.city_click_counts(reg.join_clicks_cities(tables.visit_actions(spark, folder), tables.city_dim(spark, folder)))


def join_clicks_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Product clicks with the area and city name of a known city."""
    return reg.join_clicks_cities(tables.visit_actions(spark, folder), tables.city_dim(spark, folder))


def area_product_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Product clicks per area and product."""
    return reg.area_product_clicks(join_clicks_cities(spark, folder))


def city_click_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's clicks and share of its area's clicks on a product."""
    return reg.city_click_shares(_city_counts(spark, folder))


def format_click_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's share of an area and product as a two-decimal percentage."""
    return reg.format_click_shares(_city_counts(spark, folder))


def top_cities_with_rest(spark: SparkSession, folder: str) -> DataFrame:
    """The two cities with most clicks per area and product, and the rest."""
    return reg.top_cities_with_rest(_city_counts(spark, folder))


def city_ratio_remark(spark: SparkSession, folder: str) -> DataFrame:
    """A one-line remark per area and product on where its clicks came from."""
    return reg.city_ratio_remark(_city_counts(spark, folder))


def rank_area_products(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    """Products ranked by clicks within each area, ranks one to three, ties kept."""
    return reg.rank_area_products(area_product_clicks(spark, folder), top)


def join_product_names(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    """The ranked area products with their catalog names, named after ranking."""
    return reg.join_product_names(rank_area_products(spark, folder, top), tables.product_catalog(spark, folder))


def area_product_report(
    spark: SparkSession,
    folder: str,
    jdbc_url: str | None = None,
    jdbc_properties: dict | None = None,
) -> DataFrame:
    """Each area's top three products with their city remark.

    With ``jdbc_url`` the rows are appended to ``area_count_info``; a rerun
    appends again and any write error is raised.
    """
    report = reg.area_product_report(
        tables.visit_actions(spark, folder), tables.city_dim(spark, folder), tables.product_catalog(spark, folder)
    )
    if jdbc_url is not None:
        jdbc.append(report, jdbc_url, "area_count_info", jdbc_properties)
    return report


# Target page flow of the conversion report: pages 1 through 7 in order.
DEFAULT_PAGE_FLOW = "1,2,3,4,5,6,7"


def page_flow_conversion(spark: SparkSession, folder: str, flow: str = DEFAULT_PAGE_FLOW) -> DataFrame:
    """Sessions stepping from each page of ``flow`` to the next, and the conversion rate."""
    return pageflow.page_flow_conversion(tables.visit_actions(spark, folder), flow)


def recode_characters(spark: SparkSession, folder: str, source: str = "aeiou", target: str = "AEIOU") -> DataFrame:
    """Search keywords with their vowels recoded (a demonstration of literal recoding)."""
    actions = tables.visit_actions(spark, folder)
    return actions.where(F.col("search_keyword").isNotNull()).select(
        "search_keyword", text.recode_characters(F.col("search_keyword"), source, target).alias("recoded")
    )


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Span, depth and contents of every session."""
    return visits.session_summary(tables.visit_actions(spark, folder))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each day's new users are active again some days later."""
    return visits.user_retention(tables.visit_actions(spark, folder))


def products_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """For every product, the five most often ordered together with it."""
    return visits.products_ordered_together(tables.visit_actions(spark, folder))


def search_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """For each search term, how many sessions went on to click, order or pay."""
    return journeys.search_conversion(tables.visit_actions(spark, folder))


def unpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Products that users ordered and haven't paid for since."""
    return journeys.unpaid_orders(tables.visit_actions(spark, folder))


def purchase_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Category paths that visitors commonly take before they pay."""
    return journeys.purchase_paths(tables.visit_actions(spark, folder))


def basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products in an order that make a third one likely."""
    return baskets.basket_rules(tables.visit_actions(spark, folder))
