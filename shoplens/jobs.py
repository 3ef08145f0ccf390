"""Named jobs: every report and stream of the library by the name teams schedule it under."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import ad_reports, loads, shop_reports, streams

Job = Callable[[SparkSession, str], DataFrame]

BATCH_JOBS: dict[str, Job] = {
    "scan_typed_table": shop_reports.scan_visit_actions,
    "filter_date_range": shop_reports.filter_date_range,
    "filter_age_range": shop_reports.filter_age_range,
    "join_actions_users": shop_reports.join_actions_users,
    "cohort_actions": shop_reports.cohort_actions,
    "cohort_profile_filter": shop_reports.cohort_profile_filter,
    "filter_product_clicks": shop_reports.filter_product_clicks,
    "classify_actions": shop_reports.classify_actions,
    "explode_category_ids": shop_reports.explode_category_ids,
    "category_kind_counts": shop_reports.category_kind_counts,
    "category_counts": shop_reports.category_counts,
    "top_categories": shop_reports.top_categories,
    "semi_join_top_categories": shop_reports.semi_join_top_categories,
    "category_session_clicks": shop_reports.category_session_clicks,
    "top_sessions_per_category": shop_reports.top_sessions_per_category,
    "category_session_report": shop_reports.category_session_report,
    "join_clicks_cities": shop_reports.join_clicks_cities,
    "area_product_clicks": shop_reports.area_product_clicks,
    "city_click_shares": shop_reports.city_click_shares,
    "format_click_shares": shop_reports.format_click_shares,
    "top_cities_with_rest": shop_reports.top_cities_with_rest,
    "city_ratio_remark": shop_reports.city_ratio_remark,
    "rank_area_products": shop_reports.rank_area_products,
    "join_product_names": shop_reports.join_product_names,
    "area_product_report": shop_reports.area_product_report,
    "page_flow_conversion": shop_reports.page_flow_conversion,
    "recode_characters": shop_reports.recode_characters,
    "session_summary": loads.session_summary,
    "user_retention": shop_reports.user_retention,
    "products_ordered_together": shop_reports.products_ordered_together,
    "search_conversion": shop_reports.search_conversion,
    "unpaid_orders": shop_reports.unpaid_orders,
    "purchase_paths": shop_reports.purchase_paths,
    "basket_rules": shop_reports.basket_rules,
    "visit_depth_by_source": ad_reports.visit_depth_by_source,
    "product_recommendations": loads.product_recommendations,
    "ad_reach": loads.ad_reach,
    "unusual_ad_hours": ad_reports.unusual_ad_hours,
    "click_rings": ad_reports.click_rings,
    "ad_billing_report": ad_reports.ad_billing_report,
    "ad_payment_attribution": ad_reports.ad_payment_attribution,
    "parse_ad_logs": ad_reports.parse_ad_logs,
    "ad_log_rejects": ad_reports.ad_log_rejects,
    "ad_click_day": ad_reports.ad_click_day,
    "ad_log_publish": ad_reports.ad_log_publish,
    "daily_user_ad_clicks": ad_reports.daily_user_ad_clicks,
    "threshold_offenders": ad_reports.threshold_offenders,
    "daily_area_ad_clicks": ad_reports.daily_area_ad_clicks,
    "ad_counts_backfill": ad_reports.ad_counts_backfill,
    "serving_keys": ad_reports.serving_keys,
    "top_ads_per_area": ad_reports.top_ads_per_area,
    "top_ads_json": ad_reports.top_ads_json,
    "anti_join_blacklist": ad_reports.anti_join_blacklist,
    "merge_blacklist": ad_reports.merge_blacklist,
    "blacklist_backfill": ad_reports.blacklist_backfill,
    "fraud_ban_report": ad_reports.fraud_ban_report,
    "load_shop_tables": loads.load_shop_tables,
    "replace_table": loads.replace_table,
    "preview_table": loads.preview_table,
}

STREAM_JOBS: dict[str, Job] = {
    "ad_log_stream_source": streams.ad_log_stream_source,
    "ad_log_ingest": streams.ad_log_ingest,
    "stream_ad_counts": streams.stream_ad_counts,
    "stream_top_ads": streams.stream_top_ads,
    "ad_dashboard_job": streams.ad_dashboard_job,
    "serve_ad_counts": streams.serve_ad_counts,
    "serve_top_ads": streams.serve_top_ads,
    "stream_ad_counts_expiring": streams.stream_ad_counts_expiring,
    "ad_dashboard_expiring_top_ads": streams.ad_dashboard_expiring_top_ads,
    "advertiser_dashboard": streams.advertiser_dashboard,
    "live_visits": streams.live_visits,
    "searches_after_ads": streams.searches_after_ads,
    "click_fraud_job": streams.click_fraud_job,
    "stream_blacklist": streams.stream_blacklist,
    "stream_blacklist_filter": streams.stream_blacklist_filter,
    "serve_fraud_state": streams.serve_fraud_state,
}

ALL_JOBS: dict[str, Job] = {**BATCH_JOBS, **STREAM_JOBS}
