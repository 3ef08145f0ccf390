"""Physical plans stay JVM-side, prune columns and push filters to the scan."""

from shoplens.plans import ad_reports, shop_reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_or_cartesian_products(spark, small_dir):
    for fn in (shop_reports.category_session_report, shop_reports.area_product_report,
               ad_reports.blacklist_backfill, ad_reports.top_ads_json, shop_reports.page_flow_conversion):
        text = plan_text(fn(spark, small_dir))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, (fn.__name__, bad)


def test_date_filter_and_columns_reach_the_scan(spark, small_dir):
    text = plan_text(shop_reports.top_categories(spark, small_dir))
    assert "PushedFilters" in text and "date" in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "visit_action" in line][0]
    assert "search_keyword" not in scan and "action_time" not in scan


def test_top_k_and_window_limits_are_used(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_text(shop_reports.top_categories(spark, small_dir))
    assert "WindowGroupLimit" in plan_text(shop_reports.top_sessions_per_category(spark, small_dir))


def test_session_report_reads_its_checkpointed_summary_not_the_log(spark, small_dir):
    text = plan_text(shop_reports.category_session_report(spark, small_dir))
    assert "visit_action" not in text and "user_profile" not in text


def test_area_report_scans_the_log_once(spark, mid_dir):
    # On the tiniest tables adaptive execution re-plans the remark branch on its own;
    # from sf0.01 up the (area, product, city) shuffle is reused by all three consumers.
    df = shop_reports.area_product_report(spark, mid_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("+- == Initial Plan ==")[0]
    scans = [line for line in final.splitlines() if "FileScan parquet" in line and "visit_action" in line]
    assert len(scans) == 1, scans


def test_visit_depth_sums_up_the_log_once(spark, small_dir):
    text = plan_text(ad_reports.visit_depth_by_source(spark, small_dir))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert sum("visit_action" in line for line in scans) == 1 and len(scans) == 2, scans
