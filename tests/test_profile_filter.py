"""The profile-filtered cohort against a direct statement of the same conditions."""

import os

import duckdb
from shoplens.plans import shop_reports


def _duckdb(folder, where_profile, where_action, join_city=""):
    va = os.path.join(folder, "visit_action.parquet")
    up = os.path.join(folder, "user_profile.parquet")
    cd = os.path.join(folder, "city_dim.parquet")
    sql = f"""
        SELECT a.* FROM '{va}' a JOIN '{up}' u ON a.user_id = u.user_id
        {join_city}
        WHERE a.date BETWEEN '2026-10-03' AND '2026-10-28' AND u.age BETWEEN 20 AND 50
          AND {where_profile} AND {where_action}"""
    return sorted(tuple(r) for r in duckdb.sql(sql.replace("{cd}", cd)).fetchall())


def _spark(spark, folder, condition):
    return sorted(tuple(r) for r in shop_reports.cohort_profile_filter(spark, folder, condition).collect())


def test_default_conditions(spark, small_dir):
    expected = _duckdb(small_dir, "lower(trim(u.professional)) IN ('engineer', 'teacher') "
                                  "AND lower(trim(u.gender)) = 'female'", "true")
    assert len(expected) > 0
    assert _spark(spark, small_dir, None) == expected


def test_city_keyword_and_category_conditions(spark, small_dir):
    condition = {
        "startDate": "2026-10-03", "endDate": "2026-10-28", "startAge": "20", "endAge": "50",
        "professionals": "", "gender": "", "keywords": "", "categoryIds": "3,7",
        "city": "Varnholm,Quessa,Lindmar",
    }
    expected = _duckdb(
        small_dir, "true",
        "(CAST(a.click_category_id AS VARCHAR) IN ('3', '7') "
        " OR list_has_any(string_split(coalesce(a.order_category_ids, ''), ','), ['3', '7']) "
        " OR list_has_any(string_split(coalesce(a.pay_category_ids, ''), ','), ['3', '7'])) "
        "AND c.city_name IN ('Varnholm', 'Quessa', 'Lindmar')",
        "JOIN '{cd}' c ON a.city_id = c.city_id",
    )
    assert len(expected) > 0
    assert _spark(spark, small_dir, condition) == expected
    with_keywords = dict(condition, categoryIds="", city="", keywords="  Kettle ,desk lamp,耳机")
    expected_kw = _duckdb(small_dir, "true", "lower(trim(a.search_keyword)) IN ('kettle', 'desk lamp', '耳机')")
    assert len(expected_kw) > 0
    assert _spark(spark, small_dir, with_keywords) == expected_kw
