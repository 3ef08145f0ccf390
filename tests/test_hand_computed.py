"""Whole reports over a few rows, with results worked out by hand; all rows are made up for the tests."""
from shoplens.operators import ads, baskets, sessions
from shoplens.plans.shop_reports import category_session_reports
from tests.rows import action, actions, ad_messages, users


def test_ad_clicks_of_a_day_and_area_span_its_cities(spark):
    raw = ad_messages(spark, ["1790000000000 North Varn u 1", "1790000000001 North Olm v 1", "1790000000002 South Varn u 1", "1790000000003 North Varn u 2"])
    got = sorted(tuple(r) for r in ads.daily_area_ad_clicks(ads.valid_clicks(raw)).collect())
    assert got == [("2026-09-21", "North", "1", 2), ("2026-09-21", "North", "2", 1), ("2026-09-21", "South", "1", 1)]


def test_top_ads_are_served_by_day_and_area(spark):
    clicks = ["1"] * 3 + ["2"] * 5 + ["3"] + ["10"]
    raw = ad_messages(spark, [f"1790000000000 North Varn u {ad}" for ad in clicks])
    top = ads.top_ads_json(ads.top_ads_per_area(ads.daily_area_ad_clicks(ads.valid_clicks(raw))))
    assert [tuple(r) for r in ads.top_ads_entries(top).collect()] == [
        ("top3_ads_per_day:2026-09-21", "North", '[{"2":5},{"1":3},{"10":1}]')]


def test_category_and_session_reports(spark):
    rows = [action(user_id=1, session_id="a", click_category_id=5)] * 3 + [action(user_id=1, session_id="b", click_category_id=5)] * 2
    rows += [action(user_id=1, session_id="a", order_category_ids="6,5,6"), action(user_id=1, session_id="b", pay_category_ids="6")]
    rows += [action(user_id=2, session_id="c", click_category_id=7)] * 9  # too young
    top, busiest = category_session_reports(actions(spark, rows), users(spark, [(1, 30), (2, 9)]), {"startAge": 20})
    assert [tuple(r)[1:] for r in top.collect()] == [("5", 5, 1, 0), ("6", 0, 2, 1)]
    assert sorted(tuple(r)[1:] for r in busiest.collect()) == [("5", "a", 3), ("5", "b", 2)]


def test_sessions_across_midnight_and_a_change_of_clocks(spark):
    rows = actions(spark, [
        action(action_time="2026-10-24 23:59:50", page_id=1, search_keyword="lamp"), action(action_time="2026-10-25 03:00:10", page_id=2, click_category_id=0),
        action(action_time=None, page_id=2, order_category_ids="1", pay_category_ids="1"), action(session_id="t", action_time=None, pay_category_ids="1,2")])
    got = {r.session_id: tuple(r)[4:] for r in sessions.session_summary(rows).collect()}
    assert got == {"s1": (10820, 3, 2, 1, 1, 1, 0), "t": (None, 1, 1, 0, 0, 0, 1)}


def test_basket_rules(spark):
    orders = ["1,2,3", "3,2,,1,1", "1,2", "2,3", "4", "", "10,9,2"]
    rows = [action(session_id=f"s{k}", order_product_ids=ids) for k, ids in enumerate(orders)]
    log = actions(spark, [*rows, rows[0], action(session_id="x")])  # a copy of an order, and no order
    got = {(r.product_a, r.product_b, r.product_c): (r.orders, round(r.confidence, 6), round(r.lift, 6)) for r in baskets.basket_rules(log).collect()}
    # Seven orders; 1 and 2 are together in three, 1 and 3 in two, 2 and 3 in three.
    assert got == {
        ("1", "2", "3"): (2, round(2 / 3, 6), round(2 / 3 / (3 / 7), 6)),
        ("1", "3", "2"): (2, 1.0, round(1 / (5 / 7), 6)),
        ("2", "3", "1"): (2, round(2 / 3, 6), round(2 / 3 / (3 / 7), 6)),
    }
