"""Hand-computed cases for the report semantics."""

import pytest
from pyspark.sql import functions as F

from shoplens.functions.adlog import zoned_day
from shoplens.functions.text import recode_characters
from shoplens.operators import ads, fraud
from tests.rows import  ad_messages, users


def rows_of(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


# --- cohorts -------------------------------------------------------------


# --- categories ----------------------------------------------------------


# --- areas ---------------------------------------------------------------

def _city_counts(spark, counts):
    """(area, product, city, clicks) rows as a city-count frame."""
    return spark.createDataFrame(counts, "area string, click_product_id bigint, city_name string, clicks bigint")


# --- ad log --------------------------------------------------------------

def test_parse_keeps_extra_fields_and_rejects_the_rest(spark):
    # Made-up messages for the test, most of them deliberately malformed.
    raw = ad_messages(spark, ["1 a b u 5 extra", "1 a b", "x a b u 5", "1 a  b u", "", "1.5 a b u 5"])
    parsed = rows_of(ads.parse_ad_logs(raw), "kafka_offset", "valid", "ts", "ads_id")
    assert parsed[0] == (0, True, 1, "5")
    assert all(not valid for _, valid, _, _ in parsed[1:])
    reasons = rows_of(ads.ad_log_rejects(raw), "kafka_offset", "reason")
    assert reasons == [(1, "too_few_fields"), (2, "bad_ts"), (3, "empty_field"),
                       (4, "too_few_fields"), (5, "bad_ts")]


def test_strict_parsing_fails_on_a_malformed_message(spark):
    # Made-up messages for the test; the second is deliberately truncated.
    raw = ad_messages(spark, ["1 a b u 5", "1 a b"])
    assert ads.valid_clicks(raw).count() == 1
    with pytest.raises(Exception, match="malformed ad-log message"):
        ads.valid_clicks(raw, strict=True).collect()
    assert ads.valid_clicks(ad_messages(spark, ["1 a b u 5"]), strict=True).count() == 1


def test_day_in_utc_and_other_zones_independent_of_session_zone(spark):
    df = spark.createDataFrame([(1552320000000,)], "ts bigint")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = df.select(zoned_day(F.col("ts")), zoned_day(F.col("ts"), "Asia/Shanghai"),
                        zoned_day(F.col("ts"), "+08:00")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert tuple(got) == ("2019-03-11", "2019-03-12", "2019-03-12")


def _clicks(spark, specs):
    """Made-up ad clicks for the tests; specs: (user, ad, ts_ms, count, arrival_second)."""
    values, arrivals = [], []
    for user, ad, ts, count, arrival in specs:
        values += [f"{ts} North Varn {user} {ad}"] * count
        arrivals += [arrival] * count
    return ads.valid_clicks(ad_messages(spark, values, arrivals))


DAY1 = 1_790_000_000_000
DAY2 = DAY1 + 86_400_000


def test_threshold_is_per_day_and_ad(spark):
    clicks = _clicks(spark, [("u99", "1", DAY1, 99, 0), ("u100", "1", DAY1, 100, 0),
                             ("ads", "1", DAY1, 60, 0), ("ads", "2", DAY1, 60, 0),
                             ("days", "1", DAY1, 60, 0), ("days", "1", DAY2, 60, 0)])
    assert rows_of(ads.threshold_offenders(clicks, 100)) == [("u100",)]


def test_crossing_batch_counts_in_full_then_counters_freeze(spark):
    start = 1_790_000_000
    clicks = fraud.with_arrival_batch(_clicks(spark, [("u", "1", DAY1, 60, start),
                                                      ("u", "1", DAY1, 60, start + 5),
                                                      ("u", "1", DAY1, 60, start + 10)]))
    counts = fraud.batch_counts(clicks)
    blocked = spark.createDataFrame([("b",)], "user_id string")
    bans = fraud.ban_batches(counts, blocked, 100)
    assert rows_of(bans.where("user_id = 'u'"), "ban_batch") == [(start // 5 + 1,)]
    assert rows_of(fraud.fraud_counters(counts, bans), "clicks", "banned") == [(120, True)]


def test_ban_cause_is_the_counter_that_crossed(spark):
    start = 1_790_000_000
    clicks = fraud.with_arrival_batch(_clicks(spark, [("u", "1", DAY1, 60, start), ("u", "2", DAY1, 30, start),
                                                      ("u", "1", DAY1, 60, start + 5), ("u", "2", DAY1, 90, start + 10)]))
    counts = fraud.batch_counts(clicks)
    bans = fraud.ban_batches(counts, spark.createDataFrame([], "user_id string"), 100)
    causes = rows_of(fraud.ban_causes(counts, bans, 100), "ads_id", "ban_batch", "clicks")
    assert causes == [("1", start // 5 + 1, 120)]


def test_blocked_users_are_dropped_from_the_start(spark):
    clicks = fraud.with_arrival_batch(_clicks(spark, [("b", "1", DAY1, 3, 0), ("u", "1", DAY1, 2, 0)]))
    blocked = spark.createDataFrame([("b",)], "user_id string")
    bans = fraud.ban_batches(fraud.batch_counts(clicks), blocked, 100)
    assert rows_of(fraud.accepted_clicks(clicks, bans), "user_id") == [("u",), ("u",)]
    assert rows_of(fraud.anti_join_blacklist(clicks, blocked), "user_id") == [("u",), ("u",)]


def test_merge_blacklist_never_removes(spark):
    old = spark.createDataFrame([("a",), ("b",)], "user_id string")
    new = spark.createDataFrame([("b",), ("c",)], "user_id string")
    assert rows_of(fraud.merge_blacklist(old, new)) == [("a",), ("b",), ("c",)]


def test_top_ads_ties_by_text_and_json_shape(spark):
    counts = spark.createDataFrame([("d", "N", a, 5) for a in ("1", "2", "3", "10")],
                                   "day string, area string, ads_id string, clicks bigint")
    top = ads.top_ads_per_area(counts, 3)
    assert [r.ads_id for r in top.orderBy("rn").collect()] == ["1", "10", "2"]
    ranked = spark.createDataFrame([("d", "N", 1, "1", 390), ("d", "N", 2, "6", 388), ("d", "N", 3, "5", 385)],
                                   "day string, area string, rn int, ads_id string, clicks bigint")
    assert ads.top_ads_json(ranked).first().top3 == '[{"1":390},{"6":388},{"5":385}]'


def test_publish_lines_parse_back_to_the_same_clicks(spark):
    raw = ad_messages(spark, [f"{DAY1} North Varn 7 3", f"{DAY1} North Varn 7 3", f"{DAY2} North Varn 8 4 more", "x North Varn 8 4"])
    clicks = ads.valid_clicks(raw)
    lines = ads.publish_lines(raw)
    again = ads.valid_clicks(lines.select(F.lit(0).alias("kafka_partition"), F.lit(0).cast("long").alias("kafka_offset"),
                                          F.current_timestamp().alias("arrival_ts"), "value"))
    cols = ["ts", "day", "area", "city", "user_id", "ads_id"]
    assert rows_of(again, *cols) == rows_of(clicks, *cols)


def test_serving_keys_round_trip(spark):
    clicks = _clicks(spark, [("7", "3", DAY1, 2, 0)])
    row = ads.serving_keys(clicks).first()
    assert (row.day2, row.area2, row.city2, row.ads2) == (row.day, row.area, row.city, row.ads_id)


# --- text ----------------------------------------------------------------

def test_recode_is_literal_and_simultaneous(spark):
    df = spark.createDataFrame([("abcdaf",), ("ab",), ("a.c",)], "t string")
    assert [r[0] for r in df.select(recode_characters(F.col("t"), "ac", "AB")).collect()] == ["AbBdAf", "Ab", "A.B"]
    assert [r[0] for r in df.select(recode_characters(F.col("t"), "ab", "bc")).collect()][1] == "bc"
    with pytest.raises(ValueError):
        recode_characters(F.col("t"), "abc", "x")
