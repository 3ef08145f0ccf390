"""Typed scans, warehouse loads, JDBC sinks and the serving store."""

import uuid

import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.plans import shop_reports
from shoplens.session import shared_dir
from shoplens.sources import tables
from shoplens.sources.serving import ServingStore
from tests.rows import ad_messages


def test_bind_schema_orders_and_drops_extra_columns(spark, small_dir):
    raw = spark.read.parquet(tables.table_path(small_dir, "city_dim")).withColumn("extra", F.lit(1))
    bound = tables.bind_schema(raw.select("area", "extra", "city_name", "city_id"), schemas.CITY_DIM)
    assert bound.columns == ["city_id", "city_name", "area"]
    assert bound.count() == raw.count()


def test_bind_schema_fails_on_missing_or_incompatible_column(spark, small_dir):
    raw = spark.read.parquet(tables.table_path(small_dir, "city_dim"))
    with pytest.raises(tables.SchemaMismatch):
        tables.bind_schema(raw.drop("area"), schemas.CITY_DIM)
    with pytest.raises(tables.SchemaMismatch):
        tables.bind_schema(raw.withColumn("city_id", F.lit("x")), schemas.CITY_DIM)


def _derby():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def test_serving_store_upserts_and_replays(spark):
    store = ServingStore(spark, f"{shared_dir(spark)}/serving-{uuid.uuid4().hex[:8]}")
    entries = spark.createDataFrame([("h", "a", "1"), ("h", "b", "2")], schemas.SERVING_ENTRY)
    store.upsert(entries, 0)
    store.upsert(spark.createDataFrame([("h", "a", "5")], schemas.SERVING_ENTRY), 1)
    store.upsert(spark.createDataFrame([("h", "a", "5")], schemas.SERVING_ENTRY), 1)
    assert sorted(map(tuple, store.current().collect())) == [("h", "a", "5"), ("h", "b", "2")]


def test_category_report_writes_both_tables_by_position(spark, small_dir):
    url = _derby()
    sessions = shop_reports.category_session_report(spark, small_dir, jdbc_url=url)
    stored = spark.read.jdbc(url, "sessiontop10bycid")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, sessions.collect()))
    top = spark.read.jdbc(url, "category_top10")
    assert top.count() == 10 and {r[0] for r in top.collect()} == {"01"}


def test_backfill_overwrites_serving_totals(spark, small_dir):
    from shoplens.plans import ad_reports

    root = f"{shared_dir(spark)}/serving-{uuid.uuid4().hex[:8]}"
    store = ServingStore(spark, root)
    expected = ad_reports.ad_count_entries_backfill(spark, small_dir)
    field = expected.first().field

    def stream_batch(value, batch_id):
        rows = [("date:area:city:ads", "stale", "1"), ("date:area:city:ads", field, value)]
        store.upsert(spark.createDataFrame(rows, schemas.SERVING_ENTRY), batch_id)

    def served():
        return {r.field: r.value for r in store.hash_entries("date:area:city:ads").collect()}

    stream_batch("-5", 900)
    ad_reports.ad_counts_backfill(spark, small_dir, serving_root=root)
    totals = {r.field: r.value for r in expected.collect()}
    assert served() == {**totals, "stale": "1"}
    stream_batch("-5", 900)  # the newest batch, replayed after the repair
    assert served() == {**totals, "stale": "1"}
    stream_batch("77", 901)
    assert served() == {**totals, "stale": "1", field: "77"}


def test_published_lines_replay_through_the_parser(spark, small_dir):
    from shoplens.operators import ads
    from shoplens.sources.adlog_stream import publish, published

    folder = f"{shared_dir(spark)}/publish-{uuid.uuid4().hex[:8]}"
    # Made-up messages with times beyond 64 bits and line breaks inside fields.
    odd = ad_messages(spark, ["9" * 20 + " North Varn u 1", "1790000000000 North Va\nrn u\r\n 1 more", "0001 a b c d", "1 a\u2028 b c \\"])
    raw = tables.ad_log(spark, small_dir).union(odd)
    clicks = ads.valid_clicks(raw)
    publish(ads.publish_lines(raw), folder)
    lines = published(spark, folder)
    assert {"9" * 20 + " North Varn u 1", "1 a b c d"} <= {r.value for r in lines.collect()}
    replayed = ads.valid_clicks(lines.select(
        F.lit(0).alias("kafka_partition"), F.lit(0).cast("long").alias("kafka_offset"),
        F.current_timestamp().alias("arrival_ts"), "value"))
    cols = ["ts", "day", "area", "city", "user_id", "ads_id"]
    assert sorted(map(str, replayed.select(*cols).collect())) == sorted(map(str, clicks.select(*cols).collect()))


def test_serving_commands_map_values_and_set_members():
    from shoplens.sources.serving import serving_commands

    rows = [("date:area:city:ads", "d:a:c:1", "5"), ("blacklist", "42", None)]
    assert serving_commands(rows) == [("HSET", "date:area:city:ads", "d:a:c:1", "5"), ("SADD", "blacklist", "42")]
