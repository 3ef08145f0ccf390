"""Streams over several micro-batches equal the whole-log batch results."""

import datetime as dt
import json
import uuid

import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import ads, fraud
from shoplens.plans import ad_reports, streams
from shoplens.session import delete_dir, list_dir, shared_dir
from shoplens.sources.adlog_stream import ad_log_stream, table_stream
from shoplens.sources.tables import ad_log, table_path
from shoplens.streaming import fraud as fraud_stream
from shoplens.streaming.fraud import ClickFraudStream, UserClicks
from tests.oracle import assert_same_rows
from tests.rows import ad_messages


def fresh(spark, name):
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def split_into_files(spark, folder, root, files=4):
    """The ad log as arrival-ordered message files; returns the source folder."""
    source = f"{root}/source"
    (ad_log(spark, folder).repartitionByRange(files, "arrival_ts")
     .sortWithinPartitions("arrival_ts").write.parquet(source))
    return source


def same(df_a, df_b):
    a = sorted(tuple(r) for r in df_a.collect())
    b = sorted(tuple(r) for r in df_b.select(*df_a.columns).collect())
    assert a == b


def test_dashboard_over_many_batches_equals_batch_totals(spark, small_dir):
    root = fresh(spark, "dash")
    source = split_into_files(spark, small_dir, root)
    dashboard = streams.run_dashboard(spark, source, f"{root}/job", max_per_trigger=1)
    same(dashboard.totals(), ad_reports.ad_counts_backfill(spark, small_dir))
    same(dashboard.top_ads(), ad_reports.top_ads_json(spark, small_dir))
    same(dashboard.served_totals(), ad_reports.ad_count_entries_backfill(spark, small_dir))


def test_fraud_stream_over_many_batches_equals_batch_replay(spark, small_dir):
    root = fresh(spark, "fraud")
    source = split_into_files(spark, small_dir, root, files=5)
    blocked = table_path(small_dir, "blocked_user")
    job = streams.run_fraud(spark, source, blocked, f"{root}/job", max_per_trigger=1)
    same(job.final_counters(), ad_reports.fraud_counters_backfill(spark, small_dir))
    same(job.blacklist(), ad_reports.blacklist_backfill(spark, small_dir).select("user_id", "ban_batch"))
    same(job.served_state(), ad_reports.fraud_state_backfill(spark, small_dir))
    same(job.served_blacklist(), ad_reports.merge_blacklist(spark, small_dir))


def test_fraud_users_who_share_a_slot_keep_their_own_counts(spark, small_dir):
    root = fresh(spark, "fraud-slots")
    source = split_into_files(spark, small_dir, root, files=3)
    blocked = table_stream(spark, table_path(small_dir, "blocked_user"), schemas.BLOCKED_USER)
    job = ClickFraudStream(spark, f"{root}/job", blocked, slots=3)
    job.start(ad_log_stream(spark, source, 1)).awaitTermination()
    same(job.final_counters(), ad_reports.fraud_counters_backfill(spark, small_dir))
    same(job.blacklist(), ad_reports.blacklist_backfill(spark, small_dir).select("user_id", "ban_batch"))


def test_fraud_state_is_read_once_for_all_users_of_a_slot():
    calls = []

    class Store:
        """Stands in for the state store and notes each access."""

        def get(self):
            calls.append("get")

        def getValue(self, key):
            calls.append("getValue")

        def updateValue(self, key, value):
            calls.append("updateValue")

    counting = UserClicks(100)
    counting.listings = counting.months = Store()
    # Made-up clicks of 50 users in one month.
    rows = [Row(user_id=f"u{k}", clicks=json.dumps([["2026-10-01", "1", 7, 2]])) for k in range(50)]
    out = list(counting.handleInputRows((0,), iter(rows), None))
    assert [json.loads(r.changes) for r in out] == [[{"day": "2026-10-01", "ads_id": "1", "clicks": 2}]] * 50
    assert calls == ["get", "getValue", "updateValue"]


def test_fraud_clicks_are_packed_without_converting_each_user(monkeypatch):
    converted = []
    plain = json.dumps
    monkeypatch.setattr(fraud_stream.json, "dumps", lambda value: converted.append(value) or plain(value))
    # Made-up clicks: each of 500 users clicks the first ad twice and the others once.
    ads_clicked = ["1", "1", 'a"\\é', "3"]
    rows = [{"user_id": f"u{k}", "day": None if ad == "3" else "2026-10-01", "ads_id": ad, "batch": 7} for ad in ads_clicked for k in range(500)]
    packed = [r for b in fraud_stream._by_user(iter([pa.RecordBatch.from_pylist(rows)])) for r in b.to_pylist()]
    assert sorted(r["user_id"] for r in packed) == sorted(f"u{k}" for k in range(500))
    for r in packed:
        clicks = json.loads(r["clicks"])
        assert len(clicks) == 3
        assert all(c in clicks for c in (["2026-10-01", "1", 7, 2], ["2026-10-01", 'a"\\é', 7, 1], [None, "3", 7, 1]))
    assert len(converted) == 5


def test_fraud_stream_matches_its_statement_on_odd_tables(spark, odd_dir):
    from shoplens.plans import reference_sql

    assert_same_rows(streams.click_fraud_job(spark, odd_dir), odd_dir, reference_sql.statement("click_fraud_job"))


def _burst(spark, user, n, arrival_second):
    # Made-up clicks of one user on one ad for the test.
    values = [f"1790000000000 North Varn {user} 1"] * n
    return ad_messages(spark, values, [arrival_second] * n)


class FraudRun:
    """A fraud stream fed one micro-batch at a time."""

    def __init__(self, spark, name, blocked=True):
        self.spark, self.root = spark, fresh(spark, name)
        self.block([])
        self.job = ClickFraudStream(spark, f"{self.root}/job", table_stream(spark, f"{self.root}/blocked", schemas.BLOCKED_USER) if blocked else None)

    def block(self, users):
        self.spark.createDataFrame([(u,) for u in users], "user_id string").write.mode("append").parquet(f"{self.root}/blocked")

    def read(self, *batches):
        for raw in batches:
            raw.coalesce(1).write.mode("append").parquet(f"{self.root}/source")
            self.resume()

    def resume(self):
        for start in (self.job.start, self.job.start_filter):
            start(ad_log_stream(self.spark, f"{self.root}/source")).awaitTermination()

    def replay_last(self):
        """As after a stop between the last micro-batch's writes and its commit."""
        commits = f"{self.job.checkpoint}/commits"
        last = max(int(n) for n in list_dir(self.spark, commits) if n.isdigit())
        delete_dir(self.spark, f"{commits}/{last}")
        self.resume()

    def counters(self):
        return sorted((r.user_id, r.ads_id, r.clicks, r.banned) for r in self.job.final_counters().collect())


def test_fraud_batches_of_60_freeze_at_120(spark):
    run = FraudRun(spark, "freeze", blocked=False)
    run.read(*(_burst(spark, "u", 60, 1_790_000_000 + 5 * i) for i in range(3)))
    assert run.counters() == [("u", "1", 120, True)]
    assert [r.ban_batch for r in run.job.blacklist().collect()] == [1_790_000_000 // 5 + 1]


def test_replayed_fraud_batch_changes_nothing(spark):
    run = FraudRun(spark, "replay")
    run.read(_burst(spark, "u", 70, 1_790_000_000))
    run.replay_last()
    assert run.counters() == [("u", "1", 70, False)]
    run.read(_burst(spark, "u", 40, 1_790_000_005))
    run.replay_last()
    assert run.counters() == [("u", "1", 110, True)]
    assert run.job.accepted_messages().count() == 110


def test_split_arrival_batch_counts_in_full(spark):
    """An arrival batch cut across two micro-batches still counts in full for its crossing user."""
    run = FraudRun(spark, "split")
    run.read(_burst(spark, "u", 100, 1_790_000_000), _burst(spark, "u", 5, 1_790_000_001), _burst(spark, "u", 5, 1_790_000_010))
    assert run.counters() == [("u", "1", 105, True)]


def test_stream_source_delivers_every_message_once(spark, small_dir):
    got = streams.ad_log_stream_source(spark, small_dir)
    assert got.count() == ad_log(spark, small_dir).count()
    assert got.select("kafka_partition", "kafka_offset").distinct().count() == got.count()


def test_ingest_splits_valid_and_rejected(spark, small_dir):
    clicks = streams.ad_log_ingest(spark, small_dir)
    total = ad_log(spark, small_dir).count()
    rejects = ad_reports.ad_log_rejects(spark, small_dir).count()
    assert clicks.count() + rejects == total


def test_restart_continues_totals(spark, small_dir):
    root = fresh(spark, "restart")
    source = f"{root}/source"
    raw = ad_log(spark, small_dir)
    cut = raw.agg(F.expr("percentile_approx(kafka_offset, 0.5)")).first()[0]
    raw.where(F.col("kafka_offset") < cut).write.mode("append").parquet(source)
    streams.run_dashboard(spark, source, f"{root}/job")
    raw.where(F.col("kafka_offset") >= cut).write.mode("append").parquet(source)
    resumed = streams.run_dashboard(spark, source, f"{root}/job")
    same(resumed.totals(), ad_reports.ad_counts_backfill(spark, small_dir))


def ads_day(ts_ms):
    return dt.datetime.fromtimestamp(ts_ms / 1000, dt.timezone.utc).strftime("%Y-%m-%d")


def test_fraud_day_keys_are_utc_days(spark, small_dir):
    counters = ad_reports.fraud_counters_backfill(spark, small_dir)
    assert counters.where(~F.col("day").rlike(r"^\d{4}-\d{2}-\d{2}$")).count() == 0
    assert fraud.DEFAULT_THRESHOLD == 100


def test_fraud_stream_resumes_after_a_stop(spark, small_dir):
    root = fresh(spark, "fraud-resume")
    source = f"{root}/source"
    raw = ad_log(spark, small_dir)
    cut = raw.agg(F.expr("percentile_approx(unix_micros(arrival_ts), 0.6)")).first()[0]
    early = F.unix_micros("arrival_ts") < F.lit(cut)
    raw.where(early).write.mode("append").parquet(source)
    blocked = table_path(small_dir, "blocked_user")
    streams.run_fraud(spark, source, blocked, f"{root}/job")
    raw.where(~early).write.mode("append").parquet(source)
    resumed = streams.run_fraud(spark, source, blocked, f"{root}/job")
    same(resumed.final_counters(), ad_reports.fraud_counters_backfill(spark, small_dir))
    resumed.start_filter(ad_log_stream(spark, source)).awaitTermination()
    same(resumed.accepted_messages(), ad_reports.accepted_ad_clicks(spark, small_dir))


def test_ingest_resumes_without_loss_or_repeats(spark, small_dir):
    from shoplens.streaming.ingest import AdLogIngest

    root = fresh(spark, "ingest-resume")
    source = f"{root}/source"
    raw = ad_log(spark, small_dir)
    cut = raw.agg(F.expr("percentile_approx(unix_micros(arrival_ts), 0.5)")).first()[0]
    early = F.unix_micros("arrival_ts") < F.lit(cut)
    raw.where(early).write.mode("append").parquet(source)
    ingest = AdLogIngest(spark, f"{root}/job")
    # The log arrives in two parts, earlier then later arrivals; the ingest stops in between.
    for part in (1, 2):
        ingest.start_clicks(ad_log_stream(spark, source)).awaitTermination()
        ingest.start_rejects(ad_log_stream(spark, source)).awaitTermination()
        ingest.start_messages(ad_log_stream(spark, source)).awaitTermination()
        if part == 1:
            raw.where(~early).write.mode("append").parquet(source)
    cols = ["kafka_partition", "kafka_offset", "ts", "day", "area", "city", "user_id", "ads_id"]
    same(ingest.clicks(), ads.valid_clicks(raw).select(*cols))
    same(ingest.rejects(), ads.ad_log_rejects(raw))
    same(ingest.messages(), raw)


def test_stream_source_reads_a_table_folder(spark, small_dir):
    root = fresh(spark, "folder-source")
    table = f"{root}/ad_log.parquet"
    ad_log(spark, small_dir).repartition(3).write.parquet(table)
    got = streams.run_dashboard(spark, table, f"{root}/job")
    same(got.totals(), ad_reports.ad_counts_backfill(spark, small_dir))


def test_messages_read_late_move_the_listing_back(spark):
    """A slow topic partition delivers an earlier burst last: bans, counters and accepted messages all follow."""
    run = FraudRun(spark, "lag")
    start = 1_790_000_000
    bursts = [(60, 7200), (60, 7205), (50, 0), (60, 5)]  # clicks, and seconds after the start that they arrived
    raws = [_burst(spark, "u", n, start + s).withColumn("kafka_partition", F.lit(i)) for i, (n, s) in enumerate(bursts)]
    run.read(*raws)
    run.replay_last()
    every = raws[0].union(raws[1]).union(raws[2]).union(raws[3])
    clicks = fraud.with_arrival_batch(ads.valid_clicks(every))
    bans = fraud.ban_batches(fraud.batch_counts(clicks), spark.createDataFrame([], "user_id string"))
    assert [r.ban_batch for r in run.job.blacklist().collect()] == [r.ban_batch for r in bans.collect()] == [start // 5 + 1]
    assert run.counters() == [("u", "1", 110, True)]
    assert run.job.accepted_messages().count() == 110


def test_a_listing_ends_the_users_clicks_on_other_days(spark):
    run = FraudRun(spark, "days")
    start = 1_790_000_000
    others = [ad_messages(spark, [f"{ts} North Varn u 2"] * 7, [start + 20] * 7) for ts in (1790100000000, 1800100000000)]
    run.read(others[0].union(others[1]), _burst(spark, "u", 100, start))
    assert run.counters() == [("u", "1", 100, True)]
    assert {(r.field, r.value) for r in run.job.store.current().collect()} == {("u_1", "100"), ("u_2", "0"), ("u", None)}


def test_a_user_blocked_by_hand_is_filtered_from_the_next_batch(spark):
    run = FraudRun(spark, "hand")
    run.block(["a"])
    for i in range(3):
        run.read(_burst(spark, "a", 3, 1_790_000_000 + 10 * i).union(_burst(spark, "b", 3, 1_790_000_000 + 10 * i)))
        run.block(["b", "a"])
    assert run.counters() == [("b", "1", 3, True)]
    assert [r.user_id for r in run.job.accepted_messages().collect()] == ["b"] * 3


class Stopped:
    """A serving store that is gone."""

    def upsert(self, entries, batch_id):
        raise InterruptedError
