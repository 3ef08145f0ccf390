"""Visits and searches after ads do not depend on how the logs are cut, nor on what arrives first."""

import json
import random
import uuid
from types import SimpleNamespace

import pyarrow as pa

from shoplens import schemas
from shoplens.operators import ads
from shoplens.plans import reference_sql, streams
from shoplens.session import delete_dir, list_dir, shared_dir
from shoplens.sources.adlog_stream import action_stream, ad_log_stream
from shoplens.sources.tables import ad_log, registered_ads, visit_actions
from shoplens.streaming.ad_searches import AdSearches
from shoplens.streaming.advertisers import AdvertiserDashboard
from shoplens.streaming.visits import IDLE_MS, LiveVisits, UserVisits, _parts_of_visits
from tests.oracle import assert_same_rows
from tests.rows import ad_messages


def fresh(spark, name):
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def test_streams_match_their_statements(spark, small_dir, odd_dir):
    for name in ("live_visits", "searches_after_ads", "advertiser_dashboard"):
        for folder in (small_dir, odd_dir):
            assert_same_rows(getattr(streams, name)(spark, folder), folder, reference_sql.statement(name))


def plain_visits(clicks):
    """{(user, start): (end, clicks, ads)}"""
    out, last = {}, {}
    for user, ts, ad in sorted(clicks):
        if user not in last or ts - out[last[user]][0] > IDLE_MS:
            last[user] = user, ts
            out[user, ts] = (ts, 0, set())
        _, n, seen = out[last[user]]
        out[last[user]] = ts, n + 1, seen | {ad}
    return {k: (end, n, len(seen)) for k, (end, n, seen) in out.items()}


def test_a_user_sends_one_row_for_many_batches_of_clicks():
    # Made-up clicks of one user, a minute apart, each in a batch of its own.
    batches = [pa.RecordBatch.from_pydict({"user_id": ["u"], "ts": [k * 60_000], "ads_id": ["1"]}) for k in range(20)]
    sent = [row for batch in _parts_of_visits(IDLE_MS)(iter(batches)) for row in batch.to_pylist()]
    assert [(r["user_id"], json.loads(r["visits"])) for r in sent] == [("u", [[0, 19 * 60_000, 20, ["1"]]])]


class Slot:
    """State of one slot in memory, with the timers set."""

    def __init__(self):
        self.values, self.timers = {}, []

    def getMapState(self, name, *schema):
        return SimpleNamespace(getValue=self.values.get, updateValue=self.values.__setitem__)

    def getValueState(self, name, schema):
        return SimpleNamespace(get=lambda: self.values.get(name), update=lambda value: self.values.__setitem__(name, value))

    def registerTimer(self, at):
        self.timers.append(at)


def test_users_of_a_slot_share_a_timer():
    slot, visits = Slot(), UserVisits(IDLE_MS)
    visits.init(slot)
    # Made-up clicks of 50 users, a minute apart.
    clicks = [SimpleNamespace(user_id=f"u{k}", visits=json.dumps([[k * 60_000, k * 60_000, 1, ["1"]]])) for k in range(50)]
    told = list(visits.handleInputRows((7,), iter(clicks), None))
    assert len(told) == 50 and slot.timers == [IDLE_MS]
    # The newest click is 20 minutes past the first visit's idle time: a visit that may still take it in goes on.
    now = SimpleNamespace(getCurrentWatermarkInMs=lambda: IDLE_MS + 20 * 60_000)
    over = [r.user_id for r in visits.handleExpiredTimer((7,), now, SimpleNamespace(getExpiryTimeInMs=lambda: IDLE_MS))]
    assert over == [f"u{k}" for k in range(20)] and slot.timers == [IDLE_MS, IDLE_MS + 20 * 60_000]
    assert not list(visits.handleExpiredTimer((7,), now, SimpleNamespace(getExpiryTimeInMs=lambda: IDLE_MS)))


def test_late_clicks_extend_and_join_visits(spark):
    draw = random.Random(8)
    base, minute = 1_790_000_000_000, 60_000
    # Made-up clicks of a few users over ten hours, read in any order.
    clicks = [(f"u{draw.randint(0, 3)}", base + draw.randint(0, 600) * minute, str(draw.randint(1, 5))) for _ in range(60)]
    clicks += [("late", base, "1"), ("late", base + 50 * minute, "2")]
    root = fresh(spark, "visits")
    job = LiveVisits(spark, f"{root}/job")
    seen = []
    # The last batch's newest click ends all visits; before it, one click joins two that were over.
    for part in (clicks[::3] + clicks[-2:], clicks[1:-2:3], [("late", base + 25 * minute, "1")], clicks[2:-2:3], [("z", base + 10_000 * minute, "1")]):
        raw = ad_messages(spark, [f"{ts} North Varn {user} {ad}" for user, ts, ad in part], [(base + 20_000 * minute) // 1000] * len(part))
        raw.coalesce(1).write.mode("append").parquet(f"{root}/source")
        job.start(ad_log_stream(spark, f"{root}/source")).awaitTermination()
        seen += part
        got = {(r.user_id, r.started): (r.ended, r.clicks, r.ads) for r in job.all_visits().collect()}
        assert got == plain_visits(seen)
        if len(seen) == len(clicks[::3]) + 2:
            delete_dir(spark, f"{job.checkpoint}/commits/{max(int(n) for n in list_dir(spark, f'{job.checkpoint}/commits') if n.isdigit())}")
    served = {r.field: json.loads(r.value) for r in job.served_visits().collect()}
    over = {f"{user}:{start}": {"ended": end, "clicks": n, "ads": k} for (user, start), (end, n, k) in plain_visits(seen).items() if user != "z"}
    assert {k: v for k, v in served.items() if v["clicks"]} == over
    assert f"late:{base}" in over and served[f"late:{base + 50 * minute}"]["clicks"] == 0


def test_searches_match_whichever_log_is_first(spark, small_dir, odd_dir):
    folder = odd_dir
    clicks, actions = ad_log(spark, folder), visit_actions(spark, folder)
    for first in ("clicks", "actions"):
        root = fresh(spark, "searches")
        job = AdSearches(spark, f"{root}/job")
        spark.createDataFrame([], schemas.AD_LOG).write.parquet(f"{root}/clicks")
        spark.createDataFrame([], schemas.VISIT_ACTION).write.parquet(f"{root}/actions")
        logs = {"clicks": clicks.randomSplit([0.5, 0.5], 1), "actions": actions.randomSplit([0.5, 0.5], 1)}
        order = [first, *(set(logs) - {first})]
        for name, part in [(order[0], 0), (order[0], 1), (order[1], 0), (order[1], 1)]:
            logs[name][part].write.mode("append").parquet(f"{root}/{name}")
            job.start(ad_log_stream(spark, f"{root}/clicks"), action_stream(spark, f"{root}/actions")).awaitTermination()
        assert assert_same_rows(job.searches(), folder, reference_sql.statement("searches_after_ads"))
    assert ads.valid_clicks(clicks).count()


def test_advertisers_over_several_batches(spark, small_dir):
    root = fresh(spark, "advertisers")
    job = AdvertiserDashboard(spark, f"{root}/job", registered_ads(spark, small_dir))
    for k, part in enumerate(ad_log(spark, small_dir).randomSplit([0.3, 0.3, 0.4], 3)):
        part.coalesce(1).write.mode("append").parquet(f"{root}/source")
        job.start(ad_log_stream(spark, f"{root}/source")).awaitTermination()
        if k == 1:  # as after a stop before the commit
            delete_dir(spark, f"{job.checkpoint}/commits/1")
    assert_same_rows(job.report(), small_dir, reference_sql.statement("advertiser_dashboard"))
    served = {(r.hash_key, r.field): json.loads(r.value) for r in job.store.current().collect()}
    for r in job.report().collect():
        value = served.pop((f"advertisers_per_day:{r.day}", r.advertiser))
        assert (value["clicks"], value["users"], value["top_ads_id"], value.get("top_ad_name")) == (r.clicks, r.users, r.top_ads_id, r.top_ad_name)
    assert not served


def test_keyed_state_whatever_the_session_is_set_to(spark):
    key, other = "spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    usual = spark.conf.get(key)
    spark.conf.set(key, other)
    try:
        root = fresh(spark, "provider")
        ad_messages(spark, ["1790000000000 North Varn u 1"]).write.parquet(f"{root}/source")
        job = LiveVisits(spark, f"{root}/job")
        job.start(ad_log_stream(spark, f"{root}/source")).awaitTermination()
        assert job.all_visits().count() == 1 and spark.conf.get(key) == other
    finally:
        spark.conf.set(key, usual)


def test_searches_keep_their_state_on_disk_whatever_the_session_is_set_to(spark, small_dir):
    key, root = "spark.sql.streaming.stateStore.providerClass", fresh(spark, "searches-state")
    previous = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    try:
        job = AdSearches(spark, f"{root}/job")
        job.start(ad_log_stream(spark, f"{small_dir}/ad_log.parquet"), action_stream(spark, f"{small_dir}/visit_action.parquet")).awaitTermination()
    finally:
        spark.conf.set(key, previous)
    assert "RocksDBStateStoreProvider" in "".join(r.value for r in spark.read.text(f"{root}/job/checkpoint/offsets/0").collect())
