"""Paths to a payment, rings of accounts and ad reach against plain-Python versions."""

import random
from collections import defaultdict
from datetime import datetime, timezone
from itertools import combinations

import pytest
from pyspark.sql.types import StructField, StructType

from shoplens import schemas
from shoplens.operators import ad_traffic, ads, journeys
from shoplens.plans import ad_reports, shop_reports
from shoplens.sources.tables import ad_log, visit_actions
from tests.rows import action, actions, ad_messages


def plain_paths(rows, share=0.05):
    """{path: sessions}, extending each path that enough sessions hold by one more category."""
    paid, clicks = {}, defaultdict(set)
    for r in rows:
        key = r.user_id, r.session_id
        if r.action_time is None:
            continue
        if r.click_category_id is not None and r.click_category_id != -1:
            clicks[key].add((r.action_time, r.click_category_id))
        elif not r.order_category_ids and r.pay_category_ids:
            paid[key] = max(paid.get(key, ""), r.action_time)
    walks = [sorted(c for c in clicks[k] if c[0] < end) for k, end in paid.items()]
    needed = max(2, share * len(paid))

    def ends(walk, path):
        """The earliest time at which the session has gone the whole path."""
        at = ""
        for category in path:
            at = min((t for t, c in walk if c == category and t > at), default=None)
            if at is None:
                return False
        return True

    every = {c for walk in walks for _, c in walk}
    found, longer = {}, [(c,) for c in every]
    while longer:
        counts = {path: sum(ends(w, path) for w in walks) for path in longer}
        kept = {p: n for p, n in counts.items() if n >= needed}
        found |= {p: n for p, n in kept.items() if len(p) > 1}
        longer = [(*p, c) for p in kept for c in every]
    return {">".join(map(str, p)): (len(p), n) for p, n in found.items()}


def test_purchase_paths(spark):
    draw = random.Random(5)
    rows = []
    for s in range(40):
        for k in range(draw.randint(0, 7)):
            rows.append(action(session_id=f"s{s}", click_category_id=draw.randint(0, 3), action_time=f"2026-10-05 10:00:0{draw.choice([k, k, 3])}"))
        rows.append(action(session_id=f"s{s}", pay_category_ids="1" if s % 4 else "", action_time="2026-10-05 10:00:06"))
    rows += [action(session_id="s1", click_category_id=1, action_time=None), *rows[:20]]
    log = actions(spark, rows)
    for share in (0.3, 0.05):
        got = {r.path: (r.length, r.sessions) for r in journeys.purchase_paths(log, share).collect()}
        assert got == plain_paths(log.collect(), share)
    assert any(length > 2 for length, _ in got.values())
    assert journeys.purchase_paths(log.limit(0)).count() == 0


def test_purchase_paths_of_the_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        got = {r.path: (r.length, r.sessions) for r in shop_reports.purchase_paths(spark, folder).collect()}
        assert got == plain_paths(visit_actions(spark, folder).collect())


def plain_rings(clicks):
    """{user: (partners, strength, ring)}"""
    by_ad = defaultdict(set)
    for r in clicks:
        if r.ts is not None:
            by_ad[r.ads_id].add((r.ts, r.user_id))
    met = defaultdict(set)
    for ad, seen in by_ad.items():
        for (s, a), (t, b) in combinations(sorted(seen), 2):
            if a != b and t - s <= 10_000:
                met[frozenset((a, b))].add(ad)
    links = defaultdict(set)
    for pair, on in met.items():
        if len(on) > 1:
            a, b = pair
            links[a].add(b)
            links[b].add(a)
    strength, left, k = {}, {u: set(v) for u, v in links.items()}, 0
    while left:
        weak = [u for u, v in left.items() if len(v) <= k]
        if not weak:
            k += 1
        for u in weak:
            strength[u] = k
            for v in left.pop(u):
                left[v].discard(u)
    ring = {}
    for u in sorted(links):
        todo = [u]
        while todo:
            v = todo.pop()
            if v not in ring:
                ring[v] = u
                todo += links[v]
    return {u: (len(links[u]), strength[u], ring[u]) for u in links}


def test_summaries_of_late_clicks_add_up(spark):
    # 30,000 made-up users, a third of whom come back late on the same day.
    first, late = (spark.range(a, b).selectExpr("'d' as day", "'1' as ads_id", "cast(id as string) as user_id") for a, b in ((0, 20000), (10000, 30000)))
    both = ad_traffic.daily_reach(first).union(ad_traffic.daily_reach(late))
    (row,) = ad_traffic.reach_between(both, "d", "d").collect()
    assert row.clicks == 40000 and row.users == pytest.approx(30000, rel=0.05)


def test_visit_depth_by_source(spark):
    draw = random.Random(7)
    # Made-up logs over five days: equal times, resent messages, sessions without a time and rows without a user.
    second = 1_790_000_000
    clicks = [(draw.choice("1234"), second + draw.randint(0, 40) * 10_000, draw.choice(["2", "10", "3"])) for _ in range(60)]
    clicks += clicks[:10]
    rows = []
    for s in range(80):
        user = draw.choice([1, 2, 3, 4, 5, None])
        start = draw.choice([None, second + draw.randint(-2, 42) * 10_000])
        for k in range(draw.randint(1, 4)):
            time = start and datetime.fromtimestamp(start + k, timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
            rows.append((start, action(user_id=user, session_id=f"s{s}", page_id=draw.choice([1, 2, None]), action_time=time,
                                       order_category_ids=draw.choice(["1", "", None]))))
    rows += rows[:10]
    visits = defaultdict(list)
    for start, row in rows:
        visits[row[1], row[2], start].append(row)
    expected = defaultdict(list)
    for (user, _, start), seen in visits.items():
        before = [(-ts, ad) for who, ts, ad in clicks if start and who == str(user) and ts < start]
        expected[min(before)[1] if before else ""].append((len({r[3] for r in seen}), sum(bool(r[8]) for r in seen)))
    messages = ad_messages(spark, [f"{ts * 1000} North Varn {user} {ad}" for user, ts, ad in clicks])
    # Ids and times may be missing, whatever the log promises.
    schema = StructType([StructField(f.name, f.dataType, True) for f in schemas.VISIT_ACTION.fields])
    log = spark.createDataFrame([row for _, row in rows], schema)
    for read, told in ((log, expected), (log.limit(0), {})):
        got = {r.source: (r.sessions, r.pages_per_session, r.orders_per_session) for r in journeys.visit_depth_by_source(ads.valid_clicks(messages), read).collect()}
        assert got == {ad: (len(v), sum(p for p, _ in v) / len(v), sum(n for _, n in v) / len(v)) for ad, v in told.items()}
