"""Randomised checks against plain-Python versions of the same rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from shoplens.operators import ads
from tests.rows import action, ad_messages

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def python_reason(value: str):
    parts = value.split(" ")
    if len(parts) < 5:
        return "too_few_fields"
    if any(p == "" for p in parts[:5]):
        return "empty_field"
    if not (parts[0].isascii() and parts[0].isdigit()):
        return "bad_ts"
    return None


# Made-up message texts: tokens drawn from digits, words, blanks and odd characters.
token = st.sampled_from(["", "17", "0", "1790000000000", "a", "North", "Varn", "u1", "7", "1.5", "x9", "é", "１２"])
message = st.lists(token, min_size=0, max_size=7).map(" ".join)


@SETTINGS
@given(st.lists(message, min_size=1, max_size=20))
def test_reject_reasons_match_a_direct_parser(spark, values):
    raw = ad_messages(spark, values)
    got = {r.kafka_offset: r.reason for r in ads.ad_log_rejects(raw).collect()}
    expected = {i: python_reason(v) for i, v in enumerate(values) if python_reason(v)}
    assert got == expected
    valid = {r.kafka_offset for r in ads.valid_clicks(raw).collect()}
    assert valid == {i for i, v in enumerate(values) if python_reason(v) is None}


def python_occurrences(rows):
    out = {}
    for r in rows:
        click, order, pay = r[6], r[8], r[10]
        if click is not None and click != -1:
            kind, ids = "click", [str(click)]
        elif order:
            kind, ids = "order", [t for t in order.split(",") if t != ""]
        elif pay:
            kind, ids = "pay", [t for t in pay.split(",") if t != ""]
        else:
            continue
        for i in ids:
            out[(i, kind)] = out.get((i, kind), 0) + 1
    return out


id_list = st.one_of(st.none(), st.lists(st.sampled_from(["1", "2", "07", "", " 3"]), max_size=4).map(",".join))
row = st.builds(lambda c, o, p: action(click_category_id=c, order_category_ids=o, pay_category_ids=p),
                st.one_of(st.none(), st.sampled_from([-1, 0, 1, 2])), id_list, id_list)


def python_fraud_loop(clicks, blocked, threshold):
    """The fraud stream run literally: batch by batch, filter, count, then list."""
    listed = {u: None for u in blocked}
    counters = {}
    accepted = []
    for batch in sorted({c[4] for c in clicks}):
        passing = [c for c in clicks if c[4] == batch and c[0] not in listed]
        for user, day, ad, offset, _ in passing:
            counters[(day, user, ad)] = counters.get((day, user, ad), 0) + 1
            accepted.append(offset)
        for (day, user, ad), n in counters.items():
            if n >= threshold and user not in listed:
                listed[user] = batch
    return listed, counters, sorted(accepted)


# Made-up clicks: (user, day, ad, offset, arrival batch) drawn from small pools.
click = st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.sampled_from(["d1", "d2"]),
                  st.sampled_from(["a1", "a2"]), st.integers(0, 0), st.integers(0, 5))


@SETTINGS
@given(st.lists(click, min_size=1, max_size=40), st.sets(st.sampled_from(["u1", "u2", "u3"]), max_size=1),
       st.integers(min_value=2, max_value=5))
def test_fraud_replay_matches_a_batch_by_batch_loop(spark, drawn, blocked, threshold):
    from shoplens.operators import fraud

    clicks = [(u, d, a, i, b) for i, (u, d, a, _, b) in enumerate(drawn)]
    frame = spark.createDataFrame(
        clicks, "user_id string, day string, ads_id string, kafka_offset long, batch long"
    )
    blocked_frame = spark.createDataFrame([(u,) for u in blocked], "user_id string")
    counts = fraud.batch_counts(frame)
    bans = fraud.ban_batches(counts, blocked_frame, threshold)
    listed, counters, accepted = python_fraud_loop(clicks, blocked, threshold)

    assert {r.user_id: r.ban_batch for r in bans.collect()} == listed
    got_counters = {(r.day, r.user_id, r.ads_id): r.clicks for r in fraud.fraud_counters(counts, bans).collect()}
    assert got_counters == {k: v for k, v in counters.items() if v > 0}
    got_accepted = sorted(r.kafka_offset for r in fraud.accepted_clicks(frame, bans).collect())
    assert got_accepted == accepted


# Made-up click increments: per batch, (ad, extra clicks) for one day and area.
increments = st.lists(st.lists(st.tuples(st.sampled_from(["1", "2", "3", "10", "7"]), st.integers(1, 3)),
                               min_size=1, max_size=3), min_size=1, max_size=4)
