"""Page-flow conversion against a direct whole-session computation."""

import os

import duckdb
import pytest

from shoplens.operators.pageflow import page_flow_conversion, page_moves, parse_flow
from shoplens.sources.tables import visit_actions
from tests.rows import action, actions


def test_moves_cross_minute_buckets_and_skip_copies(spark):
    rows = [
        action(session_id="s", page_id=1, action_time="2026-10-05 10:00:58"),
        action(session_id="s", page_id=1, action_time="2026-10-05 10:00:58"),  # double-shipped copy
        action(session_id="s", page_id=2, action_time="2026-10-05 10:01:03"),
        action(session_id="s", page_id=3, action_time="2026-10-05 10:01:09"),
        action(session_id="s", page_id=9, action_time=None),
        action(session_id="t", page_id=2, action_time="2026-10-05 11:00:00"),
        action(session_id="t", page_id=3, action_time="2026-10-05 13:00:00"),
    ]
    moves = sorted(tuple(r) for r in page_moves(actions(spark, rows)).collect())
    assert moves == [("s", 1, 2), ("s", 2, 3), ("t", 2, 3)]
    got = {r.step: (r.from_sessions, r.moved_sessions) for r in page_flow_conversion(actions(spark, rows), "1,2,3").collect()}
    assert got == {1: (1, 1), 2: (2, 2)}


def test_flow_needs_two_pages():
    with pytest.raises(ValueError):
        parse_flow("4")


def test_matches_whole_session_ordering(spark, small_dir):
    got = sorted(
        (r.step, r.from_page, r.to_page, r.from_sessions, r.moved_sessions)
        for r in page_flow_conversion(visit_actions(spark, small_dir), "1,2,3,4,5,6,7").collect()
    )
    path = os.path.join(small_dir, "visit_action.parquet")
    expected = duckdb.sql(f"""
        WITH v AS (SELECT DISTINCT session_id, action_time, page_id FROM '{path}' WHERE action_time IS NOT NULL),
        p AS (SELECT session_id, page_id AS a,
                     lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS b FROM v)
        SELECT i, i, i + 1,
          (SELECT count(DISTINCT session_id) FROM '{path}' WHERE page_id = i),
          (SELECT count(DISTINCT session_id) FROM p WHERE a = i AND b = i + 1)
        FROM range(1, 7) t(i) ORDER BY 1""").fetchall()
    assert got == [tuple(r) for r in expected]
