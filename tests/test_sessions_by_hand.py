"""Session reports on a few made-up rows, against results worked out by hand."""

import datetime as dt

import pytest

from visitflow.operators import funnel, labels, sessions, stats
from visitflow.schemas import ACTION_SCHEMA, USER_SCHEMA

MONDAY, TUESDAY = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def action(day, user, session, at, keyword=None, click=None, order=None, pay=None):
    return (day, user, session, 1, dt.datetime.fromisoformat(at), keyword, click, None, order, order, pay, pay)


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame([
        # Searches, clicks, orders and pays within 3 seconds; one row names no user.
        action(MONDAY, 1, "a", "2024-01-01 10:00:00", keyword="tea"),
        action(MONDAY, None, "a", "2024-01-01 10:00:01", click=0),
        action(MONDAY, 1, "a", "2024-01-01 10:00:02", order=[5]),
        action(MONDAY, 1, "a", "2024-01-01 10:00:03", pay=[5]),
        # Two users, past midnight, the last row delivered a day late.
        action(MONDAY, 2, "b", "2024-01-01 23:59:00", keyword="tea"),
        action(TUESDAY, 1, "b", "2024-01-02 00:00:00", keyword="Tea"),
        action(TUESDAY, 2, "b", "2024-01-01 23:59:59", click=3),
        # No user at all, and a user missing from the master.
        action(TUESDAY, None, "c", "2024-01-02 08:00:00", keyword="tea"),
        action(TUESDAY, 9, "d", "2024-01-02 09:00:00", order=[1]),
        # The same user and keyword again.
        action(TUESDAY, 1, "e", "2024-01-02 09:00:00", keyword="tea"),
    ], ACTION_SCHEMA)


@pytest.fixture(scope="module")
def users(spark):
    # Made-up users; the second has no known city.
    return spark.createDataFrame([(1, "u1", "n1", 30, "cook", "Rome", "male"), (2, "u2", "n2", 40, "cook", None, "male")], USER_SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_orphans_name_their_reason(log, users):
    summary = sessions.session_summary(log)
    assert rows(sessions.orphan_sessions(summary, users)) == [("c", None, 1, "null_user"), ("d", 9, 1, "unknown_user")]
    assert rows(sessions.orphan_sessions(summary, users.where("false"))) == [
        ("a", 1, 4, "unknown_user"), ("b", 1, 3, "unknown_user"), ("c", None, 1, "null_user"),
        ("d", 9, 1, "unknown_user"), ("e", 1, 1, "unknown_user")]


def test_only_sessions_of_several_known_users_conflict(log):
    assert rows(sessions.session_user_conflicts(log)) == [("b", [1, 2], 3, 0)]


def test_keywords_count_sessions_and_distinct_users_exactly_as_written(log):
    # Session b belongs to its smallest user, 1, who also searched in a and e; c has no user.
    assert rows(sessions.keyword_session_counts(sessions.session_summary(log))) == [("Tea", 1, 1), ("tea", 4, 1)]


def test_late_rows_lie_in_a_later_log_day(log):
    assert rows(labels.late_action_report(log)) == sorted([
        (MONDAY, MONDAY, 0, 5, 0), (TUESDAY, MONDAY, 1, 1, 1), (TUESDAY, TUESDAY, 0, 4, 0)], key=str)


def test_users_sum_up_their_sessions(log):
    found = {r.user_id: r for r in sessions.user_session_activity(sessions.session_summary(log)).collect()}
    assert {u: (r.session_count, r.total_steps, r.total_visit_seconds) for u, r in found.items()} == {1: (3, 8, 63), 9: (1, 1, 0)}
    assert found[1].first_start == dt.datetime(2024, 1, 1, 10) and found[1].last_end == dt.datetime(2024, 1, 2, 9)


def test_funnel_counts_sessions_on_their_first_day(log):
    made = {r.day: tuple(r)[1:] for r in funnel.session_funnel(log).collect()}
    # Monday: both sessions clicked, one of them ordered and paid. Tuesday: one order, no click, no payment.
    assert [tuple(map(float, r)) for r in [made[MONDAY]]] == [(2, 2, 2, 1, 1, 0.5, 1)]
    assert made[TUESDAY][:5] == (3, 2, 0, 1, 0) and made[TUESDAY][5] is None and float(made[TUESDAY][6]) == 0


def test_city_shares_count_each_session_once(log, users):
    enriched = sessions.enrich_sessions(sessions.session_summary(log), users)
    made = {r.city: r.asDict() for r in stats.session_stats_by_city(enriched).collect()}
    assert {c: r["session_count"] for c, r in made.items()} == {"Rome": 3}
    # Lengths of 3, 60 and 0 seconds; 4, 3 and 1 steps.
    shares = {k: float(v) for k, v in made["Rome"].items() if k not in ("city", "session_count") and v}
    assert sorted(shares.values()) == [0.33, 0.33, 0.33, 0.67]
