"""Searches, returning users, orders, page flows and ads, against plain statements and hand-worked rows."""

import datetime as dt

import pytest

from tests.compare import diff, duck
from visitflow import jobs
from visitflow.operators import behaviour, pageflow, products
from visitflow.operators.ads import ad_click_counts
from visitflow.schemas import ACTION_SCHEMA, USER_SCHEMA
from visitflow.sources.tasks import TaskSpec

DAY = dt.date(2024, 1, 1)


@pytest.mark.parametrize("job,sql", [(jobs.search_outcomes, behaviour.SEARCH_OUTCOMES_SQL),
                                     (jobs.user_retention, behaviour.USER_RETENTION_SQL)])
def test_equals_the_plain_statement(spark, sf0001, job, sql):
    assert diff(job(spark, sf0001), duck(sf0001), sql) is None


def test_orders_delivered_twice_count_once(spark):
    def order(second, ids):
        return (DAY, 1, "s", 1, dt.datetime(2024, 1, 1, 0, 0, second), None, None, None, None, ids, None, None)

    rows = [order(1, [2, 1, 1]), order(1, [2, 1, 1]), order(2, [1, 2, 3]), order(3, [3]), order(4, [])]
    found = products.products_ordered_together(products.distinct_orders(spark.createDataFrame(rows, ACTION_SCHEMA)))
    assert sorted(map(tuple, found.collect())) == [(1, 2, 2, 2, 2, 1.5), (1, 3, 1, 2, 2, 0.75), (2, 3, 1, 2, 2, 0.75)]


def test_a_page_is_reached_only_after_the_one_before(spark, tmp_path):
    queue = spark.createDataFrame([(7, '{"pageFlow":["1, 2,x","1,"]}'), (8, '{"pageFlow":["5"]}')], "task_id long, task_param string")
    visits = spark.createDataFrame(
        [(7, s, p, dt.datetime(2024, 1, 1, 0, 0, t)) for s, p, t in
         [("a", 1, 1), ("a", 2, 2), ("a", 1, 3), ("b", 2, 1), ("b", 1, 2), ("c", 1, 5), ("c", 2, 5), ("d", 1, 1), ("d", 2, 4)]],
        "task_id long, session_id string, page_id long, action_time timestamp")
    found = pageflow.page_conversion_rates(visits, pageflow.page_flows(queue), str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [(7, 1, 1, 2, 4, 2, 0.5), (7, 2, 2, 1, 2, 1, 0.5)]


def test_ad_clicks_of_unknown_users_count_only_without_conditions(spark):
    clicks = spark.createDataFrame([("2024-01-01", None, u, a) for u, a in [(1, 5), (1, 5), (2, 5), (None, 5), (1, None)]]
                                   + [("2024-01-02", None, 1, 5), ("bad", None, 1, 5)],
                                   "date string, click_time string, user_id long, ad_id long")
    users = spark.createDataFrame([(1, "u", "n", 30, "teacher", "Rome", "male")], USER_SCHEMA)
    specs = [TaskSpec(1, "ad_click", True, DAY, DAY, keywords=("tea",)), TaskSpec(2, "ad_click", True, DAY, DAY, sex=("male",))]
    found = {tuple(r) for r in ad_click_counts(clicks, users, specs).collect()}
    assert found == {(1, DAY, "Rome", 5, 2), (1, DAY, None, 5, 2), (2, DAY, "Rome", 5, 2)}
    assert ad_click_counts(clicks, users, []).count() == 0
