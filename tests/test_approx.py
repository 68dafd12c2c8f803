"""Sketch-based estimates against exact answers computed by brute force."""

import pytest
from pyspark.sql import functions as F

from visitflow import jobs


@pytest.fixture(scope="module")
def summaries(spark, sf001):
    return jobs.session_summary(spark, sf001).cache()


def test_quantiles_are_values_of_the_day_within_rank_bounds(spark, sf001, summaries):
    got = {r.day: r for r in jobs.approx_visit_length_quantiles(spark, sf001).collect()}
    per_day = summaries.groupBy(F.to_date("start_time").alias("day")).agg(
        F.sort_array(F.collect_list("visit_length")).alias("v")).collect()
    assert len(got) == len(per_day)
    for row in per_day:
        values, n, g = row.v, len(row.v), got[row.day]
        assert g.session_count == n and g.p50 <= g.p90 <= g.p99
        for q, est in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, "estimate must be a visit_length of that day"
            assert min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n) + 1


def test_distinct_users_per_category_within_five_percent(spark, sf001):
    clicks = jobs.actions_of_kind(spark, sf001, "click")
    exact = {r.category_id: r.n for r in clicks.groupBy(F.col("click_category_id").alias("category_id"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    got = {r.category_id: r.approx_users for r in jobs.approx_distinct_users_per_category(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_daily_active_estimates_within_five_percent(spark, sf001):
    acts = jobs.actions(spark, sf001)
    exact = {r.date: r for r in acts.groupBy("date").agg(F.count_distinct("user_id").alias("u"),
                                                         F.count_distinct("session_id").alias("s")).collect()}
    got = {r.date: r for r in jobs.approx_daily_active_users(spark, sf001).collect()}
    assert set(got) == set(exact)
    for d, e in exact.items():
        assert abs(got[d].approx_users - e.u) <= 0.05 * e.u
        assert abs(got[d].approx_sessions - e.s) <= 0.05 * e.s


def test_top_keywords_within_bounds(spark, sf001):
    acts = jobs.actions(spark, sf001).where(F.col("search_keyword").isNotNull() & (F.col("search_keyword") != ""))
    n = acts.count()
    exact = {r.search_keyword: r.c for r in acts.groupBy("search_keyword").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.keyword: r.approx_count for r in jobs.approx_top_keywords(spark, sf001).collect()}
    assert len(got) == min(20, len(exact))
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    must = {k for k, c in exact.items() if c > twentieth + 0.002 * n}
    assert must <= set(got)


def test_category_clicked_only_by_unknown_users_shows_zero(spark):
    from visitflow.operators.approx import approx_distinct_users_per_category

    clicks = spark.createDataFrame([(7, None), (7, None), (8, 1)], "click_category_id long, user_id long")
    got = {r.category_id: r.approx_users for r in approx_distinct_users_per_category(clicks).collect()}
    assert got == {7: 0.0, 8: 1.0}
