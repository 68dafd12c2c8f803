"""Invariants: exact quotas, partition independence, plan shape."""

from pyspark.sql import functions as F

from visitflow import jobs
from visitflow.operators import sampling


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sample_meets_every_quota(spark, sf001):
    sessions = jobs.session_summary(spark, sf001)
    quotas = sampling.hourly_sample_quota(sessions, 1000)
    drawn = sampling.stratified_session_sample(sessions, 1000, seed=7)
    per_hour = drawn.groupBy("day", "hour").count()
    joined = quotas.join(per_hour, ["day", "hour"], "left").fillna(0, ["count"])
    assert joined.where(F.col("quota") != F.col("count")).count() == 0
    assert drawn.count() == quotas.agg(F.sum("quota")).first()[0] <= 1000


def test_sample_independent_of_partitioning(spark, sf001):
    sessions = jobs.session_summary(spark, sf001)
    a = {r.session_id for r in sampling.stratified_session_sample(sessions, 1000, seed=3).collect()}
    b = {r.session_id for r in sampling.stratified_session_sample(sessions.repartition(13), 1000, seed=3).collect()}
    c = {r.session_id for r in sampling.stratified_session_sample(sessions, 1000, seed=4).collect()}
    assert a == b and a != c


def test_step_buckets_sum_to_kept_sessions(spark, sf001):
    hist = jobs.step_length_histogram(spark, sf001, task_id=1).agg(F.sum("session_count")).first()[0]
    assert hist == jobs.filter_sessions(spark, sf001, task_id=1).count()


def test_date_range_reaches_the_scan(spark, sf001):
    plan = jobs.scan_actions_by_date(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date,2026-03-09)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    # Task 1 sets no keyword condition, so the unused keyword sets are pruned away.
    df = jobs.category_click_counts(spark, sf001, task_id=1)
    schemas = [line for line in _plan(df).split("\n") if "ReadSchema" in line]
    assert schemas and all("search_keyword" not in line for line in schemas)
    df2 = jobs.approx_daily_active_users(spark, sf001)
    scan = [line for line in _plan(df2).split("\n") if "FileScan" in line or "Scan parquet" in line]
    assert scan and all("pay_product_ids" not in line for line in scan)


def test_no_python_udfs_in_plans(spark, sf001):
    for job in (jobs.session_summary, jobs.top_categories, jobs.filter_sessions, jobs.unpack_session_records,
                jobs.stratified_session_sample, jobs.session_stats):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_per_group_top_k_uses_group_limit(spark, sf001):
    df = jobs.top_sessions_per_category(spark, sf001, task_id=1)
    df.collect()
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan
    sample = jobs.stratified_session_sample(spark, sf001)
    assert "WindowGroupLimit" in sample._jdf.queryExecution().optimizedPlan().toString()


def test_category_activity_equals_three_left_joins(spark, sf001):
    from visitflow.operators import categories

    acts = jobs.filtered_session_actions(spark, sf001, task_id=1)
    joined = (categories.touched_categories(acts)
              .join(categories.category_click_counts(acts), "category_id", "left")
              .join(categories.category_order_counts(acts), "category_id", "left")
              .join(categories.category_pay_counts(acts), "category_id", "left")
              .fillna(0, ["click_count", "order_count", "pay_count"]))
    one_pass = categories.category_activity(acts)
    cols = ["category_id", "click_count", "order_count", "pay_count"]
    assert sorted(joined.select(*cols).collect()) == sorted(one_pass.select(*cols).collect())


def test_global_rank_matches_a_plain_sort(spark):
    from visitflow.operators.ranking import global_rank

    # Many ties on the first keys; the unique id makes the order total.
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 7).alias("a"), (F.col("id") % 3).alias("b"))
    order = [F.col("a").desc(), F.col("b").asc(), F.col("id").asc()]
    ranked = global_rank(df.repartition(11), order, partitions=6).collect()
    expected = [r.id for r in df.orderBy(*order).collect()]
    assert [r.id for r in sorted(ranked, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in ranked) == list(range(1, 5001))
