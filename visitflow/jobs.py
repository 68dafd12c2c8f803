"""Ready-to-run jobs: each reads the input tables from a folder and returns a DataFrame.

``data_dir`` holds ``user_visit_action.parquet``, ``user_info.parquet`` and
``task.parquet``. Parameters default to the values a session analyst uses
most (task 2, ten categories, a sample of 100). Jobs that write (reports,
ingestion, incremental tables, streams) keep their output under the shared
folder named by ``spark.checkpoint.dir``, in a place derived from the input
folder, so a rerun replaces its earlier output and a restart resumes.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from visitflow.operators import (ads, approx, behaviour, categories, forecast, funnel, ingest, keywords, labels, outliers,
                                 pageflow, paths, products, profiles, records, sampling, scans, sessions, visits)
from visitflow.operators import filters as flt
from visitflow.operators import stats as st
from visitflow.operators import topsessions as ts
from visitflow.plans import runs, upsert
from visitflow.plans.materialize import materialize, materialize_log
from visitflow.plans.tasks import TaskBatch, task_filtered_actions, task_kept_sessions
from visitflow.schemas import ACTION_COLUMNS, AD_CLICK_SCHEMA, DETAIL_COLUMNS, RAW_ACTION_SCHEMA
from visitflow.session import pin_time_zone, small_tasks, work_dir
from visitflow.sinks.results import (SESSION_AGGR_STAT, SESSION_DETAIL, SESSION_RANDOM_EXTRACT, TOP10_CATEGORY,
                                     TOP10_SESSION, ParquetTarget, is_folder)
from visitflow.sources.tables import (ACTION_TABLE, AD_TABLE, REPORT_TASK_TABLE, TASK_TABLE, USER_TABLE, read_ad_clicks,
                                      read_raw_actions, read_tasks,
                                      table_path)
from visitflow.sources.tables import scan_users as read_users
from visitflow.sources.tasks import TaskSpec, task_spec, task_specs
from visitflow.streaming import jobs as stream

log = logging.getLogger(__name__)

DEFAULT_TASK = 2
DEFAULT_SEED = 0


# ------------------------------------------------------------------ inputs

def raw_actions(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """The raw log with the declared schema, narrowed at the scan to the given log days."""
    pin_time_zone(spark)
    s = start_date.isoformat() if isinstance(start_date, dt.date) else start_date
    e = end_date.isoformat() if isinstance(end_date, dt.date) else end_date
    return read_raw_actions(spark, table_path(data_dir, ACTION_TABLE), s, e)


def actions(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Typed valid actions, narrowed at the scan to [start_date, end_date] when given."""
    typed = ingest.typed_actions(raw_actions(spark, data_dir, start_date, end_date))
    return scans.scan_actions_by_date(typed, start_date, end_date)


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension."""
    pin_time_zone(spark)
    return read_users(spark, table_path(data_dir, USER_TABLE))


def tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The task queue."""
    return read_tasks(spark, table_path(data_dir, TASK_TABLE))


def spec(spark: SparkSession, data_dir: str, task_id: int) -> TaskSpec:
    """One task's parsed conditions; fails for an unknown or invalid task."""
    return task_spec(tasks(spark, data_dir), task_id)


def _task_actions(spark, data_dir, s: TaskSpec) -> DataFrame:
    return actions(spark, data_dir, s.start_date, s.end_date)


def _kept_and_filtered(spark, data_dir, task_id):
    s = spec(spark, data_dir, task_id)
    acts = _task_actions(spark, data_dir, s)
    kept = task_kept_sessions(acts, users(spark, data_dir), s)
    return s, acts, kept, task_filtered_actions(acts, kept, s)


def _target(spark, data_dir) -> ParquetTarget:
    return ParquetTarget(work_dir(spark, "results", key=data_dir))


def _batch(spark, data_dir, specs: list[TaskSpec], n=100, k=10, seed=DEFAULT_SEED) -> TaskBatch:
    lo = min(s.start_date for s in specs)
    hi = max(s.end_date for s in specs)
    return TaskBatch(actions(spark, data_dir, lo, hi), users(spark, data_dir), specs,
                     work_dir(spark, "task-batch"), n=n, k=k, seed=seed)


def _session_tasks(spark, data_dir) -> list[TaskSpec]:
    """Valid session-analysis tasks; the others are reported and left out."""
    specs = task_specs(tasks(spark, data_dir))
    for s in specs:
        if not s.is_session_task:
            log.warning("task %s skipped: type %s is not %s", s.task_id, s.task_type, "session_analysis")
        elif not s.valid:
            log.warning("task %s skipped: no valid date range or unreadable parameters", s.task_id)
    return [s for s in specs if s.valid and s.is_session_task]


# ------------------------------------------------------------------ ingestion and quality

def ingest_user_actions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Validate and type the log in one pass; return the typed valid rows.

    The checked log is written to ``log``, partitioned by outcome and date, so the valid
    rows and the rejected ones (``ingest.rejected_actions``) are each read on their own.
    The numbers of rows read, valid and quarantined are gathered by the same job, logged
    and written to ``counts``. A rerun replaces both.
    """
    out = output or work_dir(spark, "ingest", key=data_dir)
    obs = Observation("ingest")
    checked = ingest.checked_actions(raw_actions(spark, data_dir))
    counted = checked.observe(obs, F.count(F.lit(1)).alias("read"),
                              F.count_if(F.col("outcome") == "valid").alias("valid"))
    with small_tasks(spark):  # each task sorts its rows by folder
        counted.write.mode("overwrite").partitionBy("outcome", "date").parquet(f"{out}/log")
    read, valid = obs.get["read"], obs.get["valid"]
    log.info("ingest: %s rows read, %s valid, %s quarantined", read, valid, read - valid)
    spark.createDataFrame([(read, valid, read - valid)],
                          "read bigint, valid bigint, quarantined bigint").write.mode("overwrite").parquet(f"{out}/counts")
    # The declared schema also reads a log without rows, which leaves no file.
    return ingest.valid_actions(spark.read.schema(checked.schema).parquet(f"{out}/log"))


def action_quality_counts(spark, data_dir):
    """Row count per validation outcome (bad_date, null_session, empty_session, bad_time, valid)."""
    return ingest.action_quality_counts(raw_actions(spark, data_dir))


def dedupe_user_actions(spark, data_dir, output: str | None = None):
    """Distinct typed actions, written once; the number of removed copies is logged and stored."""
    out = output or work_dir(spark, "dedupe", key=data_dir)
    seen, kept_rows = Observation("dedupe_input"), Observation("dedupe_output")
    kept = materialize_log(ingest.dedupe_user_actions(actions(spark, data_dir), seen, kept_rows),
                           f"{out}/actions").select(*ACTION_COLUMNS)
    removed = seen.get["input_rows"] - kept_rows.get["output_rows"]
    log.info("dedupe: %s repeated copies removed", removed)
    spark.createDataFrame([(removed,)], "removed_copies bigint").write.mode("overwrite").parquet(f"{out}/counts")
    return kept


def load_task_spec(spark, data_dir):
    """Every task with its parameters parsed into typed conditions and a validity flag."""
    from visitflow.sources.tasks import load_task_spec as parse
    return parse(tasks(spark, data_dir))


# ------------------------------------------------------------------ scans

def scan_actions_by_date(spark, data_dir, start_date="2026-03-09", end_date="2026-03-09"):
    """Valid typed actions whose log day lies in [start_date, end_date]."""
    return actions(spark, data_dir, start_date, end_date)


def scan_users(spark, data_dir):
    """The user dimension, values exactly as stored."""
    return users(spark, data_dir)


def actions_of_kind(spark, data_dir, kind="click"):
    """Valid actions that are clicks, orders or payments (by which payload is present)."""
    return scans.actions_of_kind(actions(spark, data_dir), kind)


def project_session_detail(spark, data_dir):
    """Valid actions in the session-detail layout (no log day)."""
    return scans.project_session_detail(actions(spark, data_dir))


def explode_category_touches(spark, data_dir):
    """One row per category mention: each click and each order- or pay-list element."""
    return categories.explode_category_touches(actions(spark, data_dir))


# ------------------------------------------------------------------ sessions

def session_summary(spark, data_dir, start_date=None, end_date=None):
    """One summary per session over [start_date, end_date] (all days by default)."""
    return sessions.session_summary(actions(spark, data_dir, start_date, end_date))


def session_interest_sets(spark, data_dir):
    """Per session, its sorted distinct keywords and clicked categories."""
    return sessions.session_interest_sets(actions(spark, data_dir))


def enrich_sessions(spark, data_dir, start_date=None, end_date=None):
    """Session summaries with the user's age, profession, city and sex; unknown users dropped."""
    return sessions.enrich_sessions(session_summary(spark, data_dir, start_date, end_date), users(spark, data_dir))


def orphan_sessions(spark, data_dir):
    """Sessions the user join drops, with reason null_user or unknown_user."""
    return sessions.orphan_sessions(session_summary(spark, data_dir), users(spark, data_dir))


def session_user_conflicts(spark, data_dir):
    """Sessions whose actions name two or more distinct users."""
    return sessions.session_user_conflicts(actions(spark, data_dir))


def user_session_activity(spark, data_dir):
    """Per user: sessions, total steps and seconds, first start and last end."""
    return sessions.user_session_activity(session_summary(spark, data_dir))


def keyword_session_counts(spark, data_dir):
    """Per keyword: the sessions that searched it and their distinct users."""
    return sessions.keyword_session_counts(session_summary(spark, data_dir))


def session_time_labels(spark, data_dir, start_date=None, end_date=None):
    """Per session: start day, start clock time and date-hour bucket (UTC)."""
    return labels.session_time_labels(session_summary(spark, data_dir, start_date, end_date))


def actions_relative_to(spark, data_dir, as_of="2026-03-16 12:00:00"):
    """Each valid action placed before or after an instant, with offset and day flags."""
    return labels.actions_relative_to(actions(spark, data_dir), as_of)


def late_action_report(spark, data_dir):
    """Actions per (log day, calendar day of action time), exposing late rows."""
    return labels.late_action_report(actions(spark, data_dir))


def unpack_session_records(spark, data_dir):
    """Fields read back out of packed key=value session records."""
    return records.unpack_session_records(records.packed_session_records(session_summary(spark, data_dir)))


def update_session_records(spark, data_dir, field="visitLength", value="0"):
    """Packed session records with one named field rewritten."""
    return records.update_session_records(records.packed_session_records(session_summary(spark, data_dir)),
                                          field, value)


# ------------------------------------------------------------------ filters

def filter_sessions(spark, data_dir, task_id=DEFAULT_TASK):
    """Enriched sessions meeting every condition of a task."""
    return _kept_and_filtered(spark, data_dir, task_id)[2]


def filter_age(spark, data_dir, lo=10, hi=50):
    """Enriched sessions whose user's age lies in [lo, hi]."""
    return flt.filter_age(enrich_sessions(spark, data_dir), lo, hi)


def filter_professionals(spark, data_dir, values=("engineer", "teacher")):
    """Enriched sessions whose user's profession is one of ``values``."""
    return flt.filter_professionals(enrich_sessions(spark, data_dir), values)


def filter_cities(spark, data_dir, values=("Ashford", "青川镇")):
    """Enriched sessions whose user's city is one of ``values``."""
    return flt.filter_cities(enrich_sessions(spark, data_dir), values)


def filter_sex(spark, data_dir, value="female"):
    """Enriched sessions whose user's sex equals ``value``."""
    return flt.filter_sex(enrich_sessions(spark, data_dir), value)


def filter_keywords(spark, data_dir, values=("tea", "green tea")):
    """Enriched sessions that searched any of ``values``."""
    return flt.filter_keywords(enrich_sessions(spark, data_dir), values)


def filter_click_categories(spark, data_dir, ids=(0, 1, 2)):
    """Enriched sessions that clicked any of ``ids``."""
    return flt.filter_click_categories(enrich_sessions(spark, data_dir), ids)


# ------------------------------------------------------------------ one task: actions and categories

def filtered_session_actions(spark, data_dir, task_id=DEFAULT_TASK):
    """In-range actions of the sessions a task keeps."""
    return _kept_and_filtered(spark, data_dir, task_id)[3]


def touched_categories(spark, data_dir, task_id=DEFAULT_TASK):
    """Distinct categories clicked, ordered or paid within a task's kept sessions."""
    return categories.touched_categories(filtered_session_actions(spark, data_dir, task_id))


def category_click_counts(spark, data_dir, task_id=DEFAULT_TASK):
    """Clicks per category within a task's kept sessions."""
    return categories.category_click_counts(filtered_session_actions(spark, data_dir, task_id))


def category_order_counts(spark, data_dir, task_id=DEFAULT_TASK):
    """Order-list mentions per category within a task's kept sessions."""
    return categories.category_order_counts(filtered_session_actions(spark, data_dir, task_id))


def category_pay_counts(spark, data_dir, task_id=DEFAULT_TASK):
    """Pay-list mentions per category within a task's kept sessions."""
    return categories.category_pay_counts(filtered_session_actions(spark, data_dir, task_id))


def category_activity(spark, data_dir, task_id=DEFAULT_TASK):
    """Click, order and pay counts of every category a task's kept sessions touched."""
    return categories.category_activity(filtered_session_actions(spark, data_dir, task_id))


def rank_categories(spark, data_dir, task_id=DEFAULT_TASK):
    """Every category of a task with its rank by clicks, then orders, then payments."""
    return categories.rank_categories(category_activity(spark, data_dir, task_id))


def _kept_clicks(spark, data_dir, task_id):
    """Click counts per (category, session) of a task's kept sessions, and those sessions' actions.

    Clicks are counted before the join: a session with very many actions joins as a few counts.
    """
    _, acts, kept, filtered = _kept_and_filtered(spark, data_dir, task_id)
    return ts.session_category_clicks(acts).join(kept.select("session_id"), "session_id", "left_semi").select(
        "category_id", "session_id", "click_count"), filtered


def session_category_clicks(spark, data_dir, task_id=DEFAULT_TASK):
    """Clicks per (category, session) within a task's kept sessions."""
    return _kept_clicks(spark, data_dir, task_id)[0]


def top_sessions_per_category(spark, data_dir, task_id=DEFAULT_TASK, k=10):
    """For every clicked category of a task, its k sessions with most clicks."""
    return ts.top_sessions_per_category(session_category_clicks(spark, data_dir, task_id), k)


def _top_of_task(filtered: DataFrame, k: int) -> DataFrame:
    return categories.top_k_categories(categories.category_activity(filtered), k)


def top_category_session_clicks(spark, data_dir, task_id=DEFAULT_TASK, k=10):
    """Per-session click counts restricted to a task's leading k categories."""
    clicks, filtered = _kept_clicks(spark, data_dir, task_id)
    return ts.top_category_session_clicks(clicks, _top_of_task(filtered, k))


def top_session_actions(spark, data_dir, task_id=DEFAULT_TASK, k=10):
    """In-range actions of a task's top sessions, once per session."""
    clicks, filtered = _kept_clicks(spark, data_dir, task_id)
    clicks = ts.top_category_session_clicks(clicks, _top_of_task(filtered, k))
    ids = ts.top_sessions_per_category(clicks, k).select("session_id").distinct()  # <= k * k rows
    return filtered.join(F.broadcast(ids), "session_id", "left_semi").select(*ACTION_COLUMNS)


# ------------------------------------------------------------------ one task: statistics and sampling

def visit_length_histogram(spark, data_dir, task_id=DEFAULT_TASK):
    """A task's kept sessions per duration bucket (all nine buckets)."""
    return st.visit_length_histogram(filter_sessions(spark, data_dir, task_id))


def step_length_histogram(spark, data_dir, task_id=DEFAULT_TASK):
    """A task's kept sessions per step bucket (all six buckets)."""
    return st.step_length_histogram(filter_sessions(spark, data_dir, task_id))


def sessions_per_hour(spark, data_dir, task_id=DEFAULT_TASK):
    """A task's kept sessions per (day, hour) of their start."""
    return sampling.sessions_per_hour(filter_sessions(spark, data_dir, task_id))


def hourly_sample_quota(spark, data_dir, task_id=DEFAULT_TASK, n=100):
    """Per (day, hour), how many sessions a task's proportional sample of n takes."""
    return sampling.hourly_sample_quota(filter_sessions(spark, data_dir, task_id), n)


def sampled_session_actions(spark, data_dir, task_id=DEFAULT_TASK, n=100, seed=DEFAULT_SEED):
    """In-range actions of the sessions in a task's proportional sample."""
    s, acts, kept, filtered = _kept_and_filtered(spark, data_dir, task_id)
    hours = 24 * max(0, (s.end_date - s.start_date).days + 1)
    ids = sampling.stratified_session_sample(kept, n, seed, expected_hours=hours).select("session_id")
    return filtered.join(F.broadcast(ids), "session_id", "left_semi").select(*ACTION_COLUMNS)  # <= n ids


# ------------------------------------------------------------------ whole-log statistics and rankings

def session_stats(spark, data_dir):
    """All sessions and their fifteen bucket shares, no task filter."""
    return st.session_stats(session_summary(spark, data_dir))


def bucket_shares(spark, data_dir):
    """Every bucket's session count and rounded share of all sessions."""
    return st.bucket_shares(session_summary(spark, data_dir))


def daily_session_stats(spark, data_dir):
    """Session count and bucket shares per start day, over all sessions."""
    return st.daily_session_stats(session_summary(spark, data_dir))


def session_stats_by_city(spark, data_dir):
    """Session count and bucket shares per home city of the user."""
    return st.session_stats_by_city(enrich_sessions(spark, data_dir))


def session_stats_by_segment(spark, data_dir):
    """Session count and bucket shares for every mix of age band, city and sex, with subtotals."""
    return st.session_stats_by_segment(enrich_sessions(spark, data_dir))


def stratified_session_sample(spark, data_dir, n=100, seed=DEFAULT_SEED):
    """A reproducible proportional sample of all sessions by start hour."""
    sample = sampling.stratified_session_sample(session_summary(spark, data_dir), n, seed)
    return sample.select("session_id", F.date_format("start_time", "yyyy-MM-dd_HH").alias("date_hour"))


def top_categories(spark, data_dir, k=10):
    """The leading k categories over the whole log, with rank."""
    return categories.top_categories(actions(spark, data_dir), k)


def top_products_by_city(spark, data_dir, k=10):
    """The k products that users of each city click most."""
    return products.top_products_by_city(actions(spark, data_dir), users(spark, data_dir), k)


def products_ordered_together(spark, data_dir):
    """Pairs of products that share orders, with their lift over chance."""
    orders = products.distinct_orders(actions(spark, data_dir))
    return products.products_ordered_together(materialize(orders, work_dir(spark, "orders")))


def search_outcomes(spark, data_dir):
    """Per keyword: searches, and those answered by a click before the next search."""
    return behaviour.search_outcomes(actions(spark, data_dir))


def user_retention(spark, data_dir):
    """Per first day and days since: the share of new users active again."""
    return behaviour.user_retention(actions(spark, data_dir))


def user_visits(spark, data_dir, idle_minutes=30):
    """Each user's actions cut into visits wherever ``idle_minutes`` pass without one."""
    return visits.user_visits(actions(spark, data_dir), idle_minutes)


def time_to_first_payment(spark, data_dir):
    """Per day since a user's first visit: the estimated share of users that have paid by then."""
    return visits.time_to_first_payment(actions(spark, data_dir))


def keyword_corrections(spark, data_dir):
    """Keywords that are other spellings or misspellings of a more common one."""
    return keywords.keyword_corrections(actions(spark, data_dir))


def frequent_page_paths(spark, data_dir, min_share=0.05):
    """Page paths that at least ``min_share`` of all sessions follow."""
    acts = actions(spark, data_dir)
    total = acts.agg(F.count_distinct("session_id")).first()[0]
    sequences = materialize(paths.page_sequences(acts, total, min_share), work_dir(spark, "page-sequences"))
    return paths.frequent_page_paths(sequences, total, min_share)


def page_contributions(spark, data_dir):
    """Per page: how likely a session on it is to pay, and its part in all payments."""
    return paths.page_contributions(materialize(paths.page_transitions(actions(spark, data_dir)),
                                                work_dir(spark, "page-transitions")))


def payment_forecast(spark, data_dir, as_of="2026-03-23 00:00:00"):
    """Per user, the estimated chance of a payment within the week from ``as_of``."""
    behaviour = forecast.user_behaviour(actions(spark, data_dir), dt.datetime.fromisoformat(as_of))
    return forecast.payment_forecast(materialize(behaviour, work_dir(spark, "user-behaviour")))


def category_activity_by_day(spark, data_dir):
    """Click, order and pay counts per (log day, category)."""
    return categories.category_activity_by_day(actions(spark, data_dir))


def unusual_category_days(spark, data_dir):
    """Days on which a category's clicks are far from its usual level."""
    daily = outliers.category_clicks_by_day(actions(spark, data_dir))
    return outliers.unusual_category_days(materialize(daily, work_dir(spark, "category-days")))


def category_reach(spark, data_dir):
    """Per category: distinct sessions and users that touched it, and clicking sessions."""
    return categories.category_reach(actions(spark, data_dir))


def session_funnel(spark, data_dir):
    """Per start day: sessions that searched, clicked, ordered and paid, with conversion shares."""
    return funnel.session_funnel(actions(spark, data_dir))


def user_value_profile(spark, data_dir):
    """Users per stored value of profession, city and sex, as a guide for task filters."""
    return profiles.user_value_profile(users(spark, data_dir))


def approx_visit_length_quantiles(spark, data_dir):
    """Per start day: session count and approximate p50, p90, p99 of duration."""
    return approx.approx_visit_length_quantiles(session_summary(spark, data_dir))


def approx_top_keywords(spark, data_dir, k=20):
    """The most searched keywords with estimated counts (frequent-items sketch)."""
    return approx.approx_top_keywords(actions(spark, data_dir), k)


def approx_distinct_users_per_category(spark, data_dir):
    """Per clicked category, estimated distinct users (theta sketch)."""
    return approx.approx_distinct_users_per_category(scans.actions_of_kind(actions(spark, data_dir), "click"))


def approx_daily_active_users(spark, data_dir):
    """Per log day, estimated distinct users and sessions (theta sketches)."""
    return approx.approx_daily_active_users(actions(spark, data_dir))


# ------------------------------------------------------------------ task reports (write and return)

def _report(spark, data_dir, task_id, table, columns, n=100, k=10, seed=DEFAULT_SEED):
    s = spec(spark, data_dir, task_id)
    batch = _batch(spark, data_dir, [s], n=n, k=k, seed=seed)
    return runs.write_batch(batch, _target(spark, data_dir), [table])[table].select(*columns)


def session_stats_report(spark, data_dir, task_id=DEFAULT_TASK):
    """Write and return a task's statistics row (session_aggr_stat)."""
    return _report(spark, data_dir, task_id, SESSION_AGGR_STAT, ["task_id", *st.STAT_COLUMNS])


def session_sample_report(spark, data_dir, task_id=DEFAULT_TASK, n=100, seed=DEFAULT_SEED):
    """Write and return a task's proportional sample (session_random_extract)."""
    return _report(spark, data_dir, task_id, SESSION_RANDOM_EXTRACT,
                   ["task_id", "session_id", "start_time", "search_keywords", "click_category_ids"], n=n, seed=seed)


def session_detail_report(spark, data_dir, task_id=DEFAULT_TASK, n=100, k=10, seed=DEFAULT_SEED):
    """Write and return the actions of a task's sampled and top sessions (session_detail)."""
    return _report(spark, data_dir, task_id, SESSION_DETAIL, ["task_id", "origin", *DETAIL_COLUMNS],
                   n=n, k=k, seed=seed)


def top_categories_report(spark, data_dir, task_id=DEFAULT_TASK, k=10):
    """Write and return a task's leading k categories (top10_category)."""
    return _report(spark, data_dir, task_id, TOP10_CATEGORY,
                   ["task_id", "category_id", "click_count", "order_count", "pay_count"], k=k)


def top_sessions_report(spark, data_dir, task_id=DEFAULT_TASK, k=10):
    """Write and return the top sessions of a task's leading categories (top10_session)."""
    return _report(spark, data_dir, task_id, TOP10_SESSION, ["task_id", "category_id", "session_id", "click_count"],
                   k=k)


def run_session_task(spark, data_dir, task_id=DEFAULT_TASK, n=100, k=10, seed=DEFAULT_SEED):
    """Run one task end to end, writing all five tables; returns its statistics row."""
    s = spec(spark, data_dir, task_id)
    stats = runs.run_session_task(_task_actions(spark, data_dir, s), users(spark, data_dir), s,
                                  _target(spark, data_dir), work_dir(spark, "task-run"), n=n, k=k, seed=seed)
    return stats.select("task_id", *st.STAT_COLUMNS)


def run_all_session_tasks(spark, data_dir, n=100, k=10, seed=DEFAULT_SEED):
    """Run every session task of the queue; one status row per task, resumable."""
    return runs.run_all_session_tasks(actions(spark, data_dir), users(spark, data_dir), tasks(spark, data_dir),
                                      ParquetTarget(work_dir(spark, "results-all", key=data_dir)),
                                      work_dir(spark, "task-run-all"), n=n, k=k, seed=seed)


# ------------------------------------------------------------------ all tasks at once (no writes)

_ALL_TASK_SCHEMAS = {
    "stats": "task_id bigint, session_count bigint, " + ", ".join(f"`{b}` double" for b in st.STAT_COLUMNS[1:]),
    "top_categories": "task_id bigint, rank int, category_id bigint, click_count bigint, order_count bigint, "
                      "pay_count bigint",
    "sample_rows": "task_id bigint, session_id string, start_time string, search_keywords string, "
                   "click_category_ids string",
    "top_sessions": "task_id bigint, category_id bigint, session_id string, click_count bigint",
}


def _all_tasks(spark, data_dir, result: str, n=100, seed=DEFAULT_SEED) -> DataFrame:
    specs = _session_tasks(spark, data_dir)
    if not specs:
        return spark.createDataFrame([], _ALL_TASK_SCHEMAS[result])
    return getattr(_batch(spark, data_dir, specs, n=n, seed=seed), result)()


def session_stats_all_tasks(spark, data_dir):
    """The statistics row of every valid session task, from one scan."""
    return _all_tasks(spark, data_dir, "stats")


def top_categories_all_tasks(spark, data_dir):
    """The leading ten categories of every valid session task, from one scan."""
    return _all_tasks(spark, data_dir, "top_categories")


def session_sample_all_tasks(spark, data_dir, n=100, seed=DEFAULT_SEED):
    """The proportional sample of every valid session task, from one scan."""
    return _all_tasks(spark, data_dir, "sample_rows", n=n, seed=seed)


def top_sessions_all_tasks(spark, data_dir):
    """The top sessions of every valid session task's leading categories."""
    return _all_tasks(spark, data_dir, "top_sessions")


# ------------------------------------------------------------------ page-conversion and ad tasks

def _report_tasks(spark, data_dir, task_type: str) -> tuple[DataFrame, list[TaskSpec]]:
    """Tasks of one type from both queues, and the conditions of the valid ones; the others are reported."""
    columns = ["task_id", "task_type", "task_param"]
    both = (tasks(spark, data_dir).select(*columns)
            .unionByName(read_tasks(spark, table_path(data_dir, REPORT_TASK_TABLE)).select(*columns))
            .where(F.col("task_type") == task_type))
    specs = task_specs(both)
    for s in specs:
        if not s.valid:
            log.warning("task %s skipped: no valid date range or unreadable parameters", s.task_id)
    return both, [s for s in specs if s.valid]


def page_conversion_rates(spark, data_dir):
    """For every page-conversion task, the share of sessions going on from each page of its flow to the next."""
    queue, specs = _report_tasks(spark, data_dir, "page_convert")
    if not specs:
        return spark.createDataFrame([], "task_id bigint, step int, from_page_id bigint, to_page_id bigint, "
                                         "from_sessions bigint, to_sessions bigint, conversion_rate double")
    batch = _batch(spark, data_dir, specs)
    flows = materialize(pageflow.page_flows(queue.where(F.col("task_id").isin([s.task_id for s in specs]))),
                        f"{batch.work}/flows")
    visits = materialize_log(batch.page_visits(flows), f"{batch.work}/visits")
    return pageflow.page_conversion_rates(visits, flows, batch.work)


def ad_click_counts(spark, data_dir):
    """For every ad task, clicks per day, city of the user and advertisement."""
    specs = _report_tasks(spark, data_dir, "ad_click")[1]
    return ads.ad_click_counts(read_ad_clicks(spark, table_path(data_dir, AD_TABLE)), users(spark, data_dir), specs)


def ad_order_attribution(spark, data_dir):
    """Per advertisement, its clicks and the orders credited to it as the last click of the day before."""
    return ads.ad_order_attribution(read_ad_clicks(spark, table_path(data_dir, AD_TABLE)), actions(spark, data_dir))


# ------------------------------------------------------------------ incremental and streaming

def upsert_session_summaries(spark, data_dir, base: str | None = None):
    """Merge each log day into a stored session table (resumable) and return it."""
    base = base or work_dir(spark, "session-table", key=data_dir)
    return upsert.upsert_session_summaries(actions(spark, data_dir), base)


def _stream_dirs(spark, data_dir, name):
    root = work_dir(spark, f"stream-{name}", key=data_dir)
    return f"{root}/out", f"{root}/checkpoint"


def _action_stream(spark, data_dir, name=ACTION_TABLE, schema=RAW_ACTION_SCHEMA):
    pin_time_zone(spark)
    table = table_path(data_dir, name)
    if is_folder(spark, table):  # a log stored as part files
        return stream.read_action_stream(spark, table, schema=schema)
    return stream.read_action_stream(spark, data_dir, f"{name}.parquet", schema=schema)


def stream_ingest_user_actions(spark, data_dir):
    """Ingest the log as a file stream (exactly once) and return the typed rows."""
    out, ck = _stream_dirs(spark, data_dir, "ingest")
    stream.await_all(stream.start_ingest(_action_stream(spark, data_dir), f"{out}/actions", f"{out}/quarantine", ck))
    return stream.read_ingested(spark, f"{out}/actions")


def stream_action_quality_counts(spark, data_dir):
    """Running outcome counts over the log as a file stream."""
    out, ck = _stream_dirs(spark, data_dir, "quality")
    stream.await_all(stream.start_quality_counts(_action_stream(spark, data_dir), out, ck))
    return stream.read_quality_counts(spark, out)


def stream_category_activity(spark, data_dir):
    """Running click, order and pay counts per category over the log as a stream."""
    out, ck = _stream_dirs(spark, data_dir, "category-activity")
    stream.await_all(stream.start_category_activity(_action_stream(spark, data_dir), out, ck))
    return spark.read.parquet(out).select("category_id", "click_count", "order_count", "pay_count")


def stream_top_categories(spark, data_dir, k=10):
    """The leading k categories kept current over the log as a stream."""
    out, ck = _stream_dirs(spark, data_dir, "top-categories")
    stream.await_all(stream.start_top_categories(_action_stream(spark, data_dir), out, ck, k=k))
    return spark.read.parquet(out).select("rank", "category_id", "click_count", "order_count", "pay_count")


def stream_session_summary(spark, data_dir):
    """Per-session summaries maintained over the log as a stream."""
    out, ck = _stream_dirs(spark, data_dir, "session-summary")
    stream.await_all(stream.start_session_summary(_action_stream(spark, data_dir), out, ck))
    return stream.read_session_summary(spark, out)


def stream_ad_clicks_last_hour(spark, data_dir):
    """Each advertisement's clicks of the last hour, every five minutes, over the click log as a stream."""
    out, ck = _stream_dirs(spark, data_dir, "ad-clicks")
    stream.await_all(stream.start_ad_clicks(_action_stream(spark, data_dir, AD_TABLE, AD_CLICK_SCHEMA), out, ck))
    return stream.read_ad_clicks_last_hour(spark, out)
