"""Every deterministic job equals its reference SQL (DuckDB) on the sf0.01 tables."""

import pytest

from tests.compare import diff, duck
from visitflow import jobs
from visitflow.operators import ads, funnel, ingest, outliers, visits
from visitflow.operators import reference_sql as whole_log
from visitflow.plans import tasks as task_plans
from visitflow.sources import tasks as task_sources

CASES = [
    (jobs.ingest_user_actions, ingest.INGEST_USER_ACTIONS_SQL),
    (jobs.stream_ingest_user_actions, ingest.INGEST_USER_ACTIONS_SQL),
    (jobs.action_quality_counts, ingest.ACTION_QUALITY_COUNTS_SQL),
    (jobs.stream_action_quality_counts, ingest.ACTION_QUALITY_COUNTS_SQL),
    (jobs.dedupe_user_actions, ingest.DEDUPE_USER_ACTIONS_SQL),
    (jobs.load_task_spec, task_sources.LOAD_TASK_SPEC_SQL),
    (jobs.scan_actions_by_date, whole_log.SCAN_ACTIONS_BY_DATE_SQL),
    (jobs.scan_users, whole_log.SCAN_USERS_SQL),
    (jobs.actions_of_kind, whole_log.ACTIONS_OF_KIND_SQL),
    (jobs.project_session_detail, whole_log.PROJECT_SESSION_DETAIL_SQL),
    (jobs.explode_category_touches, whole_log.EXPLODE_CATEGORY_TOUCHES_SQL),
    (jobs.session_summary, whole_log.SESSION_SUMMARY_SQL),
    (jobs.upsert_session_summaries, whole_log.SESSION_SUMMARY_SQL),
    (jobs.stream_session_summary, whole_log.SESSION_SUMMARY_SQL),
    (jobs.session_interest_sets, whole_log.SESSION_INTEREST_SETS_SQL),
    (jobs.enrich_sessions, whole_log.ENRICH_SESSIONS_SQL),
    (jobs.orphan_sessions, whole_log.ORPHAN_SESSIONS_SQL),
    (jobs.session_user_conflicts, whole_log.SESSION_USER_CONFLICTS_SQL),
    (jobs.user_session_activity, whole_log.USER_SESSION_ACTIVITY_SQL),
    (jobs.keyword_session_counts, whole_log.KEYWORD_SESSION_COUNTS_SQL),
    (jobs.session_time_labels, whole_log.SESSION_TIME_LABELS_SQL),
    (jobs.actions_relative_to, whole_log.ACTIONS_RELATIVE_TO_SQL),
    (jobs.late_action_report, whole_log.LATE_ACTION_REPORT_SQL),
    (jobs.unpack_session_records, whole_log.UNPACK_SESSION_RECORDS_SQL),
    (jobs.update_session_records, whole_log.UPDATE_SESSION_RECORDS_SQL),
    (jobs.filter_age, whole_log.FILTER_AGE_SQL),
    (jobs.filter_professionals, whole_log.FILTER_PROFESSIONALS_SQL),
    (jobs.filter_cities, whole_log.FILTER_CITIES_SQL),
    (jobs.filter_sex, whole_log.FILTER_SEX_SQL),
    (jobs.filter_keywords, whole_log.FILTER_KEYWORDS_SQL),
    (jobs.filter_click_categories, whole_log.FILTER_CLICK_CATEGORIES_SQL),
    (jobs.session_stats, whole_log.SESSION_STATS_SQL),
    (jobs.bucket_shares, whole_log.BUCKET_SHARES_SQL),
    (jobs.daily_session_stats, whole_log.DAILY_SESSION_STATS_SQL),
    (jobs.session_stats_by_city, whole_log.SESSION_STATS_BY_CITY_SQL),
    (jobs.session_stats_by_segment, whole_log.SESSION_STATS_BY_SEGMENT_SQL),
    (jobs.stratified_session_sample, whole_log.STRATIFIED_SESSION_SAMPLE_SQL),
    (jobs.top_categories, whole_log.TOP_CATEGORIES_SQL),
    (jobs.stream_top_categories, whole_log.TOP_CATEGORIES_SQL),
    (jobs.category_activity_by_day, whole_log.CATEGORY_ACTIVITY_BY_DAY_SQL),
    (jobs.unusual_category_days, outliers.UNUSUAL_CATEGORY_DAYS_SQL),
    (jobs.category_reach, whole_log.CATEGORY_REACH_SQL),
    (jobs.stream_category_activity, whole_log.WHOLE_LOG_CATEGORY_ACTIVITY_SQL),
    (jobs.user_value_profile, whole_log.USER_VALUE_PROFILE_SQL),
    (jobs.session_funnel, funnel.SESSION_FUNNEL_SQL),
    (jobs.filter_sessions, task_plans.FILTER_SESSIONS_SQL),
    (jobs.filtered_session_actions, task_plans.FILTERED_SESSION_ACTIONS_SQL),
    (jobs.touched_categories, task_plans.TOUCHED_CATEGORIES_SQL),
    (jobs.category_click_counts, task_plans.CATEGORY_CLICK_COUNTS_SQL),
    (jobs.category_order_counts, task_plans.CATEGORY_ORDER_COUNTS_SQL),
    (jobs.category_pay_counts, task_plans.CATEGORY_PAY_COUNTS_SQL),
    (jobs.category_activity, task_plans.CATEGORY_ACTIVITY_SQL),
    (jobs.rank_categories, task_plans.RANK_CATEGORIES_SQL),
    (jobs.session_category_clicks, task_plans.SESSION_CATEGORY_CLICKS_SQL),
    (jobs.top_sessions_per_category, task_plans.TOP_SESSIONS_PER_CATEGORY_SQL),
    (jobs.top_category_session_clicks, task_plans.TOP_CATEGORY_SESSION_CLICKS_SQL),
    (jobs.top_session_actions, task_plans.TOP_SESSION_ACTIONS_SQL),
    (jobs.visit_length_histogram, task_plans.VISIT_LENGTH_HISTOGRAM_SQL),
    (jobs.step_length_histogram, task_plans.STEP_LENGTH_HISTOGRAM_SQL),
    (jobs.sessions_per_hour, task_plans.SESSIONS_PER_HOUR_SQL),
    (jobs.hourly_sample_quota, task_plans.HOURLY_SAMPLE_QUOTA_SQL),
    (jobs.sampled_session_actions, task_plans.SAMPLED_SESSION_ACTIONS_SQL),
    (jobs.session_stats_report, task_plans.SESSION_STATS_REPORT_SQL),
    (jobs.run_session_task, task_plans.RUN_SESSION_TASK_SQL),
    (jobs.session_sample_report, task_plans.SESSION_SAMPLE_REPORT_SQL),
    (jobs.session_detail_report, task_plans.SESSION_DETAIL_REPORT_SQL),
    (jobs.top_categories_report, task_plans.TOP_CATEGORIES_REPORT_SQL),
    (jobs.top_sessions_report, task_plans.TOP_SESSIONS_REPORT_SQL),
    (jobs.session_stats_all_tasks, task_plans.SESSION_STATS_ALL_TASKS_SQL),
    (jobs.top_categories_all_tasks, task_plans.TOP_CATEGORIES_ALL_TASKS_SQL),
    (jobs.session_sample_all_tasks, task_plans.SESSION_SAMPLE_ALL_TASKS_SQL),
    (jobs.top_sessions_all_tasks, task_plans.TOP_SESSIONS_ALL_TASKS_SQL),
    (jobs.run_all_session_tasks, task_plans.RUN_ALL_SESSION_TASKS_SQL),
    (jobs.user_visits, visits.USER_VISITS_SQL),
    (jobs.time_to_first_payment, visits.TIME_TO_FIRST_PAYMENT_SQL),
    (jobs.ad_order_attribution, ads.AD_ORDER_ATTRIBUTION_SQL),
    (jobs.stream_ad_clicks_last_hour, ads.AD_CLICKS_LAST_HOUR_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, con, job, sql):
    assert diff(job(spark, sf001), con, sql) is None
