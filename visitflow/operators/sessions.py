"""Session roll-up and the session-level views built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.schemas import ENRICHED_SESSION_COLUMNS, SESSION_COLUMNS, USER_ATTRIBUTES


def interest_set_columns() -> list:
    """Distinct non-null keywords and clicked categories, sorted by code point / value."""
    return [
        F.array_sort(F.collect_set("search_keyword")).alias("search_keywords"),
        F.array_sort(F.collect_set("click_category_id")).alias("click_category_ids"),
    ]


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per ``session_id`` (compared exactly).

    ``user_id`` is the smallest non-null user of the session's actions;
    ``start_time``/``end_time`` its first and last action; ``visit_length`` the
    whole seconds between them; ``step_length`` its number of actions (repeats
    counted); and the sorted sets of keywords searched and categories clicked.

    One hash aggregate keyed by session: min/max/count combine map-side, and
    the set buffers are bounded by the vocabulary, not by the session's rows,
    so a crawler session holding a tenth of the log stays cheap.
    """
    rolled = actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
        F.count(F.lit(1)).alias("step_length"),
        *interest_set_columns(),
    )
    return rolled.withColumn(
        "visit_length", F.unix_seconds("end_time") - F.unix_seconds("start_time")
    ).select(*SESSION_COLUMNS)


def session_interest_sets(actions: DataFrame) -> DataFrame:
    """Per session, the sorted distinct keywords searched and categories clicked."""
    return actions.groupBy("session_id").agg(*interest_set_columns())


def enrich_sessions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions with their user's age, profession, city and sex.

    Inner join on ``user_id``: sessions of NULL or unknown users are dropped.
    The user side is projected to five columns first; Catalyst pushes audience
    filters on those columns into the user scan, and AQE picks broadcast or
    sort-merge (with skew splitting) from runtime sizes.
    """
    users = users.select("user_id", *USER_ATTRIBUTES)
    return sessions.join(users, "user_id", "inner").select(*ENRICHED_SESSION_COLUMNS)


def orphan_sessions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions the user join drops, with reason ``null_user`` or ``unknown_user``."""
    dropped = sessions.join(users.select("user_id"), "user_id", "left_anti")
    return dropped.select(
        "session_id", "user_id", "step_length",
        F.when(F.col("user_id").isNull(), F.lit("null_user")).otherwise(F.lit("unknown_user")).alias("reason"),
    )


def session_user_conflicts(actions: DataFrame) -> DataFrame:
    """Sessions whose actions name two or more distinct non-null users."""
    per_session = actions.groupBy("session_id").agg(
        F.array_sort(F.collect_set("user_id")).alias("user_ids"),
        F.count(F.lit(1)).alias("action_count"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_count"),
    )
    return per_session.where(F.size("user_ids") >= 2)


def user_session_activity(sessions: DataFrame) -> DataFrame:
    """Per non-null user: sessions, total steps and seconds, first start, last end."""
    return sessions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.sum("step_length").alias("total_steps"),
        F.sum("visit_length").alias("total_visit_seconds"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
    )


def keyword_session_counts(sessions: DataFrame) -> DataFrame:
    """Per keyword (compared exactly): sessions that searched it and their distinct users."""
    exploded = sessions.select("session_id", "user_id", F.explode("search_keywords").alias("keyword"))
    return exploded.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.count_distinct("user_id").alias("user_count"),
    )


def daily_session_partials(actions: DataFrame) -> DataFrame:
    """Partial session summaries, one row per (session_id, log day).

    Summaries of any set of days are merged from these with
    :func:`sessions_from_partials`, so one scan of the log serves every date
    range (and incremental day-by-day maintenance).
    """
    return actions.groupBy("session_id", "date").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
        F.count(F.lit(1)).alias("step_length"),
        *interest_set_columns(),
    )


def merge_set(col: str):
    return F.array_sort(F.array_distinct(F.flatten(F.collect_list(col))))


def sessions_from_partials(partials: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Session summaries from partial summaries (min, max, sum and set union), per ``by`` group."""
    merged = partials.groupBy(*by, "session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("step_length").alias("step_length"),
        merge_set("search_keywords").alias("search_keywords"),
        merge_set("click_category_ids").alias("click_category_ids"),
    )
    return merged.withColumn(
        "visit_length", F.unix_seconds("end_time") - F.unix_seconds("start_time")
    ).select(*by, *SESSION_COLUMNS)


# ---------------------------------------------------------------- reference SQL
# Statements over a relation ``a`` of typed actions (see ingest.TYPED_ACTIONS_SQL).

SESSION_SUMMARY_OVER_A = """SELECT session_id, min(user_id) AS user_id, min(action_time) AS start_time,
       max(action_time) AS end_time, date_diff('second', min(action_time), max(action_time)) AS visit_length,
       count(*) AS step_length, list_sort(list_distinct(list(search_keyword))) AS search_keywords,
       list_sort(list_distinct(list(click_category_id))) AS click_category_ids
FROM a GROUP BY session_id"""

ENRICHED_OVER_S = """SELECT s.session_id, s.user_id, s.start_time, s.end_time, s.visit_length, s.step_length,
       s.search_keywords, s.click_category_ids, u.age, u.professional, u.city, u.sex
FROM s JOIN user_info u ON u.user_id = s.user_id"""
