"""Reference SQL of the whole-log operators (DuckDB, over the input tables).

Each constant states what the operator of the same name returns when run
over every valid action (and the user dimension where it needs one), with
the job's default parameters. Task-scoped statements live in
``visitflow.plans.tasks``.
"""

from __future__ import annotations

from visitflow.functions.buckets import DURATION_BUCKETS, STEP_BUCKETS
from visitflow.functions.sqltext import half_up, with_ctes
from visitflow.operators.ingest import TYPED_ACTIONS_SQL
from visitflow.operators.sessions import ENRICHED_OVER_S, SESSION_SUMMARY_OVER_A

ACTIONS = [("a", TYPED_ACTIONS_SQL)]
SESSIONS = ACTIONS + [("s", SESSION_SUMMARY_OVER_A)]
ENRICHED = SESSIONS + [("e", ENRICHED_OVER_S)]

ACTION_COLS = ("date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, "
               "click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids")
SESSION_COLS = ("session_id, user_id, start_time, end_time, visit_length, step_length, search_keywords, "
                "click_category_ids")
ENRICHED_COLS = SESSION_COLS + ", age, professional, city, sex"

# Category mentions of ``a``: one row per click, order-list element and pay-list element.
TOUCHES_OVER_A = """SELECT session_id, action_time, date, user_id, click_category_id AS category_id, 'click' AS kind
FROM a WHERE click_category_id IS NOT NULL
UNION ALL
SELECT session_id, action_time, date, user_id, unnest(order_category_ids) AS category_id, 'order' AS kind FROM a
UNION ALL
SELECT session_id, action_time, date, user_id, unnest(pay_category_ids) AS category_id, 'pay' AS kind FROM a"""

KIND_COUNTS = ("count(*) FILTER (WHERE kind = 'click') AS click_count, "
               "count(*) FILTER (WHERE kind = 'order') AS order_count, "
               "count(*) FILTER (WHERE kind = 'pay') AS pay_count")


def _bucket_counts() -> str:
    def cond(col, lo, hi):
        return f"{col} >= {lo}" if hi is None else f"{col} BETWEEN {lo} AND {hi}"
    parts = [f'count(*) FILTER (WHERE {cond("visit_length", lo, hi)}) AS "{b}"' for b, lo, hi in DURATION_BUCKETS]
    parts += [f'count(*) FILTER (WHERE {cond("step_length", lo, hi)}) AS "{b}"' for b, lo, hi in STEP_BUCKETS]
    return ", ".join(parts)


def bucket_share_columns(total: str = "session_count") -> str:
    labels = [b[0] for b in DURATION_BUCKETS] + [b[0] for b in STEP_BUCKETS]
    return ", ".join(f'{half_up(chr(34) + b + chr(34), total)} AS "{b}"' for b in labels)


BUCKET_COUNTS = _bucket_counts()


def _bucket_rows() -> str:
    rows = [f"('{b}', 'duration', {lo}, {hi if hi is not None else 'NULL'}, {i})"
            for i, (b, lo, hi) in enumerate(DURATION_BUCKETS)]
    rows += [f"('{b}', 'steps', {lo}, {hi if hi is not None else 'NULL'}, {i + 9})"
             for i, (b, lo, hi) in enumerate(STEP_BUCKETS)]
    return "SELECT * FROM (VALUES " + ", ".join(rows) + ") t(bucket, measure, lo, hi, pos)"


BUCKET_TABLE = _bucket_rows()

SCAN_ACTIONS_BY_DATE_SQL = with_ctes(ACTIONS, f"SELECT {ACTION_COLS} FROM a WHERE date BETWEEN DATE '2026-03-09' AND DATE '2026-03-09'")
ACTIONS_OF_KIND_SQL = with_ctes(ACTIONS, f"SELECT {ACTION_COLS} FROM a WHERE click_category_id IS NOT NULL")
PROJECT_SESSION_DETAIL_SQL = with_ctes(ACTIONS, f"SELECT {ACTION_COLS.replace('date, ', '', 1)} FROM a")
EXPLODE_CATEGORY_TOUCHES_SQL = with_ctes(ACTIONS + [("t", TOUCHES_OVER_A)],
                                         "SELECT session_id, action_time, category_id, kind FROM t")
SCAN_USERS_SQL = "SELECT user_id, username, name, age, professional, city, sex FROM user_info"

SESSION_SUMMARY_SQL = with_ctes(SESSIONS, f"SELECT {SESSION_COLS} FROM s")
SESSION_INTEREST_SETS_SQL = with_ctes(SESSIONS, "SELECT session_id, search_keywords, click_category_ids FROM s")
ENRICH_SESSIONS_SQL = with_ctes(ENRICHED, f"SELECT {ENRICHED_COLS} FROM e")
ORPHAN_SESSIONS_SQL = with_ctes(SESSIONS, """SELECT session_id, user_id, step_length,
       CASE WHEN user_id IS NULL THEN 'null_user' ELSE 'unknown_user' END AS reason
FROM s WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM user_info)""")
SESSION_USER_CONFLICTS_SQL = with_ctes(ACTIONS, """SELECT session_id, list_sort(list_distinct(list(user_id))) AS user_ids,
       count(*) AS action_count, count(*) FILTER (WHERE user_id IS NULL) AS null_user_count
FROM a GROUP BY session_id HAVING count(DISTINCT user_id) >= 2""")
USER_SESSION_ACTIVITY_SQL = with_ctes(SESSIONS, """SELECT user_id, count(*) AS session_count, sum(step_length) AS total_steps,
       sum(visit_length) AS total_visit_seconds, min(start_time) AS first_start, max(end_time) AS last_end
FROM s WHERE user_id IS NOT NULL GROUP BY user_id""")
KEYWORD_SESSION_COUNTS_SQL = with_ctes(SESSIONS + [("k", "SELECT session_id, user_id, unnest(search_keywords) AS keyword FROM s")],
                                       """SELECT keyword, count(*) AS session_count, count(DISTINCT user_id) AS user_count
FROM k GROUP BY keyword""")
SESSION_TIME_LABELS_SQL = with_ctes(SESSIONS, """SELECT session_id, strftime(start_time, '%Y-%m-%d') AS start_day,
       strftime(start_time, '%H:%M:%S') AS start_clock, strftime(start_time, '%Y-%m-%d_%H') AS date_hour FROM s""")
ACTIONS_RELATIVE_TO_SQL = with_ctes(ACTIONS, """SELECT session_id, action_time,
       action_time < TIMESTAMP '2026-03-16 12:00:00' AS is_before,
       action_time > TIMESTAMP '2026-03-16 12:00:00' AS is_after,
       date_diff('second', TIMESTAMP '2026-03-16 12:00:00', action_time) AS offset_seconds,
       CAST(action_time AS DATE) = DATE '2026-03-16' AS on_as_of_day,
       CAST(action_time AS DATE) = DATE '2026-03-15' AS on_previous_day
FROM a""")
LATE_ACTION_REPORT_SQL = with_ctes(ACTIONS, """SELECT date, CAST(action_time AS DATE) AS action_date,
       CAST(date_diff('day', CAST(action_time AS DATE), date) AS INTEGER) AS days_late, count(*) AS action_count,
       CASE WHEN date > CAST(action_time AS DATE) THEN count(*) ELSE 0 END AS late_count
FROM a GROUP BY date, CAST(action_time AS DATE)""")

_PACKED = """SELECT session_id, 'sessionid=' || session_id || '|searchKeywords=' || array_to_string(search_keywords, ',')
       || '|clickCategoryIds=' || array_to_string(click_category_ids, ',') || '|visitLength=' || visit_length
       || '|stepLength=' || step_length AS record FROM s"""


def _read_field(field: str) -> str:
    return (f"list_filter(list_transform(string_split(record, '|'), lambda p: string_split(rtrim(p, '='), '=')), "
            f"lambda q: len(q) = 2 AND q[1] = '{field}')[1][2]")


UNPACK_SESSION_RECORDS_SQL = with_ctes(SESSIONS + [("r", _PACKED)], f"""SELECT {_read_field('sessionid')} AS session_id,
       {_read_field('searchKeywords')} AS search_keywords, {_read_field('clickCategoryIds')} AS click_category_ids,
       TRY_CAST({_read_field('visitLength')} AS BIGINT) AS visit_length,
       TRY_CAST({_read_field('stepLength')} AS BIGINT) AS step_length
FROM r""")
UPDATE_SESSION_RECORDS_SQL = with_ctes(SESSIONS + [("r", _PACKED)], """SELECT session_id,
       array_to_string(list_transform(string_split(record, '|'), lambda p, i: CASE WHEN i = coalesce(
           list_position(list_transform(string_split(record, '|'), lambda q: split_part(q, '=', 1)), 'visitLength'), 0)
         THEN 'visitLength=0' ELSE p END), '|') AS record
FROM r""")

FILTER_AGE_SQL = with_ctes(ENRICHED, f"SELECT {ENRICHED_COLS} FROM e WHERE age BETWEEN 10 AND 50")
FILTER_PROFESSIONALS_SQL = with_ctes(ENRICHED, f"SELECT {ENRICHED_COLS} FROM e WHERE professional IN ('engineer', 'teacher')")
FILTER_CITIES_SQL = with_ctes(ENRICHED, f"SELECT {ENRICHED_COLS} FROM e WHERE city IN ('Ashford', '青川镇')")
FILTER_SEX_SQL = with_ctes(ENRICHED, f"SELECT {ENRICHED_COLS} FROM e WHERE sex = 'female'")
FILTER_KEYWORDS_SQL = with_ctes(ENRICHED, f"SELECT {ENRICHED_COLS} FROM e WHERE search_keywords && ['tea', 'green tea']")
FILTER_CLICK_CATEGORIES_SQL = with_ctes(ENRICHED, f"SELECT {ENRICHED_COLS} FROM e WHERE click_category_ids && [0, 1, 2]::BIGINT[]")

SESSION_STATS_SQL = with_ctes(SESSIONS + [("c", f"SELECT count(*) AS session_count, {BUCKET_COUNTS} FROM s")],
                              f"SELECT session_count, {bucket_share_columns()} FROM c")
BUCKET_SHARES_SQL = with_ctes(SESSIONS + [("b", BUCKET_TABLE)], f"""SELECT b.bucket, b.measure,
       count(s.session_id) AS session_count,
       {half_up('count(s.session_id)', '(SELECT count(*) FROM s)')} AS share
FROM b LEFT JOIN s ON (b.measure = 'duration' AND s.visit_length >= b.lo AND (b.hi IS NULL OR s.visit_length <= b.hi))
                   OR (b.measure = 'steps' AND s.step_length >= b.lo AND (b.hi IS NULL OR s.step_length <= b.hi))
GROUP BY b.bucket, b.measure""")
DAILY_SESSION_STATS_SQL = with_ctes(
    SESSIONS + [("c", f"SELECT CAST(start_time AS DATE) AS day, count(*) AS session_count, {BUCKET_COUNTS} FROM s GROUP BY 1")],
    f"SELECT day, session_count, {bucket_share_columns()} FROM c")
SESSION_STATS_BY_CITY_SQL = with_ctes(
    ENRICHED + [("c", f"SELECT city, count(*) AS session_count, {BUCKET_COUNTS} FROM e GROUP BY city")],
    f"SELECT city, session_count, {bucket_share_columns()} FROM c")

SESSION_STATS_BY_SEGMENT_SQL = with_ctes(ENRICHED + [
    ("g", """SELECT * REPLACE (CASE WHEN lower(trim(sex)) IN ('male', 'm') THEN 'male'
       WHEN lower(trim(sex)) IN ('female', 'f') THEN 'female' END AS sex),
       CASE WHEN age BETWEEN 1 AND 120 THEN CAST(age // 10 * 10 AS INTEGER) END AS age_band FROM e"""),
    ("c", f"""SELECT concat_ws(', ', CASE WHEN grouping(age_band) = 0 THEN 'age_band' END,
       CASE WHEN grouping(city) = 0 THEN 'city' END, CASE WHEN grouping(sex) = 0 THEN 'sex' END) AS grouped_by,
       age_band, city, sex, count(*) AS session_count, {BUCKET_COUNTS} FROM g GROUP BY CUBE (age_band, city, sex)""")],
    f"SELECT grouped_by, age_band, city, sex, session_count, {bucket_share_columns()} FROM c WHERE session_count > 0")


def quota_ctes(source: str, keys: str = "", n: int = 100) -> list[tuple[str, str]]:
    """Per (keys, day, hour) sample quotas over sessions of relation ``source``."""
    k = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys}" if keys else ""
    return [
        ("h", f"SELECT {k}CAST(start_time AS DATE) AS day, hour(start_time) AS hour, count(*) AS hour_count "
              f"FROM {source} GROUP BY ALL"),
        ("hd", f"SELECT *, sum(hour_count) OVER (PARTITION BY {k}day) AS day_count, "
               f"dense_rank() OVER ({part} ORDER BY day) AS day_rank FROM h"),
        ("q", f"SELECT {k}day, hour, hour_count, CAST(day_count AS BIGINT) AS day_count, "
              f"CAST({n} // max(day_rank) OVER ({part}) AS BIGINT) AS per_day FROM hd"),
        ("quota", "SELECT *, least(hour_count, hour_count * per_day // day_count) AS quota FROM q"),
    ]


def sample_ctes(source: str, keys: str = "", n: int = 100, seed: int = 0) -> list[tuple[str, str]]:
    k = f"{keys}, " if keys else ""
    join = " AND ".join([f"x.{c.strip()} = quota.{c.strip()}" for c in keys.split(",") if c.strip()] +
                        ["x.day = quota.day", "x.hour = quota.hour"])
    return quota_ctes(source, keys, n) + [
        ("x", f"SELECT *, CAST(start_time AS DATE) AS day, hour(start_time) AS hour, row_number() OVER ("
              f"PARTITION BY {k}CAST(start_time AS DATE), hour(start_time) ORDER BY md5('{seed}:' || session_id), "
              f"session_id) AS rn FROM {source}"),
        ("drawn", f"SELECT x.* FROM x JOIN quota ON {join} WHERE x.rn <= quota.quota"),
    ]


STRATIFIED_SESSION_SAMPLE_SQL = with_ctes(SESSIONS + sample_ctes("s"),
                                          "SELECT session_id, strftime(start_time, '%Y-%m-%d_%H') AS date_hour FROM drawn")

_RANK_ORDER = "click_count DESC, order_count DESC, pay_count DESC, category_id ASC"
TOP_CATEGORIES_SQL = with_ctes(ACTIONS + [("t", TOUCHES_OVER_A), ("c", f"SELECT category_id, {KIND_COUNTS} FROM t GROUP BY category_id")],
                               f"""SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY {_RANK_ORDER}) AS INTEGER) AS rank,
       category_id, click_count, order_count, pay_count FROM c) WHERE rank <= 10""")
CATEGORY_ACTIVITY_BY_DAY_SQL = with_ctes(ACTIONS + [("t", TOUCHES_OVER_A)],
                                         f"SELECT date, category_id, {KIND_COUNTS} FROM t GROUP BY date, category_id")
CATEGORY_REACH_SQL = with_ctes(ACTIONS + [("t", TOUCHES_OVER_A)], """SELECT category_id,
       count(DISTINCT session_id) AS session_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT session_id) FILTER (WHERE kind = 'click') AS click_session_count
FROM t GROUP BY category_id""")
USER_VALUE_PROFILE_SQL = """SELECT 'professional' AS attribute, professional AS value, count(*) AS user_count FROM user_info GROUP BY professional
UNION ALL SELECT 'city', city, count(*) FROM user_info GROUP BY city
UNION ALL SELECT 'sex', sex, count(*) FROM user_info GROUP BY sex"""
WHOLE_LOG_CATEGORY_ACTIVITY_SQL = with_ctes(ACTIONS + [("t", TOUCHES_OVER_A)],
                                            f"SELECT category_id, {KIND_COUNTS} FROM t GROUP BY category_id")
