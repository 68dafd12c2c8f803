"""Session analysis tasks: kept sessions and the five results, for one or many tasks.

A task names a log date range plus audience and interest conditions. Its
results are computed from the sessions it keeps:

* statistics: session count and the fifteen bucket shares;
* a sample proportional to each start hour's traffic;
* the leading categories by clicks, then orders, then payments;
* the sessions that clicked each leading category most;
* every action of the sampled and of the top sessions.

``TaskBatch`` computes these for any number of tasks with a plan whose shape
does not depend on the number of tasks: the sessions of every distinct date
range come from one pass over the log, each session is exploded into the
tasks whose conditions it meets, and per-(day, session, category) touch
counts are joined with those (task, session) pairs. The kept sessions and the
per-task touch counts are written to the shared folder, which cuts lineage
and fixes one consistent set for all five results. Every result carries
``task_id``, so per-task ranking and sampling are windows partitioned by task.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.buckets import BUCKET_LABELS
from visitflow.operators.categories import explode_category_touches, kind_count_columns, ranking_order
from visitflow.operators.filters import filter_sessions, task_condition
from visitflow.operators.sampling import stratified_session_sample
from visitflow.operators.scans import scan_actions_by_date
from visitflow.operators.sessions import (daily_session_partials, enrich_sessions, session_summary,
                                          sessions_from_partials)
from visitflow.operators.stats import bucket_stats
from visitflow.plans.materialize import materialize_log
from visitflow.schemas import ACTION_COLUMNS, DETAIL_COLUMNS, ENRICHED_SESSION_COLUMNS, USER_ATTRIBUTES
from visitflow.sources.tasks import TaskSpec

# Id sets joined back to the log (sampled and top sessions) hold at most
# tasks * (n + k * k) rows; below this bound they are broadcast.
BROADCAST_ID_ROWS = 1_000_000
# The (range, day) table holds one row per day of each task's range; below
# this many rows it is broadcast.
BROADCAST_RANGE_DAYS = 1_000_000


# ---------------------------------------------------------------- one task

def task_kept_sessions(actions: DataFrame, users: DataFrame, spec: TaskSpec) -> DataFrame:
    """Enriched sessions of the task's date range that meet all its conditions."""
    in_range = scan_actions_by_date(actions, spec.start_date, spec.end_date)
    return filter_sessions(enrich_sessions(session_summary(in_range), users), spec)


def task_filtered_actions(actions: DataFrame, kept: DataFrame, spec: TaskSpec) -> DataFrame:
    """All in-range actions of the kept sessions (a semi-join on session id).

    The kept-session side can be large, so the join strategy is left to AQE
    (sort-merge with skew splitting, or broadcast when small at runtime).
    """
    in_range = scan_actions_by_date(actions, spec.start_date, spec.end_date)
    return in_range.join(kept.select("session_id"), "session_id", "left_semi").select(*ACTION_COLUMNS)


# ---------------------------------------------------------------- many tasks

def _days(spec: TaskSpec) -> int:
    if spec.start_date is None or spec.end_date is None or spec.end_date < spec.start_date:
        return 0
    return (spec.end_date - spec.start_date).days + 1


def _joined_list(col: str):
    joined = F.array_join(F.col(col).cast("array<string>"), ",")
    return F.when(F.size(col) > 0, joined)


class TaskBatch:
    """Results of several session tasks, computed together.

    ``actions`` are typed actions (any superset of the tasks' date ranges),
    ``users`` the user dimension, ``specs`` valid session-analysis tasks and
    ``work`` a folder in the shared storage for intermediate tables.
    """

    def __init__(self, actions: DataFrame, users: DataFrame, specs: list[TaskSpec], work: str,
                 n: int = 100, k: int = 10, seed: int = 0):
        if not specs:
            raise ValueError("a task batch needs at least one task")
        for s in specs:
            if not s.valid:
                raise ValueError(f"task {s.task_id} is not valid")
        self.spark = actions.sparkSession
        self.specs = list(specs)
        self.work = work.rstrip("/")
        self.n, self.k, self.seed = int(n), int(k), int(seed)
        lo = min(s.start_date for s in self.specs)
        hi = max(s.end_date for s in self.specs)
        self.actions = scan_actions_by_date(actions, lo, hi)
        self.users = users
        self.task_ranges = self.spark.createDataFrame(
            [(s.task_id, s.start_date, s.end_date) for s in self.specs],
            "task_id bigint, start_date date, end_date date")
        self._cache: dict[str, DataFrame] = {}

    # -- shared intermediates ------------------------------------------------

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = materialize_log(build(), f"{self.work}/{name}")
        return self._cache[name]

    def kept_sessions(self) -> DataFrame:
        """``task_id`` plus the enriched columns of every session each task keeps.

        The plan has the same shape for any number of tasks. Sessions are
        summarised once per distinct date range: straight from the log when
        there is one range, else from per-(session, day) partial summaries
        joined to a small (range, day) table and merged by (range, session).
        After one user join, every session carries the ids of the tasks whose
        range and conditions it meets (conditions are literals, evaluated in
        one projection) and is exploded into one row per such task.
        """
        def build():
            ranges = sorted({(s.start_date, s.end_date) for s in self.specs})
            range_id = {r: i for i, r in enumerate(ranges)}
            if len(ranges) == 1:
                start, end = ranges[0]
                summaries = session_summary(scan_actions_by_date(self.actions, start, end)) \
                    .withColumn("range_id", F.lit(0))
            else:
                range_days = self.spark.createDataFrame(
                    [(i, a, b) for (a, b), i in range_id.items() if a <= b],
                    "range_id int, start_date date, end_date date"
                ).select("range_id", F.explode(F.sequence("start_date", "end_date")).alias("date"))
                if sum(_days(s) for s in self.specs) <= BROADCAST_RANGE_DAYS:
                    range_days = F.broadcast(range_days)  # one row per day of each distinct range
                partials = daily_session_partials(self.actions).join(range_days, "date")
                summaries = sessions_from_partials(partials, ["range_id"])
            enriched = summaries.join(self.users.select("user_id", *USER_ATTRIBUTES), "user_id")
            matches = []
            for s in self.specs:
                cond = F.col("range_id") == F.lit(range_id[(s.start_date, s.end_date)])
                task_cond = task_condition(s)
                if task_cond is not None:
                    cond = cond & F.coalesce(task_cond, F.lit(False))
                matches.append(F.when(cond, F.lit(s.task_id).cast("long")))
            tasks = F.array_compact(F.array(*matches))
            return enriched.select(F.explode(tasks).alias("task_id"), *ENRICHED_SESSION_COLUMNS)
        return self._once("kept_sessions", build)

    def daily_touches(self) -> DataFrame:
        """Click, order and pay mentions per (log day, session, category)."""
        return self._once("daily_touches", lambda: explode_category_touches(self.actions, "date")
                          .groupBy("date", "session_id", "category_id").agg(*kind_count_columns()))

    def _kept_touches(self, touches: DataFrame) -> DataFrame:
        """Those of some daily touches that lie in a task's kept sessions and range."""
        ranges = F.broadcast(self.task_ranges)  # one row per task in the batch
        pairs = self.kept_sessions().select("task_id", "session_id").join(ranges, "task_id")
        return touches.join(pairs, "session_id").where(F.col("date").between(F.col("start_date"), F.col("end_date")))

    def page_visits(self, pages: DataFrame) -> DataFrame:
        """When each task's kept sessions were on one of ``pages`` (``task_id``, ``page_id``) within its range."""
        # The pages of all flows are few, and most of the log is on others.
        visits = (self.actions.join(F.broadcast(pages.select("page_id").distinct()), "page_id", "left_semi")
                  .select("session_id", "date", "page_id", "action_time").distinct())
        pairs = self.kept_sessions().select("task_id", "session_id").join(F.broadcast(self.task_ranges), "task_id")
        return (visits.join(pairs, "session_id").where(F.col("date").between(F.col("start_date"), F.col("end_date")))
                .join(pages, ["task_id", "page_id"], "left_semi")
                .select("task_id", "session_id", "page_id", "action_time").distinct())

    # -- results ---------------------------------------------------------------

    def stats(self) -> DataFrame:
        """One statistics row per task; count 0 and NULL shares when none kept."""
        stats = bucket_stats(self.kept_sessions(), ["task_id"])
        all_tasks = F.broadcast(self.task_ranges.select("task_id"))
        joined = all_tasks.join(stats, "task_id", "left")
        return joined.select("task_id", F.coalesce(F.col("session_count"), F.lit(0)).cast("long")
                             .alias("session_count"), *[F.col(f"`{b}`") for b in BUCKET_LABELS])

    def sample(self) -> DataFrame:
        """Sampled sessions per task: task_id and the session's enriched columns."""
        hours = sum(24 * _days(s) for s in self.specs)
        return self._once("sample", lambda: stratified_session_sample(
            self.kept_sessions(), self.n, self.seed, by=["task_id"], expected_hours=hours)
            .select("task_id", *ENRICHED_SESSION_COLUMNS))

    def sample_rows(self) -> DataFrame:
        """The session_random_extract layout."""
        return self.sample().select(
            "task_id", "session_id",
            F.date_format("start_time", "yyyy-MM-dd HH:mm:ss").alias("start_time"),
            _joined_list("search_keywords").alias("search_keywords"),
            _joined_list("click_category_ids").alias("click_category_ids"))

    def category_activity(self) -> DataFrame:
        """Click, order and pay counts per (task, touched category)."""
        return self._once("category_activity", lambda: self._kept_touches(self.daily_touches())
                          .groupBy("task_id", "category_id").agg(
            *[F.sum(f"{kind}_count").alias(f"{kind}_count") for kind in ("click", "order", "pay")]))

    def top_categories(self) -> DataFrame:
        """The first k categories of each task, with their 1-based rank.

        A literal bound on ``row_number`` partitioned by task plans as a window
        group limit (partial top-k per task before the shuffle).
        """
        order = Window.partitionBy("task_id").orderBy(*ranking_order())
        ranked = self.category_activity().withColumn("rank", F.row_number().over(order))
        return ranked.where(F.col("rank") <= F.lit(self.k)).select(
            "task_id", F.col("rank").cast("int").alias("rank"), "category_id", "click_count", "order_count",
            "pay_count")

    def top_sessions(self) -> DataFrame:
        """For each task's leading categories, the k sessions with most clicks."""
        def build():
            top = F.broadcast(self.top_categories().select("task_id", "category_id"))  # <= tasks * k rows
            # Only clicks on a leading category of any task meet the sessions.
            leading = (self.daily_touches().where(F.col("click_count") > 0)
                       .join(F.broadcast(top.select("category_id").distinct()), "category_id", "left_semi"))
            clicks = (self._kept_touches(leading).join(top, ["task_id", "category_id"], "left_semi")
                      .groupBy("task_id", "category_id", "session_id").agg(F.sum("click_count").alias("click_count")))
            order = Window.partitionBy("task_id", "category_id").orderBy(F.col("click_count").desc(),
                                                                         F.col("session_id").asc())
            return (clicks.withColumn("__rn", F.row_number().over(order)).where(F.col("__rn") <= F.lit(self.k))
                    .select("task_id", "category_id", "session_id", "click_count"))
        return self._once("top_sessions", build)

    def detail(self) -> DataFrame:
        """Every in-range action of each task's sampled (origin ``sample``) and top (``top``) sessions.

        Both id sets are small (at most n and k * k per task), so they are
        unioned and broadcast, and the log is scanned once for both origins.
        """
        ids = (self.sample().select("task_id", "session_id", F.lit("sample").alias("origin"))
               .unionByName(self.top_sessions().select("task_id", "session_id", F.lit("top").alias("origin")))
               .distinct()
               .join(F.broadcast(self.task_ranges), "task_id"))
        if len(self.specs) * (self.n + self.k * self.k) <= BROADCAST_ID_ROWS:
            ids = F.broadcast(ids)
        joined = self.actions.join(ids, "session_id")
        in_range = joined.where(F.col("date").between(F.col("start_date"), F.col("end_date")))
        return in_range.select("task_id", "origin", *DETAIL_COLUMNS)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the task-scoped results. ``task_ctes(selection)``
# builds, for the tasks matching ``selection``, their in-range actions
# (``ta``), kept sessions (``kept``) and the in-range actions of kept
# sessions (``fa``); the statements below read those relations.

def task_ctes(selection: str) -> list[tuple[str, str]]:
    from visitflow.operators.ingest import TYPED_ACTIONS_SQL
    from visitflow.sources.tasks import TASK_SPEC_SQL
    return [
        ("spec", TASK_SPEC_SQL),
        ("sel", f"SELECT * FROM spec WHERE valid AND ({selection})"),
        ("a", TYPED_ACTIONS_SQL),
        ("ta", "SELECT t.task_id, t.start_date, t.end_date, a.* FROM a JOIN sel t ON a.date BETWEEN t.start_date AND t.end_date"),
        ("ts", """SELECT task_id, session_id, min(user_id) AS user_id, min(action_time) AS start_time,
       max(action_time) AS end_time, date_diff('second', min(action_time), max(action_time)) AS visit_length,
       count(*) AS step_length, list_sort(list_distinct(list(search_keyword))) AS search_keywords,
       list_sort(list_distinct(list(click_category_id))) AS click_category_ids
FROM ta GROUP BY task_id, session_id"""),
        ("kept", """SELECT s.task_id, s.session_id, s.user_id, s.start_time, s.end_time, s.visit_length, s.step_length,
       s.search_keywords, s.click_category_ids, u.age, u.professional, u.city, u.sex
FROM ts s JOIN user_info u ON u.user_id = s.user_id JOIN sel t ON t.task_id = s.task_id
WHERE (t.start_age IS NULL OR t.end_age IS NULL OR u.age BETWEEN t.start_age AND t.end_age)
  AND (t.professionals IS NULL OR list_contains(t.professionals, u.professional))
  AND (t.cities IS NULL OR list_contains(t.cities, u.city))
  AND (t.sex IS NULL OR list_contains(t.sex, u.sex))
  AND (t.keywords IS NULL OR s.search_keywords && t.keywords)
  AND (t.category_ids IS NULL OR s.click_category_ids && t.category_ids)"""),
        ("fa", "SELECT ta.* FROM ta SEMI JOIN kept ON kept.task_id = ta.task_id AND kept.session_id = ta.session_id"),
        ("t", """SELECT task_id, session_id, date, click_category_id AS category_id, 'click' AS kind FROM fa
WHERE click_category_id IS NOT NULL
UNION ALL SELECT task_id, session_id, date, unnest(order_category_ids), 'order' FROM fa
UNION ALL SELECT task_id, session_id, date, unnest(pay_category_ids), 'pay' FROM fa"""),
        ("act", """SELECT task_id, category_id, count(*) FILTER (WHERE kind = 'click') AS click_count,
       count(*) FILTER (WHERE kind = 'order') AS order_count, count(*) FILTER (WHERE kind = 'pay') AS pay_count
FROM t GROUP BY task_id, category_id"""),
        ("ranked", """SELECT *, CAST(row_number() OVER (PARTITION BY task_id
       ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank FROM act"""),
        ("clicks", """SELECT task_id, click_category_id AS category_id, session_id, count(*) AS click_count
FROM fa WHERE click_category_id IS NOT NULL GROUP BY ALL"""),
        ("topcat", "SELECT * FROM ranked WHERE rank <= 10"),
        ("topsess", """SELECT task_id, category_id, session_id, click_count FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.task_id, c.category_id ORDER BY c.click_count DESC, c.session_id) AS rn
  FROM clicks c SEMI JOIN topcat ON topcat.task_id = c.task_id AND topcat.category_id = c.category_id) WHERE rn <= 10"""),
    ]


def _task_sql(selection: str, body: str, extra: list[tuple[str, str]] | None = None) -> str:
    from visitflow.functions.sqltext import with_ctes
    return with_ctes(task_ctes(selection) + (extra or []), body)


def _sample_extra() -> list[tuple[str, str]]:
    from visitflow.operators.reference_sql import sample_ctes
    return sample_ctes("kept", "task_id")


def _stats_body(tasks_relation: str) -> str:
    from visitflow.operators.reference_sql import BUCKET_COUNTS, bucket_share_columns
    return (f"""SELECT r.task_id, coalesce(c.session_count, 0) AS session_count, {bucket_share_columns('c.session_count')}
FROM {tasks_relation} r LEFT JOIN (SELECT task_id, count(*) AS session_count, {BUCKET_COUNTS} FROM kept GROUP BY task_id) c
ON c.task_id = r.task_id""")


_TASK2 = "task_id = 2"
_RUNNABLE = "task_type = 'session_analysis'"
_ACTION_COLS = ("date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, "
                "click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids")
_DETAIL_COLS = _ACTION_COLS.replace("date, ", "", 1)
_KEPT_COLS = ("session_id, user_id, start_time, end_time, visit_length, step_length, search_keywords, "
              "click_category_ids, age, professional, city, sex")
_SAMPLE_ROWS = """SELECT task_id, session_id, strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time,
       CASE WHEN len(search_keywords) > 0 THEN array_to_string(search_keywords, ',') END AS search_keywords,
       CASE WHEN len(click_category_ids) > 0 THEN array_to_string(click_category_ids, ',') END AS click_category_ids
FROM drawn"""
_DETAIL_BODY = f"""SELECT fa.task_id, ids.origin, {', '.join('fa.' + c.strip() for c in _DETAIL_COLS.split(','))}
FROM fa JOIN (SELECT DISTINCT task_id, session_id, 'sample' AS origin FROM drawn
              UNION SELECT DISTINCT task_id, session_id, 'top' FROM topsess) ids
  ON ids.task_id = fa.task_id AND ids.session_id = fa.session_id"""

FILTER_SESSIONS_SQL = _task_sql(_TASK2, f"SELECT {_KEPT_COLS} FROM kept")
FILTERED_SESSION_ACTIONS_SQL = _task_sql(_TASK2, f"SELECT {_ACTION_COLS} FROM fa")
TOUCHED_CATEGORIES_SQL = _task_sql(_TASK2, "SELECT DISTINCT category_id FROM t")
CATEGORY_CLICK_COUNTS_SQL = _task_sql(_TASK2, "SELECT category_id, count(*) AS click_count FROM t WHERE kind = 'click' GROUP BY 1")
CATEGORY_ORDER_COUNTS_SQL = _task_sql(_TASK2, "SELECT category_id, count(*) AS order_count FROM t WHERE kind = 'order' GROUP BY 1")
CATEGORY_PAY_COUNTS_SQL = _task_sql(_TASK2, "SELECT category_id, count(*) AS pay_count FROM t WHERE kind = 'pay' GROUP BY 1")
CATEGORY_ACTIVITY_SQL = _task_sql(_TASK2, "SELECT category_id, click_count, order_count, pay_count FROM act")
RANK_CATEGORIES_SQL = _task_sql(_TASK2, "SELECT category_id, click_count, order_count, pay_count, rank FROM ranked")
SESSION_CATEGORY_CLICKS_SQL = _task_sql(_TASK2, "SELECT category_id, session_id, click_count FROM clicks")
TOP_SESSIONS_PER_CATEGORY_SQL = _task_sql(_TASK2, """SELECT category_id, session_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rn FROM clicks)
WHERE rn <= 10""")
TOP_CATEGORY_SESSION_CLICKS_SQL = _task_sql(_TASK2, """SELECT c.category_id, c.session_id, c.click_count
FROM clicks c SEMI JOIN topcat ON topcat.category_id = c.category_id""")
TOP_SESSION_ACTIONS_SQL = _task_sql(_TASK2, f"SELECT {_ACTION_COLS} FROM fa SEMI JOIN topsess USING (session_id)")


def _histogram(measure: str) -> str:
    from visitflow.operators.reference_sql import BUCKET_TABLE
    col = "visit_length" if measure == "duration" else "step_length"
    return _task_sql(_TASK2, f"""SELECT b.bucket, count(kept.session_id) AS session_count
FROM b LEFT JOIN kept ON kept.{col} >= b.lo AND (b.hi IS NULL OR kept.{col} <= b.hi)
WHERE b.measure = '{measure}' GROUP BY b.bucket""", [("b", BUCKET_TABLE)])


VISIT_LENGTH_HISTOGRAM_SQL = _histogram("duration")
STEP_LENGTH_HISTOGRAM_SQL = _histogram("steps")
SESSIONS_PER_HOUR_SQL = _task_sql(_TASK2, """SELECT CAST(start_time AS DATE) AS day, CAST(hour(start_time) AS INTEGER) AS hour,
       count(*) AS session_count FROM kept GROUP BY 1, 2""")
HOURLY_SAMPLE_QUOTA_SQL = _task_sql(_TASK2, """SELECT day, CAST(hour AS INTEGER) AS hour, hour_count, day_count, per_day,
       quota FROM quota""", _sample_extra())
SAMPLED_SESSION_ACTIONS_SQL = _task_sql(_TASK2, f"SELECT {_ACTION_COLS} FROM fa SEMI JOIN drawn USING (session_id)",
                                        _sample_extra())

SESSION_STATS_REPORT_SQL = _task_sql(_TASK2, _stats_body("sel"))
RUN_SESSION_TASK_SQL = SESSION_STATS_REPORT_SQL
SESSION_SAMPLE_REPORT_SQL = _task_sql(_TASK2, _SAMPLE_ROWS, _sample_extra())
SESSION_DETAIL_REPORT_SQL = _task_sql(_TASK2, _DETAIL_BODY, _sample_extra())
TOP_CATEGORIES_REPORT_SQL = _task_sql(_TASK2, "SELECT task_id, category_id, click_count, order_count, pay_count FROM topcat")
TOP_SESSIONS_REPORT_SQL = _task_sql(_TASK2, "SELECT task_id, category_id, session_id, click_count FROM topsess")

SESSION_STATS_ALL_TASKS_SQL = _task_sql(_RUNNABLE, _stats_body("sel"))
TOP_CATEGORIES_ALL_TASKS_SQL = _task_sql(_RUNNABLE, "SELECT task_id, rank, category_id, click_count, order_count, pay_count FROM topcat")
SESSION_SAMPLE_ALL_TASKS_SQL = _task_sql(_RUNNABLE, _SAMPLE_ROWS, _sample_extra())
TOP_SESSIONS_ALL_TASKS_SQL = _task_sql(_RUNNABLE, "SELECT task_id, category_id, session_id, click_count FROM topsess")
RUN_ALL_SESSION_TASKS_SQL = _task_sql(_RUNNABLE, """SELECT s.task_id,
       CASE WHEN s.task_type IS DISTINCT FROM 'session_analysis' THEN 'skipped'
            WHEN NOT s.valid THEN 'invalid' ELSE 'done' END AS status,
       CASE WHEN s.valid AND s.task_type = 'session_analysis' THEN coalesce(c.n, 0) END AS session_count
FROM spec s LEFT JOIN (SELECT task_id, count(*) AS n FROM kept GROUP BY task_id) c ON c.task_id = s.task_id""")
