"""Session funnel: how far sessions get from searching to paying, per start day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.functions.buckets import half_up_share
from visitflow.functions.sqltext import half_up, with_ctes
from visitflow.operators.ingest import TYPED_ACTIONS_SQL

STEPS = [("search_sessions", "search_keyword"), ("click_sessions", "click_category_id"),
         ("order_sessions", "order_category_ids"), ("pay_sessions", "pay_category_ids")]


def session_funnel(actions: DataFrame) -> DataFrame:
    """Per calendar day of session start: sessions, and those that searched, clicked, ordered, paid.

    ``click_to_order`` is the share of clicking sessions that also ordered and
    ``order_to_pay`` of ordering sessions that also paid, rounded half-up to
    two decimals (NULL when no session clicked, or ordered). Two aggregates:
    flags per session (combined map-side), then counts per day.
    """
    flags = actions.groupBy("session_id").agg(
        F.min("action_time").alias("start_time"),
        *[F.max(F.col(col).isNotNull().cast("int")).alias(name) for name, col in STEPS])
    per_day = flags.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("session_count"),
        *[F.sum(name).cast("long").alias(name) for name, _ in STEPS],
        F.count_if((F.col("click_sessions") == 1) & (F.col("order_sessions") == 1)).alias("__click_order"),
        F.count_if((F.col("order_sessions") == 1) & (F.col("pay_sessions") == 1)).alias("__order_pay"))
    return per_day.select(
        "day", "session_count", *[name for name, _ in STEPS],
        half_up_share(F.col("__click_order"), F.col("click_sessions")).alias("click_to_order"),
        half_up_share(F.col("__order_pay"), F.col("order_sessions")).alias("order_to_pay"))


# Reference SQL over the typed actions.
SESSION_FUNNEL_SQL = with_ctes([("a", TYPED_ACTIONS_SQL), ("f", """SELECT session_id, min(action_time) AS start_time,
       max(CASE WHEN search_keyword IS NOT NULL THEN 1 ELSE 0 END) AS s,
       max(CASE WHEN click_category_id IS NOT NULL THEN 1 ELSE 0 END) AS c,
       max(CASE WHEN order_category_ids IS NOT NULL THEN 1 ELSE 0 END) AS o,
       max(CASE WHEN pay_category_ids IS NOT NULL THEN 1 ELSE 0 END) AS p
FROM a GROUP BY session_id"""), ("d", """SELECT CAST(start_time AS DATE) AS day, count(*) AS session_count,
       CAST(sum(s) AS BIGINT) AS search_sessions, CAST(sum(c) AS BIGINT) AS click_sessions,
       CAST(sum(o) AS BIGINT) AS order_sessions, CAST(sum(p) AS BIGINT) AS pay_sessions,
       count(*) FILTER (WHERE c = 1 AND o = 1) AS co, count(*) FILTER (WHERE o = 1 AND p = 1) AS op
FROM f GROUP BY 1""")], f"""SELECT day, session_count, search_sessions, click_sessions, order_sessions, pay_sessions,
       {half_up('co', 'click_sessions')} AS click_to_order, {half_up('op', 'order_sessions')} AS order_to_pay
FROM d""")
