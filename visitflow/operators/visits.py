"""Users' visits, cut where nothing happens for a while, and the time until users first pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.sqltext import with_ctes
from visitflow.operators.ingest import TYPED_ACTIONS_SQL

USER_VISITS_SQL = with_ctes([("a", TYPED_ACTIONS_SQL), ("g", """SELECT user_id, session_id, action_time,
       action_time - lag(action_time) OVER (PARTITION BY user_id ORDER BY action_time) > INTERVAL 30 MINUTE AS apart
FROM a WHERE user_id IS NOT NULL"""), ("v", """SELECT *, CAST(1 + count(*) FILTER (WHERE apart) OVER (
       PARTITION BY user_id ORDER BY action_time) AS BIGINT) AS visit_number FROM g""")],
                            """SELECT user_id, visit_number, min(action_time) AS start_time, max(action_time) AS end_time,
       date_diff('second', min(action_time), max(action_time)) AS visit_length, count(*) AS action_count,
       count(DISTINCT session_id) AS session_count
FROM v GROUP BY user_id, visit_number""")

TIME_TO_FIRST_PAYMENT_SQL = with_ctes([("a", TYPED_ACTIONS_SQL), ("u", """SELECT min(CAST(action_time AS DATE)) AS first_day,
       min(CAST(action_time AS DATE)) FILTER (WHERE pay_category_ids IS NOT NULL) AS paid_day
FROM a WHERE user_id IS NOT NULL GROUP BY user_id"""), ("w", """SELECT paid_day IS NOT NULL AS paid,
       coalesce(paid_day, (SELECT max(CAST(action_time AS DATE)) FROM a)) - first_day AS days FROM u"""),
    ("d", """SELECT r.days, count(*) AS at_risk, count(*) FILTER (WHERE w.paid AND w.days = r.days) AS paid
FROM range((SELECT max(days) + 1 FROM w)) r(days) JOIN w ON w.days >= r.days GROUP BY r.days""")],
                                      """SELECT CAST(days AS INTEGER) AS days, at_risk, paid,
       1 - product(1 - paid / at_risk) OVER (ORDER BY days) AS paid_share FROM d""")


def user_visits(actions: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """One row per visit of a user: a run of actions never more than ``idle_minutes`` apart.

    Time is divided into stretches of ``idle_minutes``. Actions of one stretch always belong to
    one visit, so they are first reduced to one row per user, stretch and session; only then are
    a user's stretches compared in order. A user with very many actions thus has no more rows
    to sort than any other user over the same weeks.
    """
    idle = 60 * idle_minutes
    stretch = F.floor(F.unix_seconds("action_time") / idle).alias("stretch")
    parts = (actions.where("user_id IS NOT NULL").groupBy("user_id", stretch, "session_id")
             .agg(F.min("action_time").alias("start_time"), F.max("action_time").alias("end_time"),
                  F.count(F.lit(1)).alias("actions")))
    order = Window.partitionBy("user_id").orderBy("stretch")
    pause = F.unix_seconds("start_time") - F.unix_seconds(F.lag("end_time").over(order))
    numbers = (parts.groupBy("user_id", "stretch")
               .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"))
               .withColumn("opens", F.coalesce(pause > idle, F.lit(True)).cast("int"))
               .select("user_id", "stretch", F.sum("opens").over(order).alias("visit_number")))
    return (parts.join(numbers, ["user_id", "stretch"]).groupBy("user_id", "visit_number")
            .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
                 F.sum("actions").alias("action_count"), F.count_distinct("session_id").alias("session_count"))
            .select("user_id", "visit_number", "start_time", "end_time",
                    (F.unix_seconds("end_time") - F.unix_seconds("start_time")).alias("visit_length"),
                    "action_count", "session_count"))


def time_to_first_payment(actions: DataFrame) -> DataFrame:
    """Per day since the first visit: users who might still pay first, those who do, and the share paid by then.

    The share is the product-limit estimate: users who have not paid count for as long as they
    are observed, which is up to the last day of the log.
    """
    day = F.to_date("action_time")
    last = actions.agg(F.max(day).alias("last")).first()["last"]
    users = actions.where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.min(day).alias("first_day"), F.min(F.when(F.col("pay_category_ids").isNotNull(), day)).alias("paid_day"))
    observed = F.date_diff(F.coalesce("paid_day", F.lit(last).cast("date")), "first_day").alias("days")
    ends = users.groupBy(observed).agg(F.count(F.lit(1)).alias("users"), F.count("paid_day").alias("paid"))
    every = ends.agg(F.max("days").alias("most")).select(F.explode(F.sequence(F.lit(0), "most")).alias("days"))
    order = Window.orderBy("days")  # from here on one row per day of the log
    return (every.join(ends, "days", "left").fillna(0, ["users", "paid"])
            .withColumn("at_risk", F.sum("users").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
            .select("days", "at_risk", "paid", (1 - F.product(1 - F.col("paid") / F.col("at_risk")).over(
                order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("paid_share")))
