"""How users behave over time: what follows a search, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.sqltext import with_ctes
from visitflow.operators.ingest import TYPED_ACTIONS_SQL

SEARCH_OUTCOMES_SQL = with_ctes([("a", TYPED_ACTIONS_SQL)], """, s AS (
  SELECT session_id, action_time, search_keyword AS keyword FROM a WHERE search_keyword IS NOT NULL),
instants AS (SELECT session_id, action_time, lead(action_time) OVER (PARTITION BY session_id ORDER BY action_time) AS until
  FROM (SELECT DISTINCT session_id, action_time FROM s)),
answered AS (SELECT DISTINCT i.session_id, i.action_time FROM instants i JOIN a c ON c.session_id = i.session_id
  AND c.click_category_id IS NOT NULL AND c.action_time >= i.action_time AND (i.until IS NULL OR c.action_time < i.until))
SELECT keyword, count(*) AS search_count, count(w.session_id) AS answered_count, count(w.session_id) / count(*) AS answer_rate
FROM s LEFT JOIN answered w ON w.session_id = s.session_id AND w.action_time = s.action_time GROUP BY keyword""")

USER_RETENTION_SQL = with_ctes([("a", TYPED_ACTIONS_SQL)], """, d AS (
  SELECT DISTINCT user_id, CAST(action_time AS DATE) AS day FROM a WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id),
n AS (SELECT first_day, count(*) AS new_users FROM f GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, any_value(new_users) AS new_users,
       count(*) AS active_users, count(*) / any_value(new_users) AS retention
FROM d JOIN f USING (user_id) JOIN n USING (first_day) GROUP BY ALL""")


def search_outcomes(actions: DataFrame) -> DataFrame:
    """Per keyword: its searches, and those followed by a click before the session's next search.

    A session takes part with one row per second at most, however many actions it has, so a
    very active session stays a bounded window. Searches of one second are answered together.
    """
    searched, clicked = F.col("search_keyword").isNotNull(), F.col("click_category_id").isNotNull()
    instants = (actions.where(searched | clicked).groupBy("session_id", "action_time")
                .agg(F.max(searched).alias("searched"), F.max(clicked).alias("clicked")))
    # Latest first, so that what comes later in the session has been seen.
    later = Window.partitionBy("session_id").orderBy(F.col("action_time").desc())
    next_click = F.last(F.when(F.col("clicked"), F.col("action_time")), ignorenulls=True).over(
        later.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    next_search = F.last(F.when(F.col("searched"), F.col("action_time")), ignorenulls=True).over(
        later.rowsBetween(Window.unboundedPreceding, -1))
    outcomes = (instants.withColumn("next_click", next_click).withColumn("next_search", next_search).where("searched")
                .select("session_id", "action_time", F.expr(
                    "next_click IS NOT NULL AND (next_search IS NULL OR next_click < next_search)").alias("answered")))
    searches = (actions.where(searched).groupBy("session_id", "action_time", F.col("search_keyword").alias("keyword"))
                .agg(F.count(F.lit(1)).alias("n")))
    return (searches.join(outcomes, ["session_id", "action_time"]).groupBy("keyword")
            .agg(F.sum("n").alias("search_count"),
                 F.sum(F.when(F.col("answered"), F.col("n")).otherwise(0)).alias("answered_count"))
            .withColumn("answer_rate", F.col("answered_count") / F.col("search_count")))


def user_retention(actions: DataFrame) -> DataFrame:
    """Per first day of a user and days since: how many of that day's new users are active again.

    Days are those of the action times, so a row delivered late makes nobody return.
    """
    days = (actions.where("user_id IS NOT NULL")
            .select("user_id", F.to_date("action_time").alias("day")).distinct())
    first_day = F.min("day").over(Window.partitionBy("user_id"))  # one row per user and day
    counts = (days.withColumn("first_day", first_day)
              .groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    new_users = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("first_day"))
    return (counts.withColumn("new_users", new_users)
            .select("first_day", "days_later", "new_users", "active_users",
                    (F.col("active_users") / F.col("new_users")).alias("retention")))
