"""Clicks on advertisements: counts per audience and hour, and the orders that follow them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.validation import parse_action_time, parse_day
from visitflow.functions.sqltext import with_ctes
from visitflow.operators.filters import task_condition
from visitflow.operators.ingest import TYPED_ACTIONS_SQL
from visitflow.sources.tasks import TaskSpec

# Clicks with a user, an advertisement and a valid time.
_CLICKS_SQL = """SELECT user_id, ad_id, CAST(try_strptime(click_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS t FROM ad_click_log
WHERE ad_id IS NOT NULL AND try_strptime(click_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND regexp_full_match(click_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')"""

AD_ORDER_ATTRIBUTION_SQL = with_ctes([("a", TYPED_ACTIONS_SQL), ("c", f"SELECT DISTINCT * FROM ({_CLICKS_SQL}) WHERE user_id IS NOT NULL"),
                                      ("o", "SELECT DISTINCT * FROM a WHERE order_category_ids IS NOT NULL"),
                                      ("k", "SELECT user_id, t, min(ad_id) AS ad_id FROM c GROUP BY user_id, t"),
                                      ("m", """SELECT CASE WHEN k.t >= o.action_time - INTERVAL 24 HOUR THEN k.ad_id END AS ad_id
FROM o ASOF LEFT JOIN k ON o.user_id = k.user_id AND o.action_time >= k.t"""),
                                      ("n", "SELECT ad_id, count(*) AS click_count FROM c GROUP BY ad_id UNION ALL SELECT NULL, 0")],
                                     """SELECT n.ad_id, n.click_count, (SELECT count(*) FROM m WHERE m.ad_id IS NOT DISTINCT FROM n.ad_id) AS order_count
FROM n""")

AD_CLICKS_LAST_HOUR_SQL = with_ctes([("c", _CLICKS_SQL)], """SELECT time_bucket(INTERVAL 5 MINUTE, t) + CAST(5 * i AS INTEGER) * INTERVAL 1 MINUTE AS window_end,
       ad_id, count(*) AS click_count FROM c, range(1, 13) r(i) GROUP BY ALL""")

SLOT_MINUTES = 5
ATTRIBUTION_HOURS = 24


def ad_click_counts(clicks: DataFrame, users: DataFrame, specs: list[TaskSpec]) -> DataFrame:
    """Clicks per task, log day, city of the user and advertisement.

    A task's conditions on age, profession, city and sex apply to the clicking user; an
    unknown user meets none of them, and counts under a null city where a task sets none.
    Clicks are counted per user before the join, so a very active user joins as a few rows.
    """
    per_user = (clicks.where("ad_id IS NOT NULL").groupBy(parse_day(F.col("date")).alias("date"), "user_id", "ad_id")
                .agg(F.count(F.lit(1)).alias("n")))
    known = per_user.join(users.select("user_id", "age", "professional", "city", "sex"), "user_id", "left")
    tasks = [F.lit(None).cast("bigint")]
    for spec in specs:
        wanted = F.col("date").between(F.lit(spec.start_date), F.lit(spec.end_date))
        audience = task_condition(replace(spec, keywords=None, category_ids=None))
        tasks.append(F.when(wanted if audience is None else wanted & audience, F.lit(spec.task_id).cast("bigint")))
    return (known.withColumn("task_id", F.explode(F.array_compact(F.array(*tasks))))
            .groupBy("task_id", "date", "city", "ad_id").agg(F.sum("n").alias("click_count")))


def timed_clicks(clicks: DataFrame) -> DataFrame:
    """``user_id``, ``ad_id`` and ``click_time`` of the clicks with a known advertisement and a valid time."""
    return (clicks.select("user_id", "ad_id", parse_action_time(F.col("click_time")).alias("click_time"))
            .where("ad_id IS NOT NULL AND click_time IS NOT NULL"))


def clicks_per_slot(clicks: DataFrame) -> DataFrame:
    """Clicks per advertisement and stretch of five minutes (``slot`` is its start)."""
    slot = F.window("click_time", f"{SLOT_MINUTES} minutes")["start"].alias("slot")
    return timed_clicks(clicks).groupBy("ad_id", slot).agg(F.count(F.lit(1)).alias("clicks"))


def clicks_of_last_hour(slots: DataFrame) -> DataFrame:
    """Per advertisement and end of a slot, the clicks of the hour before it, where there are any."""
    ends = F.sequence(F.col("slot") + F.expr(f"INTERVAL {SLOT_MINUTES} MINUTES"), F.col("slot") + F.expr("INTERVAL 1 HOUR"),
                      F.expr(f"INTERVAL {SLOT_MINUTES} MINUTES"))
    # Slots are summed first: they are fewer than the clicks, and each counts for twelve hours' ends.
    return (slots.groupBy("ad_id", "slot").agg(F.sum("clicks").alias("clicks"))
            .select(F.explode(ends).alias("window_end"), "ad_id", "clicks")
            .groupBy("window_end", "ad_id").agg(F.sum("clicks").alias("click_count")))


def ad_order_attribution(clicks: DataFrame, orders: DataFrame, hours: int = ATTRIBUTION_HOURS) -> DataFrame:
    """Orders credited to the advertisement that their user clicked last, at most ``hours`` before.

    One row per clicked advertisement, and one with a null ``ad_id`` for the orders credited to
    none. Repeated clicks and orders count once. Of several clicks in one second the smallest
    ``ad_id`` gets the order.

    A user's clicks and orders are matched hour by hour, so a very active user is many small
    groups. What an hour needs from earlier ones is one click: the last before it.
    """
    clicks = timed_clicks(clicks).where("user_id IS NOT NULL").distinct()
    orders = orders.where("order_category_ids IS NOT NULL").distinct().select("user_id", F.col("action_time").alias("at"))
    hour = F.date_trunc("hour", "at").alias("hour")
    # The later click wins, then the smaller id: the greatest (time, -id).
    click = F.struct(F.col("click_time").alias("at"), (-F.col("ad_id")).alias("minus_ad")).alias("click")
    events = (clicks.select("user_id", F.col("click_time").alias("at"), click, F.lit(0).alias("orders"))
              .unionByName(orders.where("user_id IS NOT NULL").groupBy("user_id", "at").agg(F.count(F.lit(1)).alias("orders"))
                           .withColumn("click", F.lit(None).cast("struct<at: timestamp, minus_ad: bigint>")))
              .withColumn("hour", hour))
    last = F.max("click").over(Window.partitionBy("user_id", "hour").orderBy("at")
                               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    inside = events.withColumn("last", last).where("orders > 0")
    before = F.max("latest").over(Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    carried = (events.groupBy("user_id", "hour").agg(F.max("click").alias("latest"))  # a row per user and hour
               .select("user_id", "hour", before.alias("carried")))
    found = F.coalesce("last", "carried")
    recent = found["at"] >= F.col("at") - F.expr(f"INTERVAL {int(hours)} HOURS")
    credited = (inside.join(carried, ["user_id", "hour"])
                .select(F.when(recent, -found["minus_ad"]).alias("ad_id"), "orders")
                .unionByName(orders.where("user_id IS NULL").select(F.lit(None).cast("bigint").alias("ad_id"), F.lit(1).alias("orders")))
                .select("ad_id", F.lit(0).alias("clicks"), "orders"))
    counts = clicks.select("ad_id", F.lit(1).alias("clicks"), F.lit(0).alias("orders"))
    always = clicks.sparkSession.createDataFrame([(None, 0, 0)], "ad_id bigint, clicks int, orders int")
    return (credited.unionByName(counts).unionByName(always).groupBy("ad_id")
            .agg(F.sum("clicks").alias("click_count"), F.sum("orders").alias("order_count")))
