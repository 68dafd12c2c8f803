"""Days on which a category draws far more or far fewer clicks than it usually does."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.sqltext import with_ctes
from visitflow.operators.ingest import TYPED_ACTIONS_SQL

# Scales a median deviation to the standard deviation of normally spread values.
NORMAL_SCALE = 1.4826

UNUSUAL_CATEGORY_DAYS_SQL = with_ctes([
    ("a", TYPED_ACTIONS_SQL),
    ("c", """SELECT CAST(action_time AS DATE) AS day, click_category_id AS category_id, count(*) AS n
FROM a WHERE click_category_id IS NOT NULL GROUP BY ALL"""),
    ("d", "SELECT day, sum(n) AS total FROM c GROUP BY day"),
    ("g", """SELECT k.category_id, d.day, d.total, coalesce(c.n, 0) AS n, coalesce(c.n, 0) / d.total AS share
FROM (SELECT DISTINCT category_id FROM c) k CROSS JOIN d LEFT JOIN c ON c.category_id = k.category_id AND c.day = d.day"""),
    ("u", "SELECT category_id, median(share) AS usual, mad(share) AS spread FROM g GROUP BY category_id"),
    ("s", f"""SELECT day, category_id, CAST(n AS BIGINT) AS click_count, usual * total AS expected_clicks,
       (n - usual * total) / greatest({NORMAL_SCALE} * spread * total, sqrt(usual * total), 1) AS deviation
FROM g JOIN u USING (category_id)""")], "SELECT * FROM s WHERE abs(deviation) > 3.5")


def category_clicks_by_day(actions: DataFrame) -> DataFrame:
    """Clicks per calendar day of the action and category."""
    return (actions.where("click_category_id IS NOT NULL")
            .groupBy(F.to_date("action_time").alias("day"), F.col("click_category_id").alias("category_id"))
            .agg(F.count(F.lit(1)).alias("click_count")))


def unusual_category_days(daily: DataFrame, least: float = 3.5) -> DataFrame:
    """Days whose clicks lie more than ``least`` usual deviations from what the category draws.

    ``daily`` has one row per day and category and is read several times, so pass it stored.
    A category's usual level is its median share of a day's clicks, which neither busy days nor
    single campaigns move. A deviation is measured in the largest of three units: the median
    deviation of that share, the chance spread of a count of this size, and one click. Days on
    which a category has no click count as zero; days without any click are left out.
    """
    totals = daily.groupBy("day").agg(F.sum("click_count").alias("total"))
    first, last = totals.agg(F.min("day"), F.max("day")).first()
    every_day = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day")
    shares = (daily.select("category_id").distinct().select("category_id", every_day).join(totals, "day")
              .join(daily, ["category_id", "day"], "left").fillna(0, ["click_count"])
              .withColumn("share", F.col("click_count") / F.col("total")))
    category = Window.partitionBy("category_id")  # one row per day of the log
    expected = F.col("usual") * F.col("total")
    unit = F.greatest(NORMAL_SCALE * F.col("spread") * F.col("total"), F.sqrt(expected), F.lit(1.0))
    return (shares.withColumn("usual", F.median("share").over(category))
            .withColumn("spread", F.median(F.abs(F.col("share") - F.col("usual"))).over(category))
            .select("day", "category_id", "click_count", expected.alias("expected_clicks"),
                    ((F.col("click_count") - expected) / unit).alias("deviation"))
            .where(F.abs("deviation") > least))
