"""Per-category session click counts and the most active sessions per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_category_clicks(actions: DataFrame) -> DataFrame:
    """Clicks per (category, session), repeated rows counted."""
    return (actions.where(F.col("click_category_id").isNotNull())
            .groupBy(F.col("click_category_id").alias("category_id"), "session_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def top_sessions_per_category(clicks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sessions with most clicks in each category; ties by session id.

    ``row_number() <= k`` with a literal k is planned as a window group limit:
    each task keeps its k best rows per category before the shuffle, so a hot
    category sends at most k rows per task to its final task.
    """
    order = Window.partitionBy("category_id").orderBy(F.col("click_count").desc(), F.col("session_id").asc())
    return (clicks.withColumn("__rn", F.row_number().over(order))
            .where(F.col("__rn") <= F.lit(int(k))).drop("__rn"))


def top_category_session_clicks(clicks: DataFrame, top: DataFrame) -> DataFrame:
    """Per-session click counts restricted to the (at most k) categories in ``top``."""
    return clicks.join(top.select("category_id"), "category_id", "left_semi")
