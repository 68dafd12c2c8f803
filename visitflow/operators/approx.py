"""Sketch-based estimates: quantiles, distinct counts and frequent keywords.

All are mergeable aggregate sketches, so each task summarises its rows and
only the small sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct counts use theta sketches with 2^14 nominal entries: exact up to
# 16,384 distinct values per group (so small groups carry no error at all),
# and about 0.8% relative standard error above that.
THETA_LG_NOM_ENTRIES = 14
# Quantile sketch accuracy: rank error is about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Items tracked by the frequent-items sketch; count error is a few parts per
# ten thousand of the searches.
TOP_K_TRACKED = 10_000


def approx_visit_length_quantiles(sessions: DataFrame) -> DataFrame:
    """Per start day: exact session count and approximate p50, p90, p99 of visit_length."""
    q = F.percentile_approx("visit_length", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_day = sessions.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("session_count"), q.alias("q"))
    return per_day.select("day", "session_count", *[F.col("q")[i].cast("long").alias(name)
                                                   for i, name in enumerate(["p50", "p90", "p99"])])


def approx_distinct(col: str):
    """Estimated distinct non-null values of ``col`` (0 when there are none)."""
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(col, THETA_LG_NOM_ENTRIES))
    return F.coalesce(estimate, F.lit(0)).cast("double")


def approx_distinct_users_per_category(clicks: DataFrame) -> DataFrame:
    """Per clicked category, the estimated distinct non-null users who clicked it."""
    return (clicks.groupBy(F.col("click_category_id").alias("category_id"))
            .agg(approx_distinct("user_id").alias("approx_users")))


def approx_daily_active_users(actions: DataFrame) -> DataFrame:
    """Per log day, estimated distinct users and sessions."""
    return actions.groupBy("date").agg(
        approx_distinct("user_id").alias("approx_users"),
        approx_distinct("session_id").alias("approx_sessions"),
    )


def approx_top_keywords(actions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most searched keywords with estimated counts (frequent-items sketch)."""
    searches = actions.where(F.col("search_keyword").isNotNull() & (F.col("search_keyword") != F.lit("")))
    top = searches.agg(F.expr(f"approx_top_k(search_keyword, {int(k)}, {TOP_K_TRACKED})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("keyword"), F.col("t.count").cast("long").alias("approx_count"))
