"""Category activity: touches, counts, ranking and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.operators.ranking import global_rank

KINDS = ("click", "order", "pay")


def explode_category_touches(actions: DataFrame, *carry: str) -> DataFrame:
    """One row per category mention: a click, or an element of an order or pay list.

    Repeated list elements and repeated rows give repeated output rows.
    Built as one array of (category_id, kind) structs per action and a single
    ``explode`` (a narrow, per-row step: no shuffle).
    """
    def touches(col: str, kind: str):
        return F.transform(F.coalesce(F.col(col), F.array().cast("array<bigint>")),
                           lambda c: F.struct(c.alias("category_id"), F.lit(kind).alias("kind")))

    click = F.when(F.col("click_category_id").isNotNull(),
                   F.array(F.struct(F.col("click_category_id").alias("category_id"),
                                    F.lit("click").alias("kind")))
                   ).otherwise(F.array().cast("array<struct<category_id:bigint,kind:string>>"))
    all_touches = F.concat(click, touches("order_category_ids", "order"), touches("pay_category_ids", "pay"))
    cols = ["session_id", "action_time", *carry]
    return (actions.select(*cols, F.explode(all_touches).alias("t"))
            .select(*cols[:2], F.col("t.category_id").alias("category_id"), F.col("t.kind").alias("kind"),
                    *carry))


def kind_count_columns() -> list:
    return [F.count_if(F.col("kind") == F.lit(k)).alias(f"{k}_count") for k in KINDS]


def touched_categories(actions: DataFrame) -> DataFrame:
    """Distinct categories clicked, ordered or paid at least once."""
    return explode_category_touches(actions).select("category_id").distinct()


def category_click_counts(actions: DataFrame) -> DataFrame:
    """Clicks per category (repeated rows counted)."""
    return (actions.where(F.col("click_category_id").isNotNull())
            .groupBy(F.col("click_category_id").alias("category_id"))
            .agg(F.count(F.lit(1)).alias("click_count")))


def _list_counts(actions: DataFrame, list_col: str, name: str) -> DataFrame:
    return (actions.select(F.explode(list_col).alias("category_id"))
            .groupBy("category_id").agg(F.count(F.lit(1)).alias(name)))


def category_order_counts(actions: DataFrame) -> DataFrame:
    """Mentions per category in order lists (repeats within a list counted)."""
    return _list_counts(actions, "order_category_ids", "order_count")


def category_pay_counts(actions: DataFrame) -> DataFrame:
    """Mentions per category in pay lists (repeats within a list counted)."""
    return _list_counts(actions, "pay_category_ids", "pay_count")


def category_activity(actions: DataFrame) -> DataFrame:
    """Click, order and pay counts of every touched category, 0 where none.

    One explode and one aggregate instead of three counts and two outer
    joins; partial aggregation keeps skewed categories cheap.
    """
    return explode_category_touches(actions).groupBy("category_id").agg(*kind_count_columns())


def ranking_order() -> list:
    """Clicks, then orders, then payments, all descending; then id ascending."""
    return [F.col("click_count").desc(), F.col("order_count").desc(), F.col("pay_count").desc(),
            F.col("category_id").asc()]


def rank_categories(activity: DataFrame) -> DataFrame:
    """Every category with its distinct 1-based rank in ``ranking_order``."""
    return global_rank(activity, ranking_order()).select(
        "category_id", "click_count", "order_count", "pay_count", "rank")


def top_k_categories(activity: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` categories of ``ranking_order``, with their rank.

    ``orderBy().limit(k)`` plans as a partial top-k per task plus one merge of
    at most k rows per task; the rank is numbered over those k rows only.
    """
    top = activity.orderBy(*ranking_order()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*ranking_order())).cast("int"))


def top_categories(actions: DataFrame, k: int = 10) -> DataFrame:
    """Leading ``k`` categories over the given actions, rank first."""
    return top_k_categories(category_activity(actions), k).select(
        "rank", "category_id", "click_count", "order_count", "pay_count")


def category_activity_by_day(actions: DataFrame) -> DataFrame:
    """Click, order and pay counts per (log day, category)."""
    return (explode_category_touches(actions, "date")
            .groupBy("date", "category_id").agg(*kind_count_columns()))


def category_reach(actions: DataFrame) -> DataFrame:
    """Per category: distinct sessions and users that touched it, and distinct clicking sessions.

    Mentions are first reduced to one row per category, session and user, so the distinct
    counts do not multiply every mention.
    """
    touches = (explode_category_touches(actions, "user_id").groupBy("category_id", "session_id", "user_id")
               .agg(F.max(F.col("kind") == F.lit("click")).alias("clicked")))
    return touches.groupBy("category_id").agg(
        F.count_distinct("session_id").alias("session_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct(F.when(F.col("clicked"), F.col("session_id"))).alias("click_session_count"),
    )
