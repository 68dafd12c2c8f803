"""Which products users click most in each city, and which are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.schemas import ACTION_COLUMNS

# DuckDB statement of the same result over the typed actions ``a`` and ``user_info``.
TOP_PRODUCTS_BY_CITY_SQL = """
SELECT city, rank, product_id, click_count FROM (
  SELECT u.city, a.click_product_id AS product_id, count(*) AS click_count,
         row_number() OVER (PARTITION BY u.city ORDER BY count(*) DESC, a.click_product_id) AS rank
  FROM a JOIN user_info u USING (user_id) WHERE a.click_product_id IS NOT NULL GROUP BY u.city, a.click_product_id) WHERE rank <= 10
"""


def top_products_by_city(actions: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most clicks per home city; ties by product id.

    Clicks are counted per user before the join, so one very active user joins as a few rows.
    """
    clicks = (actions.where("click_product_id IS NOT NULL AND user_id IS NOT NULL")
              .groupBy("user_id", F.col("click_product_id").alias("product_id")).agg(F.count(F.lit(1)).alias("n")))
    counts = (clicks.join(users.select("user_id", "city"), "user_id").groupBy("city", "product_id")
              .agg(F.sum("n").alias("click_count")))
    order = Window.partitionBy("city").orderBy(F.col("click_count").desc(), "product_id")
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= int(k))
            .select("city", F.col("rank").cast("int").alias("rank"), "product_id", "click_count"))


def distinct_orders(actions: DataFrame) -> DataFrame:
    """The distinct ``products`` of each order, orders delivered twice kept once."""
    return (actions.where("size(order_product_ids) > 0").dropDuplicates(ACTION_COLUMNS)
            .select(F.array_distinct("order_product_ids").alias("products")))


def products_ordered_together(orders: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with how much more often than chance (``lift``).

    ``orders`` come from :func:`distinct_orders`. Pairs arise within one order only.
    """
    per_product = orders.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    pairs = (orders.select("products", F.explode("products").alias("product_a"))
             .select("product_a", F.explode(F.expr("filter(products, p -> p > product_a)")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("order_count")))
    lift = F.col("order_count").cast("double") * F.lit(orders.count()) / (F.col("a_orders").cast("double") * F.col("b_orders"))
    return (pairs.join(per_product.toDF("product_a", "a_orders"), "product_a")
            .join(per_product.toDF("product_b", "b_orders"), "product_b")
            .select("product_a", "product_b", "order_count", "a_orders", "b_orders", lift.alias("lift")))
