"""Value profiles of the user dimension, as a guide for writing task filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILED_ATTRIBUTES = ["professional", "city", "sex"]


def user_value_profile(users: DataFrame) -> DataFrame:
    """Users per stored value of profession, city and sex (NULL is one value)."""
    long = users.select("user_id", *PROFILED_ATTRIBUTES).unpivot(
        ["user_id"], PROFILED_ATTRIBUTES, "attribute", "value")
    return long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("user_count"))
