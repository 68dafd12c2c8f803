"""Distributed 1-based ranking of a whole DataFrame by a total order.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the sort key, each partition ranks
its own rows, and a tiny table of per-partition row counts (one row per
partition) turns local ranks into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.plans.materialize import materialize
from visitflow.session import work_dir

_PART = "__rank_part"
_LOCAL = "__rank_local"


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: the row's 1-based position in ``order``.

    ``order`` must be a total order (end it with a unique key) so ranks are
    distinct and reproducible.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored once with its partition number: ranks and sizes must see the same partitions.
    ranged = materialize(df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id()),
                         work_dir(df.sparkSession, "rank"))
    local = ranged.withColumn(_LOCAL, F.row_number().over(Window.partitionBy(_PART).orderBy(*order)))
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    # Offsets over at most ``n`` rows: one per range partition.
    offsets = sizes.select(
        _PART, (F.sum("__n").over(Window.orderBy(_PART)) - F.col("__n")).alias("__offset"))
    return (local.join(F.broadcast(offsets), _PART)
            .withColumn(rank_col, (F.col("__offset") + F.col(_LOCAL)).cast("int"))
            .drop(_PART, _LOCAL, "__offset"))
