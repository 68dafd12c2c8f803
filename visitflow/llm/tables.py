"""Inputs and intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.plans.materialize import materialize
from visitflow.session import work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back: a lost executor costs no recomputation."""
    return materialize(df, work_dir(df.sparkSession, purpose))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def running_totals(df: DataFrame, part: str, amount: str, total: str, *within: str) -> DataFrame:
    """Per partition number, the sum of ``amount`` over all lower-numbered ones (same ``within``).

    Returns ``part``, ``within`` and ``total``: one row per partition, not per row of ``df``.
    """
    sums = df.groupBy(*within, part).agg(F.sum(amount).alias("__sum"))
    keys = ", ".join(f"`{c}`" for c in within)
    over = f"({f'PARTITION BY {keys} ' if keys else ''}ORDER BY `{part}`)"
    return sums.select(*within, part, F.expr(f"sum(__sum) OVER {over} - __sum").alias(total))


def numbered(df: DataFrame, place: str, *order: str) -> DataFrame:
    """``df``, stored, with ``place``: each row's number from 0 on in ascending ``order``, nulls first."""
    # Stored with the number inside its partition, so that places and totals see the same partitions.
    rows = stored(df.repartitionByRange(shuffle_partitions(df.sparkSession), *order).sortWithinPartitions(*order)
                  .withColumn(place, F.monotonically_increasing_id()), "numbered")
    rows = rows.withColumn("__part", F.shiftright(place, 33))
    before = running_totals(rows.select("__part", F.lit(1).alias("n")), "__part", "n", "__before")
    # One row per partition.
    return (rows.join(F.broadcast(before), "__part")
            .withColumn(place, F.col("__before") + F.col(place).bitwiseAND(F.lit((1 << 33) - 1))).drop("__part", "__before"))
