"""Keep a stored session-summary table current by merging in one log day at a time.

The table holds partial summaries, one row per session and log day, partitioned by day.
Merging a day writes its partition; a session that goes on gets a row in the new day and
leaves the earlier ones alone. Readers merge a session's days with one aggregate. Any
order of days gives the same table, and a stopped merge is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators.sessions import daily_session_partials, sessions_from_partials
from visitflow.schemas import SESSION_COLUMNS
from visitflow.sinks.results import path_exists

PARTIAL_SCHEMA = ("session_id string, user_id bigint, start_time timestamp, end_time timestamp, step_length bigint, "
                  "search_keywords array<string>, click_category_ids array<bigint>, date date")


def _partials(spark: SparkSession, base: str) -> DataFrame:
    if not path_exists(spark, base):
        return spark.createDataFrame([], PARTIAL_SCHEMA)
    return spark.read.schema(PARTIAL_SCHEMA).parquet(base)


def merged_days(spark: SparkSession, base: str) -> set[dt.date]:
    """The log days in the table: one value per day."""
    return {r.date for r in _partials(spark, base).select("date").distinct().collect()}


def upsert_session_summaries(actions: DataFrame, base: str, days: list[dt.date] | None = None) -> DataFrame:
    """Merge the log days of typed ``actions`` (or only ``days``) into the table under ``base`` and return it.

    Days that were merged before are left as they are, so a rerun goes on with the first one missing.
    """
    spark = actions.sparkSession
    done = sorted(merged_days(spark, base))
    todo = actions.where(~F.col("date").isin(done)) if done else actions
    if days is not None:
        todo = todo.where(F.col("date").isin(days))
    (daily_session_partials(todo).repartition("date", F.pmod(F.xxhash64("session_id"), F.lit(64)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(base))
    return read_session_table(spark, base)


def read_session_table(spark: SparkSession, base: str) -> DataFrame:
    """One summary per session over all merged days."""
    return sessions_from_partials(_partials(spark, base)).select(*SESSION_COLUMNS)
