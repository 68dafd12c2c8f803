"""Time labels and time-relative views of sessions and actions (UTC)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def session_time_labels(sessions: DataFrame) -> DataFrame:
    """Start day ``yyyy-MM-dd``, clock ``HH:mm:ss`` and bucket ``yyyy-MM-dd_HH``."""
    return sessions.select(
        "session_id",
        F.date_format("start_time", "yyyy-MM-dd").alias("start_day"),
        F.date_format("start_time", "HH:mm:ss").alias("start_clock"),
        F.date_format("start_time", "yyyy-MM-dd_HH").alias("date_hour"),
    )


def utc_instant(text: str):
    """A ``yyyy-MM-dd H:mm:ss`` literal read as UTC."""
    return F.to_timestamp(F.lit(f"{text} +0000"), "yyyy-MM-dd H:mm:ss Z")


def actions_relative_to(actions: DataFrame, as_of: str = "2026-03-16 12:00:00") -> DataFrame:
    """Each action's position relative to ``as_of``: before/after, offset, same or previous day."""
    ref = utc_instant(as_of)
    day = F.to_date("action_time")
    ref_day = F.to_date(ref)
    return actions.select(
        "session_id", "action_time",
        (F.col("action_time") < ref).alias("is_before"),
        (F.col("action_time") > ref).alias("is_after"),
        (F.unix_seconds("action_time") - F.unix_seconds(ref)).alias("offset_seconds"),
        (day == ref_day).alias("on_as_of_day"),
        (day == F.date_sub(ref_day, 1)).alias("on_previous_day"),
    )


def late_action_report(actions: DataFrame) -> DataFrame:
    """Actions per (log day, calendar day of action_time), exposing late rows."""
    counted = (actions.groupBy("date", F.to_date("action_time").alias("action_date"))
               .agg(F.count(F.lit(1)).alias("action_count")))
    return counted.select(
        "date", "action_date",
        F.datediff("date", "action_date").alias("days_late"),
        "action_count",
        F.when(F.col("date") > F.col("action_date"), F.col("action_count")).otherwise(F.lit(0)).cast("long")
        .alias("late_count"),
    )
