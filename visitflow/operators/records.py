"""Packed session records: build them from summaries, read and rewrite fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.functions.records import pack_session_record, read_field, replace_field


def packed_session_records(sessions: DataFrame) -> DataFrame:
    """``(session_id, record)`` with the session's packed ``key=value`` record."""
    return sessions.select("session_id", pack_session_record(
        F.col("session_id"), F.col("search_keywords"), F.col("click_category_ids"),
        F.col("visit_length"), F.col("step_length")).alias("record"))


def unpack_session_records(records: DataFrame) -> DataFrame:
    """Named fields read back out of packed records, one row per record."""
    r = F.col("record")
    return records.select(
        read_field(r, "sessionid").alias("session_id"),
        read_field(r, "searchKeywords").alias("search_keywords"),
        read_field(r, "clickCategoryIds").alias("click_category_ids"),
        read_field(r, "visitLength").try_cast("bigint").alias("visit_length"),
        read_field(r, "stepLength").try_cast("bigint").alias("step_length"),
    )


def update_session_records(records: DataFrame, field: str = "visitLength", value: str = "0") -> DataFrame:
    """Records with the first piece named ``field`` set to ``value``."""
    return records.select("session_id", replace_field(F.col("record"), field, str(value)).alias("record"))
