"""Session statistics: bucket counts and rounded shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.functions.buckets import (BUCKET_LABELS, DURATION_BUCKETS, bucket_count_columns,
                                         half_up_share)

SEGMENT_COLUMNS = ["age_band", "city", "sex"]
STAT_COLUMNS = ["session_count", *BUCKET_LABELS]


def _counts(sessions: DataFrame, keys: list[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("session_count"), *bucket_count_columns()]
    return sessions.groupBy(*keys).agg(*aggs) if keys else sessions.agg(*aggs)


def _shares(counts: DataFrame, keys: list[str]) -> DataFrame:
    n = F.col("session_count")
    return counts.select(*keys, n, *[half_up_share(F.col(f"`{b}`"), n).alias(b) for b in BUCKET_LABELS])


def bucket_stats(sessions: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Session count and the fifteen bucket shares, per group of ``keys``.

    One aggregate with sixteen conditional counts (partial per task, merged by
    key); shares are rounded half-up to two decimals. With no keys and no
    sessions the single row has count 0 and NULL shares.
    """
    keys = keys or []
    return _shares(_counts(sessions, keys), keys)


def session_stats(sessions: DataFrame) -> DataFrame:
    """One row: all sessions and their bucket shares."""
    return bucket_stats(sessions)


def _long_counts(sessions: DataFrame) -> DataFrame:
    """One row per bucket (all fifteen) with measure and session count, plus the total."""
    counts = _counts(sessions, [])
    stacked = counts.unpivot(["session_count"], BUCKET_LABELS, "bucket", "bucket_count")
    duration = [b[0] for b in DURATION_BUCKETS]
    measure = F.when(F.col("bucket").isin(duration), F.lit("duration")).otherwise(F.lit("steps"))
    return stacked.withColumn("measure", measure)


def bucket_shares(sessions: DataFrame) -> DataFrame:
    """Every bucket's session count and rounded share of all sessions."""
    long = _long_counts(sessions)
    return long.select("bucket", "measure", F.col("bucket_count").alias("session_count"),
                       half_up_share(F.col("bucket_count"), F.col("session_count")).alias("share"))


def visit_length_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions per duration bucket, all nine buckets present."""
    long = _long_counts(sessions).where(F.col("measure") == F.lit("duration"))
    return long.select("bucket", F.col("bucket_count").alias("session_count"))


def step_length_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions per step bucket, all six buckets present."""
    long = _long_counts(sessions).where(F.col("measure") == F.lit("steps"))
    return long.select("bucket", F.col("bucket_count").alias("session_count"))


def daily_session_stats(sessions: DataFrame) -> DataFrame:
    """Bucket statistics per calendar day of the session start (UTC)."""
    return bucket_stats(sessions.withColumn("day", F.to_date("start_time")), ["day"])


def session_stats_by_city(enriched: DataFrame) -> DataFrame:
    """Bucket statistics per home city exactly as stored (NULL is its own group)."""
    return bucket_stats(enriched, ["city"])


def session_stats_by_segment(enriched: DataFrame) -> DataFrame:
    """Bucket statistics for every mix of age band, home city and sex, with all subtotals.

    ``grouped_by`` lists the attributes that a row tells apart; the others are NULL in it, and
    it is empty in the grand total. An attribute that is listed and NULL is unknown: an age
    outside 1 to 120, or a sex not written as male, female, m or f in any case. ``age_band`` is
    the first age of ten. Cities stay as stored. Sessions are counted once, per full mix; only
    these few counts are added up to subtotals. Without sessions there are no rows.
    """
    sex = F.lower(F.trim("sex"))
    mixes = _counts(enriched.select(
        F.when(F.col("age").between(1, 120), F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"), "city",
        F.when(sex.isin("male", "m"), "male").when(sex.isin("female", "f"), "female").alias("sex"),
        "visit_length", "step_length"), SEGMENT_COLUMNS)
    told_apart = F.concat_ws(", ", *[F.when(F.grouping(c) == 0, c) for c in SEGMENT_COLUMNS])
    totals = mixes.cube(*SEGMENT_COLUMNS).agg(
        told_apart.alias("grouped_by"), *[F.sum(f"`{c}`").alias(c) for c in STAT_COLUMNS])
    return _shares(totals, ["grouped_by", *SEGMENT_COLUMNS])
