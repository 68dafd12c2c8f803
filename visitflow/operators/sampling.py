"""Proportional, reproducible session sampling by start hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Quota tables have one row per (day, hour) with sessions, so their size is
# bounded by the hours in the analysed range, not by the data. Above this
# many rows the quota table is shuffle-joined instead of broadcast.
BROADCAST_QUOTA_ROWS = 200_000


def with_start_hour(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("day", F.to_date("start_time")).withColumn("hour", F.hour("start_time"))


def sessions_per_hour(sessions: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Sessions by (day, hour) of their start, in UTC (per group of ``by``)."""
    return (with_start_hour(sessions).groupBy(*by, "day", "hour")
            .agg(F.count(F.lit(1)).alias("session_count")))


def hourly_sample_quota(sessions: DataFrame, n: int = 100, by: list[str] | tuple = ()) -> DataFrame:
    """How many sessions the proportional sample takes from each (day, hour).

    ``per_day = n div D`` with D the days that have sessions, and ``quota =
    min(hour_count, hour_count * per_day div day_count)``, all in integer
    arithmetic, so quotas sum to at most n. With ``by`` (e.g. a task id) each
    group gets its own quotas. The windows run over the per-hour table, whose
    size is bounded by the hours in the analysed ranges, not by the data.
    """
    by = list(by)
    hours = sessions_per_hour(sessions, by).withColumnRenamed("session_count", "hour_count")
    t = hours.withColumn("day_count", F.sum("hour_count").over(Window.partitionBy(*by, "day")))
    t = t.withColumn("__day_rank", F.dense_rank().over(Window.partitionBy(*by).orderBy("day")))
    t = t.withColumn("__days", F.max("__day_rank").over(Window.partitionBy(*by)))
    n_lit = F.lit(int(n))
    per_day = ((n_lit - F.pmod(n_lit, F.col("__days"))) / F.col("__days")).cast("long")
    t = t.withColumn("per_day", per_day)
    share = F.col("hour_count") * F.col("per_day")
    quota = F.least(F.col("hour_count"), ((share - F.pmod(share, F.col("day_count"))) / F.col("day_count")).cast("long"))
    return t.select(*by, "day", "hour", "hour_count", F.col("day_count").cast("long").alias("day_count"),
                    "per_day", quota.alias("quota"))


def sample_order_key(seed: int):
    """Per-session pseudo-random order: md5 of ``seed:session_id``.

    A pure function of the seed and the id, so the same sample comes out under
    any partitioning or retry.
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("session_id")))


def stratified_session_sample(sessions: DataFrame, n: int = 100, seed: int = 0, by: list[str] | tuple = (),
                              expected_hours: int | None = None,
                              max_hours_to_broadcast: int = BROADCAST_QUOTA_ROWS) -> DataFrame:
    """Exactly ``quota`` sessions from each (day, hour), uniformly without replacement.

    Sessions are ordered within their hour by :func:`sample_order_key`; the
    first ``quota`` are kept. The extra literal bound ``rn <= n`` (every quota
    is at most n) lets Spark plan a window group limit that keeps only the n
    best rows of each hour in each task before the shuffle, so a busy hour
    never sends all its sessions to one task. The quota table is broadcast
    only when the caller's bound on its rows (``expected_hours``: hours in the
    analysed ranges) is under ``max_hours_to_broadcast``.
    """
    by = list(by)
    quotas = hourly_sample_quota(sessions, n, by).select(*by, "day", "hour", "quota").where(F.col("quota") > 0)
    if expected_hours is not None and expected_hours <= max_hours_to_broadcast:
        quotas = F.broadcast(quotas)
    order = Window.partitionBy(*by, "day", "hour").orderBy(sample_order_key(seed), F.col("session_id"))
    ranked = with_start_hour(sessions).withColumn("__rn", F.row_number().over(order))
    limited = ranked.where(F.col("__rn") <= F.lit(int(n)))
    return (limited.join(quotas, [*by, "day", "hour"])
            .where(F.col("__rn") <= F.col("quota"))
            .drop("__rn", "quota"))
