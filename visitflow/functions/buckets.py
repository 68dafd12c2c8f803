"""Duration and step buckets of the session statistics, and share rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Duration buckets over visit_length in seconds: (label, lowest, highest), bounds
# inclusive, None meaning unbounded. A 0-second session falls in none of them.
DURATION_BUCKETS = [
    ("1s_3s", 1, 3),
    ("4s_6s", 4, 6),
    ("7s_9s", 7, 9),
    ("10s_30s", 10, 30),
    ("30s_60s", 31, 60),
    ("1m_3m", 61, 180),
    ("3m_10m", 181, 600),
    ("10m_30m", 601, 1800),
    ("30m", 1801, None),
]

# Step buckets over step_length (number of actions), same layout.
STEP_BUCKETS = [
    ("1_3", 1, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_30", 10, 30),
    ("30_60", 31, 60),
    ("60", 61, None),
]

BUCKET_LABELS = [b[0] for b in DURATION_BUCKETS] + [b[0] for b in STEP_BUCKETS]


def in_bucket(value: Column, low: int, high: int | None) -> Column:
    return value >= F.lit(low) if high is None else value.between(low, high)


def bucket_count_columns(visit_length: str = "visit_length", step_length: str = "step_length") -> list[Column]:
    """One ``count_if`` aggregate per bucket, named by the bucket label."""
    cols = [F.count_if(in_bucket(F.col(visit_length), lo, hi)).alias(label) for label, lo, hi in DURATION_BUCKETS]
    cols += [F.count_if(in_bucket(F.col(step_length), lo, hi)).alias(label) for label, lo, hi in STEP_BUCKETS]
    return cols


def half_up_share(count: Column, total: Column, scale: int = 2) -> Column:
    """``count / total`` rounded half-up to ``scale`` decimals, exactly.

    Integer arithmetic avoids binary rounding: 29 of 200 gives 0.15 and 1 of 8
    gives 0.13. NULL when ``total`` is 0.
    """
    unit = 10 ** scale
    numerator = F.lit(2 * unit) * count + total
    denominator = F.lit(2) * total
    whole = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("long")
    return F.when(total > 0, whole / F.lit(float(unit)))
