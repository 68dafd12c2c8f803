"""Audience and interest filters over enriched sessions.

A filter whose parameter is absent passes everything; a NULL attribute fails
any condition set on it; comparisons are exact (case, white space and Unicode
form matter). One matching action keeps the whole session.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.sources.tasks import TaskSpec


def age_condition(lo: int | None, hi: int | None) -> Column | None:
    # Both bounds are needed: one bound alone sets no age condition.
    if lo is None or hi is None:
        return None
    return F.col("age").between(lo, hi)


def _isin(column: str, values: Iterable[str] | None) -> Column | None:
    return None if values is None else F.col(column).isin(list(values))


def keywords_condition(values: Iterable[str] | None) -> Column | None:
    if values is None:
        return None
    return F.arrays_overlap(F.col("search_keywords"), F.array(*[F.lit(v) for v in values]))


def click_categories_condition(ids: Iterable[int] | None) -> Column | None:
    if ids is None:
        return None
    return F.arrays_overlap(F.col("click_category_ids"), F.array(*[F.lit(int(i)).cast("bigint") for i in ids]))


def _apply(sessions: DataFrame, cond: Column | None) -> DataFrame:
    return sessions if cond is None else sessions.where(F.coalesce(cond, F.lit(False)))


def filter_age(sessions: DataFrame, lo: int, hi: int) -> DataFrame:
    """Sessions whose user's age is in [lo, hi]."""
    return _apply(sessions, age_condition(lo, hi))


def filter_professionals(sessions: DataFrame, values: Iterable[str]) -> DataFrame:
    """Sessions whose user's profession equals one of ``values``."""
    return _apply(sessions, _isin("professional", values))


def filter_cities(sessions: DataFrame, values: Iterable[str]) -> DataFrame:
    """Sessions whose user's city equals one of ``values``."""
    return _apply(sessions, _isin("city", values))


def filter_sex(sessions: DataFrame, value: str | Iterable[str]) -> DataFrame:
    """Sessions whose user's sex equals ``value`` (or one of several values)."""
    values = [value] if isinstance(value, str) else value
    return _apply(sessions, _isin("sex", values))


def filter_keywords(sessions: DataFrame, values: Iterable[str]) -> DataFrame:
    """Sessions that searched any of ``values``."""
    return _apply(sessions, keywords_condition(values))


def filter_click_categories(sessions: DataFrame, ids: Iterable[int]) -> DataFrame:
    """Sessions that clicked any of ``ids`` (orders and payments do not count)."""
    return _apply(sessions, click_categories_condition(ids))


def task_condition(spec: TaskSpec) -> Column | None:
    """AND of every condition the task sets, or None when it sets none."""
    parts = [
        age_condition(spec.start_age, spec.end_age),
        _isin("professional", spec.professionals),
        _isin("city", spec.cities),
        _isin("sex", spec.sex),
        keywords_condition(spec.keywords),
        click_categories_condition(spec.category_ids),
    ]
    parts = [p for p in parts if p is not None]
    if not parts:
        return None
    cond = parts[0]
    for p in parts[1:]:
        cond = cond & p
    return cond


def filter_sessions(sessions: DataFrame, spec: TaskSpec) -> DataFrame:
    """Enriched sessions satisfying every condition the task sets."""
    return _apply(sessions, task_condition(spec))
