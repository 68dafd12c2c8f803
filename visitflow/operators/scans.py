"""Selections over typed actions: by log day, by kind, detail layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.schemas import DETAIL_COLUMNS

ACTION_KINDS = {"click": "click_category_id", "order": "order_category_ids", "pay": "pay_category_ids"}


def scan_actions_by_date(actions: DataFrame, start_date: str | dt.date | None,
                         end_date: str | dt.date | None) -> DataFrame:
    """Actions whose log partition day lies in [start_date, end_date].

    ``action_time`` is not consulted: a late row belongs to its partition day,
    and a session crossing a bound is cut there. Reversed bounds give no rows.
    """
    cond = F.lit(True)
    if start_date is not None:
        cond = cond & (F.col("date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        cond = cond & (F.col("date") <= F.lit(end_date).cast("date"))
    return actions.where(cond)


def actions_of_kind(actions: DataFrame, kind: str = "click") -> DataFrame:
    """Clicks, orders or payments, by which payload is present.

    An order (payment) is a row whose order (pay) list was present, even when
    it holds no valid id. A row can be of several kinds.
    """
    if kind not in ACTION_KINDS:
        raise ValueError(f"kind must be one of {sorted(ACTION_KINDS)}")
    return actions.where(F.col(ACTION_KINDS[kind]).isNotNull())


def project_session_detail(actions: DataFrame) -> DataFrame:
    """The session-detail layout: every action column except ``date``."""
    return actions.select(*DETAIL_COLUMNS)
