"""Validate and type the raw action log; count validation outcomes; dedupe."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from visitflow.functions.sqltext import parsed_id_list
from visitflow.functions.validation import (OUTCOMES, parse_action_time, parse_day, parse_id_list,
                                            validation_outcome)
from visitflow.schemas import ACTION_COLUMNS


def _utc(df: DataFrame) -> bool:
    return df.sparkSession.conf.get("spark.sql.session.timeZone", None) == "UTC"


def with_outcome(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``outcome``: the first failed check, or ``valid``."""
    return raw.withColumn("outcome", validation_outcome(F.col("date"), F.col("session_id"), F.col("action_time"),
                                                        _utc(raw)))


def typed_columns(session_is_utc: bool = False) -> list:
    """Typed projections of the raw columns, in the canonical action order."""
    return [
        parse_day(F.col("date")).alias("date"),
        F.col("user_id"),
        F.col("session_id"),
        F.col("page_id"),
        parse_action_time(F.col("action_time"), session_is_utc).alias("action_time"),
        F.nullif(F.col("search_keyword"), F.lit("")).alias("search_keyword"),
        F.col("click_category_id"),
        F.col("click_product_id"),
        parse_id_list("order_category_ids").alias("order_category_ids"),
        parse_id_list("order_product_ids").alias("order_product_ids"),
        parse_id_list("pay_category_ids").alias("pay_category_ids"),
        parse_id_list("pay_product_ids").alias("pay_product_ids"),
    ]


def typed_actions(raw: DataFrame) -> DataFrame:
    """Valid raw rows, typed. One output row per valid input row.

    A row is valid when ``date`` is a real ``yyyy-MM-dd`` date, ``session_id``
    is neither NULL nor empty and ``action_time`` is a real ``yyyy-MM-dd
    H:mm:ss`` time. Times are read as UTC; an empty keyword becomes NULL; id
    lists are parsed by :func:`parse_id_list`.
    """
    typed = raw.select(*typed_columns(_utc(raw)))
    return typed.where(F.col("date").isNotNull() & F.col("session_id").isNotNull()
                       & (F.col("session_id") != F.lit("")) & F.col("action_time").isNotNull())


def quarantined_actions(raw: DataFrame) -> DataFrame:
    """Invalid raw rows, unchanged, with the ``reason`` they were rejected."""
    return with_outcome(raw).where(F.col("outcome") != F.lit("valid")).withColumnRenamed("outcome", "reason")


def checked_actions(raw: DataFrame) -> DataFrame:
    """All rows, typed, with their validation ``outcome``; each value is parsed once.

    Rejected rows have no ``date`` and hold their raw columns in ``rejected``.
    """
    typed = raw.select(*typed_columns(_utc(raw)), F.struct(*raw.columns).alias("rejected"))
    outcome = (F.when(F.col("date").isNull(), "bad_date").when(F.col("session_id").isNull(), "null_session")
               .when(F.col("session_id") == "", "empty_session").when(F.col("action_time").isNull(), "bad_time")
               .otherwise("valid"))
    valid = F.col("outcome") == "valid"
    return (typed.withColumn("outcome", outcome)
            .withColumns({"date": F.when(valid, F.col("date")), "rejected": F.when(~valid, F.col("rejected"))}))


def valid_actions(checked: DataFrame) -> DataFrame:
    """The typed valid rows of a checked log."""
    return checked.where(F.col("outcome") == "valid").select(*ACTION_COLUMNS)


def rejected_actions(checked: DataFrame) -> DataFrame:
    """The rejected rows of a checked log, as they were, with the ``reason``."""
    return checked.where(F.col("outcome") != "valid").select("rejected.*", F.col("outcome").alias("reason"))


def outcome_count_columns() -> list:
    return [F.count_if(F.col("outcome") == F.lit(o)).alias(o) for o in OUTCOMES]


def action_quality_counts(raw: DataFrame) -> DataFrame:
    """Row count per validation outcome; all five outcomes always appear.

    One global aggregate of five conditional counts (partial per task, then a
    single tiny merge), unpivoted to one row per outcome.
    """
    counts = with_outcome(raw).agg(*outcome_count_columns())
    return counts.unpivot([], OUTCOMES, "outcome", "row_count")


def dedupe_user_actions(actions: DataFrame, observation: Observation | None = None,
                        kept: Observation | None = None) -> DataFrame:
    """One row per distinct typed action, rows compared on every column.

    Pass ``observation`` (and ``kept``) to have the input (and output) row
    counts, and hence the removed copies, gathered by the job that computes
    the result.
    """
    if observation is not None:
        actions = actions.observe(observation, F.count(F.lit(1)).alias("input_rows"))
    distinct = actions.dropDuplicates(ACTION_COLUMNS)
    if kept is not None:
        distinct = distinct.observe(kept, F.count(F.lit(1)).alias("output_rows"))
    return distinct


# ---------------------------------------------------------------- reference SQL

_DAY_OK = "(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)"
_TIME_OK = ("(regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') "
            "AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")

# Typed valid actions (the body of every action-level statement).
TYPED_ACTIONS_SQL = f"""SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, user_id, session_id, page_id,
       CAST(try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS action_time,
       NULLIF(search_keyword, '') AS search_keyword, click_category_id, click_product_id,
       {parsed_id_list('order_category_ids')} AS order_category_ids,
       {parsed_id_list('order_product_ids')} AS order_product_ids,
       {parsed_id_list('pay_category_ids')} AS pay_category_ids,
       {parsed_id_list('pay_product_ids')} AS pay_product_ids
FROM user_visit_action
WHERE {_DAY_OK} AND session_id IS NOT NULL AND session_id <> '' AND {_TIME_OK}"""

INGEST_USER_ACTIONS_SQL = TYPED_ACTIONS_SQL

ACTION_QUALITY_COUNTS_SQL = f"""WITH o AS (
  SELECT CASE WHEN date IS NULL OR NOT {_DAY_OK} THEN 'bad_date'
              WHEN session_id IS NULL THEN 'null_session'
              WHEN session_id = '' THEN 'empty_session'
              WHEN action_time IS NULL OR NOT {_TIME_OK} THEN 'bad_time'
              ELSE 'valid' END AS outcome
  FROM user_visit_action),
names(outcome) AS (VALUES ('bad_date'), ('null_session'), ('empty_session'), ('bad_time'), ('valid'))
SELECT n.outcome, CAST(count(o.outcome) AS BIGINT) AS row_count
FROM names n LEFT JOIN o ON o.outcome = n.outcome GROUP BY n.outcome"""

DEDUPE_USER_ACTIONS_SQL = f"SELECT DISTINCT * FROM ({TYPED_ACTIONS_SQL})"
