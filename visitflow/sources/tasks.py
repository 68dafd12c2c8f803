"""Analysis tasks: parse the JSON ``task_param`` into typed, validated conditions."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.functions.validation import INTEGER_PATTERN, parse_day, parse_integer

SESSION_TASK_TYPE = "session_analysis"
PARAM_TYPE = "map<string,array<string>>"

TASK_SPEC_COLUMNS = ["task_id", "task_type", "valid", "start_date", "end_date", "start_age", "end_age",
                     "professionals", "cities", "sex", "keywords", "category_ids"]


def _first(params: Column, key: str) -> Column:
    return F.get(F.try_element_at(params, F.lit(key)), 0)


def _choices(params: Column, key: str) -> Column:
    """Every element of the key's array split on commas, pieces as written.

    Empty pieces dropped, duplicates removed, sorted; NULL when the key is
    absent or yields no piece.
    """
    values = F.array_compact(F.try_element_at(params, F.lit(key)))
    pieces = F.flatten(F.transform(values, lambda v: F.split(v, ",")))
    kept = F.array_sort(F.array_distinct(F.filter(pieces, lambda p: (p != F.lit("")) & p.isNotNull())))
    return F.when(F.size(kept) > 0, kept)


def _id_choices(params: Column, key: str) -> Column:
    values = F.array_compact(F.try_element_at(params, F.lit(key)))
    pieces = F.flatten(F.transform(values, lambda v: F.split(v, ",")))
    ids = F.transform(F.filter(pieces, lambda p: p.rlike(INTEGER_PATTERN)), lambda p: p.try_cast("bigint"))
    kept = F.array_sort(F.array_distinct(F.filter(ids, lambda v: v.isNotNull())))
    return F.when(F.size(kept) > 0, kept)


def load_task_spec(tasks: DataFrame) -> DataFrame:
    """One typed row per task (see ``TASK_SPEC_COLUMNS``).

    ``task_param`` is a JSON object of string arrays; single-quoted JSON is
    accepted. A task is valid when it parses and the first elements of
    ``startDate`` and ``endDate`` are real dates; an invalid task has every
    parameter column NULL. The end age falls back to the ``endage`` spelling
    only when ``endAge`` is absent. Unknown keys are ignored.
    """
    params = F.from_json(F.col("task_param"), PARAM_TYPE, {"allowSingleQuotes": "true"})
    parsed = tasks.select("task_id", "task_type", params.alias("params"))
    p = F.col("params")
    start_date = parse_day(_first(p, "startDate"))
    end_date = parse_day(_first(p, "endDate"))
    valid = p.isNotNull() & start_date.isNotNull() & end_date.isNotNull()
    end_age_text = F.when(F.map_contains_key(p, F.lit("endAge")), _first(p, "endAge")).otherwise(_first(p, "endage"))
    fields = {
        "start_date": start_date,
        "end_date": end_date,
        "start_age": parse_integer(_first(p, "startAge")),
        "end_age": parse_integer(end_age_text),
        "professionals": _choices(p, "professionals"),
        "cities": _choices(p, "cities"),
        "sex": _choices(p, "sex"),
        "keywords": _choices(p, "keywords"),
        "category_ids": _id_choices(p, "categoryIds"),
    }
    is_valid = F.coalesce(valid, F.lit(False))
    return parsed.select(
        "task_id", "task_type", is_valid.alias("valid"),
        *[F.when(is_valid, expr).alias(name) for name, expr in fields.items()],
    )


@dataclass(frozen=True)
class TaskSpec:
    """The typed conditions of one task, as used to build a query plan."""

    task_id: int
    task_type: str | None
    valid: bool
    start_date: dt.date | None = None
    end_date: dt.date | None = None
    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] | None = None
    cities: tuple[str, ...] | None = None
    sex: tuple[str, ...] | None = None
    keywords: tuple[str, ...] | None = None
    category_ids: tuple[int, ...] | None = None

    @property
    def is_session_task(self) -> bool:
        return self.task_type == SESSION_TASK_TYPE

    @classmethod
    def from_row(cls, row) -> TaskSpec:
        d = row.asDict()

        def tup(v):
            return tuple(v) if v is not None else None

        return cls(task_id=d["task_id"], task_type=d["task_type"], valid=bool(d["valid"]),
                   start_date=d["start_date"], end_date=d["end_date"],
                   start_age=d["start_age"], end_age=d["end_age"],
                   professionals=tup(d["professionals"]), cities=tup(d["cities"]), sex=tup(d["sex"]),
                   keywords=tup(d["keywords"]), category_ids=tup(d["category_ids"]))


class InvalidTaskError(ValueError):
    """Raised when a task cannot be run: unknown id or no valid date range."""


def task_specs(tasks: DataFrame) -> list[TaskSpec]:
    """All task specs. The task queue is a small control table, so this is
    the one place rows are brought to the driver."""
    return [TaskSpec.from_row(r) for r in load_task_spec(tasks).orderBy("task_id").collect()]


def task_spec(tasks: DataFrame, task_id: int) -> TaskSpec:
    """The spec of one task, read by key; fails for an unknown or invalid task."""
    rows = load_task_spec(tasks.where(F.col("task_id") == F.lit(task_id))).collect()
    if not rows:
        raise InvalidTaskError(f"task {task_id} does not exist")
    spec = TaskSpec.from_row(rows[0])
    if not spec.valid:
        raise InvalidTaskError(f"task {task_id} has no valid date range or unreadable parameters")
    return spec


# ---------------------------------------------------------------- reference SQL

def _sql_choices(key: str) -> str:
    arr = f"CAST(json_extract(js, '$.{key}') AS VARCHAR[])"
    pieces = f"list_sort(list_distinct(list_filter(flatten(list_transform({arr}, lambda v: string_split(v, ','))), lambda p: p <> '')))"
    return f"CASE WHEN len({pieces}) > 0 THEN {pieces} END"


def _sql_id_choices(key: str) -> str:
    arr = f"CAST(json_extract(js, '$.{key}') AS VARCHAR[])"
    ids = (f"list_sort(list_distinct(list_filter(list_transform(list_filter(flatten(list_transform({arr}, "
           f"lambda v: string_split(v, ','))), lambda p: regexp_full_match(p, '[+-]?[0-9]+')), "
           f"lambda p: TRY_CAST(p AS BIGINT)), lambda v: v IS NOT NULL)))")
    return f"CASE WHEN len({ids}) > 0 THEN {ids} END"


def _sql_day(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END")


def _sql_int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


_END_AGE = ("CASE WHEN json_exists(js, '$.endAge') THEN json_extract_string(js, '$.endAge[0]') "
            "ELSE json_extract_string(js, '$.endage[0]') END")

# Parsed task specs, one row per task (single-quoted JSON accepted).
TASK_SPEC_SQL = f"""WITH j AS (
  SELECT task_id, task_type,
         CASE WHEN json_valid(task_param) AND json_type(task_param) = 'OBJECT' THEN task_param
              WHEN json_valid(replace(task_param, '''', '"')) AND json_type(replace(task_param, '''', '"')) = 'OBJECT'
                THEN replace(task_param, '''', '"') END AS js
  FROM task),
p AS (
  SELECT task_id, task_type, js,
         {_sql_day("json_extract_string(js, '$.startDate[0]')")} AS sd,
         {_sql_day("json_extract_string(js, '$.endDate[0]')")} AS ed
  FROM j),
v AS (SELECT *, coalesce(js IS NOT NULL AND sd IS NOT NULL AND ed IS NOT NULL, false) AS valid FROM p)
SELECT task_id, task_type, valid,
       CASE WHEN valid THEN sd END AS start_date,
       CASE WHEN valid THEN ed END AS end_date,
       CASE WHEN valid THEN {_sql_int("json_extract_string(js, '$.startAge[0]')")} END AS start_age,
       CASE WHEN valid THEN {_sql_int(_END_AGE)} END AS end_age,
       CASE WHEN valid THEN {_sql_choices('professionals')} END AS professionals,
       CASE WHEN valid THEN {_sql_choices('cities')} END AS cities,
       CASE WHEN valid THEN {_sql_choices('sex')} END AS sex,
       CASE WHEN valid THEN {_sql_choices('keywords')} END AS keywords,
       CASE WHEN valid THEN {_sql_id_choices('categoryIds')} END AS category_ids
FROM v"""

LOAD_TASK_SPEC_SQL = TASK_SPEC_SQL
