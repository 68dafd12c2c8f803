"""Validation and typing of raw action fields, as Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A log day is written exactly yyyy-MM-dd.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# An action time is written exactly yyyy-MM-dd H:mm:ss; the hour may be one or two digits.
ACTION_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"
# A whole number, as accepted in id lists and task parameters.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

OUTCOMES = ["bad_date", "null_session", "empty_session", "bad_time", "valid"]


def parse_day(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL unless it is a real calendar date.

    The strict parser accepts only four-digit years, two-digit months and
    days and nothing around them, so with the length fixed at ten characters
    it admits exactly the texts matching ``DATE_PATTERN``, for less than a
    regular expression costs per row.
    """
    return F.when(F.length(text) == 10, F.try_to_date(text, "yyyy-MM-dd"))


def parse_action_time(text: Column, session_is_utc: bool = False) -> Column:
    """``yyyy-MM-dd H:mm:ss`` wall-clock text to a timestamp read as UTC.

    The strict parser with the length held to 18 or 19 characters admits
    exactly the texts matching ``ACTION_TIME_PATTERN`` that are real calendar
    times (Feb 30, hour 24 and second 60 give NULL). Unless the session time
    zone is known to be UTC, an explicit ``+0000`` offset pins the instant.
    """
    if session_is_utc:
        parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd H:mm:ss"))
    else:
        parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd H:mm:ss Z"))
    return F.when(F.length(text).between(18, 19), parsed)


def validation_outcome(date: Column, session_id: Column, action_time: Column, session_is_utc: bool = False) -> Column:
    """First failing check of a raw row, in precedence order, else ``valid``."""
    return (F.when(parse_day(date).isNull(), F.lit("bad_date"))
            .when(session_id.isNull(), F.lit("null_session"))
            .when(session_id == F.lit(""), F.lit("empty_session"))
            .when(parse_action_time(action_time, session_is_utc).isNull(), F.lit("bad_time"))
            .otherwise(F.lit("valid")))


def parse_id_list(column: str) -> Column:
    """Comma list of ids in string column ``column`` to ``array<bigint>``.

    Pieces are trimmed of spaces; pieces that are not whole numbers fitting 64
    bits (empty ones included) are dropped; order and repeats are kept. NULL
    stays NULL and a list with no valid piece becomes empty. Written as one
    SQL expression, which builds in one call instead of one per lambda.
    """
    return F.expr(
        f"filter(transform(filter(transform(split(`{column}`, ','), p -> trim(p)), "
        f"p -> p rlike '{INTEGER_PATTERN}'), p -> try_cast(p AS BIGINT)), v -> v IS NOT NULL)")


def parse_integer(text: Column, type_name: str = "int") -> Column:
    """Whole-number text to an integer, NULL when it is not one or overflows."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))
