"""Packed ``key=value`` session records: build, read one field, rewrite one field.

A record is pieces joined by ``|``; a piece is ``name=value``. The name of a
piece is the text before its first ``=`` (the whole piece when it has none).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE_SEPARATOR = "|"
PIECE_SPLIT_PATTERN = r"\|"


def _pieces(record: Column) -> Column:
    # limit -1 keeps trailing empty pieces, so rewriting preserves every separator
    return F.split(record, PIECE_SPLIT_PATTERN, -1)


def _piece_name(piece: Column) -> Column:
    return F.substring_index(piece, "=", 1)


def pack_session_record(session_id: Column, search_keywords: Column, click_category_ids: Column,
                        visit_length: Column, step_length: Column) -> Column:
    """``sessionid=..|searchKeywords=..|clickCategoryIds=..|visitLength=..|stepLength=..``."""
    return F.concat(
        F.lit("sessionid="), F.coalesce(session_id, F.lit("")),
        F.lit("|searchKeywords="), F.array_join(search_keywords, ","),
        F.lit("|clickCategoryIds="), F.array_join(click_category_ids.cast("array<string>"), ","),
        F.lit("|visitLength="), visit_length.cast("string"),
        F.lit("|stepLength="), step_length.cast("string"),
    )


def read_field(record: Column, field: str) -> Column:
    """Value of the first readable piece named ``field``, NULL when there is none.

    Leaving aside all ``=`` at its end, a readable piece holds exactly one ``=``, between its
    name and its value: ``a=b=`` reads as ``b``, while ``a=`` and ``a=b=c`` are skipped.
    """
    trimmed = F.transform(_pieces(record), lambda p: F.rtrim(p, F.lit("=")))
    matching = F.filter(trimmed, lambda p: (F.size(F.split(p, "=", -1)) == 2) & (_piece_name(p) == F.lit(field)))
    return F.substring(F.get(matching, 0), F.length(F.lit(field)) + 2, 1 << 30)


def replace_field(record: Column, field: str, value: str) -> Column:
    """The record with the first piece named ``field`` set to ``field=value``.

    Other pieces, their order and every separator are unchanged; a record with
    no such piece is returned as it is.
    """
    pieces = _pieces(record)
    position = F.array_position(F.transform(pieces, _piece_name), F.lit(field))
    rewritten = F.transform(
        pieces,
        lambda p, i: F.when(i + 1 == position, F.lit(f"{field}={value}")).otherwise(p),
    )
    return F.array_join(rewritten, PIECE_SEPARATOR)
