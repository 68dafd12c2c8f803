"""Helpers that assemble the reference SQL statements kept beside the operators.

The statements are DuckDB SQL over the input tables registered as views
(``user_visit_action``, ``user_info``, ``task``). They state what a query
returns in plain relational terms, and the tests compare each Spark job
against its statement.
"""

from __future__ import annotations


def with_ctes(ctes: list[tuple[str, str]], body: str) -> str:
    """``WITH name AS (sql), ... body``."""
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes)
    return f"WITH {parts}\n{body}"


def parsed_id_list(col: str) -> str:
    """A comma list parsed like the Spark jobs: trimmed whole numbers only, order kept."""
    return ("list_filter(list_transform(list_filter(list_transform(string_split(" + col + ", ','), "
            "lambda p: trim(p)), lambda p: regexp_full_match(p, '[+-]?[0-9]+')), "
            "lambda p: TRY_CAST(p AS BIGINT)), lambda v: v IS NOT NULL)")


def half_up(count: str, total: str) -> str:
    return f"CASE WHEN {total} > 0 THEN CAST((200 * {count} + {total}) // (2 * {total}) AS DOUBLE) / 100 END"
