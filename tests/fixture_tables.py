"""A tiny hand-made clickstream covering the edge cases of the session analysis.

The rows are made up for the tests, in the documented layout of the tables; the parameters of one
task follow a documented example.
"""

from __future__ import annotations

import os

from visitflow.schemas import RAW_ACTION_SCHEMA, TASK_SCHEMA, USER_SCHEMA

# (session_id, user_id, action_time, search_keyword, click_category_id, order_category_ids, pay_category_ids)
GOLDEN_ACTIONS = [
    ("s1", 1, "2019-02-27 7:00:00", "green tea", None, None, None),
    ("s1", 1, "2019-02-27 7:00:01", "tea", None, None, None),
    ("s1", 1, "2019-02-27 7:00:02", None, 12, None, None),
    ("s1", 1, "2019-02-27 7:00:03", None, 1, None, None),
    ("s2", 2, "2019-02-27 07:10:30", None, None, None, "12"),
    ("s2", 2, "2019-02-27 07:10:00", None, 1, None, None),
    ("s2", 2, "2019-02-27 07:10:10", None, 1, None, None),
    ("s2", 2, "2019-02-27 07:10:20", None, None, "1,12", None),
    ("s3", 1, "2019-02-27 08:59:59", None, 12, None, None),
    ("s3", 1, "2019-02-27 09:00:30", None, None, "7", None),
    ("s4", 2, "2019-02-27 09:00:00", None, 5, None, None),
    ("s5", 3, "2019-02-27 09:30:00", None, 5, None, None),
    ("s6", 9, "2019-02-27 10:00:00", None, 5, None, None),
    ("s7", 1, "2019-02-28 00:00:00", None, 5, None, None),
]

GOLDEN_USERS = [
    (1, "u1", "name one", 25, "engineer", "city1", "female"),
    (2, "u2", "name two", 50, "teacher", "city2", "male"),
    (3, "u3", "name three", 51, "engineer", "city1", "male"),
]

GOLDEN_TASKS = [
    (2, "sample task", "2019-02-27 00:00:00", None, None, "session_analysis", "created",
     '{"startAge":["10"],"endAge":["50"],"startDate":["2019-02-27"],"endDate":["2019-02-27"]}'),
    (3, "other type", "2019-02-27 00:00:00", None, None, "page_convert", "created",
     '{"startDate":["2019-02-27"],"endDate":["2019-02-27"]}'),
    (4, "truncated", "2019-02-27 00:00:00", None, None, "session_analysis", "created", '{"startDate":["2019-02-27"'),
    (5, "nothing kept", "2019-02-27 00:00:00", None, None, "session_analysis", "created",
     "{'startDate':['2019-02-27'],'endDate':['2019-02-27'],'sex':['unknown']}"),
]


def golden_raw_actions() -> list[tuple]:
    rows = []
    for i, (sid, uid, t, kw, click, orders, pays) in enumerate(GOLDEN_ACTIONS):
        rows.append((t[:10], uid, sid, i % 10, t, kw, click, None if click is None else 100 + i,
                     orders, orders, pays, pays))
    return rows


def write_tables(spark, folder: str, actions: list[tuple], users: list[tuple], tasks: list[tuple]) -> str:
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(actions, RAW_ACTION_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/user_visit_action.parquet")
    spark.createDataFrame(users, USER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/user_info.parquet")
    spark.createDataFrame(tasks, TASK_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/task.parquet")
    return folder
