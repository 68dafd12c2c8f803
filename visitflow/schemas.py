"""Declared schemas of the input tables and of the typed action layout."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_ACTION_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
])

USER_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("professional", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("sex", T.StringType()),
])

TASK_SCHEMA = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("task_name", T.StringType()),
    T.StructField("create_time", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("finish_time", T.StringType()),
    T.StructField("task_type", T.StringType()),
    T.StructField("task_status", T.StringType()),
    T.StructField("task_param", T.StringType()),
])

AD_CLICK_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("click_time", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
])

ID_LIST = T.ArrayType(T.LongType())

ACTION_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.TimestampType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", ID_LIST),
    T.StructField("order_product_ids", ID_LIST),
    T.StructField("pay_category_ids", ID_LIST),
    T.StructField("pay_product_ids", ID_LIST),
])

ACTION_COLUMNS = [f.name for f in ACTION_SCHEMA.fields]
DETAIL_COLUMNS = [c for c in ACTION_COLUMNS if c != "date"]
USER_ATTRIBUTES = ["age", "professional", "city", "sex"]

SESSION_COLUMNS = ["session_id", "user_id", "start_time", "end_time", "visit_length",
                   "step_length", "search_keywords", "click_category_ids"]
ENRICHED_SESSION_COLUMNS = SESSION_COLUMNS + USER_ATTRIBUTES
