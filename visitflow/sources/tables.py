"""Read the input tables with their declared schemas.

Tables are addressed either by a Parquet path or by a catalog name, so the
same jobs run on files in a folder or on metastore tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.schemas import AD_CLICK_SCHEMA, RAW_ACTION_SCHEMA, TASK_SCHEMA, USER_SCHEMA

ACTION_TABLE = "user_visit_action"
USER_TABLE = "user_info"
TASK_TABLE = "task"
REPORT_TASK_TABLE = "report_task"
AD_TABLE = "ad_click_log"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, source: str, schema) -> DataFrame:
    if "/" in source or source.endswith(".parquet"):
        return spark.read.schema(schema).parquet(source)
    return spark.table(source).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_raw_actions(spark: SparkSession, source: str, start_date: str | None = None,
                     end_date: str | None = None) -> DataFrame:
    """The raw action log, optionally narrowed to log days in [start_date, end_date].

    The day bounds are compared on the raw ``yyyy-MM-dd`` text, which orders
    like the dates themselves, so the predicate reaches the Parquet scan (and
    prunes ``date`` partitions of a partitioned table). Rows whose day is not a
    valid date are rejected later by validation anyway.
    """
    raw = _read(spark, source, RAW_ACTION_SCHEMA)
    if start_date is not None:
        raw = raw.where(F.col("date") >= F.lit(start_date))
    if end_date is not None:
        raw = raw.where(F.col("date") <= F.lit(end_date))
    return raw


def scan_users(spark: SparkSession, source: str) -> DataFrame:
    """The user dimension keyed by ``user_id``, values exactly as stored."""
    return _read(spark, source, USER_SCHEMA)


def read_tasks(spark: SparkSession, source: str) -> DataFrame:
    """The task queue (one row per analysis request)."""
    return _read(spark, source, TASK_SCHEMA)


def read_ad_clicks(spark: SparkSession, source: str) -> DataFrame:
    """The log of clicks on advertisements."""
    return _read(spark, source, AD_CLICK_SCHEMA)


def catalog_source(spark: SparkSession, name: str) -> DataFrame:
    """A metastore table or temporary view by name (production runs keep the log in the catalog)."""
    return spark.table(name)


def read_tasks_jdbc(spark: SparkSession, url: str, table: str = TASK_TABLE,
                    properties: dict | None = None) -> DataFrame:
    """The task queue from a relational database, with the declared column types."""
    df = spark.read.jdbc(url, table, properties=dict(properties or {}))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in TASK_SCHEMA.fields])
