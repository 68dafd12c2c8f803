"""Result tables of a session analysis task, and how they are written.

A Parquet target keeps the rows of every run in a folder of its own, and the table
``task_runs`` says which run counts for a task and result table: the latest finished one. A run
is named there once all its tables are written, in a single small file. So readers see either all earlier
rows of a task or all new ones, wherever a run stops, and a rerun replaces the task's rows
(even when the new result is empty). Rows of replaced runs stay until they are cleaned up.
JDBC targets append in batches; arrays are flattened to comma lists.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SESSION_AGGR_STAT = "session_aggr_stat"
SESSION_RANDOM_EXTRACT = "session_random_extract"
SESSION_DETAIL = "session_detail"
TOP10_CATEGORY = "top10_category"
TOP10_SESSION = "top10_session"
TASK_RUNS = "task_runs"
RESULT_TABLES = [SESSION_AGGR_STAT, SESSION_RANDOM_EXTRACT, SESSION_DETAIL, TOP10_CATEGORY, TOP10_SESSION]


# ``inputs`` identifies what a run was computed from.
TASK_RUN_SCHEMA = "task_id bigint, result string, run string, status string, inputs string"


def new_run() -> str:
    """A name for a run; later runs sort after earlier ones."""
    return f"r{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class ParquetTarget:
    """Result tables as Parquet folders under ``base``."""

    base: str

    def table_path(self, table: str) -> str:
        return f"{self.base.rstrip('/')}/{table}"

    def run_path(self, table: str, run: str) -> str:
        return f"{self.table_path(table)}/run={run}"


@dataclass(frozen=True)
class JdbcTarget:
    """Result tables in a relational database reached through JDBC."""

    url: str
    properties: dict = field(default_factory=dict)
    batch_size: int = 1000
    partitions: int = 8


def _flatten_arrays(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            joined = F.array_join(F.col(f.name).cast("array<string>"), ",")
            cols.append(F.when(F.size(f.name) > 0, joined).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def append_task_rows(df: DataFrame, table: str, target: JdbcTarget) -> None:
    """Append rows with their ``task_id`` to a table of a relational database."""
    (_flatten_arrays(df).coalesce(target.partitions).write.mode("append")
     .option("batchsize", str(target.batch_size)).jdbc(target.url, table, properties=dict(target.properties)))


def record_runs(spark: SparkSession, target: ParquetTarget, rows: list[tuple]) -> None:
    """Add (task, result table, run, status, inputs) rows. One file, which appears whole or not at all."""
    (spark.createDataFrame(rows, TASK_RUN_SCHEMA).coalesce(1).write.mode("append")
     .parquet(target.table_path(TASK_RUNS)))


def latest_runs(spark: SparkSession, target: ParquetTarget, result: str | None = None) -> DataFrame:
    """Each task's latest run, one row per task; with ``result`` the latest that finished that table."""
    path = target.table_path(TASK_RUNS)
    if not path_exists(spark, path):
        return spark.createDataFrame([], "task_id bigint, run string, status string, inputs string")
    runs = spark.read.schema(TASK_RUN_SCHEMA).parquet(path)
    if result is not None:
        runs = runs.where((F.col("status") == "done") & (F.col("result") == result))
    return runs.groupBy("task_id").agg(F.max(F.struct("run", "status", "inputs")).alias("r")).select("task_id", "r.*")


def read_task_rows(spark: SparkSession, table: str, target: ParquetTarget,
                   task_ids: list[int] | None = None) -> DataFrame:
    """The rows of a result table that count, ``task_id`` first; optionally only some tasks."""
    rows = spark.read.parquet(target.table_path(table))
    if task_ids is not None:
        rows = rows.where(F.col("task_id").isin([int(t) for t in task_ids]))
    runs = F.broadcast(latest_runs(spark, target, table).select("task_id", "run"))  # one row per task
    return rows.join(runs, ["task_id", "run"], "left_semi").select(*[c for c in rows.columns if c != "run"])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
