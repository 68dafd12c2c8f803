"""Run session tasks end to end and write their five result tables."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.plans.materialize import materialize_log as materialize
from visitflow.plans.tasks import TaskBatch
from visitflow.sinks.results import (RESULT_TABLES, SESSION_AGGR_STAT, SESSION_DETAIL, SESSION_RANDOM_EXTRACT,
                                     TOP10_CATEGORY, TOP10_SESSION, JdbcTarget, ParquetTarget, append_task_rows,
                                     latest_runs, new_run, read_task_rows, record_runs)
from visitflow.sources.tasks import TaskSpec, task_specs

log = logging.getLogger(__name__)


def result_frame(batch: TaskBatch, table: str) -> DataFrame:
    """The rows a batch writes to one result table (``task_id`` first)."""
    if table == SESSION_AGGR_STAT:
        return batch.stats()
    if table == SESSION_RANDOM_EXTRACT:
        return batch.sample_rows()
    if table == SESSION_DETAIL:
        return batch.detail()
    if table == TOP10_CATEGORY:
        return batch.top_categories().drop("rank")
    if table == TOP10_SESSION:
        return batch.top_sessions()
    raise ValueError(f"unknown result table {table}")


def write_batch(batch: TaskBatch, target: ParquetTarget | JdbcTarget, tables: list[str] | None = None,
                inputs: dict[int, str] | None = None) -> dict[str, DataFrame]:
    """Write the batch's rows of ``tables``; they replace each task's earlier rows all at once.

    A stop at any point before the run is recorded leaves the earlier rows of all tables as
    they were. The returned frames read this run's own files and stay valid when a later run
    replaces its rows. ``inputs`` may say per task what it was computed from.
    """
    tables = tables or RESULT_TABLES
    if isinstance(target, JdbcTarget):
        results = {t: materialize(result_frame(batch, t), f"{batch.work}/result_{t}") for t in tables}
        for table, rows in results.items():
            append_task_rows(rows, table, target)
        return results
    run = new_run()
    results = {t: materialize(result_frame(batch, t), target.run_path(t, run)) for t in tables}
    record_runs(batch.spark, target, [(s.task_id, t, run, "done", (inputs or {}).get(s.task_id))
                                      for s in batch.specs for t in tables])
    return results


def input_fingerprint(*frames: DataFrame) -> str:
    """Changes whenever a file that the frames read is added, removed or rewritten."""
    files = sorted({f for df in frames for f in df.inputFiles()})
    if not files:
        return "none"
    listed = frames[0].sparkSession.read.format("binaryFile").load(files)  # lists the files, reads no content
    return str(listed.agg(F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()[0])


def run_session_task(actions: DataFrame, users: DataFrame, spec: TaskSpec, target: ParquetTarget, work: str,
                     n: int = 100, k: int = 10, seed: int = 0) -> DataFrame:
    """Run one task end to end; returns its statistics row as written.

    The caller resolves ``spec`` with :func:`task_spec`, which fails for an
    invalid task before anything is written.
    """
    return write_batch(TaskBatch(actions, users, [spec], work, n=n, k=k, seed=seed), target)[SESSION_AGGR_STAT]


def run_all_session_tasks(actions: DataFrame, users: DataFrame, tasks: DataFrame, target: ParquetTarget,
                          work: str, n: int = 100, k: int = 10, seed: int = 0,
                          chunk_size: int | None = None) -> DataFrame:
    """Run every session task of the queue; one status row per task.

    Status is ``done``, ``invalid`` (a session task without a valid date
    range), ``skipped`` (another task type) or ``failed``. A rerun skips finished tasks
    if parameters, conditions and input files are all unchanged. Tasks run as one batch (one
    scan of the log), or in batches of ``chunk_size`` so that progress is recorded after each;
    if a batch fails its tasks are retried one by one, so a bad task stops no other and keeps
    its earlier rows.
    """
    spark = actions.sparkSession
    specs = task_specs(tasks)
    files = input_fingerprint(actions, users)
    inputs = {s.task_id: hashlib.sha256(repr((n, k, seed, files, s)).encode()).hexdigest() for s in specs}
    last = {r.task_id: r for r in latest_runs(spark, target).collect()}  # one row per task
    statuses: dict[int, str] = {}
    todo = []
    for s in specs:
        before = last.get(s.task_id)
        if not s.is_session_task:
            statuses[s.task_id] = "skipped"
        elif not s.valid:
            statuses[s.task_id] = "invalid"
        elif before is not None and before.status == "done" and before.inputs == inputs[s.task_id]:
            statuses[s.task_id] = "done"
        else:
            todo.append(s)

    def run(some: list[TaskSpec], folder: str) -> None:
        write_batch(TaskBatch(actions, users, some, f"{work}/{folder}", n=n, k=k, seed=seed), target, inputs=inputs)
        statuses.update({s.task_id: "done" for s in some})

    size = chunk_size or max(1, len(todo))
    for start in range(0, len(todo), size):
        chunk = todo[start:start + size]
        try:
            run(chunk, f"batch_{start}")
        except Exception:
            log.exception("task batch failed; retrying its tasks one by one")
            for s in chunk:
                try:
                    run([s], f"task_{s.task_id}")
                except Exception:
                    log.exception("task %s failed", s.task_id)
                    statuses[s.task_id] = "failed"
    others = [(t, None, new_run(), status, inputs[t]) for t, status in statuses.items() if status != "done"]
    if others:
        record_runs(spark, target, others)

    # One row per task, fixed here: a later run replaces the tables.
    done = [t for t, status in statuses.items() if status == "done"]
    counts = {r.task_id: r.session_count for r in read_task_rows(spark, SESSION_AGGR_STAT, target, done)
              .select("task_id", "session_count").collect()} if done else {}
    return spark.createDataFrame([(t, status, counts.get(t)) for t, status in sorted(statuses.items())],
                                 "task_id bigint, status string, session_count bigint")
