"""Restartable jobs: streams resume from checkpoints, the session table merges any day order, reruns replace."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from visitflow import jobs
from visitflow.operators import ingest, sessions
from visitflow.plans import upsert
from visitflow.schemas import RAW_ACTION_SCHEMA
from visitflow.sinks.results import SESSION_AGGR_STAT, ParquetTarget, read_task_rows
from visitflow.streaming import jobs as stream


def _split_log(spark, sf001, folder):
    raw = spark.read.schema(RAW_ACTION_SCHEMA).parquet(f"{sf001}/user_visit_action.parquet")
    first = raw.where(F.col("date") < "2026-03-15")
    second = raw.where(~(F.col("date") < "2026-03-15") | F.col("date").isNull())
    return raw, first, second


def test_stream_restart_counts_every_row_once(spark, sf001, tmp_path):
    raw, first, second = _split_log(spark, sf001, tmp_path)
    inbox = str(tmp_path / "inbox")
    first.coalesce(1).write.parquet(f"{inbox}/part1")
    os.makedirs(f"{inbox}/flat", exist_ok=True)
    for f in os.listdir(f"{inbox}/part1"):
        if f.endswith(".parquet"):
            os.rename(f"{inbox}/part1/{f}", f"{inbox}/flat/a-{f}")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    src = f"{inbox}/flat"
    stream.await_all(stream.start_quality_counts(stream.read_action_stream(spark, src), f"{out}/q", f"{ck}/q"))
    stream.await_all(stream.start_ingest(stream.read_action_stream(spark, src), f"{out}/a", f"{out}/bad", f"{ck}/a"))
    # stop, a new file arrives, restart from the same checkpoints
    second.coalesce(1).write.parquet(f"{inbox}/part2")
    for f in os.listdir(f"{inbox}/part2"):
        if f.endswith(".parquet"):
            os.rename(f"{inbox}/part2/{f}", f"{inbox}/flat/b-{f}")
    stream.await_all(stream.start_quality_counts(stream.read_action_stream(spark, src), f"{out}/q", f"{ck}/q"))
    stream.await_all(stream.start_ingest(stream.read_action_stream(spark, src), f"{out}/a", f"{out}/bad", f"{ck}/a"))
    # and once more with nothing new: nothing may change
    stream.await_all(stream.start_quality_counts(stream.read_action_stream(spark, src), f"{out}/q", f"{ck}/q"))
    counts = {r.outcome: r.row_count for r in stream.read_quality_counts(spark, f"{out}/q").collect()}
    expected = {r.outcome: r.row_count for r in ingest.action_quality_counts(raw).collect()}
    assert counts == expected
    streamed = sorted(spark_rows(stream.read_ingested(spark, f"{out}/a")), key=repr)
    batch = sorted(spark_rows(ingest.typed_actions(raw)), key=repr)
    assert streamed == batch


def test_session_table_merges_days_in_any_order(spark, sf001, tmp_path):
    actions = jobs.actions(spark, sf001, "2026-03-12", "2026-03-16")
    days = [dt.date(2026, 3, d) for d in (14, 12, 16, 13, 15)]
    base = str(tmp_path / "table")
    upsert.upsert_session_summaries(actions, base, days[:3])
    partial = sorted(spark_rows(upsert.read_session_table(spark, base)), key=repr)
    expected_partial = sorted(spark_rows(sessions.session_summary(
        actions.where(F.col("date").isin(days[:3])))), key=repr)
    assert partial == expected_partial
    upsert.upsert_session_summaries(actions, base, [days[1]])  # a repeated day changes nothing
    upsert.upsert_session_summaries(actions, base, days)
    got = sorted(spark_rows(upsert.read_session_table(spark, base)), key=repr)
    assert got == sorted(spark_rows(sessions.session_summary(actions)), key=repr)


def _summaries(actions, days):
    return sorted(spark_rows(sessions.session_summary(actions.where(F.col("date").isin(days)))), key=repr)


def test_a_stopped_merge_goes_on_with_the_missing_days(spark, sf0001, tmp_path):
    actions, base = jobs.actions(spark, sf0001), str(tmp_path / "table")
    days = sorted(r.date for r in actions.select("date").distinct().collect())[:4]
    upsert.upsert_session_summaries(actions, base, days)
    # As after a stop that left two of the four days unwritten.
    stopped = str(tmp_path / "stopped")
    os.makedirs(stopped)
    for day in days[1:3]:
        os.rename(f"{base}/date={day}", f"{stopped}/date={day}")
    assert upsert.merged_days(spark, stopped) == set(days[1:3])
    assert sorted(spark_rows(upsert.read_session_table(spark, stopped)), key=repr) == _summaries(actions, days[1:3])
    after = upsert.upsert_session_summaries(actions, stopped, days)
    assert sorted(spark_rows(after), key=repr) == _summaries(actions, days)


def test_a_long_session_does_not_make_merges_rewrite_old_days(spark, tmp_path):
    days = [dt.date(2026, 3, d) for d in range(1, 6)]
    rows = [(str(d), i, s, 1, f"{d} 10:00:00", None, 5, 1, None, None, None, None)
            for d in days for i, s in ((1, "crawler"), (2, f"visit-{d}"))]
    actions, base = ingest.typed_actions(spark.createDataFrame(rows, RAW_ACTION_SCHEMA)), str(tmp_path / "table")
    upsert.upsert_session_summaries(actions, base, days[:4])
    files = lambda: {d: sorted(os.listdir(f"{base}/date={d}")) for d in days[:4]}
    before = files()
    upsert.upsert_session_summaries(actions, base)
    assert files() == before
    steps = {r.session_id: r.step_length for r in upsert.read_session_table(spark, base).collect()}
    assert steps == {"crawler": 5} | {f"visit-{d}": 1 for d in days}


def test_report_rerun_replaces_rows(spark, sf001):
    first = jobs.session_stats_report(spark, sf001, task_id=2).collect()
    again = jobs.session_stats_report(spark, sf001, task_id=2).collect()
    assert first == again and len(again) == 1
    target = jobs._target(spark, sf001)
    assert read_task_rows(spark, SESSION_AGGR_STAT, ParquetTarget(target.base), [2]).count() == 1


def test_session_stream_merges_its_batches(spark, sf001, tmp_path):
    raw = spark.read.schema(RAW_ACTION_SCHEMA).parquet(f"{sf001}/user_visit_action.parquet")
    inbox = str(tmp_path / "inbox")
    days = ["2026-03-10", "2026-03-11", "2026-03-12"]
    for i, d in enumerate(days):
        raw.where(F.col("date") == d).coalesce(1).write.parquet(f"{inbox}/p{i}")
    os.makedirs(f"{inbox}/flat", exist_ok=True)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for i in range(len(days)):
        for f in os.listdir(f"{inbox}/p{i}"):
            if f.endswith(".parquet"):
                os.rename(f"{inbox}/p{i}/{f}", f"{inbox}/flat/{i}-{f}")
        stream.await_all(stream.start_session_summary(stream.read_action_stream(spark, f"{inbox}/flat"), out, ck))
    assert sorted(os.listdir(out)) == ["batch=0", "batch=1", "batch=2"]
    got = sorted(spark_rows(stream.read_session_summary(spark, out)), key=repr)
    batch = ingest.typed_actions(raw.where(F.col("date").isin(days)))
    assert got == sorted(spark_rows(sessions.session_summary(batch)), key=repr)


def test_dedupe_and_ingest_store_their_counts(spark, sf001, tmp_path):
    deduped = jobs.dedupe_user_actions(spark, sf001, output=str(tmp_path / "dedupe"))
    typed = jobs.actions(spark, sf001).count()
    removed = spark.read.parquet(str(tmp_path / "dedupe" / "counts")).first().removed_copies
    assert removed == typed - deduped.count() > 0
    jobs.ingest_user_actions(spark, sf001, output=str(tmp_path / "ingest"))
    c = spark.read.parquet(str(tmp_path / "ingest" / "counts")).first()
    assert c.valid == typed and c.read == c.valid + c.quarantined
    rejected = ingest.rejected_actions(spark.read.parquet(str(tmp_path / "ingest" / "log")))
    raw = spark.read.schema(RAW_ACTION_SCHEMA).parquet(f"{sf001}/user_visit_action.parquet")
    assert rejected.count() == c.quarantined > 0
    assert sorted(spark_rows(rejected), key=repr) == sorted(spark_rows(ingest.quarantined_actions(raw)), key=repr)


def _log_as_folder(spark, source, folder, parts):
    """The action table as a folder of part files, with the other tables beside it."""
    spark.read.parquet(f"{source}/user_visit_action.parquet").repartition(parts).write.parquet(
        f"{folder}/user_visit_action.parquet")
    return folder


def test_streams_read_a_log_stored_as_part_files(spark, sf0001, tmp_path):
    folder = _log_as_folder(spark, sf0001, str(tmp_path / "tables"), 3)
    expected = sorted(jobs.action_quality_counts(spark, folder).collect())
    assert sorted(jobs.stream_action_quality_counts(spark, folder).collect()) == expected
    assert sorted(jobs.stream_action_quality_counts(spark, sf0001).collect()) == expected
    # A part that arrives later is read on the next start, once.
    spark.read.parquet(f"{sf0001}/user_visit_action.parquet").limit(10).write.mode("append").parquet(
        f"{folder}/user_visit_action.parquet")
    assert sorted(jobs.stream_action_quality_counts(spark, folder).collect()) == \
        sorted(jobs.action_quality_counts(spark, folder).collect())


def test_an_empty_log_gives_empty_tables(spark, sf0001, tmp_path):
    folder = str(tmp_path / "empty")
    spark.read.parquet(f"{sf0001}/user_visit_action.parquet").where("false").write.parquet(
        f"{folder}/user_visit_action.parquet")
    assert jobs.ingest_user_actions(spark, folder).count() == 0
    assert jobs.upsert_session_summaries(spark, folder).count() == 0
