"""The whole task pipeline on a hand-made fixture with known answers."""

import pytest
from pyspark.sql import functions as F

from tests.fixture_tables import GOLDEN_TASKS, GOLDEN_USERS, golden_raw_actions, write_tables
from visitflow import jobs
from visitflow.sources.tasks import InvalidTaskError


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_tables(spark, folder, golden_raw_actions(), GOLDEN_USERS, GOLDEN_TASKS)


def test_kept_sessions(spark, golden):
    rows = {r.session_id: (r.visit_length, r.step_length) for r in jobs.filter_sessions(spark, golden).collect()}
    assert rows == {"s1": (3, 4), "s2": (30, 4), "s3": (31, 2), "s4": (0, 1)}


def test_interest_sets_are_true_sets(spark, golden):
    s1 = [r for r in jobs.session_summary(spark, golden).collect() if r.session_id == "s1"][0]
    assert s1.search_keywords == ["green tea", "tea"]
    assert s1.click_category_ids == [1, 12]


def test_statistics_row(spark, golden):
    row = jobs.session_stats_report(spark, golden).collect()[0].asDict()
    assert row["task_id"] == 2 and row["session_count"] == 4
    assert row["1s_3s"] == 0.25 and row["10s_30s"] == 0.25 and row["30s_60s"] == 0.25
    assert row["1_3"] == 0.5 and row["4_6"] == 0.5
    others = [k for k in row if k not in ("task_id", "session_count", "1s_3s", "10s_30s", "30s_60s", "1_3", "4_6")]
    assert all(row[k] == 0.0 for k in others)


def test_top_categories(spark, golden):
    rows = [(r.category_id, r.click_count, r.order_count, r.pay_count)
            for r in jobs.top_categories_report(spark, golden).collect()]
    assert sorted(rows, key=lambda r: (-r[1], -r[2], -r[3], r[0])) == [
        (1, 3, 1, 0), (12, 2, 1, 1), (5, 1, 0, 0), (7, 0, 1, 0)]


def test_top_sessions(spark, golden):
    rows = {(r.category_id, r.session_id, r.click_count) for r in jobs.top_sessions_report(spark, golden).collect()}
    assert rows == {(1, "s2", 2), (1, "s1", 1), (12, "s1", 1), (12, "s3", 1), (5, "s4", 1)}


def test_top_session_detail_once_per_session(spark, golden):
    detail = jobs.session_detail_report(spark, golden)
    top = [r for r in detail.collect() if r.origin == "top"]
    assert len(top) == 11


def test_hour_quotas(spark, golden):
    q100 = {(r.hour, r.quota) for r in jobs.hourly_sample_quota(spark, golden, n=100).collect()}
    assert q100 == {(7, 2), (8, 1), (9, 1)}
    q2 = {(r.hour, r.quota) for r in jobs.hourly_sample_quota(spark, golden, n=2).collect()}
    assert q2 == {(7, 1), (8, 0), (9, 0)}


def test_sample_rows_are_the_sample_origin_sessions(spark, golden):
    sample = {r.session_id for r in jobs.session_sample_report(spark, golden).collect()}
    detail = {r.session_id for r in jobs.session_detail_report(spark, golden).collect() if r.origin == "sample"}
    assert len(sample) == 4 and sample == detail


def test_run_all_tasks_statuses(spark, golden):
    rows = {r.task_id: (r.status, r.session_count) for r in jobs.run_all_session_tasks(spark, golden).collect()}
    assert rows == {2: ("done", 4), 3: ("skipped", None), 4: ("invalid", None), 5: ("done", 0)}


def test_task_without_sessions_has_null_shares(spark, golden):
    row = jobs.session_stats_report(spark, golden, task_id=5).collect()[0].asDict()
    assert row["session_count"] == 0
    assert all(v is None for k, v in row.items() if k not in ("task_id", "session_count"))


def test_invalid_task_fails_before_writing(spark, golden):
    with pytest.raises(InvalidTaskError):
        jobs.run_session_task(spark, golden, task_id=4)
    with pytest.raises(InvalidTaskError):
        jobs.run_session_task(spark, golden, task_id=99)


def test_empty_results_are_written_and_read_back(spark, golden):
    assert jobs.top_categories_report(spark, golden, task_id=5).count() == 0
    assert jobs.session_sample_report(spark, golden, task_id=5).count() == 0
    assert jobs.top_sessions_report(spark, golden, task_id=5).count() == 0
    assert jobs.session_detail_report(spark, golden, task_id=5).count() == 0


def test_failed_task_leaves_no_rows_and_stops_no_other(spark, golden, tmp_path, monkeypatch):
    from visitflow.plans import runs
    from visitflow.sinks.results import RESULT_TABLES, TOP10_SESSION, ParquetTarget, read_task_rows

    original = runs.result_frame

    def failing(batch, table):
        # Made-up failure: the top-session table of any batch holding task 2 cannot be built.
        if table == TOP10_SESSION and any(s.task_id == 2 for s in batch.specs):
            raise RuntimeError("made-up failure for the test")
        return original(batch, table)

    monkeypatch.setattr(runs, "result_frame", failing)
    target = ParquetTarget(str(tmp_path / "results"))
    acts, usrs, tsk = jobs.actions(spark, golden), jobs.users(spark, golden), jobs.tasks(spark, golden)
    status = {r.task_id: r.status for r in
              runs.run_all_session_tasks(acts, usrs, tsk, target, str(tmp_path / "work")).collect()}
    assert status == {2: "failed", 3: "skipped", 4: "invalid", 5: "done"}
    for table in RESULT_TABLES:
        assert read_task_rows(spark, table, target, [2]).count() == 0
    assert read_task_rows(spark, "session_aggr_stat", target, [5]).count() == 1

    monkeypatch.setattr(runs, "result_frame", original)
    again = {r.task_id: r.status for r in
             runs.run_all_session_tasks(acts, usrs, tsk, target, str(tmp_path / "work")).collect()}
    assert again == {2: "done", 3: "skipped", 4: "invalid", 5: "done"}


def test_all_task_queries_with_no_runnable_task(spark, tmp_path):
    from tests.fixture_tables import golden_raw_actions as raw_rows

    folder = write_tables(spark, str(tmp_path / "none"), raw_rows(), GOLDEN_USERS, [GOLDEN_TASKS[1], GOLDEN_TASKS[2]])
    for job in (jobs.session_stats_all_tasks, jobs.top_categories_all_tasks, jobs.session_sample_all_tasks,
                jobs.top_sessions_all_tasks):
        df = job(spark, folder)
        assert df.count() == 0 and df.columns[0] == "task_id"


def test_run_all_in_chunks_matches_one_batch(spark, golden, tmp_path):
    from visitflow.plans import runs
    from visitflow.sinks.results import SESSION_AGGR_STAT, ParquetTarget, read_task_rows

    acts, usrs, tsk = jobs.actions(spark, golden), jobs.users(spark, golden), jobs.tasks(spark, golden)
    one, many = ParquetTarget(str(tmp_path / "one")), ParquetTarget(str(tmp_path / "many"))
    a = sorted(runs.run_all_session_tasks(acts, usrs, tsk, one, str(tmp_path / "w1")).collect())
    b = sorted(runs.run_all_session_tasks(acts, usrs, tsk, many, str(tmp_path / "w2"), chunk_size=1).collect())
    assert a == b
    assert sorted(read_task_rows(spark, SESSION_AGGR_STAT, one).collect()) == \
        sorted(read_task_rows(spark, SESSION_AGGR_STAT, many).collect())


def test_changed_conditions_are_computed_anew_and_a_failure_keeps_earlier_rows(spark, golden, tmp_path, monkeypatch):
    from visitflow.plans import runs
    from visitflow.sinks.results import SESSION_AGGR_STAT, TOP10_SESSION, ParquetTarget, read_task_rows

    acts, usrs, tsk = jobs.actions(spark, golden), jobs.users(spark, golden), jobs.tasks(spark, golden)
    target = ParquetTarget(str(tmp_path / "results"))

    def counts(tasks, work):
        rows = runs.run_all_session_tasks(acts, usrs, tasks, target, str(tmp_path / work)).collect()
        return {r.task_id: r.session_count for r in rows if r.status == "done"}

    assert counts(tsk, "w1") == {2: 4, 5: 0}
    none_match = tsk.withColumn("task_param", F.regexp_replace("task_param", r"^\{", '{"keywords": ["no such word"], '))
    assert counts(none_match, "w2")[2] == 0
    counts(tsk, "w3")
    original = runs.result_frame

    def failing(batch, table):  # made-up failure for the test
        if table == TOP10_SESSION:
            raise RuntimeError("made-up failure for the test")
        return original(batch, table)

    monkeypatch.setattr(runs, "result_frame", failing)
    with pytest.raises(RuntimeError):
        runs.run_session_task(acts, usrs, jobs.spec(spark, golden, 2), target, str(tmp_path / "w4"))
    assert [r.session_count for r in read_task_rows(spark, SESSION_AGGR_STAT, target, [2]).collect()] == [4]


def test_frames_stay_valid_when_other_jobs_run(spark, golden):
    stats = jobs.session_stats_all_tasks(spark, golden)
    report = jobs.top_categories_report(spark, golden)
    top, again = jobs.top_categories_all_tasks(spark, golden), jobs.top_categories_report(spark, golden)
    assert {r.task_id for r in stats.collect()} >= {r.task_id for r in top.collect()}
    assert sorted(report.collect()) == sorted(again.collect())


def test_a_stop_at_any_table_leaves_all_earlier_rows(spark, golden, tmp_path, monkeypatch):
    from visitflow.plans import runs
    from visitflow.sinks.results import RESULT_TABLES, ParquetTarget, read_task_rows

    acts, usrs, spec = jobs.actions(spark, golden), jobs.users(spark, golden), jobs.spec(spark, golden, 2)
    target = ParquetTarget(str(tmp_path / "results"))
    rows = lambda: {t: sorted(map(repr, read_task_rows(spark, t, target, [2]).collect())) for t in RESULT_TABLES}
    runs.run_session_task(acts, usrs, spec, target, str(tmp_path / "first"))
    before, write, record = rows(), runs.materialize, runs.record_runs
    assert all(before.values())
    for stop in [*RESULT_TABLES, "record"]:  # made-up failures while each table, and at last the run, is written
        def failing(df, path, stop=stop):
            written = write(df, path)
            if f"/{stop}/" in path:
                raise RuntimeError("made-up failure for the test")
            return written

        def unrecorded(*args, stop=stop):
            if stop == "record":
                raise RuntimeError("made-up failure for the test")
            record(*args)

        monkeypatch.setattr(runs, "materialize", failing)
        monkeypatch.setattr(runs, "record_runs", unrecorded)
        with pytest.raises(RuntimeError):
            runs.run_session_task(acts.where("false"), usrs, spec, target, str(tmp_path / f"stop-{stop}"))
        assert rows() == before
    monkeypatch.setattr(runs, "materialize", write)
    monkeypatch.setattr(runs, "record_runs", record)
    runs.run_session_task(acts.where("false"), usrs, spec, target, str(tmp_path / "last"))
    assert {t: len(r) for t, r in rows().items()} == {t: int(t == "session_aggr_stat") for t in RESULT_TABLES}
