"""Larger inputs get more tasks, not larger ones."""

from visitflow import session
from visitflow.operators.keywords import keyword_corrections
from visitflow.plans.materialize import materialize_log


def test_stored_results_of_the_log_come_from_small_tasks(spark, tmp_path, monkeypatch):
    key = "spark.sql.files.maxPartitionBytes"
    monkeypatch.setitem(session.TASK_BYTES, key, 1000)
    spark.range(4000).repartition(80).write.parquet(f"{tmp_path}/log")
    before = spark.conf.get(key)
    stored = materialize_log(spark.read.parquet(f"{tmp_path}/log"), f"{tmp_path}/stored")
    assert len(stored.inputFiles()) == 80 and stored.count() == 4000
    assert spark.conf.get(key) == before


def test_smaller_sizes_of_the_session_stay(spark):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "5m")
    try:
        with session.small_tasks(spark):
            assert spark.conf.get(key) == "5m"
        assert spark.conf.get(key) == "5m"
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def test_shortened_keywords_are_sorted_once(spark):
    searches = spark.createDataFrame([("tea",), ("tea",), ("tee",), ("Tea",), ("coffee",)], "search_keyword string")
    found = keyword_corrections(searches)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert sum("Sort [rest" in line for line in plan.splitlines()) == 1
    assert {r.keyword: r.suggestion for r in found.collect()} == {"tee": "tea", "Tea": "tea"}
