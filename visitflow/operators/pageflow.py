"""Page conversion: how many sessions go on from each page of a flow to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.functions.validation import INTEGER_PATTERN
from visitflow.plans.materialize import materialize_log
from visitflow.sources.tasks import PARAM_TYPE


def page_flows(tasks: DataFrame) -> DataFrame:
    """The pages of each task's flow in order: ``task_id``, ``position`` from 0, ``page_id``."""
    params = F.from_json("task_param", PARAM_TYPE, {"allowSingleQuotes": "true"})
    pages = F.expr("filter(transform(filter(transform(flatten(transform(array_compact(try_element_at(params, 'pageFlow')), "
                   "v -> split(v, ','))), p -> trim(p)), "
                   f"p -> p rlike '{INTEGER_PATTERN}'), p -> try_cast(p AS BIGINT)), v -> v IS NOT NULL)")
    return (tasks.select("task_id", params.alias("params"))
            .select("task_id", F.posexplode(pages).alias("position", "page_id")))


def page_conversion_rates(visits: DataFrame, flows: DataFrame, work: str) -> DataFrame:
    """Sessions reaching each page of a flow after the one before it, and the share that goes on.

    ``visits`` has ``task_id``, ``session_id``, ``page_id`` and ``action_time`` of the sessions
    each task keeps. A session reaches a page at its earliest visit later than when it reached
    the page before. Each position is one join of the sessions that came so far, stored under
    ``work``, so the number of jobs is the length of the longest flow.
    """
    length = (flows.agg(F.max("position")).first()[0] or 0) + 1
    counts = reached = None
    for position in range(length):
        page = flows.where(F.col("position") == position).select("task_id", "page_id")
        here = visits.join(page, ["task_id", "page_id"])
        if reached is not None:
            here = here.join(reached, ["task_id", "session_id"]).where("action_time > reached_at")
        reached = materialize_log(here.groupBy("task_id", "session_id").agg(F.min("action_time").alias("reached_at")),
                                  f"{work}/reached-{position}")
        some = reached.groupBy("task_id").agg(F.count(F.lit(1)).alias("n")).withColumn("position", F.lit(position))
        counts = some if counts is None else counts.unionByName(some)
    pages = (flows.join(counts, ["task_id", "position"], "left")
             .select("task_id", "position", "page_id", F.coalesce("n", F.lit(0)).alias("n")))
    after = pages.select("task_id", (F.col("position") - 1).alias("position"), F.col("page_id").alias("to_page_id"),
                         F.col("n").alias("to_sessions"))
    return pages.join(after, ["task_id", "position"]).select(
        "task_id", (F.col("position") + 1).alias("step"), F.col("page_id").alias("from_page_id"), "to_page_id",
        F.col("n").alias("from_sessions"), "to_sessions",
        F.when(F.col("n") > 0, F.col("to_sessions") / F.col("n")).alias("conversion_rate"))
