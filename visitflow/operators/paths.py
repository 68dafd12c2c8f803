"""How sessions move between pages: frequent paths, and what each page adds to payments."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The pages of one site. Their transitions are solved as one dense system per task.
MOST_PAGES = 10_000
PAGES_PER_TASK = 256


def page_sequences(actions: DataFrame, sessions: int, min_share: float) -> DataFrame:
    """Per session, the pages of each second in order, as ``sequence``; only pages that enough sessions visit.

    A session has at most one entry per second, however many actions it has.
    """
    seen = actions.where("page_id IS NOT NULL").select("session_id", "action_time", "page_id").distinct()
    # At most (pages a session visits on average) / min_share pages.
    frequent = (seen.groupBy("page_id").agg(F.count_distinct("session_id").alias("n"))
                .where(F.col("n") / F.lit(sessions) >= min_share).select("page_id"))
    moments = (seen.join(F.broadcast(frequent), "page_id").groupBy("session_id", "action_time")
               .agg(F.collect_set("page_id").alias("pages")))
    return (moments.groupBy("session_id").agg(F.array_sort(F.collect_list(F.struct("action_time", "pages"))).alias("s"))
            .select(F.col("s.pages").alias("sequence")))


def frequent_page_paths(sequences: DataFrame, sessions: int, min_share: float) -> DataFrame:
    """Paths of two or more pages that at least ``min_share`` of all ``sessions`` follow, other pages between or not.

    ``sequences`` comes from :func:`page_sequences`; it is read several times.
    """
    known = sequences.count()
    schema = "path string, session_count bigint, session_share double"
    if not known:
        return sequences.sparkSession.createDataFrame([], schema)
    # Half a session below the bound: the exact comparison follows.
    support = max(0.0, (math.ceil(min_share * sessions * (1 - 1e-12)) - 0.5) / known)
    if support > 1:
        return sequences.sparkSession.createDataFrame([], schema)
    found = PrefixSpan(minSupport=support, maxPatternLength=1_000_000).findFrequentSequentialPatterns(sequences)
    # Patterns may hold several pages of one second; a path has one page at a time.
    path = F.col("sequence")
    return (found.where((F.size(path) > 1) & F.forall(path, lambda p: F.size(p) == 1))
            .select(F.array_join(F.flatten(path).cast("array<string>"), ",").alias("path"), F.col("freq").alias("session_count"),
                    (F.col("freq") / F.lit(sessions)).alias("session_share"))
            .where(F.col("session_share") >= min_share))


def page_transitions(actions: DataFrame) -> DataFrame:
    """How often sessions go from each page to which: ``page_id``, ``next_page_id``, ``paid``, ``steps``, ``starts``.

    A step is a page in a second; steps after a session's first payment are left out. A row
    without next page is where sessions end, ``paid`` or not. A session's steps are put in order
    hour by hour, and hours are linked by one row each, so a very long session is many small groups.
    """
    place = F.struct("action_time", "page_id")
    steps = (actions.where("page_id IS NOT NULL").groupBy("session_id", "action_time", "page_id")
             .agg(F.max(F.col("pay_category_ids").isNotNull()).alias("paid")))
    ends = steps.where("paid").groupBy("session_id").agg(F.min(place).alias("end"))
    steps = (steps.join(ends, "session_id", "left").where(F.col("end").isNull() | (place <= F.col("end")))
             .withColumn("hour", F.date_trunc("hour", "action_time")))
    within = Window.partitionBy("session_id", "hour").orderBy("action_time", "page_id")
    hours = steps.groupBy("session_id", "hour").agg(F.min(place).alias("first"))
    order = Window.partitionBy("session_id").orderBy("hour")  # a row per session and hour
    hours = hours.select("session_id", "hour", F.lead("first").over(order)["page_id"].alias("later"),
                         F.lag("hour").over(order).isNull().alias("opening"))
    return (steps.withColumn("next", F.lead("page_id").over(within)).withColumn("turn", F.row_number().over(within))
            .join(hours, ["session_id", "hour"])
            .groupBy("page_id", F.when(~F.col("paid"), F.coalesce("next", "later")).alias("next_page_id"), "paid")
            .agg(F.count(F.lit(1)).alias("steps"), F.count_if(F.col("opening") & (F.col("turn") == 1)).alias("starts")))


def page_contributions(transitions: DataFrame) -> DataFrame:
    """Per page: its steps, the chance that a session on it ends in payment, and its part in all payments.

    The part is what would be lost if sessions left on reaching the page: the chance to reach it
    times the chance to pay from there, over the chance to pay at all. ``transitions`` comes from
    :func:`page_transitions`; it has at most one row per two pages, whatever the size of the log.
    """
    schema = "page_id bigint, visit_count bigint, pay_chance double, contribution double"
    spark = transitions.sparkSession
    pages = transitions.select("page_id").distinct().count()
    if pages > MOST_PAGES:
        raise ValueError(f"{pages} pages; at most {MOST_PAGES} can be solved")
    rows = transitions.toPandas()
    ids, at = np.unique(rows["page_id"].to_numpy("i8"), return_inverse=True)
    counts, starts = rows["steps"].to_numpy(float), np.bincount(at, rows["starts"].to_numpy(float), len(ids))
    moves = rows["next_page_id"].notna().to_numpy()
    to = np.searchsorted(ids, rows["next_page_id"][moves].to_numpy("i8"))
    visits = np.bincount(at, counts, len(ids))
    paid = np.bincount(at, counts * rows["paid"].to_numpy(bool), len(ids)) / np.maximum(visits, 1)
    shares, origin = counts[moves] / visits[at[moves]], at[moves]

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system = np.eye(len(ids))
        np.subtract.at(system, (origin, to), shares)
        chance = np.linalg.solve(system, paid)
        begun = starts / starts.sum()
        expected = np.linalg.solve(system.T, begun)  # visits to each page per session
        whole = begun @ chance
        for batch in batches:
            for first in batch["id"] * PAGES_PER_TASK:
                some = np.arange(first, min(first + PAGES_PER_TASK, len(ids)))
                # Visits to a page from the first one on: they turn expected visits into the chance to reach it.
                again = np.linalg.solve(system, np.eye(len(ids))[:, some])[some, np.arange(len(some))]
                part = expected[some] / again * chance[some] / whole if whole > 0 else np.full(len(some), None)
                yield pd.DataFrame({"page_id": ids[some], "visit_count": visits[some].astype("i8"),
                                    "pay_chance": chance[some], "contribution": part})

    blocks = -(-len(ids) // PAGES_PER_TASK)
    return spark.range(0, blocks, 1, max(1, blocks)).mapInPandas(solved, schema)
