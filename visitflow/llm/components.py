"""Connected components of a link table, computed as rounds of joins.

Each round points every node at the smallest neighbour it knows (first over larger
neighbours, then over smaller ones), until all links are stars around the smallest
node of their component. Rounds grow with the logarithm of the number of nodes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.tables import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Per node ``a`` its smallest ``b``. Stored, so that the join with it can split a node with very many links."""
    return stored(links.groupBy("a").agg(F.min("b").alias("m")), "component-minima")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node that has a link.

    ``links`` has long columns ``a`` and ``b``; direction, repeated links and links of a
    node to itself do not matter; links with a null end are ignored.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "component-links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(_smallest_neighbour(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        larger = stored(larger, "component-links")
        lowest = _smallest_neighbour(larger)
        smaller = (larger.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .unionByName(lowest.select("a", F.col("m").alias("b"))).distinct())
        links = stored(smaller, "component-links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
        state = now


def join_groups(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the groups of linked members in place; a group's label is its smallest member's index."""
    while len(left):
        a, b = labels[left], labels[right]
        open_links = a != b
        if not open_links.any():
            return
        left, right, a, b = left[open_links], right[open_links], a[open_links], b[open_links]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, higher := labels[labels]):
            labels[:] = higher
