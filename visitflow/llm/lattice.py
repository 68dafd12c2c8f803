"""Link near-duplicate embeddings through cells of the E8 lattice.

Each table projects a vector to eight random directions and rounds the result to the
nearest point of E8, the densest lattice in eight dimensions. Vectors that share a
cell, or one of the neighbouring cells probed, are compared by exact cosine.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.components import connected_components, join_groups
from visitflow.llm.tables import read_table, stored

LEAST_COSINE = 0.98
TABLES = 4
PROBES = 3
# Cell size: unit vectors are stretched by this before rounding.
STRETCH = 8.0
# Vectors of one cell compared in one task; larger cells are cut into pairs of blocks.
BLOCK_VECTORS = 4096


def _minimal_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8: steps to the neighbouring cells."""
    pairs = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in itertools.combinations(range(8), 2)
             for a in (1, -1) for b in (1, -1)]
    halves = [s for s in itertools.product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array([*pairs, *halves])


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """Nearest E8 point of each row: whole or half numbers throughout, with an even sum."""
    best = None
    for shift in (0.0, 0.5):
        rounded = np.rint(points - shift)
        error = points - shift - rounded
        # An odd sum is mended where rounding the other way costs least.
        odd = np.flatnonzero(rounded.sum(axis=1) % 2)
        worst = np.abs(error[odd]).argmax(axis=1)
        rounded[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
        rounded += shift
        distance = ((points - rounded) ** 2).sum(axis=1)
        best = (rounded, distance) if best is None else (
            np.where((distance < best[1])[:, None], rounded, best[0]), np.minimum(distance, best[1]))
    return best[0]


def lattice_cells(units: np.ndarray, tables: int = TABLES, probes: int = PROBES, seed: int = 0) -> np.ndarray:
    """Hashes of the cells of unit vectors: ``probes`` per table, the own cell first."""
    rng, steps = np.random.default_rng([seed, units.shape[1]]), _minimal_vectors()
    cells = np.empty((len(units), tables * probes), np.int64)
    for table in range(tables):
        directions = rng.normal(size=(units.shape[1], 8))
        points = units @ directions * (STRETCH / units.shape[1] ** 0.5) + rng.uniform(0, 2, 8)
        mix = rng.integers(-1 << 62, 1 << 62, 8) | 1
        own = nearest_lattice_point(points)
        # The neighbours whose centres are nearest lie most nearly in the direction of the rest.
        near = np.argpartition((own - points) @ steps.T, probes - 1, axis=1)[:, :probes - 1]
        for probe, cell in enumerate([own, *[own + steps[near[:, i]] for i in range(probes - 1)]]):
            cells[:, table * probes + probe] = (np.rint(cell * 2).astype(np.int64) * mix).sum(axis=1)
    return cells


def link_vectors(units: np.ndarray, cells: np.ndarray, sides: np.ndarray, here: int, least: float
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Pairs with a cosine of at least ``least`` whose first common cell is ``here``.

    With two sides only pairs across them count.
    """
    left = np.flatnonzero(sides == 0)
    right = np.flatnonzero(sides == 1) if sides.any() else left
    found = []
    for at in range(0, len(left), 1024):
        some = left[at:at + 1024]
        a, b = np.nonzero(units[some] @ units[right].T >= least)
        a, b = some[a], right[b]
        a, b = (a, b) if right is not left else (a[a < b], b[a < b])
        for part in range(0, len(a), 100_000):
            i, j = a[part:part + 100_000], b[part:part + 100_000]
            common = (cells[i][:, :, None] == cells[j][:, None, :]).any(axis=2)
            found.append((i, j, np.where(common, cells[i], np.iinfo(np.int64).max).min(axis=1) == here))
    if not found:
        return left[:0], left[:0]
    i, j, first = (np.concatenate(x) for x in zip(*found))
    return i[first], j[first]


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Only vectors with the same non-null ``label`` are compared. A vector that is null, zero,
    or holds a null or non-finite component links with nothing, as do vectors of different
    length. Equal vectors are compared once and count as links of each other; ``component_id``
    is the smallest ``vec_id`` reachable; an empty table gives an empty result. Other columns
    are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    usable = (F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                                                    & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0))
    rows = stored(rows.withColumn("vector", F.when(usable, F.col("embedding"))).drop("embedding"), "vectors")
    distinct = stored(rows.where("vector IS NOT NULL").groupBy("label", "vector")
                      .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors-distinct")
    prepared = "node long, copies long, unit binary, cells binary, cell array<long>"

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, _), same in batch.groupby(["label", batch["vector"].str.len()]):
                units = np.stack(same["vector"].to_numpy())
                units /= np.abs(units).max(axis=1, keepdims=True)  # lest squares overflow
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                # Labels and lengths have cells of their own.
                own = hash_label(label) ^ units.shape[1]
                cells = lattice_cells(units) ^ own
                yield pd.DataFrame({"node": same["node"], "copies": same["copies"], "unit": [u.tobytes() for u in units],
                                    "cells": [c.tobytes() for c in cells], "cell": [np.unique(c) for c in cells]})

    prepared = stored(distinct.mapInPandas(prepare, prepared), "vectors-prepared")
    members = stored(prepared.select("node", F.explode("cell").alias("cell")), "vectors-cells")
    sizes = stored(members.groupBy("cell").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "vectors-sizes")
    blocks = F.ceil(F.col("size") / BLOCK_VECTORS).cast("int")
    shared = (members.join(sizes, "cell").withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select("node", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                      (F.col("own") > F.col("other")).cast("int").alias("side")))
    compared = shared.join(prepared.drop("cell"), "node")

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in itertools.chain(batches, [None]):
            rows = pd.concat([x for x in (held, batch) if x is not None])
            if not len(rows):
                return
            keys = rows[["cell", "low", "high"]].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
            stops = [*starts[1:], len(rows)]
            held = None if batch is None else rows[starts[-1]:]  # may go on in the next batch
            out = []
            for start, stop in list(zip(starts, stops))[:None if batch is None else -1]:
                group = rows[start:stop]
                if len(group) == 1:
                    continue
                # Lengths differ only if hashes collide.
                units = group["unit"].to_numpy()
                if len({len(u) for u in units}) > 1:
                    raise ValueError("cells of vectors of different length collide")
                i, j = link_vectors(np.frombuffer(b"".join(units), "f8").reshape(len(group), -1),
                                    np.frombuffer(b"".join(group["cells"]), "i8").reshape(len(group), -1),
                                    group["side"].to_numpy(), group["cell"].iloc[0], least)
                if len(i):
                    labels, copies = np.arange(len(group)), group["copies"].to_numpy()
                    join_groups(labels, i, j)
                    n = np.bincount(i, copies[j], len(group)) + np.bincount(j, copies[i], len(group))
                    nodes, linked = group["node"].to_numpy(), n > 0
                    out.append(pd.DataFrame({"a": nodes[linked], "b": nodes[labels[linked]], "n": n[linked].astype("i8")}))
            if out:
                yield pd.concat(out)

    found = stored(compared.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
                   .mapInPandas(links, "a long, b long, n long"), "vectors-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    result = stored(distinct.join(counts, "node", "left").join(connected_components(found), "node", "left")
                    .select("label", "vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                            F.coalesce("component", "node").alias("component_id")), "vectors-groups")
    component = F.coalesce("component_id", "vec_id")
    return (rows.join(result, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (F.col("vec_id") == component).alias("kept")))


def hash_label(label: object) -> int:
    """A label's 62-bit hash, the same in every process."""
    import xxhash

    return xxhash.xxh64_intdigest(str(label).encode()) >> 2


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
