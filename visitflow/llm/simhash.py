"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Links are found by joining a binary trie of the fingerprints with itself: pairs of
nodes descend together, count the bits in which they differ, and are dropped once the
count exceeds the limit. Two fingerprints within ``bits`` of each other agree on one of
``bits`` + 1 blocks of bits, so the trie is cut there: once per block, fingerprints
that agree on it share a task and descend through the remaining bits. That loses no
link and moves every distinct fingerprint ``bits`` + 1 times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.components import connected_components, join_groups
from visitflow.llm.tables import read_table, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Node pairs that a task descends with at once.
PAIRS_AT_ONCE = 1 << 20

# Eight one-byte counters per byte value: which of its bits are set.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8")[:, 0]


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    found = (text or "").encode().lower().split()  # on bytes: A-Z and ASCII white space only
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    first = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(found) - words + 1)
    stops = ends[words - 1:] if len(found) >= words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(first[:n].tolist(), stops.tolist())], dtype="<u8")
    counters = _BITS[hashes.view(np.uint8).reshape(n, 8)]
    # One-byte counters hold 255 shingles.
    blocks = np.add.reduceat(counters, np.arange(0, n, 255), axis=0).astype("<u8")
    counts = blocks.view(np.uint8).reshape(len(blocks), 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every row."""

    def fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, words) for t in batch["text"]], dtype="<u8").view("<i8")
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": values})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(fingerprints, "doc_id bigint, fingerprint bigint")


def _children(bits_before: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Where the leaves with a set bit begin in each node (a range of sorted leaves)."""
    return high - (bits_before[high] - bits_before[low])


def trie_join(keys: np.ndarray, roots: tuple[np.ndarray, np.ndarray], depth: int, limit: int,
              labels: np.ndarray) -> None:
    """Join each root node of sorted distinct ``keys`` with itself over the last ``depth`` bits.

    Leaves that differ in at most ``limit`` bits join groups in ``labels``.
    """
    ones = [np.concatenate([[0], np.cumsum((keys >> np.uint64(b)) & np.uint64(1), dtype=np.int64)]) for b in range(depth)]
    low, high = roots
    stack = [(depth - 1, np.stack([low, high, low, high, np.zeros_like(low)]))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        if bit < 0:
            join_groups(labels, pairs[0], pairs[2])
            continue
        a0, a2, b0, b2, apart = pairs
        a1, b1 = _children(ones[bit], a0, a2), _children(ones[bit], b0, b2)
        mixed = a0 != b0  # a node paired with itself has its two children as one mixed pair
        below = np.concatenate([np.stack([a0, a1, b0, b1, apart]), np.stack([a1, a2, b1, b2, apart]),
                                np.stack([a0, a1, b1, b2, apart + 1]),
                                np.stack([a1, a2, b0, b1, apart + 1])[:, mixed]], axis=1)
        alive = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= limit)
        alive &= (below[0] != below[2]) | (below[1] - below[0] > 1)
        if alive.any():
            stack.append((bit - 1, below[:, alive]))


def fingerprint_links(fingerprints: DataFrame, limit: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between nodes whose fingerprints differ in at most ``limit`` bits.

    ``fingerprints`` has one ``node`` per distinct ``fingerprint``. Each task returns links
    that connect what belongs together, not all pairs.
    """
    blocks = limit + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    # Each rotation brings one block to the front.
    rotated = F.array(*[F.struct(F.lit(i).alias("block"), F.expr(
        f"shiftleft(fingerprint, {edges[i]}) | shiftrightunsigned(fingerprint, {64 - edges[i]})" if i else "fingerprint")
        .alias("key")) for i in range(blocks)])
    widths = [edges[i + 1] - edges[i] for i in range(blocks)]
    width = F.element_at(F.array(*[F.lit(w) for w in widths]), F.col("block") + 1)
    rows = (fingerprints.select("node", F.explode(rotated).alias("r")).select("node", "r.*")
            .withColumn("front", F.call_function("shiftrightunsigned", F.col("key"), F.lit(64) - width)))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def joined(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
            for block, some in rows.groupby("block", sort=True):
                keys, nodes = some["key"].to_numpy().view(np.uint64), some["node"].to_numpy()
                order = np.argsort(keys)
                keys, nodes = keys[order], nodes[order]
                depth = 64 - widths[block]
                starts = np.flatnonzero(np.concatenate([[True], np.diff(keys >> np.uint64(depth)) != 0]))
                stops = np.append(starts[1:], len(keys))
                several = stops - starts > 1
                labels = np.arange(len(keys))
                trie_join(keys, (starts[several], stops[several]), depth, limit, labels)
                linked = labels != np.arange(len(keys))
                yield pd.DataFrame({"a": nodes[linked], "b": nodes[labels[linked]]})

        for batch in batches:
            # Rows come sorted: the last front may go on in the next batch.
            last = (batch["block"] == batch["block"].iloc[-1]) & (batch["front"] == batch["front"].iloc[-1])
            if last.all() and held and held[-1]["front"].iloc[-1] == batch["front"].iloc[-1]:
                held.append(batch)
                continue
            yield from joined(pd.concat([*held, batch[~last]]))
            held = [batch[last]]
        if held:
            yield from joined(pd.concat(held))

    return (rows.repartition("block", "front").sortWithinPartitions("block", "front")
            .mapInPandas(links, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, limit: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row.

    The component is the smallest ``doc_id`` reachable over links of at most ``limit``
    differing bits. Texts without words, null ones included, have fingerprint 0 and link
    like any other; repeated rows share their component; a null ``doc_id`` joins its
    fingerprint's component (null if all are null); an empty table gives an empty result.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    marked = stored(with_fingerprints(docs, words), "simhash")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash-distinct")
    groups = connected_components(fingerprint_links(distinct.where("node IS NOT NULL"), limit))
    component = stored(distinct.join(groups, "node", "left")
                       .select("fingerprint", F.coalesce("component", "node").alias("component_id")), "simhash-groups")
    return marked.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
