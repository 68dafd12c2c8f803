"""Pack tokenized documents into fixed-length training sequences with little padding.

Only the histogram of piece lengths is packed on the driver: it has one entry per
possible length, whatever the size of the corpus. Lengths are placed longest first,
each into the pack with the fewest tokens that has room, and a pattern (a mix of
lengths) carries the number of packs that follow it. Each piece then finds its place
by its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.encoding import WORD_VOCABULARY, vocabulary_path, word_encoder
from visitflow.llm.tables import read_table, running_totals, stored

SEQUENCE_TOKENS = 2048
END_ID = 1

_PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, ids_crc32 bigint, doc_tokens bigint, "
           "part int, rank bigint")
_SLOTS = "length bigint, from_rank bigint, to_rank bigint, copies bigint, first_sequence bigint, first_offset bigint"


def cut_into_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, plain_specials: bool = False) -> DataFrame:
    """Encode every text, append the end id and cut the ids into pieces of at most ``size``.

    ``rank`` numbers the pieces of one length within one task, ``part`` names the task.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = word_encoder(vocabulary, False, plain_specials), TaskContext.get().partitionId()
        end, seen = np.array([END_ID], dtype="<u4").tobytes(), defaultdict(int)
        for batch in batches:
            for at in range(0, len(batch), 2000):
                rows, some = [], batch[at:at + 2000]
                for doc, ids in zip(some["doc_id"].tolist(), encoder.encode(some["text"].tolist())):
                    ids += end
                    n = len(ids) // 4
                    for start in range(0, n, size):
                        piece = ids[4 * start:4 * (start + size)]
                        length = len(piece) // 4
                        rows.append((doc, start, length, piece, zlib.crc32(piece), n, part, seen[length]))
                        seen[length] += 1
                out = pd.DataFrame(rows, columns=[c.split()[0] for c in _PIECES.split(", ")])
                yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, _PIECES)


def pack_histogram(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, list[tuple[int, int]]]]:
    """Shortest-pack-first patterns: (number of packs, [(length, copies), ...]) for a length histogram."""
    open_packs: dict[int, list[tuple[int, tuple]]] = defaultdict(list)  # by free room
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, packs in open_packs.items() if r >= length and packs), default=None)
            if room is None:
                # New packs only as needed: they take further copies of this length later on.
                per_pack = size // length
                count, copies = (left // per_pack, per_pack) if left >= per_pack else (1, left)
                open_packs[size - copies * length].append((count, ((length, copies),)))
                left -= count * copies
                continue
            count, pattern = open_packs[room].pop()
            used = min(count, left)
            if used < count:
                open_packs[room].append((count - used, pattern))
            *rest, (last, copies) = pattern
            grown = (*rest, (last, copies + 1)) if last == length else (*pattern, (length, 1))
            open_packs[room - length].append((used, grown))
            left -= used
    return [(count, list(pattern)) for packs in open_packs.values() for count, pattern in packs]


def pattern_slots(patterns: list[tuple[int, list[tuple[int, int]]]]) -> list[tuple[int, ...]]:
    """Which ranks of each length go to which sequences and offsets."""
    taken: dict[int, int] = defaultdict(int)
    slots, sequence = [], 0
    for count, pattern in patterns:
        offset = 0
        for length, copies in pattern:
            first = taken[length]
            taken[length] += count * copies
            slots.append((length, first, taken[length], copies, sequence, offset))
            offset += length * copies
        sequence += count
    return slots


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, plain_specials: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset`` and ``padded_length`` (the sequence's length in a batch:
    ``size``, or the tokens it holds where that is a power of two).

    With ``plain_specials`` no text can produce a special token, even if it spells one.
    A null text counts as empty and yields its end id alone; repeated rows are packed as
    often as they occur; a null ``doc_id`` is kept; an empty table gives an empty result.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    pieces = stored(cut_into_pieces(docs, vocabulary, size, plain_specials), "packing")
    counts = stored(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "packing-counts")
    # At most ``size`` rows, one per length.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    patterns = pack_histogram(histogram, size)
    # A few thousand rows: every length splits at most one group of equal packs.
    slots = spark.createDataFrame(pattern_slots(patterns), _SLOTS)
    offsets = running_totals(counts, "part", "n", "earlier", "length")
    sizes, first = [], 0
    for count, pattern in patterns:
        used = sum(length * copies for length, copies in pattern)
        sizes.append((first, used if used & (used - 1) == 0 else size))
        first += count
    padded = spark.createDataFrame(sizes, "first_sequence bigint, padded_length int")
    slots = slots.join(padded, "first_sequence")
    placed = pieces.join(offsets, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    within = F.col("rank") - F.col("s.from_rank")
    return (placed.alias("p").join(F.broadcast(slots.alias("s")), (F.col("p.length") == F.col("s.length"))
                                   & (F.col("rank") >= F.col("s.from_rank")) & (F.col("rank") < F.col("s.to_rank")))
            .select("doc_id", "start", "p.length", "ids", "ids_crc32", "doc_tokens",
                    (F.col("first_sequence") + F.floor(within / F.col("copies"))).alias("sequence_id"),
                    (F.col("first_offset") + within % F.col("copies") * F.col("p.length")).alias("offset"),
                    "padded_length"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path(WORD_VOCABULARY)).drop("ids")
