"""Find benchmark items that leaked into documents, allowing for small edits.

An item may differ from its copy by a share of its length. It is cut into one piece
more than the edits allowed, so a copy holds at least one piece unchanged. One scan of
the text finds all pieces of all items; around each hit the edit distance to the whole
item is computed with one bit-vector step per character. Items too short to tell an edited
copy from ordinary prose are found exactly, as whole words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.tables import read_table

# Edits allowed per character of an item.
EDIT_SHARE = 0.08
# Shorter items must occur unchanged, with no letter or digit beside them.
LEAST_EDITED = 20
# Characters of items searched for in one pass over the documents.
BLOCK_CHARACTERS = 2_000_000

_MATCHES = "doc_id bigint, item_id bigint, edits int, start bigint, end bigint"


def normalized(text: str | None) -> str:
    """Lower case, with single spaces: the form in which texts are compared."""
    return " ".join((text or "").lower().split())


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``item`` and any part of ``text``, and where that part ends (first such)."""
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        where[c] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = full, 0, len(item)
    best = (edits, 0)
    for at, c in enumerate(text, 1):
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        more, fewer = down | (full & ~(diagonal | up)), up & diagonal
        if more & last:
            edits += 1
        elif fewer & last:
            edits -= 1
        more, fewer = more << 1 & full, fewer << 1 & full
        up, down = fewer | (full & ~((same | down) | more)), more & (same | down)
        if edits < best[0]:
            best = (edits, at)
    return best


def _budget(item: str, share: float) -> int:
    return int(len(item) * share) if len(item) >= LEAST_EDITED else 0


def _whole_words(text: str, start: int, end: int) -> bool:
    """Whether text[start:end] cuts no word in two."""
    inside = lambda at: 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()
    return not inside(start) and not inside(end)


def item_search(items: list[tuple[int, str]], share: float) -> Callable[[str], list[tuple[int, int, int, int]]]:
    """A function that lists (item id, edits, start, end) for the items a normalized text holds."""
    pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for number, (_, item) in enumerate(items):
        budget = _budget(item, share)
        cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
        for start, stop in zip(cuts, cuts[1:]):
            pieces[item[start:stop]].append((number, stop - 1))
    automaton = ahocorasick.Automaton()
    for piece, places in pieces.items():
        automaton.add_word(piece, places)
    automaton.make_automaton()

    def search(text: str) -> list[tuple[int, int, int, int]]:
        starts: dict[int, set[int]] = defaultdict(set)
        for end, places in automaton.iter(text):
            for number, inside in places:
                starts[number].add(end - inside)
        found = []
        for number, begins in starts.items():
            name, item = items[number]
            if len(item) < LEAST_EDITED:
                whole = [b for b in begins if _whole_words(text, b, b + len(item))]
                if whole:
                    found.append((name, 0, min(whole), min(whole) + len(item)))
                continue
            budget, windows = _budget(item, share), []
            for begin in sorted(begins):  # hits of one copy imply nearly the same start
                low, high = max(0, begin - budget), begin + len(item) + budget
                if windows and low <= windows[-1][1] and begin - windows[-1][2] <= budget:
                    windows[-1][1:] = [high, begin]
                else:
                    windows.append([low, high, begin])
            best = min((best_match(item, text[low:high]) + (low,) for low, high, _ in windows))
            if best[0] <= budget:
                end = best[2] + best[1]
                back = best_match(item[::-1], text[max(0, end - len(item) - budget):end][::-1])
                found.append((name, best[0], end - back[1], end))
        return found

    return search if pieces else lambda text: []


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Normalized items in blocks of bounded size."""
    block, characters = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        item = normalized(row["text"])
        if not any(c.isalnum() for c in item):
            continue
        block.append((row["item_id"], item))
        characters += len(item)
        if characters >= BLOCK_CHARACTERS:
            yield block
            block, characters = [], 0
    yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, share: float = EDIT_SHARE) -> DataFrame:
    """One row per document and benchmark item it holds: ``edits`` and the best place.

    ``start`` and ``end`` count characters of the document in lower case with single spaces.
    Items under 20 characters count only unchanged and as whole words. Null and empty texts
    hold nothing; items without a letter or digit are not searched for; repeated rows of either table repeat their matches; an empty table gives an
    empty result. Only ``doc_id``, ``item_id`` and ``text`` are read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = None
    for items in _item_blocks(benchmark):
        def matches(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            search = item_search(items, share)
            for batch in batches:
                rows = [(doc, *match) for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                        for match in search(normalized(text))]
                columns = list(zip(*rows)) or [[]] * 5
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=["doc_id", "item_id", "edits", "start", "end"])

        part = docs.mapInArrow(matches, _MATCHES)
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, share: float = EDIT_SHARE) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text holds no benchmark item."""
    for items in _item_blocks(benchmark):
        def clean(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            search = item_search(items, share)
            for batch in batches:
                yield batch.filter(pa.array([not search(normalized(t)) for t in batch["text"].to_pylist()], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
