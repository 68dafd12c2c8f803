"""Compare the vocabulary of every source with that of its language and of the other sources.

Only terms in enough documents of a language count. They are found by iceberg refinement:
first short byte prefixes are counted by the documents that hold a term beginning with
them; only prefixes in enough documents are extended, to twice their length, until every
term left is complete. What a rare prefix leads to is never grouped or moved again.

Documents are counted in tasks, each document in one task. So the counts of a prefix or term
just add up, and tasks send one row per term and source instead of one per occurrence.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.llm.tables import read_table, stored
from visitflow.session import work_dir

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
# Bytes of the shortest prefix.
FIRST_PREFIX = 6
# Counters that a task holds before it passes them on.
HELD_TERMS = 1_500_000
# Sources whose distances to all others a task holds at once.
SOURCE_BLOCK = 256

# Bytes of ASCII letters in lower case, other ASCII as spaces, and the rest as it is.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_COUNTED = "level int, whole boolean, lang string, source string, prefix binary, documents bigint, occurrences bigint"


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters and non-ASCII characters, A-Z in lower case, as UTF-8."""
    return (text or "").encode().translate(_FOLD).split()


def count_prefixes(docs: DataFrame) -> DataFrame:
    """Per task: documents and occurrences of each term by ``lang`` and ``source``, documents of each prefix by ``lang``.

    ``level`` is the number of doublings of the shortest prefix that hold the term or make the prefix.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        occurrences, documents, prefixes = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)

        def frame(lang: str, source: str | None, level: int | None, found: Counter, times: Counter) -> Iterator[pd.DataFrame]:
            terms = list(found)
            for at in range(0, len(terms), 100_000):
                some = terms[at:at + 100_000]
                if level is None:
                    sizes = np.fromiter(map(len, some), "i8", len(some))
                    levels = np.ceil(np.log2(np.maximum(sizes / FIRST_PREFIX, 1))).astype("i4")
                else:
                    levels = level
                yield pd.DataFrame({"level": levels, "whole": level is None, "lang": lang, "source": source, "prefix": some,
                                    "documents": [found[t] for t in some], "occurrences": [times[t] for t in some]})

        def flush() -> Iterator[pd.DataFrame]:
            for (lang, source), found in documents.items():
                yield from frame(lang, source, None, found, occurrences[lang, source])
            for (lang, level), found in prefixes.items():
                yield from frame(lang, None, level, found, Counter())
            for held in (occurrences, documents, prefixes):
                held.clear()

        for batch in batches:
            for i, (lang, source, text) in enumerate(zip(batch["lang"], batch["source"], batch["text"])):
                if i % 500 == 0 and sum(map(len, documents.values())) > HELD_TERMS:
                    yield from flush()
                terms = terms_of(text)
                left = set(terms)
                occurrences[lang, source].update(terms)
                documents[lang, source].update(left)
                level, width = 0, FIRST_PREFIX
                while left := [t for t in left if len(t) > width]:
                    prefixes[lang, level].update({t[:width] for t in left})
                    level, width = level + 1, 2 * width
        yield from flush()

    return docs.select("lang", "source", "text").mapInPandas(counted, _COUNTED)


def frequent_terms(counted: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Terms in at least ``least`` documents of their language, with occurrences by source.

    Returns ``lang``, ``term`` and ``sources``, an array of (source, occurrences).
    """
    kept, alive, level = [], None, 0
    while alive is None or not alive.isEmpty():
        rows = counted.where(F.col("level") == level)
        if alive is not None:
            width = F.lit(FIRST_PREFIX << level - 1)
            rows = rows.withColumn("parent", F.substring("prefix", F.lit(1), width)).join(alive, ["lang", "parent"], "left_semi")
        # Tasks have counted already: one shuffle brings their counts together for both sums.
        sums = (rows.repartition("lang", "prefix").groupBy("lang", "prefix", "whole", "source")
                .agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
                .groupBy("lang", "prefix", "whole")
                .agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "occurrences")).alias("sources"))
                .where(F.col("documents") >= least))
        sums = stored(sums, "terms-level")
        kept.append(sums.where("whole").select("lang", F.col("prefix").alias("term"), "sources"))
        alive = sums.where("NOT whole").select("lang", F.col("prefix").alias("parent"))
        level += 1
    found = kept[0]
    for more in kept[1:]:
        found = found.unionByName(more)
    return found


def _share(count: str, total: str, terms: str) -> str:
    """1 + floor(10^9 (count + 1) / (total + terms)), exact at any size."""
    large = f"cast(1000000000 * cast({count} + 1 AS decimal(20,0)) AS decimal(38,0)) div cast({total} + {terms} AS decimal(20,0))"
    # Up to nine billion occurrences the product fits a long, which is much faster to divide.
    return f"1 + if({count} < 9000000000, 1000000000 * ({count} + 1) div ({total} + {terms}), {large})"


def _distances(terms: DataFrame) -> DataFrame:
    """``lang``, ``number``, ``other`` and ``value`` summed over ``terms``.

    ``terms`` has per term its shares as arrays ``numbers`` and ``shares``, and ``rest``: the
    share that each source of the language gives to a term it lacks.
    """

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lang, block, sums = None, None, None

        def finish() -> pd.DataFrame:
            a, b = np.indices(sums.shape).reshape(2, -1)
            return pd.DataFrame({"lang": lang, "number": a + block * SOURCE_BLOCK, "other": b, "value": sums.ravel()})

        for batch in batches:
            for (name, part), rows in batch.groupby(["lang", "block"], sort=False):
                rest = rows["rest"].iloc[0]
                first, last = part * SOURCE_BLOCK, min((part + 1) * SOURCE_BLOCK, len(rest))
                if (name, part) != (lang, block):
                    if sums is not None:
                        yield finish()
                    lang, block, sums = name, part, np.zeros((last - first, len(rest)), "i8")
                at_once = max(1, (1 << 21) // len(rest))
                for at in range(0, len(rows), at_once):
                    some = rows.iloc[at:at + at_once]
                    shares = np.tile(rest, (len(some), 1))
                    which = np.repeat(np.arange(len(some)), [len(n) for n in some["numbers"]])
                    shares[which, np.concatenate(some["numbers"].to_numpy())] = np.concatenate(some["shares"].to_numpy())
                    for a in range(first, last):
                        apart = shares[:, a:a + 1] - shares
                        sums[a - first] += (apart * apart // shares).sum(axis=0)
        if sums is not None:
            yield finish()

    return terms.mapInPandas(summed, "lang string, number int, other int, value bigint")


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far the words of each source are from those of its language and of its other sources.

    A share is a term's smoothed part of all kept terms' occurrences, in billionths. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has each
    other source with the squared differences of all terms' shares over the other's share.
    Part ``term`` has up to ``top`` terms that the source uses more than its language does.
    Null texts, languages and sources count as empty strings; repeated rows count each;
    sources without a term take part with equal shares; an empty table gives an empty result.
    Columns other than ``lang``, ``source`` and ``text`` are ignored.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # In a folder per level: each level reads its own rows only.
    path = work_dir(docs.sparkSession, "terms-counted")
    count_prefixes(docs).write.partitionBy("level").parquet(path)
    counted = docs.sparkSession.read.schema(_COUNTED).parquet(path)
    terms = stored(frequent_terms(counted, least), "terms-kept")
    totals = terms.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.occurrences").alias("total"))
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    # One row per source of a language, numbered by name.
    groups = stored(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"),
                (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("number")), "terms-groups")
    # One row per language: what its sources give to a term they lack, and each source's number and total by name.
    rest = F.expr(_share("0L", "total", "terms"))
    langs = stored(groups.where("terms > 0").groupBy("lang").agg(
        F.sum("total").alias("lang_total"), F.max("terms").alias("terms"),
        F.array_sort(F.collect_list(F.struct("number", rest.alias("share")))).alias("rest"),
        F.map_from_entries(F.collect_list(F.struct("source", F.struct("number", "total")))).alias("known")), "terms-languages")
    share = _share("s.occurrences", "known[s.source].total", "terms")
    shares = stored(terms.join(langs, "lang").select(
        "lang", "term", F.expr(_share("aggregate(sources, 0L, (n, s) -> n + s.occurrences)", "lang_total", "terms")).alias("usual"),
        F.expr(f"transform(sources, s -> struct(s.source, known[s.source].number, {share} AS share))").alias("found")),
        "terms-shares")
    rests = langs.select("lang", F.col("rest.share").alias("rest"))
    last = F.floor((F.size("rest") - 1) / SOURCE_BLOCK).cast("int")
    distances = (_distances(
        shares.join(rests, "lang").select("lang", F.col("found.number").alias("numbers"), F.col("found.share").alias("shares"),
                                          "rest", F.explode(F.sequence(F.lit(0), last)).alias("block"))
        .sortWithinPartitions("lang", "block"))
        .groupBy("lang", "number", "other").agg(F.sum("value").alias("value")))
    # The result has a row for every two sources of a language.
    a, b = groups.alias("a"), groups.alias("b")
    pairs = (a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.number") != F.col("b.number")))
             .select("a.lang", "a.source", F.col("b.source").alias("item"), F.col("a.number"), F.col("b.number").alias("other"))
             .join(distances, ["lang", "number", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    ordered = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(ordered))
    leading = (shares.select("lang", "usual", "term", F.explode("found").alias("s")).where("s.share > usual")
               .select("lang", "s.source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                       F.expr("(s.share - usual) * (s.share - usual) div usual").alias("value"))
               .withColumn("rank", F.row_number().over(ordered)).where(F.col("rank") <= top))
    return pairs.unionByName(leading)


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of all documents, and the terms that set each apart."""
    return source_divergence(read_table(spark, data_dir, "documents"))
