"""A Merkle manifest: one root hash for a corpus, and a proof of membership for every row.

Each row is hashed to a leaf. Leaves of one language, in the order of their ids, are hashed
together eight at a time until one hash is left, and the languages' hashes in turn give the
root. A row's proof is the list of hashes beside its own on the way up; with it, the row
alone is enough to check that nothing in it changed.

Proofs are gathered by pointer jumping: every node knows the hashes beside it and its
parent. Each round joins the nodes with themselves, appends the ancestor's hashes and
takes over its pointer, so that the distance covered doubles. Only every run of eight
leaves takes part, not every leaf: leaves of a run share all hashes further up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.tables import numbered, read_table, stored

FAN = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_STEPS = "array<struct<before: string, after: string>>"


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of the values, each written as its length in bytes and itself, or as ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the hashes beside it lead to."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def proof_hash(proof: Column) -> Column:
    """SHA-256 of all hashes of a proof in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _beside(hashes: str, i: Column) -> Column:
    """The hashes before and after number ``i`` (from 0) of a run."""
    return F.struct(F.array_join(F.slice(hashes, 1, i), "").alias("before"),
                    F.array_join(F.slice(hashes, i + 2, F.lit(FAN)), "").alias("after"))


def _trees(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash the nodes of each tree together until one is left.

    ``nodes`` has ``tree``, ``level``, ``place`` (from 0, gapless), ``size`` (nodes of the tree
    at this level) and ``hash``. Returns the top nodes and a link from every other node to its
    parent: ``node``, ``parent`` (tree, level, place) and ``steps`` with the hashes beside it.
    """
    node = lambda level, place: F.struct("tree", level.alias("level"), place.alias("place"))
    tops, links = nodes.where("size = 1"), None
    nodes = nodes.where("size > 1")
    while not nodes.isEmpty():
        runs = stored(nodes.groupBy("tree", "level", "size", F.expr(f"place div {FAN}").alias("place"))
                      .agg(F.array_sort(F.collect_list(F.struct("place", "hash"))).alias("run"))
                      .withColumn("hashes", F.col("run.hash")), "manifest-level")
        # Every child with its number in the run.
        children = runs.select("*", F.posexplode("hashes").alias("i", "hash"))
        found = children.select(node(F.col("level"), F.col("place") * FAN + F.col("i")).alias("node"),
                                node(F.col("level") + 1, F.col("place")).alias("parent"),
                                F.array(_beside("hashes", F.col("i"))).cast(_STEPS).alias("steps"))
        links = found if links is None else links.unionByName(found)
        nodes = runs.select("tree", (F.col("level") + 1).alias("level"), "place",
                            F.expr(f"(size + {FAN - 1}) div {FAN}").alias("size"),
                            F.sha2(F.array_join("hashes", ""), 256).alias("hash"))
        tops, nodes = tops.unionByName(nodes.where("size = 1")), nodes.where("size > 1")
    return tops, links


def paths_to_root(links: DataFrame) -> DataFrame:
    """``node`` and ``steps`` all the way up, from links to parents; each round doubles the distance covered."""
    state = stored(links.withColumn("open", F.lit(True)), "manifest-paths")
    while not state.where("open").isEmpty():
        # Only nodes that others still point to, stored apart: they are few when many point to one,
        # and their measured size decides how the join is done.
        targets = state.where("open").select(F.col("parent").alias("node")).distinct()
        up = stored(state.join(targets, "node", "left_semi").select(
            F.col("node").alias("parent"), F.col("parent").alias("higher"), F.col("steps").alias("more"),
            F.col("open").alias("more_open")), "manifest-ancestors")
        step = state.where("open").join(up, "parent", "left").select(
            "node", F.coalesce("higher", "parent").alias("parent"),
            F.concat("steps", F.coalesce("more", F.array().cast(_STEPS))).alias("steps"),
            F.coalesce("more_open", F.lit(False)).alias("open"))
        state = stored(state.where("NOT open").select("node", "parent", "steps", "open").unionByName(step), "manifest-paths")
    return state.select("node", "steps")


def build_manifest(leaves: DataFrame, group: str = "lang", key: str = "doc_id") -> DataFrame:
    """Prove every row of ``leaves``, which has ``leaf``, ``group``, ``key`` and any other columns.

    Returns all its columns plus ``subroot`` (the hash of the row's group), ``root`` and
    ``proof``: per level, the hashes before and after the row's own, as two strings of
    concatenated hashes. Groups are ordered by name, the null group first. Rows of one group
    that share a key are ordered by leaf, null keys first; repeated rows are leaves each; an
    empty table gives an empty result. Columns named ``__place``, ``__first``, ``__size`` or
    ``__tree`` are not allowed.
    """
    rows = numbered(leaves, "__place", group, key, "leaf")
    groups = numbered(rows.groupBy(F.col(group).alias("__group")).agg(F.min("__place").alias("__first"), F.count(F.lit(1)).alias("__size")),
                      "__tree", "__first")
    groups = stored(groups, "manifest-groups")
    own = (rows.join(groups, F.col(group).eqNullSafe(F.col("__group")))
           .withColumn("__place", F.col("__place") - F.col("__first")))
    # The first level is hashed with the rows inside, so that they need not be joined again.
    runs = stored(own.groupBy("__tree", "__size", F.expr(f"__place div {FAN}").alias("place"))
                  .agg(F.array_sort(F.collect_list(F.struct("__place", F.struct(*leaves.columns).alias("row")))).alias("run"))
                  .withColumn("hashes", F.col("run.row.leaf")), "manifest-runs")
    first = runs.select(F.col("__tree").alias("tree"), F.lit(1).alias("level"), "place",
                        F.expr(f"(__size + {FAN - 1}) div {FAN}").alias("size"),
                        # A group's only row is its hash; it is not hashed again.
                        F.when(F.col("__size") == 1, F.col("hashes")[0]).otherwise(F.sha2(F.array_join("hashes", ""), 256))
                        .alias("hash"))
    tops, links = _trees(first)
    tops = stored(tops, "manifest-tops")
    # The groups' hashes are the lowest level of one more tree, number -1.
    upper = tops.select(F.lit(-1).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"),
                        F.lit(groups.count()).alias("size"), "hash")
    roots, upper_links = _trees(upper)
    root = roots.first()
    if upper_links is not None:
        joined = tops.select(F.struct("tree", "level", "place").alias("top"), F.struct(
            F.lit(-1).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place")).alias("node"))
        above = upper_links.join(joined, "node", "left").select(F.coalesce("top", "node").alias("node"), "parent", "steps")
        links = above if links is None else links.unionByName(above)
    subroots = tops.select(F.col("tree").alias("__tree"), F.col("hash").alias("subroot"))
    none = F.array().cast(_STEPS)
    found = runs.join(subroots, "__tree")
    if links is None:
        found = found.withColumn("steps", none)
    else:
        paths = paths_to_root(links).select("node.*", "steps").where("tree >= 0 AND level = 1").select(
            F.col("tree").alias("__tree"), "place", "steps")
        found = found.join(paths, ["__tree", "place"], "left")
    beside = F.when(F.col("__size") > 1, F.array(_beside("hashes", F.col("i"))).cast(_STEPS)).otherwise(none)
    return (found.select("*", F.posexplode("run.row").alias("i", "row"))
            .select("row.*", "subroot", F.lit(root["hash"] if root else None).alias("root"),
                    F.concat(beside, F.coalesce("steps", none)).alias("proof")))


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked against copies of which a third lost their capital letters."""
    docs = read_table(spark, data_dir, "documents").select(*FIELDS)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    text = F.when(changed, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "lang", leaf_hash(*[F.col(c) for c in FIELDS]).alias("leaf"),
                         leaf_hash(*[F.col(c) for c in FIELDS[:-1]], text).alias("received"))
    found = build_manifest(leaves).withColumn("folded_root", folded(F.col("received"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", proof_hash(F.col("proof")).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
