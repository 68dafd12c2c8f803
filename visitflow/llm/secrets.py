"""Find credentials in every version of every document, scanning each content once.

A ledger remembers which contents (by SHA-256) were scanned with which version of
which rule, and what was found. A run scans only pairs the ledger lacks: unchanged or
copied documents cost nothing, and a changed rule rescans with that rule alone.
Findings then join back to all documents that hold the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.tables import read_table, stored
from visitflow.session import work_dir


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose group ``group`` must have ``least`` characters; raise ``version`` on any change."""

    name: str
    pattern: str
    group: int
    least: int
    version: int = 1


RULES = (
    SecretRule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # Shorter runs are dropped anyway; asking for the length here avoids a match in every word.
    SecretRule("hex", r"[0-9a-f]{16,}", 0, 16),
)

# A list of more than this share of all texts grows too long to be sent to them: texts and list meet by a shuffle.
LISTED_SHARE = 0.01

_LEDGER = "blob string, rule string, version int, spans array<struct<start: bigint, end: bigint>>"


def blob_id(text: Column) -> Column:
    """Content address of a text; a null text has that of the empty one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _matches(text: Column, rule: SecretRule) -> Column:
    """Per match in order: characters since the last one, its length, and the tested group's length."""
    lengths = lambda values: F.transform(values, F.length)
    found = lambda group: lengths(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)))
    zipped = F.arrays_zip(lengths(F.split(text, rule.pattern, -1)).alias("gap"), found(0).alias("length"),
                          found(rule.group).alias("tested"))
    return F.when(text.rlike(rule.pattern), F.transform(
        F.filter(zipped, lambda m: m["length"].isNotNull()),
        lambda m, i: F.struct(F.lit(rule.name).alias("rule"), i.alias("i"), m["gap"].alias("gap"),
                              m["length"].alias("length"), m["tested"].alias("tested"))))


def _to_scan(docs: DataFrame, key: str, ledger: str, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``docs`` with ``__blob`` and ``__rules``: the rules that its text must be scanned with in this run.

    One row of each content stands for all of them; the others get no rule.
    """
    spark, names = docs.sparkSession, F.array(*[F.lit(r.name) for r in rules])
    known = _ledger_rows(spark, ledger, rules).groupBy("blob").agg(F.collect_set("rule").alias("done"))
    docs = docs.withColumn("__blob", blob_id(F.col("text")))
    versions = docs.select(F.col(key).alias("path"), F.col("__blob").alias("blob")).distinct()
    first = versions.groupBy("blob").agg(F.min("path").alias("first")).join(known, "blob", "left")
    none = F.array().cast("array<string>")
    left = F.when(F.col("path").eqNullSafe(F.col("first")), F.array_except(names, F.coalesce("done", none))).otherwise(none)
    plan = stored(versions.join(first, "blob").select("path", "blob", left.alias("rules")), "secret-plan")
    scan, whole = F.size("rules") > 0, F.size("rules") == len(rules)
    # The shorter list is looked up: texts to scan in a later run, texts to leave out in a first one.
    counts = plan.agg(F.count(F.lit(1)).alias("all"), F.count_if(scan).alias("scan"), F.count_if(~whole).alias("partly")).first()
    few = counts["scan"] < counts["partly"]
    # Stored apart, so that its own size decides whether it is sent to the texts.
    listed = stored(plan.where(scan if few else ~whole), "secret-plan").withColumnsRenamed(
        {"path": "__path", "blob": "__address", "rules": "__rules"})
    if min(counts["scan"], counts["partly"]) > LISTED_SHARE * counts["all"]:
        listed = listed.hint("merge")
    joined = docs.join(listed, F.col(key).eqNullSafe(F.col("__path")) & (F.col("__blob") == F.col("__address")), "left")
    return joined.withColumn("__rules", F.coalesce("__rules", none if few else names)).drop("__path", "__address")


def _ledger_rows(spark: SparkSession, ledger: str, rules: tuple[SecretRule, ...]) -> DataFrame:
    current = spark.createDataFrame([(r.name, r.version) for r in rules], "rule string, version int")
    return spark.read.schema(_LEDGER).parquet(ledger).join(F.broadcast(current), ["rule", "version"], "left_semi")


def _record(scanned: DataFrame, ledger: str, rules: tuple[SecretRule, ...]) -> None:
    """Add what was scanned in this run to the ledger, with the spans found."""
    upto = "sum(gap + length) OVER (PARTITION BY blob, rule ORDER BY i)"
    least = F.create_map(*[F.lit(x) for r in rules for x in (r.name, r.least)])
    spans = (scanned.select(F.col("__blob").alias("blob"), F.explode("__matches").alias("m")).select("blob", "m.*").distinct()
             .withColumn("end", F.expr(upto)).where(F.col("tested") >= least[F.col("rule")])
             .groupBy("blob", "rule")
             .agg(F.array_sort(F.collect_list(F.struct((F.col("end") - F.col("length")).alias("start"), "end")))
                  .alias("spans")))
    version = F.create_map(*[F.lit(x) for r in rules for x in (r.name, r.version)])
    (scanned.select(F.col("__blob").alias("blob"), F.explode("__rules").alias("rule")).distinct()
     .join(spans, ["blob", "rule"], "left")
     .select("blob", "rule", version[F.col("rule")].alias("version"),
             F.coalesce("spans", F.array().cast("array<struct<start: bigint, end: bigint>>")).alias("spans"))
     .write.mode("append").parquet(ledger))


def find_secrets(docs: DataFrame, key: str = "doc_id", ledger: str | None = None,
                 rules: tuple[SecretRule, ...] = RULES, columns: list[str] | None = None, into: str = "secrets") -> DataFrame:
    """The ``columns`` of ``docs`` (default: all) plus ``into``: the secrets in its text by position, then rule.

    A secret is (start, rule number, end, rule), in characters, end exclusive. Without
    ``ledger`` a new one is used, else it is created if absent. A null text has no secrets;
    repeated rows and rows with a null key keep their findings; an empty table gives an empty
    result. A column already named ``into`` is replaced.

    Texts are scanned where they lie. Only rows with findings, copies and texts known from
    earlier runs are joined with the ledger; the others never move.
    """
    spark = docs.sparkSession
    ledger = ledger or work_dir(spark, "secret-ledger")
    spark.createDataFrame([], _LEDGER).write.mode("append").parquet(ledger)
    none = F.array().cast("array<struct<rule: string, i: int, gap: int, length: int, tested: int>>")
    matches = F.concat(*[F.coalesce(F.when(F.array_contains("__rules", r.name), _matches(F.col("text"), r)), none)
                         for r in rules])
    columns = [c for c in columns or docs.columns if c != into]
    scanned = _to_scan(docs, key, ledger, rules).withColumn("__matches", matches)
    scanned = stored(scanned.select(*columns, "__blob", "__rules", "__matches"), "secret-scan")
    _record(scanned, ledger, rules)
    looked_up = (F.size("__matches") > 0) | (F.size("__rules") < len(rules))
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.name, i)])
    spans = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), order[F.col("rule")].alias("number"),
                                                    s["end"].alias("end"), F.col("rule").alias("rule")))
    found = stored(_ledger_rows(spark, ledger, rules).where(F.size("spans") > 0).groupBy(F.col("blob").alias("__blob"))
                   .agg(F.array_sort(F.flatten(F.collect_list(spans))).alias("__secrets")), "secret-findings")
    nothing = F.array().cast("array<struct<start: bigint, number: int, end: bigint, rule: string>>")
    clean = scanned.where(~looked_up).select(*columns, nothing.alias(into))
    return clean.unionByName(scanned.where(looked_up).join(found, "__blob", "left")
                             .select(*columns, F.coalesce("__secrets", nothing).alias(into)))


def redact(found: DataFrame, mark: str = "[secret]", secrets: str = "secrets") -> DataFrame:
    """Replace the spans in column ``secrets`` by ``mark`` and drop that column; overlapping spans share one mark."""
    text = F.col("text")
    # Up to where the spans before number i reach.
    reached = lambda i: F.coalesce(F.array_max(F.transform(F.slice(secrets, 1, i), lambda s: s["end"])), F.lit(0))
    pieces = F.transform(secrets, lambda s, i: F.when(
        (s["start"] >= reached(i)), F.concat(F.substring(text, (reached(i) + 1).cast("int"),
                                                         (s["start"] - reached(i)).cast("int")), F.lit(mark)))
        .otherwise(""))
    rest = F.substring(text, (reached(F.size(secrets)) + 1).cast("int"), F.length(text))
    clean = F.when(F.size(secrets) > 0, F.concat(F.array_join(pieces, ""), rest)).otherwise(text)
    return found.withColumn("text", clean).drop(secrets)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each kind its text holds, and where."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, columns=["doc_id"])
    listed = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.rule = '{r.name}')) as bigint)").alias(f"n_{r.name}") for r in RULES]
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
