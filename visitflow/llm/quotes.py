"""Rebuild conversations from messages that quote one another.

A message's lines are grouped into passages by quote level ("> " repeated). A quoted
passage is looked for among the passages that earlier messages wrote themselves, compared by
a hash of its normalised words. A message answers the one that wrote most of what it quotes,
so that a shared greeting misleads nobody. Those links form reply trees; each tree is one
conversation, listed in the order of sending, without the quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.llm.tables import shuffle_partitions, stored

_MARKS = r"^((?:\s*>)*)"


def passages(messages: DataFrame) -> DataFrame:
    """``message_id``, ``sent``, ``level``, ``turn`` and ``passage``: runs of lines at one quote level.

    Blank lines end a passage.
    """
    lines = (messages.select("message_id", "sent", F.posexplode(F.split("text", r"\r?\n")).alias("line", "text"))
             .withColumn("marks", F.regexp_extract("text", _MARKS, 1))
             .withColumn("level", F.length(F.regexp_replace("marks", r"[^>]", "")))
             .withColumn("text", F.expr("substring(text, length(marks) + 1)"))
             .withColumn("blank", F.trim("text") == ""))
    order = Window.partitionBy("message_id", "sent").orderBy("line")
    breaks = F.col("blank") | (F.col("level") != F.lag("level").over(order))
    runs = lines.withColumn("turn", F.sum(F.coalesce(breaks, F.lit(False)).cast("int")).over(order)).where("NOT blank")
    return (runs.groupBy("message_id", "sent", "level", "turn")
            .agg(F.array_sort(F.collect_list(F.struct("line", "text"))).alias("lines"))
            .select("message_id", "sent", "level", "turn",
                    F.array_join(F.transform("lines", lambda x: F.regexp_replace(x["text"], "^ ", "")), "\n")
                    .alias("passage")))


def reply_links(parts: DataFrame) -> DataFrame:
    """``message_id``, ``sent`` and ``parent`` of every message whose quotes have an original.

    Only the outermost quotes with an original count. Each names the latest message that wrote
    it; the parent is the one of these that wrote most of those quotes, then the latest.
    """
    words = F.trim(F.regexp_replace(F.lower("passage"), r"\s+", " "))
    source = F.when(F.col("level") == 0, F.struct("sent", "message_id"))
    # Range partitions split a passage that very many messages share.
    rows = stored(parts.select("message_id", "sent", "level", F.sha2(words, 256).alias("hash"), source.alias("source"))
                  .repartitionByRange(shuffle_partitions(parts.sparkSession), "hash", "sent")
                  .withColumn("part", F.spark_partition_id()), "quotes")
    # At equal times a quote comes before a source, so that no message answers itself.
    before = (Window.partitionBy("hash", "part").orderBy("sent", F.col("source").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    near = rows.withColumn("original", F.last("source", ignorenulls=True).over(before)).where("level > 0")
    # The last source of a passage in each earlier partition: one row per passage and partition.
    last = rows.groupBy("hash", "part").agg(F.max("source").alias("source"))
    earlier = Window.partitionBy("hash").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = stored(last.select("hash", "part", F.last("source", ignorenulls=True).over(earlier).alias("carried"))
                     .where("carried IS NOT NULL"), "quotes-carried")
    found = (near.join(carried, ["hash", "part"], "left").withColumn("original", F.coalesce("original", "carried"))
             .where("original IS NOT NULL"))
    outermost = F.min("level").over(Window.partitionBy("message_id", "sent"))
    named = stored(found.withColumn("outermost", outermost).where("level = outermost")
                   .select("message_id", "sent", "hash", "original").distinct(), "quotes-named")
    latest = named.groupBy("message_id", "sent").agg(F.max("original").alias("latest"), F.min("original").alias("other"))
    # Quotes that name different messages: count for each how many of the quotes it wrote.
    torn = stored(latest.where("latest != other").select("message_id"), "quotes-torn")
    named = named.join(torn, "message_id", "left_semi")
    wrote = rows.where("source IS NOT NULL").select(F.col("source").alias("original"), "hash").distinct()
    votes = (named.select("message_id", "sent", "original").distinct().join(wrote, "original")
             .join(named.select("message_id", "hash").distinct(), ["message_id", "hash"], "left_semi")
             .groupBy("message_id", "sent", "original").agg(F.count(F.lit(1)).alias("quotes")))
    chosen = votes.groupBy("message_id", "sent").agg(F.max(F.struct("quotes", "original")).alias("best"))
    return (latest.where("latest = other").select("message_id", "sent", F.col("latest.message_id").alias("parent"))
            .unionByName(chosen.select("message_id", "sent", F.col("best.original.message_id").alias("parent"))))


def conversation_roots(replies: DataFrame) -> DataFrame:
    """``message_id``, ``root`` and ``depth`` for every reply; each round doubles the steps taken."""
    known = stored(replies.select("message_id", F.col("parent").alias("root"), F.lit(1).alias("depth"),
                                  F.lit(True).alias("moved")), "roots")
    while not known.where("moved").isEmpty():
        up = known.select(F.col("message_id").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        # Messages that have reached their root stay out of the join.
        step = known.where("moved").join(up, "root", "left").select(
            "message_id", F.coalesce("higher", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("higher").isNotNull().alias("moved"))
        known = stored(known.where("NOT moved").unionByName(step), "roots")
    return known.drop("moved")


def build_conversations(messages: DataFrame) -> DataFrame:
    """Conversations from ``messages`` (``message_id``, ``sent``, ``role``, ``text``).

    Returns one row per message, sorted by conversation and time: ``conversation_id`` (its
    first message), ``sent``, ``depth`` (replies above it), ``message_id``, ``parent_id``,
    ``role`` and ``text`` without quotes. Messages without a known original start their own
    conversation. ``message_id`` identifies a message: repeated rows count once. A null or
    empty text stays in place as empty; rows with a null ``message_id`` or ``sent`` are left
    out; an empty table gives an empty result. Other columns are ignored.
    """
    messages = stored(messages.select("message_id", "sent", "role", "text").dropna(subset=["message_id", "sent"])
                      .dropDuplicates(["message_id"]), "messages")
    parts = stored(passages(messages), "passages")
    replies = stored(reply_links(parts), "replies")
    own = (parts.where("level = 0").groupBy("message_id")
           .agg(F.array_sort(F.collect_list(F.struct("turn", "passage"))).alias("own"))
           .select("message_id", F.array_join("own.passage", "\n\n").alias("own")))
    return (messages.drop("text").join(own, "message_id", "left")
            .join(replies.select("message_id", F.col("parent").alias("parent_id")), "message_id", "left")
            .join(conversation_roots(replies), "message_id", "left")
            .select(F.coalesce("root", "message_id").alias("conversation_id"), "sent",
                    F.coalesce("depth", F.lit(0)).alias("depth"), "message_id", "parent_id", "role",
                    F.coalesce("own", F.lit("")).alias("text"))
            .orderBy("conversation_id", "sent", "message_id"))
