"""Cut a corpus into contiguous shards of nearly equal byte size.

Documents keep their order by id. Each partition's total gives the bytes before it;
with the running sum inside the partition every document knows its position in the
whole corpus, and its shard is the equal share of all bytes that its middle falls in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.llm.tables import read_table, running_totals, shuffle_partitions, stored

SHARDS = 24
# Bytes that a record takes besides its text.
RECORD_BYTES = 8


def assign_shards(docs: DataFrame, shards: int = SHARDS, *carried: str) -> DataFrame:
    """Give every document a shard from 0 to ``shards`` - 1 and a gapless slot in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``shard`` and ``slot``. Shards differ by at most about one document's size. A null
    text has no bytes; rows with a null ``doc_id`` come first; repeated rows each take a
    slot; an empty table gives an empty result. Other columns are ignored unless ``carried``.
    """
    spark = docs.sparkSession
    order = ["doc_id", "text_crc32", "size", *carried]
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
                        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), *carried)
    # Stored with its partition number, so that totals and running sums see the same partitions.
    ranged = stored(sized.repartitionByRange(shuffle_partitions(spark), "doc_id")
                    .withColumn("part", F.spark_partition_id()), "sharding")
    before = running_totals(ranged, "part", "size", "bytes_before")
    # One row per partition; the grand total joins on the same bounded table.
    total = ranged.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("total")).first()["total"]
    inside = Window.partitionBy("part").orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (ranged.withColumn("upto", F.sum("size").over(upto)).join(F.broadcast(before), "part")
              .withColumn("middle", F.col("bytes_before") + F.col("upto") - F.expr("size div 2"))
              .withColumn("shard", F.least(F.lit(shards - 1), F.floor(F.col("middle") * shards / F.lit(max(total, 1))))
                          .cast("int"))
              .withColumn("in_part", F.row_number().over(
                  Window.partitionBy("part", "shard").orderBy(*order))))
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = running_totals(counts, "part", "n", "earlier", "shard")
    # A partition holds a run of shards: at most partitions plus shards rows.
    return (placed.join(F.broadcast(earlier), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("earlier") + F.col("in_part") - 1).cast("long").alias("slot"), *carried))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> DataFrame:
    """Write the documents to one folder per shard, in slot order within each file, and read them back.

    Every row is written once, whatever its id, with all its columns; ``shard`` and ``slot`` are
    replaced if present.
    """
    # Rows get a number of their own, as ids may repeat or be null; stored, so that it stays the same.
    rows = stored(docs.drop("shard", "slot").withColumn("__row", F.monotonically_increasing_id()), "sharding-rows")
    placed = assign_shards(rows, shards, "__row").select("__row", "shard", "slot")
    (rows.join(placed, "__row").drop("__row")
     .repartitionByRange(max(shards, shuffle_partitions(docs.sparkSession)), "shard", "slot")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
    return docs.sparkSession.read.parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; shards are balanced by bytes."""
    placed = assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
