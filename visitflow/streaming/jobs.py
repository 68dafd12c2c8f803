"""Streaming jobs over an action log that arrives as files.

Every job reads the log folder as a file stream with the declared raw schema
and keeps its progress (and any aggregation state) in a checkpoint folder,
so a stop and restart neither loses nor repeats input.

* Ingestion appends typed rows through the file sink, whose commit log makes
  each micro-batch exactly-once; invalid rows go to a quarantine sink.
* Small, bounded running aggregates (outcome counts, category counts, the top ten)
  keep their state in the state store and overwrite a result folder after every
  micro-batch.
* Results that grow with the log (session summaries, advertisement clicks) need no
  state: every micro-batch writes partial results of its own rows to its own folder,
  overwritten if the batch is replayed, and readers merge them with one aggregate.

No watermark is set: late rows must still count, however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from visitflow.functions.validation import OUTCOMES
from visitflow.operators.ads import SLOT_MINUTES, clicks_of_last_hour, clicks_per_slot
from visitflow.operators.categories import explode_category_touches, kind_count_columns, ranking_order
from visitflow.operators.ingest import outcome_count_columns, quarantined_actions, typed_actions, with_outcome
from visitflow.operators.sessions import daily_session_partials, sessions_from_partials
from visitflow.schemas import ACTION_COLUMNS, RAW_ACTION_SCHEMA, SESSION_COLUMNS
from visitflow.session import small_tasks


def read_action_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None, schema: StructType = RAW_ACTION_SCHEMA) -> DataFrame:
    """The raw action log (or a log with another ``schema``) as a stream of Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")


def start_ingest(raw_stream: DataFrame, output: str, quarantine: str, checkpoint: str,
                 once: bool = True) -> list[StreamingQuery]:
    """Append typed valid rows (partitioned by date) and quarantined rows (with reason)."""
    valid = _trigger(typed_actions(raw_stream).writeStream.format("parquet").partitionBy("date")
                     .option("checkpointLocation", f"{checkpoint}/valid").outputMode("append"), once)
    bad = _trigger(quarantined_actions(raw_stream).writeStream.format("parquet")
                   .option("checkpointLocation", f"{checkpoint}/quarantine").outputMode("append"), once)
    with small_tasks(raw_stream.sparkSession):  # a stream keeps the settings it was started with
        return [valid.start(output), bad.start(quarantine)]


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Typed rows committed by the ingest stream (the sink's log hides partial files)."""
    return spark.read.parquet(output).select(*[F.col(c) for c in ACTION_COLUMNS])


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def start_quality_counts(raw_stream: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running row counts per validation outcome (one global five-count state)."""
    counts = with_outcome(raw_stream).agg(*outcome_count_columns())
    return _trigger(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(output))
                    .option("checkpointLocation", checkpoint), once).start()


def read_quality_counts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).unpivot([], OUTCOMES, "outcome", "row_count")


def category_counts_stream(raw_stream: DataFrame) -> DataFrame:
    touches = explode_category_touches(typed_actions(raw_stream))
    return touches.groupBy("category_id").agg(*kind_count_columns())


def start_category_activity(raw_stream: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running click, order and pay counts per category (state: one row per category)."""
    return _trigger(category_counts_stream(raw_stream).writeStream.outputMode("complete")
                    .foreachBatch(_overwrite_each_batch(output))
                    .option("checkpointLocation", checkpoint), once).start()


def start_top_categories(raw_stream: DataFrame, output: str, checkpoint: str, k: int = 10,
                         once: bool = True) -> StreamingQuery:
    """The leading k categories, re-ranked after every micro-batch from the running counts."""
    def write(batch: DataFrame, batch_id: int) -> None:
        top = batch.orderBy(*ranking_order()).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*ranking_order())).cast("int"))
        ranked.select("rank", "category_id", "click_count", "order_count", "pay_count") \
            .write.mode("overwrite").parquet(output)
    return _trigger(category_counts_stream(raw_stream).writeStream.outputMode("complete").foreachBatch(write)
                    .option("checkpointLocation", checkpoint), once).start()


def _write_partials(stream: DataFrame, partial, output: str, checkpoint: str, once: bool, every: str) -> StreamingQuery:
    """Write ``partial(rows)`` of every micro-batch to ``output/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime=every)).start()


def start_session_summary(raw_stream: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Partial summaries of the sessions in each micro-batch, per log day."""
    return _write_partials(typed_actions(raw_stream), daily_session_partials, output, checkpoint, once, "1 minute")


def read_session_summary(spark: SparkSession, output: str) -> DataFrame:
    """One summary per session over all micro-batches so far."""
    return sessions_from_partials(spark.read.parquet(output)).select(*SESSION_COLUMNS)


def start_ad_clicks(raw_stream: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Clicks of each micro-batch per advertisement and five minutes."""
    return _write_partials(raw_stream, clicks_per_slot, output, checkpoint, once, f"{SLOT_MINUTES} minutes")


def read_ad_clicks_last_hour(spark: SparkSession, output: str) -> DataFrame:
    """Per advertisement and every five minutes, its clicks in the hour before; late clicks are in their hours."""
    return clicks_of_last_hour(spark.read.parquet(output))


def await_all(queries: list[StreamingQuery] | StreamingQuery) -> None:
    for q in (queries if isinstance(queries, list) else [queries]):
        q.awaitTermination()
