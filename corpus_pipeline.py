"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir), works on all that the stage before it kept, and
returns a DataFrame that is written as Parquet and read back for the next one. All but the
last return the columns of ``documents``. An empty table passes through every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.decontaminate import without_leaks
from visitflow.llm.encoding import WORD_VOCABULARY, vocabulary_path
from visitflow.llm.language import UNKNOWN, fit_language_model, held_out, identify_languages
from visitflow.llm.packing import pack_documents
from visitflow.llm.secrets import find_secrets, redact
from visitflow.llm.simhash import near_duplicates
from visitflow.llm.tables import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and those without a letter.

    Without any labelled document no language is known, and every text with a letter stays.
    """
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    readable = (F.col("__lang") != UNKNOWN) | F.col("text").rlike(r"\p{L}")
    return identify_languages(docs, model, into=("__lang", "__score")).where(readable).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest id.

    Rows are told apart by a number of their own, so that unlike texts stay even if they
    share an id or have none. A row without an id is kept only if its whole group has none.
    """
    # Stored with their numbers, so that all reads below see the same ones.
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "__row")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    first = (groups.join(rows.select("__row", "doc_id"), "__row").groupBy("component_id")
             .agg(F.min(rank).alias("first")).select("first.__row"))
    return rows.join(first, "__row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, small edits allowed."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every document, with its secrets replaced by a mark."""
    return redact(find_secrets(docs, into="__secrets"), secrets="__secrets").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their place in the training sequences, token ids included."""
    return pack_documents(docs, vocabulary_path(WORD_VOCABULARY), plain_specials=True)


STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
