"""Binary token files: ids in document order, each document compressed on its own.

A token table is a folder of Parquet files whose rows are blocks of documents in
ascending ``doc_id`` order. A block holds the concatenated Zstandard frames of its
documents (``payload``), the index to reach one of them (``doc_ids``, ``frame_ends``,
``token_counts``) and the SHA-256 of the shared dictionary that all frames need. The
dictionary lies beside the blocks. Spark writes and commits the files, so they can lie
in any store it reaches, and a lost task leaves none behind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.encoding import BYTE_VOCABULARY, vocabulary_path, word_encoder
from visitflow.llm.tables import read_table, running_totals, shuffle_partitions
from visitflow.session import work_dir

END_ID = 2
# The dictionary is fitted on so many documents, chosen by a hash of their id, and on
# one piece of so many ids from each; every document is encoded whole.
DICTIONARY_DOCUMENTS = 2000
DICTIONARY_IDS = 1000
DICTIONARY_BYTES = 65536
BLOCK_BYTES = 4 << 20

_BLOCKS = ("part int, block int, first_doc bigint, last_doc bigint, doc_ids array<bigint>, frame_ends array<bigint>, "
           "token_counts array<bigint>, tokens_before bigint, tokens bigint, id_bytes int, dictionary_sha256 string, payload binary")


def _serialized(ids: bytes, id_bytes: int) -> bytes:
    return np.frombuffer(ids, dtype="<u4").astype(f"<u{id_bytes}").tobytes()


def fit_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A Zstandard dictionary for short id arrays; few samples serve as the dictionary themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too little to learn from
        return b"".join(samples)[:size]


def _dictionary_samples(docs: DataFrame, vocabulary: str, id_bytes: int) -> list[bytes]:
    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(vocabulary, True)
        for batch in batches:
            yield pd.DataFrame({"ids": [_serialized(x[:4 * DICTIONARY_IDS], id_bytes)
                                        for x in encoder.encode(batch["text"].tolist())]})

    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(DICTIONARY_DOCUMENTS)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")
    return [bytes(r["ids"]) for r in texts.select("text").mapInPandas(encoded, "ids binary")
            .limit(DICTIONARY_DOCUMENTS).collect()]


def write_token_files(docs: DataFrame, path: str, vocabulary: str, plain_specials: bool = False) -> None:
    """Encode every text, append the end id to each document and write the token table to ``path``.

    With ``plain_specials`` no text can produce a special token, even if it spells one.
    A null text counts as empty (its end id alone); a null ``doc_id`` comes first; rows of one
    id are ordered by text; repeated rows are written as often as they occur; an empty table gives a table without blocks.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    id_bytes = 2 if word_encoder(vocabulary, True).tokenizer.get_vocab_size() <= 1 << 16 else 4
    dictionary = fit_dictionary(_dictionary_samples(docs, vocabulary, id_bytes))
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dictionary)], "sha256 string, dictionary binary").write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(vocabulary, True, plain_specials)
        compress = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        end = np.array([END_ID], dtype="<u4").tobytes()
        part, block, before, frames, ids_of, counts, held = None, 0, 0, [], [], [], 0

        def flush() -> pd.DataFrame:
            known = [i for i in ids_of if i is not None]
            return pd.DataFrame([(part, block, min(known, default=None), max(known, default=None), ids_of,
                                  np.cumsum([len(f) for f in frames]), counts, before, sum(counts), id_bytes, digest,
                                  b"".join(frames))], columns=[c.split()[0] for c in _BLOCKS.split(", ")])

        for batch in batches:
            ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            for doc, p, tokens in zip(ids, batch["part"], encoder.encode(batch["text"].tolist())):
                if frames and (p != part or held > BLOCK_BYTES):
                    yield flush()
                    before = before + sum(counts) if p == part else 0
                    block, frames, ids_of, counts, held = block + 1, [], [], [], 0
                part = p
                tokens += end
                frames.append(compress(_serialized(tokens, id_bytes)))
                ids_of.append(doc)
                counts.append(len(tokens) // 4)
                held += len(frames[-1])
        if frames:
            yield flush()

    (docs.repartitionByRange(shuffle_partitions(spark), "doc_id").sortWithinPartitions("doc_id", "text")
     .withColumn("part", F.spark_partition_id()).mapInPandas(blocks, _BLOCKS).write.parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a token table: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit. With ``doc_ids`` only the blocks that can hold
    those documents are read, and only their frames are decompressed.
    """
    dictionaries = {r["sha256"]: bytes(r["dictionary"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    wanted = None if doc_ids is None else set(doc_ids)
    # One row per partition of the writer.
    starts = running_totals(blocks, "part", "tokens", "first")
    if wanted is not None:
        blocks = blocks.where(" OR ".join(f"{int(i)} BETWEEN first_doc AND last_doc" for i in sorted(wanted)) or "false")

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        readers = {k: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(d))
                   for k, d in dictionaries.items()}
        for batch in batches:
            for b in batch.itertuples():
                decompress, rows, at, start = readers[b.dictionary_sha256].decompress, [], 0, b.tokens_before
                for doc, stop, n in zip(b.doc_ids, b.frame_ends, b.token_counts):
                    doc = None if doc is None or doc != doc else int(doc)
                    if wanted is None or doc in wanted:
                        ids = np.frombuffer(decompress(b.payload[at:stop]), dtype=f"<u{b.id_bytes}").astype("<u4")
                        rows.append((b.part, doc, start, int(n), ids.tobytes()))
                    at, start = stop, start + int(n)
                yield pd.DataFrame(rows, columns=["part", "doc_id", "inside", "n_tokens", "ids"]).astype(
                    {"doc_id": "Int64"})

    read = blocks.mapInPandas(documents, "part int, doc_id bigint, inside bigint, n_tokens bigint, ids binary")
    return (read.join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and give each document's place and checksum."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, vocabulary_path(BYTE_VOCABULARY))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
