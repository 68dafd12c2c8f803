"""Score text quality by how well two compression dictionaries fit.

One Zstandard dictionary is built from good labelled texts and one from bad ones. Every
text is compressed with both, in short pieces so that the dictionary and not the text
itself explains most of a piece. The difference of the two sizes per byte is turned into
a probability by a logistic curve, fitted on labelled texts that neither dictionary saw.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.tables import read_table, stored

PIECE_BYTES = 512
DICTIONARY_BYTES = 112_640
# The sample: so many texts of each label for its dictionary, and as many for the curve.
SAMPLE_TEXTS = 4000
# Of each text for a dictionary one passage of so many characters is used; the curve's texts are used whole.
SAMPLE_CHARACTERS = 512
GOOD_FROM = 0.3


def fit_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A Zstandard dictionary; few or very alike samples serve as the dictionary themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too little to learn from
        return b"".join(samples)[-size:]


@dataclass
class CompressionClassifier:
    """Two dictionaries and the logistic curve over their difference."""

    bad: bytes
    good: bytes
    slope: float = 0.0
    offset: float = 0.0

    def differences(self, texts: list[str | None]) -> np.ndarray:
        """Bytes saved by the good dictionary over the bad one, per byte of text; 0 for an empty text."""
        sizes = []
        for dictionary in (self.bad, self.good):
            # An empty dictionary is no dictionary.
            known = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if len(dictionary) >= 8 else {}
            sizes.append(zstandard.ZstdCompressor(level=3, write_content_size=False, write_dict_id=False, **known).compress)
        found = np.zeros(len(texts))
        for i, text in enumerate(texts):
            coded = (text or "").encode()
            saved = 0
            for at in range(0, len(coded), PIECE_BYTES):
                piece = coded[at:at + PIECE_BYTES]
                saved += len(sizes[0](piece)) - len(sizes[1](piece))
            found[i] = saved / max(len(coded), 1)
        return found

    def fit_curve(self, differences: np.ndarray, good: np.ndarray, copies: np.ndarray | float = 1.0) -> None:
        """Logistic regression on one value, by Newton's method; a weak pull to 0 keeps it finite."""
        scale = max(float(np.abs(differences).max(initial=0)), 1e-9)
        rows, weights = np.stack([differences / scale, np.ones(len(good))]), np.zeros(2)
        pull = np.array([1e-3, 1e-3])
        for _ in range(50):
            chance = 1 / (1 + np.exp(-np.clip(weights @ rows, -30, 30)))
            step = np.linalg.solve((rows * (copies * chance * (1 - chance))) @ rows.T + np.diag(pull),
                                   rows @ (copies * (good - chance)) - pull * weights)
            weights += step / max(1.0, float(np.abs(step).max()) / 5)
        self.slope, self.offset = float(weights[0]) / scale, float(weights[1])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each whole text is good."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.differences(texts) + self.offset, -30, 30)))


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> CompressionClassifier:
    """Fit on a bounded sample of ``labels`` (``doc_id``, ``good``) and their texts in ``docs``.

    Labels are drawn by a hash of the id before any text is read. Rows with a null id or label
    are left out, as are null texts. Without both labels every text gets the share of good
    ones, or one half if there are none.
    """
    labels = labels.select("doc_id", F.col("good").cast("boolean").alias("good")).dropna().distinct()
    counts = {r["good"]: r["n"] for r in labels.groupBy("good").agg(F.count(F.lit(1)).alias("n")).collect()}
    # One bit of the hash parts the texts for the dictionaries from those for the curve; the others
    # say whether a label is drawn: so many of each kind are expected, however many there are.
    draw = F.xxhash64("doc_id")
    even = F.shiftrightunsigned(draw, 1) / F.lit(2.0 ** 63)
    share = F.when(F.col("good"), F.lit(2 * SAMPLE_TEXTS / max(counts.get(True, 0), 1))).otherwise(
        F.lit(2 * SAMPLE_TEXTS / max(counts.get(False, 0), 1)))
    chosen = stored(labels.where(even < share).withColumn("curve", draw.bitwiseAND(F.lit(1)) == 1), "quality-labels")
    # A few thousand ids, so their list goes to the texts.
    drawn = stored(docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id"), "quality-sample")
    free = F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1
    passage = F.substring("text", (F.lit(1) + F.pmod(draw, free)).cast("int"), F.lit(SAMPLE_CHARACTERS))
    passages = drawn.where("NOT curve").select("good", passage.alias("text")).distinct().orderBy("good", "text").collect()
    samples = {kind: [r["text"].encode() for r in passages if r["good"] == kind] for kind in (False, True)}
    model = CompressionClassifier(fit_dictionary(samples[False]), fit_dictionary(samples[True]))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"good": batch["good"], "difference": model.differences(batch["text"].tolist())})

    # Copies of a row come as one with their number, however many there are.
    curve = (drawn.where("curve").select("good", "text").mapInPandas(measured, "good boolean, difference double")
             .groupBy("good", "difference").agg(F.count(F.lit(1)).alias("copies")).orderBy("good", "difference").toPandas())
    good, differences, copies = (curve[c].to_numpy(float) for c in ("good", "difference", "copies"))
    model.fit_curve(differences, good, copies)
    # Each label weighs as much as it does among all labelled rows: both were drawn at their own rate.
    odds = lambda yes, no: float(np.log((yes + 0.5) / (no + 0.5)))
    if len(curve):
        model.offset += odds(counts.get(True, 0), counts.get(False, 0)) - odds(copies @ good, copies @ (1 - good))
    return model


def score_quality(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row, read from the text alone.

    A null text counts as empty; the empty text has the score of one that both dictionaries fit
    equally. Repeated rows are scored each; an empty table gives an empty result. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": model.scores(batch["text"].tolist())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(scored, "doc_id bigint, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents whose labels are never read."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of those not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    model = fit_quality_model(docs, labels.select("doc_id", (F.col("quality") == 1).alias("good")))
    return score_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                             (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
