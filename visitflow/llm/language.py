"""Language identification with a small bidirectional recurrent network over bytes.

Two gated recurrent layers read a text's bytes forwards and backwards, every byte gets
a probability for each language, and a document's probabilities are the mean over its
bytes. The network is fitted by backpropagation through time on a bounded sample of
labelled documents; prediction reads every byte of every text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from visitflow.llm.tables import read_table

UNKNOWN = "und"
# The sample: so many documents of each language, one passage of so many characters from each.
SAMPLE_DOCUMENTS = 300
SAMPLE_CHARACTERS = 1500
UNITS = 8
WINDOW = 64
STEPS = 250
BATCH = 256


def has_letter(text: str | None) -> bool:
    """Whether the text holds a letter; digits of any kind, fractions and marks are none."""
    return any(c.isalpha() and unicodedata.category(c)[0] == "L" for c in text or "")


class ByteTagger:
    """A bidirectional GRU that gives each byte of a window a probability per language.

    Arrays are laid out (feature, window), so that each step works on whole rows.
    """

    def __init__(self, languages: list[str], units: int = UNITS, seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype("f4")
        self.languages, self.units = languages, units
        # Per direction: what a byte adds to the three gates, and what the last state adds.
        self.weights = {f"{d}_{n}": w for d in ("forward", "backward")
                        for n, w in (("input", normal(3 * units, 256, scale=0.3)),
                                     ("state", normal(3 * units, units, scale=units ** -0.5)))}
        self.weights |= {"out": normal(len(languages), 2 * units, scale=0.3),
                         "bias": np.zeros((len(languages), 1), "f4")}

    def _read(self, codes: np.ndarray, direction: str, keep: list | None = None) -> np.ndarray:
        """States after each byte, (time, unit, window); ``keep`` gets what the backward pass needs."""
        k, (inputs, recurrent) = self.units, (self.weights[f"{direction}_input"], self.weights[f"{direction}_state"])
        state, states = np.zeros((k, codes.shape[1]), "f4"), np.empty((len(codes), k, codes.shape[1]), "f4")
        for t in range(len(codes)) if direction == "forward" else range(len(codes) - 1, -1, -1):
            given, carried = inputs.take(codes[t], axis=1), recurrent @ state
            gates = given[:2 * k]
            gates += carried[:2 * k]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            new = gates[k:] * carried[2 * k:]
            new += given[2 * k:]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((t, state, gates, new, carried[2 * k:]))
            state = np.subtract(state, new, out=states[t])
            state *= gates[:k]
            state += new
        return states

    def position_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Probabilities (time, language, window) for byte windows (time, window)."""
        k, out = self.units, self.weights["out"]
        scores = np.matmul(out[:, :k], self._read(codes, "forward"))
        scores += np.matmul(out[:, k:], self._read(codes, "backward"))
        scores += self.weights["bias"]
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy per byte; ``labels`` has a language number per window."""
        k, kept = self.units, {"forward": [], "backward": []}
        states = np.concatenate([self._read(codes, d, kept[d]) for d in kept], axis=1)
        scores = np.matmul(self.weights["out"], states) + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = scores / scores.sum(axis=1, keepdims=True)
        error[:, labels, np.arange(codes.shape[1])] -= 1
        error /= codes.size
        found = {"out": np.einsum("tcb,tkb->ck", error, states, optimize=True), "bias": error.sum(axis=(0, 2))[:, None]}
        into_states = np.matmul(self.weights["out"].T, error)
        one_hot = np.zeros((codes.size, 256), "f4")
        one_hot[np.arange(codes.size), codes.ravel()] = 1
        for d, own in (("forward", slice(0, k)), ("backward", slice(k, 2 * k))):
            recurrent, into = self.weights[f"{d}_state"], np.zeros((len(codes), 3 * k, codes.shape[1]), "f4")
            change, later = np.zeros_like(recurrent), np.zeros((k, codes.shape[1]), "f4")
            for t, before, gates, new, carried in reversed(kept[d]):
                update, reset = gates[:k], gates[k:]
                later = later + into_states[t, own]
                to_new = later * (1 - update) * (1 - new * new)
                to_update = later * (before - new) * update * (1 - update)
                to_reset = to_new * carried * reset * (1 - reset)
                into[t] = np.concatenate([to_update, to_reset, to_new])
                through = np.concatenate([to_update, to_reset, to_new * reset])
                change += through @ before.T
                later = later * update + recurrent.T @ through
            found |= {f"{d}_state": change, f"{d}_input": into.transpose(1, 0, 2).reshape(3 * k, -1) @ one_hot}
        return found

    def fit(self, codes: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 0) -> None:
        """Adam over random batches of windows (time, window)."""
        rng = np.random.default_rng(seed)
        mean, square = ({n: np.zeros_like(w) for n, w in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            some = rng.integers(0, codes.shape[1], BATCH)
            for name, g in self.gradients(codes[:, some], labels[some]).items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                rate = 0.03 * min(1, 2 * (1 - step / (steps + 1)))
                self.weights[name] -= (rate * mean[name] / (1 - 0.9 ** step)
                                       / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)).astype("f4")

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and mean probability of each whole text; ``und`` and 0 without a letter."""
        known = [i for i, t in enumerate(texts) if has_letter(t)]
        result = [(UNKNOWN, 0.0)] * len(texts)
        if not known or not self.languages:
            return result
        windows, counts = byte_windows([texts[i] for i in known])
        sums = np.empty((windows.shape[1], len(self.languages)))
        for at in range(0, windows.shape[1], 1024):
            some = np.ascontiguousarray(windows[:, at:at + 1024])
            probabilities = self.position_probabilities(some)
            probabilities *= (some != 0)[:, None]  # padding has no vote
            sums[at:at + 1024] = probabilities.sum(axis=0).T
        totals = np.add.reduceat(sums, np.cumsum([0, *counts[:-1]]), axis=0)
        shares = totals / totals.sum(axis=1, keepdims=True)
        for i, share in zip(known, shares):
            best = int(share.argmax())
            result[i] = (self.languages[best], float(min(share[best], 1.0)))
        return result


def byte_windows(texts: list[str], size: int = WINDOW) -> tuple[np.ndarray, list[int]]:
    """Lower-case texts as columns of ``size`` bytes, padded with zeros, and the columns per text."""
    coded = [t.lower().replace("\0", " ").encode() for t in texts]
    counts = [-(-len(c) // size) for c in coded]
    joined = b"".join(c.ljust(n * size, b"\0") for c, n in zip(coded, counts))
    return np.frombuffer(joined, np.uint8).reshape(-1, size).T, counts


def fit_language_model(docs: DataFrame, label: str = "lang") -> ByteTagger:
    """Fit on a bounded sample of ``docs``, up to 300 of each language, chosen by a hash of id and text.

    Only the share of rows with the lowest hashes, four times what is needed, is read further:
    no task gets a language's documents, however many there are.
    """
    docs = docs.select("doc_id", F.col(label).alias("lang"), "text").where("lang IS NOT NULL")
    drawn = F.xxhash64("doc_id", "text")
    draw = drawn / F.lit(2.0 ** 64) + 0.5  # even over 0 to 1
    counts = docs.groupBy("lang").agg((F.lit(4 * SAMPLE_DOCUMENTS) / F.count(F.lit(1))).alias("share"))  # a row a language
    free = F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1
    passage = F.substring("text", (F.lit(1) + F.pmod(drawn, free)).cast("int"), F.lit(SAMPLE_CHARACTERS))
    turn = Window.partitionBy("lang").orderBy("drawn", "doc_id")
    sample = (docs.join(F.broadcast(counts), "lang").where(draw <= F.col("share")).where(F.col("text").rlike(r"\p{L}"))
              .select("doc_id", "lang", drawn.alias("drawn"), passage.alias("text"))
              .withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= SAMPLE_DOCUMENTS)
              .select("lang", "text").orderBy("lang", "text").collect())
    languages = sorted({r["lang"] for r in sample})
    model = ByteTagger(languages)
    if languages:
        codes, counts = byte_windows([r["text"] for r in sample], WINDOW // 2)
        model.fit(codes, np.repeat([languages.index(r["lang"]) for r in sample], counts))
    return model


def identify_languages(docs: DataFrame, model: ByteTagger, into: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """All columns of ``docs`` plus the predicted language and its score, read from the text alone.

    ``into`` names the two new columns. A text that is null or has no letter is ``und`` with
    score 0, as is every text when the model knows no language. Repeated rows get equal
    results; an empty table stays empty; columns that already have the new names are replaced.
    """
    docs = docs.drop(*into)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                languages, scores = zip(*model.predict(some["text"].to_pylist()))
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(languages, pa.string()),
                                                  pa.array(scores, pa.float64())],
                                                 names=[*some.schema.names, *into])

    schema = StructType([*docs.schema, StructField(into[0], StringType()), StructField(into[1], DoubleType())])
    return docs.mapInArrow(predicted, schema)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that the model never learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model fitted on those not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
