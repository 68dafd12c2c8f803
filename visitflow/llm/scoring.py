"""Score texts by a lattice of subwords.

A public subword vocabulary gives every word a lattice: each way to spell it in pieces
is a path. The word's probability is the sum over all paths, by a forward recursion in
log space. The vocabulary's scores are the starting weights; one pass of expected
counts over all distinct training words fits them to the corpus. A token's probability
mixes its share of the training tokens with this spelling probability, so words never
seen still get one, and all probabilities sum to one.

The learned table has one row per distinct word. Texts never meet it in one place:
documents are gathered in chunks, each chunk asks for its own distinct words, and the
answers return to the chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.encoding import vocabulary_path
from visitflow.llm.tables import read_table, stored

PIECE_VOCABULARY = "piece_bpe_32k.model"
# Tokens of whole documents whose distinct words are looked up together.
CHUNK_TOKENS = 8_000_000
# The end of a text, as a token: no word holds white space.
END = b"\n"


class SubwordLattice:
    """A trie over vocabulary pieces with a log weight per piece.

    A word is spelled as a space and its UTF-8 bytes. Pieces that begin with the space start
    a word, the others continue it; each kind's weights sum to one, and ``stop`` is the
    probability that a word ends after a piece.
    """

    def __init__(self, pieces: list[bytes], weights: np.ndarray, stop: float = 0.3):
        nodes, steps = [{}], []
        self.ends = np.empty(len(pieces), np.int64)
        for i, piece in enumerate(pieces):
            at = 0
            for byte in piece:
                if byte not in nodes[at]:
                    nodes[at][byte] = len(nodes)
                    steps.append((at, byte, len(nodes)))
                    nodes.append({})
                at = nodes[at][byte]
            self.ends[i] = at
        # Node 0 is "no piece"; the root is the last row.
        self.root = len(nodes)
        self.next = np.zeros((self.root + 1, 256), np.int32)
        if steps:
            before, byte, after = np.array(steps).T
            self.next[np.where(before == 0, self.root, before), byte] = after
        self.longest = max(map(len, pieces), default=0)
        self.starts = np.array([p[:1] == b" " for p in pieces], bool)
        self.fit(weights, stop)

    @classmethod
    def from_vocabulary(cls, path: str) -> SubwordLattice:
        """Pieces of a public vocabulary; a merge's rank (its score) sets its weight, the earlier the heavier."""
        from sentencepiece import SentencePieceProcessor

        model, weights = SentencePieceProcessor(model_file=path), {}
        for i in range(model.get_piece_size()):
            if model.is_control(i) or model.is_unknown(i):
                continue
            name = model.id_to_piece(i)
            piece = bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
            # Lower-case words with one leading space: other pieces can never occur.
            if b" " not in piece[1:] and piece == piece.lower():
                weights[piece] = weights.get(piece, 0) + 1 / (10 + min(-model.get_score(i), 1e6) + 1e4 * model.is_byte(i))
        return cls(list(weights), np.array(list(weights.values())))

    def fit(self, weights: np.ndarray, stop: float) -> None:
        """Set the pieces' relative weights and the stop probability."""
        shares = np.array(weights, float)
        for kind in (self.starts, ~self.starts):
            shares[kind] /= shares[kind].sum()
        self.stop = stop
        self.weight = np.full(self.root + 1, -np.inf)
        self.weight[self.ends] = np.log(shares) + np.log1p(-stop)

    def _edges(self, letters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """Pieces found in words of equal length (byte, word): (from, to, words, nodes, weights)."""
        for start in range(len(letters)):
            words = np.arange(letters.shape[1])
            nodes = np.full(len(words), self.root, np.int32)
            for stop in range(start, min(len(letters), start + self.longest)):
                nodes = self.next[nodes, letters[stop, words]]
                alive = nodes > 0
                words, nodes = words[alive], nodes[alive]
                if not len(words):
                    break
                weights = self.weight[nodes]
                whole = weights > -np.inf
                if whole.any():
                    yield start, stop + 1, words[whole], nodes[whole], weights[whole]

    def _forward(self, letters: np.ndarray, edges) -> np.ndarray:
        reached = np.full((len(letters) + 1, letters.shape[1]), -np.inf)
        reached[0] = 0
        for start, stop, words, _, weights in edges:
            reached[stop, words] = np.logaddexp(reached[stop, words], reached[start, words] + weights)
        return reached

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's probability, summed over all its spellings."""
        result = np.empty(len(words))
        for at, letters in _by_length(words):
            result[at] = self._forward(letters, self._edges(letters))[-1] + np.log(self.stop) - np.log1p(-self.stop)
        return result

    def expected_counts(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is expected in the spellings of ``words``."""
        found = np.zeros(self.root + 1)
        for _, letters in _by_length(words):
            edges = list(self._edges(letters))
            forward = self._forward(letters, edges)
            backward = np.full_like(forward, -np.inf)
            backward[-1] = 0
            for start, stop, some, nodes, weights in reversed(edges):
                onward = weights + backward[stop, some]
                backward[start, some] = np.logaddexp(backward[start, some], onward)
                found += np.bincount(nodes, np.exp(forward[start, some] + onward - forward[-1, some]), self.root + 1)
        return found[self.ends]


def _by_length(words: list[bytes], at_once: int = 20_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as a (byte, word) matrix, each after a space, with their positions."""
    lengths = np.array([len(w) for w in words], np.int64)
    order = np.argsort(lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(words) else []:
        # Long words come few at a time, to bound the lattice held.
        most = max(1, at_once * 16 // (int(lengths[same[0]]) + 16))
        for at in range(0, len(same), most):
            some = same[at:at + most]
            joined = b"".join(b" " + words[i] for i in some)
            yield some, np.ascontiguousarray(np.frombuffer(joined, np.uint8).reshape(len(some), -1).T)


def _chunked(docs: DataFrame) -> DataFrame:
    """Documents as numbers into their chunk's word list, and those lists.

    Rows with ``words`` null are documents; the others are one distinct word of a chunk
    each, with its count in the chunk's training documents.
    """
    schema = "chunk long, doc_id long, held_out boolean, tokens binary, word binary, number int, count long"

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, turn, size = TaskContext.get().partitionId(), 0, 0

        class Numbers(dict):
            def __missing__(self, word: bytes) -> int:
                self[word] = len(self)
                return self[word]

        numbers, trained, compress = Numbers(), [], zstandard.ZstdCompressor(level=1).compress

        def finish() -> Iterator[pd.DataFrame]:
            counts = np.bincount(np.concatenate([np.zeros(0, "<i4"), *trained]), minlength=len(numbers))
            words = list(numbers)
            for at in range(0, len(words), 100_000):
                stop = min(at + 100_000, len(words))
                yield pd.DataFrame({"chunk": part << 32 | turn, "doc_id": None, "held_out": None, "tokens": None,
                                    "word": words[at:stop], "number": np.arange(at, stop), "count": counts[at:stop]})

        for batch in batches:
            for at in range(0, len(batch), 200):
                rows, some = [], batch[at:at + 200]
                for doc, held, text in zip(some["doc_id"].astype("Int64"), some["held_out"], some["text"]):
                    found = [*(text or "").encode().lower().split(), END]
                    ids = np.fromiter(map(numbers.__getitem__, found), "<i4", len(found))
                    rows.append((part << 32 | turn, doc, held, compress(ids.tobytes()), None, None, None))
                    size += len(ids)
                    if not held:
                        trained.append(ids)
                yield pd.DataFrame(rows, columns=["chunk", "doc_id", "held_out", "tokens", "word", "number", "count"]
                                   ).astype({"doc_id": "Int64"})
                if size >= CHUNK_TOKENS:
                    yield from finish()
                    numbers, trained, size, turn = Numbers(), [], 0, turn + 1
        if size:
            yield from finish()

    return docs.select(F.col("doc_id").cast("long"), "held_out", "text").mapInPandas(chunks, schema)


def fit_lattice(words: DataFrame, lattice: SubwordLattice) -> SubwordLattice:
    """Weigh the pieces by their expected counts over all distinct training words."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = sum((lattice.expected_counts(b["word"].tolist()) for b in batches), np.zeros(len(lattice.ends)))
        yield pd.DataFrame({"piece": np.flatnonzero(found), "n": found[found > 0]})

    # One row per vocabulary piece, whatever the corpus.
    rows = words.select("word").mapInPandas(counts, "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n"))
    expected = np.zeros(len(lattice.ends))
    for row in rows.collect():
        expected[row["piece"]] = row["n"]
    if expected.sum():
        # Unseen pieces keep a small share, so that every word stays possible.
        lattice.fit(expected + 0.01, expected[lattice.starts].sum() / (expected.sum() + 1))
    return lattice


def score_texts(docs: DataFrame, held_out: Column, vocabulary: str) -> DataFrame:
    """Log10 probability of every text, learned from the rows where ``held_out`` is false.

    Words are runs between ASCII white space with A-Z in lower case; each text ends with one
    more token. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one word frequencies), ``score`` (word
    frequencies mixed with spellings) and ``spelling_score`` (the lattice alone). A null text counts as empty; repeated rows are counted and scored each;
    an empty table gives an empty result. Other columns are ignored.
    """
    chunks = stored(_chunked(docs.select("doc_id", "text", held_out.alias("held_out"))), "scoring")
    asked = chunks.where("word IS NOT NULL").select("chunk", "word", "number", "count")
    words = stored(asked.groupBy("word").agg(F.sum("count").alias("count")), "scoring-words")
    seen = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    total, distinct = int(seen[0]), int(seen[1])
    lattice = fit_lattice(words.where((F.col("count") > 0) & (F.col("word") != F.lit(bytearray(END)))),
                          SubwordLattice.from_vocabulary(vocabulary))

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = batch["count"].to_numpy()
            # New tokens share what (distinct + 1) training tokens would have.
            spelled = lattice.log_probabilities(batch["word"].tolist()) + np.log((distinct + 1) / (distinct + 2))
            spelled[batch["word"] == END] = -np.log(distinct + 2)
            with np.errstate(divide="ignore"):
                mixed = np.logaddexp(np.log(counts), np.log(distinct + 1) + spelled) - np.log(total + distinct + 1)
            yield pd.DataFrame({"word": batch["word"], "total": counts, "score": (mixed / np.log(10)).astype("f4"),
                                "spelling": (spelled / np.log(10)).astype("f4")})

    values = stored(words.mapInPandas(weighed, "word binary, total long, score float, spelling float"), "scoring-values")
    answers = asked.join(values, "word").select(F.col("chunk").alias("asker"), "number", "total", "score", "spelling")

    def scored(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        answers, decompress = answers.sort_values("number"), zstandard.ZstdDecompressor().decompress
        counts = answers["total"].to_numpy()
        table = np.stack([counts > 0, np.log10((counts + 1) / (total + distinct + 1)), answers["score"].to_numpy(float),
                          answers["spelling"].to_numpy(float)])
        tokens = [np.frombuffer(decompress(t), "<i4") for t in texts["tokens"]]
        sums = [table[:, t].sum(axis=1) for t in tokens]
        known, base, score, spelling = np.array(sums).reshape(-1, 4).T
        return pd.DataFrame({"doc_id": texts["doc_id"].astype("Int64"), "held_out": texts["held_out"],
                             "n_tokens": [len(t) for t in tokens], "n_known": known.astype(np.int64),
                             "train_tokens": total, "base_score": base, "score": score, "spelling_score": spelling})

    texts = chunks.where("word IS NULL").select("chunk", "doc_id", "held_out", "tokens")
    return texts.groupBy("chunk").cogroup(answers.groupBy("asker")).applyInPandas(
        scored, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
                "score double, spelling_score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fixed seventh of them is held out from training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return score_texts(read_table(spark, data_dir, "documents"), held_out, vocabulary_path(PIECE_VOCABULARY))
