"""Fast, exact tokenization of whole texts inside tasks.

Both vocabularies cut a text into words before applying merges, so the ids of a
text are the ids of its words in order. Text repeats words far more often than it
introduces them: each distinct word is encoded once and its ids are kept in a bounded
cache, which later tasks of the same worker process use too. Texts whose white space
could fall inside a word's token are encoded whole by the tokenizer, so the ids always
equal those of a plain encode.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"

# Words kept per worker process; with their ids they take some 50 MB.
CACHED_WORDS = 1_000_000
# Texts are encoded together up to so many characters.
CHUNK_CHARACTERS = 2_000_000


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

# Byte-level vocabularies spell each byte as one printable character: printable Latin-1
# characters stand for themselves, the other bytes for the characters from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_SYMBOLS = np.arange(256, dtype="<u4")
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_SYMBOLS[_OTHERS] = 0x100 + np.arange(len(_OTHERS))
# Marks that form a unit of their own after a word; apostrophes and <| |> may not.
PUNCTUATION = '!"#$%&()*+,-./:;=?@[]^_{}~'


def joined_ranges(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[start:start + size]`` of each range, one after the other."""
    return values[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes.

    ``spaced`` says that the vocabulary is byte-level: white space is part of the
    text and a word's token includes the space before it. Otherwise white space only
    separates words and is dropped.

    A special token's string in a text becomes that token, as the tokenizer does by default;
    with ``plain_specials`` it is encoded like any other characters.
    """

    def __init__(self, path: str, spaced: bool, plain_specials: bool = False):
        # One thread per task: Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_specials
        self.spaced = spaced
        self._forget()
        # A separator that never merges with its neighbours, to encode many new words in one call.
        self.separator = "\n" if spaced else " \x01 "
        self.separator_id = self._ids(self.separator)[0]
        # White space before more white space, or at the end, may be part of a longer token.
        space = r"\s\v\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
        unusual = [rf"[ \n](?:[{space}]|\z)|\x00"] if spaced else []
        if not plain_specials:
            unusual += [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Texts that are encoded whole.
        self.irregular = "|".join(unusual)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _plain(self, text: str) -> bytes:
        return np.array(self._ids(text), dtype="<u4").tobytes()

    def _forget(self) -> None:
        """Empty the cache: word ``i`` has the ids from ``starts[i]`` on, ``sizes[i]`` of them."""
        self.words = pa.array([], pa.string())
        self.ids, self.starts, self.sizes = np.empty(0, "<u4"), np.empty(0, "i8"), np.empty(0, "i8")

    def _letters(self, words: pa.Array) -> list[list[int]]:
        """Ids of words of Latin-1 letters, each of which is one unit for the merges."""
        if not len(words):
            return []
        joined = "\n".join(words.to_pylist())
        if not self.spaced:
            joined = joined.lower()
        spelled = BYTE_SYMBOLS[np.frombuffer(joined.encode(), np.uint8)].tobytes().decode("utf-32-le")
        tokenize = self.tokenizer.model.tokenize
        return [[t.id for t in tokenize(w)] for w in spelled.split(chr(BYTE_SYMBOLS[ord("\n")]))]

    def _others(self, words: list[str]) -> list[list[int]]:
        """Ids of words of any kind."""
        found = [[] if w.split() == [w.removeprefix(" ")] and "\x01" not in w else self._ids(w) for w in words]
        rest = [i for i, ids in enumerate(found) if not ids and words[i]]
        for at in range(0, len(rest), 5000):  # many words in one call
            part = rest[at:at + 5000]
            ids, start = self._ids(self.separator.join([words[i] for i in part])), 0
            stops = [*np.flatnonzero(np.array(ids) == self.separator_id).tolist(), len(ids)]
            for i, stop in zip(part, stops, strict=True):
                found[i] = ids[start:stop]
                start = stop + 1
        return found

    def _encoded_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, joined, and how many each word has.

        Letters followed by punctuation are two units, which many words share.
        """
        cores = pc.utf8_rtrim(words, characters=PUNCTUATION)
        simple = pc.match_substring_regex(cores, f"^{' ?' if self.spaced else ''}[A-Za-zªµºÀ-ÖØ-öø-ÿ]+$")
        letters = cores.filter(simple).dictionary_encode()
        ends = pc.replace_substring_regex(words.filter(simple), "^[^!-/:-@\\[-`{-~]+", "").dictionary_encode()
        units = [*self._letters(letters.dictionary), *self._others(ends.dictionary.to_pylist()),
                 *self._others(words.filter(pc.invert(simple)).to_pylist()), []]
        simple = simple.to_numpy(zero_copy_only=False)
        used = np.full((len(words), 2), len(units) - 1)
        used[simple, 0] = letters.indices.to_numpy()
        used[simple, 1] = len(letters.dictionary) + ends.indices.to_numpy()
        used[~simple, 0] = len(letters.dictionary) + len(ends.dictionary) + np.arange((~simple).sum())
        sizes = np.fromiter(map(len, units), "i8", len(units))
        ids = np.fromiter(chain.from_iterable(units), "<u4", sizes.sum())
        return joined_ranges(ids, (np.cumsum(sizes) - sizes)[used.ravel()], sizes[used.ravel()]), sizes[used].sum(axis=1)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the cache holds each distinct word; unknown ones are added."""
        if len(self.words) > CACHED_WORDS:
            self._forget()
        places = pc.index_in(words, value_set=self.words)
        new = words.filter(places.is_null())
        places = places.fill_null(-1).to_numpy().astype("i8")
        if len(new):
            ids, sizes = self._encoded_words(new)
            places[places < 0] = np.arange(len(self.words), len(self.words) + len(new))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, ids])
            self.words = pa.concat_arrays([self.words, new])
        return places

    def _encode_together(self, texts: list[str | None]) -> list[bytes]:
        column = pa.array(texts, pa.string()).fill_null("")
        whole = {}
        if self.irregular:
            odd = pc.match_substring_regex(column, self.irregular)
            whole = {i: self._plain(texts[i]) for i in np.flatnonzero(odd.to_numpy(zero_copy_only=False)).tolist()}
            column = pc.if_else(odd, "", column)
        if self.spaced:
            column = pc.replace_substring(pc.replace_substring(column, "\n", "\x00\n\x00"), " ", "\x00 ")
        else:
            column = pc.replace_substring(column, "\n", " ")
        pieces = pc.split_pattern(column, "\x00" if self.spaced else " ")
        words = pieces.flatten().dictionary_encode()
        at = self._places(words.dictionary)[words.indices.to_numpy()]
        sizes = self.sizes[at]
        ids = joined_ranges(self.ids, self.starts[at], sizes)
        bounds = np.concatenate([[0], np.cumsum(sizes)])[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()].tolist()
        return [whole[i] if i in whole else ids[start:stop].tobytes()
                for i, (start, stop) in enumerate(zip(bounds, bounds[1:]))]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text as bytes; a null text counts as empty."""
        first, held = 0, 0
        for i, text in enumerate(texts):
            held += len(text or "")
            if held >= CHUNK_CHARACTERS:
                yield from self._encode_together(texts[first:i + 1])
                first, held = i + 1, 0
        if first < len(texts):
            yield from self._encode_together(texts[first:])


@lru_cache(maxsize=1)
def word_encoder(path: str, spaced: bool, plain_specials: bool = False) -> WordEncoder:
    """The encoder of this process, kept with its cache for the next task."""
    return WordEncoder(path, spaced, plain_specials)
