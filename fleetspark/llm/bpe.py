"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The symbols of many words lie in one flat array.  Each round looks every
neighbouring pair up in the sorted pair keys by binary search, finds the
lowest rank of each word and merges that pair wherever it occurs in the word;
words without a known pair leave the array.  Words repeat, so a worker keeps
the ids of those it has met.

A text is cut at single spaces that a visible character follows.  The
vocabulary's split pattern always has a boundary there, so the parts can be
encoded on their own.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.batches import text_slices
from fleetspark.session import ship_package

# The pre-tokenisation pattern that belongs to the published byte-level vocabulary.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_UNSAFE_SPACE = re.compile(r" (?:\s|$)")
_SAFE_SPACE = re.compile(r" (?=\S)")
_NO_PAIR = np.iinfo(np.int64).max
# Words, and parts of texts, that a worker remembers before it starts afresh.
CACHED_WORDS = 400_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes take
    the code points from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length`` of every range, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class _Numbers(dict):
    """Numbers keys in the order in which they are first looked up, and lists the ``new`` ones."""

    def __init__(self) -> None:
        self.new: list = []

    def __missing__(self, key: object) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


class _Lists:
    """Numbered lists of ids in one array that grows in large steps."""

    def __init__(self) -> None:
        self._ids, self._ends, self._count = np.zeros(1 << 16, np.int32), np.zeros(1 << 14, np.int64), 0

    def extend(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        start, count = self._ends[self._count], self._count + len(sizes)
        if start + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, 2 * (start + len(ids)))
        if count >= len(self._ends):
            self._ends = np.resize(self._ends, 2 * count + 1)
        self._ids[start:start + len(ids)] = ids
        self._ends[self._count + 1:count + 1] = start + np.cumsum(sizes)
        self._count = count

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these lists, one after the other, and how many each has."""
        starts = self._ends[numbers]
        lengths = self._ends[numbers + 1] - starts
        return self._ids[_ranges(starts, lengths)], lengths


def _bounds(lengths: np.ndarray, counts: Sequence[int]) -> np.ndarray:
    """Where groups of ``counts`` neighbouring lists begin and end."""
    return np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]


class Bpe:
    """A byte-level BPE vocabulary, small enough to be sent to every worker."""

    def __init__(self, tokens: Sequence[bytes], merges: Sequence[tuple[int, int, int]],
                 special: dict[str, int]):
        """``tokens`` by id; ``merges`` as (left, right, merged) ids by rank."""
        self.special = special
        self.size = len(tokens)
        table = np.array(merges, dtype=np.int64).reshape(-1, 3)
        keys = table[:, 0] * self.size + table[:, 1]
        self.ranks = np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.ranks], table[:, 2]
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.token_ends = np.cumsum([0, *map(len, tokens)])
        single = {t: i for i, t in enumerate(tokens) if len(t) == 1}
        self.of_byte = np.array([single.get(bytes([b]), 0) for b in range(256)], dtype=np.int64)
        self._forget()

    @classmethod
    def load(cls, path: str) -> Bpe:
        """Read a vocabulary in the JSON format of the ``tokenizers`` library."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, vocab = byte_letters(), dict(spec["model"]["vocab"])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        for text, i in vocab.items():
            tokens[i] = bytes(letters[c] for c in text)
        for text, i in special.items():
            tokens[i] = text.encode()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        return cls(tokens, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], special)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_words", "_parts", "_of_word", "_of_part")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def _forget(self) -> None:
        self._words, self._of_word = _Numbers(), _Lists()
        self._parts, self._of_part = _Numbers(), _Lists()

    def _rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The merge rank of the pairs that start at ``at``, by binary search."""
        pair = symbols[at] * self.size + symbols[at + 1]
        found = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[found] == pair, self.ranks[found], _NO_PAIR)

    def merge(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in one array, and how many each word has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word, length = np.flatnonzero(sizes), sizes[sizes > 0]
        rank = np.append(self._rank(symbols, np.arange(len(symbols) - 1)), _NO_PAIR) \
            if len(symbols) else symbols
        rank[np.cumsum(length) - 1] = _NO_PAIR  # no pair reaches into the next word
        out, done = np.zeros(len(symbols), np.int32), []
        room = np.cumsum(sizes) - sizes
        while len(word):
            best = np.minimum.reduceat(rank, np.cumsum(length) - length)
            if (ended := best == _NO_PAIR).any():
                kept = np.repeat(~ended, length)
                at = _ranges(room[word[ended]], length[ended])
                out[at] = symbols[~kept]
                done.append(at)
                sizes[word[ended]] = length[ended]
                symbols, rank = symbols[kept], rank[kept]
                word, length, best = word[~ended], length[~ended], best[~ended]
                if not len(word):
                    break
            left = np.flatnonzero(rank == np.repeat(best, length))
            if (close := np.diff(left) == 1).any():  # in "aaa" the first pair wins
                run = np.maximum.accumulate(np.where(np.append(True, ~close), np.arange(len(left)), 0))
                left = left[(np.arange(len(left)) - run) % 2 == 0]
            symbols[left] = self.merged[rank[left]]
            rank[left] = rank[left + 1]  # a last symbol stays the last
            length -= np.bincount(np.searchsorted(np.cumsum(length), left, "right"), minlength=len(length))
            kept = np.ones(len(symbols), bool)
            kept[left + 1] = False
            left -= np.arange(len(left))
            last = np.cumsum(length) - 1
            symbols, rank = symbols[kept], rank[kept]
            changed = np.concatenate([left, left[left > 0] - 1])
            changed = changed[changed < len(symbols) - 1]
            rank[changed] = self._rank(symbols, changed)
            rank[last] = _NO_PAIR
        return out[np.sort(np.concatenate([np.zeros(0, np.int64), *done]))], sizes

    def _learn(self) -> None:
        """Encode the parts met for the first time, by words that many parts share.

        A part follows a space that is not written out; one that begins a text
        has a space in front instead.  A special token is a tuple.
        """
        words, counts = [], []
        for part in self._parts.new:
            if isinstance(part, tuple):
                words.append(part)
                counts.append(1)
            elif part.isalpha():  # most parts are one word
                words.append(" " + part)
                counts.append(1)
            else:
                own = WORDS.findall(part[1:] if part[:1] == " " else " " + part)
                words += own
                counts.append(len(own))
        self._parts.new.clear()
        numbers = np.fromiter(map(self._words.__getitem__, words), np.int64, len(words))
        new = self._words.new
        plain = [b"" if isinstance(w, tuple) else w.encode("utf-8", "replace") for w in new]
        ids, sizes = self.merge(plain)
        if special := [i for i, w in enumerate(new) if isinstance(w, tuple)]:
            ids = np.insert(ids, np.cumsum(sizes)[special], [self.special[new[i][0]] for i in special])
            sizes[special] = 1
        new.clear()
        self._of_word.extend(ids, sizes)
        ids, lengths = self._of_word.take(numbers)
        self._of_part.extend(ids, np.diff(_bounds(lengths, counts)))

    def encode(self, texts: Sequence[str], special: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in one int32 array, and the bounds of each text in it.

        With ``special`` the strings of special tokens become those tokens,
        otherwise they are ordinary text.
        """
        if len(self._words) > CACHED_WORDS:
            self._forget()
        if len(self._parts) > CACHED_WORDS:  # they are put together anew from the words
            self._parts, self._of_part = _Numbers(), _Lists()
        parts, counts = [], []
        marks = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) \
            if special and self.special else None
        for text in texts:
            before = len(parts)
            start = 0
            for mark in marks.finditer(text) if marks and marks.search(text) else ():
                self._cut(text[start:mark.start()], parts)
                parts.append((mark[0],))
                start = mark.end()
            self._cut(text[start:] if start else text, parts)
            counts.append(len(parts) - before)
        at = np.fromiter(map(self._parts.__getitem__, parts), np.int64, len(parts))
        if self._parts.new:
            self._learn()
        ids, lengths = self._of_part.take(at)
        return ids, _bounds(lengths, counts)

    @staticmethod
    def _cut(text: str, parts: list[str]) -> None:
        if text:
            first = len(parts)
            parts += _SAFE_SPACE.split(text) if _UNSAFE_SPACE.search(text) else text.split(" ")
            parts[first] = " " + parts[first]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of the id ranges that ``ends`` bounds; unknown ids say nothing."""
        known = (ids >= 0) & (ids < self.size)
        ids = np.where(known, ids, 0)
        lengths = np.where(known, self.token_ends[ids + 1] - self.token_ends[ids], 0)
        data = self.token_bytes[_ranges(self.token_ends[ids], lengths)].tobytes()
        at = np.concatenate([[0], np.cumsum(lengths)])[ends]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:])]


def _encoded(bpe: Bpe, texts: pa.Array, special: bool) -> pa.Array:
    lists = []
    for part in text_slices(texts):
        ids, ends = bpe.encode(part.to_pylist(), special)
        lists.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)))
    return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))


def encode(df: DataFrame, bpe: Bpe, text: str = "text", out: str = "ids",
           special: bool = True) -> DataFrame:
    """Add the token ids of a text column as ``array<int>``.

    A NULL or empty text has no ids.  Rows are kept as they are, repeated ones
    too; a column already named ``out`` is replaced.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(bpe)

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        return _encoded(shared.value, texts, special)

    return df.withColumn(out, ids_of(F.col(text)))


def decode(df: DataFrame, bpe: Bpe, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the text that the ids of a column stand for; NULL ids give the empty text."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(bpe)

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        flat = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        texts = []
        for first in range(0, len(lists), 500):
            own = ends[first:first + 501]
            texts += shared.value.decode(flat[own[0]:own[-1]], own - own[0])
        return pa.array(texts, pa.string())

    return df.withColumn(out, text_of(F.col(ids)))


def ids_digest(ids: Column | str) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    column = F.col(ids) if isinstance(ids, str) else ids
    return F.sha2(F.array_join(column.cast("array<string>"), ","), 256)
