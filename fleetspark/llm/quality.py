"""Document quality from a chain of line labels.

A linear-chain conditional random field labels every line good or bad.  A
line's features describe its characters and words and those of the lines
before and after it; transitions let neighbours agree.  The document's score
is the mean probability of its lines to be good, weighted by their length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.batches import text_slices
from fleetspark.session import ship_package

# Kinds of characters whose share of a line is a feature.
_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"|", b"*#$%&@~^=+<>{}[]\\/_", b".,;:'\"()-",
          bytes(range(128, 256)))
_OWN = len(_KINDS) + 5
FEATURES = 3 * _OWN + 1
# Labelled documents that the model is fitted on at most.
MAX_TRAINING_DOCUMENTS = 4000
_WORD_HASH = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_WORD_HASH[[9, 10, 11, 12, 13, 32]] = 0


def _lines(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of all lines of the texts in ``data``, and the first line of each text."""
    breaks = np.flatnonzero(data == 10)
    counts = np.diff(np.searchsorted(breaks, ends))
    first = np.concatenate([[0], np.cumsum(counts + 1)])
    starts = np.zeros(first[-1], np.int64)
    inner = np.ones(first[-1], bool)
    inner[first[:-1]] = False
    starts[first[:-1]], starts[inner] = ends[:-1], breaks + 1
    stops = np.append(starts[1:], 0) - 1
    stops[first[1:] - 1] = ends[1:]
    return starts, stops, first


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features (lines x FEATURES) and lengths of all lines, and the first line of each text."""
    texts = texts.cast(pa.large_binary())
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    starts, stops, first = _lines(data, ends)
    length = stops - starts
    own = np.zeros((len(starts), _OWN), np.float32)
    for k, kind in enumerate(_KINDS):
        table = np.zeros(256, bool)
        table[list(kind)] = True
        total = np.concatenate([[0], np.cumsum(table[data], dtype=np.int32)])
        own[:, k] = (total[stops] - total[starts]) / np.maximum(length, 1)
    blank = np.concatenate([[True], _WORD_HASH[data] == 0])
    words = np.flatnonzero(blank[:-1] & ~blank[1:])
    if len(words):
        line = np.searchsorted(starts, words, "right") - 1
        number = np.bincount(line, minlength=len(starts))
        hashes = np.add.reduceat(_WORD_HASH[data], words)
        again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])])
        own[:, -5] = np.bincount(line, again, len(starts)) / np.maximum(number, 1)
        own[:, -4] = length / np.maximum(number, 1) / 10
        own[:, -3] = np.log1p(number) / 4
    own[:, -2] = length == 0
    own[:, -1] = 1
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.hstack([own, before, after, own[:, :1] * own[:, -3:-2]]), length + 1, first


class LineCrf:
    """Weights of the line features, and the logarithms of the transition factors."""

    def __init__(self, weights: np.ndarray, transitions: np.ndarray):
        self.weights, self.transitions = weights, transitions

    def _pass(self, odds: np.ndarray, order: list[np.ndarray], step: int, factors: np.ndarray) -> np.ndarray:
        """Log odds that reach each line from its neighbour on one side, over all texts at once."""
        sent = np.zeros(len(odds))
        for lines in order:
            r = np.exp(np.clip(odds[lines + step] + sent[lines + step], -30, 30))
            sent[lines] = np.log((factors[0, 1] + factors[1, 1] * r) / (factors[0, 0] + factors[1, 0] * r))
        return sent

    def messages(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The log odds of each line by itself, from the lines before it and from those after it."""
        odds = np.clip(features @ self.weights, -30, 30)
        counts = np.diff(first)
        by_length = np.argsort(-counts, kind="stable")
        starts, counts = first[:-1][by_length], counts[by_length]
        open_ = np.searchsorted(-counts, -np.arange(1, counts.max(initial=1)), "left")
        factors = np.exp(self.transitions)
        forward = self._pass(odds, [starts[:n] + t for t, n in enumerate(open_, 1)], -1, factors)
        back = starts + counts - 1
        backward = self._pass(odds, [back[:n] - t for t, n in enumerate(open_, 1)], 1, factors.T)
        return odds, forward, backward

    def score(self, texts: pa.Array) -> np.ndarray:
        """The length-weighted probability of each text's lines to be good."""
        features, length, first = line_features(texts)
        good = 1 / (1 + np.exp(-np.clip(sum(self.messages(features, first)), -30, 30)))
        return np.add.reduceat(good * length, first[:-1]) / np.add.reduceat(length, first[:-1])

    @classmethod
    def fit(cls, features: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 120,
            rate: float = 0.2, decay: float = 1e-4) -> LineCrf:
        """Maximise the likelihood of the texts' labels on all their lines, each text counting once."""
        spread = features.std(axis=0)
        scale = np.where(spread > 0, 1 / np.maximum(spread, 1e-6), 1.0)
        features, counts = features * scale, np.diff(first)
        truth, weight = np.repeat(labels, counts).astype(float), np.repeat(1 / counts, counts) / len(counts)
        inner = np.ones(len(truth), bool)
        inner[first[1:] - 1] = False
        left = np.flatnonzero(inner)
        seen = np.zeros((2, 2))
        np.add.at(seen, (truth[left].astype(int), truth[left + 1].astype(int)), weight[left])
        model = cls(np.zeros(features.shape[1]), np.zeros((2, 2)))
        values = np.zeros(features.shape[1] + 4)
        mean, square = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, steps + 1):
            odds, forward, backward = model.messages(features, first)
            good = 1 / (1 + np.exp(-np.clip(odds + forward + backward, -30, 30)))
            one, two = (odds + forward)[left], (odds + backward)[left + 1]
            joint = np.exp(model.transitions[:, :, None] + np.clip(
                np.array([[0 * one, two], [one, one + two]]), -60, 60))
            expected = (joint / joint.sum(axis=(0, 1)) * weight[left]).sum(axis=2)
            slope = np.concatenate([features.T @ ((truth - good) * weight), (seen - expected).ravel()])
            slope -= decay * values
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            values = values + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            model = cls(values[:-4], values[-4:].reshape(2, 2))
        return cls(values[:-4] * scale, model.transitions)


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality") -> LineCrf:
    """Learn from texts labelled 1 (good) or 0; rows without a label are left out.

    ``labelled`` is a sample of at most :data:`MAX_TRAINING_DOCUMENTS` rows,
    whose line features are gathered; a larger one is refused.  Without rows
    of both labels every text scores near the share of good ones.
    """
    ship_package(labelled.sparkSession)

    @F.arrow_udf("binary")
    def described(texts: pa.Array) -> pa.Array:
        found = []
        for part in text_slices(texts):
            features, _, first = line_features(part)
            found += [features[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
        return pa.array(found, pa.binary())

    rows = (labelled.filter(F.col(label).isin(0, 1)).select(described(F.col(text)).alias("lines"), F.col(label).alias("y"))
            .limit(MAX_TRAINING_DOCUMENTS + 1).collect())
    if len(rows) > MAX_TRAINING_DOCUMENTS:
        raise ValueError(f"more than {MAX_TRAINING_DOCUMENTS} labelled documents; take a sample")
    if not rows:
        return LineCrf(np.zeros(FEATURES), np.zeros((2, 2)))
    parts = [np.frombuffer(r["lines"], np.float32).reshape(-1, FEATURES) for r in rows]
    return LineCrf.fit(np.concatenate(parts), np.cumsum([0, *map(len, parts)]), np.array([r["y"] for r in rows]))


def score_quality(df: DataFrame, model: LineCrf, text: str = "text", out: str = "score") -> DataFrame:
    """Add each text's quality between 0 and 1; NULL counts as empty, and empty texts are scored too."""
    ship_package(df.sparkSession)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [model.score(part) for part in text_slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return df.withColumn(out, scored(F.col(text)))
