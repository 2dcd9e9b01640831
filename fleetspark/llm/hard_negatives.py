"""Hard negatives: vectors of another label that score almost as high as a positive.

A vector is turned by a random rotation and stored as the signs of its
components, one bit each, with its alignment: its length along the direction
that the signs point in.  What is left of it is turned and stored in the same
way, a few times over, and at last only by its length.  Bits of an anchor's
components, counted where a code has a 1, estimate its inner product with the
aligned parts.  By the Cauchy-Schwarz inequality the rest adds at most the
product of two lengths.  This interval holds for certain, so a vector whose
interval cannot reach the wanted scores is left out without loss; the others are
scored in whole numbers.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.session import checkpoint_root, ship_package

SHARD_ROWS = 8192
ANCHOR_BLOCK = 2048
# Codes for each vector.  Six leave a seventh to a third of the vectors to be scored.
LEVELS = 6
# Bits that an anchor's components are counted in.
ANCHOR_BITS = 8
_CODED = "struct<vector: binary, code: binary, along: binary, rest: double>"


def rotations(width: int) -> np.ndarray:
    """A random rotation for each level, in the next multiple of 64 dimensions."""
    size = -(-max(width, 1) // 64) * 64
    return np.linalg.qr(np.random.default_rng(1).standard_normal((LEVELS, size, size)))[0]


class Coded(NamedTuple):
    """Vectors with a code and an alignment for each level, and the length of what is left.

    Rows are the last axis of ``codes``, ``ones`` and ``along``, so that bits are
    counted over all rows at once.  ``ones`` is how many bits each code has set,
    times its alignment.
    """

    vectors: np.ndarray
    codes: np.ndarray
    ones: np.ndarray
    along: np.ndarray
    rest: np.ndarray

    def part(self, start: int, end: int) -> Coded:
        """The rows from ``start`` up to ``end``, not copied."""
        return Coded(self.vectors[start:end], *(x[..., start:end] for x in self[1:]))


def _by_level(vectors: np.ndarray, codes: np.ndarray, along: np.ndarray, rest: np.ndarray) -> Coded:
    """``codes`` (rows, levels, words) and ``along`` (rows, levels) with their axes turned round."""
    codes, along = np.ascontiguousarray(codes.T), np.ascontiguousarray(along.T)
    return Coded(vectors, codes, np.bitwise_count(codes).sum(axis=0) * along, along, rest)


def encode(vectors: np.ndarray, turns: np.ndarray) -> Coded:
    rest, codes, along = vectors, [], []
    for turn in turns:
        turned = rest @ turn
        ones = turned > 0
        codes.append(np.packbits(ones, axis=1, bitorder="little").view(np.uint64))
        along.append(np.abs(turned).sum(axis=1) / np.sqrt(len(turn)))
        rest = rest - (np.where(ones, 1, -1) * (along[-1] / np.sqrt(len(turn)))[:, None]) @ turn.T
    return _by_level(vectors, np.stack(codes, axis=1), np.stack(along, axis=1), np.linalg.norm(rest, axis=1))


def bounds(anchor: np.ndarray, stored: Coded, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and the highest inner product that each stored vector can have with ``anchor``."""
    turned = anchor @ turns
    low = turned.min(axis=1)
    step = np.maximum(turned.max(axis=1) - low, 1e-300) / (2 ** ANCHOR_BITS - 1)
    counts = np.rint((turned - low[:, None]) / step[:, None]).astype(np.uint8)
    near = low[:, None] + step[:, None] * counts
    counted = np.zeros(stored.along.shape, np.uint32)
    for bit in reversed(range(ANCHOR_BITS)):
        counted *= 2
        plane = np.packbits(counts >> bit & 1, axis=1, bitorder="little").view(np.uint64)
        for word, codes in zip(plane.T, stored.codes):
            counted += np.bitwise_count(codes & word[:, None])
    with_codes = 2 * (low @ stored.ones + step @ (stored.along * counted)) - near.sum(axis=1) @ stored.along
    middle = with_codes / np.sqrt(len(anchor))
    # Beside the rest of the vector: the rounding of the anchor, and that of floating point.
    rounding = np.linalg.norm(turned - near, axis=1) + 1e-9 * np.linalg.norm(anchor)
    apart = stored.rest * np.linalg.norm(anchor) * (1 + 1e-9) + rounding @ stored.along + 1e-6
    return middle - apart, middle + apart


def contenders(low: np.ndarray, high: np.ndarray, least: int, most: int, count: int) -> np.ndarray:
    """The rows that can be among the ``count`` best of those that score from ``least`` to ``most``.

    ``low`` and ``high`` are the bounds of every row's score.
    """
    rows = np.flatnonzero((high >= least) & (low <= most))
    sure = low[rows][(low[rows] >= least) & (high[rows] <= most)]
    if len(sure) >= count:
        rows = rows[high[rows] >= np.partition(sure, -count)[-count]]
    return rows


def _rows(values: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1)


def _unpacked(frame: pd.DataFrame) -> Coded:
    return _by_level(_rows(frame["vector"], np.float64), _rows(frame["code"], np.uint64).reshape(len(frame), LEVELS, -1),
                     _rows(frame["along"], np.float64), frame["rest"].to_numpy())


def _coded(df: DataFrame, turns: np.ndarray) -> DataFrame:
    """Replace ``vector`` by its components in binary, its codes and its alignments."""
    shared = df.sparkSession.sparkContext.broadcast(turns)

    @F.arrow_udf(_CODED)
    def coded(vectors: pa.Array) -> pa.Array:
        own = np.zeros((len(vectors), shared.value.shape[1]))
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        own[np.arange(own.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
        rows = encode(own, shared.value)
        return pa.StructArray.from_arrays(
            [*(pa.array([row.tobytes() for row in part], pa.binary()) for part in (own, rows.codes.T, rows.along.T)),
             pa.array(rows.rest)],
            ["vector", "code", "along", "rest"])

    return df.select("id", "label", "asks", coded("vector").alias("coded")).select("id", "label", "asks", "coded.*")


def _searched(anchors: DataFrame, stored: DataFrame, shards: int, blocks: int, turns: np.ndarray, other_label: bool,
              count: int) -> DataFrame:
    """The best rows of every shard for each of an anchor's ``wanted`` bands of scores.

    ``anchors`` has id, label, vector and wanted; returns (anchor, band, id, score).
    """
    shared = stored.sparkSession.sparkContext.broadcast(turns)

    def search(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((0, 4), np.int64)]
        if len(asked) and len(shard):
            shard = shard.sort_values("label")
            every, all_ids, labels = _unpacked(shard), shard["id"].to_numpy(), shard["label"].to_numpy()
            for anchor, label, wanted, vector in zip(asked["anchor"], asked["own"], asked["wanted"],
                                                     _rows(asked["values"], np.float64)):
                start, end = np.searchsorted(labels, label, "left"), np.searchsorted(labels, label, "right")
                rows, ids = (every, all_ids) if other_label else (every.part(start, end), all_ids[start:end])
                low, high = bounds(vector, rows, shared.value)
                barred = ids == anchor
                if other_label:
                    barred[start:end] = True
                low[barred] = high[barred] = -np.inf
                # Bands lie close together, so a row is scored once for all of them.
                in_reach = np.zeros(len(ids), bool)
                for band in wanted:
                    in_reach[contenders(low, high, band["least"], band["most"], count)] = True
                at = np.flatnonzero(in_reach)
                scores = np.rint(rows.vectors[at] @ vector).astype(np.int64)
                order = np.lexsort((ids[at], -scores))
                best, scores = ids[at[order]], scores[order]
                for band in wanted:
                    fits = np.flatnonzero((scores >= band["least"]) & (scores <= band["most"]))[:count]
                    found.append(np.stack(np.broadcast_arrays(anchor, band["band"], best[fits], scores[fits]), axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["anchor", "band", "id", "score"])

    asked = anchors.select(F.col("id").alias("anchor"), F.col("label").alias("own"), F.col("vector").alias("values"), "wanted",
                           F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    held = stored.select("id", "label", "vector", "code", "along", "rest",
                         F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = (asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block"))
             .applyInPandas(search, "anchor bigint, band bigint, id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count)


def mine_hard_negatives(df: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, least: int = 50,
                        most: int = 95, id_col: str = "vec_id", label: str = "label", vector: str = "vector") -> DataFrame:
    """For each anchor and positive, the best rows of another label within a band below the positive's score.

    An anchor's positives are the ``positives`` best other rows of its label.
    Their negatives are the ``negatives`` best rows of another label that score
    from ``least`` to ``most`` percent of what the positive scores.  Scores are
    inner products; ties go to the smaller id.  Returns (``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``,
    ``negative_score``).

    ``is_anchor`` is a SQL condition on ``df``.  Vectors hold whole numbers whose
    products add up to less than 2^53; a shorter one is filled with zeros.  Rows
    with a NULL id, label or vector, or a NULL in it, take no part, and no row
    finds its own id.  Positives that score below 0 have no negatives, as the
    band is then empty.
    """
    spark = df.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    rows = (df.select(F.col(id_col).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
                      F.col(vector).cast("array<bigint>").alias("vector"), F.expr(is_anchor).alias("asks"))
            .dropna(subset=["id", "label", "vector"]).filter("not exists(vector, x -> x is null)"))
    size, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    shards, blocks = -(-size // SHARD_ROWS) or 1, -(-asking // ANCHOR_BLOCK) or 1
    turns = rotations(width or 1)
    stored = _coded(rows, turns).checkpoint()
    anchors = stored.filter("asks").dropDuplicates(["id"])
    every = F.array(F.struct(F.lit(0).cast("bigint").alias("band"), F.lit(-(2 ** 62)).alias("least"),
                             F.lit(2 ** 62).alias("most")))
    close = (_searched(anchors.withColumn("wanted", every), stored, shards, blocks, turns, False, positives)
             .select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint())
    # Whole scores n with least * p <= 100 n <= most * p.
    p = F.col("positive_score")
    band = F.struct(p.alias("band"), (-F.floor(-p * least / 100)).alias("least"), F.floor(p * most / 100).alias("most"))
    bands = close.filter(p >= 0).groupBy("anchor").agg(F.collect_set(band).alias("wanted"))
    found = (_searched(anchors.join(bands.withColumnRenamed("anchor", "id"), "id"), stored, shards, blocks, turns, True, negatives)
             .withColumnsRenamed({"band": "positive_score", "id": "negative_id", "score": "negative_score"}))
    return close.join(found, ["anchor", "positive_score"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
