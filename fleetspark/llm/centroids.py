"""Clustering around centroids over dictionaries of subvectors.

Vectors of whole numbers repeat themselves in parts even where they differ as a
whole.  A run of vectors is therefore stored block of dimensions by block: the
distinct subvectors of the block, and for each vector the code of its own.  A
round computes the squared distance of every distinct subvector to the
centroids once; a vector's distance is the sum over its codes.  Nothing is
rounded, so the clusters are those of the plain computation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.session import checkpoint_root, ship_package

# Vectors that share their dictionaries.
RUN_VECTORS = 16_384
# Neighbouring blocks are joined while this many vectors or more share a subvector on average.
SHARED_BY = 4
RUNS = "ids array<bigint>, widths array<int>, words array<binary>, codes array<binary>"
_CLUSTERED = "cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"

# A block's distinct subvectors, and the number of the one that each vector has.
Block = tuple[np.ndarray, np.ndarray]


def subvector_blocks(vectors: np.ndarray) -> list[Block]:
    """Dictionary-encode the columns of ``vectors``, as wide a block at a time as pays."""
    blocks = []
    for column in vectors.T:
        words, codes = np.unique(column, return_inverse=True)
        blocks.append((words[:, None], codes))
    joined = True
    while joined:
        joined, wider = False, []
        while blocks:
            (words, codes), *blocks = blocks
            if blocks:
                next_words, next_codes = blocks[0]
                pairs, both = np.unique(codes * len(next_words) + next_codes, return_inverse=True)
                if len(pairs) * SHARED_BY <= len(vectors):
                    first, second = np.divmod(pairs, len(next_words))
                    words, codes = np.hstack([words[first], next_words[second]]), both
                    joined, blocks = True, blocks[1:]
            wider.append((words, codes))
        blocks = wider
    return blocks


def distances(blocks: list[Block], centroids: np.ndarray) -> np.ndarray:
    """The squared distance of every vector to every centroid."""
    total, start = np.zeros((len(blocks[0][1]), len(centroids)), np.int64), 0
    for words, codes in blocks:
        own = centroids[:, start:start + words.shape[1]]
        total += ((words[:, None, :] - own) ** 2).sum(axis=2)[codes]
        start += words.shape[1]
    return total


def sums(blocks: list[Block], cluster: np.ndarray, count: int) -> np.ndarray:
    """The componentwise sum of each cluster's vectors, from how often it has each subvector."""
    parts = []
    for words, codes in blocks:
        seen = np.bincount(cluster * len(words) + codes, minlength=count * len(words))
        parts.append(seen.reshape(count, -1) @ words)
    return np.hstack(parts)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Store every run of (id, vector) rows as one row."""
    names = [field.split()[0] for field in RUNS.split(", ")]
    for batch in batches:
        for start in range(0, batch.num_rows, RUN_VECTORS):
            part = batch.slice(start, RUN_VECTORS)
            vectors = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
            blocks = subvector_blocks(vectors)
            row = (part.column(0).to_pylist(), [w.shape[1] for w, _ in blocks], [w.tobytes() for w, _ in blocks],
                   [c.astype(np.uint16).tobytes() for _, c in blocks])
            kinds = (pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)], names)


def _stored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[Block]]]:
    for batch in batches:
        for ids, widths, words, codes in zip(*batch.columns):
            yield ids.values, [
                (np.frombuffer(w, np.int64).reshape(-1, width), np.frombuffer(c, np.uint16).astype(np.int64))
                for width, w, c in zip(widths.as_py(), words.as_py(), codes.as_py())]


def _assigned(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task: the number, inertia and component sums of every cluster's vectors, one value a row."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, width = centroids.shape
        found = np.zeros((count, width + 2), np.int64)
        for _, blocks in _stored(batches):
            away = distances(blocks, centroids)
            nearest = away.argmin(axis=1)
            found[:, 0] += np.bincount(nearest, minlength=count)
            np.add.at(found[:, 1], nearest, away.min(axis=1))
            found[:, 2:] += sums(blocks, nearest, count)
        cluster, field = np.indices(found.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster.ravel(), pa.int32()), pa.array(field.ravel(), pa.int32()), pa.array(found.ravel())],
            ["cluster", "field", "value"])

    return totals


def _totals(runs: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """One row for each cluster: vectors, inertia, component sums."""
    rows = (runs.mapInArrow(_assigned(centroids), "cluster int, field int, value bigint")
            .groupBy("cluster", "field").agg(F.sum("value").alias("value")).collect())
    out = np.zeros((len(centroids), centroids.shape[1] + 2), np.int64)
    for cluster, field, value in rows:
        out[cluster, field] = value
    return out


def cluster_vectors(df: DataFrame, count: int, rounds: int, seed: int = 0, id_col: str = "vec_id",
                    vector: str = "vector") -> DataFrame:
    """Assign every vector to the nearest of ``count`` centroids that ``rounds`` rounds have moved.

    The vectors whose ids hash lowest with ``seed`` are the first centroids.  A
    round assigns all vectors (ties go to the smaller cluster number) and moves
    each centroid to the mean of its vectors, rounded down; one without
    vectors stays.  Returns (id, ``cluster``, squared ``distance``,
    ``cluster_inertia``, ``inertia``, ``centroid_sha256``): distances summed over
    the cluster and over all, and the digest of the centroid's components.

    Vectors are arrays of whole numbers; a shorter one is filled with zeros.
    Squared distances, and their sums, must stay below 2^63.  Rows with a NULL
    id, a NULL in the vector or an empty one take no part; repeated rows each
    count.  With fewer vectors than ``count`` each is a centroid; without any
    the result is empty.  Only the totals of each cluster reach the driver.
    """
    spark = df.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    rows = (df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector).cast("array<bigint>").alias("vector"))
            .dropna().filter("size(vector) > 0 and not exists(vector, x -> x is null)"))
    schema = f"`{id_col}` bigint, {_CLUSTERED}"
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return spark.createDataFrame([], schema)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector")))
    rows = rows.withColumn("vector", F.when(F.size("vector") < width, filled).otherwise(F.col("vector")))
    first = (rows.withColumn("draw", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256))
             .orderBy("draw", "vector").limit(count).collect())
    centroids = np.array([r["vector"] for r in first], np.int64)
    runs = rows.select("id", "vector").mapInArrow(_runs, RUNS).checkpoint()
    for _ in range(rounds):
        found = _totals(runs, centroids)
        filled = found[:, 0] > 0
        centroids = centroids.copy()
        centroids[filled] = found[filled, 2:] // found[filled, :1]
    inertia = _totals(runs, centroids)[:, 1]
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids])

    def clustered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blocks in _stored(batches):
            away = distances(blocks, centroids)
            nearest = away.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(nearest, pa.int32()), pa.array(away.min(axis=1)), pa.array(inertia[nearest]),
                 pa.array(np.full(len(nearest), inertia.sum())), pa.array(digests[nearest], pa.string())],
                [id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return runs.mapInArrow(clustered, schema)
