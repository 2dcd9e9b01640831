"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprints at most ``radius`` bits apart agree on one of ``radius + 1``
blocks of bits, so only fingerprints that share a block are compared.  A block
that too many share is divided again: its members must also agree on one block
of the remaining bits.  Groups are thus bounded at any corpus size and in any
cluster of near copies, and no close pair is lost.  From each group only as
many links are kept as connect it.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetspark.llm.batches import text_slices
from fleetspark.llm.columns import free_names
from fleetspark.llm.components import connected_components
from fleetspark.session import checkpoint_root, ship_package

BITS = 64
HASH_SEED = 42
# Distinct fingerprints compared with each other in one task step.
MAX_GROUP = 2048
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash(text: bytes, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a UTF-8 text's word shingles.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A
    bit is set when more than half of the shingle hashes have it.  A text of
    fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) \
        if len(words) >= shingle else [b" ".join(words)]
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64, count)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, count, 100_000):
        part = hashes[start:start + 100_000].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.int64)[0])


def _simhashes(texts: pa.Array, shingle: int) -> pa.Array:
    found = [simhash(text, shingle) for part in text_slices(texts)
             for text in part.cast(pa.binary()).to_pylist()]
    return pa.array(found, pa.int64())


def block_masks(depth: int, blocks: int) -> list[int]:
    """Signed masks of the bits fixed after dividing ``depth`` times, children side by side."""
    paths = [(0, np.arange(BITS))]
    for _ in range(depth):
        paths = [(mask | sum(1 << int(b) for b in part), np.setdiff1d(rest, part))
                 for mask, rest in paths for part in np.array_split(rest, blocks)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask, _ in paths]


def spanning_links(prints: np.ndarray, ends: np.ndarray, radius: int) -> list[np.ndarray]:
    """Links (as positions) that connect what lies within ``radius`` bits, for every group.

    Groups are the ranges that ``ends`` bounds.  Each member is compared with
    the one ``gap`` places on, for all gaps, so memory stays linear.
    """
    starts, sizes = ends[:-1], np.diff(ends)
    root = np.arange(len(prints))
    last = np.repeat(ends[1:], sizes)
    group = np.repeat(np.arange(len(sizes)), sizes)
    links: list[list[tuple[int, int]]] = [[] for _ in sizes]
    here = np.arange(len(prints))
    for gap in range(1, int(sizes.max(initial=0))):
        here = here[here + gap < last[here]]
        near = np.bitwise_count(prints[here] ^ prints[here + gap]) <= radius
        one = here[near]
        for i in one[root[one] != root[one + gap]]:
            a, b = root[i], root[i + gap]
            if a != b:
                own = root[starts[group[i]]:last[i]]
                own[own == b] = a
                links[group[i]].append((i, i + gap))
    return [np.array(x, np.int64).reshape(-1, 2) for x in links]


def _links(nodes: DataFrame, radius: int, max_group: int) -> DataFrame:
    """Links between the ids of ``nodes`` (print, id) that connect all close fingerprints."""
    blocks = radius + 1
    if max_group < 2 ** blocks:
        raise ValueError(f"groups can be divided down to {2 ** blocks} fingerprints, not to {max_group}")

    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def linked(prints: pa.Array, ids: pa.Array) -> pa.Array:
        sizes = prints.value_lengths().to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        flat = prints.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        names = ids.flatten().to_numpy(zero_copy_only=False)
        found = spanning_links(flat, ends, radius)
        pairs = np.concatenate([np.zeros((0, 2), np.int64), *found])
        return pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum([len(x) for x in found])]), pa.int32()),
            pa.StructArray.from_arrays([pa.array(names[pairs[:, k]], pa.int64()) for k in (0, 1)], ["a", "b"]))

    level, depth, links = nodes.withColumn("path", F.lit(0)), 1, None
    while True:
        masks = F.array(*map(F.lit, block_masks(depth, blocks)))
        level = (level.select("print", "id", "path",
                              F.posexplode(F.slice(masks, F.col("path") * blocks + 1, blocks)).alias("part", "mask"))
                 .select("print", "id", (F.col("path") * blocks + F.col("part")).alias("path"),
                         F.col("print").bitwiseAND(F.col("mask")).alias("block")))
        large = (level.groupBy("path", "block").count().filter(F.col("count") > max_group)
                 .select("path", "block").checkpoint())
        divide = not large.isEmpty()
        small = level.join(large, ["path", "block"], "left_anti") if divide else level
        found = (small.groupBy("path", "block").agg(F.collect_list(F.struct("print", "id")).alias("all"))
                 .filter(F.size("all") > 1)
                 .select(F.explode(linked("all.print", "all.id")).alias("link")).select("link.a", "link.b"))
        links = found if links is None else links.union(found)
        if not divide:
            return links
        level, depth = level.join(large, ["path", "block"], "left_semi").drop("block"), depth + 1


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3,
                    radius: int = 3, max_group: int = MAX_GROUP) -> DataFrame:
    """Group documents linked by fingerprints at most ``radius`` bits apart.

    Returns (id, ``fingerprint`` as 16 hex digits, ``component_id``), one row
    per row of ``df``; the component is the smallest id that links reach.  Ids
    are whole numbers; rows that repeat an id are one document.  NULL and
    empty texts have fingerprint 0 and link like any other; rows without an id
    are in no group (NULL component).
    """
    ship_package(df.sparkSession)
    checkpoint_root(df.sparkSession)

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return _simhashes(texts, shingle)

    prints = df.select(F.col(id_col).cast("bigint").alias("id"), hashed(F.col(text)).alias("print")).checkpoint()
    nodes = prints.dropna().groupBy("print").agg(F.min("id").alias("first")).checkpoint()
    groups = connected_components(_links(nodes.withColumnRenamed("first", "id"), radius, max_group))
    return (prints.join(nodes, "print", "left").join(groups, F.col("first") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "first")).alias("component_id")))


def drop_near_duplicates(df: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3,
                         radius: int = 3) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Rows without an id stay, as do rows that repeat the id of a kept document.
    """
    gone, = free_names(df, "repeated")
    repeats = (near_duplicates(df, id_col, text, shingle, radius)
               .filter(F.col("component_id") < F.col(id_col)).select(F.col(id_col).alias(gone)).distinct())
    return df.join(repeats, F.col(id_col) == F.col(gone), "left_anti")
