"""SimHash fingerprints and their search, in DataFrame operations alone.

A text's terms are its pairs of neighbouring words.  The hash of each term
votes on every bit of the fingerprint, with the term's length in characters as
its weight: runs of short function words, which all texts share, say little.

To find all fingerprints within a Hamming radius, the bits are cut into blocks.
Whatever differs in at most ``radius`` bits differs in at most ``radius //
blocks`` of them in one block or more.  Stored fingerprints are keyed by the bits
of each block, and a query looks up its own bits and all within that many flips.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from itertools import batched, combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.columns import free_names

# A fingerprint is this many 64-bit whole numbers.
LONGS = 2
BITS = 64 * LONGS
# Different texts that share four fifths of their five-word passages lie 4 to 20
# bits apart, most unrelated ones more than 40.
RADIUS = 20
# Fewer blocks than this need too many flips, more hold too many fingerprints each.
MIN_BLOCKS = 5
# Two 32-bit vote counters lie in one whole number: bit j and bit j + 32.
_COUNTERS = (1 << 32) + 1


def _votes(hashes: list[str], weight: str) -> list[Column]:
    return [F.sum(F.shiftrightunsigned(h, j).bitwiseAND(F.lit(_COUNTERS)) * F.col(weight))
            for h in hashes for j in range(32)]


def _print(votes: list[str], total: str) -> Column:
    """The bits whose votes are more than half of ``total``, as an array of whole numbers."""
    longs = []
    for k in range(LONGS):
        bits = F.lit(0).cast("bigint")
        for j in range(32):
            vote = F.col(votes[32 * k + j])
            for at, count in ((j, vote.bitwiseAND(F.lit((1 << 32) - 1))), (j + 32, F.shiftrightunsigned(vote, 32))):
                bits = bits.bitwiseOR(F.when(count * 2 > F.col(total), F.shiftleft(F.lit(1).cast("bigint"), at))
                                      .otherwise(F.lit(0).cast("bigint")))
        longs.append(bits)
    return F.array(*longs)


def fingerprints(df: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Replace a text column by its fingerprint, an array of whole numbers.

    Rows equal in every column come out once.  Equal texts have equal
    fingerprints; texts without a word, NULL included, have all bits 0.  Votes
    are summed where the text is read, so only counters are shuffled.  A text
    may have up to four thousand million characters of terms.
    """
    other = [c for c in df.columns if c not in (text, out)]
    whole, word, term, weight, total, *votes = free_names(
        df, "text_hash", "word", "term", "weight", "total", *(f"votes_{i}" for i in range(32 * LONGS)))
    hashes = free_names(df, *(f"hash_{k}" for k in range(LONGS)))
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+"), "")
    terms = (df.select(*other, F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias(whole), words.alias(word))
             .select(*other, whole, F.explode_outer(F.arrays_zip(
                 F.col(word).alias("one"), F.slice(F.col(word), 2, 2_147_483_647).alias("next"))).alias(term)))
    one, following = F.col(term)["one"], F.col(term)["next"]
    hashed = terms.select(
        *other, whole, (F.coalesce(F.length(one), F.lit(0)) + F.coalesce(F.length(following), F.lit(0)))
        .cast("bigint").alias(weight),
        *(F.xxhash64(F.lit(k), one, following).alias(h) for k, h in enumerate(hashes)))
    summed = hashed.groupBy(*other, whole).agg(
        F.sum(weight).alias(total), *[v.alias(n) for v, n in zip(_votes(hashes, weight), votes)])
    return summed.select(*other, _print(votes, total).alias(out))


def distance(one: Column, other: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return sum((F.bit_count(one[k].bitwiseXOR(other[k])) for k in range(LONGS)), F.lit(0))


def likeness(one: Column, other: Column) -> Column:
    """The cosine of two texts' term weights that their fingerprints imply, at least 0."""
    return F.greatest(F.lit(0.0), F.cos(distance(one, other) * (math.pi / BITS)))


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.concat(*(F.lpad(F.hex(fingerprint[k]), 16, "0") for k in range(LONGS))))


def _blocks(radius: int) -> list[range]:
    """The blocks of bits that fingerprints are looked up by."""
    count = max(MIN_BLOCKS, radius // 3 + 1)
    edges = [round(b * BITS / count) for b in range(count + 1)]
    return [range(low, high) for low, high in pairwise(edges)]


def _probes(blocks: list[range], flips: int) -> Column:
    """Every block as a mask, each with the bits to turn over: none, or up to ``flips``."""
    rows = [{"block": b, "mask": _longs(block), "flip": _longs(bits)} for b, block in enumerate(blocks)
            for n in range(flips + 1) for bits in combinations(block, n)]
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<block: int, mask: array<bigint>, flip: array<bigint>>>")


def _longs(bits: Iterable[int]) -> list[int]:
    """The whole numbers of a fingerprint that has these bits set."""
    value = sum(1 << b for b in bits)
    return [int.from_bytes(part, "little", signed=True) for part in batched(value.to_bytes(BITS // 8, "little"), 8)]


def find_near(queries: DataFrame, stored: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All stored fingerprints within ``radius`` bits of each query: (query, found, distance).

    Both inputs have one column ``fingerprint``, whose repeats count once.
    The search is made for far fewer queries than stored fingerprints.
    """
    blocks = _blocks(radius)
    flips = radius // len(blocks)
    keyed = []
    for df, name, turned in ((queries, "query", flips), (stored, "found", 0)):
        probed = (df.select(F.col("fingerprint").alias(name)).dropna().distinct()
                  .select(name, F.inline(_probes(blocks, turned))))
        bits = [F.col(name)[k].bitwiseAND(F.col("mask")[k]).bitwiseXOR(F.col("flip")[k]) for k in range(LONGS)]
        keyed.append(probed.select(name, "block", F.xxhash64("block", *bits).alias("key")))
    query, found = F.col("query"), F.col("found")
    apart = distance(query, found)
    # Of the blocks that lead to a fingerprint, the first one counts.
    leading = F.coalesce(*(F.when(sum(F.bit_count(query[k].bitwiseXOR(found[k]).bitwiseAND(F.lit(mask)))
                                      for k, mask in enumerate(_longs(block)) if mask) <= flips, b)
                           for b, block in enumerate(blocks)))
    # The planner does not see how many probes a query makes, so it must not broadcast them.
    return (keyed[0].hint("merge").join(keyed[1], ["block", "key"]).filter((apart <= radius) & (leading == F.col("block")))
            .select("query", "found", apart.alias("distance")))
