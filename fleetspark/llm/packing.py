"""Best-fit packing of token pieces into sequences of a fixed length.

Lengths are whole numbers up to the sequence length, so pieces of one length
are interchangeable and so are gaps of one size: whatever the corpus, there
are at most that many kinds of either.  The sweeps therefore run over counts.
Each superstep takes the longest pieces left, gives them the successor gap
(the smallest they fit in), settles which piece gets which gap by rank, updates
the gaps and repeats.  What the sweeps decided for ranks, Spark then applies to
the pieces, whose ranks are dealt out in parallel.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.batches import text_slices
from fleetspark.llm.bpe import Bpe
from fleetspark.llm.columns import free_names
from fleetspark.session import checkpoint_root, ship_package

# Pieces of one length that are ranked together in one task.
RANKED_TOGETHER = 50_000
PIECES = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"


def cut_points(tokens: int, limit: int) -> list[int]:
    """Bounds of a document's pieces: all are full but the first, which may be shorter."""
    first = (tokens - 1) % limit + 1 if tokens else 0
    return [0, *range(first, tokens + 1, limit)] if tokens else [0]


def cut_into_pieces(df: DataFrame, bpe: Bpe, text: str = "text", limit: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode a text column, close each text with ``end_id`` and cut what is longer than ``limit``.

    Replaces the text by ``piece`` (from 0), ``start`` (ids before it in its
    document), ``length`` and ``ids`` (little-endian unsigned 32-bit).  A NULL
    or empty text is one piece that holds only the end id.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(bpe)

    @F.arrow_udf(PIECES)
    def pieces_of(texts: pa.Array) -> pa.Array:
        rows = []
        for part in text_slices(texts):
            ids, ends = shared.value.encode(part.to_pylist())
            for a, b in zip(ends[:-1], ends[1:]):
                own = np.append(ids[a:b], end_id).astype("<u4")
                cuts = cut_points(len(own), limit)
                rows.append([{"piece": i, "start": s, "length": e - s, "ids": own[s:e].tobytes()}
                             for i, (s, e) in enumerate(zip(cuts[:-1], cuts[1:]))])
        return pa.array(rows, pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()),
                                                  ("length", pa.int64()), ("ids", pa.binary())])))

    new = ("piece", "start", "length", "ids")
    kept = [c for c in df.columns if c != text and c not in new]
    return df.select(*kept, F.inline(pieces_of(F.col(text))))


def best_fit(counts: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length, the longest first.

    Returns moves (length, first rank, end rank, first sequence, pieces in a
    row, offset): the pieces of these ranks fill successive sequences, so many
    in each, from this offset on.
    """
    gaps: list[int] = []  # the sizes of open gaps in order
    open_: dict[int, list[tuple[int, int]]] = {}  # runs of sequences with a gap of that size
    moves, sequences = [], 0

    def leave(gap: int, first: int, end: int) -> None:
        if gap and end > first:
            if gap not in open_:
                insort(gaps, gap)
            open_.setdefault(gap, []).append((first, end))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, end = open_[gap].pop()
                if not open_[gap]:
                    del open_[gap], gaps[at]
            else:
                gap, first = limit, sequences
                end = sequences = first + -(-(total - rank) // (limit // length))
            in_row = gap // length
            used = min(end - first, -(-(total - rank) // in_row))
            placed = min(total - rank, used * in_row)
            moves.append((length, rank, rank + placed, first, in_row, limit - gap))
            rest = placed - (used - 1) * in_row
            leave(gap - in_row * length, first, first + used - 1)
            leave(gap - rest * length, first + used - 1, first + used)
            leave(gap, first + used, end)
            rank += placed
    return moves


def pack(pieces: DataFrame, keys: list[str], length: str = "length", limit: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the place of each piece, without gaps from offset 0.

    Lengths lie between 1 and ``limit``; others, NULL included, are refused.
    ``keys`` tell the pieces apart; rows that repeat a key are placed each on
    its own.  The input is computed once and kept in the shared folder.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    group, rank, before, first, end, start, in_row, at, size = free_names(
        pieces, "rank_group", "rank", "ranks_before", "first_rank", "end_rank", "first_sequence", "in_row", "at", "size")
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    if any(n is None or not 1 <= n <= limit for n in counts):
        raise ValueError(f"piece lengths must lie between 1 and {limit}")
    spread = -(-max(counts.values(), default=1) // RANKED_TOGETHER)
    grouped = pieces.withColumn(group, F.pmod(F.xxhash64(*keys), F.lit(spread)))
    sizes = (grouped.groupBy(F.col(length).alias(size), F.col(group).alias(at)).count()
             .withColumn(before, F.sum("count").over(Window.partitionBy(size).orderBy(at)) - F.col("count"))
             .drop("count"))
    within = F.row_number().over(Window.partitionBy(length, group).orderBy(*keys)) - 1
    ranked = (grouped.withColumn(rank, within)
              .join(sizes, (F.col(length) == F.col(size)) & (F.col(group) == F.col(at)))
              .withColumn(rank, F.col(rank) + F.col(before)).drop(size, at, before, group))
    moves = spark.createDataFrame(
        best_fit(counts, limit), f"{size} bigint, {first} bigint, {end} bigint, {start} bigint, {in_row} bigint, {at} bigint")
    step = F.col(rank) - F.col(first)
    return (ranked.join(F.broadcast(moves), (F.col(length) == F.col(size)) & (F.col(rank) >= F.col(first))
                        & (F.col(rank) < F.col(end)))
            .withColumn("sequence_id", F.col(start) + F.floor(step / F.col(in_row)))
            .withColumn("offset", F.col(at) + step % F.col(in_row) * F.col(length))
            .drop(rank, size, first, end, start, in_row, at))
