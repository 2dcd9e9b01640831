"""Exact top-k search by inner product with MaxScore over shards.

The components of a query are its terms, and a shard's column for a component
is that term's posting list.  The largest product a shard allows for a term
bounds its score.  Terms whose bounds together stay below the k-th best score
so far are non-essential: the others are summed over the whole shard first,
and a vector is probed for the rest only while it can still reach the top.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.session import checkpoint_root, ship_package

SHARD_ROWS = 8192
QUERY_BLOCK = 2048
# Vectors of a shard that are scored in full to get a first bar to clear.
_OPENING = 256
# Non-essential terms that are added between two looks at the bar.
_STEP = 8


def max_score(query: np.ndarray, postings: np.ndarray, highest: np.ndarray, lowest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of every vector that may be in the top ``k``, ties with the k-th included.

    ``postings`` has one row for each term, ``highest`` and ``lowest`` its extremes.
    """
    bounds = np.maximum(query * highest, query * lowest)
    order = np.argsort(-bounds, kind="stable")
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # what the terms from here on can add
    opening = query @ postings[:, :_OPENING]
    bar = np.partition(opening, -k)[-k] if len(opening) >= k else -np.inf
    essential = int(np.argmax(rest < max(bar, 0))) if (rest < max(bar, 0)).any() else len(order)
    terms = order[:essential]
    scores = query[terms] @ postings[terms]
    alive = np.arange(postings.shape[1])
    for start in range(essential, len(order) + _STEP, _STEP):
        keep = scores + rest[min(start, len(order))] >= bar
        alive, scores = alive[keep], scores[keep]
        terms = order[start:start + _STEP]
        if len(terms):
            scores = scores + query[terms] @ postings[np.ix_(terms, alive)]
    if len(scores) > k:
        keep = scores >= np.partition(scores, -k)[-k]
        alive, scores = alive[keep], scores[keep]
    return alive, scores


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def top_k(df: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query row of ``df``.

    Returns (``query_id``, ``rank`` from 1, id, ``score``); ties go to the
    smaller id, and a query does not find its own id.  ``is_query`` is a SQL
    condition on ``df``.  Vectors hold whole numbers whose products add up to
    less than 2^53; a shorter one is filled with zeros.  Rows with a NULL id or
    vector, or a NULL in it, take no part; a repeated row is found as often as
    it occurs.  With fewer than ``k`` other vectors all are returned.
    """
    spark = df.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    values = (df.select(F.col(id_col).alias("id"), F.col(vector).cast("array<bigint>").alias("vector"),
                        F.expr(is_query).alias("asks"))
              .filter("id is not null and vector is not null and not exists(vector, x -> x is null)").checkpoint())
    rows, queries, width = values.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    shards, blocks = -(-rows // SHARD_ROWS) or 1, -(-queries // QUERY_BLOCK) or 1
    spot = F.xxhash64("id")
    stored = values.select("id", "vector", F.pmod(spot, F.lit(shards)).cast("int").alias("shard"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = values.filter("asks").select("id", "vector", F.pmod(spot, F.lit(blocks)).cast("int").alias("block"),
                                         F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(stored):
            stored = stored.sort_values("id", ignore_index=True)
            ids = stored["id"].to_numpy()
            postings = np.ascontiguousarray(_matrix(stored["vector"], width).T)
            highest, lowest = postings.max(axis=1), postings.min(axis=1)
            for query, values_ in zip(asked["id"], _matrix(asked["vector"], width)):
                at, scores = max_score(values_, postings, highest, lowest, k + int((ids == query).sum()))
                other = ids[at] != query
                at, scores = at[other], scores[other]
                best = np.lexsort((ids[at], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query, "id": ids[at[best]], "score": scores[best].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    best = (asked.groupBy("shard", "block").cogroup(stored.groupBy("shard", "block"))
            .applyInPandas(search, "query_id bigint, id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (best.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
