"""Suggesting a fault category from the words of a ticket's description.

What tells a category is a phrase, short or long, that many of its reports hold
and few others do.  All pairs of neighbours in such a phrase are then frequent in
the category too, so longer phrases are only made where such pairs follow each
other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.session import checkpoint_root, ship_package

# Longest phrase looked at, in words or single Chinese characters.
PHRASE_UNITS = 12
# Reports that every category is taken to have besides its own, so that a few
# reports of a rare category prove little.
EXTRA_REPORTS = 20
# Share of a category's reports below which a phrase says little about it.
RARE_SHARE = 0.05
# Words that a task looks at together; a longer text is looked at alone.
SLICE_WORDS = 500_000

# From the words of texts, phrases as a text's place among them and a hash.
Find = Callable[[pa.ListArray], tuple[np.ndarray, np.ndarray]]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words(text: Column | str) -> Column:
    """The hashes of a text's words in lower case, in order.

    A Chinese character is a word of its own; punctuation and spaces only separate.
    """
    found = F.regexp_extract_all(F.lower(text), F.lit(r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"), F.lit(0))
    return F.transform(found, lambda word: F.xxhash64(word))


def pairs(texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Of each word in ``texts``: the text's place, and a hash of it and the next word or the text's end."""
    text = np.repeat(np.arange(len(texts)), np.diff(texts.offsets.to_numpy()))
    word = texts.flatten().to_numpy().view(np.uint64)
    following = np.where(np.diff(text, append=-1) == 0, np.append(word[1:], _STEP), _STEP)
    return text, word * _STEP + following


def phrases(frequent: np.ndarray, longest: int = PHRASE_UNITS) -> Find:
    """Finds each text's words, and its phrases of 2 to ``longest`` words in which all pairs are ``frequent``."""
    def find(texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        text, pair = pairs(texts)
        kept = np.append(np.isin(pair, frequent), False)
        start = np.flatnonzero(kept)
        whole = np.ones(len(start), np.uint64)
        places, hashes = [text], [texts.flatten().to_numpy().view(np.uint64)]
        for n in range(longest - 1):
            # A run that has come this far may end here, at another pair or at the next text.
            longer = kept[start + n]
            longer[longer] = text[start[longer] + n] == text[start[longer]]
            start = start[longer]
            whole = whole[longer] * _STEP + pair[start + n]
            places.append(text[start])
            hashes.append(whole)
        return np.concatenate(places), np.concatenate(hashes)
    return find


def _found(texts: pa.RecordBatch, find: Find) -> Iterator[tuple[pa.RecordBatch, pa.Table]]:
    """Slices of ``texts``, each with the distinct (place, phrase) that ``find`` makes of its words."""
    size = np.diff(texts["words"].offsets.to_numpy()).cumsum() // SLICE_WORDS
    cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(size)]
    for start, end in zip(cuts, cuts[1:]):
        part = texts.slice(start, end - start)
        place, phrase = find(part["words"])
        found = pa.table({"place": place, "phrase": phrase.view(np.int64)})
        yield part, found.group_by(["place", "phrase"], use_threads=False).aggregate([])


def _phrases_of(texts: DataFrame, find: Find) -> DataFrame:
    """``text, phrase`` without repeats."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in _found(batch, find):
                yield from pa.table({"text": pa.chunked_array([part["text"]]).take(found["place"]),
                                     "phrase": found["phrase"]}).to_batches()

    return texts.select("text", "words").mapInArrow(run, "text string, phrase bigint")


def _shares(texts: DataFrame, find: Find, sizes: DataFrame) -> DataFrame:
    """``phrase, category, share``: the part of each category's reports that hold a phrase."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in _found(batch, find):
                reports = part["reports"].flatten()
                known = pa.table({"place": pc.list_parent_indices(part["reports"]),
                                  "category": reports.field("category"), "alike": reports.field("alike")})
                # Summed here, so that few rows leave the task however long the texts are.
                holding = (found.join(known.filter(pc.field("category").is_valid()), "place", join_type="inner",
                                      use_threads=False)
                           .group_by(["phrase", "category"], use_threads=False).aggregate([("alike", "sum")]))
                yield from pa.table({"phrase": holding["phrase"], "category": holding["category"],
                                     "alike": holding["alike_sum"]}).to_batches()

    return (texts.mapInArrow(run, "phrase bigint, category string, alike bigint")
            .groupBy("phrase", "category").agg(F.sum("alike").alias("holding"))
            .join(F.broadcast(sizes), "category")
            .select("phrase", "category", (F.col("holding") / (F.col("reports") + EXTRA_REPORTS)).alias("share")))


def telling_phrases(shares: DataFrame) -> DataFrame:
    """``phrase, category, weight``: the category each phrase speaks for, and how clearly.

    The weight compares the phrase's share in one category with its shares in
    all of them, so large categories have no advantage.
    """
    best = F.max(F.struct("share", "category"))
    return (shares.groupBy("phrase")
            .agg(best.alias("best"), F.sum(F.round("share", 9).cast("decimal(20,9)")).alias("all"))
            .select("phrase", "best.category",
                    (F.col("best.share") / (F.col("all").cast("double") + RARE_SHARE)).alias("weight")))


def suggest_categories(reports: DataFrame) -> DataFrame:
    """A category for every ticket that has a description but no category.

    The clearest phrase of the description decides; where none is known, the
    category with the most reports is taken.  Equal descriptions get equal
    suggestions.  Without tickets to learn from there are no rows.
    """
    checkpoint_root(reports.sparkSession)
    ship_package(reports.sparkSession)
    described = (reports.filter(F.col("fault_desc").rlike(r"(?U)\S"))
                 .select("report_id", "fault_desc", F.md5("fault_desc").alias("text"),
                         F.trim("fault_level2_name").alias("category"))
                 .filter("category is null or category <> ''"))
    counts = described.groupBy("text", "category").agg(F.countDistinct("report_id").alias("alike")).checkpoint()
    sizes = counts.filter("category is not null").groupBy("category").agg(F.sum("alike").alias("reports"))
    # Most descriptions recur; each is taken apart once.
    texts = (described.select("text", "fault_desc").distinct()
             .join(counts.groupBy("text").agg(F.collect_list(F.struct("category", "alike")).alias("reports")), "text")
             .select("text", "reports", words("fault_desc").alias("words")).checkpoint())
    known = texts.filter(F.exists("reports", lambda r: r["category"].isNotNull()))
    # A category has at most 1 / RARE_SHARE times as many frequent pairs as its reports have pairs on average.
    frequent = _shares(known, pairs, sizes).filter(F.col("share") >= RARE_SHARE).select("phrase").distinct()
    find = phrases(np.array([r.phrase for r in frequent.collect()], np.int64).view(np.uint64))
    waiting = texts.filter(F.exists("reports", lambda r: r["category"].isNull()))
    clearest = (_phrases_of(waiting, find).join(telling_phrases(_shares(known, find, sizes)), "phrase")
                .groupBy("text").agg(F.max(F.struct("weight", "category"))["category"].alias("suggested")))
    commonest = sizes.orderBy(F.desc("reports"), "category").limit(1).select("category")
    return (described.filter("category is null").select("report_id", "text").distinct().join(clearest, "text", "left")
            .select("report_id", F.coalesce("suggested", commonest.scalar()).alias("suggested"))
            .filter(F.col("suggested").isNotNull()))
