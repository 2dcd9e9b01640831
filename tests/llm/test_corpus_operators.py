"""Near-duplicates, fingerprints, line templates and top-k search against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetspark.llm import fingerprints, line_templates, near_duplicates
from fleetspark.llm.components import connected_components
from fleetspark.llm.top_k import top_k


def _components(links, nodes):
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (5, 4)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame([*links, (None, 3)], "a bigint, b bigint")).collect()}
    assert got == _components(links, {n for link in links for n in link})
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("max_group", [2048, 24])
def test_near_duplicates_equal_brute_force(spark, max_group):
    """Small groups force the blocks to be divided again and again."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    base = rng.choices(words, k=400)
    texts = [None, "", "Solo", "solo", " ".join(base), " ".join(base).upper()]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(400)] = rng.choice(words)
        texts += [" ".join(copy), " ".join(rng.choices(words, k=9))]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, print string")
    rows = near_duplicates.near_duplicates(df, max_group=max_group).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {r.doc_id: r.component_id for r in rows} == _components(links, prints)
    assert len(links) > 100


def test_one_document_of_each_group_stays(spark):
    df = spark.createDataFrame([(3, "a b c d"), (2, "A b c d"), (5, "other words here now"), (None, "a b c d"), (9, None), (8, "")],
                               "doc_id bigint, text string")
    kept = [r.doc_id for r in near_duplicates.drop_near_duplicates(df).collect()]
    assert sorted(kept, key=str) == [2, 5, 8, None]
    assert near_duplicates.drop_near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("radius", [4, 20])
def test_fingerprint_search_finds_all_within_the_radius(spark, radius):
    rng = random.Random(8)
    base = rng.getrandbits(128)
    values = {base} | {base ^ sum(1 << b for b in rng.sample(range(128), k)) for k in range(2 * radius) for _ in range(4)} \
        | {rng.getrandbits(128) for _ in range(50)}

    def longs(v):
        return [x - (1 << 64) if x >> 63 else x for x in (v & (1 << 64) - 1, v >> 64)]

    df = spark.createDataFrame([(longs(v),) for v in values] * 2 + [(None,)], "fingerprint array<bigint>")
    found = [(tuple(r["query"]), tuple(r.found), r.distance) for r in fingerprints.find_near(df, df, radius=radius).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(tuple(longs(a)), tuple(longs(b)), (a ^ b).bit_count()) for a in values for b in values
                   if (a ^ b).bit_count() <= radius}


def test_fingerprint_search_finds_copies_with_scattered_edits(spark):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(900)]
    base = rng.choices(words, k=400)
    texts = [" ".join(base)]
    for _ in range(20):
        copy = list(base)
        for at in rng.sample(range(400), 8):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, " ".join(rng.choices(words, k=400))])], "id int, text string")
    prints = fingerprints.fingerprints(df).checkpoint()
    found = fingerprints.find_near(prints.filter("id = 0").select("fingerprint"), prints.select("fingerprint"))
    assert found.join(prints, F.col("found") == F.col("fingerprint")).select("id").distinct().count() == len(texts)


def test_fingerprints_follow_the_text(spark):
    rng = random.Random(9)
    long_text = " ".join(str(rng.random()) for _ in range(300))
    rows = [(1, long_text), (2, long_text), (3, long_text[:4000] + " more"), (4, None), (5, ""), (6, "other text")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "id int, text string, weight string")
    got = {r.id: r for r in fingerprints.fingerprints(df).collect()}
    assert got[1].fingerprint == got[2].fingerprint and got[4].fingerprint == got[5].fingerprint == [0, 0]
    pair = spark.createDataFrame([(got[1].fingerprint, got[i].fingerprint) for i in (2, 3, 6)],
                                 "a array<bigint>, b array<bigint>")
    same, near, far = (r[0] for r in pair.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 and 0.6 < near < 1 and far < 0.4


def test_recurring_lines_stay_in_their_first_document_only(spark):
    rows = [(1, "Printed by host a17 on page 3\nfirst own words here\nOK"), (2, "second own line is this\nPrinted by host b9 on page 12\nOK"),
            (3, "this shared line has a field named alpha in its long text\n\nlast"),
            (4, "this shared line has a field named omega in its long text"), (5, None), (6, ""),
            (7, "twice the same line\ntwice the same line"), (None, "twice the same line")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, position string")
    got = {r.doc_id: (r.text, r.dropped_lines) for r in line_templates.drop_repeated_lines(df).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("second own line is this\nOK", 1), 3: (rows[2][1], 0), 4: ("", 1), 5: (None, 0),
                   6: ("", 0), 7: (rows[6][1], 0), None: ("twice the same line", 0)}
    assert line_templates.drop_repeated_lines(df.limit(0)).count() == 0


def _dropped(spark, texts):
    df = spark.createDataFrame(texts, "doc_id bigint, text string")
    return {(r.doc_id, r.text) for r in line_templates.drop_repeated_lines(df).filter("dropped_lines > 0").collect()}


def test_long_lines_repeat_with_edits_and_as_parts_of_others(spark):
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(120)]
    base = words[:60]
    edited = [*base[:10], "other", *base[11:40], "changed", *base[41:]]
    longer = [*base[:30], "added", *base[30:]]
    within = [*base, *words[60:]]
    texts = [(1, " ".join(base)), (2, " ".join(edited)), (3, " ".join(longer)), (4, " ".join(base[5:58])), (5, " ".join(within))]
    assert _dropped(spark, texts) == {(2, ""), (3, ""), (4, "")}


def test_short_lines_that_differ_in_a_word_stay(spark):
    assert _dropped(spark, [(1, "The man said nothing"), (2, "The man said yes"), (3, "The man said nothing")]) == {(3, "")}


def test_lines_without_spaces_repeat_too(spark):
    assert _dropped(spark, [(1, "今日は良い天気です"), (2, "今日は良い天気です\n明日は雨が降ります")]) == {(2, "明日は雨が降ります")}


def test_texts_under_one_id_lose_only_their_own_lines(spark):
    assert _dropped(spark, [(1, "a line that repeats"), (2, "a line that repeats"), (2, "a line of its own\nand one more")]) == {(2, "")}


def test_top_k_equals_brute_force_with_ties(spark, monkeypatch):
    from fleetspark.llm import top_k as module
    monkeypatch.setattr(module, "SHARD_ROWS", 90)
    monkeypatch.setattr(module, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, size=(400, 12))
    vectors[50:200] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([*rows, (900, None), (901, [1, None]), (None, [1])], "vec_id bigint, vector array<int>")
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in top_k(df, "vec_id % 10 = 0", k=5).collect()}
    want = set()
    for q in range(0, 400, 10):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        want |= {(q, n, int(i), int(scores[i])) for n, i in enumerate(best, 1)}
    assert got == want
    assert top_k(df.limit(0), "vec_id % 10 = 0").count() == 0
