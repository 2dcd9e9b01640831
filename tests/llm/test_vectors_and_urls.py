"""Clustering, hard negatives and the URL filter against plain computations."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from fleetspark.llm import centroids, hard_negatives
from fleetspark.llm.url_filter import Rule, filter_urls, host_reputations


def test_subvectors_keep_every_value():
    """Copies of few vectors share wide subvectors, others single components."""
    rng = np.random.default_rng(1)
    few = rng.integers(-500, 500, (5, 12))[rng.integers(0, 5, 400)]
    many = rng.integers(-500, 500, (400, 12))
    for vectors in (few, many, np.hstack([few, many])):
        blocks = centroids.subvector_blocks(vectors)
        assert (np.hstack([words[codes] for words, codes in blocks]) == vectors).all()
        middle = rng.integers(-500, 500, (3, vectors.shape[1]))
        assert (centroids.distances(blocks, middle) == ((vectors[:, None] - middle) ** 2).sum(axis=2)).all()
    assert len(centroids.subvector_blocks(few)) < 4 and len(centroids.subvector_blocks(many)) == 12


def _clusters(ids, vectors, count, rounds, seed):
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())[:count]
    middle = vectors[first].copy()
    for step in range(rounds + 1):
        away = ((vectors[:, None] - middle) ** 2).sum(axis=2)
        own = away.argmin(axis=1)
        for c in range(len(middle)):
            if step < rounds and (own == c).any():
                middle[c] = vectors[own == c].sum(axis=0) // (own == c).sum()
    least = away.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    return {(int(i), int(c), int(d), int(least[own == c].sum()), int(least.sum()), digest[c])
            for i, c, d in zip(ids, own, least)}


@pytest.mark.parametrize("size, count", [(300, 5), (3, 5)])
def test_clusters_equal_plain_rounds(spark, size, count):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-40, 40, (size, 7))
    vectors[: size // 2] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(None, [1] * 7, "x"), (900, None, "x"), (901, [None] * 7, "x")]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<int>, cluster string")
    got = {tuple(r) for r in centroids.cluster_vectors(df, count, rounds=4, seed=9).collect()}
    assert got == _clusters(np.arange(size), vectors, count, 4, 9)


def test_clusters_of_nothing_and_of_unequal_lengths(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, [1])], "vec_id bigint, vector array<int>")
    assert centroids.cluster_vectors(df.limit(0), 3, 2).count() == 0
    assert {(r.vec_id, r.distance) for r in centroids.cluster_vectors(df, 1, 1).collect()} == {(1, 1), (2, 1)}


@pytest.mark.parametrize("width", [5, 70])
def test_bounds_hold_for_every_vector(width):
    rng = np.random.default_rng(3)
    turns = hard_negatives.rotations(width)
    vectors = np.zeros((500, turns.shape[1]))
    vectors[:, :width] = rng.integers(-300, 300, (500, width))
    vectors[7] = 0
    stored = hard_negatives.encode(vectors, turns)
    for anchor in vectors[8:50]:
        low, high = hard_negatives.bounds(anchor, stored, turns)
        assert (low <= vectors @ anchor).all() and (vectors @ anchor <= high).all()
        assert (high - low).mean() < 0.4 * np.linalg.norm(anchor) * np.linalg.norm(vectors, axis=1).mean()


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    """Small shards and blocks, ties, copies of one vector, and rows that take no part."""
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 70)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 9)
    rng = np.random.default_rng(4)
    vectors = rng.integers(-5, 9, (300, 6))
    vectors[100:150] = vectors[100]
    labels = rng.integers(0, 4, 300)
    rows = [(i, v.tolist(), int(y), 0) for i, (v, y) in enumerate(zip(vectors, labels))]
    rows += [(400, [9] * 6, None, 0), (410, None, 1, 0), (420, [None, 1], 1, 0), (None, [9] * 6, 1, 0)]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<int>, label int, rank int")
    got = {tuple(r) for r in hard_negatives.mine_hard_negatives(df, "vec_id % 10 = 0", positives=4, negatives=2).collect()}
    want = set()
    for a in range(0, 300, 10):
        scores = vectors @ vectors[a]
        order = [int(i) for i in np.lexsort((np.arange(300), -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:4]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            want |= {(a, p, n, i, int(scores[p]), int(scores[i])) for n, i in enumerate(fits[:2], 1)}
    assert got == want and len(want) > 100
    assert hard_negatives.mine_hard_negatives(df.limit(0), "vec_id % 10 = 0").count() == 0


def test_hard_negatives_with_repeated_ids_and_extreme_labels(spark, monkeypatch):
    """Every copy of a row is found, and none for an anchor of its id; a label may be missing in a shard."""
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 9)
    rng = np.random.default_rng(5)
    labels = [-2 ** 63, -1, 2 ** 63 - 1]
    rows = [(i, rng.integers(1, 9, 4).tolist(), labels[i % 3 if i < 50 else 0]) for i in range(60)]
    rows += rows[:25]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<int>, label bigint")
    got = sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(df, "vec_id % 6 = 0", positives=3, negatives=2).collect())
    want = []
    for a, vector, label in rows[:60:6]:
        scored = sorted((-int(np.dot(v, vector)), i, y) for i, v, y in rows if i != a)
        for p, positive, _ in [r for r in scored if r[2] == label][:3]:
            fits = [(i, -s) for s, i, y in scored if y != label and 50 * p >= 100 * s >= 95 * p]
            want += [(a, positive, n, i, -p, s) for n, (i, s) in enumerate(fits[:2], 1)]
    assert got == sorted(want) and want


def test_bounds_of_part_of_the_rows():
    """A search among the rows of one label bounds those only, as it would among all."""
    vectors = np.random.default_rng(6).integers(-300, 300, (90, 64)).astype(float)
    turns = hard_negatives.rotations(64)
    stored = hard_negatives.encode(vectors, turns)
    part = stored.part(20, 50)
    assert np.shares_memory(part.codes, stored.codes) and len(part.rest) == 30
    for of_part, of_all in zip(hard_negatives.bounds(vectors[3], part, turns), hard_negatives.bounds(vectors[3], stored, turns)):
        assert np.allclose(of_part, of_all[20:50])
    assert all(len(bound) == 0 for bound in hard_negatives.bounds(vectors[3], stored.part(7, 7), turns))


RULES = [Rule("org", "/", "allow"), Rule("shop.org", "/old/", "block"), Rule("shop.org", "/old/but/good", "allow")]


def test_longest_rule_decides(spark):
    urls = {"http://shop.org/x": ("shop.org", "/x", "org/", "allow"),
            "HTTPS://a.SHOP.org/old/1?q=/old/but/good": ("a.shop.org", "/old/1", "shop.org/old/", "block"),
            "x://shop.org/old/but/good/1#f": ("shop.org", "/old/but/good/1", "shop.org/old/but/good", "allow"),
            "http://myshop.org/old/": ("myshop.org", "/old/", "org/", "allow"),
            "http://shop.org?old": ("shop.org", "", None, "allow"), "http://a/b://c.org/d": ("a", "/b://c.org/d", None, "allow"),
            "shop.org/old/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    df = spark.createDataFrame([(u, "x") for u in urls], "url string, host string")
    none = spark.createDataFrame([], "url string, good boolean")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(df, none, RULES).collect()}
    assert got == urls
    assert filter_urls(df.limit(0), none, RULES).count() == 0


def test_hosts_with_mostly_bad_pages_are_blocked(spark):
    """A host needs many bad pages of its own, or few on a domain whose other hosts are bad too."""
    counts = {"good.net": (40, 38), "bad.net": (60, 2), "few.net": (1, 0), "a.farm.com": (50, 1), "b.farm.com": (50, 0),
              "c.farm.com": (0, 0), "d.farm.com": (1, 0), **{f"h{i}.co.uk": (20, 18) for i in range(20)}}
    outcomes = [(f"http://{h}/{i}", i < good) for h, (n, good) in counts.items() for i in range(n)]
    df = spark.createDataFrame([(f"http://{h}/new",) for h in counts] * 2, "url string")
    judged = spark.createDataFrame([*outcomes, ("http://good.net/", None), (None, True)], "url string, good boolean")
    rows = filter_urls(df, judged, []).collect()
    assert len(rows) == 2 * len(counts)
    assert {r.host for r in rows if r.verdict == "block"} == {"bad.net", "a.farm.com", "b.farm.com", "d.farm.com", "c.farm.com"}
    share = {r.host: r.reputation for r in rows}
    assert share["bad.net"] < 0.2 < share["few.net"] < share["h1.co.uk"] and share["c.farm.com"] < share["few.net"]


def test_reputations_without_outcomes_are_even(spark):
    hosts = spark.createDataFrame([("a.com", 0, 0), ("", 0, 0)], "host string, judged int, good int")
    assert {r.reputation for r in host_reputations(hosts).collect()} == {0.5}
