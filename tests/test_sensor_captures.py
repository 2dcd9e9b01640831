"""Sensor queries against plain-Python decoding of the same capture files."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from fleetspark.plans import sensor_captures as sc
from tests import plain_decoder as ref
from tests.compare import assert_same_rows, multiset

ROOTS = ["odd", "sf_mid"]


@pytest.fixture(params=ROOTS)
def root(request):
    return request.getfixturevalue(request.param)


def test_quarantine(spark, root):
    assert_same_rows(sc.sensor_capture_quarantine(spark, root), root, sc.SENSOR_CAPTURE_QUARANTINE_SQL)
    caps, layouts = ref.load(root)
    want = {(c["path"], c["machine_tool"], c["biz_id"], ref.reason(c, layouts))
            for c in caps if ref.reason(c, layouts)}
    got = {tuple(r) for r in sc.sensor_capture_quarantine(spark, root).collect()}
    assert got == want


def test_capture_quality_matches_sql(spark, root):
    assert_same_rows(sc.capture_quality_by_machine(spark, root), root, sc.CAPTURE_QUALITY_BY_MACHINE_SQL)


def test_decode(spark, root):
    caps, layouts = ref.load(root)
    want = Counter()
    for cap in caps:
        if ref.reason(cap, layouts) is None:
            for i, rec in enumerate(ref.records(cap, layouts)):
                want[(cap["path"], i, cap["config_id"], tuple(rec))] += 1
    got = multiset(sc.decode_sensor_samples(spark, root).collect())
    assert got == want


def test_ingest(spark, root):
    caps, layouts = ref.load(root)
    want = Counter()
    for cap in ref.distinct_good(caps, layouts):
        names = layouts[cap["config_id"]]
        for i, rec in enumerate(ref.records(cap, layouts)):
            for name, value in zip(names, rec):
                want[(f"{cap['machine_tool']}#{cap['biz_id']}#{i}", name, str(value))] += 1
    got = multiset(sc.ingest_sensor_captures(spark, root).collect())
    assert got == want


def _values(root):
    caps, layouts = ref.load(root)
    per = defaultdict(list)
    for cap in ref.distinct_good(caps, layouts):
        names = layouts[cap["config_id"]]
        for i, rec in enumerate(ref.records(cap, layouts)):
            for name, value in zip(names, rec):
                per[(cap["machine_tool"], cap["biz_id"], name)].append((i, value))
    return per


def test_channel_stats(spark, root):
    by_machine = defaultdict(list)
    for (tool, _, name), vals in _values(root).items():
        by_machine[(tool, name)].extend(v for _, v in vals)
    want = multiset((t, n, len(v), min(v), max(v), sum(v) / len(v)) for (t, n), v in by_machine.items())
    assert multiset(sc.sensor_channel_stats(spark, root).collect()) == want


def test_downsample(spark, root):
    want = Counter()
    for (tool, biz, name), vals in _values(root).items():
        blocks = defaultdict(list)
        for i, v in vals:
            blocks[i // 100].append(v)
        for b, vs in blocks.items():
            want[(tool, biz, name, b, len(vs), float(f"{sum(vs) / len(vs):.9g}"))] += 1
    assert multiset(sc.sensor_downsample(spark, root).collect()) == want


def test_quantiles_within_rank_bound(spark, root):
    by_name = defaultdict(list)
    for (_, _, name), vals in _values(root).items():
        by_name[name].extend(v for _, v in vals)
    rows = {r.channel: r for r in sc.approx_sensor_quantiles(spark, root).collect()}
    assert set(rows) == set(by_name)
    for name, vals in by_name.items():
        vals.sort()
        n = len(vals)
        assert rows[name].samples == n
        for q, got in ((0.5, rows[name].p50), (0.95, rows[name].p95), (0.99, rows[name].p99)):
            lo = sum(1 for v in vals if v < got)
            hi = sum(1 for v in vals if v <= got)
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n, (name, q, got)


def test_anomaly_scores_cover_every_block(spark, odd):
    blocks = sc.sensor_downsample(spark, odd).select("machine_tool", "biz_id", "block").distinct()
    scores = sc.sensor_anomaly_scores(spark, odd)
    assert scores.count() == blocks.count()
    assert all(r.score is None or r.score >= 0 or math.isinf(r.score) for r in scores.collect())


def test_anomaly_scores_find_injected_block(spark):
    import numpy as np

    from fleetspark.operators import sensors

    # Captures made up for the test: noise at levels far apart, and one block far off its capture.
    rng = np.random.default_rng(7)
    rows = []
    for c in range(24):
        data = rng.normal(20_000 * (c % 7), 5, size=(300, 2)).round().astype(np.int32)
        if c == 5:
            data[200:300, 1] += 400
        content = data.astype(">i4").tobytes()
        rows.append((f"/caps/M{c % 4}/B{c}.bin", len(content), content, f"M{c % 4}", f"B{c}", "L"))
    captures = spark.createDataFrame(
        rows, "path string, length bigint, content binary, machine_tool string, biz_id string, config_id string")
    config = spark.createDataFrame([("L", 0, "AXIS X"), ("L", 1, "AXIS Y")], "config_id string, pos int, channel string")
    scores = sensors.block_anomaly_scores(sensors.downsample(captures, config)).collect()
    assert len(scores) == 24 * 3
    worst = max(scores, key=lambda r: r.score)
    assert (worst.biz_id, worst.block, worst.channel) == ("B5", 2, "AXIS Y") and worst.anomalous
    assert sum(r.anomalous for r in scores) == 1
