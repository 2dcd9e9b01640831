"""Frequency bands of captures, against sums written out and a planted vibration."""

from __future__ import annotations

import cmath
import math
import random
import statistics
from collections import defaultdict

import pytest

from fleetspark.operators import spectrum
from fleetspark.plans.sensor_captures import capture_spectrum
from tests import plain_decoder as plain


def _plain_power(values: list[int], band: int) -> float:
    mean = sum(values) / 1024
    x = [(v - mean) * (0.5 - 0.5 * math.cos(2 * math.pi * t / 1024)) for t, v in enumerate(values)]
    return sum(abs(sum(v * cmath.exp(-2j * math.pi * t * f / 1024) for t, v in enumerate(x))) ** 2
               for f in range(2 ** band, 2 ** (band + 1)))


def test_every_capture_has_its_bands(spark, odd):
    rows = capture_spectrum(spark, odd).collect()
    captures, layouts = plain.load(odd)
    good = {c["path"]: c for c in captures if plain.reason(c, layouts) is None}
    long = {path: plain.records(c, layouts) for path, c in good.items()}
    assert {(r.path, r.channel, r.band) for r in rows} == {
        (path, channel, band) for path, records in long.items() if len(records) >= 1024
        for channel in layouts[good[path]["config_id"]] for band in range(9)}
    usual = defaultdict(list)
    for r in rows:
        usual[r.channel, r.band].append(r.power)
    for r in rows:
        assert r.usual == pytest.approx(statistics.median(usual[r.channel, r.band]))
        assert r.ratio == (pytest.approx(r.power / r.usual) if r.usual else None)
    for r in random.Random(1).sample([r for r in rows if r.band < 4], min(10, len(rows))):
        at = layouts[good[r.path]["config_id"]].index(r.channel)
        values = [record[at] for record in long[r.path]]
        blocks = [values[i:i + 1024] for i in range(0, len(values) - 1023, 1024)]
        want = sum(_plain_power(block, r.band) for block in blocks) / len(blocks)
        assert r.power == pytest.approx(want if want >= 0.001 else 0.0, rel=1e-6)


def test_planted_vibration_stands_out(spark):
    """Made-up captures of one noisy channel; one of them also swings 100 times per block."""
    rng = random.Random(2)

    def capture(swing):
        return b"".join(int(rng.gauss(0, 50) + swing * math.sin(2 * math.pi * 100 * t / 1024)).to_bytes(4, "big", signed=True)
                        for t in range(2100))
    rows = [(f"/{n}", 8400, capture(300 if n == 3 else 0), "M", str(n), "L") for n in range(8)]
    captures = spark.createDataFrame(
        rows, "path string, length bigint, content binary, machine_tool string, biz_id string, config_id string")
    config = spark.createDataFrame([("L", 0, "X")], "config_id string, pos int, channel string")
    found = spectrum.against_fleet(spectrum.band_powers(captures, config)).filter("ratio > 5").collect()
    assert [(r.path, r.band) for r in found] == [("/3", 6)]


def test_medians_are_exact(spark):
    rng = random.Random(3)
    values = {key: [rng.choice([0.0, rng.random()]) for _ in range(size)]
              for key, size in (("one", 1), ("two", 2), ("odd", 1001), ("even", 3000))}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double")
    got = {r.k: r.median for r in spectrum.exact_medians(rows, ["k"], "v").collect()}
    assert got == {k: pytest.approx(statistics.median(vs)) for k, vs in values.items()}
