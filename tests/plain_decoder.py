"""Plain-Python decoding of capture files, written straight from the format rules."""

from __future__ import annotations

import os
import struct
from collections import defaultdict

import pyarrow.parquet as pq


def load(root: str):
    caps = pq.read_table(os.path.join(root, "sensor_captures.parquet")).to_pylist()
    config = pq.read_table(os.path.join(root, "column_config.parquet")).to_pylist()
    layouts = defaultdict(list)
    for row in config:
        layouts[row["config_id"]].append((row["pos"], row["channel"]))
    return caps, {k: [c for _, c in sorted(v)] for k, v in layouts.items()}


def reason(cap, layouts):
    names = layouts.get(cap["config_id"])
    if not names:
        return "unknown_config"
    if len(set(names)) < len(names):
        return "bad_config"
    if cap["length"] % (4 * len(names)):
        return "truncated"
    return None


def records(cap, layouts):
    names = layouts[cap["config_id"]]
    w = len(names)
    data = cap["content"]
    n = len(data) // (4 * w)
    return [list(struct.unpack(f">{w}i", data[4 * w * i: 4 * w * (i + 1)])) for i in range(n)]


def distinct_good(caps, layouts):
    seen = {}
    for cap in sorted(caps, key=lambda c: c["path"]):
        if reason(cap, layouts) is None:
            seen.setdefault((cap["machine_tool"], cap["biz_id"]), cap)
    return list(seen.values())
