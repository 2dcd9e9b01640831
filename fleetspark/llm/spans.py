"""Marked stretches of a text: what finders return and how they are summed up."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Start and end count code points; the end is exclusive.
SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                             ("score", pa.float64())]))

Span = tuple[str, int, int, float]


def as_arrow(found: list[list[Span]]) -> pa.Array:
    return pa.array([[dict(zip(("kind", "start", "end", "score"), s)) for s in spans] for spans in found], _ARROW)


def count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def listed(spans: str, kinds: Sequence[str] | None = None) -> Column:
    """``kind:start:end`` of the spans (of some kinds), in their order, joined by commas."""
    kept = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else F.col(spans)
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
