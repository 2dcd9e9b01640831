"""Working through an Arrow batch of texts in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task handles at once; its numpy arrays are a few times as large.
SLICE_BYTES = 4_000_000


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive runs of ``texts`` of about ``limit`` bytes, NULL as the empty text.

    A longer text forms a run of its own and is never cut.
    """
    texts = pc.fill_null(texts, "")
    start = size = 0
    for i, n in enumerate(pc.binary_length(texts).to_pylist()):
        if size and size + n > limit:
            yield texts.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < len(texts):
        yield texts.slice(start)
