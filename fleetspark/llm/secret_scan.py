"""Secrets in text, found by transition arrays that all rules share.

One backward pass over a text's bytes finds where secrets of any rule start.
Most texts hold none and end with that pass.  From each start the arrays are
followed forward to the end of the secret.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.automaton import Automaton
from fleetspark.llm.batches import text_slices
from fleetspark.llm.spans import SPANS, Span, as_arrow
from fleetspark.session import ship_package


class Rule(NamedTuple):
    kind: str
    # The least that a secret of this kind starts with.  Only one rule counts
    # characters here: counts of several rules would multiply the automaton's states.
    least: str
    # What stands before the secret itself, and all of it up to its end.
    head: str
    full: str
    # Fewest characters after the head.
    min_length: int
    score: float


def _either_case(words: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in words)


_NAMED = _either_case("(password|passwd|secret|token|api_?key)") + """["']? *[:=] *["']?"""
_PRIVATE_KEY = "-----BEGIN [A-Z ]*PRIVATE KEY-----"

RULES = (
    Rule("assign", _NAMED + "[A-Za-z0-9+/_.=-]", _NAMED, _NAMED + "[A-Za-z0-9+/_.=-]+", 6, 0.8),
    Rule("access", "AKIA[A-Z0-9]", "", "AKIA[A-Z0-9]+", 20, 0.9),
    Rule("hex", "[0-9a-f]{24}", "", "[0-9a-f]+", 24, 0.5),
    Rule("private_key", _PRIVATE_KEY, "",
         _PRIVATE_KEY + r"([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?", 1, 1.0),
    Rule("github_token", "gh[pousr]_[A-Za-z0-9]", "", "gh[pousr]_[A-Za-z0-9]+", 34, 0.95),
)
BASE_KINDS = ("assign", "access", "hex")


class Scanner(NamedTuple):
    starts: Automaton
    ends: Automaton


def scanner() -> Scanner:
    """The automata of all rules: one for starts, one for the ends of heads and of whole secrets."""
    return Scanner(Automaton([rule.least for rule in RULES], backward=True),
                   Automaton([rule.full for rule in RULES] + [rule.head for rule in RULES]))


def find_spans(text: str, scan: Scanner, data: bytes | None = None) -> list[Span]:
    """The secrets of one text by place, then by rule; rules do not hide each other's finds."""
    data = text.encode() if data is None else data
    spans = []
    for i, starts in scan.starts.starts(data).items():
        end = seen = chars = 0
        for start in reversed(starts):
            if start < end:  # inside the match before, even if that was too short to count
                continue
            end = scan.ends.longest(data, start, i)
            if end - scan.ends.longest(data, start, i + len(RULES)) >= RULES[i].min_length:
                # Secrets are ASCII; only what lies before them may have longer characters.
                chars += len(data[seen:start].decode())
                seen = start
                spans.append((chars, i, chars + end - start))
    return [(RULES[i].kind, start, end, RULES[i].score) for start, i, end in sorted(spans)]


def find_secrets(df: DataFrame, text: str = "text", out: str = "spans") -> DataFrame:
    """Add the secrets found in a text: kind, start, end and score of each span.

    NULL and empty texts have none.  Every row is kept; a column already named
    ``out`` is replaced.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(scanner())

    @F.arrow_udf(SPANS)
    def spans_of(texts: pa.Array) -> pa.Array:
        scan = shared.value
        return as_arrow([find_spans(t, scan, data) for part in text_slices(texts)
                         for t, data in zip(part.to_pylist(), part.cast(pa.binary()).to_pylist())])

    return df.withColumn(out, spans_of(F.col(text)))
