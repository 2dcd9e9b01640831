"""Chat formatting at the level of tokens.

Each role and text is encoded on its own and spliced between reserved ids
beyond the vocabulary, so no text can imitate a turn.  The loss mask is the
running sum of marks at the bounds of the assistant's texts.  When the tokens
are written out, the reserved ids become control strings; their first two
characters are escaped wherever they occur in a text, and reading undoes it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.bpe import Bpe
from fleetspark.session import ship_package

# Control strings in the order of their reserved ids: a turn begins, its text begins, it ends.
CONTROLS = ("<|turn|>", "<|text|>", "<|end|>")
TRAINED_ROLE = "assistant"
# Conversations that a task works on at once.
_BATCH = 500


def escape(text: str) -> str:
    r"""Keep a text free of ``<|``: a backslash more goes between the two characters."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def assemble(bpe: Bpe, conversations: Sequence[Sequence[tuple[str, str]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids and the loss mask of all conversations of (role, text) turns, and each one's bounds."""
    turns = [turn for conversation in conversations for turn in conversation]
    ids, ends = bpe.encode([escape(part) for turn in turns for part in turn], special=False)
    sizes = np.diff(ends)
    role, text = sizes[::2], sizes[1::2]
    after = np.cumsum(role + text + len(CONTROLS))
    start = after - role - text - len(CONTROLS)
    out = np.zeros(after[-1] if len(turns) else 0, np.int32)
    own = np.ones(len(out), bool)
    for k, at in enumerate((start, start + 1 + role, after - 1)):
        out[at], own[at] = bpe.size + k, False
    out[own] = ids
    marks = np.zeros(len(out) + 1, np.int8)
    trained = np.array([turn[0] == TRAINED_ROLE for turn in turns], bool)
    marks[(start + role + 2)[trained]] += 1
    marks[(after - 1)[trained]] -= 1
    bounds = np.concatenate([[0], after])[np.cumsum([0, *map(len, conversations)])]
    return out, np.cumsum(marks[:-1], dtype=np.int8) > 0, bounds


def read(bpe: Bpe, ids: np.ndarray, loss: np.ndarray) -> tuple[str, list[dict], list[str]]:
    """One conversation's written form, its turns, and the texts under the loss mask."""
    control = np.flatnonzero(ids >= bpe.size)
    cuts = np.concatenate([[0], np.repeat(control, 2) + np.tile([0, 1], len(control)), [len(ids)]])
    parts = bpe.decode(ids, cuts)
    parts[1::2] = [CONTROLS[i - bpe.size] for i in ids[control]]
    turns = [{"role": unescape(parts[i + 1]), "text": unescape(parts[i + 3])} for i in range(1, len(parts) - 1, 6)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], loss, [False]]).astype(np.int8)))
    spans = bpe.decode(ids, np.concatenate([[0], edges, [len(ids)]]))[1::2] if len(edges) else []
    return "".join(parts), turns, [unescape(s) for s in spans]


def format_chats(df: DataFrame, bpe: Bpe, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row for each conversation: its id, ``ids`` and the ``loss`` mask over them.

    Turns are put in order of their number, then of role and text; repeated
    rows are turns too.  NULL roles and texts are empty.  Only the texts of the
    assistant are under the mask.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(bpe)

    @F.arrow_udf("struct<ids: array<int>, loss: array<boolean>>")
    def formatted(roles: pa.Array, texts: pa.Array) -> pa.Array:
        ids, loss = [], []
        for start in range(0, len(roles), _BATCH):
            pairs = zip(roles.slice(start, _BATCH).to_pylist(), texts.slice(start, _BATCH).to_pylist())
            tokens, mask, bounds = assemble(shared.value, [list(zip(r, t)) for r, t in pairs])
            offsets = pa.array(bounds, pa.int32())
            ids.append(pa.ListArray.from_arrays(offsets, pa.array(tokens)))
            loss.append(pa.ListArray.from_arrays(offsets, pa.array(mask)))
        kinds = pa.list_(pa.int32()), pa.list_(pa.bool_())
        return pa.StructArray.from_arrays(
            [pa.concat_arrays(x) if x else pa.array([], kind) for x, kind in zip((ids, loss), kinds)], ["ids", "loss"])

    turns = df.select(F.col(conversation), F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text")).alias("said"))
    grouped = turns.groupBy(conversation).agg(F.sort_array(F.collect_list("said")).alias("said"))
    return (grouped.select(conversation, formatted("said.role", "said.text").alias("chat"))
            .select(conversation, "chat.ids", "chat.loss"))


def read_chats(df: DataFrame, bpe: Bpe, ids: str = "ids", loss: str = "loss", out: str = "chat") -> DataFrame:
    """Add what formatted tokens say: ``formatted`` text, ``turns``, and the ``trained`` texts."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(bpe)

    @F.arrow_udf("struct<formatted: string, turns: array<struct<role: string, text: string>>, trained: array<string>>")
    def said(tokens: pa.Array, masks: pa.Array) -> pa.Array:
        kind = pa.struct([("formatted", pa.string()), ("turns", pa.list_(pa.struct(
            [("role", pa.string()), ("text", pa.string())]))), ("trained", pa.list_(pa.string()))])
        return pa.array([dict(zip(("formatted", "turns", "trained"), read(
            shared.value, t.values.to_numpy(), m.values.to_numpy(zero_copy_only=False))))
            for t, m in zip(tokens, masks)], kind)

    return df.withColumn(out, said(F.col(ids), F.col(loss)))
