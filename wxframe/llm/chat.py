"""Chat formatting: conversations as one templated text each, with a loss mask.

Every turn is written as

    <|start_header_id|>role<|end_header_id|>

    text<|eot_id|>

Control strings inside roles and texts are escaped by a backslash behind their
first character (``<\\|eot_id|>``); one that already has backslashes there gets
one more, so reading back restores every text exactly.

Conversations are laid out column by column: segment lengths give cumulative
offsets, these give scatter indices, and headers and contents are copied into
one preallocated Arrow buffer per batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.llm.arrow import whole_groups

ROLE_START = "<|start_header_id|>"
ROLE_END = "<|end_header_id|>\n\n"
TURN_END = "<|eot_id|>"
# What may follow "<" or "[" in a control string of this or other common templates.
_REST = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without control strings; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def _text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 data of a text column without NULLs, and its n + 1 offsets."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), at


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all turns end to end, and the offset of each of their five
    segments (turns x 5, then the total)."""
    segments = [ROLE_START.encode(), _text_buffer(roles), ROLE_END.encode(), _text_buffer(texts), TURN_END.encode()]
    lengths = np.stack([np.full(len(roles), len(s)) if isinstance(s, bytes) else np.diff(s[1]) for s in segments], axis=1)
    offsets = np.r_[0, np.cumsum(lengths)]
    out = np.empty(offsets[-1], np.uint8)
    for k, segment in enumerate(segments):
        start = offsets[k:-1:5]
        if isinstance(segment, bytes):
            out[start[:, None] + np.arange(len(segment))] = np.frombuffer(segment, np.uint8)
        else:
            data, at = segment
            out[np.arange(at[-1] - at[0]) + np.repeat(start - (at[:-1] - at[0]), lengths[:, k])] = data[at[0] : at[-1]]
    return out, offsets


def _formatted(rows: pa.RecordBatch, loss_role: str) -> pa.RecordBatch:
    """One row per conversation of ``rows``, which holds whole ones in order."""
    data, offsets = assemble(rows.column("role"), rows.column("text"))
    codes = rows.column("id").dictionary_encode(null_encoding="encode").indices.to_numpy()
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    turns = np.diff(np.r_[first, len(codes)])
    bounds = np.r_[offsets[first * 5], offsets[-1]]
    text = pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))
    characters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    learnt = np.flatnonzero(rows.column("role").to_numpy(zero_copy_only=False) == loss_role)
    conversation = np.searchsorted(first, learnt, side="right") - 1
    begin = characters[offsets[learnt * 5 + 3]]
    spans = pa.StructArray.from_arrays(
        [pa.array(begin - characters[bounds[conversation]], pa.int32()), pa.array(characters[offsets[learnt * 5 + 4]] - begin, pa.int32())], names=["start", "length"]
    )
    masks = pa.ListArray.from_arrays(pa.array(np.searchsorted(conversation, np.arange(len(first) + 1)), pa.int32()), spans)
    return pa.RecordBatch.from_arrays([rows.column("id").take(pa.array(first)), pa.array(turns, pa.int64()), text, masks], names=["id", "n_turns", "formatted", "loss_spans"])


def format_conversations(turns: DataFrame, loss_role: str = "assistant", id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(id, n_turns, formatted, loss_spans) per conversation.

    ``loss_spans`` lists start and length, in characters of ``formatted``, of
    the text of every ``loss_role`` turn. Turns are ordered by ``turn_col``
    (NULL first), ties by role and text; repeated rows are turns of their own.
    NULL roles and texts count as empty, rows with a NULL id form one
    conversation, an empty table gives an empty result, other columns are
    ignored.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), escape(F.col(role_col)).alias("role"), escape(F.col(text_col)).alias("text"))
    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "id"):
            yield _formatted(group, loss_role)

    kind = rows.schema["id"].dataType.simpleString()
    return ordered.mapInArrow(run, f"id {kind}, n_turns long, formatted string, loss_spans array<struct<start:int,length:int>>").withColumnRenamed("id", id_col)


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they came in."""
    turns = F.split(formatted, r"<\|eot_id\|>")
    parts = F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.split(t, r"<\|end_header_id\|>\n\n", 2))
    return F.transform(parts, lambda p: F.struct(unescape(F.substring(p[0], len(ROLE_START) + 1, 2**31 - 1)).alias("role"), unescape(p[1]).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it came in, end to end."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")
