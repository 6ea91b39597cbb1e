"""Byte-pair encoding and decoding of whole documents.

Tokens come from a byte-level tokenizer file (JSON with ``vocab``, ``merges``
and ``added_tokens``) and equal what that file's own library returns without
special-token templates. Long texts are encoded by tree concatenation: the
text is halved until each piece is short, the pieces are encoded in parallel,
and neighbouring results are joined by re-encoding a window around the join,
doubled until its first tokens agree with the left side and its last tokens
with the right side. From there on both sides are already what a single pass
over the whole text would give.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wxframe.llm.arrow import as_texts, slices

# The split pattern of byte-level tokenizers with 50,000 merges.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 1 << 16
WINDOW_TOKENS = 32


def default_tokenizer() -> str:
    """The 50,257-token byte-level file in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the
    others, in order, as the characters from code point 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(other)}


@lru_cache(maxsize=4)
def load(path: str) -> tiktoken.Encoding:
    """Read a byte-level tokenizer file; kept per process."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    to_byte = _byte_characters()
    ranks = {bytes(to_byte[c] for c in token): n for token, n in spec["model"]["vocab"].items() if token not in special}
    merged = [ranks[bytes(to_byte[c] for part in (m.split(" ") if isinstance(m, str) else m) for c in part)] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: token ids do not follow the order of merges")
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    return np.array(encoding.encode(text, allowed_special="all"), dtype=np.uint32)


def _inside_character(encoding: tiktoken.Encoding, token: int) -> bool:
    return encoding.decode_single_token_bytes(int(token))[0] & 0xC0 == 0x80


def join(encoding: tiktoken.Encoding, left: np.ndarray, right: np.ndarray, window: int = WINDOW_TOKENS) -> np.ndarray:
    """Tokens of the concatenated text, given the tokens of its two parts."""
    if not len(left) or not len(right):
        return np.concatenate([left, right])
    while True:
        i, j, agree = max(0, len(left) - window), min(len(right), window), window // 4
        while i and _inside_character(encoding, left[i]):
            i -= 1
        while j < len(right) and _inside_character(encoding, right[j]):
            j += 1
        text = encoding.decode_bytes(np.concatenate([left[i:], right[:j]]).tolist()).decode("utf-8")
        middle = _encode(encoding, text)
        from_left = i == 0 or np.array_equal(middle[:agree], left[i : i + agree])
        from_right = j == len(right) or np.array_equal(middle[-agree:], right[j - agree : j])
        if from_left and from_right:
            return np.concatenate([left[:i], middle, right[j:]])
        window *= 2


def join_all(encoding: tiktoken.Encoding, parts: list[np.ndarray], window: int = WINDOW_TOKENS) -> np.ndarray:
    """Join the tokens of consecutive pieces pairwise, as a balanced tree."""
    while len(parts) > 1:
        pairs = [join(encoding, *parts[k : k + 2], window) for k in range(0, len(parts) - 1, 2)]
        parts = pairs + parts[len(pairs) * 2 :]
    return parts[0] if parts else np.zeros(0, np.uint32)


def _halves(text: str, most: int) -> list[str]:
    if len(text) <= most:
        return [text]
    half = len(text) // 2
    return _halves(text[:half], most) + _halves(text[half:], most)


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", piece_chars: int = PIECE_CHARS) -> DataFrame:
    """(id, n_tokens, token_ids) per row of ``docs``; ``token_ids`` holds the
    ids as little-endian unsigned 32-bit integers, the form token shards use.

    Texts of up to ``piece_chars`` characters are encoded in place. Longer
    ones are cut in halves until they fit, the pieces are spread over the
    cluster and joined again per document. NULL and empty texts give no
    tokens, repeated rows stay repeated, an empty table an empty result, other
    columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    long = F.length("text") > piece_chars

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load(tokenizer)
        for part in slices(batches, "text", size=2 << 20):
            ids = [_encode(encoding, t) for t in as_texts(part.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([len(x) for x in ids], pa.int64()), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())],
                names=["id", "n_tokens", "token_ids"],
            )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", rows=1):
            pieces = _halves(part.column("text")[0].as_py(), piece_chars)
            n = len(pieces)
            for at in range(0, n, 64):
                some = pieces[at : at + 64]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column(c)[0].as_py()] * len(some), part.column(c).type) for c in ("id", "digest")]
                    + [pa.array(range(at, at + len(some)), pa.int32()), pa.array(some, pa.string())],
                    names=["id", "digest", "piece", "text"],
                )

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load(tokenizer)
        for part in slices(batches, "text", size=2 << 20):
            ids = [_encode(encoding, t).astype("<u4").tobytes() for t in as_texts(part.column("text"))]
            yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(ids, pa.binary())], names=["id", "digest", "piece", "ids"])

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        copies = int((rows["piece"] == 0).sum())  # repeated rows share their key
        parts = rows.drop_duplicates("piece").sort_values("piece")["ids"]
        ids = join_all(load(tokenizer), [np.frombuffer(x, "<u4") for x in parts])
        out = pd.DataFrame({"n_tokens": [len(ids)], "token_ids": [ids.astype("<u4").tobytes()]})
        out.insert(0, "id", rows["id"].iloc[:1].to_numpy())
        return out.loc[[0] * copies]

    out = f"id {kind}, n_tokens long, token_ids binary"
    short = source.where(F.coalesce(~long, F.lit(True))).mapInArrow(whole, out)
    pieces = source.where(long).withColumn("digest", F.xxhash64("text")).mapInArrow(cut, f"id {kind}, digest long, piece int, text string")
    spread = pieces.repartition("id", "digest", "piece").mapInArrow(encoded, f"id {kind}, digest long, piece int, ids binary")
    return short.unionByName(spread.groupBy("id", "digest").applyInPandas(joined, out)).withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, tokenizer: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``tokens`` with the text of ``ids_col`` as ``text_col`` (replacing a
    column of that name); bytes that are no UTF-8 become U+FFFD, NULL ids an
    empty text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load(tokenizer)
        for part in slices(batches, ids_col):
            ids = (np.frombuffer(x or b"", "<u4").tolist() for x in part.column(ids_col).to_pylist())
            texts = pa.array([encoding.decode_bytes(x).decode("utf-8", "replace") for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, text_col])

    kept = tokens.drop(text_col)
    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField(text_col, StringType())]))
