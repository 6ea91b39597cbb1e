"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has one bit per bit of its shingles' 64-bit hashes:
the majority value over all shingles. Two fingerprints that differ in at most
``d`` bits agree in at least ``8 - d`` of their eight bytes, so the search
runs over an inverted index on bytes and their positions:

1. every distinct fingerprint is posted once for each choice of ``8 - d``
   positions, under the bytes at these positions (one byte alone has only 256
   values, and its postings would grow with the square of the corpus);
2. within a posting list the bytes two fingerprints share are tallied, pairs
   below the guaranteed minimum are dropped and the rest verified bit by bit;
3. of the links in one list only a spanning forest is kept, which preserves
   the components without writing out every pair of a large group of copies.

A posting list holds distinct values that agree in ``8 - d`` bytes, so its size
is bounded by the values of the other ``d`` bytes however often a document was
copied, and the comparison work of a list grows in proportion to its length
once that exceeds the number of bit patterns to try.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.llm.arrow import as_bytes, slices
from wxframe.operators.components import connected_components
from wxframe.session import checkpoint_root

HASH_SEED = 42
_BITS = np.arange(8, dtype=np.uint64)
# For each byte value: its bit j as a counter in byte lane j.
_LANES = (((np.arange(256, dtype=np.uint64)[:, None] >> _BITS) & np.uint64(1)) << (_BITS * np.uint64(8))).sum(axis=1, dtype=np.uint64)


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Fingerprint of one UTF-8 text: ASCII lower case, words split at ASCII
    white space, XXH64 of each run of ``shingle_words`` words (of the whole
    text when it has fewer). A text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, len(words) - k + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255 * 1024):  # a byte lane counts to 255
        part = hashes[at : at + 255 * 1024]
        lanes = _LANES[part.view(np.uint8).reshape(-1, 8)]
        lanes = np.add.reduceat(lanes, np.arange(0, len(part), 255), axis=0)
        counts += lanes.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) per row of ``docs``; the fingerprint is a signed long
    holding the 64 bits. A NULL text counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            values = np.array([simhash(t, shingle_words) for t in as_bytes(part.column("text"))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(values.view(np.int64))], names=["id", "fingerprint"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, fingerprint long")


def _positions(max_distance: int) -> list[tuple[int, ...]]:
    return list(combinations(range(8), 8 - max_distance))


def postings(values: DataFrame, max_distance: int) -> DataFrame:
    """One row per distinct fingerprint and choice of byte positions:
    (positions, bytes, fingerprint), where ``bytes`` keeps the chosen bytes."""
    entries = []
    for number, kept in enumerate(_positions(max_distance)):
        mask = sum(0xFF << (8 * p) for p in kept)
        signed = mask - (1 << 64) if mask >> 63 else mask
        entries.append(F.struct(F.lit(number).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(signed).cast("long")).alias("bytes")))
    return values.select("fingerprint", F.explode(F.array(*entries)).alias("e")).select("e.positions", "e.bytes", "fingerprint")


def _posting_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Columns of sorted batches, cut between posting lists only."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("positions", "bytes", "fingerprint")]
        last = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])
        cut = int(np.argmax(last))
        same = bool(held) and held[0][0][0] == rows[0][-1] and held[0][1][0] == rows[1][-1]
        if held and (cut or not same):
            yield tuple(np.concatenate(c) for c in zip(*held, [r[:cut] for r in rows], strict=True))
            held = []
        elif cut:
            yield tuple(r[:cut] for r in rows)
        held.append([r[cut:] for r in rows])
    if held:
        yield tuple(np.concatenate(c) for c in zip(*held, strict=True))


@lru_cache(maxsize=64)
def _flips(positions: int, max_distance: int) -> np.ndarray:
    """Every change of up to ``max_distance`` bits outside the chosen positions."""
    free = [8 * p + b for p in range(8) if p not in _positions(max_distance)[positions] for b in range(8)]
    return np.array([sum(1 << b for b in c) for n in range(1, max_distance + 1) for c in combinations(free, n)], dtype=np.uint64)


class _Forest:
    """Spanning links of rows that arrive as pairs of row numbers."""

    def __init__(self, rows: int):
        self.parent = np.arange(rows)
        self.links: list[tuple[int, int]] = []

    def _root(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def add(self, i: np.ndarray, j: np.ndarray) -> None:
        if not len(i):
            return
        a, b = self.parent[i], self.parent[j]
        while (up := self.parent[a]).tobytes() != a.tobytes():
            a = up
        while (up := self.parent[b]).tobytes() != b.tobytes():
            b = up
        apart = a != b
        for x, y in zip(i[apart].tolist(), j[apart].tolist(), strict=True):
            p, q = self._root(x), self._root(y)
            if p != q:
                self.parent[max(p, q)] = min(p, q)
                self.links.append((x, y))


def _links(positions: np.ndarray, keys: np.ndarray, values: np.ndarray, max_distance: int) -> np.ndarray:
    """Spanning links (pairs of fingerprints) within whole posting lists."""
    forest = _Forest(len(keys))
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (positions[1:] != positions[:-1])])
    sizes = np.diff(np.r_[starts, len(keys)])
    many = [s for s in range(len(starts)) if sizes[s] > 2 * len(_flips(0, max_distance))] if len(sizes) and sizes.max() > 2000 else []
    for s in many:  # long lists: look up every allowed change of each value
        at, n = starts[s], sizes[s]
        own = np.sort(values[at : at + n].view(np.uint64))
        values[at : at + n] = own.view(np.int64)
        for flip in _flips(int(positions[at]), max_distance):
            found = np.minimum(np.searchsorted(own, own ^ flip), n - 1)
            hit = np.flatnonzero(own[found] == own ^ flip)
            forest.add(at + hit, at + found[hit])
    rest = np.repeat(~np.isin(np.arange(len(starts)), many), sizes)
    left = np.repeat(starts + sizes, sizes) - np.arange(len(keys))  # rows from here to the list's end
    rows, step = np.flatnonzero(rest & (left > 1)), 1
    while len(rows):
        differ = (values[rows] ^ values[rows + step]).view(np.uint64)
        shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = (shared >= 8 - max_distance) & (np.bitwise_count(differ) <= max_distance)
        forest.add(rows[near], rows[near] + step)
        step += 1
        rows = rows[left[rows] > step]
    return values[np.array(forest.links, dtype=np.int64).reshape(-1, 2)]


def near_links(values: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints within ``max_distance`` bits
    (0 to 4), enough of them to connect whatever is connected."""
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be between 0 and 4")
    index = postings(values, max_distance)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for positions, keys, fps in _posting_lists(batches):
            pairs = _links(positions, keys, fps.copy(), max_distance)
            if len(pairs):
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return index.repartition("positions", "bytes").sortWithinPartitions("positions", "bytes").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """(id, fingerprint, component) per row of ``docs``.

    ``component`` is the smallest id reachable over links between
    fingerprints at most ``max_distance`` bits apart, the row's own id
    included. NULL texts count as empty, texts without words share
    fingerprint 0 and are linked like any other, repeated rows stay repeated,
    an empty table gives an empty result, other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    values = marked.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    groups = connected_components(near_links(values.select("fingerprint"), max_distance))
    linked = values.join(groups, values["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = linked.groupBy("root").agg(F.min("first").alias("component"))
    named = linked.join(smallest, "root").select("fingerprint", "component")
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component")


def hex_digits(fingerprint: Column) -> Column:
    """The 64 bits as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
