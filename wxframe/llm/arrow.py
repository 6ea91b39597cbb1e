"""Moving Arrow batches through numpy in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def slices(batches: Iterable[pa.RecordBatch], column: str | None = None, rows: int = 512, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``rows`` rows and, where a text or
    binary ``column`` is named, of about ``size`` bytes of it (one row at least)."""
    for batch in batches:
        start = 0
        ends = None
        if column is not None and batch.num_rows:
            ends = np.cumsum(byte_lengths(batch.column(column)))
        while start < batch.num_rows:
            stop = min(start + rows, batch.num_rows)
            if ends is not None:
                before = ends[start - 1] if start else 0
                stop = min(stop, max(start + 1, int(np.searchsorted(ends, before + size, side="right"))))
            yield batch.slice(start, stop - start)
            start = stop


def byte_lengths(column: pa.Array) -> np.ndarray:
    """Bytes of each value, NULL counting as empty."""
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def as_bytes(column: pa.Array) -> list[bytes]:
    """Text values as UTF-8 bytes, NULL as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [v or b"" for v in column.cast(kind).to_pylist()]


def as_texts(column: pa.Array) -> list[str]:
    """Text values, NULL as empty."""
    return [v or "" for v in column.to_pylist()]


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``key`` so that no key spans two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        codes = batch.column(key).dictionary_encode(null_encoding="encode").indices.to_numpy()
        cut = int(np.argmax(codes == codes[-1]))
        same = bool(held) and held[0].column(key)[0].as_py() == batch.column(key)[batch.num_rows - 1].as_py()
        if cut or not same:
            if held or cut:
                yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)
