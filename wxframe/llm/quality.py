"""Document quality: fixed repetition and length rules, and a trained verdict.

The verdict comes from a logistic regression on hashed word and character
n-grams. It is fitted on a bounded sample of labelled documents, its output is
calibrated to probabilities on a part of the sample that the fit didn't see,
and every document is scored in Arrow batches against a fixed threshold.

All text work runs over whole batches in numpy: a word's or an n-gram's hash is
a difference of running polynomial sums (modulo 2^64), so no word becomes a
Python object.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.llm.arrow import as_texts, slices

BUCKETS = 1 << 18
CHAR_GRAM = 3
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
THRESHOLD = 0.5
TRAINING_ROWS = 2500
SYMBOLS = "#*$%&|<>"

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair."""
    sums = np.r_[np.uint64(0), np.cumsum(_mix(values + np.uint64(1)) * _powers(_ODD, len(values))[:-1], dtype=np.uint64)]
    return _mix((sums[ends] - sums[starts]) * _powers(_ODD_INVERSE, len(values))[starts])


@dataclass
class Words:
    """Characters and words of a batch of texts, laid end to end."""

    codes: np.ndarray  # code points
    text_starts: np.ndarray  # with the end of the last text
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray  # text number of each word
    hashes: np.ndarray


def split_words(texts: list[str]) -> Words:
    """Words are runs of anything but ASCII white space; none spans two texts."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    text_starts = np.cumsum([0, *map(len, texts)])
    inside = ~((codes == 32) | ((codes >= 9) & (codes <= 13)))
    before = np.r_[False, inside[:-1]] if len(codes) else inside
    edges = text_starts[:-1][text_starts[:-1] < len(codes)]
    first = inside & ~before
    first[edges] = inside[edges]
    after = np.r_[first[1:] | ~inside[1:], True] if len(codes) else inside
    starts, ends = np.flatnonzero(first), np.flatnonzero(inside & after) + 1
    return Words(codes, text_starts, starts, ends, np.searchsorted(text_starts, starts, side="right") - 1, _run_hashes(codes, starts, ends))


def _per_text(of: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(of, weights=weights, minlength=n)[:n].astype(np.int64)


def repeated_words(words: Words, n: int, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Words per text inside a run of ``window`` words that its text holds more than once."""
    count = len(words.hashes)
    if count < window:
        return np.zeros(n, np.int64)
    at = np.arange(count - window + 1)
    at = at[words.text[at] == words.text[at + window - 1]]
    keys = _run_hashes(words.hashes, at, at + window) ^ _mix(words.text[at].astype(np.uint64) + _ODD)
    if not len(keys):
        return np.zeros(n, np.int64)
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    twice = at[order[np.r_[same, False] | np.r_[False, same]]]
    change = np.bincount(twice, minlength=count + 1) - np.bincount(twice + window, minlength=count + 1)[: count + 1]
    return _per_text(words.text[np.cumsum(change)[:count] > 0], n)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    seen: set[str] = set()
    found = 0
    for line in text.split("\n"):
        if line.strip(" \t\n\r\x0b\x0c"):
            found += line in seen
            seen.add(line)
    return found


def rule_counts(texts: list[str], words: Words) -> dict[str, np.ndarray]:
    """The figures that the fixed rules use, per text."""
    n = len(texts)
    symbols = np.flatnonzero(np.isin(words.codes, np.array([ord(c) for c in SYMBOLS], np.uint64)))
    return {
        "n_words": _per_text(words.text, n),
        "word_chars": _per_text(words.text, n, words.ends - words.starts),
        "n_symbols": _per_text(np.searchsorted(words.text_starts, symbols, side="right") - 1, n),
        "n_dup_lines": np.array([repeated_lines(t) for t in texts], np.int64),
        "n_repeat_words": repeated_words(words, n),
    }


def ngrams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, bucket, share) of every word, word pair and character
    n-gram; shares of one kind sum to 1 per text."""
    h, half = words.hashes, np.uint64(64 - (BUCKETS.bit_length() - 1))
    pair = np.flatnonzero(words.text[1:] == words.text[:-1]) if len(h) else np.zeros(0, np.int64)
    c, size = words.codes, CHAR_GRAM
    at = np.arange(max(0, len(c) - size + 1))
    char_text = np.repeat(np.arange(len(words.text_starts) - 1), np.diff(words.text_starts))
    at = at[char_text[at] == char_text[at + size - 1]]
    gram = np.zeros(len(at), np.uint64)
    for k in range(size):
        gram = gram * np.uint64(0x110001) + c[at + k]
    kinds = [
        (words.text, _mix(h * _ODD)),
        (words.text[pair], _mix(h[pair] * np.uint64(3) + h[pair + 1] if len(pair) else h[pair])),
        (char_text[at], _mix(gram * _ODD)),
    ]
    n = len(words.text_starts) - 1
    shares = [1.0 / np.maximum(1, np.bincount(t, minlength=n))[t] for t, _ in kinds]
    return np.concatenate([t for t, _ in kinds]), np.concatenate([k >> half for _, k in kinds]).astype(np.int64), np.concatenate(shares)


@dataclass
class Model:
    """Weights per bucket, and the calibration of the raw score."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def probability(self, words: Words) -> np.ndarray:
        text, bucket, share = ngrams(words)
        raw = np.bincount(text, weights=self.weights[bucket] * share, minlength=len(words.text_starts) - 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.offset, -50, 50)))


def _sample(docs: DataFrame, labels: DataFrame, rows: int, id_col: str, text_col: str, label_col: str) -> list:
    """n-gram shares of up to ``rows`` labelled documents, picked by a hash of
    the id so that a rerun gets the same ones."""
    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(rows)
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", rows=64):
            words = split_words(as_texts(part.column("text")))
            text, bucket, share = ngrams(words)
            keys, where = np.unique(text * BUCKETS + bucket, return_inverse=True)
            sums = np.bincount(where, weights=share, minlength=len(keys)).astype(np.float32)
            cuts = np.searchsorted(keys, np.arange(part.num_rows + 1) * BUCKETS)
            cells = [((keys[a:b] % BUCKETS).astype("<i4").tobytes(), sums[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("label"), pa.array([b for b, _ in cells], pa.binary()), pa.array([s for _, s in cells], pa.binary())],
                names=["id", "label", "buckets", "shares"],
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    # At most ``rows`` short rows: a bounded broadcast.
    picked = texts.join(F.broadcast(chosen), "id").select("id", "label", "text")
    return picked.mapInArrow(run, f"id {kind}, label int, buckets binary, shares binary").collect()


def _fit(rows: list, steps: int = 150, penalty: float = 1e-6) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient descent, both classes
    weighing the same. Plain gradients favour n-grams with a large share of a
    text over rare ones that merely name it."""
    bucket = np.concatenate([np.frombuffer(r.buckets, "<i4") for r in rows])
    x = np.concatenate([np.frombuffer(r.shares, "<f4") for r in rows]).astype(float)
    row = np.repeat(np.arange(len(rows)), [len(r.buckets) // 4 for r in rows])
    y = np.array([r.label for r in rows], float)
    used, column = np.unique(bucket, return_inverse=True)
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(rows)

    def forward(w: np.ndarray) -> np.ndarray:
        return np.bincount(row, weights=w[:-1][column] * x, minlength=len(rows)) + 0.3 * w[-1]

    def backward(e: np.ndarray) -> np.ndarray:
        return np.r_[np.bincount(column, weights=e[row] * x, minlength=len(used)), 0.3 * e.sum()]

    top = np.ones(len(used) + 1)
    for _ in range(8):  # largest curvature, for the step size
        top = backward(balance * forward(top / np.linalg.norm(top)))
    rate = 3 / np.linalg.norm(top)
    w = ahead = np.zeros(len(used) + 1)
    for step in range(steps):
        error = (1 / (1 + np.exp(-np.clip(forward(ahead), -50, 50))) - y) * balance
        new = ahead - rate * (backward(error) + penalty * ahead)
        w, ahead = new, new + step / (step + 3) * (new - w)
    weights = np.zeros(BUCKETS)
    weights[used] = w[:-1]
    return weights, float(0.3 * w[-1])


def _calibrate(raw: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw scores into probabilities (Platt scaling,
    with smoothed targets and Newton steps)."""
    good = y.sum()
    target = np.where(y == 1, (good + 1) / (good + 2), 1 / (len(y) - good + 2))
    x = np.c_[raw, np.ones(len(raw))]
    spread = max(float(raw.std()), 1e-9)
    x[:, 0] /= spread
    ab = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ ab, -50, 50)))
        ab -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (p - target) + 1e-2 * ab)
    return float(ab[0]) / spread, float(ab[1])


def train(
    docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> Model | None:
    """Fit and calibrate on up to ``rows`` labelled documents (label 1: keep).
    None when the sample lacks one of the two labels."""
    sample = sorted(_sample(docs, labels, rows, id_col, text_col, label_col), key=lambda r: (r.label, r.id))
    held, fitted = sample[::5], [r for k, r in enumerate(sample) if k % 5]
    if min(len({r.label for r in part}) for part in (held, fitted)) < 2:
        return None
    weights, bias = _fit(fitted)
    raw = np.array([weights[np.frombuffer(r.buckets, "<i4")] @ np.frombuffer(r.shares, "<f4") + bias for r in held])
    return Model(weights, bias, *_calibrate(raw, np.array([r.label for r in held], float)))


def judge(texts: list[str], model: Model | None, threshold: float = THRESHOLD) -> dict[str, np.ndarray]:
    """Rule counts, rule outcome, probability and verdict per text."""
    words = split_words(texts)
    out = rule_counts(texts, words)
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
    out["probability"] = model.probability(words) if model else np.ones(len(texts))
    out["kept"] = ~out["base_failed"] & (out["probability"] >= threshold)
    return out


def score(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, probability, kept) per row of ``docs``.

    NULL texts count as empty and fail the rules, repeated rows stay repeated,
    an empty table gives an empty result, other columns are ignored. Without a
    model (no usable labels) the rules alone decide.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = source.sparkSession.sparkContext.broadcast(model)  # 2 MB of weights

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", size=1 << 20):
            found = judge(as_texts(part.column("text")), shared.value, threshold)
            yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, found.values())], names=["id", *found])

    kind = source.schema["id"].dataType.simpleString()
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return source.mapInArrow(run, f"id {kind}, {counts}, base_failed boolean, probability double, kept boolean").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, model: Model | None, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col, size=1 << 20):
            yield part.filter(pa.array(judge(as_texts(part.column(text_col)), shared.value, threshold)["kept"]))

    return docs.mapInArrow(run, docs.schema)
