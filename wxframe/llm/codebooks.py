"""Vector compression: every vector becomes one short code per part.

Vectors are cut into equal parts, and each part position has a codebook whose
entries are moved to the mean of the parts nearest to them, a few rounds long.

The parts of a chunk of vectors are held in metric trees, built once from the
middle outwards: about sqrt(n) anchors each own the points nearest to them,
anchors are merged upwards into one tree and split again downwards. Every ball
caches the sum and count of its points. A ball inherits its parent's list of
codebook entries that may be nearest to some point in it and strikes out those
that can't be; once one entry is left, the ball is added to it as a whole.

All arithmetic on parts is exact: components are integers, ``floor(256 * x)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.session import checkpoint_root

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
CHUNK = 2048
# Larger integer components count as this one, so that squares and sums fit 64 bits.
LARGEST = 1 << 24


@dataclass
class Forest:
    """Metric trees over the parts of one chunk, one tree per part position.

    Balls are numbered parents first. ``points`` are the parts in the order of
    the lowest balls, ``order`` their numbers (position * vectors + vector).
    """

    points: np.ndarray  # int64, (positions * vectors, components)
    order: np.ndarray
    ball: np.ndarray  # lowest ball of each point
    parent: np.ndarray  # of each ball; -1 for the root of a tree
    depth: np.ndarray
    position: np.ndarray
    count: np.ndarray
    total: np.ndarray  # int64, (balls, components)
    radius: np.ndarray  # float64

    def row(self) -> dict[str, bytes]:
        return {f.name: getattr(self, f.name).astype(np.float64 if f.name == "radius" else np.int64).tobytes() for f in fields(self)}

    @staticmethod
    def read(row: dict[str, bytes], width: int) -> Forest:
        arrays = {f.name: np.frombuffer(row[f.name], np.float64 if f.name == "radius" else np.int64) for f in fields(Forest)}
        return Forest(**arrays | {name: arrays[name].reshape(-1, width) for name in ("points", "total")})


def _first(keys: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The first of ``values`` for each key below ``size``."""
    out = np.zeros(size, values.dtype)
    out[keys[::-1]] = values[::-1]
    return out


def _anchors(points: np.ndarray, group: np.ndarray, most: int) -> np.ndarray:
    """Split each group of points (sorted by group) into up to ``most`` anchors'
    own: the next anchor is the point farthest from the anchor that owns it,
    and takes over all points nearer to it. Returns each point's new group."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    of = np.cumsum(np.r_[False, group[1:] != group[:-1]])
    away = ((points - points[starts][of]) ** 2).sum(1)
    owner = np.zeros(len(points), np.int64)
    for k in range(1, most):
        far = np.maximum.reduceat(away, starts)
        if not far.any():
            break
        at = np.flatnonzero(away == far[of])
        now = ((points - points[_first(of[at], at, len(starts))][of]) ** 2).sum(1)
        owner[now < away] = k
        away = np.minimum(now, away)
    return np.unique(of * most + owner, return_inverse=True)[1]


def _balls(points: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count, sum and radius (around the mean) of each group of sorted points."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    count, total = np.diff(np.r_[starts, len(points)]), np.add.reduceat(points, starts)
    away = ((points - (total / count[:, None])[group]) ** 2).sum(1)
    return count, total, np.sqrt(np.maximum.reduceat(away, starts))


def _merged(count: np.ndarray, total: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, float]]]:
    """Merge balls two by two, those within the smallest common ball first.
    Returns the parent of every ball, and the balls made, the root last."""
    n = len(count)
    counts, totals, radii = [*count], [*total], [*radius]
    middle = total / count[:, None]
    size = np.sqrt(((middle[:, None] - middle[None]) ** 2).sum(2)) + radius[:, None] + radius[None]
    np.fill_diagonal(size, np.inf)
    here, parent = np.arange(n), np.full(2 * n - 1, -1)
    for _ in range(n - 1):
        a, b = divmod(int(size.argmin()), n)
        i, j = here[a], here[b]
        both = totals[i] + totals[j]
        mean = both / (counts[i] + counts[j])
        reach = max(float(np.sqrt(((mean - middle[x]) ** 2).sum())) + radii[k] for x, k in ((a, i), (b, j)))
        parent[[i, j]] = here[a] = len(counts)
        counts.append(counts[i] + counts[j])
        totals.append(both)
        radii.append(reach)
        middle[a] = mean
        radius = np.where(np.arange(n) == a, reach, radius)
        size[b], size[:, b] = np.inf, np.inf
        alive = np.isfinite(size[a]) | (np.arange(n) == a)
        size[a] = np.where(alive, np.sqrt(((middle - mean) ** 2).sum(1)) + radius + reach, np.inf)
        size[a, a] = np.inf
        size[:, a] = size[a]
    return parent, list(zip(counts[n:], totals[n:], radii[n:], strict=True))


def build(vectors: np.ndarray, parts: int = PARTS) -> Forest:
    """The trees over the parts of ``vectors`` (n x components, integers)."""
    n, width = len(vectors), vectors.shape[1] // parts
    points = vectors.reshape(n, parts, width).transpose(1, 0, 2).reshape(-1, width).astype(np.int64)
    position = np.repeat(np.arange(parts), n)
    upper = _anchors(points, position, int(np.ceil(np.sqrt(n))))
    order = np.argsort(upper, kind="stable")
    points, upper, position = points[order], upper[order], position[order]
    lower = _anchors(points, upper, int(np.ceil(np.sqrt(np.sqrt(n)))))
    inner = np.argsort(lower, kind="stable")
    points, upper, lower, order, position = points[inner], upper[inner], lower[inner], order[inner], position[inner]

    anchors, pieces = _balls(points, upper), _balls(points, lower)
    first = np.flatnonzero(np.r_[True, upper[1:] != upper[:-1]])
    place = position[first]
    # Numbers so far: anchors, merged balls of each tree, then the anchors' pieces.
    parent, made, where = np.full(len(place), -1), [], []
    for p in range(parts):
        mine = np.flatnonzero(place == p)
        above, balls = _merged(*(a[mine] for a in anchors))
        number = np.r_[mine, len(place) + len(made) + np.arange(len(balls))]
        parent = np.r_[parent, np.full(len(balls), -1)]
        parent[number] = np.where(above < 0, -1, number[above])
        made += balls
        where += [p] * len(balls)
    piece = np.flatnonzero(np.r_[True, lower[1:] != lower[:-1]])
    split = len(parent)
    parent = np.r_[parent, upper[piece]]
    depth = np.zeros(len(parent), np.int64)
    up = parent.copy()
    while (up >= 0).any():
        depth += up >= 0
        up = np.where(up >= 0, parent[up], -1)
    many = lambda k, kind: np.array([b[k] for b in made], kind).reshape(len(made), *anchors[k].shape[1:])
    count, total, radius = (np.concatenate([anchors[k], many(k, anchors[k].dtype), pieces[k]]) for k in range(3))
    return Forest(points, order, split + lower, parent, depth, np.r_[place, np.array(where, np.int64), position[piece]], count, total, radius)


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (sizes[0] of them), starts[1], ..."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def nearest(forest: Forest, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry of each ball that one entry owns as a whole (else -1), and of
    each point; of entries equally near the first."""
    entries = books.shape[1]
    owner = np.full(len(forest.parent), -1)
    maybe = np.zeros((len(forest.parent), entries), bool)
    # An entry equal to an earlier one is never chosen.
    fresh = np.stack([np.isin(np.arange(entries), np.unique(b, axis=0, return_index=True)[1]) for b in books])
    middle = forest.total / forest.count[:, None]
    for depth in range(forest.depth.max() + 1):
        at = np.flatnonzero(forest.depth == depth)
        above, place = forest.parent[at], forest.position[at]
        if depth:
            owner[at] = owner[above]
            left = owner[at] < 0
            at, above, place = at[left], above[left], place[left]
        inherited = maybe[above] if depth else fresh[place]
        book = books[place]
        away = ((middle[at, None] - book) ** 2).sum(2)
        best = np.where(inherited, away, np.inf).argmin(1)
        row = np.arange(len(at))
        between = np.sqrt(((book - book[row, best][:, None]) ** 2).sum(2))
        slack = 1e-6 + 1e-9 * away
        stay = inherited & (away - away[row, best][:, None] <= 2 * forest.radius[at, None] * between + slack)
        maybe[at] = stay
        owner[at] = np.where(stay.sum(1) == 1, best, -1)
    chosen = owner[forest.ball]
    open_points = np.flatnonzero(chosen < 0)
    if len(open_points):
        ball, entry = np.nonzero(maybe)
        first = np.searchsorted(ball, np.arange(len(maybe) + 1))
        mine = forest.ball[open_points]
        sizes = first[mine + 1] - first[mine]
        entry, point = entry[_ragged(first[mine], sizes)], np.repeat(np.arange(len(mine)), sizes)
        away = ((forest.points[open_points[point]] - books[forest.position[mine[point]], entry]) ** 2).sum(1)
        least = np.minimum.reduceat(away, np.cumsum(sizes) - sizes)
        hit = np.flatnonzero(away == least[point])
        chosen[open_points] = _first(point[hit], entry[hit], len(mine))
    return owner, chosen


def sums(forest: Forest, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count and sum of the parts nearest to every entry."""
    parts, entries, width = books.shape
    count, total = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
    owner, chosen = nearest(forest, books)
    # The highest balls with an owner, then the points outside all of them.
    whole = np.flatnonzero((owner >= 0) & ((forest.parent < 0) | (owner[forest.parent] < 0)))
    key = forest.position[whole] * entries + owner[whole]
    np.add.at(count, key, forest.count[whole])
    np.add.at(total, key, forest.total[whole])
    single = np.flatnonzero(owner[forest.ball] < 0)
    key = forest.position[forest.ball[single]] * entries + chosen[single]
    np.add.at(count, key, 1)
    np.add.at(total, key, forest.points[single])
    return count, total


def integers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _chunks(rows: DataFrame, parts: int) -> DataFrame:
    """``rows`` (id, label, vector) as (ids, labels, trees), CHUNK vectors a row."""
    names = [f.name for f in fields(Forest)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                part = batch.slice(start, CHUNK)
                n = part.num_rows
                forest = build(integers(part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(n, -1)), parts).row()
                lists = [pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), pa.concat_arrays([part.column(c)])) for c in ("id", "label")]
                yield pa.RecordBatch.from_arrays([*lists, *(pa.array([forest[c]], pa.binary()) for c in names)], names=["ids", "labels", *names])

    id_kind, label_kind = (rows.schema[c].dataType.simpleString() for c in ("id", "label"))
    return rows.mapInArrow(run, f"ids array<{id_kind}>, labels array<{label_kind}>, " + ", ".join(f"`{c}` binary" for c in names))


def _moved(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with every used entry at the mean of its parts, rounded down."""
    parts, entries, width = books.shape
    columns = [f"c{k}" for k in range(width)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                n, t = sums(Forest.read(row, width), books)
                count, total = count + n, total + t
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), *(pa.array(total[used, k]) for k in range(width))], names=["entry", "n", *columns])

    trees = chunks.drop("ids", "labels")
    found = trees.mapInArrow(run, "entry long, n long, " + ", ".join(f"{c} long" for c in columns)).groupBy("entry").agg(F.sum("n"), *(F.sum(c) for c in columns))
    out = books.reshape(-1, width).copy()
    for entry, n, *total in found.collect():  # one row per codebook entry
        out[entry] = [t // n for t in total]
    return out.reshape(books.shape)


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> tuple[DataFrame, np.ndarray]:
    """(id, label, code, error) per vector, and the codebooks (part, entry, component).

    ``code`` has two hexadecimal digits per part, ``error`` is the squared
    distance between a vector's integers and those that its code stands for.
    The codebooks start as the parts of the vectors with the ``entries``
    smallest ids (all, if there are fewer).

    Left out are vectors that are NULL, empty or hold a NULL, NaN or infinite
    component, and those of another length than the first one's. Rows with a
    NULL id are coded but never start a codebook, repeated rows stay repeated,
    an empty table gives an empty result and empty codebooks, other columns are
    ignored. A length that ``parts`` doesn't divide is an error.
    """
    if entries > 256:
        raise ValueError("a code has two hexadecimal digits per part: at most 256 entries")
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    first = rows.where("id is not null").orderBy("id", "vector").limit(entries).collect()
    length = len(first[0].vector) if first else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start = [r.vector for r in first if len(r.vector) == length]
    books = integers(np.array(start).reshape(len(start), length)).reshape(len(start), parts, -1 if length else 0).transpose(1, 0, 2)
    chunks = _chunks(rows.where(F.size("vector") == length), parts).checkpoint()
    for _ in range(rounds if length else 0):
        books = _moved(chunks, books)
    width = length // parts

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, row in enumerate(batch.drop_columns(["ids", "labels"]).to_pylist()):
                forest = Forest.read(row, width)
                _, chosen = nearest(forest, books)
                away = ((forest.points - books[forest.position[forest.ball], chosen]) ** 2).sum(1)
                code, error = np.empty(len(chosen), np.uint8), np.empty(len(chosen), np.int64)
                code[forest.order], error[forest.order] = chosen, away
                digits = np.ascontiguousarray(code.reshape(parts, -1).T).tobytes().hex()
                codes = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
                ids, labels = (batch.column(c).slice(k, 1).flatten() for c in ("ids", "labels"))
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(codes), pa.array(error.reshape(parts, -1).sum(0))], names=["id", "label", "code", "error"])

    id_kind, label_kind = (rows.schema[c].dataType.simpleString() for c in ("id", "label"))
    coded = chunks.mapInArrow(run, f"id {id_kind}, label {label_kind}, code string, error long")
    return coded.withColumnRenamed("id", id_col).withColumnRenamed("label", label_col), books
