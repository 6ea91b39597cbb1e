"""Codes, errors and codebooks against plain k-means over all distances."""

from __future__ import annotations

import math
import random

import numpy as np

from wxframe.llm import codebooks


def plain(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[list[tuple], list]:
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    start = sorted(r for r in kept if r[0] is not None)[:entries]
    books = [[cut(v, p) for _, v in start] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    near = lambda v, book: min(range(len(book)), key=lambda e: (away(v, book[e]), e))
    for _ in range(rounds):
        for p in range(parts):
            own = [[] for _ in books[p]]
            for _, v in kept:
                own[near(cut(v, p), books[p])].append(cut(v, p))
            books[p] = [[sum(c) // len(o) for c in zip(*o, strict=True)] if o else e for o, e in zip(own, books[p], strict=True)]
    out = []
    for i, v in kept:
        code = [near(cut(v, p), books[p]) for p in range(parts)]
        out.append((i, "".join(f"{c:02x}" for c in code), sum(away(cut(v, p), books[p][c]) for p, c in enumerate(code))))
    return out, books


def test_equals_plain_version(spark):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(12)] for _ in range(9)]
    rows = [(i, [x + rng.gauss(0, 0.05) for x in rng.choice(centres)]) for i in range(700)]
    rows += [(1000 + i, [rng.choice([0.0, 1 / 256, 0.5]) for _ in range(12)]) for i in range(300)]  # many ties
    rows = [(i, rows[0][1] if i < 8 else v) for i, v in rows]  # equal entries in the first codebook
    odd = [(2000, None), (2001, []), (2002, [None] * 12), (2003, [float("nan")] * 12), (2004, [float("inf")] * 12), (None, [0.1] * 12), (5, rows[5][1])]
    rows += odd
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, label int, code string").repartition(3)
    got, books = codebooks.compress(df, parts=4, entries=20, rounds=3)
    want, plain_books = plain(rows, 4, 20, 3)
    assert books.tolist() == plain_books
    order = lambda r: (r[0] is None, r)
    assert sorted(((r.vec_id, r.code, r.error) for r in got.collect()), key=order) == sorted(want, key=order)


def test_trees_decide_like_all_distances():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 50, 900):
        vectors = rng.integers(-40, 40, (n, 6)) * (rng.random((n, 1)) < 0.9)
        forest = codebooks.build(vectors, 2)
        books = rng.integers(-40, 40, (2, 12, 3))
        owner, chosen = codebooks.nearest(forest, books)
        place = forest.position[forest.ball]
        want = ((forest.points[:, None] - books[place]) ** 2).sum(2).argmin(1)
        assert (chosen == want).all() and (place == forest.order // n).all()
        roots = forest.parent < 0
        assert forest.count[roots].tolist() == [n, n]
        count, _ = codebooks.sums(forest, books)
        assert count.tolist() == np.bincount(place * 12 + want, minlength=24).tolist()
    tight = codebooks.build(np.repeat(np.eye(4, dtype=int) * 1000, 100, axis=0), 1)
    owner, _ = codebooks.nearest(tight, np.eye(4, dtype=int)[None] * 990)
    assert (owner[tight.parent < 0] < 0).all() and (owner[tight.ball] >= 0).all()


def test_empty_and_single(spark):
    schema = "vec_id long, embedding array<float>, label int"
    got, books = codebooks.compress(spark.createDataFrame([], schema))
    assert got.collect() == [] and books.size == 0
    got, _ = codebooks.compress(spark.createDataFrame([(7, [0.5] * 32, None), (7, [0.5] * 32, None)], schema))
    assert [tuple(r) for r in got.collect()] == [(7, None, "00" * 16, 0)] * 2
