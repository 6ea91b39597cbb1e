"""Rule counts against a plain version, and held-out accuracy of the verdict."""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from wxframe.llm import quality


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
    repeated = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", " ", " ", "\n", "é", "#", " ", "\t", "🙂", "ab ab ab ab ab ab ab ab ab "]), max_size=60), max_size=6))
def test_counts(parts):
    texts = ["".join(p) for p in parts]
    got = quality.rule_counts(texts, quality.split_words(texts))
    assert [tuple(int(v[i]) for v in got.values()) for i in range(len(texts))] == [plain_counts(t) for t in texts]


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(400)]
    good = lambda: " ".join(rng.choices(vocabulary, k=80))
    poor = lambda: " | ".join(rng.choices(vocabulary, k=80)) if rng.random() < 0.5 else " ".join(w.upper() + "!!" for w in rng.choices(vocabulary, k=80))
    rows = [(i, good() if i % 3 else poor(), int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t, True) for i, t, _ in rows], "doc_id long, text string, kept boolean")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 500] + [(None, 1), (3, None), (4, 7)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    got = {r.doc_id: r.kept for r in quality.score(docs, model).collect()}
    assert np.mean([got[i] == bool(q) for i, _, q in rows if i >= 500]) > 0.97
    odd = spark.createDataFrame([(1, None, 1), (2, "", 2), (None, good(), 3), (3, good(), 4), (3, good(), 4), (4, "same words again " * 50_000, 5)], "doc_id long, text string, n_words int")
    verdicts = sorted((r.doc_id or 0, r.base_failed, r.kept) for r in quality.score(odd, model).collect())
    assert verdicts == [(0, False, True), (1, True, False), (2, True, False), (3, False, True), (3, False, True), (4, True, False)]
    kept = quality.keep_good(odd, model)
    assert kept.columns == odd.columns and sorted(r.n_words for r in kept.collect()) == [3, 4, 4]
    assert quality.train(docs, labels.where("quality = 1")) is None
    assert quality.score(odd.limit(0), None).collect() == []
