"""Repeated passages against a plain version over small made-up documents."""

from __future__ import annotations

import random
import time
import re

from wxframe.llm import repeats


def plain_spans(rows: list[tuple[int, str | None]], least: int) -> list[tuple]:
    seen: dict[str, int] = {}
    out = []
    for doc, text in sorted(set(r for r in rows if r[0] is not None), key=lambda r: r[0]):
        spans: list[list] = []
        after = False
        for m in re.finditer(r"[^\n]+?(?:[.!?]+(?=\s)|(?=\n)|$)", text or "", re.M):
            key = " ".join(re.findall(r"[^\W_]+", m[0].lower()))
            if not key:
                continue
            if key in seen:
                if not after:
                    spans.append([m.start(), 0, 0, seen[key]])
                spans[-1] = [spans[-1][0], m.end(), spans[-1][2] + len(key.split()), min(spans[-1][3], seen[key])]
            after = key in seen
            seen.setdefault(key, doc)
        out += [(doc, *s) for s in spans if s[2] >= least]
    return out


def test_spans(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    sentence = lambda n: " ".join(rng.choices(words, k=n)) + "."
    shared = " ".join(sentence(9) for _ in range(6))
    rows = [(i, " ".join(sentence(rng.randint(1, 12)) for _ in range(8)) + ("\n" if i % 2 else " ") + (shared.upper() if i % 3 == 0 else "Short one.") + "\n" + sentence(5)) for i in range(40)]
    rows += [(100, None), (101, ""), (102, "...\n\n!!"), (103, (shared + "\n") * 2), (5, rows[5][1]), (None, shared), (104, "é. " * 30_000 + shared)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, start int")
    spans = repeats.repeated_spans(docs)
    got = sorted(map(tuple, spans.collect()))
    assert got == sorted(plain_spans(rows, repeats.MIN_WORDS)) and len(got) > 12
    cleaned = {r.doc_id: r.text for r in repeats.without_spans(docs, spans).collect()}
    text = dict(rows)
    for doc, a, b, *_ in got:
        if sum(g[0] == doc for g in got) == 1:
            assert cleaned[doc] == text[doc][:a] + text[doc][b:]
    assert cleaned[1] == text[1] and cleaned[100] is None
    assert repeats.repeated_spans(docs.limit(0)).collect() == []


def test_short_copies_of_whole_documents(spark):
    rows = [(1, "One line. Another line."), (2, "one line. ANOTHER line!"), (3, "One line. Something else."), (4, "Own words.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [tuple(r) for r in repeats.repeated_spans(docs).collect()] == [(2, 0, 23, 4, 1)]


def test_units_in_linear_time():
    start = time.perf_counter()
    assert repeats.units("!" * 1_000_000) == [] and len(repeats.units("a" + "?!" * 500_000 + " b")) == 2
    assert time.perf_counter() - start < 1
    text = "One. Two... 3.5 three?! Four\nfive.six\n\n ... !"
    assert [text[a:b] for a, b, _, _ in repeats.units(text)] == ["One.", " Two...", " 3.5 three?!", " Four", "five.six"]
