"""The whole corpus pipeline over small documents made up for the test."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from wxframe.llm import bpe

CLEAN = [f"{a}{b}" for a in "river stone garden window letter morning".split() for b in ("", "s", "side", "less", "like", "ward")]
JUNK = [f"{a}{b}" for a in "zxq qwv kkj vvx".split() for b in ("$", "%%", "##1", "&&2", "7x", "|")]
QUESTION = "how many apples does the old farmer carry home when he fills 12 baskets with 30 apples in every one of them"


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_documents_take_the_right_way(spark, scratch):
    rng = random.Random(4)
    prose = lambda words: " ".join(rng.choices(words, k=90)) + "."
    docs = [(i, prose(CLEAN if i % 2 else JUNK)) for i in range(80)]
    labels = [(i, i % 2, 0) for i in range(80)] + [(None, 1, 0), (5, None, 0)]
    text = dict(docs)
    docs += [
        (100, text[1].upper()),  # a copy but for case
        (101, prose(CLEAN) + " " + QUESTION + " " + prose(CLEAN)),
        (102, prose(CLEAN) + " Write to jo.reed@mail.example.com soon. " + prose(CLEAN)),
        (103, None),
        (104, ""),
        (105, " ".join(rng.choices(CLEAN, k=40_000))),
        (3, text[3]),
        (None, prose(CLEAN)),
    ]
    write(spark, scratch, "documents", [(*d, "en", "web", len(d[1] or ""), 1, "x") for d in docs], "doc_id long, text string, lang string, source string, n_chars long, component int, item string")
    write(spark, scratch, "labels", labels, "doc_id long, quality int, toxic int")
    write(spark, scratch, "benchmark", [(1, QUESTION), (2, None), (None, "x")], "item_id long, text string")

    path = bpe.default_tokenizer()
    out = bpe.decode(corpus_pipeline.run(spark, scratch), path).collect()
    kept = {r.doc_id: r.decoded for r in out}
    assert set(kept) == {i for i in range(80) if i % 2} | {102, 105, None}
    assert len(out) == len(kept) + 1  # the row that came twice
    assert all(kept[i] == text[i] for i in range(1, 80, 2)) and kept[105] == dict(docs)[105]
    assert "jo.reed" not in kept[102] and len(kept[102].split()) == len(dict(docs)[102].split())
    assert all(r.n_tokens == len(np.frombuffer(r.token_ids, "<u4")) for r in out)


def test_empty_tables(spark, scratch):
    write(spark, scratch, "documents", [], "doc_id long, text string, lang string, source string, n_chars long")
    write(spark, scratch, "labels", [], "doc_id long, quality int, toxic int")
    write(spark, scratch, "benchmark", [], "item_id long, text string")
    source = spark.read.parquet(f"{scratch}/documents.parquet")
    assert [s(spark, source, scratch).columns == source.columns for _, s in corpus_pipeline.STAGES] == [True] * 4 + [False]
    assert corpus_pipeline.run(spark, scratch).collect() == []
