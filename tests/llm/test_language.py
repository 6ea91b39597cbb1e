"""Held-out accuracy over close and distant languages, and odd texts."""

from __future__ import annotations

import random

import numpy as np

from wxframe.llm import language

# Syllables that made-up texts of each language are put together from.
SYLLABLES = {
    "en": "the ing and th ough ly er ed sh wh", "de": "der ung und sch ein ich er en keit zu", "sv": "och att en å ä ing sk för är den",
    "fr": "le eau et ou è tion que ent é des", "es": "el ción y que ñ os ar los do á", "it": "il zione e che gli are ità ato lo una", "ru": "ов ение и что ст на ть ый про не",
}


def _text(rng: random.Random, lang: str, words: int) -> str:
    own, shared = SYLLABLES[lang].split(), "a e o re de an".split()
    return " ".join("".join(rng.choices(own, k=rng.randint(1, 3))) + (rng.choice(shared) if rng.random() < 0.3 else "") for _ in range(words))


def test_held_out_accuracy(spark):
    rng = random.Random(6)
    rows = [(i, _text(rng, lang, rng.randint(6, 60)), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=2000))]
    docs = spark.createDataFrame([(i, t, None if i % 97 == 0 else lang, "x") for i, t, lang in rows], "doc_id long, text string, lang string, lang_pred string")
    model = language.train(docs.where("doc_id < 1200"), sample=100)
    assert sorted(map(len, model.families)) == [1, 3, 3] and len(model.pairs) == 6
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows if i >= 1200]) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values())
    odd = [(1, None), (2, ""), (3, "12 ... 🙂"), (4, "le " * 900_000), (5, "x"), (None, "и что"), (4, "le " * 900_000)]
    got = language.identify(spark.createDataFrame([(*r, 0.5) for r in odd], "doc_id long, text string, score double"), model).collect()
    by_id = {r.doc_id: (r.lang_pred, r.score) for r in got}
    assert len(got) == len(odd) and by_id[1] == by_id[2] == by_id[3] == ("und", 0) and by_id[4][0] == "fr" and by_id[None][0] == "ru" and by_id[5][0] != "und"


def test_few_labels(spark):
    docs = spark.createDataFrame([(1, "hello", "en"), (2, "hola", None), (3, "?", "es")], "doc_id long, text string, lang string")
    model = language.train(docs)
    assert {r.lang_pred for r in language.identify(docs, model).collect()} == {"en", "und"}
    assert language.train(docs.where("lang is null")) is None
    assert {(r.lang_pred, r.score) for r in language.identify(docs, None).collect()} == {("und", 0)}
    assert language.identify(docs.limit(0), model).collect() == []
