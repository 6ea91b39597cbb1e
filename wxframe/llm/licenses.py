"""Licence statements in documents, by an exact set-similarity join.

Documents are cut into overlapping blocks of words, long enough that every
passage of a template's length lies whole in one; short notices and whole licence
texts have blocks of their own lengths. A block meets a template when
it contains at least the template's share of its distinct words. Words are
ordered by their frequency in the whole corpus, rarest first, which gives the
filters that make the join exact without comparing every block to every
template:

* prefix: a block that meets a template has one of its rarest words;
* length: it has enough of the templates' words at all;
* position: behind the first common word both sides hold enough further words.

Phrases are templates that must be met in full; their words must also stand
side by side, which is checked in the blocks found.

DataFrame functions only.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.llm.columns import with_value

SHORTEST_STRIDE = 32
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence text (or phrase, to be found word for word) and its label."""

    label: str
    text: str
    share: float = 0.8
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def stride(self) -> int:
        """Words between the starts of this template's blocks, which are twice as
        long: the power of two that holds the template."""
        return max(SHORTEST_STRIDE, 1 << (len(self.words) - 1).bit_length())

    @property
    def need(self) -> int:
        """Distinct words that a block must have in common with the template."""
        return math.ceil(self.share * len(set(self.words)) - 1e-9)


def whole_texts(folder: Path | str = Path(__file__).with_name("licence_texts")) -> tuple[Template, ...]:
    """One template per ``<label>.txt`` in a local folder of licence texts."""
    texts = {p.stem: p.read_text(encoding="utf-8").lower() for p in sorted(Path(folder).glob("*.txt"))}
    return tuple(Template(label, re.sub(SEPARATORS, " ", text).strip()) for label, text in texts.items())


PHRASES = (
    Template("mit", "mit license", 1.0, True),
    Template("apache", "apache license", 1.0, True),
    Template("gpl", "general public license", 1.0, True),
)
NOTICES = (
    Template("apache", "licensed under the apache license version 2 0"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("cc-by", "licensed under cc by 4 0", 1.0),
    Template("cc-by-nc", "licensed under cc by nc 4 0", 1.0),
    Template("proprietary", "all rights reserved", 1.0, True),
)


WHOLE_TEXTS = whole_texts()


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of other characters from U+0080, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _literal(words: list[str]) -> Column:
    return F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")


def word_order(docs: DataFrame, templates: tuple[Template, ...], text_col: str = "text") -> list[str]:
    """The templates' words, those in fewest documents first. The result has one
    row per template word, whatever the size of the corpus."""
    vocabulary = sorted({w for t in templates for w in t.words})
    seen = docs.select(F.explode(F.array_intersect(words_of(F.col(text_col)), _literal(vocabulary))).alias("word"))
    counts = {r["word"]: r["count"] for r in seen.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def scan(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES + WHOLE_TEXTS, base: tuple[Template, ...] = PHRASES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_places, first_word, last_word, base_labels, labels, score)
    per row of ``docs``.

    ``n_places`` counts the places of the ``base`` phrases, ``first_word`` and
    ``last_word`` are their smallest and largest start (words from 0; NULL
    without a place), ``score`` is the largest share of a template found. NULL
    texts count as empty, repeated rows stay repeated, an empty table gives an
    empty result, other columns are ignored.
    """
    order = word_order(docs, templates, text_col)
    rank = {w: k for k, w in enumerate(order)}
    index = []
    for number, t in enumerate(templates):
        own = sorted(set(t.words), key=rank.__getitem__)
        for at, word in enumerate(own[: len(own) - t.need + 1]):
            index.append((t.stride, word, number, at, len(own), t.need, own, t.words if t.phrase else None, t.label, t.phrase, t in base))
    prefixes = {stride: sorted({row[1] for row in index if row[0] == stride}) for stride in sorted({t.stride for t in templates})}
    # One row per rare word of a template: a bounded broadcast.
    index = F.broadcast(
        docs.sparkSession.createDataFrame(
            index, "stride int, word string, template int, at int, size int, need int, own array<string>, phrase_words array<string>, label string, phrase boolean, base boolean"
        )
    )

    def blocks_of(words: Column, stride: int) -> Column:
        """The blocks with a rare word of a template; NULL if the text has none."""
        rare = _literal(prefixes[stride])
        starts = F.sequence(F.lit(0), F.size(words), F.lit(stride))
        cut = F.transform(starts, lambda i: F.struct(F.size(words).alias("n_words"), F.lit(stride).alias("stride"), i.alias("start"), F.slice(words, i + 1, 2 * stride).alias("words")))
        return F.when(F.arrays_overlap(words, rare), F.filter(cut, lambda b: F.arrays_overlap(b["words"], rare)))

    def parts(words: Column) -> Column:
        """All blocks, behind an empty one that stands for the text itself."""
        itself = F.array(F.struct(F.size(words).alias("n_words"), F.lit(0).alias("stride"), F.lit(0).alias("start"), F.array().cast("array<string>").alias("words")))
        return F.flatten(F.array_compact(F.array(itself, *[blocks_of(words, stride) for stride in prefixes])))

    def known_words(stride: int) -> Column:
        """The block's words that templates of its length have, rarest first; NULL if too few for any."""
        own = [t for t in templates if t.stride == stride]
        vocabulary = {w for t in own for w in t.words}
        known = F.array_intersect(_literal([w for w in order if w in vocabulary]), F.col("words"))
        return F.when(F.col("stride") == stride, with_value(known, lambda k: F.when(F.size(k) >= min(t.need for t in own), k)))

    # Exploded straight from the text, so that no row carries all blocks of its text.
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    source = source.select("row", "id", F.explode(with_value(words_of(F.col("text")), parts)).alias("block"))
    # Only phrases are looked up in the block itself; other rows travel without its words.
    words = F.when(F.col("stride").isin([t.stride for t in templates if t.phrase]), F.col("words")).alias("words")
    known = source.select("row", "id", "block.*").select("row", "id", F.col("n_words").cast("long").alias("n_words"), "stride", "start", words, F.coalesce(*map(known_words, prefixes)).alias("known"))
    rare = _literal(sorted({w for words in prefixes.values() for w in words}))
    tokens = known.select("*", F.explode_outer(F.array_intersect("known", rare)).alias("word"))
    tokens = tokens.withColumn("pos", F.array_position("known", F.col("word")) - 1)
    pairs = tokens.join(index, ["stride", "word"], "left")
    meets = (F.least(F.col("size") - F.col("at"), F.size("known") - F.col("pos")) + F.least("at", "pos") >= F.col("need")) & (
        F.size(F.array_intersect("known", "own")) >= F.col("need")
    )
    # Each pair once: at the first word that both have.
    once = F.col("word") == F.get(F.array_intersect("own", "known"), F.lit(0))
    block, phrase = F.col("words"), F.col("phrase_words")
    side_by_side = F.filter(
        F.sequence(F.lit(0), F.col("stride") - 1), lambda i: (F.get(block, i) == phrase[0]) & (F.slice(block, i + 1, F.size(phrase)) == phrase)
    )
    places = F.when(F.col("phrase"), F.transform(side_by_side, lambda i: (i + F.col("start")).cast("long")))
    pairs = pairs.withColumn("places", F.when(meets & once, places)).withColumn("found", F.coalesce(meets & once & (~F.col("phrase") | (F.size("places") > 0)), F.lit(False)))
    own = F.when(F.col("found") & F.col("base"), F.col("places"))
    share = F.size(F.array_intersect("known", "own")) / F.col("size")

    def labels(found: Column) -> Column:
        """One flag per label, as sets would make Spark sort whole rows."""
        flags = [F.when(F.bool_or(found & (F.col("label") == name)), F.lit(name)) for name in sorted({t.label for t in templates})]
        return F.array_join(F.array_compact(F.array(*flags)), ",")

    return pairs.groupBy("row", "id", "n_words").agg(
        F.coalesce(F.sum(F.when(F.size(own) > 0, F.size(own))), F.lit(0)).cast("long").alias("n_places"),
        F.min(F.array_min(own)).alias("first_word"),
        F.max(F.array_max(own)).alias("last_word"),
        labels(F.size(own) > 0).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("found"), share)), F.lit(0.0)).alias("score"),
    ).drop("row").withColumnRenamed("id", id_col)
