"""Benchmark questions inside documents, re-parameterised ones included.

Texts are reduced to templates: numbers and quantities with a unit become typed
placeholders, and the names of an item may be any word in a document, as case
doesn't count. Windows of five template words are hashed and joined with the
benchmark's; a document holds an item where at least ``share`` of the item's
windows stand close together. Last, the slots of each occurrence are compared: each value
of the item must correspond to one value in the document (the same one in a
verbatim copy), which separates a re-parameterised question from text that
only has the same pattern.

A window says something only by its real words, so it needs three of them. Items
that hardly have such windows, as they are short or made of numbers, are searched
for as they are written, numbers included.

DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.llm.columns import with_value
from wxframe.session import checkpoint_root

WINDOW = 5
FULL = (1 << WINDOW) - 1
MIN_FIXED = 3
SHARE = 0.8
MAX_BROADCAST_ROWS = 1_000_000

UNITS = "km|cm|mm|kg|mg|g|m|l|ml|km/h|mph|miles?|feet|ft|inch(?:es)?|lbs?|pounds?|hours?|minutes?|seconds?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent|degrees?"
_NUMBER = r"(?<![\p{L}\p{N}⟨])[0-9]+(?:[.,:/][0-9]+)*"
_WITH_UNIT = rf"{_NUMBER}(?: ?[%€$]| ?(?i:{UNITS})(?![\p{{L}}\p{{N}}]))"
_PLAIN = rf"{_NUMBER}(?![\p{{L}}\p{{N}}])"
# A letter, with its marks, of a script that doesn't put spaces between words.
# Ranges, as looking up the script of every character takes long.
_ASIAN = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}\x{31F0}-\x{31FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
_UNSPACED = rf"[{_ASIAN}&&\p{{L}}]\p{{M}}*"
# A capitalised word. In an item it is a name unless it is one of COMMON or also
# written in lower case there.
_CAPITALISED = r"(?<![\p{L}\p{N}])\p{Lu}[\p{Ll}\p{M}]+(?![\p{L}\p{N}])"
_LOWER_CASE = r"(?<![\p{L}\p{N}])\p{Ll}[\p{L}\p{M}]*"
COMMON = (
    "a about after all also an and any are as at be because before both but by calculate can choose compute consider could describe determine did do does during each "
    "either every explain find first for from give given had has have he her here his how if in is it its let many more most my name no not now of on one or our "
    "over prove select she should show since so solve some suppose than that the their then there these they this those to two under until was we were what when where "
    "which while who whom whose why will with would write you your "
    "das dem den der die ein eine er es ist sie und wann warum was welche welcher welches wenn wer wie wieviel wo "
    "combien comment elle est et il la le les où pourquoi quand que quel quelle qui si un une "
    "cuál cuándo cuánto cuántos cómo dónde el ella los las por qué quién y"
).split()


def _spaced(text: Column) -> Column:
    """``text`` with each character of a script without spaces as a word."""
    return F.when(text.rlike(r"[\x{0E00}-\x{17FF}\x{3005}-\x{3FFFF}]"), F.regexp_replace(text, _UNSPACED, " $0 ")).otherwise(text)


def template_words(text: Column) -> Column:
    """Words in lower case, with ⟨q⟩ and ⟨n⟩ for quantities and numbers."""
    for pattern, slot in ((_WITH_UNIT, "⟨q⟩"), (_PLAIN, "⟨n⟩")):
        text = F.regexp_replace(text, pattern, slot)
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}\p{M}⟨⟩]+"), "")


def _names(text: Column) -> Column:
    """Lower-cased names of an item."""
    found = lambda pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    names = F.transform(found(_CAPITALISED), lambda w: F.lower(w))
    return F.array_except(names, F.concat(found(_LOWER_CASE), F.array(*map(F.lit, COMMON))))


def _hash(mask: int, hashes: Column, at: Column) -> Column:
    """Hash of the words ``at + k`` for each bit k of ``mask``."""
    return F.xxhash64(F.lit(mask), *[F.get(hashes, at + k) for k in range(WINDOW) if mask >> k & 1])


def _place(mask: Column, at: Column, hashes: Column) -> Column:
    """The window at ``at`` whose bits ``mask`` count, as at, lead, mask and hash:
    the mask starts at its first bit, ``lead`` words into the window."""
    lead = sum((F.when(mask % (2 << k) == 0, 1).otherwise(0) for k in range(WINDOW - 1)), F.lit(0))
    short = F.floor(mask / F.pow(F.lit(2), lead)).cast("int")
    value = F.coalesce(*[F.when(short == k, _hash(k, hashes, at + lead)) for k in range(1, FULL + 1, 2)])
    return F.struct(at.alias("at"), lead.alias("lead"), short.alias("mask"), value.alias("window"))


def _starts(words: Column) -> Column:
    return F.when(F.size(words) > 0, F.sequence(F.lit(0), F.greatest(F.size(words) - WINDOW, F.lit(0)))).otherwise(F.array().cast("array<int>"))


def _windows(items: DataFrame) -> DataFrame:
    """``items`` (words, names, hashes) with the windows ``w`` of their templates.

    Names are left out of the hash, and a window needs MIN_FIXED real words besides
    names and placeholders. An item that would lose half of its windows that way
    keeps its names as plain words; one that loses half of them even then has no
    windows here.
    """
    # Written first, as the lambdas would compute the words again for every window.
    items, words = items.checkpoint(), F.col("words")

    def masks(names: Column) -> Column:
        free = lambda i, k: F.array_contains(names, F.get(words, i + k))
        bits = lambda i: sum((F.when(free(i, k), 0).otherwise(1 << k) for k in range(WINDOW)), F.lit(0))
        real = lambda i: sum((F.when(free(i, k) | F.get(words, i + k).startswith("⟨"), 0).otherwise(1) for k in range(WINDOW)), F.lit(0))
        enough = F.filter(_starts(words), lambda i: real(i) >= MIN_FIXED)
        return F.when((F.size(words) >= WINDOW) & (F.size(enough) * 2 > F.size(_starts(words))), F.transform(enough, lambda i: F.struct(i.alias("at"), bits(i).alias("bits"))))

    none = F.array().cast("array<string>")
    items = items.withColumn("named", masks(F.col("names"))).withColumn("masks", F.coalesce("named", masks(none)))
    items = items.withColumn("names", F.when(F.col("named").isNotNull(), F.col("names")).otherwise(none)).where("masks is not null").checkpoint()
    return items.withColumn("w", F.transform("masks", lambda m: _place(m["bits"], m["at"], F.col("hashes")))).drop("hashes", "masks", "named")


def _plain_words(text: Column) -> Column:
    """Words in lower case, numbers as they are."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}\p{M}]+"), "")


def _as_written(items: DataFrame) -> DataFrame:
    """``items`` (item, text) with the windows ``w`` of their plain words; of an
    item shorter than a window there is one, of its own length."""
    items = items.select("item", _plain_words(F.col("text")).alias("words")).where("size(words) > 0").withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).checkpoint()
    whole = F.element_at(F.array(*[F.lit((1 << k) - 1) for k in range(1, WINDOW + 1)]), F.least(F.size("words"), F.lit(WINDOW)))
    return items.select("item", F.transform(_starts(F.col("words")), lambda i: _place(whole, i, F.col("hashes"))).alias("w"), F.size("words").alias("n_words")).withColumn("n_windows", F.size("w"))


def _found(hashed: DataFrame, wanted: DataFrame, share: float) -> DataFrame:
    """(id, item, n_windows, stretch, pairs, n_matched) where ``share`` of the windows of an
    item in ``wanted`` stand close together in the words of ``hashed`` (id, hashes)."""
    index = wanted.select("item", "n_windows", "n_words", F.inline("w"))
    size = wanted.agg(F.sum("n_windows")).first()[0] or 0
    masks = sorted(r.mask for r in index.select("mask").distinct().collect()) or [FULL]
    read = hashed.select("id", "hashes", F.posexplode("hashes").alias("start", "first"))
    read = read.select("id", "start", F.explode(F.array(*[_hash(m, F.col("hashes"), F.col("start")) for m in masks])).alias("window"))
    hits = read.join(_small(index, size), "window").withColumn("pos", F.col("start") - F.col("lead"))
    # Two rows of overlapping stretches, twice an item long: each occurrence
    # lies whole in one of them, even with some words added or left out.
    shift, n = F.col("pos") - F.col("at"), F.col("n_words")
    stretch = F.explode(F.array(F.floor(shift / (2 * n)) * 2, F.floor((shift + n) / (2 * n)) * 2 + 1))
    return (
        hits.withColumn("stretch", stretch)
        .groupBy("id", "item", "n_windows", "stretch")
        .agg(F.collect_set(F.struct("at", "pos")).alias("pairs"))
        .withColumn("n_matched", F.size(F.array_distinct("pairs.at")))
        .where(F.col("n_matched") >= F.lit(share) * F.col("n_windows"))
        .checkpoint()
    )


def _numbers(text: Column, words: Column) -> Column:
    """Position of each number or quantity -> its value; NULL if the text has such marks of its own."""
    places = F.filter(F.transform(words, lambda w, i: F.when(w.startswith("⟨"), i)), lambda i: i.isNotNull())
    values = F.regexp_extract_all(text, F.lit(f"{_WITH_UNIT}|{_PLAIN}"), F.lit(0))
    both = F.struct(places.alias("places"), values.alias("values"))
    return with_value(both, lambda b: F.when(F.size(b["places"]) == F.size(b["values"]), F.map_from_arrays(b["places"], F.transform(b["values"], lambda v: F.lower(v)))))


def _values(df: DataFrame) -> DataFrame:
    """``df`` (text, ...) with its template ``words`` and the values of its ``numbers``."""
    return df.withColumn("words", template_words(F.col("text"))).withColumn("numbers", _numbers(F.col("text"), F.col("words")))


def _small(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast ``df`` when it was counted to be small; else Spark shuffles."""
    return F.broadcast(df) if rows <= MAX_BROADCAST_ROWS else df


def _anchors(share: float) -> Column:
    """Shifts at which an occurrence may lie: those of at least as many ``pairs``
    as the largest piece has when every window that may be missing parts two pieces."""
    shifts = F.transform("pairs", lambda p: p["pos"] - p["at"])
    least = share * F.col("n_windows") / ((1 - share) * F.col("n_windows") + 1)
    return with_value(shifts, lambda all_: F.filter(F.array_distinct(all_), lambda a: F.size(F.filter(all_, lambda b: a == b)) >= least))


def _consistent(pairs: Column, anchor: Column, share: float) -> Column:
    """Whether each value of ``item_slots`` has one value in the document, for
    ``share`` of the value pairs. A slot is read by the window over it, or
    next to it, whose shift is nearest to ``anchor``; a name can't become a number or a COMMON word."""

    def value(slot: Column) -> Column:
        outside = lambda p: F.greatest(p["at"] - slot["at"], slot["at"] - p["at"] - (WINDOW - 1), F.lit(0))
        near = F.array_min(F.transform(pairs, lambda p: F.struct(outside(p), F.abs(p["pos"] - p["at"] - anchor), (p["pos"] - p["at"]).alias("shift"))))
        at = slot["at"] + near["shift"]
        number, word = F.try_element_at("numbers", at), F.get("words", at)
        same = F.coalesce(number, word) == slot["value"]
        fits = same | ~slot["name"] | (number.isNull() & ~word.isin(COMMON))
        return F.struct(slot["value"].alias("item"), F.coalesce(number, word).alias("doc"), fits.alias("fits"))

    found = F.array_distinct(F.filter(F.transform("item_slots", value), lambda v: v["doc"].isNotNull()))
    fitting = lambda v: F.size(F.array_distinct(F.transform(F.filter(v, lambda x: x["fits"]), lambda x: x["item"])))
    return with_value(found, lambda v: fitting(v) >= F.lit(share) * F.size(v))


def find_items(
    docs: DataFrame, items: DataFrame, share: float = SHARE, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """(id, item_id, n_windows, n_matched) per document and item it holds.

    Short items and items made of numbers are found where they stand as written, of
    fewer than five words all of them in a row. Items without words are never found,
    rows with a NULL id are left out, NULL texts count as empty, of repeated rows one
    result is given, an empty table gives an empty result, other columns are
    ignored.
    """
    checkpoint_root(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), _spaced(F.col(text_col)).alias("text")).where("id is not null")
    items = items.select(F.col(item_id_col).alias("item"), _spaced(F.col(item_text_col)).alias("text")).where("item is not null").dropDuplicates(["item"]).checkpoint()
    wanted = _values(items).withColumn("names", F.coalesce(_names(F.col("text")), F.array().cast("array<string>")))
    wanted = _windows(wanted.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))))
    slot = lambda w, i: F.struct(i.alias("at"), F.coalesce(F.try_element_at("numbers", i), w).alias("value"), F.array_contains("names", w).alias("name"))
    slots = F.filter(F.transform("words", slot), lambda s: s["name"] | F.col("numbers")[s["at"]].isNotNull())
    wanted = wanted.select("item", "w", F.size("w").alias("n_windows"), F.size("words").alias("n_words"), slots.alias("item_slots")).checkpoint()
    size = wanted.count()

    # One hash per word first: the windows are then put together from numbers.
    hashes = lambda words: source.select("id", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    found = _found(hashes(template_words), wanted, share)
    # Slot values are read again, from the documents found with slotted items only.
    with_slots = found.join(_small(wanted.where("size(item_slots) > 0").select("item", "item_slots"), size), "item")
    ids = with_slots.select("id").distinct()
    # Written first, or Spark would look for values in all documents before the join.
    held = source.join(_small(ids, found.count()), "id", "left_semi").checkpoint()
    texts = _values(held).where("numbers is not null").select("id", "words", "numbers")
    odd = with_slots.join(texts, "id").where(~F.exists(_anchors(share), lambda a: _consistent(F.col("pairs"), a, share)))
    kept = found.join(odd.select("id", "item", "stretch").distinct(), ["id", "item", "stretch"], "left_anti")

    rest = _as_written(items.join(_small(wanted.select("item"), size), "item", "left_anti"))
    if not rest.isEmpty():
        kept = kept.unionByName(_found(hashes(_plain_words), rest, share))
    kept = kept.groupBy("id", "item", "n_windows").agg(F.max("n_matched").alias("n_matched"))
    return kept.select(F.col("id").alias(id_col), F.col("item").alias(item_id_col), "n_windows", "n_matched")
