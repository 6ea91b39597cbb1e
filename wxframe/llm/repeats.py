"""Removal of passages that repeat across (or within) documents.

Texts are cut into units: lines, and within lines the sentences. Units are
normalised (case, punctuation and white space don't count), their digests are
grouped over the whole corpus, and the earliest occurrence of each (smallest
id, then position) stays. Neighbouring repeated units form one span, and spans
of at least ``min_words`` words are reported with their offsets in the original
text, so short lines that many clean documents share stay where they are. A span
that is its whole document is a copy and reported whatever its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.llm.arrow import as_texts, slices
from wxframe.llm.columns import free_name
from wxframe.session import checkpoint_root

MIN_WORDS = 20
# Up to a run of stops before white space, or to the end of the line; every
# character is read once, however long a run is.
_UNIT = re.compile(r"(?:[^\n.!?]++|[.!?]++(?!\s|\Z))*+[.!?]*+")
_NOISE = re.compile(r"[\W_]+")


def units(text: str) -> list[tuple[int, int, int, bytes]]:
    """(start, end, words, digest) of every unit with a letter or digit."""
    found = []
    for m in _UNIT.finditer(text):
        plain = _NOISE.sub(" ", m[0].lower()).strip()
        if plain:
            found.append((m.start(), m.end(), plain.count(" ") + 1, xxhash.xxh3_128_digest(plain.encode("utf-8"))))
    return found


def _all_units(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", size=2 << 20):
            each = [units(t) for t in as_texts(part.column("text"))]
            sizes = np.array([len(u) for u in each])
            start, end, words, digest = zip(*(u for doc in each for u in doc), strict=True) if sizes.sum() else ((), (), (), ())
            halves = np.frombuffer(b"".join(digest), "<i8").reshape(-1, 2)
            number = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(np.repeat(np.arange(len(each)), sizes)))]
                + [pa.array(c, pa.int32()) for c in (number, np.repeat(sizes, sizes), start, end, words)]
                + [pa.array(halves[:, k]) for k in (0, 1)],
                names=["id", "unit", "n_units", "start", "end", "words", "d1", "d2"],
            )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, unit int, n_units int, start int, end int, words int, d1 long, d2 long")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(id, start, end, n_words, first_id) per repeated passage.

    Offsets count characters of the original text, ``end`` exclusive;
    ``first_id`` is a document that keeps an earlier occurrence (it may be the
    same one). Of repeated rows (one id, one text) only one is looked at. NULL
    texts count as empty, rows with a NULL id are left out, an empty table gives an
    empty result, other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    found = _all_units(docs, id_col, text_col)
    first = found.groupBy("d1", "d2").agg(F.min(F.struct("id", "start")).alias("first"), F.max(F.struct("id", "start")).alias("last"))
    # Written first, so that the join below starts from plain shuffles and Spark
    # can split the partition of a unit that a large share of documents holds.
    repeated = first.where("first <> last").select("d1", "d2", "first").checkpoint()
    later = found.join(repeated, ["d1", "d2"]).where("struct(id, start) > first").select("id", "unit", "n_units", "start", "end", "words", F.col("first.id").alias("first_id"))
    # A document's repeated units are at most its own sentences.
    later = later.dropDuplicates(["id", "unit"])
    run = F.col("unit") - F.row_number().over(Window.partitionBy("id").orderBy("unit"))
    spans = later.withColumn("run", run).groupBy("id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"), F.min("first_id").alias("first_id"), (F.count("*") == F.max("n_units")).alias("whole")
    )
    return spans.where((F.col("n_words") >= min_words) | F.col("whole")).select(F.col("id").alias(id_col), "start", "end", "n_words", "first_id")


def without_spans(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the text of ``spans`` taken out."""
    name = free_name(docs)
    cuts = spans.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias(name))
    text, found = F.col(text_col), F.col(name)
    begins = F.concat(F.array(F.lit(0)), found["end"])
    ends = F.concat(found["start"], F.array(F.length(text)))
    kept = F.array_join(F.zip_with(begins, ends, lambda a, b: F.substring(text, a + 1, b - a)), "")
    return docs.join(cuts, id_col, "left").withColumn(text_col, F.when(found.isNull(), text).otherwise(kept)).select(docs.columns)
