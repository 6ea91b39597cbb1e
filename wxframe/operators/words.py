"""Word counting over lines of text, splitting on single spaces exactly as the
original word-count job did (see ``wxframe.functions.text.split_words``).

Counting is ``groupBy(word).count()``: Spark combines counts map-side, the
same work the original's ``reduceByKey`` did, and the result stays a
distributed DataFrame instead of being collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.functions.text import split_words
from wxframe.operators.topk import rank_with_ties


def tokens(lines: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence, column ``word`` (plus the ``keep`` columns)."""
    return lines.select(*keep, F.explode(split_words(col)).alias("word"))


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """(word, count) over all lines; counts sum to the number of words."""
    return tokens(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_per_file(lines: DataFrame, col: str = "value", file_col: str = "file_name") -> DataFrame:
    """(file_name, word, count) per file."""
    return tokens(lines, col, (file_col,)).groupBy(file_col, "word").agg(F.count(F.lit(1)).alias("count"))


def report_lines(counts: DataFrame) -> DataFrame:
    """'word: count' text lines, one per word (the empty word gives ': n')."""
    return counts.select(F.concat(F.col("word"), F.lit(": "), F.col("count").cast("string")).alias("value"))


def top_words(lines: DataFrame, k: int = 20, col: str = "value") -> DataFrame:
    """The ``k`` most frequent words with their counts and ranks, ties at the
    cut included."""
    return rank_with_ties(word_count(lines, col), "count", k).select("word", "count", "rank")
