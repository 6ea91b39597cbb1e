"""Word splitting as the word-count job defines it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space as Java's \s sees it (space, tab, line
# feed, vertical tab, form feed, carriage return).
_WS_EDGES = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z"


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _WS_EDGES, "")


def split_words(c: str | Column) -> Column:
    """Words of one line: split at every U+0020 space.

    Empty pieces count as words, except trailing ones, which are dropped. An
    empty line therefore gives one empty word and a space-only line gives
    none. Tabs, carriage returns, other Unicode spaces and punctuation stay
    inside words; nothing is folded or normalised.

    ``rtrim`` in Spark removes only U+0020, which is exactly the set of
    trailing empty pieces to drop. A space-only line is the one case where
    that leaves an empty string that must give no word, hence the ``when``.
    """
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.rtrim(col)
    return F.when(
        (col == F.lit("")) | (trimmed != F.lit("")),
        F.split(trimmed, " ", -1),
    ).otherwise(F.array().cast("array<string>"))
