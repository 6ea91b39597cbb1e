"""Reading the precipitation text field.

Delivered values look like ``0.12`` or ``0.12G``: an amount in inches with
two decimals, optionally followed by a source-flag letter A-I. ``99.99`` is the
missing marker. Other texts (``T``, ``M``, ``0,15``, ``-0.01``, empty) are
unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wxframe.functions.text import strip_ws

PRCP_MISSING = 99.99
_AMOUNT_RE = r"^([0-9]+\.[0-9]{2})([A-I]?)\z"
_PLAIN_NUMBER_RE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prcp_amount(c: str | Column = "prcp") -> Column:
    """Amount in inches, NULL when unreadable or the missing marker."""
    t = strip_ws(_c(c))
    amount = F.when(t.rlike(_AMOUNT_RE), F.regexp_extract(t, _AMOUNT_RE, 1).cast("double"))
    return F.when(amount != F.lit(PRCP_MISSING), amount)


def prcp_flag(c: str | Column = "prcp") -> Column:
    """Source-flag letter, NULL when absent or the amount is unreadable."""
    t = strip_ws(_c(c))
    flag = F.regexp_extract(t, _AMOUNT_RE, 2)
    return F.when(prcp_amount(c).isNotNull() & (flag != F.lit("")), flag)


def plain_number(c: str | Column) -> Column:
    """A text read as a plain decimal number (optional sign, digits, optional
    fraction), NULL otherwise. Never fails, whatever the ANSI setting."""
    t = strip_ws(_c(c))
    return F.when(t.rlike(_PLAIN_NUMBER_RE), t.cast("double"))
